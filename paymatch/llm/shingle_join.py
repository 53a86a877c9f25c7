"""Groups of documents whose sets of word n-grams overlap almost completely.

The join is exact and runs in four steps:

1. Every document's distinct n-grams go to the part their hash names, where
   those found in one document only are dropped. A document whose remaining
   n-grams are too few for the similarity can have no partner.
2. Documents with equal sets are tied together and go on as one.
3. Candidates come from a size-aware join. With its n-grams ordered from rare to
   common, two similar sets share ``c`` n-grams among the first ones of both.
   Small sets enumerate all pairs of those (``c = 2``), which few unrelated
   documents share. Large sets would have too many pairs, so they are found by
   scanning inverted lists of single n-grams (``c = 1``). The size that parts
   them is the one with the least estimated cost.
4. Documents tied by candidates are compared set by set. A document is compared
   only with those that share enough of its first n-grams and are not yet in its
   group. So a group of near copies costs about one comparison per document, texts
   tied by a chain of others aren't compared at all, and no pairs are written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymatch.llm.components import components
from paymatch.llm.groups import dealt_rows, gathered, list_rows, sorted_groups
from paymatch.llm.storage import read_table, stored
from paymatch.llm.words import gram_hashes, text_blocks, words_of

#: Sets above this size never enumerate pairs.
LARGEST_SMALL_SET = 50
#: Bits kept of an n-gram's hash. Two documents must agree by chance in it to look more alike.
GRAM_BITS = 48
#: N-grams of so much text are counted together.
PART_TEXT = 4 << 20
#: Comparisons of one task cover sets of about this many n-grams together.
TASK_GRAMS = 4_000_000
#: Documents are compared once they share this many of their first n-grams.
FIRST_SHARED = 4


def gram_sets(column: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Distinct n-gram hashes of each text, a block at a time; a shorter text is one n-gram."""
    for block in text_blocks(column):
        words = words_of(block)
        yield block.first, [np.unique(gram_hashes(words.hashes[a:b], min(size, max(b - a, 1))))
                            for a, b in zip(words.first[:-1], words.first[1:])]


def _six_bytes(grams: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(grams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).view("V6").ravel()


def _from_six_bytes(packed: np.ndarray) -> np.ndarray:
    wide = np.zeros((len(packed) // 6, 8), np.uint8)
    wide[:, :6] = packed.reshape(-1, 6)
    return wide.view("<i8").ravel()


def _shared_grams(texts: DataFrame, size: int) -> DataFrame:
    """Per id the size of its set and those n-grams that other rows have too, with their row counts."""
    parts = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_TEXT + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy(zero_copy_only=False)
            for first, sets in gram_sets(batch["text"], size):
                own, sizes = ids[first:first + len(sets)], np.array([len(s) for s in sets], np.int64)
                grams = np.concatenate(sets) >> np.uint64(64 - GRAM_BITS)
                spread = dealt_rows((grams % np.uint64(parts)).astype(np.int64),
                                    {"grams": _six_bytes(grams), "owners": np.repeat(own, sizes)})
                totals = dealt_rows(own % parts, {"ids": own, "sizes": sizes})
                for rows in (spread, totals):
                    yield pa.RecordBatch.from_arrays(
                        [rows[c] if c in rows.schema.names else pa.nulls(rows.num_rows, pa.binary()) for c in columns], columns)

    def count(group: pa.Table) -> pa.Table:
        grams, owners = _from_six_bytes(gathered(group, "grams", np.uint8)), gathered(group, "owners")
        order = np.argsort(grams)
        begins = np.flatnonzero(np.concatenate([np.ones(min(len(grams), 1), bool), grams[order[1:]] != grams[order[:-1]]]))
        rows = np.diff(np.append(begins, len(grams)))
        rows = np.repeat(rows, rows)
        order, rows = order[rows > 1], rows[rows > 1]
        found = dealt_rows(owners[order] % parts, {"grams": _six_bytes(grams[order]), "owners": owners[order], "rows": rows.astype(np.int32)})
        totals = group.filter(pc.is_valid(group["ids"])).select(["part", "ids", "sizes"])
        return pa.concat_tables([pa.Table.from_batches([found]), totals], promote_options="default").select(answer)

    def assemble(group: pa.Table) -> pa.Table:
        ids, place = np.unique(gathered(group, "ids"), return_index=True)
        grams, owners = _from_six_bytes(gathered(group, "grams", np.uint8)), gathered(group, "owners")
        order = np.lexsort((grams, owners))
        again = (grams[order[1:]] == grams[order[:-1]]) & (owners[order[1:]] == owners[order[:-1]])
        order = order[np.concatenate([np.ones(min(len(order), 1), bool), ~again])]
        borders = pa.array(np.searchsorted(owners[order], np.append(ids, np.iinfo(np.int64).max)).astype(np.int32))
        lists = lambda values: pa.ListArray.from_arrays(borders, pa.array(values[order]))
        return pa.table({"id": ids, "n": gathered(group, "sizes")[place], "grams": lists(grams), "rows": lists(gathered(group, "rows", np.int32))})

    columns, answer = ["part", "grams", "owners", "ids", "sizes"], ["part", "grams", "owners", "rows", "ids", "sizes"]
    dealt = texts.select(F.col("id").cast("long").alias("id"), "text").where("id is not null").mapInArrow(
        deal, "part int, grams binary, owners binary, ids binary, sizes binary")
    counted = dealt.groupBy("part").applyInArrow(count, "part int, grams binary, owners binary, rows binary, ids binary, sizes binary")
    return counted.groupBy("part").applyInArrow(assemble, "id long, n long, grams array<long>, rows array<int>")


def _needed(n: Column, percent: int) -> Column:
    """Fewest n-grams that a set of ``n`` shares with any similar set."""
    return F.ceil(n * percent / F.lit(100.0) - 1e-9)


def _first(extra: int, percent: int) -> Column:
    """How many shared n-grams stand among the first ones of a set.

    The set may lack ``n - needed`` of its n-grams in a partner; those that no
    other document has are at the very front and use up part of that number.
    """
    return F.greatest(F.lit(0), F.size("ordered") - _needed(F.col("n"), percent) + extra).cast("int")


def _boundary(sets: DataFrame, percent: int) -> int:
    """Largest set size for which enumerating pairs costs less than scanning lists."""
    pairs, singles = _first(2, percent), _first(1, percent)
    scanned = F.aggregate(F.slice("ordered", 1, singles), F.lit(0).cast("long"), lambda total, g: total + g["rows"])
    costs = (sets.where(F.col("n") <= LARGEST_SMALL_SET).groupBy("n")
             .agg((F.sum(singles + scanned) - F.sum(pairs * (pairs - 1) / 2)).alias("saved")).orderBy("n").collect())
    best, total, boundary = 0.0, 0.0, 0
    for row in costs:
        total += row["saved"]
        if total > best:
            best, boundary = total, row["n"]
    return boundary


def _candidates(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Edges that tie together all documents with a common key."""
    front = lambda extra: F.transform(F.slice("ordered", 1, _first(extra, percent)), lambda g: g["gram"])
    pairs = F.flatten(F.transform("front", lambda a, i: F.transform(
        F.slice("front", i + 2, F.size("front")), lambda b: F.xxhash64(a, b))))
    small = sets.where(F.col("n") <= boundary).withColumn("front", front(2)).select("id", F.explode(pairs).alias("key"))
    reach = F.col("n") * 100 > boundary * percent
    large = sets.where(reach).select("id", F.explode(front(1)).alias("key"))
    keys = stored(small.union(large), "join-keys")
    lists = keys.groupBy("key").agg(F.min("id").alias("b"), F.count("*").alias("rows")).where("rows > 1")
    return keys.join(lists, "key").select(F.col("id").alias("a"), "b")


def _spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All places of the ranges, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _linked(ids: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Edges from each document to one it is similar to, enough to connect every group.

    The n-grams of all ``sets`` stand in one common order, rare ones first. Two similar
    sets then share ``k`` n-grams among those that a list of owners is kept for.
    """
    lengths, needed = np.array([len(s) for s in sets]), -(-sizes * percent // 100)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(lengths)])
    shared = np.minimum(FIRST_SHARED, needed)
    fronts = starts[:-1] + np.clip(lengths - needed + shared, 0, lengths)
    places = _spans(starts[:-1], fronts)
    order = np.argsort(codes[places], kind="stable")
    owners = np.repeat(np.arange(len(ids)), fronts - starts[:-1])[order]
    mark = np.zeros(int(codes.max()) + 1, bool)
    lists = np.searchsorted(codes[places][order], np.arange(len(mark) + 1))
    alone, left, listed, edges = np.ones(len(ids), bool), len(ids), len(ids), []
    for seed in range(len(ids)):
        waiting = [seed] if alone[seed] else []
        left -= len(waiting)
        alone[seed] = False
        while waiting:
            pivot = waiting.pop()
            if 2 * left < listed:
                kept = alone[owners]
                owners, lists, listed = owners[kept], np.concatenate([[0], np.cumsum(kept)])[lists], left
            first = codes[starts[pivot]:fronts[pivot]]
            near = owners[_spans(lists[first], lists[first + 1])]
            near, common = np.unique(near[alone[near]], return_counts=True)
            near = near[common >= np.minimum(shared[pivot], shared[near])]
            if not len(near):
                continue
            own = codes[starts[pivot]:starts[pivot + 1]]
            mark[own] = True
            common = np.add.reduceat(mark[codes[_spans(starts[near], starts[near + 1])]], np.cumsum(lengths[near]) - lengths[near], dtype=np.int64)
            mark[own] = False
            similar = near[100 * common >= percent * (sizes[pivot] + sizes[near] - common)]
            edges += [(int(ids[pivot]), int(i)) for i in ids[similar]]
            waiting += similar.tolist()
            alone[similar] = False
            left -= len(similar)
    return edges


def _compared(sets: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """Edges between similar documents of the same block.

    A block too large for one task is cut into slices, and each pair of slices
    is compared in a task of its own.
    """
    held = stored(sets.select("id", "n", F.col("ordered.gram").alias("grams")).join(blocks, "id"), "candidate-sets")
    slices = held.groupBy("block").agg((F.sum(F.size("grams")) / TASK_GRAMS + 1).cast("int").alias("slices"))
    own = F.pmod(F.xxhash64("id"), F.col("slices"))
    dealt = (held.join(slices, "block").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
             .select("block", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "n", "grams"))
    task = ["block", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, task):
            if group.num_rows > 1:
                edges = _linked(group["id"].to_numpy(), group["n"].to_numpy(), list_rows(group["grams"]), percent)
                if edges:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*edges)], ["a", "b"])

    return dealt.repartition(*task).sortWithinPartitions(*task, "id").mapInArrow(compare, "a long, b long")


def similar_groups(texts: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose n-gram sets have a Jaccard similarity of at least ``percent`` / 100.

    ``texts`` has a unique long ``id`` and a ``text``; rows without an id are left
    out. Returns ``id``, ``n_shingles`` (size of its set) and ``component_id`` (the
    smallest id that links lead to, or its own). A text without words, or a null
    text, has an empty set and no links.
    """
    sets = stored(_shared_grams(texts, size), "gram-sets")
    able = sets.where((F.col("n") > 0) & (F.size("grams") >= _needed(F.col("n"), percent)))
    content = F.sort_array("grams")
    whole = F.when(F.size("grams") == F.col("n"), F.struct(F.xxhash64(F.lit(1), content), F.xxhash64(F.lit(2), content)))
    able = able.withColumn("whole", whole)
    equal = able.where("whole is not null").groupBy("whole").agg(F.min("id").alias("first"), F.count("*").alias("rows")).where("rows > 1")
    copies = stored(able.select("id", "whole").join(equal, "whole").where("id <> first").select("id", "first"), "equal-sets")
    ordered = F.sort_array(F.transform(F.arrays_zip("rows", "grams"), lambda g: F.struct(g["rows"].alias("rows"), g["grams"].alias("gram"))))
    single = stored(able.join(copies, "id", "left_anti").withColumn("ordered", ordered).drop("whole", "rows", "grams"), "single-sets")
    ties = _candidates(single, _boundary(single, percent), percent)
    tied = components(ties)
    blocks = tied.select("id", F.col("component").alias("block")).union(tied.select("component", "component").distinct())
    links = _compared(single, blocks, percent).union(copies.select("id", "first"))
    found = components(links)
    return (sets.select("id", F.col("n").alias("n_shingles")).join(found, "id", "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component_id")))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, on four-word shingles at a similarity of 0.85."""
    texts = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    return similar_groups(texts, 4, 85).withColumnRenamed("id", "doc_id")
