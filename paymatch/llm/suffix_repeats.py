"""Remove byte strings of a given length that occur more than once in a corpus.

Strings of that length are matched by hash; no order of suffixes is built. Each
string gets two of three kinds of key, by its position modulo 3, so that any two
strings have one kind in common. Equal keys mark repeated strings.

Most strings are settled before that. Two equal strings share the piece of 64
bytes with the smallest hash in them, so a string whose piece occurs once is unique.
Neighbouring strings with the same piece form a run. Where the whole text of a run
occurs again, all its strings repeat, and one such run stands for the others when
keys are compared. Left to compare are runs that share a piece but not their whole
text, which is where repeated passages begin, end or differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymatch.llm.groups import dealt_rows, gathered, list_rows, repeated
from paymatch.llm.storage import read_table, stored
from paymatch.llm.words import mix, prefix_hashes, span_hashes, text_blocks

PIECE = 64
#: Low bits of a piece's sort key hold its position; longer texts are scanned in stretches.
POSITION_BITS = 26
STRETCH = 1 << 24
#: Keys of so much text are compared together.
PART_TEXT = 8 << 20
#: Strings that one task names and marks at a time.
LOT_STRINGS = 2_000_000
#: Ids sent to every task to pick out texts; more of them are joined by a shuffle.
BROADCAST_IDS = 1_000_000
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _join(a: np.ndarray, b: np.ndarray, c: np.ndarray, salt: int = 0) -> np.ndarray:
    """One name for three neighbouring parts."""
    return mix(a * _FACTORS[0] + b * _FACTORS[1] + c * _FACTORS[2] + np.uint64(salt))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _marked(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in any of the ranges."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def _string_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """First start, number of strings, piece hash and whole-text hash of each run that shares its smallest piece."""
    closed = _marked(len(data), np.maximum(offsets[1:] - length + 1, offsets[:-1]), offsets[1:])
    for begin in range(0, max(len(data) - length + 1, 0), STRETCH):
        part = data[begin:begin + STRETCH + length - 1]
        at = np.arange(len(part) - PIECE + 1)
        sums = prefix_hashes(part)
        hashes = span_hashes(sums, at, at + PIECE)
        keys = (hashes >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS)) | at.astype(np.uint64)
        piece = (_smallest(keys, length - PIECE + 1) & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)
        open_ = np.flatnonzero(~closed[begin:begin + len(piece)])
        if len(open_):
            turns = np.flatnonzero(np.concatenate([[True], (piece[open_[1:]] != piece[open_[:-1]]) | (np.diff(open_) > 1)]))
            counts = np.diff(np.append(turns, len(open_)))
            first = open_[turns]
            yield first + begin, counts, hashes[piece[first]], span_hashes(sums, first, first + counts - 1 + length)


def _runs_to_settle(texts: DataFrame, length: int, parts: int) -> DataFrame:
    """Per id the runs that repeat whole or must be sorted, packed by ``_packed``."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy(zero_copy_only=False)
            for block in text_blocks(batch["text"]):
                for start, count, piece, whole in _string_runs(block.data, block.offsets, length):
                    owner = np.searchsorted(block.offsets, start, side="right") - 1
                    yield dealt_rows((piece % np.uint64(parts)).astype(np.int64),
                                     {"piece": piece, "whole": whole, "id": ids[block.first + owner],
                                      "run": _packed(start - block.offsets[owner], count)})

    def settle(group: pa.Table) -> pa.Table:
        piece, whole, ids = gathered(group, "piece"), gathered(group, "whole"), gathered(group, "id")
        # The smallest id stands for equal runs: it is never a later copy of a text, and those are left out below.
        order = np.lexsort((ids, whole, piece))
        new_piece = np.concatenate([[True], piece[order[1:]] != piece[order[:-1]]])
        new_whole = np.concatenate([[True], whole[order[1:]] != whole[order[:-1]]]) | new_piece
        texts_of_piece = np.bincount(np.cumsum(new_piece) - 1, new_whole)[np.cumsum(new_piece) - 1]
        sort = np.zeros(len(piece), bool)
        sort[order] = new_whole & (texts_of_piece > 1)
        known = repeated(whole)
        told = sort | known
        return pa.table({"id": ids[told], "run": (gathered(group, "run") + 2 * known + sort)[told]})

    dealt = texts.mapInArrow(deal, "part int, piece binary, whole binary, id binary, run binary")
    return dealt.groupBy("part").applyInArrow(settle, "id long, run long").groupBy("id").agg(F.sort_array(F.collect_list("run")).alias("runs"))


def _packed(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A run's first start and number of strings, with room for two flags: repeats whole (2), to be sorted (1)."""
    return start * 1024 + count * 4


def _ranges(runs: np.ndarray, flag: int, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs that have a flag."""
    chosen = runs[(runs & flag) > 0]
    return chosen // 1024 + offset, chosen // 1024 + offset + chosen % 1024 // 4


def _blocks_of(lot: pa.Table) -> Iterator[tuple]:
    """Blocks of a lot in id order: ids, places of strings to sort, and ranges of strings known to repeat."""
    lot = lot.sort_by("id").combine_chunks()
    runs, ids = list_rows(lot["runs"]), lot["id"].to_numpy()
    for block in text_blocks(lot["text"].chunk(0)):
        joined = []
        for flag in (1, 2):
            found = [_ranges(runs[i], flag, offset) for i, offset in zip(range(block.first, block.last), block.offsets)]
            joined.append([np.concatenate(side) for side in zip(*found)])
        places = np.flatnonzero(_marked(len(block.data), *joined[0]))
        yield block, ids[block.first:block.last], places, joined[1]


def _prefixes(data: np.ndarray, turn: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash keys of the strings at ``places``, and the place of each key.

    ``turn`` is each place's position modulo 3 in its text. Places with 1 and 2
    have a key by their own name; 0 and 1 one by the next byte's; 0 and 2 one by
    that after. Every pair of positions has one kind in common.
    """
    inner, depth = length - 2, 1
    names = data.astype(np.uint64) + np.uint64(1)
    while 3 * depth <= inner:
        names = _join(names[:-2 * depth], names[depth:-depth], names[2 * depth:])
        depth *= 3
    middle, last = (inner - depth) // 2, inner - depth
    names = _join(names[:len(names) - last], names[middle:len(names) - last + middle], names[last:])
    byte = data.astype(np.uint64)
    own, one, two = places[turn != 0], places[turn != 2], places[turn != 1]
    keys = [_join(names[own], byte[own + inner], byte[own + inner + 1], 1),
            _join(byte[one], names[one + 1], byte[one + inner + 1], 2),
            _join(byte[two], byte[two + 1], names[two + 2], 3)]
    return np.concatenate(keys), np.concatenate([own, one, two])


def _keys_of(lot: pa.Table, length: int) -> Iterator[tuple]:
    """Blocks of a lot with their ids, sort keys, the place of each key, and ranges known to repeat."""
    for block, ids, places, known in _blocks_of(lot):
        keys = np.zeros(0, np.uint64), places
        if len(places):
            begin = block.offsets[np.searchsorted(block.offsets, places, side="right") - 1]
            keys = _prefixes(block.data, (places - begin) % 3, places, length)
        yield block, ids, *keys, known


def remove_repeats(texts: DataFrame, length: int = 200) -> DataFrame:
    """Cut every string of ``length`` bytes that also starts anywhere else, in any text.

    ``texts`` has a unique long ``id`` and a ``text``; a null text is empty, and
    rows without an id are left out. Overlapping strings count, and all are judged
    on the input. Returns id, n_bytes, n_removed, n_spans (removed runs), ``kept``
    (the remaining bytes; null where nothing was cut) and ``kept_text`` (the same
    without characters that were cut in half).
    """
    if not PIECE < length < PIECE + 256:
        raise ValueError(f"length must lie between {PIECE} and {PIECE + 256}")
    texts = texts.select(F.col("id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text")).where("id is not null")
    heads = stored(texts.select("id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("digest")), "text-heads")
    parts = (heads.agg(F.sum("n_bytes")).first()[0] or 0) // PART_TEXT + 1
    equal = heads.where(F.col("n_bytes") >= length).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("rows")).where("rows > 1")
    copies = stored(heads.join(equal, "digest").select("id", "first"), "equal-texts")
    runs = stored(_runs_to_settle(texts, length, parts).join(copies.where("id <> first"), "id", "left_anti"), "possible-repeats")
    totals = runs.agg(F.count("*"), F.sum(F.aggregate("runs", F.lit(0).cast("long"), lambda total, r: total + (r % 2) * (r % 1024)))).first()
    ids = runs.select("id")
    chosen = texts.join(F.broadcast(ids) if totals[0] <= BROADCAST_IDS else ids, "id", "left_semi")
    lots = max(parts, (totals[1] or 0) // (4 * LOT_STRINGS))
    held = stored(chosen.join(runs, "id").withColumn("lot", F.pmod(F.xxhash64("id"), F.lit(lots)).cast("int")), "texts-with-repeats")

    def deal(lot: pa.Table) -> pa.Table:
        keys = np.concatenate([np.zeros(0, np.uint64), *(found[2] for found in _keys_of(lot, length))])
        rows = pa.Table.from_batches([dealt_rows((keys % np.uint64(parts)).astype(np.int64), {"keys": keys})])
        return rows.append_column("lot", pa.array(np.full(rows.num_rows, lot["lot"][0].as_py(), np.int32)))

    def compare(group: pa.Table) -> pa.Table:
        often, sizes = repeated(gathered(group, "keys")), [len(k.as_py()) // 8 for k in group["keys"]]
        bits = [np.packbits(piece).tobytes() for piece in np.split(often, np.cumsum(sizes)[:-1])]
        return pa.table({"lot": group["lot"], "part": group["part"], "bits": pa.array(bits, pa.binary())})

    def cut(lot: pa.Table, answers: pa.Table) -> pa.Table:
        found = list(_keys_of(lot, length))
        keys = np.concatenate([np.zeros(0, np.uint64), *(f[2] for f in found)])
        part = (keys % np.uint64(parts)).astype(np.int64)
        order, often = np.argsort(part, kind="stable"), np.zeros(len(keys), bool)
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        for p, bits in zip(answers["part"].to_pylist(), answers["bits"].to_pylist()):
            own = order[cuts[p]:cuts[p + 1]]
            often[own] = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(own))
        rows, done = [], 0
        for block, ids_, _, places, (first, last) in found:
            starts = np.unique(places[often[done:done + len(places)]])
            done += len(places)
            gone = _marked(len(block.data), np.concatenate([starts, first]), np.concatenate([starts + length, last - 1 + length]))
            for id_, a, b in zip(ids_, block.offsets[:-1], block.offsets[1:]):
                if (own := gone[a:b]).any():
                    left = block.data[a:b][~own].tobytes()
                    spans = int(own[0]) + int((own[1:] & ~own[:-1]).sum())
                    rows.append((id_, int(own.sum()), spans, left, left.decode("utf-8", "ignore")))
        columns = zip(*rows) if rows else [[]] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.binary(), pa.string()])],
                        ["id", "n_removed", "n_spans", "kept", "kept_text"])

    dealt = held.groupBy("lot").applyInArrow(deal, "part int, keys binary, lot int")
    answers = dealt.groupBy("part").applyInArrow(compare, "lot int, part int, bits binary")
    removed = held.groupBy("lot").cogroup(answers.groupBy("lot")).applyInArrow(
        cut, "id long, n_removed long, n_spans long, kept binary, kept_text string")
    whole = copies.select("id", F.lit(True).alias("copied"))
    joined = heads.join(whole, "id", "left").join(removed, "id", "left")
    copied = F.coalesce("copied", F.lit(False))
    return joined.select("id", "n_bytes", "digest",
                         F.when(copied, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
                         F.when(copied, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
                         F.when(copied, F.lit(b"")).otherwise(F.col("kept")).alias("kept"),
                         F.when(copied, "").otherwise(F.col("kept_text")).alias("kept_text"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document once repeated strings of 200 bytes are cut."""
    texts = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    return remove_repeats(texts).select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                                        F.when(F.col("kept").isNull(), F.col("digest")).otherwise(F.sha2("kept", 256)).alias("kept_sha256"))
