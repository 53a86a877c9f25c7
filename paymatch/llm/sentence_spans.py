"""Find passages that repeat across documents as runs of whole sentences.

Every sentence starts a run and ends one: the shortest of at least two sentences
and fifteen words. So runs reach both ends of any repeated passage of that size.
Runs are hashed and joined over the whole corpus. The first place of a repeated
run stays, and its sentences are removed everywhere else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paymatch.llm.storage import read_table, stored
from paymatch.llm.words import byte_set, prefix_hashes, span_hashes, text_blocks, words_of

ENDS = byte_set(b".!?")


def sentence_runs(texts: DataFrame, sentences: int = 2, words: int = 15) -> DataFrame:
    """All runs of each ``text``: id, start, stop (characters, exclusive end) and a hash.

    A sentence ends with a word that closes in ``.``, ``!`` or ``?``, at a line
    break, or with the text. Case and the kind of blanks don't matter.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy(zero_copy_only=False)
            for block in text_blocks(batch["text"]):
                found = words_of(block)
                if not len(found.starts):
                    continue
                breaks = np.concatenate([[0], np.cumsum(block.data == 10)])
                last = ENDS[block.data[found.ends - 1]]
                last[:-1] |= breaks[found.starts[1:]] > breaks[found.ends[:-1]]
                last[found.first[1:][found.first[1:] > 0] - 1] = True
                closes = np.flatnonzero(last) + 1
                opens = np.concatenate([[0], closes[:-1]])
                reach = np.maximum(np.arange(len(opens)) + sentences - 1, np.searchsorted(closes, opens + words))
                order = np.arange(len(opens))
                back = np.minimum(order - sentences + 1, np.searchsorted(opens, closes - words, side="right") - 1)
                owner = np.searchsorted(found.first, opens, side="right") - 1
                begin, end = np.concatenate([order, back]), np.concatenate([reach, order])
                inside = (begin >= 0) & (end < len(closes))
                begin, end = begin[inside], end[inside]
                begin, end = np.divmod(np.unique((begin * len(opens) + end)[owner[begin] == owner[end]]), len(opens))
                a, b, owner = opens[begin], closes[end], owner[begin]
                characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
                before = characters[block.offsets[owner]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[block.first + owner]), pa.array((characters[found.starts[a]] - before).astype(np.int32)),
                     pa.array((characters[found.ends[b - 1]] - before).astype(np.int32)),
                     pa.array(span_hashes(prefix_hashes(found.hashes), a, b).view(np.int64))], ["id", "start", "stop", "run"])

    return texts.select(F.col("id").cast("long").alias("id"), "text").where("id is not null").mapInArrow(
        runs, "id long, start int, stop int, run long")


def repeated_spans(texts: DataFrame, sentences: int = 2, words: int = 15) -> DataFrame:
    """``id`` and ``spans`` (merged, in order) of the passages to remove; texts without any are left out."""
    runs = stored(sentence_runs(texts, sentences, words), "sentence-runs")
    # Stored before the join, so that adaptive execution can split the rows of a very common run.
    often = stored(runs.groupBy("run").agg(F.count("*").alias("rows"), F.min("id").alias("first_id"))
                   .where("rows > 1").drop("rows"), "common-runs")
    places = stored(runs.join(often, "run"), "repeated-runs")
    in_first = places.where("id = first_id")
    start = in_first.groupBy("run").agg(F.min("start").alias("first_start"))
    again = in_first.join(start, "run").where("start <> first_start")
    later = places.where("id <> first_id").unionByName(again.drop("first_start")).select("id", "start", "stop").distinct()
    in_text = Window.partitionBy("id").orderBy("start", "stop")
    reached = F.max("stop").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    islands = later.withColumn("fresh", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    merged = (islands.withColumn("island", F.sum("fresh").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("id", "island").agg(F.min("start").alias("start"), F.max("stop").alias("stop")))
    return merged.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the given spans; null spans leave it whole."""
    edges = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["stop"]))
    pieces = F.transform(edges, lambda stop, i: F.substring(
        text, stop + 1, F.coalesce(F.get(spans, i)["start"], F.length(text)) - stop))
    return F.when(spans.isNull(), text).otherwise(F.array_join(pieces, ""))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What to remove of every document: doc_id, n_removed characters, n_spans and the spans."""
    texts = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    spans = repeated_spans(texts)
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return (texts.select("id").join(spans, "id", "left")
            .select(F.col("id").alias("doc_id"), F.coalesce(length, F.lit(0)).alias("n_removed"),
                    F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"), "spans"))
