"""Pack tokenised documents into fixed-length sequences by minimum bin slack.

Only how many pieces have each length matters for the packing, and there are at
most as many lengths as a sequence has places. That histogram is small whatever
the corpus holds, so the combinations are worked out on it exactly. Each one
fills as many sequences as its lengths allow. The pieces then find their places
in parallel, by their rank among the pieces of their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paymatch.llm.storage import read_table, stored
from paymatch.llm.tokens import shared_encoder, tokenizer_json

END = np.array([1], "<u4").tobytes()
#: Pieces of one length are ranked in groups of about this many.
GROUP_ROWS = 50_000
#: Texts are encoded together up to this many characters.
BATCH_CHARACTERS = 1 << 20


def token_pieces(texts: DataFrame, capacity: int = 4096, tokenizer: str | None = None,
                 with_ids: bool = False) -> DataFrame:
    """Tokenise each ``text`` and cut what is longer than ``capacity``.

    Every text ends with id 1; a null text is that id alone. Returns ``id``,
    ``piece`` (from 0), ``start`` (ids before it), ``length``, ``ids_crc32`` and,
    if asked for, the ``ids`` themselves.
    """
    definition = texts.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition.value)
        for batch in batches:
            first = 0
            sizes = np.cumsum([len(t) if t else 0 for t in _strings(batch["text"])])
            while first < batch.num_rows:
                before = sizes[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(sizes, before + BATCH_CHARACTERS, side="right")))
                part = batch.slice(first, last - first)
                yield _cut(part["id"].to_pylist(), encoder.encode([t or "" for t in _strings(part["text"])]))
                first = last

    def _cut(ids: list, encoded: list[bytes]) -> pa.RecordBatch:
        rows = [(key, i, i * capacity, ids_of[4 * i * capacity:4 * (i + 1) * capacity])
                for key, ids_of in zip(ids, (e + END for e in encoded)) for i in range(-(-len(ids_of) // (4 * capacity)))]
        columns = [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int32()),
                   pa.array([r[2] for r in rows], pa.int64()), pa.array([len(r[3]) // 4 for r in rows], pa.int64()),
                   pa.array([zlib.crc32(r[3]) for r in rows], pa.int64())]
        if with_ids:
            borders = np.cumsum([0, *(len(r[3]) // 4 for r in rows)]).astype(np.int32)
            values = np.frombuffer(b"".join(r[3] for r in rows), "<u4").astype(np.int32)
            columns.append(pa.ListArray.from_arrays(pa.array(borders), pa.array(values)))
        return pa.RecordBatch.from_arrays(columns, names)

    names = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    schema = "id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return texts.select(F.col("id").cast("long").alias("id"), "text").mapInArrow(encode, schema)


def _strings(column: pa.Array) -> list[str | None]:
    return column.to_pylist()


def fullest(counts: dict[int, int], space: int) -> list[int]:
    """Lengths, each used at most as often as it is there, whose sum comes closest to ``space``.

    Bit ``s`` of ``sums`` says whether a combination of the lengths seen so far
    adds up to ``s``. Longer lengths come first, and the search ends as soon as
    the space can be filled whole.
    """
    sums, mask, taken = 1, (1 << (space + 1)) - 1, []
    for length in sorted((n for n, count in counts.items() if count and n <= space), reverse=True):
        left, times = min(counts[length], space // length), 1
        while left:
            times = min(times, left)
            taken.append((length, times, sums))
            sums |= (sums << (length * times)) & mask
            left -= times
            times *= 2
        if sums >> space & 1:
            break
    total, chosen = sums.bit_length() - 1, []
    for length, times, before in reversed(taken):
        if not before >> total & 1:
            total -= length * times
            chosen += [length] * times
    return chosen


def combinations(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Contents of the sequences as (lengths, number of sequences filled that way).

    Each combination holds the longest piece left and the set of others that
    leaves the least slack.
    """
    left, found = {n: c for n, c in counts.items() if c}, []
    while left:
        longest = max(left)
        rest = {**left, longest: left[longest] - 1}
        chosen = [longest, *fullest(rest, capacity - longest)]
        uses = {n: chosen.count(n) for n in set(chosen)}
        times = min(left[n] // used for n, used in uses.items())
        found.append((chosen, times))
        for n, used in uses.items():
            left[n] -= used * times
            if not left[n]:
                del left[n]
    return found


def places(found: list[tuple[list[int], int]]) -> dict[str, np.ndarray]:
    """For each length, ranges of ranks with the sequences and offsets they fill."""
    rows, used, sequence = [], {}, 0
    for lengths, times in found:
        offsets: dict[int, list[int]] = {}
        position = 0
        for n in lengths:
            offsets.setdefault(n, []).append(position)
            position += n
        for n, starts in offsets.items():
            for turn, start in enumerate(starts):
                rank = used.get(n, 0)
                rows.append((n, rank + turn * times, sequence, start))
            used[n] = used.get(n, 0) + times * len(starts)
        sequence += times
    rows.sort()
    table = np.array(rows, np.int64).reshape(-1, 4)
    return {"key": (table[:, 0] << 44) + table[:, 1], "sequence": table[:, 2], "offset": table[:, 3], "rank": table[:, 1]}


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces of at most ``capacity`` tokens.

    Needs ``id``, ``piece``, ``length`` and ``ids_crc32``; other columns stay. An
    empty table stays empty.
    """
    counts = {int(r["length"]): r["count"] for r in pieces.groupBy("length").count().collect()}
    table = places(combinations(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row = np.searchsorted(table["key"], (length.to_numpy(np.int64) << 44) + rank.to_numpy(np.int64), side="right") - 1
        return pd.DataFrame({"sequence_id": table["sequence"][row] + rank.to_numpy(np.int64) - table["rank"][row],
                             "offset": table["offset"][row]})

    groups = max(counts.values(), default=0) // GROUP_ROWS + 1
    grouped = pieces.withColumn("rank_group", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (grouped.groupBy("length", "rank_group").agg(F.count("*").alias("rows"))
              .select("length", "rank_group", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("ranks_before")))
    within = Window.partitionBy("length", "rank_group").orderBy("id", "piece", "ids_crc32")
    ranked = (grouped.withColumn("rank_within", F.row_number().over(within) - 1).join(starts, ["length", "rank_group"])
              .withColumn("place", place("length", F.col("ranks_before") + F.col("rank_within"))))
    return ranked.select(*(pieces[c] for c in pieces.columns), "place.sequence_id", "place.offset")


def pack_documents(documents: DataFrame, capacity: int = 4096, tokenizer: str | None = None) -> DataFrame:
    """Pieces of all documents with their place: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    pieces = stored(token_pieces(texts, capacity, tokenizer), "token-pieces")
    return pack_pieces(pieces, capacity).withColumnRenamed("id", "doc_id")


def packed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, root, "documents"))
