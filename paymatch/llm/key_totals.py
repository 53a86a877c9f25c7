"""Corpus-wide totals of the keys that blocks of texts hold.

A block is one row with the content of a few megabytes of text as packed arrays.
Its distinct keys go to the part of the corpus that their hash names, are added up
there with those of all other blocks, and the totals return to the block. Only keys
and totals travel, packed, so a key that every text holds costs a few bytes a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from paymatch.llm.groups import dealt_rows, gathered

#: Keys that one task adds up at a time.
PART_KEYS = 1_000_000
#: Text that makes up one block.
BLOCK_TEXT = 8 << 20


def packed(values: np.ndarray) -> bytes:
    """The values as compressed bytes."""
    raw = np.ascontiguousarray(values).tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The array that ``packed`` turned into bytes."""
    size = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], size, "zstd"), kind) if size else np.zeros(0, kind)


def block_numbers() -> Iterator[int]:
    """Numbers that no other task gives to its blocks."""
    number = TaskContext.get().partitionId() << 32
    while True:
        yield number
        number += 1


def with_totals(blocks: DataFrame, keys: int, entries: Callable[[dict], tuple[np.ndarray, np.ndarray]],
                finish: Callable[[dict, np.ndarray], dict], schema: pa.Schema) -> DataFrame:
    """Turn each block into ``finish(block, totals)``.

    ``entries(block)`` gives a block's distinct keys (evenly spread 64-bit hashes)
    and their counts, and ``totals`` holds the sum over all blocks for each of them.
    One of the blocks with a key gets its total negated, so that it can speak for
    all. ``keys`` is the number of entries of all blocks, from which the number of
    parts follows. ``blocks`` has a column ``block`` with a unique number.
    """
    parts = np.uint64(keys // PART_KEYS + 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                found, counts = entries(block)
                rows = dealt_rows((found % parts).astype(np.int64), {"keys": found, "counts": counts.astype(np.int64)})
                yield rows.append_column("block", pa.array([block["block"]] * rows.num_rows, pa.int64()))

    def add_up(group: pa.Table) -> pa.Table:
        found, counts = gathered(group, "keys", np.uint64), gathered(group, "counts")
        order = np.argsort(found, kind="stable")
        new = np.concatenate([[True], found[order[1:]] != found[order[:-1]]])
        totals = np.add.reduceat(counts[order], np.flatnonzero(new))[np.cumsum(new) - 1]
        answer = np.empty(len(found), np.int64)
        answer[order] = np.where(new, -totals, totals)
        ends = np.cumsum([len(k.as_py()) // 8 for k in group["keys"]])
        return pa.table({"block": group["block"], "part": group["part"],
                         "totals": pa.array([packed(t) for t in np.split(answer, ends[:-1])], pa.binary())})

    def complete(left: pa.Table, right: pa.Table) -> pa.Table:
        block = left.to_pylist()[0]
        found, _ = entries(block)
        totals = np.zeros(len(found), np.int64)
        if len(found):
            answers = right.sort_by("part")["totals"].to_pylist()
            totals[np.argsort(found % parts, kind="stable")] = np.concatenate([unpacked(t, np.int64) for t in answers])
        return pa.Table.from_pylist([finish(block, totals)], schema=schema)

    dealt = blocks.mapInArrow(deal, "part int, keys binary, counts binary, block long")
    answers = dealt.groupBy("part").applyInArrow(add_up, "block long, part int, totals binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(complete, from_arrow_schema(schema))

