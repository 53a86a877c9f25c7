"""Read sorted groups out of a partition's Arrow batches, one at a time."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """One table per run of rows with equal ``keys`` (whole numbers), across batch borders."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch[k].to_numpy(zero_copy_only=False) for k in keys])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:]):
            key = tuple(values[:, start])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def list_rows(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The rows of a list column as numpy arrays."""
    rows = []
    for chunk in column.chunks:
        values, offsets = chunk.values.to_numpy(zero_copy_only=False), chunk.offsets.to_numpy()
        rows += [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
    return rows


def dealt_rows(part: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Values grouped by ``part``: one row for each part, holding its values as bytes.

    Packed this way, values cost Spark's shuffle no more than their own size.
    """
    order = np.argsort(part, kind="stable")
    full, first = np.unique(part[order], return_index=True)
    cuts = np.append(first, len(part))
    packed = {name: values[order] for name, values in columns.items()}
    return pa.RecordBatch.from_arrays(
        [pa.array(full, pa.int32()), *(pa.array([v[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()) for v in packed.values())],
        ["part", *columns])


def gathered(group: pa.Table, name: str, kind: type = np.int64) -> np.ndarray:
    """All values of a packed column of a group, in row order."""
    return np.frombuffer(b"".join(v for v in group[name].to_pylist() if v), kind)


def repeated(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(values)
    same = values[order[1:]] == values[order[:-1]]
    found = np.zeros(len(values), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found
