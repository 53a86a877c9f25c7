"""Near-duplicate vectors by randomised-rotation binary codes.

Each vector is normalised, rotated at random and kept as the signs of its
coordinates, with a correction factor: the inner product of the vector and its
own code. Dividing by that factor makes the inner product of a code and another
vector an unbiased estimate of the cosine, and the factor also bounds its error.
Only pairs whose upper bound reaches the threshold are computed exactly.

Pairs come from bands: runs of sign bits of several rotations. Vectors that agree
in a whole band meet in one bucket. A band's bits grow with the number of vectors,
so that buckets of unrelated vectors stay small, and the number of bands follows
from the wanted recall. At a cosine of 0.95 one bit agrees with a chance of 0.9,
so 12 bits do with 0.28, and at least one of 22 such bands with 0.999.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from paymatch.llm.components import components
from paymatch.llm.groups import list_rows, sorted_groups
from paymatch.llm.storage import read_table, stored

#: Unrelated vectors that share a bucket, on average.
BUCKET_ROWS = 16
#: Fewest and most bits of a band.
BAND_BITS = (8, 31)
#: A bucket is compared in slices of about this many vectors.
SLICE_ROWS = 4096
#: Rows of one slice compared at once.
BLOCK_ROWS = 512
#: Standard errors that a cosine may lie above its estimate.
CONFIDENCE = 4.0


def band_layout(rows: int, threshold: float, recall: float) -> tuple[int, int]:
    """Bands, and bits of each, that find a pair at the threshold with a chance of ``recall``."""
    bits = min(max(math.ceil(math.log2(max(rows, 1) / BUCKET_ROWS)), BAND_BITS[0]), BAND_BITS[1])
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return math.ceil(math.log(1 - recall) / math.log(1 - agree)), bits


@lru_cache(maxsize=16)
def rotations(dimension: int, count: int, seed: int = 11) -> np.ndarray:
    """``count`` random orthogonal matrices side by side, the same on every machine."""
    random = np.random.default_rng(seed)
    return np.hstack([np.linalg.qr(random.standard_normal((dimension, dimension)))[0] for _ in range(count)])


def band_keys(unit: np.ndarray, bands: int, bits: int) -> np.ndarray:
    """The bits of each band as a whole number, a column per band."""
    dimension = unit.shape[1]
    signs = unit @ rotations(dimension, -(-bands * bits // dimension))[:, :bands * bits] > 0
    return signs.reshape(len(unit), bands, bits) @ (1 << np.arange(bits, dtype=np.int64))


def _units(vectors: np.ndarray) -> np.ndarray:
    values = vectors.astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values ** 2).sum(axis=1, keepdims=True))


def _by_dimension(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors of each dimension in a batch."""
    rows = list_rows(pa.chunked_array([batch["embedding"]]))
    lengths = np.array([len(r) for r in rows])
    for dimension in np.unique(lengths):
        chosen = np.flatnonzero(lengths == dimension)
        yield chosen, np.stack([rows[i] for i in chosen])


def _encode(bands: int, bits: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, vectors in _by_dimension(batch) if batch.num_rows else ():
                unit = _units(vectors)
                turned = unit @ rotations(unit.shape[1], 1)
                factors = np.abs(turned).sum(axis=1) / np.sqrt(unit.shape[1])
                codes = [np.packbits(row).tobytes() for row in turned > 0]
                chosen = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [chosen["id"], chosen["copies"], chosen["embedding"], pa.array(codes), pa.array(factors),
                     pa.array(list(band_keys(unit, bands, bits).astype(np.int32)), pa.list_(pa.int32()))],
                    ["id", "copies", "embedding", "code", "factor", "keys"])
    return encode


def _pairs(group: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all linked pairs of a bucket, each once."""
    unit = _units(np.stack(list_rows(group["embedding"])))
    dimension, factors = unit.shape[1], group["factor"].to_numpy()
    signs = np.unpackbits(np.frombuffer(b"".join(group["code"].to_pylist()), np.uint8).reshape(len(unit), -1), axis=1)
    codes = (2.0 * signs[:, :dimension] - 1) / np.sqrt(dimension)
    turned = unit @ rotations(dimension, 1)
    slack = CONFIDENCE * np.sqrt(np.maximum(1 / factors ** 2 - 1, 0) / max(dimension - 1, 1))
    side, apart = group["own"].to_numpy(), group["low"][0].as_py() != group["high"][0].as_py()
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first in range(0, len(unit), BLOCK_ROWS):
        estimate = codes[first:first + BLOCK_ROWS] @ turned[first:].T / factors[first:first + BLOCK_ROWS, None]
        a, b = np.nonzero(estimate + slack[first:first + BLOCK_ROWS, None] >= threshold)
        keep = a < b
        a, b = a[keep] + first, b[keep] + first
        if apart:
            a, b = a[side[a] != side[b]], b[side[a] != side[b]]
        for part in range(0, len(a), 1 << 18):
            i, j = a[part:part + (1 << 18)], b[part:part + (1 << 18)]
            close = np.einsum("ij,ij->i", unit[i], unit[j]) >= threshold
            left.append(i[close])
            right.append(j[close])
    return np.concatenate(left), np.concatenate(right)


def _compare(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["dimension", "band", "key", "low", "high"]):
            if group.num_rows < 2:
                continue
            a, b = _pairs(group, threshold)
            if not len(a):
                continue
            ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
            keys = np.stack(list_rows(group["keys"]))
            root = np.arange(len(ids))
            while True:
                before = root.copy()
                np.minimum.at(root, a, root[b])
                np.minimum.at(root, b, root[a])
                root = root[root]
                if (root == before).all():
                    break
            fresh = np.concatenate([~(keys[a[p:p + 65536]] == keys[b[p:p + 65536]]).any(axis=1) for p in range(0, len(a), 65536)])
            a, b = a[fresh], b[fresh]
            links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            told = np.flatnonzero((links > 0) | (root != np.arange(len(ids))))
            yield pa.RecordBatch.from_arrays([pa.array(ids[told]), pa.array(ids[root[told]]), pa.array(links[told].astype(np.int64))],
                                             ["a", "b", "links"])
    return compare


def near_vectors(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.999) -> DataFrame:
    """Links between vectors with a cosine of at least ``threshold``.

    ``vectors`` has a unique long ``id`` and an ``embedding`` (array of numbers).
    Returns ``id``, ``n_links`` (other vectors linked directly) and ``component_id``
    (smallest id that links lead to, or its own). Vectors that are null, empty,
    all zero, or hold a null or non-finite number link with nothing; so do
    vectors of different dimensions. Equal vectors are compared as one. A pair right
    at the threshold is found with a chance of ``recall``, closer ones more surely.
    """
    kind = "array<float>" if vectors.schema["embedding"].dataType == ArrayType(FloatType()) else "array<double>"
    vectors = vectors.select("id", F.col("embedding").cast(kind).alias("embedding")).where("id is not null")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(finite & F.exists("embedding", lambda x: x != 0))
    same = stored(usable.groupBy("embedding").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "distinct-vectors")
    named = usable.join(same, "embedding").select("id", "first", "copies")
    bands, bits = band_layout(same.count(), threshold, recall)
    encoded = stored(same.select(F.col("first").alias("id"), "copies", "embedding").mapInArrow(
        _encode(bands, bits), f"id long, copies long, embedding {kind}, code binary, factor double, keys array<int>"), "vector-codes")
    spread = (encoded.select("*", F.size("embedding").alias("dimension"), F.posexplode("keys").alias("band", "key"))
              .withColumn("keys", F.slice("keys", 1, F.col("band"))))  # earlier bands tell which pairs have met before
    bucket = ["dimension", "band", "key"]
    large = spread.groupBy(*bucket).agg(F.count("*").alias("rows")).where("rows > 1")
    slices = large.select(*bucket, (F.col("rows") / SLICE_ROWS + 1).cast("int").alias("slices"))
    dealt = (spread.join(slices, bucket).withColumn("own", F.pmod(F.xxhash64("id"), F.col("slices")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
             .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other", "slices"))
    task = [*bucket, "low", "high"]
    found = stored(dealt.repartition(*task).sortWithinPartitions(*task, "id").mapInArrow(_compare(threshold), "a long, b long, links long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    groups = components(found).withColumnRenamed("id", "first")
    linked = named.join(counts, "first", "left").join(groups, "first", "left").select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    return (vectors.select("id").join(linked, "id", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")))


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings; the smallest id of each group is kept."""
    vectors = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), "embedding")
    return near_vectors(vectors).select(F.col("id").alias("vec_id"), "n_links", "component_id",
                                        (F.col("id") == F.col("component_id")).alias("kept"))
