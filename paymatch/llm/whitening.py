"""Whiten embeddings along their principal components, from exact integer sums.

Entries become whole numbers, and every distinct vector counts once. Counts, sums
and products are exact at any size, so the covariance has no rounding error even
where the entries are large against their spread. Its eigenvalues come from the
exact characteristic polynomial.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymatch.llm.characteristic import characteristic_polynomial, largest_roots, null_vectors
from paymatch.llm.storage import read_table, stored

#: Entries are counted in 64ths.
STEPS = 64
#: Products of limbs of so many bits, over so many rows, are exact as doubles.
LIMB_BITS, CHUNK_ROWS = 20, 1 << 13


@dataclass
class Whitening:
    """Exact sums of the distinct vectors, and the components found from them."""

    count: int
    sums: list[int]
    components: np.ndarray
    values: np.ndarray
    explained: np.ndarray


def whole_entries(vector: Column) -> Column:
    """The entries in whole 64ths, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long"))


def _limbs(values: np.ndarray) -> list[np.ndarray]:
    """Whole numbers as sums of small ones times powers of ``2**LIMB_BITS``."""
    found = []
    while True:
        rest = (values >> LIMB_BITS) + (values >> (LIMB_BITS - 1) & 1)
        found.append((values - (rest << LIMB_BITS)).astype(float))
        if not rest.any():
            return found
        values = rest


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def exact_products(vectors: DataFrame, size: int) -> list[list[int]]:
    """Sums of all products of two entries over all rows; entry 0 is 1, so the count and the sums are included."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals: dict[int, np.ndarray] = {}
            for i in range(0, batch.num_rows, CHUNK_ROWS):
                limbs = _limbs(np.insert(_matrix(batch["entries"].slice(i, CHUNK_ROWS)), 0, 1, axis=1))
                for a, left in enumerate(limbs):
                    for b, right in enumerate(limbs):
                        totals[a + b] = totals.get(a + b, 0) + (left.T @ right).astype(np.int64)
            for shift, total in totals.items():
                yield pa.RecordBatch.from_arrays([pa.array(np.full(total.size, shift), pa.int32()), pa.array(np.arange(total.size), pa.int32()),
                                                  pa.array(total.ravel())], ["shift", "cell", "amount"])

    rows = vectors.mapInArrow(multiply, "shift int, cell int, amount long").where("amount <> 0")
    sums = rows.groupBy("shift", "cell").agg(F.sum(F.col("amount").cast("decimal(38,0)")).alias("amount")).collect()
    out = [[0] * (size + 1) for _ in range(size + 1)]
    for row in sums:
        out[row["cell"] // (size + 1)][row["cell"] % (size + 1)] += int(row["amount"]) << LIMB_BITS * row["shift"]
    return out


def fit_whitening(vectors: DataFrame, size: int, count: int = 16) -> Whitening:
    """Find up to ``count`` components of distinct vectors of ``size`` whole ``entries``.

    Directions without any spread are left out, as they cannot be scaled.
    """
    products = exact_products(vectors, size)
    n, sums = products[0][0], products[0][1:]
    scatter = [[n * products[i + 1][j + 1] - sums[i] * sums[j] for j in range(size)] for i in range(size)]
    trace = sum(scatter[i][i] for i in range(size))
    if not trace:
        return Whitening(n, sums, np.zeros((0, size)), np.zeros(0), np.zeros(0))
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), min(count, size))
    roots = [(top, below) for top, below in roots if top]
    values = np.array([top / (below * n * n) for top, below in roots])
    components = null_vectors(np.array([[x / (n * n) for x in row] for row in scatter]), values)
    return Whitening(n, sums, components, values, np.array([top / (below * trace) for top, below in roots]))


def _whitened(entries: np.ndarray, fit: Whitening) -> np.ndarray:
    # Whole parts of the means go first, so large means cost no digits.
    means = np.array([s // fit.count for s in fit.sums])
    parts = np.array([s % fit.count / fit.count for s in fit.sums])
    return ((entries - means) - parts) @ fit.components.T / np.sqrt(fit.values)


def _deviation(entries: np.ndarray, fit: Whitening) -> list[int]:
    """Squared distance from the mean times ``count`` squared, exact."""
    largest = fit.count * int(np.abs(entries).max(initial=0)) + max(map(abs, fit.sums), default=0)
    kind = np.int64 if largest ** 2 * max(1, len(fit.sums)) < 1 << 63 else object
    apart = entries.astype(kind) * fit.count - np.array(fit.sums, kind)
    return (apart * apart).sum(axis=1).tolist()


def _identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    width = len(fit.values) + 1

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = np.insert(_whitened(_matrix(batch["entries"]), fit), 0, 1, axis=1)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())], ["cell", "amount"])

    rows = vectors.mapInArrow(multiply, "cell int, amount double").groupBy("cell").agg(F.sum("amount").alias("amount")).collect()
    total = np.array([r["amount"] for r in sorted(rows)]).reshape(width, width) / fit.count
    covariance = total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:])
    return float(np.abs(covariance - np.eye(width - 1)).max())


def whiten(embeddings: DataFrame, count: int = 16) -> DataFrame:
    """Coordinates of every vector along the strongest components, each with unit variance.

    ``embeddings`` has an ``id`` and a ``vector``. Rows whose vector is null, empty
    or holds null or non-finite entries are left out, and so are vectors that are
    not as long as most (the longest of several lengths that are equally common).
    Distinct vectors count once when the components are fitted. Returns a row per
    vector: id, n (distinct vectors), deviation (exact decimal; null beyond 38
    digits), and a list ``whitened``, with lists ``explained`` (share of the whole
    variance) and the number ``identity_error``. The lists are empty if all
    vectors are equal.
    """
    good = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    usable = embeddings.select("id", "vector").where(F.col("vector").isNotNull() & (F.size("vector") > 0) & F.forall("vector", good))
    whole = usable.select("id", whole_entries(F.col("vector")).alias("entries"))
    lengths = whole.groupBy(F.size("entries").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = "id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    if lengths is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    whole = whole.where(F.size("entries") == lengths["size"])
    distinct = stored(whole.select("entries").distinct(), "distinct-vectors")
    fit = fit_whitening(distinct, lengths["size"], count)
    error = _identity_error(distinct, fit) if len(fit.values) else 0.0

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                entries = _matrix(batch["entries"])
                texts = [str(d) if d < 10 ** 38 else None for d in _deviation(entries, fit)]
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(texts, pa.string()), pa.array(list(_whitened(entries, fit)), pa.list_(pa.float64()))],
                                                 ["id", "deviation", "whitened"])

    return whole.mapInArrow(place, "id long, deviation string, whitened array<double>").select(
        "id", F.lit(fit.count).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened",
        F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first 16 whitened coordinates of every embedding, a row for each."""
    vectors = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = whiten(vectors)
    return found.select(F.col("id").alias("vec_id"), "n", F.expr("try_cast(deviation as bigint)").alias("deviation"), "explained", "identity_error",
                        F.posexplode("whitened").alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.element_at("explained", F.col("place") + 1).alias("explained"), "identity_error")
