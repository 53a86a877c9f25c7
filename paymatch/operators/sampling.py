"""Referentially coherent sampling of orders and everything they reference.

The draw ranks rows by a seeded 64-bit hash of their content, so it is the
same for any partitioning and survives task retries, unlike a random
generator. The hash range is narrowed with bounded histograms before the
final top-k, so no task ever holds more than a bounded number of
candidates, however large the table or the draw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


TOP_K_LIMIT = 100_000  # sampled key sets up to this size are broadcast
CANDIDATE_LIMIT = 1_000_000  # rows a final top-k may draw from
_BUCKET_BITS = 16


def _rank_hash(df: DataFrame, seed: int):
    return F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in df.columns])


def _ordered(df: DataFrame, n: int) -> DataFrame:
    keys = [F.asc("__h")] + [F.asc_nulls_last(f"`{c}`") for c in df.columns if c != "__h"]
    return df.orderBy(*keys).limit(n)


def sample_orders(orders: DataFrame, n: int = 2000, seed: int = 42,
                  candidate_limit: int | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows of ``orders``, seeded, without replacement.

    Rows rank by a seeded hash of their content; the draw is the ``n``
    lowest. A top-k merges up to ``n`` rows from every partition in one task,
    so the hash range is first narrowed: a histogram over the next 16 bits
    of the hash (at most 65,536 counts reach the driver) finds the bucket
    holding the ``n``-th row; lower buckets are taken whole and only the
    boundary bucket is searched further, until at most ``candidate_limit``
    rows remain for the final top-k. Repeated input rows are separate rows
    and may both be drawn; the same seed and table give the same rows
    whatever the partitioning.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    limit = CANDIDATE_LIMIT if candidate_limit is None else candidate_limit
    cols = orders.columns
    hashed = orders.withColumn("__h", _rank_hash(orders, seed))
    kept = None
    pending, need, shift = hashed, n, 64
    while shift > 0 and need > 0:
        shift -= _BUCKET_BITS
        # An arithmetic shift keeps the signed order of the hash.
        bucket = F.shiftright(F.col("__h"), shift)
        hist = pending.groupBy(bucket.alias("b")).count().orderBy("b").collect()
        total = sum(r["count"] for r in hist)
        if total <= need:  # everything still in question is drawn
            return orders if kept is None else kept.unionByName(pending).select(*cols)
        if total <= limit and shift == 64 - _BUCKET_BITS:
            break  # small enough to rank directly
        seen, boundary = 0, None
        for row in hist:
            if seen + row["count"] >= need:
                boundary, inside = row["b"], row["count"]
                break
            seen += row["count"]
        lower = pending.where(bucket < F.lit(boundary))
        kept = lower if kept is None else kept.unionByName(lower)
        pending = pending.where(bucket == F.lit(boundary))
        need -= seen
        if inside <= limit:
            break
    drawn = _ordered(pending, need) if need > 0 else pending.where(F.lit(False))
    if kept is not None:
        drawn = kept.unionByName(drawn)
    return drawn.select(*cols)


def sample_children(child: DataFrame, sampled: DataFrame, key: str = "order_id",
                    sampled_rows: int | None = None) -> DataFrame:
    """Child rows whose non-NULL ``key`` is among the sampled keys, unchanged.

    A key sampled twice does not double its children (semi-join). The key
    set is broadcast when its size is bounded by the draw.
    """
    keys = sampled.select(F.col(key).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    if sampled_rows is not None and sampled_rows <= TOP_K_LIMIT:
        keys = F.broadcast(keys)
    return child.join(keys, child[key] == keys["__key"], "left_semi")


def sample_parents(parent: DataFrame, referrer: DataFrame | None, parent_key: str,
                   ref_key: str | None = None) -> DataFrame:
    """Parent rows named by ``referrer``; the whole parent if there is none."""
    if referrer is None:
        return parent
    ref_key = ref_key or parent_key
    keys = referrer.select(F.col(ref_key).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    return parent.join(keys, parent[parent_key] == keys["__key"], "left_semi")
