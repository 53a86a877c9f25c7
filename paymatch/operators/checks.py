"""Declarative data checks. Each returns its violations; no rows means pass.

The unit of failure differs by kind: row checks (not-null, relationships,
range) return offending rows, value checks (unique, accepted values) return
one row per offending value with its count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_null_violation(col: str) -> Column:
    return F.col(col).isNull()


def between_violation(col: str, min_value=None, max_value=None) -> Column:
    """True when the value lies outside the inclusive bounds; NULL passes."""
    if min_value is None and max_value is None:
        raise ValueError("check_between needs at least one bound")
    inside = F.lit(True)
    if min_value is not None:
        inside = inside & (F.col(col) >= F.lit(min_value))
    if max_value is not None:
        inside = inside & (F.col(col) <= F.lit(max_value))
    return F.coalesce(~inside, F.lit(False))


def accepted_violation(col: str, values: Sequence) -> Column:
    """True for a non-NULL value outside the allowed set (exact comparison)."""
    return F.col(col).isNotNull() & ~F.col(col).isin(list(values))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL; empty text is not NULL."""
    return df.where(not_null_violation(col))


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Each non-NULL value of ``col`` seen in two or more rows, with ``n``."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no parent ``field``."""
    keys = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    return (child.where(F.col(col).isNotNull())
            .join(keys, child[col] == keys["__parent_key"], "left_anti"))


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Each distinct non-NULL value outside ``values``, with its row count ``n``."""
    return df.where(accepted_violation(col, values)).groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def check_between(df: DataFrame, col: str, min_value=None, max_value=None) -> DataFrame:
    """Rows whose ``col`` lies outside the inclusive bounds; NULL passes."""
    return df.where(between_violation(col, min_value, max_value))
