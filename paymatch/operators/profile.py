"""Table profiles: row count, column count and the columns holding NULLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_profile(df: DataFrame, table: str) -> DataFrame:
    """One row: ``table``, ``rows``, ``cols`` and ``null_columns``.

    A single aggregate over the table counts rows and NULLs per column, so
    profiling costs one scan. ``null_columns`` lists the columns with any
    NULL in column order, or ``(none)``.
    """
    cols = df.columns
    nulls = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)]
    agg = df.agg(F.count(F.lit(1)).alias("rows"), *nulls)
    names = F.concat_ws(", ", *[F.when(F.col(f"n{i}") > 0, F.lit(c)) for i, c in enumerate(cols)])
    return agg.select(
        F.lit(table).alias("table"),
        F.col("rows").cast("long").alias("rows"),
        F.lit(len(cols)).cast("long").alias("cols"),
        F.when(names == "", F.lit("(none)")).otherwise(names).alias("null_columns"),
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Profiles of several tables as one DataFrame, computed in one job."""
    profiles = [table_profile(df, name) for name, df in tables.items()]
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out
