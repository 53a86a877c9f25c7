"""Resolve logical source names to landed Parquet copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paymatch.sources.manifest import source
from paymatch.sources.store import read_table


def source_path(root: str, name: str) -> str:
    """Path of the landed copy of ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{source(name).stem}.parquet"


def source_scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the landed copy of a source as it is; unknown names raise.

    A copy landed by this package is a versioned table and reads as its
    latest published version; any other Parquet folder reads as it is.
    """
    return read_table(spark, source_path(root, name))
