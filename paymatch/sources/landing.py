"""Land raw CSV extracts as typed Parquet copies, profiling them in passing."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from paymatch.functions.concurrency import run_all
from paymatch.sources.csv import csv_scan_typed
from paymatch.sources.manifest import OPTIONAL_SOURCES, SOURCES, SourceTable
from paymatch.sources.store import publish, write_version

PROFILE_SCHEMA = StructType([
    StructField("table", StringType(), False),
    StructField("rows", LongType(), False),
    StructField("cols", LongType(), False),
    StructField("null_columns", StringType(), False),
])


class NothingLandedError(FileNotFoundError):
    """No manifest file was found in the raw folder."""


def raw_path(raw_dir: str, table: SourceTable) -> str:
    return f"{raw_dir.rstrip('/')}/{table.stem}.csv"


def landed_path(out_dir: str, table: SourceTable) -> str:
    return f"{out_dir.rstrip('/')}/{table.stem}.parquet"


def _read_if_present(spark: SparkSession, path: str, table: SourceTable) -> DataFrame | None:
    try:
        return csv_scan_typed(spark, path, table.timestamp_cols, table.types,
                              multi_line=table.free_text)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def land_table(df: DataFrame, path: str, name: str) -> tuple[str, int, int, str]:
    """Write ``df`` as the next landed version at ``path`` and profile it.

    The profile (rows and per-column NULL counts) is observed during the
    write itself, so landing reads the CSV once.
    """
    spark = df.sparkSession
    obs = Observation(f"profile_{uuid.uuid4().hex}")
    metrics = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    version = write_version(df.observe(obs, *metrics), path)
    publish(spark, path, version)
    seen = obs.get
    null_cols = [c for i, c in enumerate(df.columns) if seen[f"n{i}"] > 0]
    return name, int(seen["rows"]), len(df.columns), ", ".join(null_cols) or "(none)"


def land_raw_extracts(spark: SparkSession, raw_dir: str, out_dir: str,
                      manifest: dict[str, SourceTable] | None = None) -> DataFrame:
    """Land every manifest table found in ``raw_dir`` under ``out_dir``.

    Absent files are skipped; if none is present the job fails. Tables land
    as concurrent jobs. Returns one profile row per landed table:
    ``table, rows, cols, null_columns``.
    """
    manifest = manifest if manifest is not None else {**SOURCES, **OPTIONAL_SOURCES}
    found = [(name, table, _read_if_present(spark, raw_path(raw_dir, table), table))
             for name, table in manifest.items()]
    tasks = [lambda n=name, t=table, df=df: land_table(df, landed_path(out_dir, t), n)
             for name, table, df in found if df is not None]
    profiles = run_all(tasks)
    if not profiles:
        raise NothingLandedError(f"no manifest extract found in {raw_dir}")
    return spark.createDataFrame(profiles, PROFILE_SCHEMA)
