"""Versioned Parquet tables with atomic publishing.

A stored table is a folder holding immutable version folders and a publish
log::

    <table>/_versions/version=<id>/part-*.parquet   one complete copy per write
    <table>/_publish_log/part-*.parquet   one row per publish

Writing a new version never touches earlier files; publishing appends one
row to the log through Spark's job commit, so it is atomic on any file
system Spark writes to. Readers resolve the latest published version, so
they never see a mix of old and new rows, and a failed or unchecked write is
simply never published. The same log records merged batch ids, which makes
incremental merges idempotent. A table split into buckets names one folder for
each, so a merge writes the buckets it touches and keeps the others' files. An
append-only table publishes one part per batch instead, and readers take the
union of its published parts.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, MapType, StringType, StructField, StructType, TimestampNTZType

LOG_SCHEMA = StructType([
    StructField("version", StringType(), False),
    StructField("batch_id", StringType(), True),
    StructField("published_at", TimestampNTZType(), False),
    StructField("buckets", IntegerType(), False),
    StructField("folders", MapType(IntegerType(), StringType(), False), False),
])


def _log_path(table: str) -> str:
    return f"{table.rstrip('/')}/_publish_log"


def versions_path(table: str) -> str:
    """Where all versions lie. Other Parquet readers skip names with an underscore,
    so reading the table's own folder fails instead of mixing versions."""
    return f"{table.rstrip('/')}/_versions"


def version_path(table: str, version: str) -> str:
    return f"{versions_path(table)}/version={version}"


def new_version() -> str:
    """A fresh version id; ids sort in creation order."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table: str, version: str | None = None) -> str:
    """Write ``df`` as a new, unpublished version of ``table``; return its id."""
    version = version or new_version()
    df.write.mode("errorifexists").parquet(version_path(table, version))
    return version


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system Spark writes to."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).exists(hadoop_path)


def _read_log(spark: SparkSession, table: str) -> DataFrame | None:
    path = _log_path(table)
    if not _exists(spark, path):
        return None
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def publish(spark: SparkSession, table: str, version: str, batch_id: str | None = None,
            buckets: int = 1, folders: dict[int, str] | None = None) -> None:
    """Make ``version`` the one readers see, optionally recording a batch id.

    ``folders`` names the version folder of each of ``buckets`` buckets that has
    rows; without it the version is one whole copy.
    """
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = [(version, batch_id, now, buckets, folders or {0: version})]
    spark.createDataFrame(row, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log_path(table))


def last_publish(spark: SparkSession, table: str) -> Row | None:
    """The version, buckets and folders published last, or None if nothing was published."""
    log = _read_log(spark, table)
    if log is None:
        return None
    return log.agg(F.max_by(F.struct("version", "buckets", "folders"), F.struct("published_at", "version"))).first()[0]


def published_version(spark: SparkSession, table: str) -> str | None:
    """Id of the version published last, or None if nothing was published."""
    last = last_publish(spark, table)
    return last and last["version"]


def is_published_batch(spark: SparkSession, table: str, batch_id: str) -> bool:
    """Whether a publish of ``table`` already recorded ``batch_id``."""
    log = _read_log(spark, table)
    return log is not None and log.where(F.col("batch_id") == batch_id).limit(1).count() > 0


def relation_sql(spark: SparkSession, table: str) -> str:
    """SQL for the rows readers should see, choosing the version at each read."""
    if published_version(spark, table) is None:
        return f"parquet.`{table}`"
    latest = f"SELECT map_values(max_by(folders, struct(published_at, version))) FROM parquet.`{_log_path(table)}`"
    return f"(SELECT * FROM parquet.`{versions_path(table)}` WHERE array_contains(({latest}), version))"


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The latest published version of ``table``.

    A folder that is not a versioned table is read as plain Parquet, so the
    readers work on landed copies written by other tools too.
    """
    last = last_publish(spark, table)
    if last is None:
        return spark.read.parquet(table)
    return read_folders(spark, table, last["folders"].values())


def read_folders(spark: SparkSession, table: str, folders: Iterable[str]) -> DataFrame:
    """The rows of some version folders."""
    return spark.read.parquet(*[version_path(table, f) for f in sorted(folders)])


def append_part(df: DataFrame, table: str, batch_id: str) -> None:
    """Append ``df`` to an append-only table as one published part.

    A part written but not yet published (say, by a run that died) is never
    read; publishing records ``batch_id``, so a caller can skip a batch that
    was already appended.
    """
    spark = df.sparkSession
    publish(spark, table, write_version(df, table), batch_id)


def read_appended(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """Every published part of an append-only table, unioned."""
    log = _read_log(spark, table)
    versions = [] if log is None else [r["version"] for r in log.select("version").distinct().collect()]
    if not versions:
        if schema is None:
            raise FileNotFoundError(f"nothing appended to {table} yet")
        return spark.createDataFrame([], schema)
    return read_folders(spark, table, versions)


def store_table(df: DataFrame, table: str, batch_id: str | None = None) -> DataFrame:
    """Write ``df`` as a new version, publish it and return the stored rows."""
    spark = df.sparkSession
    version = write_version(df, table)
    publish(spark, table, version, batch_id)
    return spark.read.parquet(version_path(table, version))
