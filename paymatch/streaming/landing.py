"""Land raw CSV files as they arrive, each exactly once.

A file stream source tracks which files were seen; it reads file names only
(the binary source never loads contents that are not selected), and its
checkpoint records each micro-batch's files. Every micro-batch then parses
its files with the same header-bound rules as batch landing and appends
them to the landed table as one published part tagged with the batch id. A
batch replayed after a stop is recognised by its tag and skipped, and a part
whose publish never happened is never read, so no file lands twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paymatch.sources.csv import csv_scan_typed
from paymatch.sources.manifest import ANY_FILE_AGE, SourceTable
from paymatch.sources.store import append_part, is_published_batch, read_appended

DEFAULT_FILES_PER_BATCH = 1000
# The fixed schema of Spark's binary file source; only ``path`` is read.
BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def landed_rows(spark: SparkSession, table: SourceTable, out_dir: str) -> DataFrame:
    """All rows landed so far, with the table's known columns and types."""
    ddl = ", ".join(f"`{c}` {t}" for c, t in table.columns)
    return read_appended(spark, out_dir, ddl)


def start_incremental_landing(spark: SparkSession, table: SourceTable, in_dir: str,
                              out_dir: str, checkpoint: str, available_now: bool = True,
                              max_files_per_trigger: int = DEFAULT_FILES_PER_BATCH) -> StreamingQuery:
    """Start landing new ``*.csv`` files of ``table`` from ``in_dir`` into ``out_dir``.

    Columns bind by header name; the table's known columns are kept, in
    order, with their declared types. A file that lacks one of them stops the job
    before any row of its batch lands; an empty file adds nothing. A batch names at most
    ``max_files_per_trigger`` files, which bounds what reaches the driver.
    With ``available_now`` the query stops once every file present at start
    is landed.
    """
    files = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
             .option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.csv")
             .option("maxFileAge", ANY_FILE_AGE)
             .option("maxFilesPerTrigger", str(max_files_per_trigger))
             .load(in_dir)
             .select("path"))
    names = [c for c, _ in table.columns]

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        tag = f"files-{batch_id}"
        session = batch.sparkSession
        paths = sorted(r["path"] for r in batch.collect())
        if not paths or is_published_batch(session, out_dir, tag):
            return
        rows = csv_scan_typed(session, paths, table.timestamp_cols, table.types,
                              multi_line=table.free_text, required=names)
        if rows.columns:
            append_part(rows.select(*[F.col(c) for c in names]), out_dir, tag)

    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
