"""Alerts for orders that got no money in time, while receipts stream in.

A batch's receipts are reduced to the earliest one per order and appended to a table
of first receipts. Orders whose time ran out since the batch before are looked up there
once, and those without money in time raise an alert. A receipt that comes late but
shows payment in time withdraws it. Alerts are appended as events named by their batch,
so a batch that is replayed after a stop adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from paymatch.functions.times import ntz_lit
from paymatch.operators.receipts import LATEST, order_of_reference
from paymatch.sources.manifest import ANY_FILE_AGE
from paymatch.sources.store import append_part, is_published_batch, read_appended, read_table, store_table

_SEEN = "order_id string, received_at timestamp_ntz, batch long"
_EVENTS = "order_id string, event string, batch long"


def _orders_due(orders: DataFrame) -> DataFrame:
    placed = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min("ordered_at").alias("ordered_at"))
    return placed.withColumn("due_at", F.col("ordered_at") + F.expr(LATEST))


def _first_receipts(seen: DataFrame) -> DataFrame:
    return seen.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min("received_at").alias("first_received_at"))


def _standing(events: DataFrame) -> DataFrame:
    return events.groupBy("order_id").agg(F.bool_or(F.col("event") == "withdrawn").alias("over")).where("not over").select("order_id")


def _new_events(due: DataFrame, seen: DataFrame, events: DataFrame, batch: int) -> DataFrame:
    """Alerts that this batch raises or withdraws."""
    # The row without an order holds the latest time that a batch reached.
    times = seen.where(F.col("order_id").isNull()).agg(
        F.max("received_at").alias("now"), F.max(F.when(F.col("batch") < batch, F.col("received_at"))).alias("before")).first()
    expired = due.where((F.col("due_at") < ntz_lit(times["now"])) & (F.lit(times["before"] is None) | (F.col("due_at") >= ntz_lit(times["before"]))))
    first = _first_receipts(seen)
    in_time = F.coalesce(F.col("first_received_at") <= F.col("due_at"), F.lit(False))
    raised = expired.join(first, "order_id", "left").where(~in_time).select("order_id", F.lit("raised").alias("event"))
    came = _first_receipts(seen.where(F.col("batch") == batch))
    withdrawn = (came.join(due, "order_id").where(in_time).join(_standing(events), "order_id", "left_semi")
                 .select("order_id", F.lit("withdrawn").alias("event")))
    return raised.unionByName(withdrawn).withColumn("batch", F.lit(batch).cast("long"))


def start_unpaid_order_alerts(spark: SparkSession, receipts_dir: str, receipts_schema: StructType, orders: DataFrame, target: str,
                              checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start raising alerts at ``target`` from raw receipt files.

    ``orders`` are the staged headers, read whole when the job starts. Each order is due
    three days after its purchase; time is the latest ``received_at`` seen.
    """
    store_table(_orders_due(orders), f"{target}/orders_due")
    reader = spark.readStream.schema(receipts_schema).option("recursiveFileLookup", "true").option("maxFileAge", ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def raise_alerts(receipts: DataFrame, batch: int) -> None:
        session, tag = receipts.sparkSession, f"stream-{batch}"
        if is_published_batch(session, f"{target}/events", tag):
            return
        if not is_published_batch(session, f"{target}/first_receipts", tag):
            order = F.when(F.col("amount") > 0, order_of_reference(F.col("reference")))
            first = receipts.select(order.alias("order_id"), "received_at").where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min("received_at").alias("received_at"))
            latest = receipts.agg(F.max("received_at").alias("received_at")).select(F.lit(None).cast("string").alias("order_id"), "received_at")
            append_part(first.unionByName(latest).withColumn("batch", F.lit(batch).cast("long")), f"{target}/first_receipts", tag)
        seen = read_appended(session, f"{target}/first_receipts", _SEEN)
        events = read_appended(session, f"{target}/events", _EVENTS)
        append_part(_new_events(read_table(session, f"{target}/orders_due"), seen, events, batch), f"{target}/events", tag)

    writer = reader.parquet(receipts_dir).writeStream.option("checkpointLocation", checkpoint).foreachBatch(raise_alerts)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def standing_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The alerts that no receipt has withdrawn: order_id, ordered_at, due_at and first_received_at (NULL if none)."""
    standing = _standing(read_appended(spark, f"{target}/events", _EVENTS))
    first = _first_receipts(read_appended(spark, f"{target}/first_receipts", _SEEN))
    return (read_table(spark, f"{target}/orders_due").join(standing, "order_id", "left_semi").join(first, "order_id", "left")
            .select("order_id", "ordered_at", "due_at", "first_received_at"))
