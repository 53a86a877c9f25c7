"""Source freshness: how old is the newest event of each source."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymatch.functions.times import ntz_lit
from paymatch.sources.tables import source_scan

# Each source and the column that dates its newest event (None: no clock).
FRESHNESS_COLUMNS: dict[str, str | None] = {
    "shop_orders": "order_purchase_timestamp",
    "order_payments": None,
    "order_reviews": "review_answer_timestamp",
}


def source_freshness(spark: SparkSession, root: str, now: dt.datetime | None = None,
                     warn_after: dt.timedelta = dt.timedelta(hours=24),
                     error_after: dt.timedelta = dt.timedelta(hours=48),
                     columns: dict[str, str | None] | None = None) -> DataFrame:
    """``(source, latest_at, age_hours, status)`` per source.

    ``status`` is ``error`` past ``error_after``, ``warn`` past ``warn_after``,
    otherwise ``pass``; a source without a time column is ``unknown``.
    ``now`` defaults to the current UTC time.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    parts = []
    for name, col in (columns or FRESHNESS_COLUMNS).items():
        df = source_scan(spark, root, name)
        latest = F.max(col) if col else F.lit(None).cast("timestamp_ntz")
        parts.append(df.agg(F.lit(name).alias("source"), latest.cast("timestamp_ntz").alias("latest_at")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    micros = F.timestamp_diff("MICROSECOND", F.col("latest_at"), ntz_lit(now))
    age = (micros / 3.6e9).cast("double")
    status = (F.when(F.col("latest_at").isNull(), "unknown")
              .when(F.col("age_hours") > error_after.total_seconds() / 3600, "error")
              .when(F.col("age_hours") > warn_after.total_seconds() / 3600, "warn")
              .otherwise("pass"))
    return out.withColumn("age_hours", age).withColumn("status", status)
