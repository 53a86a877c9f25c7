"""Distinct people in any span of months, from one stored summary per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The summaries' standard error is 0.4%; each takes up to 64 KB.
SKETCH_BITS = 16


def monthly_buyers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """A mergeable summary of the people who bought in each month: ``month`` and ``people``."""
    people = customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    bought = orders.select("customer_id", F.trunc("ordered_at", "month").alias("month")).join(people, "customer_id")
    return bought.groupBy("month").agg(F.hll_sketch_agg("customer_unique_id", F.lit(SKETCH_BITS)).alias("people"))


def buyers_by_period(summaries: DataFrame) -> DataFrame:
    """The number of distinct people for every pair of a first and a last month.

    Reads only the monthly summaries. A span's summary is that of the span before it
    merged with one more month, so the work is one merge per span.
    """
    ends = summaries.agg(F.min("month").alias("first"), F.max("month").alias("last")).where(F.col("first").isNotNull())
    step = F.expr("INTERVAL 1 MONTH")
    spans = (ends.select("last", F.explode(F.sequence("first", "last", step)).alias("start"))
             .select("start", F.explode(F.sequence("start", "last", step)).alias("month")))
    until = Window.partitionBy("start").orderBy("month")
    merged = spans.join(summaries, "month", "left").withColumn("merged", F.hll_union_agg("people").over(until))
    people = F.coalesce(F.hll_sketch_estimate("merged"), F.lit(0)).cast("double")
    return merged.select(F.date_format("start", "yyyy-MM").alias("from_month"), F.date_format("month", "yyyy-MM").alias("to_month"), people.alias("people"))
