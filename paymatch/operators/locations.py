"""Where each person lived over time, from the buyer records of their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOCATION = ("zip_code_prefix", "city", "state")


def _moves(records: DataFrame, *keys: str) -> DataFrame:
    """The records whose location differs from the one before, within ``keys``."""
    before = F.lag("location").over(Window.partitionBy(*keys).orderBy("valid_from"))
    return records.withColumn("before", before).where(~F.col("location").eqNullSafe(F.col("before"))).drop("before")


def customer_location_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per person and unbroken stay in one location, in time order.

    A buyer record holds from the purchase it was written with. Of several
    records at one time, the one with the greatest ``customer_id`` counts. A
    stay ends when the next begins; the last one is current. Records without a
    person or a header are left out.

    Stays are found within each month first, so only a person's moves, not all
    their purchases, come together in one task.
    """
    records = customers.where(F.col("customer_unique_id").isNotNull()).join(
        orders.select("customer_id", F.col("ordered_at").alias("valid_from")), "customer_id")
    latest = F.max(F.struct("customer_id", F.struct(*LOCATION).alias("location"))).getField("location")
    by_month = records.withColumn("month", F.trunc("valid_from", "month")).repartition("customer_unique_id", "month")
    placed = by_month.groupBy("customer_unique_id", "month", "valid_from").agg(latest.alias("location"))
    moves = _moves(_moves(placed, "customer_unique_id", "month"), "customer_unique_id")
    until = F.lead("valid_from").over(Window.partitionBy("customer_unique_id").orderBy("valid_from"))
    return moves.withColumn("valid_to", until).select(
        "customer_unique_id", "location.*", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))
