"""Look up the state that was valid at the time of an event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def valid_at(events: DataFrame, states: DataFrame, key: str, time: str, since: str) -> DataFrame:
    """The events with the columns of the latest state of their ``key`` that began by then.

    A state holds from ``since`` on; at one time it comes before the event. The other
    columns of ``states`` are added, NULL where no state had begun. There must be one
    state per key and time.

    Events and states are sorted together instead of being joined by a range. They meet
    per key and month; what was valid when a month began is carried over from the
    months before, so a key with very many events is spread over its months.
    """
    added = [c for c in states.columns if c not in (key, since)]
    held = F.struct(*added)
    month = lambda column: F.trunc(column, "month").alias("__month")
    begun = states.where(F.col(key).isNotNull()).select(
        key, F.col(since).alias("__time"), month(since), held.alias("__state"), F.lit(None).cast(events.schema).alias("__event"))
    happened = events.where(F.col(key).isNotNull()).select(
        key, F.col(time).alias("__time"), month(time), F.lit(None).cast(begun.schema["__state"].dataType).alias("__state"),
        F.struct(*events.columns).alias("__event"))
    both = begun.unionByName(happened)
    ends = both.groupBy(key, "__month").agg(F.max(F.when(F.col("__state").isNotNull(), F.struct("__time", "__state"))).alias("__last"))
    before = Window.partitionBy(key).orderBy("__month").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(key, "__month", F.last("__last", ignorenulls=True).over(before)["__state"].alias("__carried"))
    until = Window.partitionBy(key, "__month").orderBy("__time", F.col("__event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    within = both.withColumn("__state", F.last("__state", ignorenulls=True).over(until)).where(F.col("__event").isNotNull())
    found = within.join(carried, [key, "__month"]).select("__event.*", F.coalesce("__state", "__carried").alias("__state"))
    nobody = events.where(F.col(key).isNull()).withColumn("__state", F.lit(None).cast(begun.schema["__state"].dataType))
    return found.unionByName(nobody).select(*events.columns, *(F.col("__state")[c].alias(c) for c in added))
