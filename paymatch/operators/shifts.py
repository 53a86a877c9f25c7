"""Months in which a seller's gap between money paid and line values changed its level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymatch.functions.money import money_to_cents

#: Fewest months on each side of a shift.
LEAST_MONTHS = 3


def seller_gap_shifts(allocated: DataFrame, orders: DataFrame) -> DataFrame:
    """The best split of each seller's monthly gaps into two levels.

    ``allocated`` holds the lines with their share of the money paid. The best split
    leaves the least squared difference from the means of its parts, and the
    earliest one wins a tie. Sellers with fewer than six months, or whose gaps are all
    equal, have no shift. Gaps are summed per seller and month first, so a large
    seller is a handful of rows from there on.
    """
    months = orders.groupBy("order_id").agg(F.trunc(F.min("ordered_at"), "month").alias("month"))
    gap = money_to_cents(F.col("allocated")) - money_to_cents(F.col("line_value"))
    sums = (allocated.where(F.col("allocated").isNotNull()).join(months, "order_id").groupBy("seller_id", "month")
            .agg(F.coalesce(F.sum(gap), F.lit(0)).alias("gap")))
    spans = sums.groupBy("seller_id").agg(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH")).alias("months"))
    series = (spans.where(F.size("months") >= 2 * LEAST_MONTHS).select("seller_id", F.explode("months").alias("month"))
              .join(sums, ["seller_id", "month"], "left").fillna(0, ["gap"]))

    seller = Window.partitionBy("seller_id")
    earlier = seller.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    exact = lambda column: column.cast("decimal(38,0)")
    sized = series.select(
        "seller_id", "month", F.count("*").over(earlier).alias("n1"), F.coalesce(F.sum("gap").over(earlier), F.lit(0)).alias("s1"),
        F.count("*").over(seller).alias("n"), F.sum("gap").over(seller).alias("s"), F.sum(exact(F.col("gap")) * F.col("gap")).over(seller).alias("squares"))
    splits = (sized.withColumn("n2", F.col("n") - F.col("n1")).withColumn("s2", F.col("s") - F.col("s1"))
              .where((F.col("n1") >= LEAST_MONTHS) & (F.col("n2") >= LEAST_MONTHS))
              .withColumn("spread", exact(F.col("n") * F.col("squares") - exact(F.col("s")) * F.col("s"))).where("spread > 0"))
    apart = exact(F.col("s1") * F.col("n2") - F.col("s2") * F.col("n1"))
    # What a split explains, as a fraction of n1 * n2. Times n * n, different fractions differ in the kept decimals.
    rank = exact(apart * apart) * F.col("n") * F.col("n") / exact(F.col("n1") * F.col("n2"))
    best = (splits.withColumn("explains", apart.cast("double") * apart.cast("double") / (F.col("n1") * F.col("n2") * F.col("spread").cast("double")))
            .groupBy("seller_id").agg(F.min(F.struct((-rank).alias("rank"), "month", "n1", "s1", "n2", "s2", "explains")).alias("best")))
    return best.select("seller_id", F.date_format("best.month", "yyyy-MM").alias("shift_month"),
                       (F.col("best.s1") / F.col("best.n1") / 100).alias("mean_before"),
                       (F.col("best.s2") / F.col("best.n2") / 100).alias("mean_after"), F.col("best.explains").alias("explained"))
