"""Bring payments and what they paid for together: shares per line, and orders of stray payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymatch.functions.money import cents_to_money, to_cents


def _line_cents() -> Column:
    return to_cents(F.col("price")) + to_cents(F.col("freight"))


def _paid_per_order(payments: DataFrame) -> DataFrame:
    return (payments.where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.sum(to_cents(F.col("payment_value"))).alias("paid_cents")))


def payment_allocation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Each item line with its share of what was paid for the order, to the cent.

    Shares follow the line values and are rounded down. The cents left over go
    one each to the lines that lost most by rounding, so an order's shares sum
    to exactly what was paid. ``allocated`` is NULL where there is nothing to
    share or to share by: no order id, no line value, no payment or an order
    worth 0. Products of amounts are decimals, which cannot overflow.

    Lines without an order id skip the per-order step, which would gather them
    in one task.
    """
    lines = items.select("order_id", "item_number", "product_id", "seller_id", _line_cents().alias("line_cents"))
    order = Window.partitionBy("order_id")
    valued = (lines.where(F.col("order_id").isNotNull()).join(_paid_per_order(payments), "order_id", "left")
              .withColumn("order_cents", F.sum("line_cents").over(order)))
    # The divisor is positive, so the remainder is what rounding down takes from the line.
    whole = F.col("paid_cents").cast("decimal(18,0)")
    product = whole * (F.col("line_cents") * F.signum("order_cents").cast("long")).cast("decimal(18,0)")
    divisor = F.when(F.col("order_cents") != 0, F.abs("order_cents")).cast("decimal(18,0)")
    shared = (valued.withColumn("product", product).withColumn("divisor", divisor)
              .withColumn("lost", F.pmod("product", "divisor"))
              .withColumn("share", F.call_function("div", F.col("product") - F.col("lost"), F.col("divisor"))))
    first_served = order.orderBy(F.desc_nulls_last("lost"), *[
        F.asc_nulls_last(c) for c in ("item_number", "product_id", "seller_id", "line_cents")])
    left_over = F.col("paid_cents") - F.sum("share").over(order)
    cents = F.col("share") + (F.row_number().over(first_served) <= left_over).cast("long")
    allocated = shared.withColumn("allocated_cents", cents)
    unknown = lines.where(F.col("order_id").isNull())
    return allocated.select(*lines.columns, "allocated_cents").unionByName(
        unknown, allowMissingColumns=True).select(
        "order_id", "item_number", "product_id", "seller_id",
        cents_to_money(F.col("line_cents")).alias("line_value"),
        cents_to_money(F.col("allocated_cents")).alias("allocated"))


def stray_payment_matches(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments without a known order, each with the order it most likely belongs to.

    A payment is stray when its order id is NULL or has neither a header nor a
    line. It is matched by amount: ``candidates`` counts the orders that still
    lack exactly this sum, and ``matched_order_id`` names the order if it is the
    only one and no other stray payment has the same value.

    Amounts are counted per value before they meet, so a very common amount
    never pairs its payments with its orders.
    """
    recorded = payments.select("order_id", F.col("payment_number").alias("payment_sequential"), "payment_type",
                               to_cents(F.col("payment_value")).alias("cents"))
    named = recorded.where(F.col("order_id").isNotNull())
    for known in (orders, items):
        named = named.join(known.select("order_id").distinct(), "order_id", "left_anti")
    stray = recorded.where(F.col("order_id").isNull()).unionByName(named)

    worth = (items.where(F.col("order_id").isNotNull()).groupBy("order_id")
             .agg(F.sum(_line_cents()).alias("order_cents")))
    lacking = F.col("order_cents") - F.coalesce("paid_cents", F.lit(0))
    open_amounts = (worth.join(_paid_per_order(payments), "order_id", "left")
                    .select("order_id", lacking.alias("cents")).where("cents > 0")
                    .groupBy("cents").agg(F.count("*").alias("candidates"), F.min("order_id").alias("open_order_id")))
    matches = (stray.groupBy("cents").agg(F.count("*").alias("payments")).join(open_amounts, "cents")
               .select("cents", "candidates", F.when((F.col("candidates") == 1) & (F.col("payments") == 1),
                                                     F.col("open_order_id")).alias("matched_order_id")))
    return stray.join(matches, "cents", "left").select(
        "order_id", "payment_sequential", "payment_type", cents_to_money(F.col("cents")).alias("payment_value"),
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"), "matched_order_id")
