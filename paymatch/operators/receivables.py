"""Monthly closing: what customers owe and what is owed back to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymatch.functions.money import WIDE_MONEY, cents_to_money
from paymatch.operators.receipts import distinct_receipts
from paymatch.operators.rollups import line_facts, value_rollup

#: An order with such a header is owed nothing.
VOID_STATUSES = ("canceled", "unavailable")


def receivables_by_month(orders: DataFrame, items: DataFrame, receipts: DataFrame) -> DataFrame:
    """A row per calendar month: ordered, received, and open balances at its end.

    An order's value is booked at its purchase and each receipt when it came. Only
    the change of an order's balance in a month goes on, so the months are summed
    from partial sums however many orders stay open.
    """
    heads = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("ordered_at").alias("at"), F.bool_or(F.col("order_status").isin(*VOID_STATUSES)).alias("void"))
    worth = value_rollup(line_facts(items.where(F.col("order_id").isNotNull()))).select("order_id", "order_value_cents")
    value = F.when(F.coalesce("void", F.lit(False)), 0).otherwise(F.coalesce("order_value_cents", F.lit(0)))
    booked = heads.join(worth, "order_id", "left").select("order_id", "at", value.alias("ordered"), F.lit(0).cast("long").alias("received"))
    money = distinct_receipts(receipts).select(F.col("named").alias("order_id"), F.col("received_at").alias("at"), F.col("cents").alias("received"))
    paid = money.join(heads.select("order_id"), "order_id", "left_semi").select("order_id", "at", F.lit(0).cast("long").alias("ordered"), "received")
    moves = (booked.unionByName(paid).groupBy("order_id", F.trunc("at", "month").alias("month"))
             .agg(F.sum("ordered").alias("ordered"), F.sum("received").alias("received")))

    after = F.sum(F.col("ordered") - F.col("received")).over(Window.partitionBy("order_id").orderBy("month"))
    balances = moves.withColumn("after", after).withColumn("before", F.col("after") - F.col("ordered") + F.col("received"))
    above = lambda column: F.greatest(F.col(column), F.lit(0))
    below = lambda column: F.greatest(-F.col(column), F.lit(0))
    owing = lambda column: (F.col(column) > 0).cast("long")
    changes = balances.groupBy("month").agg(
        F.sum("ordered").alias("ordered"), F.sum("received").alias("received"),
        F.sum(above("after") - above("before")).alias("receivable"), F.sum(below("after") - below("before")).alias("owed_back"),
        F.sum(owing("after") - owing("before")).alias("open_orders"))

    span = changes.agg(F.min("month").alias("first"), F.max("month").alias("last")).where(F.col("first").isNotNull())
    months = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = months.join(changes, "month", "left").fillna(0)
    until = Window.orderBy("month")
    closing = lambda column: F.sum(column).over(until)
    return filled.select(
        F.date_format("month", "yyyy-MM").alias("month"),
        *(cents_to_money(F.col(c), WIDE_MONEY).alias(c) for c in ("ordered", "received")),
        *(cents_to_money(closing(c), WIDE_MONEY).alias(c) for c in ("receivable", "owed_back")),
        closing("open_orders").alias("open_orders"))
