"""Bring the money that the payment provider reports together with orders."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymatch.functions.money import cents_to_money, to_cents

#: A receipt may lack a fee of two percent of what was due, and come three days late.
LEAST_SHARE = 98
LATEST = "INTERVAL 72 HOURS"


def order_of_reference(reference: Column) -> Column:
    """The order id that payers and banks passed on in capitals, with blanks or with hyphens."""
    return F.lower(F.translate(reference, " -", ""))


def distinct_receipts(receipts: DataFrame) -> DataFrame:
    """Each receipt once, with its amount in cents and the order id it names."""
    return receipts.dropDuplicates(["receipt_id"]).select(
        "receipt_id", "received_at", to_cents(F.col("amount")).alias("cents"), order_of_reference(F.col("reference")).alias("named"))


def _fitting(left_over: DataFrame, open_orders: DataFrame) -> DataFrame:
    """Receipts and orders that fit only each other by amount and time.

    Amounts are dealt to steps of two percent and times to days, so a receipt meets
    only the orders of the few steps and days that it can fit.
    """
    step = lambda cents, by=0.0: F.floor(F.log(cents.cast("double")) / -math.log(LEAST_SHARE / 100) + by)
    cells = (left_over.where("cents > 0")
             .withColumn("step", F.explode(F.sequence(step(F.col("cents"), -1e-6), step(F.col("cents"), 1 + 1e-6))))
             .withColumn("day", F.explode(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda d: F.date_sub(F.to_date("received_at"), d)))))
    dealt = open_orders.withColumn("step", step(F.col("open_cents"))).withColumn("day", F.to_date("ordered_at"))
    fits = ((F.col("cents") <= F.col("open_cents")) & (100 * F.col("cents") >= LEAST_SHARE * F.col("open_cents"))
            & (F.col("received_at") >= F.col("ordered_at")) & (F.col("received_at") <= F.col("ordered_at") + F.expr(LATEST)))
    pairs = cells.join(dealt, ["step", "day"]).where(fits).select("receipt_id", "order_id").distinct()
    receipts = pairs.groupBy("receipt_id").agg(F.count("*").alias("orders"), F.min("order_id").alias("order_id")).where("orders = 1")
    orders = pairs.groupBy("order_id").agg(F.count("*").alias("receipts")).where("receipts = 1")
    return receipts.join(orders, "order_id", "left_semi").select("receipt_id", F.col("order_id").alias("fitting"))


def receipt_orders(orders: DataFrame, payments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Every receipt with the order found for it, or NULL: by its reference, else by amount.

    A receipt without a usable reference belongs to an order that still lacks its
    amount, up to a fee, and was placed at most three days before, if neither fits
    any other.
    """
    recorded = payments.where(F.col("order_id").isNotNull()).select("order_id", to_cents(F.col("payment_value")).alias("cents"))
    placed = orders.where(F.col("order_id").isNotNull()).select("order_id", "ordered_at").distinct()
    known = placed.select("order_id").union(recorded.select("order_id")).distinct()
    money = distinct_receipts(receipts)
    named = money.join(known, money["named"] == known["order_id"], "left").drop("named")
    received = named.where(F.col("order_id").isNotNull()).select("order_id", (-F.col("cents")).alias("cents"))
    open_orders = (recorded.union(received).groupBy("order_id").agg(F.sum("cents").alias("open_cents"))
                   .where("open_cents > 0").join(placed, "order_id"))
    fitting = _fitting(named.where(F.col("order_id").isNull()).drop("order_id"), open_orders)
    return named.join(fitting, "receipt_id", "left").select(
        "receipt_id", "received_at", cents_to_money(F.col("cents")).alias("amount"),
        F.coalesce("order_id", "fitting").alias("order_id"), F.col("fitting").isNotNull().alias("by_amount"))


def receipt_reconciliation(payments: DataFrame, assigned: DataFrame) -> DataFrame:
    """Recorded payments against the receipts of each order; a row without an id holds receipts of no known order."""
    recorded = payments.where(F.col("order_id").isNotNull()).select("order_id", to_cents(F.col("payment_value")).alias("paid"))
    reported = assigned.select("order_id", to_cents(F.col("amount")).alias("got"), F.lit(1).alias("receipt"),
                               F.col("by_amount").cast("long").alias("fitted"))
    none = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("long")
    sums = recorded.unionByName(reported, allowMissingColumns=True).groupBy("order_id").agg(
        F.sum("paid").alias("paid"), none("got").alias("got"), none("receipt").alias("receipts"), none("fitted").alias("by_amount"))
    return sums.select("order_id", cents_to_money(F.col("paid")).alias("total_paid"), cents_to_money(F.col("got")).alias("received"),
                       "receipts", "by_amount", cents_to_money(F.col("got") - F.coalesce("paid", F.lit(0))).alias("difference"))
