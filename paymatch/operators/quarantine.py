"""Hold back whole orders that have invalid rows, so that none shows a false break."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymatch.functions.money import to_cents
from paymatch.operators.checks import accepted_violation, not_null_violation

NO_ORDER_ID = "order_id not_null"


def failed_orders(orders: DataFrame, items: DataFrame, payments: DataFrame,
                  payment_types: Sequence[str]) -> DataFrame:
    """Order ids with at least one failed check, and the checks' names.

    An order passes when it has exactly one header, its header names a buyer,
    all its lines name a product, its payment methods are known or NULL, and
    neither what was paid nor what it is worth is negative.
    """
    headers = orders.select("order_id", F.lit(1).alias("headers"),
                            not_null_violation("customer_id").cast("long").alias("no_buyer"))
    lines = items.select("order_id", F.lit(1).alias("lines"),
                         not_null_violation("product_id").cast("long").alias("no_product"),
                         (to_cents(F.col("price")) + to_cents(F.col("freight"))).alias("value_cents"))
    paid = payments.select("order_id", F.lit(1).alias("payments"),
                           accepted_violation("payment_type", payment_types).cast("long").alias("odd_method"),
                           to_cents(F.col("payment_value")).alias("paid_cents"))
    rows = headers.unionByName(lines, allowMissingColumns=True).unionByName(paid, allowMissingColumns=True)
    sums = [F.sum(c).alias(c) for c in rows.columns if c != "order_id"]
    totals = rows.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(*sums)
    no_header = F.col("headers").isNull()
    failures = {
        "stg_orders.order_id unique": F.col("headers") > 1,
        "stg_orders.customer_id not_null": F.col("no_buyer") > 0,
        "stg_order_items.order_id relationships": no_header & F.col("lines").isNotNull(),
        "stg_order_items.product_id not_null": F.col("no_product") > 0,
        "stg_order_payments.order_id relationships": no_header & F.col("payments").isNotNull(),
        "stg_order_payments.payment_type accepted_values": F.col("odd_method") > 0,
        "int_order_payments.total_paid between": F.col("paid_cents") < 0,
        "int_order_values.order_value between": F.col("value_cents") < 0,
    }
    named = F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in failures.items()]))
    return totals.select("order_id", named.alias("failed_checks")).where(F.size("failed_checks") > 0)


def accepted_rows(rows: DataFrame, failed: DataFrame) -> DataFrame:
    """The rows of orders without a failed check."""
    return rows.where(F.col("order_id").isNotNull()).join(failed, "order_id", "left_anti")


def held_back_rows(rows: DataFrame, failed: DataFrame) -> DataFrame:
    """All other rows, with the names of the checks their order failed."""
    unknown = rows.where(F.col("order_id").isNull()).withColumn("failed_checks", F.array(F.lit(NO_ORDER_ID)))
    return rows.join(failed, "order_id").unionByName(unknown)
