"""Item-grain fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymatch.functions.money import cents_to_money, to_cents


def fact_order_items(items: DataFrame, orders: DataFrame, products: DataFrame,
                     sellers: DataFrame) -> DataFrame:
    """Each staged line with its header, product category and seller state.

    Lines and headers both grow with the data and meet in a shuffle join on
    ``order_id``. Adaptive execution broadcasts the catalogues when their
    measured size is small, and otherwise splits the partition of a seller
    that holds a large share of all lines.
    Every match yields a row and lines without a match keep NULLs.
    """
    headers = orders.select(F.col("order_id").alias("__oid"), "order_status", "ordered_at")
    cats = products.select(F.col("product_id").alias("__pid"), "category")
    states = sellers.select(F.col("seller_id").alias("__sid"), F.col("state").alias("seller_state"))
    joined = (items
              .join(headers, items["order_id"] == headers["__oid"], "left")
              .join(cats, items["product_id"] == cats["__pid"], "left")
              .join(states, items["seller_id"] == states["__sid"], "left"))
    return joined.select(
        "order_id", "item_number", "product_id", "seller_id", "order_status", "ordered_at",
        F.to_date("ordered_at").alias("order_date"), "category", "seller_state",
        cents_to_money(to_cents(F.col("price"))).alias("price"),
        cents_to_money(to_cents(F.col("freight"))).alias("freight"),
    )
