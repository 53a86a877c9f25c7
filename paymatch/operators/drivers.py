"""Where breaks concentrate: combinations of attributes with a high break rate."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ATTRIBUTES = ("category", "seller_state", "customer_state", "dominant_payment_type")


def order_attributes(orders: DataFrame, items: DataFrame, payment_types: DataFrame, customers: DataFrame,
                     products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per order with lines, the distinct attribute values that one of its lines and buyers have together."""
    lines = (items.where(F.col("order_id").isNotNull()).select("order_id", "product_id", "seller_id").distinct()
             .join(products.select("product_id", "category"), "product_id", "left")
             .join(sellers.select("seller_id", F.col("state").alias("seller_state")), "seller_id", "left")
             .groupBy("order_id").agg(F.collect_set(F.struct("category", "seller_state")).alias("lines")))
    buyers = (orders.select("order_id", "customer_id").join(customers.select("customer_id", "state"), "customer_id")
              .groupBy("order_id").agg(F.collect_set("state").alias("states")))
    states = F.when(F.size("states") > 0, F.col("states")).otherwise(F.array(F.lit(None).cast("string")))
    values = F.flatten(F.transform("lines", lambda line: F.transform("states", lambda state: F.struct(
        line["category"].alias("category"), line["seller_state"].alias("seller_state"), state.alias("customer_state"),
        F.col("dominant_payment_type").alias("dominant_payment_type")))))
    return (lines.join(buyers, "order_id", "left").withColumn("states", states)
            .join(payment_types, "order_id", "left").select("order_id", values.alias("tuples")))


def break_drivers(attributes: DataFrame, mart: DataFrame, least_orders: int = 100) -> DataFrame:
    """Combinations of one to four attributes that break more often than any looser combination.

    NULL stands for any value. An order's combinations are made distinct within its
    own row, so one aggregate with partial sums counts them all. Only combinations
    with ``least_orders`` orders are compared, and everything looser than those has
    as many.
    """
    broken = mart.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.max((F.col("recon_status") != "reconciled").cast("long")).alias("broken"))
    missing = F.lit(None).cast("string")
    masks = list(product((False, True), repeat=len(ATTRIBUTES)))

    def combinations(t: Column) -> Column:
        whole = lambda mask: reduce(lambda a, b: a & b, [t[c].isNotNull() for c, fixed in zip(ATTRIBUTES, mask) if fixed], F.lit(True))
        pick = lambda mask: F.struct(*[(t[c] if fixed else missing).alias(c) for c, fixed in zip(ATTRIBUTES, mask)])
        return F.filter(F.array(*[F.when(whole(mask), pick(mask)) for mask in masks]), lambda c: c.isNotNull())

    counted = (attributes.join(broken, "order_id").select("broken", F.explode(F.array_distinct(F.flatten(F.transform("tuples", combinations)))).alias("c"))
               .groupBy("c").agg(F.count("*").alias("orders"), F.sum("broken").alias("broken")))
    every = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in ATTRIBUTES])
    frequent = counted.select("c.*", "orders", "broken").where((F.col("orders") >= least_orders) | every)
    looser = F.filter(F.array(*[F.when(F.col(free).isNotNull(), F.struct(*[(missing if c == free else F.col(c)).alias(f"loose_{c}") for c in ATTRIBUTES]))
                                for free in ATTRIBUTES]), lambda c: c.isNotNull())
    pairs = frequent.where(~every).select(*ATTRIBUTES, "orders", "broken", F.inline(F.array_union(looser, F.array(
        F.struct(*[missing.alias(f"loose_{c}") for c in ATTRIBUTES])))))
    others = frequent.select(*[F.col(c).alias(f"other_{c}") for c in ATTRIBUTES], F.col("orders").alias("loose_orders"), F.col("broken").alias("loose_broken"))
    wide = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
    above = wide("broken", "loose_orders") > wide("loose_broken", "orders")
    same = reduce(lambda a, b: a & b, [F.col(f"loose_{c}").eqNullSafe(F.col(f"other_{c}")) for c in ATTRIBUTES])
    return (pairs.join(others, same).groupBy(*ATTRIBUTES, "orders", "broken").agg(F.bool_and(above).alias("stands_out")).where("stands_out")
            .select(*ATTRIBUTES, "orders", "broken", (F.col("broken") / F.col("orders")).alias("break_rate")))
