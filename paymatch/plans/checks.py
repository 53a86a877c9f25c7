"""Single data checks and table profiles over a landing root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paymatch.operators import checks as C
from paymatch.operators.profile import profile_tables
from paymatch.plans import models as M
from paymatch.plans.quality import PAYMENT_TYPES
from paymatch.sources.manifest import SOURCES
from paymatch.sources.tables import source_scan


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Item lines without a product id."""
    return C.check_not_null(M.stg_order_items(spark, root), "product_id")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Order ids carried by more than one header row."""
    return C.check_unique(M.stg_orders(spark, root), "order_id")


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Payments whose order id has no header."""
    return C.check_relationships(M.stg_order_payments(spark, root), "order_id",
                                 M.stg_orders(spark, root), "order_id")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Payment types outside the five known methods, with their counts."""
    return C.check_accepted_values(M.stg_order_payments(spark, root), "payment_type", PAYMENT_TYPES)


def check_between(spark: SparkSession, root: str) -> DataFrame:
    """Reviews scored outside 1 to 5."""
    return C.check_between(M.stg_order_reviews(spark, root), "review_score", 1, 5)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns and NULL-holding columns of every source table."""
    return profile_tables({name: source_scan(spark, root, name) for name in SOURCES})
