"""Staging, silver and gold models over a landing root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paymatch.operators import allocation, asof, cities, dimensions, facts, locations, reconcile, rollups, staging
from paymatch.sources.tables import source_scan


def _staged(spark: SparkSession, root: str, model: str) -> DataFrame:
    source_name, _ = staging.STAGING_COLUMNS[model]
    return staging.stage(model, source_scan(spark, root, source_name))


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order headers, every row, known columns renamed."""
    return _staged(spark, root, "stg_orders")


def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    """Buyer records, every row, known columns renamed."""
    return _staged(spark, root, "stg_customers")


def stg_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Item lines, every row, known columns renamed."""
    return _staged(spark, root, "stg_order_items")


def stg_order_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments, every row, known columns renamed."""
    return _staged(spark, root, "stg_order_payments")


def stg_order_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews, every row, known columns renamed."""
    return _staged(spark, root, "stg_order_reviews")


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    """Product catalogue, every row, known columns renamed."""
    return _staged(spark, root, "stg_products")


def stg_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Seller catalogue, every row, known columns renamed."""
    return _staged(spark, root, "stg_sellers")


def stg_category_translation(spark: SparkSession, root: str) -> DataFrame:
    """Category lookup, every row, known columns renamed."""
    return _staged(spark, root, "stg_category_translation")


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """One row per person, location taken whole from the smallest customer_id."""
    return dimensions.dim_customers(stg_customers(spark, root))


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with an English category, else the original, else 'unknown'."""
    return dimensions.dim_products(stg_products(spark, root), stg_category_translation(spark, root))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar from the first to the last purchase date, without gaps."""
    return dimensions.dim_date(stg_orders(spark, root), "ordered_at")


def order_values(spark: SparkSession, root: str) -> DataFrame:
    """Per order: line count and exact price, freight and value sums."""
    return rollups.order_values(stg_order_items(spark, root))


def payment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per order: payment rows, distinct methods, voucher flag, total paid."""
    return rollups.payment_totals(stg_order_payments(spark, root))


def dominant_payment_type(spark: SparkSession, root: str) -> DataFrame:
    """Per order: the method with the largest summed value."""
    return rollups.dominant_payment_type(stg_order_payments(spark, root))


def order_payments(spark: SparkSession, root: str) -> DataFrame:
    """The paid side: payment totals with the dominant method."""
    return rollups.order_payments(stg_order_payments(spark, root))


def reconcile_balances(spark: SparkSession, root: str) -> DataFrame:
    """Paid and value sides aligned per order, with header and signed gap."""
    return reconcile.reconcile_balances(
        stg_orders(spark, root), stg_order_items(spark, root), stg_order_payments(spark, root))


def classify_breaks(spark: SparkSession, root: str) -> DataFrame:
    """The aligned orders with their reconciliation status."""
    return reconcile.classify_breaks(reconcile_balances(spark, root))


def order_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The reconciliation mart."""
    return reconcile.order_reconciliation(
        stg_orders(spark, root), stg_order_items(spark, root), stg_order_payments(spark, root))


def fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Item-grain fact: each line with header, product category and seller state."""
    return facts.fact_order_items(
        stg_order_items(spark, root), stg_orders(spark, root),
        dim_products(spark, root), stg_sellers(spark, root))


def payment_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Each item line with its share of what was paid for its order."""
    return allocation.payment_allocation(stg_order_items(spark, root), stg_order_payments(spark, root))


def stray_payment_matches(spark: SparkSession, root: str) -> DataFrame:
    """Payments without a known order, with the order that lacks exactly their amount."""
    return allocation.stray_payment_matches(
        stg_orders(spark, root), stg_order_items(spark, root), stg_order_payments(spark, root))


def customer_location_history(spark: SparkSession, root: str) -> DataFrame:
    """Each person's locations with the time they held."""
    return locations.customer_location_history(stg_customers(spark, root), stg_orders(spark, root))


def location_at_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Each order of a known person with the location that was valid when it was placed."""
    people = stg_customers(spark, root).select("customer_id", "customer_unique_id").distinct()
    placed = stg_orders(spark, root).select("order_id", "customer_id", "ordered_at").join(people, "customer_id")
    history = customer_location_history(spark, root).drop("valid_to", "is_current")
    return asof.valid_at(placed.select("order_id", "customer_unique_id", "ordered_at"), history, "customer_unique_id", "ordered_at", "valid_from")


def city_standard_names(spark: SparkSession, root: str) -> DataFrame:
    """Each city name of buyers and sellers with its standard spelling."""
    buyers = stg_customers(spark, root).distinct().select("state", "city")
    return cities.city_standard_names(buyers.unionByName(stg_sellers(spark, root).select("state", "city")))


def orders_source(spark: SparkSession, root: str) -> DataFrame:
    """The landed copy of the orders extract, resolved by its source name."""
    return source_scan(spark, root, "shop_orders")
