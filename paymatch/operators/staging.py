"""Staging projections: keep every row, select and rename the known columns.

Nothing is trimmed, cast, deduplicated or filtered here; keys are asserted by
the quality checks afterwards. Unlisted input columns are dropped, which lets
landing keep extra columns that staging ignores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Output column order of each staging model: (source column, staged name).
STAGING_COLUMNS: dict[str, tuple[str, list[tuple[str, str]]]] = {
    "stg_orders": ("shop_orders", [
        ("order_id", "order_id"),
        ("customer_id", "customer_id"),
        ("order_status", "order_status"),
        ("order_purchase_timestamp", "ordered_at"),
        ("order_approved_at", "approved_at"),
        ("order_delivered_carrier_date", "delivered_to_carrier_at"),
        ("order_delivered_customer_date", "delivered_to_customer_at"),
        ("order_estimated_delivery_date", "estimated_delivery_at"),
    ]),
    "stg_customers": ("buyers", [
        ("customer_id", "customer_id"),
        ("customer_unique_id", "customer_unique_id"),
        ("customer_zip_code_prefix", "zip_code_prefix"),
        ("customer_city", "city"),
        ("customer_state", "state"),
    ]),
    "stg_order_items": ("order_lines", [
        ("order_id", "order_id"),
        ("order_item_id", "item_number"),
        ("product_id", "product_id"),
        ("seller_id", "seller_id"),
        ("shipping_limit_date", "shipping_limit_at"),
        ("price", "price"),
        ("freight_value", "freight"),
    ]),
    "stg_order_payments": ("order_payments", [
        ("order_id", "order_id"),
        ("payment_sequential", "payment_number"),
        ("payment_type", "payment_type"),
        ("payment_installments", "installments"),
        ("payment_value", "payment_value"),
    ]),
    "stg_order_reviews": ("order_reviews", [
        ("review_id", "review_id"),
        ("order_id", "order_id"),
        ("review_score", "review_score"),
        ("review_comment_title", "comment_title"),
        ("review_comment_message", "comment_message"),
        ("review_creation_date", "created_at"),
        ("review_answer_timestamp", "answered_at"),
    ]),
    "stg_products": ("products", [
        ("product_id", "product_id"),
        ("product_category_name", "category_name_pt"),
        ("product_weight_g", "weight_g"),
        ("product_length_cm", "length_cm"),
        ("product_height_cm", "height_cm"),
        ("product_width_cm", "width_cm"),
    ]),
    "stg_sellers": ("sellers", [
        ("seller_id", "seller_id"),
        ("seller_zip_code_prefix", "zip_code_prefix"),
        ("seller_city", "city"),
        ("seller_state", "state"),
    ]),
    "stg_category_translation": ("category_names", [
        ("product_category_name", "category_name_pt"),
        ("product_category_name_english", "category_name_en"),
    ]),
}


def stage(model: str, raw: DataFrame) -> DataFrame:
    """Apply the named staging projection to a raw table."""
    _, columns = STAGING_COLUMNS[model]
    return raw.select([F.col(src).alias(dst) for src, dst in columns])


def staging_sql(model: str, relation: str) -> str:
    """The same projection as Spark SQL over ``relation``, for views."""
    _, columns = STAGING_COLUMNS[model]
    cols = ",\n  ".join(f"`{src}` AS `{dst}`" for src, dst in columns)
    return f"SELECT\n  {cols}\nFROM {relation}"


def stg_orders(raw: DataFrame) -> DataFrame:
    return stage("stg_orders", raw)


def stg_customers(raw: DataFrame) -> DataFrame:
    return stage("stg_customers", raw)


def stg_order_items(raw: DataFrame) -> DataFrame:
    return stage("stg_order_items", raw)


def stg_order_payments(raw: DataFrame) -> DataFrame:
    return stage("stg_order_payments", raw)


def stg_order_reviews(raw: DataFrame) -> DataFrame:
    return stage("stg_order_reviews", raw)


def stg_products(raw: DataFrame) -> DataFrame:
    return stage("stg_products", raw)


def stg_sellers(raw: DataFrame) -> DataFrame:
    return stage("stg_sellers", raw)


def stg_category_translation(raw: DataFrame) -> DataFrame:
    return stage("stg_category_translation", raw)
