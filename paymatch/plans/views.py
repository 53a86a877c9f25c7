"""Named staging and silver views that compute on read.

Views are registered as Spark SQL text over the landed Parquet paths, so
each read resolves the files afresh: a landed copy replaced in place shows
in the next query without re-registering, and so does a new version of a
stored table. All views are made of the same column texts as the DataFrame
operators, so the checks on them hold for the mart too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paymatch.operators.dimensions import dim_customers_sql, dim_products_sql
from paymatch.operators.rollups import order_payments_sql, order_values_sql
from paymatch.operators.staging import STAGING_COLUMNS, staging_sql
from paymatch.sources.store import relation_sql
from paymatch.sources.tables import source_path

SILVER_SQL: dict[str, str] = {
    "dim_customers": dim_customers_sql("stg_customers"),
    "dim_products": dim_products_sql("stg_products", "stg_category_translation"),
    "int_order_values": order_values_sql("stg_order_items"),
    "int_order_payments": order_payments_sql("stg_order_payments"),
}

BRONZE_VIEWS = list(STAGING_COLUMNS)
SILVER_VIEWS = list(SILVER_SQL)


def register_layer_views(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """Register the eight staging and four silver views; return (view, layer)."""
    for model, (source_name, _) in STAGING_COLUMNS.items():
        relation = relation_sql(spark, source_path(root, source_name))
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {model} AS {staging_sql(model, relation)}")
    for model, sql in SILVER_SQL.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {model} AS {sql}")
    return [(v, "bronze") for v in BRONZE_VIEWS] + [(v, "silver") for v in SILVER_VIEWS]


def view_row_counts(spark: SparkSession, views: list[tuple[str, str]]) -> DataFrame:
    """``(view, layer, rows)`` for registered views, as one query."""
    parts = [f"SELECT '{v}' AS view, '{layer}' AS layer, count(*) AS rows FROM {v}"
             for v, layer in views]
    return spark.sql("\nUNION ALL\n".join(parts))


def layer_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the layer views over ``root`` and report each one's row count."""
    return view_row_counts(spark, register_layer_views(spark, root))
