"""Silver dimensions: people, products and the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOCATION = ("zip_code_prefix", "city", "state")

#: The record with the smallest ``customer_id`` (NULL last), taken whole. A minimum
#: is combined map-side, so a person with a third of all records never collects on
#: one task as in a ranking window.
FIRST_RECORD = ("min(named_struct('no_id', customer_id IS NULL, 'id', customer_id, "
                + ", ".join(f"'{c}', {c}" for c in LOCATION) + "))")

#: The category's English name, else the original one, else 'unknown'.
CATEGORY = "coalesce(category_name_en, category_name_pt, 'unknown')"

PRODUCT_COLUMNS = ("product_id", f"{CATEGORY} AS category", "weight_g", "length_cm", "height_cm", "width_cm")


def dim_customers_sql(customers: str) -> str:
    """``dim_customers`` of the named relation as a query."""
    first = f"SELECT customer_unique_id, {FIRST_RECORD} AS first FROM {customers} GROUP BY customer_unique_id"
    return f"SELECT customer_unique_id, {', '.join(f'first.{c}' for c in LOCATION)} FROM ({first})"


def dim_products_sql(products: str, translation: str) -> str:
    """``dim_products`` of the named relations as a query."""
    return f"SELECT {', '.join(PRODUCT_COLUMNS)} FROM {products} LEFT JOIN {translation} USING (category_name_pt)"


def dim_customers(customers: DataFrame) -> DataFrame:
    """One row per person (``customer_unique_id``, NULL as one group).

    The location comes whole from the record with the smallest
    ``customer_id``; it is not the most recent record.
    """
    first = customers.groupBy("customer_unique_id").agg(F.expr(FIRST_RECORD).alias("first"))
    return first.select("customer_unique_id", *[F.col("first")[c].alias(c) for c in LOCATION])


def dim_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with the English category name, the original name, or 'unknown'.

    Every matching translation yields a row, so a repeated one repeats its products.
    """
    return products.join(translation, "category_name_pt", "left").selectExpr(*PRODUCT_COLUMNS)


def dim_date(df: DataFrame, ts_col: str) -> DataFrame:
    """Every calendar day from the first to the last date of ``ts_col``.

    The span is found with one global aggregate; days are generated on the
    executors from a range, one row per day, then described.
    """
    span = df.agg(F.min(F.to_date(ts_col)).alias("lo"), F.max(F.to_date(ts_col)).alias("hi")).first()
    if span["lo"] is None:
        days = df.sparkSession.range(0).select(F.lit(None).cast("date").alias("date"))
    else:
        n = (span["hi"] - span["lo"]).days + 1
        days = df.sparkSession.range(n).select(
            F.date_add(F.lit(span["lo"]), F.col("id").cast("int")).alias("date"))
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        ((F.dayofweek("date") + 5) % 7 + 1).alias("iso_weekday"),
        F.date_format("date", "yyyy-MM").alias("order_month"),
    )
