"""Store monthly summaries of buyers, and answer any span of months from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paymatch.operators import periods
from paymatch.plans.models import stg_customers, stg_orders
from paymatch.sources.store import read_table, store_table


def store_monthly_buyers(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Write one summary per month to ``target``."""
    return store_table(periods.monthly_buyers(stg_customers(spark, root), stg_orders(spark, root)), target)


def buyers_by_period(spark: SparkSession, target: str) -> DataFrame:
    """Distinct people per span of months, from the summaries stored at ``target``."""
    return periods.buyers_by_period(read_table(spark, target))
