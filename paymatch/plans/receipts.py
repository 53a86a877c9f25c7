"""Jobs on the money that the payment provider reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paymatch.operators import receipts as R
from paymatch.operators.receivables import receivables_by_month as closing
from paymatch.plans.models import stg_order_items, stg_order_payments, stg_orders
from paymatch.sources.store import store_table
from paymatch.sources.tables import source_scan


def receipt_reconciliation(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write every receipt with its order to ``out_dir`` and compare recorded payments with them."""
    payments = stg_order_payments(spark, root)
    found = R.receipt_orders(stg_orders(spark, root), payments, source_scan(spark, root, "receipts"))
    return R.receipt_reconciliation(payments, store_table(found, out_dir))


def receivables_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders, receipts and open balances at the end of each month."""
    return closing(stg_orders(spark, root), stg_order_items(spark, root), source_scan(spark, root, "receipts"))
