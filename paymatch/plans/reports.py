"""Report queries over the mart built from a landing root.

The default selection is that of the dashboard: every option of each facet,
which hides rows whose order status, reconciliation status or dominant
method is NULL.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymatch.operators import drivers, explain, shifts
from paymatch.operators import reports as R
from paymatch.plans.models import (
    dim_products, dominant_payment_type, order_reconciliation, payment_allocation, stg_customers, stg_order_items,
    stg_order_payments, stg_orders, stg_sellers)
from paymatch.sources.parquet import mart_scan
from paymatch.sources.store import store_table


def _selection(spark: SparkSession, root: str) -> DataFrame:
    return R.filter_mart(order_reconciliation(spark, root))


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    """The selectable values of the three report filters."""
    return R.filter_options(order_reconciliation(spark, root))


def filter_mart(spark: SparkSession, root: str) -> DataFrame:
    """The default selection of the mart."""
    return _selection(spark, root)


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures of the default selection."""
    return R.kpi_summary(_selection(spark, root))


def status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Rows per reconciliation status of the default selection."""
    return R.status_breakdown(_selection(spark, root))


def method_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Rows per dominant method of the default selection."""
    return R.method_breakdown(_selection(spark, root))


def monthly_gap(spark: SparkSession, root: str) -> DataFrame:
    """Unreconciled absolute gap per month of the default selection."""
    return R.monthly_gap(_selection(spark, root))


def underpaid_queue(spark: SparkSession, root: str) -> DataFrame:
    """Underpaid rows of the default selection, largest shortfall first."""
    return R.underpaid_queue(_selection(spark, root))


def recon_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share per status over the whole, unfiltered mart."""
    return R.recon_status_counts(order_reconciliation(spark, root))


def monthly_status_trend(spark: SparkSession, root: str) -> DataFrame:
    """Rows per order month and status over the whole mart, with monthly shares."""
    return R.monthly_status_trend(order_reconciliation(spark, root))


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    """Rows, orders, exact value and instalments per recorded payment method."""
    return R.payment_method_mix(stg_order_payments(spark, root))


def seller_break_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per seller, the orders with breaks and the value of its lines in them."""
    return R.seller_break_exposure(order_reconciliation(spark, root), stg_order_items(spark, root))


def discount_aware_triage(spark: SparkSession, root: str) -> DataFrame:
    """The mart with voucher value, instalments and a finer status."""
    return explain.discount_aware_triage(stg_orders(spark, root), stg_order_items(spark, root),
                                         stg_order_payments(spark, root))


def break_aging(spark: SparkSession, root: str) -> DataFrame:
    """Open breaks per status and age bucket, aged to the latest purchase."""
    return R.break_aging(order_reconciliation(spark, root))


def break_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Combinations of category, states and payment method whose break rate stands out."""
    attributes = drivers.order_attributes(
        stg_orders(spark, root), stg_order_items(spark, root), dominant_payment_type(spark, root),
        stg_customers(spark, root), dim_products(spark, root), stg_sellers(spark, root))
    return drivers.break_drivers(attributes, order_reconciliation(spark, root))


def seller_gap_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Per seller, the month in which the gap between payments and line values changed its level."""
    return shifts.seller_gap_shifts(payment_allocation(spark, root), stg_orders(spark, root))


def dashboard(spark: SparkSession, mart_target: str, statuses=None, recon_statuses=None,
              methods=None) -> dict[str, DataFrame]:
    """Every report of one selection, reading the stored mart once.

    The selection is filtered in the mart scan (pushed down to Parquet) and
    persisted, so the reports share one read; call ``unpersist`` on the
    ``selection`` entry when done. A lost executor only recomputes its
    cached blocks from the stored mart.
    """
    mart = mart_scan(spark, mart_target)
    selection = R.filter_mart(mart, statuses, recon_statuses, methods).persist(StorageLevel.MEMORY_AND_DISK)
    return {
        "selection": selection,
        "filter_options": R.filter_options(mart),
        "kpi_summary": R.kpi_summary(selection),
        "status_breakdown": R.status_breakdown(selection),
        "method_breakdown": R.method_breakdown(selection),
        "monthly_gap": R.monthly_gap(selection),
        "underpaid_queue": R.underpaid_queue(selection),
    }


def dashboard_refresh(spark: SparkSession, mart_target: str, out_dir: str, statuses=None, recon_statuses=None,
                      methods=None) -> DataFrame:
    """Write all dashboard reports of one selection of the stored mart; return their figures.

    ``<out_dir>/reports`` holds the figures per report and item,
    ``<out_dir>/underpaid_queue`` every underpaid row with all mart columns,
    largest shortfall first. A refresh replaces both.
    """
    selection = R.filter_mart(mart_scan(spark, mart_target), statuses, recon_statuses, methods)
    queue = selection.where(F.col("recon_status") == "underpaid").orderBy("paid_minus_value", "order_id")
    store_table(queue, f"{out_dir}/underpaid_queue")
    return store_table(R.dashboard_items(selection), f"{out_dir}/reports")
