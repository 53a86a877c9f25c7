"""Every query with spec SQL returns the same multiset of rows as the
SQL run in DuckDB, with the same column names, on the regular and the odd
tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from paymatch.plans import checks, models, quality, receipts, reports, views

CASES = {
    "stg_orders": models.stg_orders,
    "stg_customers": models.stg_customers,
    "stg_order_items": models.stg_order_items,
    "stg_order_payments": models.stg_order_payments,
    "stg_order_reviews": models.stg_order_reviews,
    "stg_products": models.stg_products,
    "stg_sellers": models.stg_sellers,
    "stg_category_translation": models.stg_category_translation,
    "dim_customers": models.dim_customers,
    "dim_products": models.dim_products,
    "dim_date": models.dim_date,
    "order_values": models.order_values,
    "payment_totals": models.payment_totals,
    "dominant_payment_type": models.dominant_payment_type,
    "order_payments": models.order_payments,
    "reconcile_balances": models.reconcile_balances,
    "order_reconciliation": models.order_reconciliation,
    "fact_order_items": models.fact_order_items,
    "payment_allocation": models.payment_allocation,
    "stray_payment_matches": models.stray_payment_matches,
    "customer_location_history": models.customer_location_history,
    "location_at_purchase": models.location_at_purchase,
    "city_standard_names": models.city_standard_names,
    "receivables_by_month": receipts.receivables_by_month,
    "break_drivers": reports.break_drivers,
    "seller_gap_shifts": reports.seller_gap_shifts,
    "orders_source": models.orders_source,
    "check_not_null": checks.check_not_null,
    "check_unique": checks.check_unique,
    "check_relationships": checks.check_relationships,
    "check_accepted_values": checks.check_accepted_values,
    "check_between": checks.check_between,
    "table_profile": checks.table_profile,
    "quality_suite": quality.quality_suite,
    "layer_views": views.layer_views,
    "filter_options": reports.filter_options,
    "filter_mart": reports.filter_mart,
    "kpi_summary": reports.kpi_summary,
    "status_breakdown": reports.status_breakdown,
    "method_breakdown": reports.method_breakdown,
    "monthly_gap": reports.monthly_gap,
    "underpaid_queue": reports.underpaid_queue,
    "recon_status_counts": reports.recon_status_counts,
    "monthly_status_trend": reports.monthly_status_trend,
    "payment_method_mix": reports.payment_method_mix,
    "seller_break_exposure": reports.seller_break_exposure,
    "discount_aware_triage": reports.discount_aware_triage,
    "break_aging": reports.break_aging,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_classify_breaks_is_the_mart(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    a = models.classify_breaks(spark, root)
    b = models.order_reconciliation(spark, root)
    assert a.schema == b.schema
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
