"""Layer views compute on read; reports keep their orders and edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paymatch.operators import reports as R
from paymatch.plans import models
from paymatch.plans.freshness import source_freshness
from paymatch.plans.views import layer_views


def test_views_follow_a_replaced_landed_copy(spark, data_dir, scratch):
    root = f"{scratch}/landed"
    src = f"{data_dir}/sf0.001"
    for name in ("shop_orders", "order_lines", "order_payments", "order_reviews", "buyers",
                 "products", "sellers", "category_names"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    counts = {r["view"]: r["rows"] for r in layer_views(spark, root).collect()}
    assert counts["stg_orders"] == 400 and len(counts) == 12
    spark.read.parquet(f"{data_dir}/sf0.01/shop_orders.parquet").write.mode("overwrite") \
        .parquet(f"{root}/shop_orders.parquet")
    assert spark.table("stg_orders").count() == 4000


def test_report_orders(spark, data_dir):
    mart = models.order_reconciliation(spark, f"{data_dir}/sf0.01")
    sel = R.filter_mart(mart)
    status = [(r["status"], r["orders"]) for r in R.status_breakdown(sel).collect()]
    assert status == sorted(status, key=lambda x: (-x[1], x[0]))
    queue = [(r["paid_minus_value"], r["order_id"]) for r in R.underpaid_queue(sel).collect()]
    assert queue == sorted(queue)
    months = [r["order_month"] for r in R.monthly_gap(sel).collect()]
    assert months == sorted(months)
    facets = [(r["facet"], r["value"]) for r in R.filter_options(mart).collect()]
    order = {"order_status": 0, "recon_status": 1, "dominant_payment_type": 2}
    assert facets == sorted(facets, key=lambda x: (order[x[0]], x[1].encode()))
    shares = R.recon_status_counts(mart).collect()
    assert abs(sum(r["share"] for r in shares) - 1) < 1e-12


def test_selection_edge_cases(spark, data_dir):
    mart = models.order_reconciliation(spark, f"{data_dir}/sf0.01")
    assert R.filter_mart(mart, statuses=[]).count() == 0
    (kpi,) = R.kpi_summary(R.filter_mart(mart, methods=[])).collect()
    assert (kpi["orders"], kpi["reconciled"], kpi["reconciled_rate"], kpi["flagged_gap"]) == (
        0, 0, None, Decimal("0.00"))
    narrowed = R.filter_mart(mart, recon_statuses=["underpaid"], methods=["boleto", "voucher"])
    assert narrowed.where(~F.col("dominant_payment_type").isin("boleto", "voucher")).count() == 0
    default = R.filter_mart(mart)
    assert default.where(F.col("order_status").isNull() | F.col("dominant_payment_type").isNull()).count() == 0


def test_freshness_statuses(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    latest = spark.read.parquet(f"{root}/shop_orders.parquet").agg(F.max("order_purchase_timestamp")).first()[0]
    now = latest + dt.timedelta(hours=30)
    rows = {r["source"]: r for r in source_freshness(
        spark, root, now=now, warn_after=dt.timedelta(hours=24), error_after=dt.timedelta(days=400)).collect()}
    assert rows["shop_orders"]["status"] == "warn"
    assert abs(rows["shop_orders"]["age_hours"] - 30) < 1e-9
    assert rows["order_payments"]["status"] == "unknown" and rows["order_payments"]["latest_at"] is None
    assert rows["order_reviews"]["latest_at"] is not None


@pytest.mark.parametrize("view,model", [("dim_customers", "dim_customers"),
                                        ("dim_products", "dim_products"),
                                        ("int_order_values", "order_values"),
                                        ("int_order_payments", "order_payments")])
def test_silver_views_equal_the_dataframe_models(spark, data_dir, view, model):
    root = f"{data_dir}/odd"
    layer_views(spark, root)
    a, b = spark.table(view), getattr(models, model)(spark, root)
    assert a.dtypes == b.dtypes
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_break_aging_bucket_edges(spark):
    base = dt.datetime(2018, 6, 30, 12, 0)
    rows = [("a", base - dt.timedelta(days=7), "underpaid", Decimal("-1.00")),
            ("b", base - dt.timedelta(days=8), "underpaid", Decimal("-2.00")),
            ("c", base - dt.timedelta(days=181), "underpaid", Decimal("-3.00")),
            ("d", base + dt.timedelta(days=2), "underpaid", Decimal("-4.00")),
            ("e", None, "missing_items", Decimal("5.00")),
            ("f", base, "reconciled", Decimal("0.00"))]
    mart = spark.createDataFrame(rows, "order_id string, ordered_at timestamp_ntz, recon_status string, "
                                       "paid_minus_value decimal(18,2)")
    got = [(r["status"], r["age_bucket"], r["orders"], r["abs_gap"])
           for r in R.break_aging(mart, now=base).collect()]
    assert got == [("missing_items", "unknown", 1, Decimal("5.00")),
                   ("underpaid", "over 180 days", 1, Decimal("3.00")),
                   ("underpaid", "8-30 days", 1, Decimal("2.00")),
                   ("underpaid", "0-7 days", 2, Decimal("5.00"))]


def test_results_do_not_depend_on_the_session_time_zone(spark, data_dir):
    root = f"{data_dir}/odd"
    utc = models.order_reconciliation(spark, root).collect()
    latest = spark.read.parquet(f"{root}/shop_orders.parquet").agg(F.max("order_purchase_timestamp")).first()[0]
    now = latest + dt.timedelta(hours=5)
    fresh_utc = source_freshness(spark, root, now=now).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert sorted(map(tuple, models.order_reconciliation(spark, root).collect()), key=repr) == \
            sorted(map(tuple, utc), key=repr)
        assert source_freshness(spark, root, now=now).collect() == fresh_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
