"""Hand-worked cases of the money shares, stray payments, moves, mart changes and the quarantine."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from paymatch.operators import staging
from paymatch.operators.allocation import payment_allocation, stray_payment_matches
from paymatch.operators.changes import break_changes
from paymatch.operators.locations import customer_location_history
from paymatch.plans import models, reports, sampling
from paymatch.plans.medallion import quarantined_build
from paymatch.sources.store import read_table, store_table
from tests.builders import T0, header, line, payment, table

D = Decimal


def _items(spark, rows):
    return staging.stg_order_items(table(spark, "order_lines", rows))


def _payments(spark, rows):
    return staging.stg_order_payments(table(spark, "order_payments", rows))


def test_left_over_cents_go_to_the_lines_that_lost_most(spark):
    items = _items(spark, [
        line("thirds", 1, 10, 0), line("thirds", 2, 10, 0), line("thirds", 3, 10, 0),
        line("uneven", 1, 1, 0), line("uneven", 2, 2, 0),
        line("refund", 1, 10, 0), line("refund", 2, 20, 0),
        line("free", 1, 0, 0), line("unpaid", 1, 5, 5), line("part", 1, 5, None), line("part", 2, 5, 5),
        line(None, 1, 5, 5)])
    payments = _payments(spark, [
        payment("thirds", 1, "boleto", 100), payment("uneven", 1, "boleto", 1), payment("refund", 1, "boleto", -0.01),
        payment("free", 1, "boleto", 3), payment("part", 1, "boleto", 7), payment(None, 1, "boleto", 7)])
    got = {(r["order_id"], r["item_number"]): r["allocated"] for r in payment_allocation(items, payments).collect()}
    assert got == {
        ("thirds", 1): D("33.34"), ("thirds", 2): D("33.33"), ("thirds", 3): D("33.33"),
        ("uneven", 1): D("0.33"), ("uneven", 2): D("0.67"),
        # Both shares round down to -0.01; the line that lost more gets its cent back.
        ("refund", 1): D("0.00"), ("refund", 2): D("-0.01"),
        ("free", 1): None, ("unpaid", 1): None, ("part", 1): None, ("part", 2): D("7.00"), (None, 1): None}


def test_stray_payments_match_only_when_both_sides_are_alone(spark):
    orders = staging.stg_orders(table(spark, "shop_orders", [header(o) for o in ("a", "b", "c", "d")]))
    items = _items(spark, [line("a", 1, 10, 0), line("b", 1, 20, 0), line("c", 1, 20, 0), line("d", 1, 30, 0)])
    payments = _payments(spark, [
        payment("a", 1, "boleto", 4), payment("gone", 1, "boleto", 6), payment(None, 2, "boleto", 20),
        payment(None, 3, "boleto", 30), payment(None, 4, "boleto", 30), payment(None, 5, "boleto", None)])
    got = {r["payment_sequential"]: (r["candidates"], r["matched_order_id"])
           for r in stray_payment_matches(orders, items, payments).collect()}
    assert got == {1: (1, "a"), 2: (2, None), 3: (1, None), 4: (1, None), 5: (0, None)}


def test_a_return_to_an_earlier_place_starts_a_new_stay(spark):
    days = [0, 1, 40, 80, 81]
    cities = ["x", "x", "x", None, "x"]
    buyers = table(spark, "buyers", [
        {"customer_id": f"c{i}", "customer_unique_id": "p", "customer_zip_code_prefix": "01", "customer_city": c,
         "customer_state": "SP"} for i, c in enumerate(cities)] * 2)
    orders = table(spark, "shop_orders", [
        header(f"o{i}", at=T0 + dt.timedelta(days=d), customer_id=f"c{i}") for i, d in enumerate(days)])
    rows = customer_location_history(staging.stg_customers(buyers), staging.stg_orders(orders)).orderBy("valid_from")
    times = [T0 + dt.timedelta(days=d) for d in (0, 80, 81)] + [None]
    assert [(r["city"], r["valid_from"], r["valid_to"], r["is_current"]) for r in rows.collect()] == [
        ("x", times[0], times[1], False), (None, times[1], times[2], False), ("x", times[2], None, True)]


def test_a_mart_equals_itself_and_changes_are_named(spark):
    schema = "order_id string, recon_status string, paid_minus_value decimal(18,2)"
    old = spark.createDataFrame([("a", "underpaid", D(-5)), ("b", "reconciled", D(0)), ("c", "underpaid", D(-5)),
                                 ("d", "reconciled", D(0)), ("e", "underpaid", D(-1)), (None, "underpaid", D(1))], schema)
    new = spark.createDataFrame([("a", "reconciled", D(0)), ("b", "underpaid", D(-3)), ("c", "underpaid", D(-4)),
                                 ("c", "underpaid", D(-4)), ("d", "reconciled", D("0.01")), ("f", "reconciled", D(0))],
                                schema)
    assert break_changes(old, old).count() == 0
    assert {(r["order_id"], r["change"]) for r in break_changes(old, new).collect()} == {
        ("a", "resolved"), ("b", "broken"), ("c", "changed"), ("d", "changed"), ("e", "removed"), ("f", "added")}


def test_every_row_is_accepted_or_quarantined_and_the_checks_pass(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    result = quarantined_build(spark, root, f"{scratch}/mart", f"{scratch}/quarantine")
    assert result.published and not result.failed
    failed = {r["order_id"] for r in read_table(spark, f"{scratch}/quarantine/failed_orders").collect()}
    for name in ("stg_orders", "stg_order_items", "stg_order_payments"):
        rows = getattr(models, name)(spark, root)
        held = read_table(spark, f"{scratch}/quarantine/{name}")
        expected = [r for r in rows.collect() if r["order_id"] is None or r["order_id"] in failed]
        assert held.count() == len(expected) > 0
        assert held.where("size(failed_checks) = 0 OR failed_checks IS NULL").count() == 0


def test_a_sample_of_all_orders_builds_the_whole_mart_again_and_again(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    whole = models.order_reconciliation(spark, root).where("order_status IS NOT NULL")
    for _ in range(2):
        result = sampling.sampled_build(spark, root, scratch, n=1_000_000)
        assert len(result.outcomes) == 27
        assert result.mart.exceptAll(whole).count() == 0 and whole.exceptAll(result.mart).count() == 0


def test_an_empty_selection_still_has_a_total(spark, data_dir, scratch):
    store_table(models.order_reconciliation(spark, f"{data_dir}/sf0.001"), f"{scratch}/mart")
    figures = reports.dashboard_refresh(spark, f"{scratch}/mart", f"{scratch}/out", statuses=[])
    assert [tuple(r) for r in figures.collect()] == [("total", "all", 0, D("0.00"))]
    reports.dashboard_refresh(spark, f"{scratch}/mart", f"{scratch}/out")
    queue = read_table(spark, f"{scratch}/out/underpaid_queue")
    assert queue.count() > 0 and "item_count" in queue.columns


def test_a_dashboard_of_one_status_counts_only_its_orders(spark, data_dir, scratch):
    mart = store_table(models.order_reconciliation(spark, f"{data_dir}/sf0.001"), f"{scratch}/mart")
    figures = reports.dashboard_refresh(spark, f"{scratch}/mart", f"{scratch}/out", statuses=["delivered"])
    paid = mart.where("dominant_payment_type IS NOT NULL AND order_status IS NOT NULL")
    delivered = paid.where("order_status = 'delivered'").count()
    assert figures.where("report = 'total'").first()["orders"] == delivered < paid.count()
