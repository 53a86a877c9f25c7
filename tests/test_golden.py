"""Hand-worked reconciliation cases, including the easy-to-get-wrong ones."""

from __future__ import annotations

from decimal import Decimal

import pytest

from paymatch.operators import dimensions, reconcile, rollups, staging
from tests.builders import header, line, payment, table

D = Decimal

# (case, lines as (price, freight), payments as (method, value), gap, status, extra checks)
CASES = [
    ("exact_many_to_many", [(40, 5), (50, 5)], [("credit_card", 60), ("boleto", 40)], "0.00", "reconciled",
     {"item_count": 2, "payment_row_count": 2}),
    ("one_cent_over", [(90, 10)], [("credit_card", 100.01)], "0.01", "reconciled", {}),
    ("one_cent_under_voucher", [(90, 10)], [("voucher", 99.99)], "-0.01", "reconciled", {}),
    ("two_cents_over", [(90, 10)], [("credit_card", 100.02)], "0.02", "overpaid_or_interest", {}),
    ("two_cents_under", [(90, 10)], [("credit_card", 99.98)], "-0.02", "underpaid", {}),
    ("tiny_voucher_large_gap", [(90, 10)], [("credit_card", 9), ("voucher", 1)], "-90.00",
     "voucher_reduced", {}),
    ("voucher_overpaid", [(90, 10)], [("credit_card", 100), ("voucher", 5)], "5.00",
     "overpaid_or_interest", {}),
    ("tied_methods", [(90, 10)], [("credit_card", 50), ("boleto", 50)], "0.00", "reconciled",
     {"dominant_payment_type": "boleto"}),
    ("sum_beats_largest_row", [(90, 10)], [("credit_card", 40), ("voucher", 30), ("voucher", 30)],
     "0.00", "reconciled", {"dominant_payment_type": "voucher"}),
    ("no_payment", [(90, 10)], [], "-100.00", "missing_payment",
     {"dominant_payment_type": None, "used_voucher": None}),
    ("no_items", [], [("credit_card", 70)], "70.00", "missing_items", {"item_count": None}),
    ("zero_payment", [(90, 10)], [("not_defined", 0)], "-100.00", "underpaid", {}),
    ("null_payment_value", [(90, 10)], [("credit_card", None)], "-100.00", "missing_payment",
     {"payment_row_count": 1, "dominant_payment_type": "credit_card"}),
    ("null_total_loses", [(90, 10)], [("boleto", None), ("credit_card", 100)], "0.00", "reconciled",
     {"dominant_payment_type": "credit_card"}),
    ("null_method", [(90, 10)], [(None, 80)], "-20.00", "underpaid",
     {"used_voucher": False, "dominant_payment_type": None}),
    ("null_freight", [(90, 10), (30, None)], [("credit_card", 100)], "0.00", "reconciled",
     {"order_value": D("100.00")}),
    ("negative_payment", [(90, 10)], [("credit_card", 110), ("credit_card", -10)], "0.00",
     "reconciled", {}),
]


@pytest.fixture(scope="module")
def mart(spark):
    headers, lines, pays = [], [], []
    for case, ls, ps, *_ in CASES:
        headers.append(header(case))
        lines += [line(case, i + 1, p, f) for i, (p, f) in enumerate(ls)]
        pays += [payment(case, i + 1, k, v) for i, (k, v) in enumerate(ps)]
    # No header; header only; NULL order id on both sides.
    lines += [line("no_header", 1, 90, 10), line(None, 1, 90, 10)]
    pays += [payment("no_header", 1, "credit_card", 100), payment(None, 1, "credit_card", 100)]
    headers.append(header("header_only"))
    o = staging.stg_orders(table(spark, "shop_orders", headers))
    i = staging.stg_order_items(table(spark, "order_lines", lines))
    p = staging.stg_order_payments(table(spark, "order_payments", pays))
    rows = reconcile.order_reconciliation(o, i, p).collect()
    return rows, (o, i, p)


def _by_id(rows):
    out = {}
    for r in rows:
        out.setdefault(r["order_id"], []).append(r)
    return out


@pytest.mark.parametrize("case,lines,pays,gap,status,extra", CASES, ids=[c[0] for c in CASES])
def test_case(mart, case, lines, pays, gap, status, extra):
    (row,) = _by_id(mart[0])[case]
    assert row["paid_minus_value"] == D(gap)
    assert row["recon_status"] == status
    for col, value in extra.items():
        assert row[col] == value, col


def test_no_header_keeps_row_without_status(mart):
    (row,) = _by_id(mart[0])["no_header"]
    assert row["order_status"] is None and row["order_month"] is None
    assert row["recon_status"] == "reconciled"


def test_header_only_is_absent(mart):
    assert "header_only" not in _by_id(mart[0])


def test_null_order_id_gives_two_one_sided_rows(mart):
    rows = _by_id(mart[0])[None]
    assert sorted(r["recon_status"] for r in rows) == ["missing_items", "missing_payment"]
    assert sorted(r["paid_minus_value"] for r in rows) == [D("-100.00"), D("100.00")]
    assert all(r["dominant_payment_type"] is None for r in rows)


def test_schema_and_types(mart, spark):
    o, i, p = mart[1]
    df = reconcile.order_reconciliation(o, i, p)
    assert df.columns == reconcile.MART_COLUMNS
    types = dict(df.dtypes)
    assert types["order_value"] == "decimal(18,2)" and types["paid_minus_value"] == "decimal(18,2)"
    assert types["item_count"] == "bigint" and types["ordered_at"] == "timestamp_ntz"


def test_repeated_header_repeats_rows(spark):
    o = staging.stg_orders(table(spark, "shop_orders", [header("a"), header("a", status="shipped")]))
    i = staging.stg_order_items(table(spark, "order_lines", [line("a", 1, 10, 1)]))
    p = staging.stg_order_payments(table(spark, "order_payments", [payment("a", 1, "boleto", 11)]))
    rows = reconcile.order_reconciliation(o, i, p).collect()
    assert sorted(r["order_status"] for r in rows) == ["delivered", "shipped"]


def test_order_values_null_parts(spark):
    i = staging.stg_order_items(table(spark, "order_lines", [
        line("a", 1, 90, 10), line("a", 2, 30, None), line("a", 3, None, 5), line(None, 1, 1, 1)]))
    rows = {r["order_id"]: r for r in rollups.order_values(i).collect()}
    assert rows["a"]["item_count"] == 3
    assert rows["a"]["items_price"] == D("120.00") and rows["a"]["items_freight"] == D("15.00")
    assert rows["a"]["order_value"] == D("100.00")
    assert rows[None]["item_count"] == 1


def test_payment_totals_voucher_flag_and_distinct(spark):
    p = staging.stg_order_payments(table(spark, "order_payments", [
        payment("a", 1, "voucher", 1), payment("a", 2, "Credit_Card", 2), payment("a", 3, "credit_card", 3),
        payment("b", 1, None, 4), payment("c", 1, "boleto", None)]))
    rows = {r["order_id"]: r for r in rollups.payment_totals(p).collect()}
    assert rows["a"]["distinct_payment_types"] == 3 and rows["a"]["used_voucher"] is True
    assert rows["b"]["distinct_payment_types"] == 0 and rows["b"]["used_voucher"] is False
    assert rows["c"]["total_paid"] is None and rows["c"]["payment_row_count"] == 1


def test_dim_customers_keeps_smallest_id_whole(spark):
    buyers = table(spark, "buyers", [
        {"customer_id": "b", "customer_unique_id": "u", "customer_zip_code_prefix": "02000",
         "customer_city": "rio", "customer_state": "RJ"},
        {"customer_id": "a", "customer_unique_id": "u", "customer_zip_code_prefix": "01000",
         "customer_city": None, "customer_state": "SP"},
        {"customer_id": None, "customer_unique_id": "u", "customer_zip_code_prefix": "00000",
         "customer_city": "x", "customer_state": "XX"},
        {"customer_id": "z", "customer_unique_id": None, "customer_zip_code_prefix": "09000",
         "customer_city": "y", "customer_state": "YY"},
    ])
    rows = {r["customer_unique_id"]: r for r in dimensions.dim_customers(staging.stg_customers(buyers)).collect()}
    assert (rows["u"]["zip_code_prefix"], rows["u"]["city"], rows["u"]["state"]) == ("01000", None, "SP")
    assert rows[None]["zip_code_prefix"] == "09000"


def test_dim_products_fallbacks(spark):
    products = table(spark, "products", [
        {"product_id": "1", "product_category_name": "beleza"},
        {"product_id": "2", "product_category_name": "sem_traducao"},
        {"product_id": "3", "product_category_name": "nula"},
        {"product_id": "4", "product_category_name": None},
        {"product_id": "5", "product_category_name": "dup"},
    ])
    lookup = table(spark, "category_names", [
        {"product_category_name": "beleza", "product_category_name_english": "beauty"},
        {"product_category_name": "nula", "product_category_name_english": None},
        {"product_category_name": "dup", "product_category_name_english": "twice"},
        {"product_category_name": "dup", "product_category_name_english": "twice"},
    ])
    out = dimensions.dim_products(staging.stg_products(products), staging.stg_category_translation(lookup))
    got = sorted((r["product_id"], r["category"]) for r in out.collect())
    assert got == [("1", "beauty"), ("2", "sem_traducao"), ("3", "nula"), ("4", "unknown"),
                   ("5", "twice"), ("5", "twice")]


def test_discount_aware_triage_splits_explained_breaks(spark):
    from paymatch.operators.explain import discount_aware_triage

    heads = [header(k) for k in ("covered", "exceeded", "interest", "over")]
    lines = [line(k, 1, 90, 10) for k in ("covered", "exceeded", "interest", "over")]
    pays = [payment("covered", 1, "credit_card", 95), payment("covered", 2, "voucher", 3),
            payment("exceeded", 1, "credit_card", 50), payment("exceeded", 2, "voucher", 3),
            payment("interest", 1, "credit_card", 110, installments=6),
            payment("over", 1, "boleto", 110)]
    o = staging.stg_orders(table(spark, "shop_orders", heads))
    i = staging.stg_order_items(table(spark, "order_lines", lines))
    p = staging.stg_order_payments(table(spark, "order_payments", pays))
    got = {r["order_id"]: (r["recon_status"], r["refined_status"], r["voucher_paid"])
           for r in discount_aware_triage(o, i, p).collect()}
    assert got["covered"] == ("voucher_reduced", "voucher_covered", D("3.00"))
    assert got["exceeded"] == ("voucher_reduced", "voucher_exceeded", D("3.00"))
    assert got["interest"][1] == "instalment_interest"
    assert got["over"][1] == "overpaid"


def test_dim_date_covers_every_day(spark):
    import datetime as dt

    from paymatch.operators.dimensions import dim_date

    times = [(dt.datetime(2016, 2, 28, 23, 59),), (dt.datetime(2016, 3, 2, 0, 1),), (None,)]
    df = spark.createDataFrame(times, "ordered_at timestamp_ntz")
    rows = [tuple(r) for r in dim_date(df, "ordered_at").orderBy("date").collect()]
    assert [r[0] for r in rows] == [dt.date(2016, 2, 28), dt.date(2016, 2, 29), dt.date(2016, 3, 1),
                                    dt.date(2016, 3, 2)]
    assert rows[0][1:] == (2016, 2, 28, 7, "2016-02")  # a Sunday
    assert rows[2][4:] == (2, "2016-03")  # a Tuesday
    empty = spark.createDataFrame([], "ordered_at timestamp_ntz")
    assert dim_date(empty, "ordered_at").count() == 0
