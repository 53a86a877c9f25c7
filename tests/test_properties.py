"""Laws of the mart on generated ledgers, checked with hypothesis."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paymatch.operators import reconcile, staging
from tests.builders import header, line, payment, table

ids = st.sampled_from(["a", "b", "c", "d", None])
money = st.one_of(st.none(), st.integers(-500, 50_000).map(lambda c: c / 100))
methods = st.sampled_from(["credit_card", "boleto", "voucher", "debit_card", None, "Credit_Card"])
lines_st = st.lists(st.tuples(ids, money, money), max_size=12)
pays_st = st.lists(st.tuples(ids, methods, money), max_size=12)
heads_st = st.lists(st.sampled_from(["a", "b", "c", "e"]), max_size=5, unique=True)


def _cents(v):
    return round(v * 100)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=lines_st, pays=pays_st, heads=heads_st)
def test_mart_laws(spark, lines, pays, heads):
    o = staging.stg_orders(table(spark, "shop_orders", [header(h) for h in heads]))
    i = staging.stg_order_items(table(spark, "order_lines",
                                      [line(k, n, p, f) for n, (k, p, f) in enumerate(lines)]))
    p = staging.stg_order_payments(table(spark, "order_payments",
                                         [payment(k, n, m, v) for n, (k, m, v) in enumerate(pays)]))
    mart = reconcile.order_reconciliation(o, i, p)
    rows = mart.collect()
    # One row per id seen on either side; the NULL id gives one row per side.
    keys = {k for k, *_ in lines if k is not None} | {k for k, *_ in pays if k is not None}
    nulls = int(any(k is None for k, *_ in lines)) + int(any(k is None for k, *_ in pays))
    assert sorted(r["order_id"] for r in rows if r["order_id"] is not None) == sorted(keys)
    assert sum(r["order_id"] is None for r in rows) == nulls
    # Gaps add up to everything paid less everything worth, in exact cents.
    paid = sum(_cents(v) for _, _, v in pays if v is not None)
    worth = sum(_cents(a) + _cents(b) for _, a, b in lines if a is not None and b is not None)
    assert sum(r["paid_minus_value"] for r in rows) == Decimal(paid - worth) / 100
    assert {r["recon_status"] for r in rows} <= set(reconcile.STATUSES)
    # Repartitioning the inputs changes nothing.
    again = reconcile.order_reconciliation(o.repartition(3), i.repartition(5), p.repartition(2))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, rows))


def test_hot_keys_match_brute_force(spark):
    # One order holds a third of all rows and a third have no order id.
    lines, pays = [], []
    for n in range(900):
        key = "hot" if n % 3 == 0 else (None if n % 3 == 1 else f"o{n % 50}")
        lines.append(line(key, n, (n % 97) + 0.13, (n % 7) / 4))
        pays.append(payment(key, n, ["credit_card", "voucher", "boleto"][n % 3], (n % 89) + 0.37))
    o = staging.stg_orders(table(spark, "shop_orders", [header("hot")] + [header(f"o{i}") for i in range(50)]))
    i = staging.stg_order_items(table(spark, "order_lines", lines).repartition(16))
    p = staging.stg_order_payments(table(spark, "order_payments", pays).repartition(16))
    rows = {(r["order_id"], r["item_count"] is None): r
            for r in reconcile.order_reconciliation(o, i, p).collect()}
    for key in ("hot", "o1"):
        mine_l = [x for x in lines if x["order_id"] == key]
        mine_p = [x for x in pays if x["order_id"] == key]
        r = rows[(key, False)]
        assert r["item_count"] == len(mine_l)
        value = sum(_cents(x["price"]) + _cents(x["freight_value"]) for x in mine_l)
        paid = sum(_cents(x["payment_value"]) for x in mine_p)
        assert r["order_value"] == Decimal(value) / 100 and r["total_paid"] == Decimal(paid) / 100
        by_method = {}
        for x in mine_p:
            by_method[x["payment_type"]] = by_method.get(x["payment_type"], 0) + _cents(x["payment_value"])
        best = min(by_method.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        assert r["dominant_payment_type"] == best
    null_lines = [x for x in lines if x["order_id"] is None]
    assert rows[(None, False)]["item_count"] == len(null_lines)
    assert rows[(None, True)]["payment_row_count"] == sum(x["order_id"] is None for x in pays)
