"""Receipts, alerts, closing figures, break drivers, shifts, periods and cities on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

import pytest

from paymatch.operators import cities, drivers, periods, receivables, shifts
from paymatch.operators.asof import valid_at
from paymatch.operators.receipts import receipt_orders, receipt_reconciliation
from paymatch.operators.staging import stage
from paymatch.streaming.alerts import standing_alerts, start_unpaid_order_alerts
from tests.builders import T0, header, line, payment, table

HOUR = dt.timedelta(hours=1)


def receipts(spark, rows):
    """Made-up receipts: (id, hours after T0, reference, amount)."""
    return table(spark, "receipts", [{"receipt_id": i, "received_at": T0 + h * HOUR, "reference": ref, "amount": a} for i, h, ref, a in rows])


def staged(spark, heads=(), lines=(), payments=()):
    return (stage("stg_orders", table(spark, "shop_orders", list(heads))), stage("stg_order_items", table(spark, "order_lines", list(lines))),
            stage("stg_order_payments", table(spark, "order_payments", list(payments))))


def test_receipts_find_their_order_by_reference_or_by_amount(spark):
    orders, _, payments = staged(
        spark, [header(o) for o in ("ab-1".replace("-", ""), "b", "c", "d", "e")],
        payments=[payment("ab1", 1, "boleto", 10), payment("b", 1, "boleto", 100), payment("c", 1, "boleto", 50), payment("d", 1, "boleto", 50),
                  payment("e", 1, "boleto", 70), payment(None, 1, "boleto", 5)])
    money = receipts(spark, [(1, 1, " AB-1 ", 10), (1, 1, " AB-1 ", 10),  # the same receipt twice
                             (2, 72, None, 98), (3, 2, "cut", 50), (4, 73, None, 70), (5, 2, None, -3)])
    found = {r["receipt_id"]: (r["order_id"], r["by_amount"]) for r in receipt_orders(orders, payments, money).collect()}
    # 98 of 100 fits; 50 fits two orders; 70 came an hour too late.
    assert found == {1: ("ab1", False), 2: ("b", True), 3: (None, False), 4: (None, False), 5: (None, False)}
    rows = {r["order_id"]: r for r in receipt_reconciliation(payments, receipt_orders(orders, payments, money)).collect()}
    assert rows[None]["received"] == Decimal("117.00") and rows[None]["receipts"] == 3 and rows[None]["total_paid"] is None
    assert rows["b"]["difference"] == Decimal("-2.00") and rows["b"]["by_amount"] == 1
    assert rows["e"]["received"] == 0 and len(rows) == 6


ALERT_ROWS = [(1, 10, "a", 5), (2, 80, "b", 5), (3, 81, None, 5), (4, 71, "C", 5), (5, 70, "d", -5), (6, 20, "e", 5), (7, 72, "f", 1), (8, 200, "x", 1)]


@pytest.mark.parametrize("order", [range(8), (7, 1, 2, 4, 0, 3, 5, 6)])
def test_alerts_do_not_depend_on_batches_or_order(spark, scratch, order):
    heads = [header(o) for o in "abcdefg"] + [header("late", at=T0 + 150 * HOUR), header("g", at=T0 - HOUR)]
    orders, _, _ = staged(spark, heads)
    for n, batch in enumerate(itertools.batched(order, 3)):
        part = receipts(spark, [ALERT_ROWS[i] for i in batch])
        part.write.parquet(f"{scratch}/in/{n}")
        start_unpaid_order_alerts(spark, f"{scratch}/in", part.schema, orders, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    found = {r["order_id"]: r["first_received_at"] for r in standing_alerts(spark, f"{scratch}/out").collect()}
    assert found == {"b": T0 + 80 * HOUR, "d": None, "g": None}


def test_an_alert_is_withdrawn_when_payment_in_time_shows_up_late(spark, scratch):
    orders, _, _ = staged(spark, [header("a"), header("b")])
    for n, rows in enumerate([[(1, 100, None, 1)], [(2, 5, "a", 1), (3, 101, "b", 1)]]):
        part = receipts(spark, rows)
        part.write.parquet(f"{scratch}/in/{n}")
        start_unpaid_order_alerts(spark, f"{scratch}/in", part.schema, orders, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
        assert {r["order_id"] for r in standing_alerts(spark, f"{scratch}/out").collect()} == [{"a", "b"}, {"b"}][n]


def test_months_close_with_what_is_owed_either_way(spark):
    may = dt.datetime(2018, 5, 2)
    orders, items, _ = staged(spark, [header("a"), header("b"), header("void", "canceled"), header("bare")],
                              [line("a", 1, 10, 1), line("b", 1, 20, 0), line("void", 1, 99, 0)])
    money = receipts(spark, [(1, 1, "a", 15), (3, 1, "void", 7), (4, 1, "nobody", 1)]).union(
        table(spark, "receipts", [{"receipt_id": 2, "received_at": may, "reference": "B", "amount": 20}]))
    rows = [tuple(r) for r in receivables.receivables_by_month(orders, items, money).orderBy("month").collect()]
    assert rows == [("2018-03", 31, 22, 20, 11, 1), ("2018-04", 0, 0, 20, 11, 1), ("2018-05", 0, 20, 0, 11, 0)]
    assert receivables.receivables_by_month(orders.limit(0), items, money).count() == 0


def test_drivers_stand_out_from_every_looser_combination(spark):
    # Only toys sold from SP break; toys and SP alone break less often.
    tuples, statuses = [], []
    for n, (category, state) in enumerate(itertools.product(("toys", "books"), ("SP", "RJ"))):
        for i in range(10):
            tuples.append((f"{n}-{i}", [(category, state, None, "boleto"), (category, state, None, "boleto")]))
            statuses.append((f"{n}-{i}", "underpaid" if n == 0 and i < 8 else "reconciled"))
    attributes = spark.createDataFrame(tuples, "order_id string, tuples array<struct<category string, seller_state string, "
                                               "customer_state string, dominant_payment_type string>>")
    mart = spark.createDataFrame(statuses, "order_id string, recon_status string")
    found = sorted(tuple(r)[:6] for r in drivers.break_drivers(attributes, mart, 10).na.fill("any").collect())
    assert found == [("any", "SP", "any", "any", 20, 8), ("toys", "SP", "any", "any", 10, 8), ("toys", "any", "any", "any", 20, 8)]
    assert drivers.break_drivers(attributes, mart, 11).count() == 2


def test_a_planted_shift_is_found_and_flat_series_have_none(spark):
    # Monthly gaps of made-up sellers; the second is flat, the third too short, the fourth ties.
    gaps = {"shifts": [0, 1, 0, -9, -10, -9], "flat": [2] * 8, "short": [0, 0, 0, 9, 9], "tie": [0, 5, 0, 0, 0, 5, 0]}
    months = [T0 + dt.timedelta(days=31 * m) for m in range(8)]
    orders = stage("stg_orders", table(spark, "shop_orders", [header(f"{m}", at=at) for m, at in enumerate(months)]))
    rows = [(f"{m}", s, Decimal(10), Decimal(10 + gap)) for s, values in gaps.items() for m, gap in enumerate(values)]
    allocated = spark.createDataFrame(rows, "order_id string, seller_id string, line_value decimal(18,2), allocated decimal(18,2)")
    found = {r["seller_id"]: r for r in shifts.seller_gap_shifts(allocated, orders).collect()}
    assert found.keys() == {"shifts", "tie"}
    assert found["shifts"]["shift_month"] == "2018-06" and found["shifts"]["mean_after"] == pytest.approx(-28 / 3)
    assert found["tie"]["shift_month"] == "2018-06" and 0 <= found["tie"]["explained"] < 0.2


def test_people_count_once_in_a_span_and_empty_months_are_none(spark):
    orders = stage("stg_orders", table(spark, "shop_orders", [
        header("1"), header("2", at=dt.datetime(2018, 5, 1)), header("3", at=dt.datetime(2018, 5, 9)), header("1")]))
    people = spark.createDataFrame([("c-1", "p"), ("c-2", "p"), ("c-3", "q"), ("c-4", None)], "customer_id string, customer_unique_id string")
    found = {tuple(r)[:2]: r["people"] for r in periods.buyers_by_period(periods.monthly_buyers(people, orders)).collect()}
    assert found == {("2018-03", "2018-03"): 1, ("2018-03", "2018-04"): 1, ("2018-03", "2018-05"): 2,
                     ("2018-04", "2018-04"): 0, ("2018-04", "2018-05"): 2, ("2018-05", "2018-05"): 2}
    assert periods.buyers_by_period(periods.monthly_buyers(people, orders.limit(0))).count() == 0


def test_cities_get_one_spelling_and_errors_are_followed_to_the_end(spark):
    # Made-up spellings: the second error leads to the first, which leads to the right name.
    names = [("SP", "São Paulo", 8100), ("SP", "SAO  PAULO ", 300), ("SP", "sao pauo", 400), ("SP", "sao pau", 20), ("SP", "sao pa", 1), ("RJ", "sao pauo", 1),
             ("SP", "santo", 40), ("SP", "santos", 1), ("SP", "abcde", 1), ("SP", "abcdf", 50), (None, "x", 2), ("SP", None, 2), ("SP", " ", 1)]
    records = spark.createDataFrame([n[:2] for n in names for _ in range(n[2])], "state string, city string")
    found = {(r["state"], r["city"]): (r["standard_city"], r["records"]) for r in cities.city_standard_names(records).collect()}
    right = {"São Paulo": "sao paulo", "SAO  PAULO ": "sao paulo", "sao pauo": "sao paulo", "sao pau": "sao paulo", "sao pa": "sao paulo",
             "santos": "santo", " ": ""}
    assert found == {(s, c): ("sao pauo" if s == "RJ" else right.get(c, c), n) for s, c, n in names if s and c}


def test_the_latest_state_by_then_is_found_across_months(spark):
    at = lambda month, day=1: dt.datetime(2018, month, day)
    states = spark.createDataFrame([("k", at(1), "first"), ("k", at(3, 5), None), ("k", at(3, 9), "third"), ("z", at(9), "never")],
                                   "id string, since timestamp_ntz, place string")
    events = [("k", at(1), 1), ("k", at(2, 7), 2), ("k", at(3, 5), 3), ("k", at(3, 9), 4), ("k", at(3, 9), 4), ("k", at(8), 5),
              ("k", dt.datetime(2017, 12, 31), 6), ("z", at(8), 7), (None, at(8), 8), ("new", at(8), 9)]
    found = valid_at(spark.createDataFrame(events, "id string, at timestamp_ntz, n int"), states, "id", "at", "since")
    assert sorted((r["n"], r["place"]) for r in found.collect() if r["place"]) == [(1, "first"), (2, "first"), (4, "third"), (4, "third"), (5, "third")]
    assert found.count() == len(events) and found.columns == ["id", "at", "n", "place"]
