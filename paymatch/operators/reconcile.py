"""The reconciliation mart: what was paid per order against what it was worth.

Plan shape. Each side is rolled up per ``order_id`` before the sides meet,
so split payments never multiply item lines:

* value side: line facts, one hash aggregate (lines shuffle once, after a
  map-side partial sum);
* paid side: per-(order, method) sums, then per order with the dominant
  method (two small shuffles, each after a map-side combine).

Both rollups come out hash-partitioned by ``order_id``, so their union and
the final per-order combine need no further shuffle. Splitting the NULL-key
group back into its one-sided rows is a generator, which keeps that
partitioning, so the header join shuffles only the headers.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymatch.functions.money import cents_to_money
from paymatch.operators.rollups import (
    line_facts, paid_rollup, payment_method_facts, value_rollup)

STATUSES = ("reconciled", "missing_items", "missing_payment",
            "overpaid_or_interest", "underpaid", "voucher_reduced")

BALANCE_COLUMNS = ["order_id", "order_status", "ordered_at", "order_month", "order_value",
                   "item_count", "total_paid", "payment_row_count", "used_voucher",
                   "dominant_payment_type", "paid_minus_value"]
MART_COLUMNS = BALANCE_COLUMNS + ["recon_status"]

_VALUE_SIDE = {"item_count": "long", "order_value_cents": "long"}
_PAID_SIDE = {"payment_row_count": "long", "used_voucher": "boolean",
              "total_paid_cents": "long", "dominant_payment_type": "string"}
# Paid-side explanations, carried only when asked for: inside the generator's
# structs the optimizer could not prune them.
_EXPLAIN_SIDE = {"voucher_cents": "long", "max_installments": "long"}


def _side(df: DataFrame, present: dict[str, str], absent: dict[str, str]) -> DataFrame:
    cols = [F.col(c).cast(t).alias(c) for c, t in present.items()]
    cols += [F.lit(None).cast(t).alias(c) for c, t in absent.items()]
    return df.select("order_id", *cols)


def combine_sides(values: DataFrame, paid: DataFrame, explain: bool = False) -> DataFrame:
    """One row per order id with both rollups side by side.

    The rollups hold at most one row per key, so ``max`` just picks the
    present side. NULL keys never pair: the NULL-key group is split back
    into a value-only and a paid-only row, and the paid one has no dominant
    method. With ``explain`` the paid side also carries the voucher value
    and the most instalments.
    """
    paid_side = {**_PAID_SIDE, **(_EXPLAIN_SIDE if explain else {})}
    both = _side(values, _VALUE_SIDE, paid_side).unionByName(_side(paid, paid_side, _VALUE_SIDE))
    rolled = both.groupBy("order_id").agg(*[F.max(c).alias(c) for c in {**_VALUE_SIDE, **paid_side}])
    whole = F.struct(*[F.col(c) for c in {**_VALUE_SIDE, **paid_side}])
    value_only = F.struct(*[F.col(c) for c in _VALUE_SIDE],
                          *[F.lit(None).cast(t).alias(c) for c, t in paid_side.items()])
    paid_only = F.struct(*[F.lit(None).cast(t).alias(c) for c, t in _VALUE_SIDE.items()],
                         *[F.lit(None).cast(t).alias(c) if c == "dominant_payment_type" else F.col(c)
                           for c, t in paid_side.items()])
    sides = F.when(
        F.col("order_id").isNull(),
        F.filter(F.array(value_only, paid_only),
                 lambda s: s["item_count"].isNotNull() | s["payment_row_count"].isNotNull()),
    ).otherwise(F.array(whole))
    return rolled.select("order_id", F.inline(sides))


def attach_headers(sides: DataFrame, orders: DataFrame, explain: bool = False) -> DataFrame:
    """Join headers by order id and compute the signed gap, exactly.

    Every header row with the id yields a row, so repeated headers show as
    repeated mart rows; an id without a header keeps NULL status and date.
    With ``explain`` the paid side's voucher value and most instalments are
    kept as ``voucher_paid`` and ``max_installments``.
    """
    headers = orders.select("order_id", "order_status", "ordered_at")
    joined = sides.join(headers, "order_id", "left")
    gap = (F.coalesce(F.col("total_paid_cents"), F.lit(0))
           - F.coalesce(F.col("order_value_cents"), F.lit(0)))
    return joined.select(
        "order_id", "order_status", "ordered_at",
        F.date_format(F.to_date("ordered_at"), "yyyy-MM").alias("order_month"),
        cents_to_money(F.col("order_value_cents")).alias("order_value"),
        "item_count",
        cents_to_money(F.col("total_paid_cents")).alias("total_paid"),
        "payment_row_count", "used_voucher", "dominant_payment_type",
        cents_to_money(gap).alias("paid_minus_value"),
        *([F.when(F.col("payment_row_count").isNotNull(),
                  cents_to_money(F.coalesce(F.col("voucher_cents"), F.lit(0)))).alias("voucher_paid"),
           "max_installments"] if explain else []),
    )


def reconcile_balances(orders: DataFrame, items: DataFrame, payments: DataFrame,
                       explain: bool = False) -> DataFrame:
    """Both sides per order, one-sided orders kept, header and gap attached."""
    sides = combine_sides(value_rollup(line_facts(items)),
                          paid_rollup(payment_method_facts(payments)), explain)
    return attach_headers(sides, orders, explain)


def classify_breaks(balances: DataFrame, tolerance: Decimal = Decimal("0.01"),
                    voucher_label: str = "voucher_reduced") -> DataFrame:
    """Add ``recon_status`` by first-match triage; the tolerance is inclusive.

    Any voucher excuses any shortfall beyond the tolerance, and instalments
    play no part.
    """
    gap = F.col("paid_minus_value")
    status = (
        F.when(F.col("total_paid").isNull(), "missing_payment")
        .when(F.col("order_value").isNull(), "missing_items")
        .when(F.abs(gap) <= F.lit(tolerance), "reconciled")
        .when((gap < 0) & F.col("used_voucher"), voucher_label)
        .when(gap > 0, "overpaid_or_interest")
        .otherwise("underpaid")
    )
    return balances.withColumn("recon_status", status)


def order_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame,
                         tolerance: Decimal = Decimal("0.01")) -> DataFrame:
    """The mart over staged headers, items and payments, as one lazy plan."""
    return classify_breaks(reconcile_balances(orders, items, payments), tolerance)
