"""Per-order rollups of the two sides of reconciliation.

Both sides are reduced to a common *fact* shape before they meet, so split
payments never multiply item lines:

* a line fact carries ``line_rows`` and the line's price, freight and value
  in cents (``value_cents`` is NULL when either part is NULL);
* a payment fact is one (order, method) group with its row count and summed
  cents.

Summing facts per order gives every rollup. All aggregates are algebraic
(sum, count, min of a struct), so Spark combines them map-side before the
shuffle and a hot order key never lands whole on one task.

Each rule is stated once, as the SQL text of a column. The DataFrame operators
select these texts, and the named views are made of the same ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymatch.functions.money import cents_sql, money_sql

VOUCHER = "voucher"

#: Columns of a fact and their types.
FACTS = {"order_id": "string", "is_payment": "boolean", "payment_type": "string", "line_rows": "bigint",
         "price_cents": "bigint", "freight_cents": "bigint", "value_cents": "bigint", "payment_rows": "bigint",
         "paid_cents": "bigint", "max_installments": "bigint"}
FACT_COLUMNS = list(FACTS)

# How facts of one group combine: counts and cents add up, instalments take the maximum.
_MAX_FACTS = {"max_installments"}


def _fact(**present: str) -> dict[str, str]:
    """All columns of a fact; those that the side doesn't have are NULL."""
    return {c: present.get(c, f"CAST(NULL AS {kind})") for c, kind in FACTS.items()}


LINE_FACT = _fact(
    order_id="order_id", is_payment="false", line_rows="1L", price_cents=cents_sql("price"),
    freight_cents=cents_sql("freight"), value_cents=f"{cents_sql('price')} + {cents_sql('freight')}")

PAYMENT_FACT = _fact(
    order_id="order_id", is_payment="true", payment_type="payment_type", payment_rows="1L",
    paid_cents=cents_sql("payment_value"), max_installments="CAST(installments AS BIGINT)")

#: Sums of payment facts per order and method.
METHOD_SUMS = {"payment_rows": "sum(payment_rows)", "paid_cents": "sum(paid_cents)", "max_installments": "max(max_installments)"}

#: The value side of an order: line count and cent sums (NULL without lines).
VALUE_SUMS = {"item_count": "sum(line_rows)", "items_price_cents": "sum(price_cents)",
              "items_freight_cents": "sum(freight_cents)", "order_value_cents": "sum(value_cents)"}

# The dominant method has the largest summed value. The minimum of these parts puts
# NULL sums last and larger sums first, and breaks ties by the code-point smallest
# method, NULL last.
_METHOD_RANK = ("named_struct('no_sum', paid_cents IS NULL, 'neg_sum', -paid_cents, "
                "'no_type', payment_type IS NULL, 'payment_type', payment_type)")

#: The paid side of an order, over facts already summed per payment method.
PAID_SUMS = {
    "payment_row_count": "sum(payment_rows)",
    "distinct_payment_types": "count(CASE WHEN is_payment THEN payment_type END)",
    "used_voucher": f"bool_or(CASE WHEN is_payment THEN coalesce(payment_type = '{VOUCHER}', false) END)",
    "total_paid_cents": "sum(paid_cents)",
    "dominant_payment_type": f"min(CASE WHEN is_payment THEN {_METHOD_RANK} END).payment_type",
    "voucher_cents": f"sum(CASE WHEN is_payment AND payment_type = '{VOUCHER}' THEN paid_cents END)",
    "max_installments": "max(CASE WHEN is_payment THEN max_installments END)",
}

ORDER_VALUES = {"order_id": "order_id", "item_count": "item_count", "items_price": money_sql("items_price_cents"),
                "items_freight": money_sql("items_freight_cents"), "order_value": money_sql("order_value_cents")}

PAYMENT_TOTALS = {c: c for c in ("order_id", "payment_row_count", "distinct_payment_types", "used_voucher")} | {
    "total_paid": money_sql("total_paid_cents")}

#: A NULL order id carries no dominant method: a NULL key matches nothing when totals and methods are paired.
ORDER_PAYMENTS = PAYMENT_TOTALS | {"dominant_payment_type": "CASE WHEN order_id IS NOT NULL THEN dominant_payment_type END"}


def columns_sql(columns: dict[str, str]) -> list[str]:
    """The columns as SQL text with their names."""
    return [f"{text} AS {name}" for name, text in columns.items()]


def _grouped(df: DataFrame, keys: list[str], sums: dict[str, str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.expr(text).alias(name) for name, text in sums.items()])


def _grouped_sql(relation: str, keys: list[str], sums: dict[str, str]) -> str:
    return f"SELECT {', '.join([*keys, *columns_sql(sums)])} FROM {relation} GROUP BY {', '.join(keys)}"


def _selected_sql(relation: str, columns: dict[str, str]) -> str:
    return f"SELECT {', '.join(columns_sql(columns))} FROM {relation}"


def order_values_sql(items: str) -> str:
    """``order_values`` of the named relation as a query."""
    facts = _selected_sql(items, LINE_FACT)
    return _selected_sql(f"({_grouped_sql(f'({facts})', ['order_id'], VALUE_SUMS)})", ORDER_VALUES)


def order_payments_sql(payments: str) -> str:
    """``order_payments`` of the named relation as a query."""
    facts = _selected_sql(payments, PAYMENT_FACT)
    methods = _grouped_sql(f"({facts})", ["order_id", "is_payment", "payment_type"], METHOD_SUMS)
    return _selected_sql(f"({_grouped_sql(f'({methods})', ['order_id'], PAID_SUMS)})", ORDER_PAYMENTS)


def line_facts(items: DataFrame) -> DataFrame:
    """One fact per staged item line."""
    return items.selectExpr(*columns_sql(LINE_FACT))


def payment_row_facts(payments: DataFrame) -> DataFrame:
    """One fact per staged payment row (before grouping by method)."""
    return payments.selectExpr(*columns_sql(PAYMENT_FACT))


def sum_facts(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Sum facts per ``keys``; sums of no non-NULL terms stay NULL."""
    sums = [(F.max(c) if c in _MAX_FACTS else F.sum(c)).alias(c) for c in FACT_COLUMNS if c not in keys]
    return facts.groupBy(*keys).agg(*sums).select(*FACT_COLUMNS)


def payment_method_facts(payments: DataFrame) -> DataFrame:
    """One fact per (order, payment method); NULL ids and methods group as one."""
    summed = _grouped(payment_row_facts(payments), ["order_id", "payment_type"], METHOD_SUMS)
    known = {c: c for c in ("order_id", "payment_type", *METHOD_SUMS)}
    return summed.selectExpr(*columns_sql(_fact(is_payment="true", **known)))


def value_rollup(line_fact_rows: DataFrame) -> DataFrame:
    """Per-order value side from line facts (single or pre-summed), in cents.

    Only sums and counts, so it runs as a hash aggregate combined map-side.
    """
    return _grouped(line_fact_rows, ["order_id"], VALUE_SUMS)


def paid_rollup(method_fact_rows: DataFrame) -> DataFrame:
    """Per-order paid side from per-method payment facts, in cents."""
    return _grouped(method_fact_rows, ["order_id"], PAID_SUMS)


def order_values(items: DataFrame) -> DataFrame:
    """Per order: line count and exact sums of price, freight and their total.

    A line with one NULL part counts in the other part's subtotal but not in
    ``order_value``. NULL order ids form one row.
    """
    return value_rollup(line_facts(items)).selectExpr(*columns_sql(ORDER_VALUES))


def _paid_rollup(payments: DataFrame) -> DataFrame:
    return paid_rollup(payment_method_facts(payments))


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: payment rows, distinct methods, voucher flag and total paid."""
    return _paid_rollup(payments).selectExpr(*columns_sql(PAYMENT_TOTALS))


def dominant_payment_type(payments: DataFrame) -> DataFrame:
    """Per order: the method with the largest summed value."""
    return _paid_rollup(payments).select("order_id", "dominant_payment_type")


def order_payments(payments: DataFrame) -> DataFrame:
    """Payment totals with the dominant method, from one two-level aggregate."""
    return _paid_rollup(payments).selectExpr(*columns_sql(ORDER_PAYMENTS))
