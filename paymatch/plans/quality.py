"""The declared data-quality suite over staging, silver and gold models.

All checks run as one grouping. Every model is read once and turned into *entries*:
a key that must be unique or that others refer to, a value outside an accepted set,
or a row that breaks a rule. Entries are counted per value, combined map-side, and
one last aggregate turns the counts into failures per check.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymatch.functions.money import cents_to_money
from paymatch.operators import checks as C
from paymatch.operators import dimensions, reconcile, rollups
from paymatch.plans import models as M

PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    kind: str  # not_null | unique | relationships | accepted_values | between
    params: dict = field(default_factory=dict)


def _declared() -> list[Check]:
    def nn_unique(model, col):
        return [Check(model, col, "unique"), Check(model, col, "not_null")]
    return [
        *nn_unique("stg_orders", "order_id"),
        Check("stg_orders", "customer_id", "not_null"),
        *nn_unique("stg_customers", "customer_id"),
        Check("stg_order_items", "order_id", "not_null"),
        Check("stg_order_items", "order_id", "relationships", {"to": "stg_orders", "field": "order_id"}),
        Check("stg_order_items", "product_id", "not_null"),
        Check("stg_order_payments", "order_id", "not_null"),
        Check("stg_order_payments", "order_id", "relationships", {"to": "stg_orders", "field": "order_id"}),
        Check("stg_order_payments", "payment_type", "accepted_values", {"values": PAYMENT_TYPES}),
        Check("stg_order_reviews", "review_score", "between", {"min": 1, "max": 5}),
        *nn_unique("dim_customers", "customer_unique_id"),
        *nn_unique("dim_products", "product_id"),
        Check("dim_products", "category", "not_null"),
        *nn_unique("int_order_payments", "order_id"),
        Check("int_order_payments", "total_paid", "between", {"min": 0}),
        *nn_unique("int_order_values", "order_id"),
        Check("int_order_values", "order_value", "between", {"min": 0}),
        *nn_unique("fct_order_reconciliation", "order_id"),
        Check("fct_order_reconciliation", "recon_status", "not_null"),
        Check("fct_order_reconciliation", "recon_status", "accepted_values",
              {"values": reconcile.STATUSES}),
    ]


SUITE: list[Check] = _declared()

# Which models each model is built from, for gating a build.
UPSTREAM: dict[str, tuple[str, ...]] = {
    "dim_customers": ("stg_customers",),
    "dim_products": ("stg_products", "stg_category_translation"),
    "int_order_values": ("stg_order_items",),
    "int_order_payments": ("stg_order_payments",),
    "fct_order_reconciliation": ("stg_orders", "int_order_values", "int_order_payments"),
}

def _key_spaces(suite: list[Check]) -> dict[tuple[str, str], list[int]]:
    """The columns whose values are counted as keys, with the relationships that refer to each."""
    spaces: dict[tuple[str, str], list[int]] = {(c.model, c.column): [] for c in suite if c.kind == "unique"}
    for i, c in enumerate(suite):
        if c.kind == "relationships":
            spaces.setdefault((c.params["to"], c.params["field"]), []).append(i)
    return spaces


def _entries(df: DataFrame, model: str, suite: list[Check], counts: list[str]) -> DataFrame:
    """What the checks count of a model: ``space``, ``value`` and one count per name in ``counts``.

    A key's space is its column's place among the key spaces, so a parent's keys
    and those that refer to them meet in one group. Any other check has a space
    of its own, below zero.
    """
    spaces = _key_spaces(suite)
    numbers = {key: n for n, key in enumerate(spaces)}

    def entry(space: int, value: Column, wanted: Column, counted: str = "own") -> Column:
        return F.struct(F.when(wanted, F.lit(space)).alias("space"), value.cast("string").alias("value"),
                        *[F.lit(int(c == counted)).cast("long").alias(c) for c in counts])

    found = [entry(numbers[m, column], F.col(column), F.col(column).isNotNull()) for m, column in spaces if m == model]
    for i, c in enumerate(suite):
        if c.model != model:
            continue
        if c.kind == "relationships":
            parent = c.params["to"], c.params["field"]
            found.append(entry(numbers[parent], F.col(c.column), F.col(c.column).isNotNull(), f"child{spaces[parent].index(i)}"))
        elif c.kind == "accepted_values":
            found.append(entry(-1 - i, F.col(c.column), C.accepted_violation(c.column, c.params["values"])))
        elif c.kind == "not_null":
            found.append(entry(-1 - i, F.lit(None), C.not_null_violation(c.column)))
        elif c.kind == "between":
            found.append(entry(-1 - i, F.lit(None), C.between_violation(c.column, c.params.get("min"), c.params.get("max"))))
    return df.select(F.inline(F.array(*found))).where("space is not null")


def _failures(check: Check, ordinal: int, spaces: dict[tuple[str, str], list[int]]) -> Column:
    """Failures of a check over the counts per value."""
    places = list(spaces)
    if check.kind == "unique":
        return F.count_if((F.col("space") == places.index((check.model, check.column))) & (F.col("own") > 1))
    if check.kind == "relationships":
        parent = check.params["to"], check.params["field"]
        orphan = (F.col("space") == places.index(parent)) & (F.col("own") == 0)
        return F.sum(F.when(orphan, F.col(f"child{spaces[parent].index(ordinal)}")))
    mine = F.col("space") == -1 - ordinal
    return F.count_if(mine) if check.kind == "accepted_values" else F.sum(F.when(mine, F.col("own")))


def run_checks(models: dict[str, DataFrame], suite: list[Check] = SUITE) -> DataFrame:
    """Failures per check as ``(model, column, check, failures, passed)``, in suite order.

    Failures count rows for row checks and relationships, and distinct values
    for the unique and accepted-values checks. A NULL key is neither repeated
    nor an orphan. Each model is computed once, whatever the number of its checks.
    """
    spaces = _key_spaces(suite)
    counts = ["own", *[f"child{n}" for n in range(max(map(len, spaces.values()), default=0))]]
    names = dict.fromkeys([*(c.model for c in suite), *(model for model, _ in spaces)])
    entries = reduce(DataFrame.unionAll, [_entries(models[m], m, suite, counts) for m in names])
    values = entries.groupBy("space", "value").agg(*[F.sum(c).alias(c) for c in counts])
    totals = values.agg(*[F.coalesce(_failures(c, i, spaces), F.lit(0)).cast("long").alias(f"f{i}") for i, c in enumerate(suite)])
    rows = [F.struct(F.lit(c.model).alias("model"), F.lit(c.column).alias("column"), F.lit(c.kind).alias("check"),
                     F.col(f"f{i}").alias("failures"), (F.col(f"f{i}") == 0).alias("passed")) for i, c in enumerate(suite)]
    return totals.select(F.inline(F.array(*rows)))


def suite_models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The models the suite checks, built lazily over a landing root.

    The rollups are taken from the frame that the mart is made of, so their
    shuffles serve both.
    """
    stg = {name: getattr(M, name)(spark, root) for name in
           ("stg_orders", "stg_customers", "stg_order_items", "stg_order_payments",
            "stg_order_reviews", "stg_products", "stg_category_translation")}
    sides = reconcile.combine_sides(rollups.value_rollup(rollups.line_facts(stg["stg_order_items"])),
                                    rollups.paid_rollup(rollups.payment_method_facts(stg["stg_order_payments"])))
    return {
        **stg,
        "dim_customers": dimensions.dim_customers(stg["stg_customers"]),
        "dim_products": dimensions.dim_products(stg["stg_products"], stg["stg_category_translation"]),
        "int_order_payments": sides.where("payment_row_count is not null").select(
            "order_id", cents_to_money(F.col("total_paid_cents")).alias("total_paid")),
        "int_order_values": sides.where("item_count is not null").select(
            "order_id", cents_to_money(F.col("order_value_cents")).alias("order_value")),
        "fct_order_reconciliation": reconcile.classify_breaks(reconcile.attach_headers(sides, stg["stg_orders"])),
    }


class QualityGateError(RuntimeError):
    """Raised when a gated run finds failing checks."""

    def __init__(self, failed: list[tuple[str, str, str, int]]):
        self.failed = failed
        lines = ", ".join(f"{m}.{c} {k} ({n})" for m, c, k, n in failed)
        super().__init__(f"{len(failed)} data check(s) failed: {lines}")


def failed_checks(results: DataFrame) -> list[tuple[str, str, str, int]]:
    """Collect the failing checks of a result frame (one row per check)."""
    return [(r["model"], r["column"], r["check"], r["failures"])
            for r in results.where(~F.col("passed")).collect()]


def gate(results: DataFrame) -> None:
    """Raise :class:`QualityGateError` if any check failed."""
    failed = failed_checks(results)
    if failed:
        raise QualityGateError(failed)


def quality_suite(spark: SparkSession, root: str) -> DataFrame:
    """All 27 declared checks over the models built from ``root``."""
    return run_checks(suite_models(spark, root))
