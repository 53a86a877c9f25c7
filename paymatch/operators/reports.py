"""Report computations over the mart: filters, headline figures, breakdowns.

Each returns a small DataFrame; only aggregates ever reach the driver. A
selection is an ordinary filter, so Catalyst pushes it into the mart scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymatch.functions.money import MONEY, WIDE_MONEY, cents_to_money, to_cents
from paymatch.functions.times import ntz_lit

FACETS = ("order_status", "recon_status", "dominant_payment_type")


def filter_options(mart: DataFrame) -> DataFrame:
    """Selectable values per facet: distinct non-NULL texts, facet order then
    value in code-point order.

    The three facets are unpivoted in one pass, so the mart is computed once
    and one aggregate finds the distinct values.
    """
    facets = F.array(*[F.struct(F.lit(i).alias("__rank"), F.lit(f).alias("facet"),
                                F.col(f).alias("value")) for i, f in enumerate(FACETS)])
    return (mart.select(F.inline(facets)).where(F.col("value").isNotNull()).distinct()
            .orderBy("__rank", "value").select("facet", "value"))


def _membership(col: str, values: Sequence[str] | None) -> Column:
    if values is None:
        return F.col(col).isNotNull()
    values = list(values)
    if not values:
        return F.lit(False)
    return F.col(col).isin(values)


def filter_mart(mart: DataFrame, statuses: Sequence[str] | None = None,
                recon_statuses: Sequence[str] | None = None,
                methods: Sequence[str] | None = None) -> DataFrame:
    """Mart rows whose three facets are each in their chosen list.

    ``None`` means all options of that facet, which keeps exactly the rows
    where the facet is not NULL; an empty list keeps nothing.
    """
    return mart.where(_membership("order_status", statuses)
                      & _membership("recon_status", recon_statuses)
                      & _membership("dominant_payment_type", methods))


def _unreconciled_gap() -> Column:
    return F.when(F.col("recon_status") != "reconciled", F.abs(F.col("paid_minus_value")))


def kpi_summary(selection: DataFrame) -> DataFrame:
    """Rows, reconciled count and share, underpaid count and flagged gap."""
    return selection.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("recon_status") == "reconciled").alias("reconciled"),
        F.count_if(F.col("recon_status") == "underpaid").alias("underpaid"),
        F.coalesce(F.sum(_unreconciled_gap()), F.lit(0)).cast(WIDE_MONEY).alias("flagged_gap"),
    ).select(
        F.col("orders").cast("long"), F.col("reconciled").cast("long"),
        F.try_divide(F.col("reconciled").cast("double"), F.col("orders").cast("double"))
        .alias("reconciled_rate"),
        F.col("underpaid").cast("long"), "flagged_gap")


def _frequency(df: DataFrame, col: str, label: str) -> DataFrame:
    return (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias(label))
            .agg(F.count(F.lit(1)).alias("orders"))
            .orderBy(F.desc("orders"), F.asc(label)))


def status_breakdown(selection: DataFrame) -> DataFrame:
    """Rows per reconciliation status, largest first."""
    return _frequency(selection, "recon_status", "status")


def method_breakdown(selection: DataFrame) -> DataFrame:
    """Rows per non-NULL dominant method, largest first."""
    return _frequency(selection, "dominant_payment_type", "method")


def monthly_gap(selection: DataFrame) -> DataFrame:
    """Absolute gap of unreconciled rows per order month, in month order."""
    return (selection.where((F.col("recon_status") != "reconciled") & F.col("order_month").isNotNull())
            .groupBy("order_month")
            .agg(F.sum(F.abs(F.col("paid_minus_value"))).cast(WIDE_MONEY).alias("abs_gap"))
            .orderBy("order_month"))


def underpaid_queue(selection: DataFrame) -> DataFrame:
    """Every underpaid row, largest shortfall first, with no limit."""
    return (selection.where(F.col("recon_status") == "underpaid")
            .select("order_id", "order_status", "dominant_payment_type", "order_value",
                    "total_paid", "paid_minus_value")
            .orderBy(F.asc("paid_minus_value"), F.asc_nulls_last("order_id")))


def dashboard_items(selection: DataFrame) -> DataFrame:
    """Every dashboard report in one table: per ``report`` and ``item``, its rows
    and the absolute gap of those that are not reconciled.

    Each row is counted under all its items in one pass. A row of zeros keeps
    the total there when nothing is selected.
    """
    status = F.col("recon_status")
    items = {
        "total": F.lit("all"),
        "recon_status": status,
        "dominant_payment_type": F.col("dominant_payment_type"),
        "order_month": F.when(status != "reconciled", F.col("order_month")),
        "underpaid_order": F.when(status == "underpaid", F.col("order_id")),
    }
    named = F.array(*[F.struct(F.lit(report).alias("report"), item.alias("item")) for report, item in items.items()])
    counted = selection.select(F.inline(named), F.lit(1).cast("long").alias("orders"), _unreconciled_gap().alias("gap"))
    nothing = selection.sparkSession.range(1).select(
        F.lit("total").alias("report"), F.lit("all").alias("item"), F.lit(0).cast("long").alias("orders"),
        F.lit(0).cast(MONEY).alias("gap"))
    return (counted.where(F.col("item").isNotNull()).unionByName(nothing).groupBy("report", "item")
            .agg(F.sum("orders").alias("orders"), F.coalesce(F.sum("gap"), F.lit(0)).cast(WIDE_MONEY).alias("abs_gap")))


def recon_status_counts(mart: DataFrame) -> DataFrame:
    """Rows per status over the whole mart with each status's share.

    The share divides by the total over the status rows (at most six, as
    the triage only yields six texts), so the window runs on the aggregated
    result, never on mart rows.
    """
    counts = mart.groupBy(F.col("recon_status").alias("status")).agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy())
    return (counts.select("status", F.col("orders").cast("long"),
                          (F.col("orders") / total).cast("double").alias("share"))
            .orderBy(F.desc("orders"), F.asc("status")))


def monthly_status_trend(mart: DataFrame) -> DataFrame:
    """Rows per (order month, status) with the status's share of its month.

    Rows without a header have no month and form a NULL month of their own.
    The share's window runs over the aggregated rows, never mart rows.
    """
    counts = mart.groupBy("order_month", F.col("recon_status").alias("status")).agg(
        F.count(F.lit(1)).alias("orders"))
    month_total = F.sum("orders").over(Window.partitionBy("order_month"))
    return (counts.select("order_month", "status", F.col("orders").cast("long"),
                          (F.col("orders") / month_total).cast("double").alias("share"))
            .orderBy(F.asc_nulls_last("order_month"), F.desc("orders"), F.asc("status")))


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Per payment method as recorded (NULL as one): rows, orders (a NULL order
    id counts as one), exact value, mean instalments and share of all value.

    Orders are counted distinct through a two-level aggregate, so the large
    methods combine map-side instead of collecting on one task.
    """
    per_order = payments.groupBy("payment_type", "order_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(to_cents(F.col("payment_value"))).alias("cents"),
        F.sum("installments").alias("inst_sum"),
        F.count("installments").alias("inst_n"))
    per_type = per_order.groupBy(F.col("payment_type").alias("method")).agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("cents").alias("cents"),
        F.try_divide(F.sum("inst_sum").cast("double"), F.sum("inst_n").cast("double"))
        .alias("mean_installments"))
    # Method texts come from the data, so their number has no bound: the
    # share divides by a one-row total rather than a window over all methods.
    total = per_type.agg(F.sum("cents")).scalar()
    return (per_type.select(
        "method", F.col("rows").cast("long"), F.col("orders").cast("long"),
        cents_to_money(F.col("cents"), WIDE_MONEY).alias("total_paid"),
        "mean_installments",
        F.try_divide(F.col("cents").cast("double"), total.cast("double")).alias("value_share"))
        .orderBy(F.desc("rows"), F.asc_nulls_last("method")))


def seller_break_exposure(mart: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: lines, orders, orders with an unreconciled status and the
    exact value of the seller's lines in those orders. Lines without an order
    id count as one order, as they form one row in the mart.

    A line takes the status of its order's value side; lines without an order
    id take that of the NULL-key value row. Distinct orders per seller come
    from a two-level aggregate, so a seller holding a large share of all
    lines is combined map-side.
    """
    status = (mart.where(F.col("item_count").isNotNull())
              .select(F.col("order_id").alias("__oid"), "recon_status").distinct())
    lines = items.select("seller_id", "order_id",
                         (to_cents(F.col("price")) + to_cents(F.col("freight"))).alias("value_cents"))
    tagged = lines.join(status, lines["order_id"].eqNullSafe(status["__oid"]), "left")
    broken = F.col("recon_status") != "reconciled"
    per_order = tagged.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max(broken).alias("broken"),
        F.sum(F.when(broken, F.col("value_cents"))).alias("cents"))
    per_seller = per_order.groupBy("seller_id").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("broken"), F.lit(1))).alias("break_orders"),
        F.coalesce(F.sum("cents"), F.lit(0)).alias("cents"))
    return (per_seller.select(
        "seller_id", F.col("lines").cast("long"), F.col("orders").cast("long"),
        F.col("break_orders").cast("long"),
        cents_to_money(F.col("cents"), WIDE_MONEY).alias("break_value"))
        .orderBy(F.desc("break_value"), F.asc("seller_id")))


# Age buckets of an open break, in days since purchase: (label, first day, last day).
AGE_BUCKETS = (("0-7 days", 0, 7), ("8-30 days", 8, 30), ("31-90 days", 31, 90),
               ("91-180 days", 91, 180), ("over 180 days", 181, None))


def break_aging(mart: DataFrame, now=None) -> DataFrame:
    """Unreconciled rows per status and age bucket, with their absolute gap
    and the oldest purchase time, oldest buckets of each status first.

    Age is whole days from the purchase date to ``now`` (default: the latest
    purchase in the mart, so a rerun on the same data gives the same
    buckets). Rows without a header have no age and fall in ``unknown``.
    """
    daily = mart.groupBy("recon_status", F.to_date("ordered_at").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.abs(F.col("paid_minus_value"))).alias("abs_gap"),
        F.min("ordered_at").alias("oldest"))
    latest = daily.agg(F.max("day")).scalar() if now is None else F.to_date(ntz_lit(now))
    open_rows = daily.where(F.col("recon_status") != "reconciled").withColumn("latest", latest)
    age = F.datediff("latest", "day")
    bucket = F.when(age.isNull(), F.lit("unknown"))
    rank = F.when(age.isNull(), F.lit(len(AGE_BUCKETS)))
    for i, (label, _, hi) in enumerate(AGE_BUCKETS):
        inside = F.lit(True) if hi is None else age <= hi
        bucket = bucket.when(inside, F.lit(label))
        rank = rank.when(inside, F.lit(i))
    grouped = open_rows.groupBy(F.col("recon_status").alias("status"), bucket.alias("age_bucket"),
                                rank.alias("__rank")).agg(
        F.sum("orders").alias("orders"), F.sum("abs_gap").cast(WIDE_MONEY).alias("abs_gap"),
        F.min("oldest").alias("oldest_ordered_at"))
    return (grouped.orderBy("status", F.desc("__rank"))
            .select("status", "age_bucket", F.col("orders").cast("long"), "abs_gap",
                    "oldest_ordered_at"))
