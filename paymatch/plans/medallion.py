"""The gated build: staging views, silver models, the stored mart, checks.

Models are plain lazy DataFrames, so there is nothing to schedule: the build
runs the checks of each layer as one job, decides which downstream models
may run, and only then writes and checks the mart. The mart is written as an
unpublished version first, its own checks run on the written copy, and it
is published only if they pass; a failed run leaves the previously
published mart in place.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType, LongType, StringType, StructField, StructType, TimestampNTZType)

from paymatch.functions.concurrency import run_all
from paymatch.operators import quarantine, reconcile, rollups
from paymatch.plans import models as M
from paymatch.plans.quality import PAYMENT_TYPES, SUITE, UPSTREAM, QualityGateError, run_checks
from paymatch.plans.views import BRONZE_VIEWS, SILVER_VIEWS, register_layer_views
from paymatch.sources.store import publish, store_table, version_path, write_version

GOLD = "fct_order_reconciliation"

BUILD_LOG_SCHEMA = StructType([
    StructField("build_id", StringType(), False),
    StructField("built_at", TimestampNTZType(), False),
    StructField("model", StringType(), False),
    StructField("column", StringType(), False),
    StructField("check", StringType(), False),
    StructField("failures", LongType(), True),
    StructField("status", StringType(), False),
    StructField("published", BooleanType(), False),
])


def build_log_path(target: str) -> str:
    """Where a build appends the outcome of every check, beside the mart."""
    return f"{target.rstrip('/')}/_build_log"


def _record(spark: SparkSession, target: str, result: "BuildResult") -> None:
    build_id = result.version or f"unbuilt-{uuid.uuid4().hex[:8]}"
    at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(build_id, at, o.model, o.column, o.check, o.failures, o.status, result.published)
            for o in result.outcomes]
    spark.createDataFrame(rows, BUILD_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
        build_log_path(target))


@dataclass
class CheckOutcome:
    model: str
    column: str
    check: str
    failures: int | None
    status: str  # passed | failed | skipped


@dataclass
class BuildResult:
    mart: DataFrame
    outcomes: list[CheckOutcome] = field(default_factory=list)
    published: bool = False
    version: str | None = None
    skipped_models: list[str] = field(default_factory=list)

    @property
    def failed(self) -> list[CheckOutcome]:
        return [o for o in self.outcomes if o.status == "failed"]

    @property
    def ok(self) -> bool:
        return not self.failed and not self.skipped_models


def _run(models: dict[str, DataFrame], names: list[str]) -> list[CheckOutcome]:
    suite = [c for c in SUITE if c.model in names]
    if not suite:
        return []
    rows = run_checks(models, suite).collect()
    return [CheckOutcome(r["model"], r["column"], r["check"], r["failures"],
                         "passed" if r["passed"] else "failed") for r in rows]


def _skipped(names: list[str]) -> list[CheckOutcome]:
    return [CheckOutcome(c.model, c.column, c.kind, None, "skipped") for c in SUITE if c.model in names]


def _blocked(model: str, bad: set[str]) -> bool:
    return any(up in bad or _blocked(up, bad) for up in UPSTREAM.get(model, ()))


def medallion_build(spark: SparkSession, root: str, target: str, warn_only: bool = False,
                    raise_on_failure: bool = False) -> BuildResult:
    """Build every model from the landed tables under ``root``; publish the
    mart at ``target`` when the checks allow it.

    Strict mode (the default) skips models downstream of a failed check and
    publishes nothing then. ``warn_only`` runs everything, reports failures
    and publishes the mart anyway. The result always carries the mart as
    computed, published or not; every check's outcome is also appended to
    the build log beside the mart (:func:`build_log_path`).
    """
    register_layer_views(spark, root)
    models = {name: spark.table(name) for name in BRONZE_VIEWS + SILVER_VIEWS}
    mart = reconcile.order_reconciliation(
        models["stg_orders"], models["stg_order_items"], models["stg_order_payments"])

    outcomes = _run(models, BRONZE_VIEWS)
    bad = {o.model for o in outcomes if o.status == "failed"}
    runnable = [m for m in SILVER_VIEWS if warn_only or not _blocked(m, bad)]
    skipped = [m for m in SILVER_VIEWS if m not in runnable]
    outcomes += _run(models, runnable) + _skipped(skipped)
    bad |= {o.model for o in outcomes if o.status == "failed"} | set(skipped)

    result = BuildResult(mart=mart, skipped_models=list(skipped))
    if not warn_only and _blocked(GOLD, bad):
        result.outcomes = outcomes + _skipped([GOLD])
        result.skipped_models.append(GOLD)
    else:
        version = write_version(mart, target)
        written = spark.read.parquet(version_path(target, version))
        gold = _run({GOLD: written}, [GOLD])
        result.outcomes = outcomes + gold
        result.mart = written
        result.version = version
        if warn_only or all(o.status == "passed" for o in gold):
            publish(spark, target, version)
            result.published = True
    _record(spark, target, result)
    if raise_on_failure and not result.ok:
        raise QualityGateError([(o.model, o.column, o.check, o.failures or 0)
                                for o in result.failed])
    return result


def quarantined_build(spark: SparkSession, root: str, target: str, quarantine_dir: str) -> BuildResult:
    """Build the mart from valid orders only and publish it under strict checks.

    Orders with invalid rows are held back whole. All their headers, lines and
    payments, and rows without an order id, go to ``<quarantine_dir>/<model>``
    with the names of the failed checks; every row is either there or in the
    build, exactly once. The declared checks then run on what was accepted, its
    rollups and the written mart. If one fails, the mart published before stays.
    """
    staged = {"stg_orders": M.stg_orders(spark, root), "stg_order_items": M.stg_order_items(spark, root),
              "stg_order_payments": M.stg_order_payments(spark, root)}
    failed = store_table(quarantine.failed_orders(*staged.values(), PAYMENT_TYPES), f"{quarantine_dir}/failed_orders")
    run_all([lambda n=name, df=df: store_table(quarantine.held_back_rows(df, failed), f"{quarantine_dir}/{n}")
             for name, df in staged.items()])

    accepted = {name: quarantine.accepted_rows(df, failed) for name, df in staged.items()}
    version = write_version(reconcile.order_reconciliation(*accepted.values()), target)
    written = spark.read.parquet(version_path(target, version))
    checked = {**accepted, "int_order_payments": rollups.order_payments(accepted["stg_order_payments"]),
               "int_order_values": rollups.order_values(accepted["stg_order_items"]), GOLD: written}
    result = BuildResult(mart=written, outcomes=_run(checked, list(checked)), version=version)
    if result.ok:
        publish(spark, target, version)
        result.published = True
    _record(spark, target, result)
    return result
