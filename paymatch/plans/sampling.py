"""Coherent sample of the marketplace tables, for fast test runs."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from paymatch.functions.concurrency import run_all
from paymatch.operators import sampling as S
from paymatch.plans.medallion import BuildResult, medallion_build
from paymatch.session import ensure_checkpoint_dir
from paymatch.sources.csv import csv_export
from paymatch.sources.landing import land_raw_extracts
from paymatch.sources.tables import source_scan

DEFAULT_N = 2000
DEFAULT_SEED = 42
CHILD_TABLES = ("order_lines", "order_payments", "order_reviews")

COUNT_SCHEMA = StructType([StructField("table", StringType(), False),
                           StructField("rows", LongType(), False)])


class MissingOrdersError(FileNotFoundError):
    """The orders table, which the sample is drawn from, is absent."""


def sample_tables(tables: dict[str, DataFrame | None], n: int = DEFAULT_N,
                  seed: int = DEFAULT_SEED) -> dict[str, DataFrame]:
    """The sampled version of every present table, lazily.

    The drawn headers and their lines are checkpointed to the shared folder,
    so the draw runs once and each dependent table reads a small, fixed key
    set even if an executor is lost.
    """
    orders = tables.get("shop_orders")
    if orders is None:
        raise MissingOrdersError("the shop_orders table is required to draw a sample")
    ensure_checkpoint_dir(orders.sparkSession)
    drawn = S.sample_orders(orders, n, seed).checkpoint(eager=True)
    out: dict[str, DataFrame] = {"shop_orders": drawn}
    for name in CHILD_TABLES:
        if tables.get(name) is not None:
            out[name] = S.sample_children(tables[name], drawn, "order_id", sampled_rows=n)
    if "order_lines" in out:
        out["order_lines"] = out["order_lines"].checkpoint(eager=True)
    if tables.get("buyers") is not None:
        out["buyers"] = S.sample_parents(tables["buyers"], drawn, "customer_id")
    lines = out.get("order_lines")
    for name, key in (("products", "product_id"), ("sellers", "seller_id")):
        if tables.get(name) is not None:
            out[name] = S.sample_parents(tables[name], lines, key)
    if tables.get("category_names") is not None:
        out["category_names"] = tables["category_names"]
    return out


def write_sample(sampled: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each sampled table as CSV under ``out_dir``; return rows written.

    Rows are sorted within each file so a rerun writes identical content.
    The count is observed during the write, not by a second pass. Tables
    are written as concurrent jobs.
    """
    spark = next(iter(sampled.values())).sparkSession
    target = out_dir.rstrip("/")

    def write(name: str, df: DataFrame) -> tuple[str, int]:
        obs = Observation(f"rows_{uuid.uuid4().hex}")
        ordered = df.sortWithinPartitions(*[F.asc_nulls_last(f"`{c}`") for c in df.columns])
        csv_export(ordered.observe(obs, F.count(F.lit(1)).alias("rows")), f"{target}/{name}.csv")
        return name, int(obs.get["rows"])

    counts = run_all([lambda n=name, d=df: write(n, d) for name, df in sampled.items()])
    return spark.createDataFrame(counts, COUNT_SCHEMA)


def present_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame | None]:
    """Readers for the named sources under ``root``; None for an absent one."""
    found: dict[str, DataFrame | None] = {}
    for name in names:
        try:
            found[name] = source_scan(spark, root, name)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            found[name] = None
    return found


SAMPLED_TABLES = ("shop_orders", "order_lines", "order_payments", "order_reviews",
                  "buyers", "products", "sellers", "category_names")


def new_run_dir(out_dir: str) -> str:
    """A folder of its own for one run, so that a rerun never meets older files."""
    return f"{out_dir.rstrip('/')}/run-{uuid.uuid4().hex}"


def coherent_sample(spark: SparkSession, root: str, out_dir: str, n: int = DEFAULT_N,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Draw ``n`` orders from the tables under ``root``, keep what they
    reference, write every sampled table as CSV and report ``(table, rows)``.

    The files are named as raw extracts, so ``out_dir`` can be landed. It
    must be new: see ``new_run_dir``."""
    sampled = sample_tables(present_tables(spark, root, SAMPLED_TABLES), n, seed)
    return write_sample(sampled, out_dir)


def sampled_build(spark: SparkSession, root: str, work_dir: str, n: int = DEFAULT_N,
                  seed: int = DEFAULT_SEED) -> BuildResult:
    """Run the whole build on a coherent sample, as a quick trial of a change.

    Draws the sample as CSV, lands those files, builds every model from them and
    reports all checks as warnings. ``work_dir`` may hold earlier runs: each
    sample gets its own folder, and the landed copies and the mart are replaced.
    """
    raw_dir = new_run_dir(f"{work_dir}/raw")
    coherent_sample(spark, root, raw_dir, n, seed)
    land_raw_extracts(spark, raw_dir, f"{work_dir}/landing")
    return medallion_build(spark, f"{work_dir}/landing", f"{work_dir}/mart", warn_only=True)


def sample_orders(spark: SparkSession, root: str, n: int = DEFAULT_N,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """``min(n, rows)`` order headers drawn with ``seed``."""
    return S.sample_orders(source_scan(spark, root, "shop_orders"), n, seed)


def sample_children(spark: SparkSession, root: str, n: int = DEFAULT_N,
                    seed: int = DEFAULT_SEED, child: str = "order_lines") -> DataFrame:
    """Rows of a child table that belong to the drawn orders."""
    drawn = sample_orders(spark, root, n, seed)
    return S.sample_children(source_scan(spark, root, child), drawn, "order_id", sampled_rows=n)


def sample_parents(spark: SparkSession, root: str, n: int = DEFAULT_N,
                   seed: int = DEFAULT_SEED, parent: str = "sellers") -> DataFrame:
    """Rows of a parent table named by the drawn orders or their lines."""
    if parent == "buyers":
        return S.sample_parents(source_scan(spark, root, "buyers"),
                                sample_orders(spark, root, n, seed), "customer_id")
    key = {"sellers": "seller_id", "products": "product_id"}[parent]
    lines = sample_children(spark, root, n, seed)
    return S.sample_parents(source_scan(spark, root, parent), lines, key)
