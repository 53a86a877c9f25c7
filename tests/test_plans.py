"""Physical plans stay on the JVM, scan each table once and push filters down."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from paymatch.plans import models, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.mark.parametrize("name", ["order_reconciliation", "fact_order_items", "dim_customers",
                                  "dim_products", "order_payments"])
def test_no_python_or_cartesian(spark, root, name):
    plan = _plan(getattr(models, name)(spark, root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_mart_scans_each_table_once_with_pruned_columns(spark, root, capsys):
    text = _formatted(models.order_reconciliation(spark, root), capsys)
    scans = re.findall(r"Location: InMemoryFileIndex \[[^\]]*/(\w+)\.parquet\]", text)
    assert sorted(scans) == ["order_lines", "order_payments", "shop_orders"]
    assert "ReadSchema: struct<order_id:string,price:double,freight_value:double>" in text
    exchanges = re.findall(r"^\(\d+\) (?:Broadcast)?Exchange\b", text, re.M)
    assert len(exchanges) <= 4


def test_suite_has_no_cartesian(spark, root):
    plan = _plan(quality.quality_suite(spark, root))
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan


def test_suite_reads_each_source_at_most_twice(spark, root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        results = quality.quality_suite(spark, root)
        results.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    final = _plan(results).split("== Initial Plan ==")[0]
    scans = Counter(re.findall(r"FileScan parquet .*?/(\w+)\.parquet", final))
    assert len(scans) == 7 and max(scans.values()) <= 2


def test_sides_meet_without_a_shuffle(spark, root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(models.order_reconciliation(spark, root))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # lines by order, payments by (order, method) then by order, headers by order
    assert plan.count("Exchange hashpartitioning(") == 4


def test_mart_shuffles_follow_partial_aggregates(spark, root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = _plan(models.order_reconciliation(spark, root)).splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    below = [lines[i + 1] for i, line in enumerate(lines) if "Exchange hashpartitioning(" in line]
    partial = [b for b in below if "partial_" in b]
    assert len(below) == 4 and len(partial) == 3
    (other,) = [b for b in below if "partial_" not in b]
    assert "order_status" in other  # only the headers move without a combine
