"""Planted defects: every check counts its unit of failure, NULL handling included."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from paymatch.operators import checks as C


def _col(spark, values, dtype=StringType()):
    return spark.createDataFrame([(v,) for v in values], StructType([StructField("x", dtype, True)]))


def test_not_null_counts_rows(spark):
    assert C.check_not_null(_col(spark, ["a", None, None, ""]), "x").count() == 2


def test_unique_counts_values_ignoring_null(spark):
    bad = C.check_unique(_col(spark, ["a", "a", "a", "b", None, None]), "x").collect()
    assert [(r["x"], r["n"]) for r in bad] == [("a", 3)]


def test_relationships_counts_orphan_rows(spark):
    child = _col(spark, ["a", "x", "x", None])
    parent = _col(spark, ["a", None])
    assert C.check_relationships(child, "x", parent, "x").count() == 2


def test_accepted_values_counts_distinct_values(spark):
    bad = C.check_accepted_values(_col(spark, ["boleto", "cash", "cash", None, "Boleto", "boleto "]),
                                  "x", ["boleto"]).collect()
    assert sorted((r["x"], r["n"]) for r in bad) == [("Boleto", 1), ("boleto ", 1), ("cash", 2)]


def test_between_is_inclusive_and_null_passes(spark):
    df = _col(spark, [0, 1, 5, 6, None], LongType())
    assert sorted(r["x"] for r in C.check_between(df, "x", 1, 5).collect()) == [0, 6]


def test_between_lower_bound_only(spark):
    df = _col(spark, [Decimal("-0.01"), Decimal("0.00"), Decimal("1e6")], DecimalType(18, 2))
    assert C.check_between(df, "x", min_value=0).count() == 1
