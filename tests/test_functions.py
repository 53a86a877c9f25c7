"""Helpers: exact cents, bounded broadcasts, concurrent jobs, the command line."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paymatch import __main__ as cli
from paymatch.functions.concurrency import run_all
from paymatch.functions.money import cents_to_money, to_cents


def test_cents_are_exact(spark):
    df = spark.createDataFrame([(0.29,), (-0.29,), (1234567.89,), (0.1 + 0.2,), (None,)], "x double")
    rows = df.select(to_cents(F.col("x")).alias("c")).collect()
    assert [r["c"] for r in rows] == [29, -29, 123456789, 30, None]
    back = df.select(cents_to_money(to_cents(F.col("x"))).alias("m")).collect()
    assert back[2]["m"] == Decimal("1234567.89") and back[1]["m"] == Decimal("-0.29")


def test_concurrent_jobs_keep_order_and_raise():
    assert run_all([lambda i=i: i * i for i in range(5)]) == [0, 1, 4, 9, 16]

    def boom():
        raise ValueError("made-up failure for the test")
    with pytest.raises(ValueError):
        run_all([lambda: 1, boom])


def test_command_line_checks_exit_code(spark, data_dir, capsys):
    assert cli.main(["check", f"{data_dir}/sf0.001"]) == 1
    out = capsys.readouterr().out
    assert "stg_orders" in out
    assert cli.main(["report", "status_breakdown", f"{data_dir}/sf0.001"]) == 0
