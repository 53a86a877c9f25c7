"""Sampling: exact size, repeatable, partition-independent and coherent."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paymatch.operators import sampling as S
from paymatch.plans import sampling as P
from paymatch.sources.csv import csv_scan_typed
from paymatch.sources.manifest import SOURCES


def _rows(df):
    return sorted(tuple(map(repr, r)) for r in df.collect())


@pytest.fixture(scope="module")
def orders(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/odd/shop_orders.parquet")


def test_exact_size_and_repeatable(orders):
    a = S.sample_orders(orders, 500, 42)
    assert a.count() == 500
    assert _rows(a) == _rows(S.sample_orders(orders.repartition(7), 500, 42))
    assert _rows(a) != _rows(S.sample_orders(orders, 500, 43))


def test_n_above_rows_returns_everything(orders):
    everything = S.sample_orders(orders, 10**5, 1)
    assert everything.exceptAll(orders).count() == 0 and orders.exceptAll(everything).count() == 0


def _brute_force(orders, n, seed):
    hashed = orders.withColumn("__h", S._rank_hash(orders, seed))
    ranked = sorted(hashed.collect(), key=lambda r: (r["__h"], tuple((v is None, v) for v in r[:-1])))
    return sorted(tuple(map(repr, r[:-1])) for r in ranked[:n])


@pytest.mark.parametrize("n,limit", [(1500, 40), (50, 10), (3, 1), (0, 5), (10**6, 100)])
def test_narrowed_draw_matches_brute_force(orders, n, limit):
    narrowed = S.sample_orders(orders, n, 7, candidate_limit=limit)
    assert _rows(narrowed) == _brute_force(orders, n, 7)


def test_children_are_semi_joined(spark):
    child = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3)], "order_id string, v int")
    drawn = spark.createDataFrame([("a",), ("a",), (None,)], "order_id string")
    got = S.sample_children(child, drawn, "order_id").collect()
    assert sorted(tuple(r) for r in got) == [("a", 1), ("a", 1)]


def test_parents_whole_without_lines(spark):
    parent = spark.createDataFrame([("s1",), ("s2",)], "seller_id string")
    assert S.sample_parents(parent, None, "seller_id").count() == 2


def test_missing_orders_fails(spark):
    with pytest.raises(P.MissingOrdersError):
        P.sample_tables({"shop_orders": None, "order_lines": spark.range(1)})


def test_coherent_sample_writes_consistent_tables(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    counts = {r["table"]: r["rows"] for r in P.coherent_sample(spark, root, scratch, 300, 5).collect()}
    assert counts["shop_orders"] == 300
    back = {name: csv_scan_typed(spark, f"{scratch}/{name}.csv", t.timestamp_cols, t.types)
            for name, t in SOURCES.items()}
    for name, df in back.items():
        assert df.count() == counts[name], name
    keys = back["shop_orders"].select("order_id")
    for child in ("order_lines", "order_payments", "order_reviews"):
        orphans = back[child].where(F.col("order_id").isNotNull()).join(keys, "order_id", "left_anti")
        assert orphans.count() == 0, child
    lines = spark.read.parquet(f"{root}/order_lines.parquet")
    expected_lines = lines.join(keys.distinct(), "order_id", "left_semi")
    assert back["order_lines"].exceptAll(expected_lines).count() == 0
    assert expected_lines.exceptAll(back["order_lines"]).count() == 0
    sellers = back["sellers"].select("seller_id").distinct().count()
    assert sellers == back["order_lines"].join(
        spark.read.parquet(f"{root}/sellers.parquet"), "seller_id", "left_semi"
    ).select("seller_id").distinct().count()
    assert counts["category_names"] == spark.read.parquet(f"{root}/category_names.parquet").count()
    again = f"{scratch}-again"
    P.coherent_sample(spark, root, again, 300, 5)
    for name in SOURCES:
        t = SOURCES[name]
        other = csv_scan_typed(spark, f"{again}/{name}.csv", t.timestamp_cols, t.types)
        assert other.exceptAll(back[name]).count() == 0 and back[name].exceptAll(other).count() == 0


def test_without_lines_products_and_sellers_stay_whole(spark, data_dir):
    root = f"{data_dir}/odd"
    tables = {name: spark.read.parquet(f"{root}/{name}.parquet")
              for name in ("shop_orders", "buyers", "products", "sellers", "category_names")}
    tables["order_lines"] = None
    out = P.sample_tables(tables, 50, 3)
    assert "order_lines" not in out
    assert out["products"].count() == tables["products"].count()
    assert out["sellers"].count() == tables["sellers"].count()
    assert out["shop_orders"].count() == 50
