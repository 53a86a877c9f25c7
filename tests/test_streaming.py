"""Incremental landing, incremental merge and the streaming mart each end
equal to the batch result, survive restarts and never count a row twice."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paymatch.operators import staging
from paymatch.operators.reconcile import order_reconciliation
from paymatch.plans.incremental import merge_mart
from paymatch.sources import csv, store
from paymatch.sources.manifest import source
from paymatch.streaming.landing import landed_rows, start_incremental_landing
from tests.builders import header, payment, table


def _parts(df, n):
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(n))
    return [df.where(bucket == i) for i in range(n)]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_landing_exactly_once(spark, data_dir, scratch):
    pays = spark.read.parquet(f"{data_dir}/odd/order_payments.parquet")
    t = source("order_payments")
    in_dir, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    for i, part in enumerate(_parts(pays, 3)):
        csv.csv_export(part.coalesce(1), f"{in_dir}/drop-{i}")
        start_incremental_landing(spark, t, in_dir, out, ckpt).awaitTermination()
    start_incremental_landing(spark, t, in_dir, out, ckpt).awaitTermination()
    landed = landed_rows(spark, t, out)
    assert landed.dtypes == pays.dtypes
    assert _same(landed, pays)


def test_incremental_merge_matches_rebuild(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    orders = staging.stg_orders(spark.read.parquet(f"{root}/shop_orders.parquet"))
    items = staging.stg_order_items(spark.read.parquet(f"{root}/order_lines.parquet"))
    pays = staging.stg_order_payments(spark.read.parquet(f"{root}/order_payments.parquet"))
    (i0, i1), (p0, p1) = _parts(items, 2), _parts(pays, 2)
    store.store_table(order_reconciliation(orders, i0, p0), scratch)
    merged = merge_mart(spark, scratch, orders, items, pays, i1, p1, "b1")
    assert _same(merged, order_reconciliation(orders, items, pays))
    before = store.published_version(spark, scratch)
    merge_mart(spark, scratch, orders, items, pays, i1, p1, "b1")
    assert store.published_version(spark, scratch) == before


def test_incremental_landing_binds_columns_by_header_name(spark, scratch):
    import os

    t = source("order_payments")
    in_dir = f"{scratch}/in".replace("file:", "")
    os.makedirs(f"{in_dir}/drop-0")
    with open(f"{in_dir}/drop-0/part.csv", "w") as fh:
        fh.write("payment_value,order_id,extra,payment_sequential,payment_type,payment_installments\n"
                 "10.5,o1,x,1,boleto,1\n")
    start_incremental_landing(spark, t, in_dir, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    (row,) = landed_rows(spark, t, f"{scratch}/out").collect()
    assert (row["order_id"], row["payment_value"], row["payment_type"]) == ("o1", 10.5, "boleto")


@pytest.mark.parametrize("company", [[], ["order_id,payment_sequential,payment_type,payment_installments,payment_value\na,1,boleto,1,5\n"], [""]])
def test_a_file_without_a_known_column_is_refused_in_any_company(spark, local_scratch, scratch, company):
    for n, text in enumerate(["order_id,payment_sequential,payment_type,payment_installments\nb,1,boleto,1\n", *company]):
        with open(f"{local_scratch}/{n}.csv", "w") as file:
            file.write(text)
    with pytest.raises(Exception, match="payment_value"):
        start_incremental_landing(spark, source("order_payments"), local_scratch, scratch, f"{scratch}-checkpoint").awaitTermination()
    assert landed_rows(spark, source("order_payments"), scratch).count() == 0


def test_empty_files_do_not_stop_the_landing(spark, local_scratch, scratch):
    texts = ["", "", "order_id,payment_sequential,payment_type,payment_installments,payment_value\na,1,boleto,1,5\n"]
    for n, text in enumerate(texts):
        with open(f"{local_scratch}/{n}.csv", "w") as file:
            file.write(text)
        if n != 1:  # one empty file alone, then an empty one with a full one
            start_incremental_landing(spark, source("order_payments"), local_scratch, scratch, f"{scratch}-checkpoint").awaitTermination()
    for n in (3, 4):  # two empty files
        open(f"{local_scratch}/{n}.csv", "w").close()
    start_incremental_landing(spark, source("order_payments"), local_scratch, scratch, f"{scratch}-checkpoint").awaitTermination()
    assert landed_rows(spark, source("order_payments"), scratch).count() == 1


def test_incremental_landing_skips_a_replayed_batch(spark, data_dir, scratch, monkeypatch):
    import paymatch.streaming.landing as live

    pays = spark.read.parquet(f"{data_dir}/sf0.001/order_payments.parquet")
    t = source("order_payments")
    in_dir, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    csv.csv_export(pays.coalesce(1), f"{in_dir}/drop-0")
    real_append = live.append_part

    def append_then_die(df, table, batch_id):
        real_append(df, table, batch_id)
        raise RuntimeError("simulated loss after the append, before the stream commits")

    monkeypatch.setattr(live, "append_part", append_then_die)
    try:
        start_incremental_landing(spark, t, in_dir, out, ckpt).awaitTermination()
    except Exception:
        pass
    monkeypatch.setattr(live, "append_part", real_append)
    start_incremental_landing(spark, t, in_dir, out, ckpt).awaitTermination()
    assert _same(landed_rows(spark, t, out), pays)


def test_a_file_with_an_old_date_still_lands(spark, local_scratch, scratch):
    import os
    import time

    t = source("order_payments")
    header = ",".join(c for c, _ in t.columns)
    for name, days in (("new", 0), ("old", 30)):
        path = f"{local_scratch}/in/{name}.csv"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as file:
            file.write(f"{header}\n{name},1,boleto,1,10.0\n")
        os.utime(path, (time.time() - 86400 * days,) * 2)
        start_incremental_landing(spark, t, f"{local_scratch}/in", f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    assert sorted(r["order_id"] for r in landed_rows(spark, t, f"{scratch}/out").collect()) == ["new", "old"]


def test_two_equal_batches_both_count(spark, scratch):
    orders = spark.createDataFrame([], "order_id string, customer_id string, order_status string, ordered_at timestamp_ntz")
    items = spark.createDataFrame([("o1", 20.0, 0.0)], "order_id string, price double, freight double")
    payment = spark.createDataFrame([("o1", "boleto", 10.0, 1)], "order_id string, payment_type string, payment_value double, installments long")
    none = items.limit(0)
    store.store_table(order_reconciliation(orders, items, payment.limit(0)), scratch)
    merge_mart(spark, scratch, orders, items, payment, none, payment, "first")
    mart = merge_mart(spark, scratch, orders, items, payment.union(payment), none, payment, "second")
    assert [r["recon_status"] for r in mart.collect()] == ["reconciled"]
