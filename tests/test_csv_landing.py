"""CSV reads and writes keep text exactly; landing skips absent extracts."""

from __future__ import annotations

import os

import pytest

from paymatch.sources import csv as C
from paymatch.sources.landing import NothingLandedError, land_raw_extracts
from paymatch.sources.manifest import SOURCES, source
from paymatch.sources.store import read_table
from paymatch.sources.tables import source_scan


def _write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_bom_crlf_and_no_final_newline(spark, local_scratch):
    path = f"{local_scratch}/lookup.csv"
    _write(path, "﻿product_category_name,product_category_name_english\r\n"
                 "beleza_saude,health_beauty\r\ninformatica,computers".encode("utf-8"))
    df = C.csv_scan_typed(spark, path)
    assert df.columns == ["product_category_name", "product_category_name_english"]
    assert sorted(tuple(r) for r in df.collect()) == [("beleza_saude", "health_beauty"),
                                                      ("informatica", "computers")]


def test_quoted_text_survives(spark, local_scratch):
    # Made-up review text for the test.
    message = '  Muito bom, "ótimo"\r\nlinha 2\\ fim 😀  '
    path = f"{local_scratch}/reviews.csv"
    quoted = message.replace('"', '""')
    _write(path, ("review_id,order_id,review_score,review_comment_title,review_comment_message,"
                  "review_creation_date,review_answer_timestamp\n"
                  f'r1,o1,5,NA,"{quoted}",2018-01-02 00:00:00,\n').encode("utf-8"))
    t = source("order_reviews")
    (row,) = C.csv_scan_typed(spark, path, t.timestamp_cols, t.types).collect()
    assert row["review_comment_message"] == message
    assert row["review_comment_title"] == "NA"
    assert row["review_answer_timestamp"] is None
    assert row["review_score"] == 5


def test_null_words_are_opt_in(spark, local_scratch):
    path = f"{local_scratch}/x.csv"
    _write(path, b"a,b\nNA,1\n")
    (row,) = C.csv_scan_typed(spark, path, null_values=["NA"]).collect()
    assert row["a"] is None and row["b"] == "1"


def test_zip_leading_zero_and_empty_fields(spark, local_scratch):
    path = f"{local_scratch}/buyers.csv"
    _write(path, b"customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n"
                 b"c1,u1,01037,sao paulo,SP\nc2,,,,\n")
    t = source("buyers")
    rows = {r["customer_id"]: r for r in C.csv_scan_typed(spark, path, t.timestamp_cols, t.types).collect()}
    assert rows["c1"]["customer_zip_code_prefix"] == "01037"
    assert rows["c2"]["customer_unique_id"] is None


def test_columns_bind_by_header_name(spark, local_scratch):
    path = f"{local_scratch}/payments.csv"
    _write(path, b"payment_value,order_id,extra,payment_type,payment_sequential,payment_installments\n"
                 b"12.5,o1,keep me,boleto,1,2\n")
    t = source("order_payments")
    df = C.csv_scan_typed(spark, path, t.timestamp_cols, t.types)
    (row,) = df.collect()
    assert row["order_id"] == "o1" and row["payment_value"] == 12.5 and row["extra"] == "keep me"
    assert dict(df.dtypes)["payment_sequential"] == "bigint"


def test_malformed_number_fails(spark, local_scratch):
    path = f"{local_scratch}/payments.csv"
    _write(path, b"order_id,payment_sequential\no1,not-a-number\n")
    with pytest.raises(Exception):
        C.csv_scan_typed(spark, path, types={"payment_sequential": "bigint"}).collect()


def test_export_round_trip_of_odd_reviews(spark, data_dir, scratch):
    reviews = spark.read.parquet(f"{data_dir}/odd/order_reviews.parquet")
    C.csv_export(reviews, scratch)
    t = source("order_reviews")
    back = C.csv_scan_typed(spark, scratch, t.timestamp_cols, t.types)
    assert back.columns == reviews.columns and back.schema == reviews.schema
    assert back.exceptAll(reviews).count() == 0 and reviews.exceptAll(back).count() == 0
    first = [f for f in os.listdir(scratch.replace("file:", "")) if f.endswith(".csv")][0]
    with open(os.path.join(scratch.replace("file:", ""), first), encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n") == ",".join(reviews.columns)


def test_export_refuses_to_replace(spark, scratch):
    df = spark.range(2)
    C.csv_export(df, scratch)
    with pytest.raises(Exception):
        C.csv_export(df, scratch)


def test_landing_profiles_and_skips_absent(spark, data_dir, scratch):
    raw, out = f"{scratch}/raw", f"{scratch}/landing"
    for name in ("shop_orders", "order_payments"):
        df = spark.read.parquet(f"{data_dir}/odd/{name}.parquet")
        C.csv_export(df.coalesce(1), f"{raw}/{SOURCES[name].stem}.csv")
    profile = {r["table"]: r for r in land_raw_extracts(spark, raw, out).collect()}
    assert set(profile) == {"shop_orders", "order_payments"}
    pays = spark.read.parquet(f"{data_dir}/odd/order_payments.parquet")
    assert profile["order_payments"]["rows"] == pays.count()
    assert profile["order_payments"]["cols"] == 5
    landed = read_table(spark, f"{out}/order_payments.parquet")
    assert landed.schema == pays.schema
    assert landed.exceptAll(pays).count() == 0 and pays.exceptAll(landed).count() == 0
    nulls = [c for c in pays.columns if pays.where(pays[c].isNull()).count() > 0]
    assert profile["order_payments"]["null_columns"] == (", ".join(nulls) or "(none)")


def test_landing_nothing_present_fails(spark, local_scratch):
    with pytest.raises(NothingLandedError):
        land_raw_extracts(spark, local_scratch, f"{local_scratch}/out")


def test_csv_to_mart_equals_the_mart_of_the_tables(spark, data_dir, scratch):
    from paymatch.plans import models, views

    src = f"{data_dir}/odd"
    raw, out = f"{scratch}/raw", f"{scratch}/landing"
    for name, table in SOURCES.items():
        C.csv_export(spark.read.parquet(f"{src}/{name}.parquet").coalesce(1), f"{raw}/{table.stem}.csv")
    land_raw_extracts(spark, raw, out)
    land_raw_extracts(spark, raw, out)  # landing again replaces, never doubles
    landed, direct = models.order_reconciliation(spark, out), models.order_reconciliation(spark, src)
    assert landed.dtypes == direct.dtypes
    assert landed.exceptAll(direct).count() == 0 and direct.exceptAll(landed).count() == 0
    counts = {r["view"]: r["rows"] for r in views.layer_views(spark, out).collect()}
    assert counts["stg_orders"] == spark.read.parquet(f"{src}/shop_orders.parquet").count()


def test_quoted_line_breaks_survive_in_catalogues(spark, local_scratch):
    raw, out = f"{local_scratch}/raw", f"{local_scratch}/out"
    _write(f"{raw}/category_names.csv", b'product_category_name,product_category_name_english\n'
                                        b'moveis,"furniture\nand decor"\n')
    land_raw_extracts(spark, raw, out).collect()
    assert [tuple(r) for r in source_scan(spark, out, "category_names").collect()] == [("moveis", "furniture\nand decor")]


def test_files_with_different_column_orders_bind_by_header(spark, local_scratch):
    _write(f"{local_scratch}/p/a.csv", b"order_id,payment_type\no1,boleto\n")
    _write(f"{local_scratch}/p/b.csv", b"payment_type,order_id\nvoucher,o2\n")
    rows = C.csv_scan_typed(spark, f"{local_scratch}/p").select("order_id", "payment_type").collect()
    assert sorted(map(tuple, rows)) == [("o1", "boleto"), ("o2", "voucher")]


def test_malformed_number_fails_with_ansi_off(spark, local_scratch):
    path = f"{local_scratch}/payments.csv"
    _write(path, b"order_id,payment_sequential\no1,not-a-number\n")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="malformed"):
            C.csv_scan_typed(spark, path, types={"payment_sequential": "bigint"}).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


@pytest.fixture()
def small_stretches(spark, monkeypatch):
    """Treat every file as large, and read it in stretches of some bytes."""
    monkeypatch.setattr(C, "LARGE_FILE", 0)
    settings = {"spark.sql.files.maxPartitionBytes": "97", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_files_are_read_by_many_tasks(spark, local_scratch, small_stretches, end):
    # Made-up texts for the test: line breaks, quotes and commas within and across stretches.
    texts = ["plain", 'say ""hi"",\n""', "a\r\nb\n\n,", "long\n" * 60, "long, without a break" * 20, '5" pipe', '""', "\n", " x "]
    rows = [(str(i), texts[i % len(texts)], None if i % 4 else "end") for i in range(120)]
    quoted = [t if t == '5" pipe' else '"' + t.replace('"', '""') + '"' for _, t, _ in rows]
    lines = [f"{i},{q},{last or ''}" for (i, _, last), q in zip(rows, quoted)]
    path = f"{local_scratch}/notes.csv"
    _write(path, end.join([f'id,"the{end}text",last', *lines[:50], "", *lines[50:]]).encode())
    notes = C.csv_scan_typed(spark, path)
    assert notes.columns == ["id", "the\ntext", "last"]
    assert sorted(map(tuple, notes.collect()), key=lambda r: int(r[0])) == rows
    assert notes.rdd.getNumPartitions() > 20


def test_a_large_file_with_a_short_record_fails(spark, local_scratch, small_stretches):
    path = f"{local_scratch}/x.csv"
    _write(path, b"a,b\n1,2\n3\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        C.csv_scan_typed(spark, path).collect()


def test_odd_reviews_survive_in_large_files(spark, data_dir, scratch, small_stretches):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    reviews = spark.read.parquet(f"{data_dir}/odd/order_reviews.parquet")
    C.csv_export(reviews.coalesce(1), scratch)
    t = source("order_reviews")
    back = C.csv_scan_typed(spark, scratch, t.timestamp_cols, t.types)
    assert back.schema == reviews.schema
    assert back.exceptAll(reviews).count() == 0 and reviews.exceptAll(back).count() == 0


def test_large_extracts_land_whole(spark, local_scratch, small_stretches):
    raw, out = f"{local_scratch}/raw", f"{local_scratch}/out"
    rows = [(f"moveis {i}", f"furniture\nand, decor {i}" if i % 3 else None) for i in range(90)]
    lines = [f'{name},"{english}"' if english else f"{name}," for name, english in rows]
    _write(f"{raw}/category_names.csv", "\n".join(["product_category_name,product_category_name_english", *lines]).encode())
    (profile,) = land_raw_extracts(spark, raw, out).collect()
    assert tuple(profile) == ("category_names", 90, 2, "product_category_name_english")
    landed = source_scan(spark, out, "category_names")
    assert sorted(map(tuple, landed.collect()), key=str) == sorted(rows, key=str)
    assert len(landed.inputFiles()) > 10
