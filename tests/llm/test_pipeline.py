"""The corpus pipeline on rows that occur twice."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


def _words(seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(10**6)}" for _ in range(80))


# Made up: document 1 occurs twice, and document 2 has two texts.
ROWS = [(1, _words(1)), (1, _words(1)), (2, _words(2)), (2, _words(3)), (3, _words(4)), (None, "no id")]
DISTINCT = sorted({(i or 0, t) for i, t in ROWS})


@pytest.fixture()
def corpus(spark, scratch):
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in ROWS], "doc_id long, text string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 0), (3, 0)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch, spark.read.parquet(f"{scratch}/documents.parquet")


def test_each_stage_keeps_the_text_of_repeated_rows(spark, corpus):
    root, docs = corpus
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = [(r["doc_id"] or 0, r["text"]) for r in stage(spark, docs, root).collect()]
        assert sorted(set(rows)) == DISTINCT, name
        assert len(rows) == (len(DISTINCT) if name in ("near duplicates", "repeated passages") else len(ROWS)), name
    packed = corpus_pipeline.pack(spark, docs, root).collect()
    assert len({(r["sequence_id"], r["offset"]) for r in packed}) == len(packed) == len(ROWS)


def test_a_repeated_row_is_packed_once_and_whole(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus[0]).collect()
    assert sorted(r["doc_id"] or 0 for r in packed) == [i for i, _ in DISTINCT]
    assert all(r["length"] > 80 for r in packed if r["doc_id"])


def test_extra_columns_pass_every_stage_unchanged(spark, corpus):
    root, docs = corpus
    extra = ["toxic", "severity", "score_of_terms", "row_id", "document", "masked", "kept_text", "shared", "id", "Text length"]
    wide = docs.where("doc_id = 3").selectExpr("*", *[f"'{name}!' AS `{name}`" for name in extra])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        (row,) = stage(spark, wide, root).collect()
        assert row.asDict() == wide.first().asDict(), name
    assert corpus_pipeline.pack(spark, wide, root).count() == 1
