"""Clean a document corpus and pack it into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymatch.llm.identifiers import without_identifiers
from paymatch.llm.packing import pack_documents
from paymatch.llm.shingle_join import similar_groups
from paymatch.llm.storage import read_table, stored
from paymatch.llm.suffix_repeats import remove_repeats
from paymatch.llm.toxicity import fit_severity, grade_texts, labelled_texts

SAMPLE_ROWS = 10_000


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are more likely harmless than toxic."""
    labelled = labelled_texts(docs, read_table(spark, sf_dir, "labels"), SAMPLE_ROWS)
    return grade_texts(_held(docs), fit_severity(labelled, SAMPLE_ROWS)).where("not toxic").select("document.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and those without an id."""
    rows = _distinct_rows(docs)
    groups = similar_groups(rows.select(F.col("row_id").alias("id"), "text"))
    others = groups.where("id <> component_id").select(F.col("id").alias("row_id"))
    return rows.join(others, "row_id", "left_anti").select("document.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that documents share out of their texts."""
    rows = _distinct_rows(docs)
    cut = remove_repeats(rows.select(F.col("row_id").alias("id"), "text")).where("n_removed > 0")
    shorter = cut.select(F.col("id").alias("row_id"), F.col("kept_text"))
    return _with_text(rows.join(shorter, "row_id", "left"), docs, F.coalesce("kept_text", "text"))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal identifiers in the texts by their kind."""
    return _with_text(_held(docs).withColumn("masked", without_identifiers("text")), docs, F.col("masked"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and give each piece its place in a training sequence."""
    return pack_documents(docs)


def _held(docs: DataFrame) -> DataFrame:
    """Each row whole in ``document``, beside its ``doc_id`` and ``text``, so that no other column meets a working one."""
    return docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "text")


def _distinct_rows(docs: DataFrame) -> DataFrame:
    """One row per ``doc_id`` and text as in ``_held``, with a ``row_id`` of its own.

    That is the ``doc_id``, or a hash where different texts have the same one.
    Rows without a ``doc_id`` all stay and have no ``row_id``.
    """
    held = _held(docs)
    again = stored(held.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("rows"))
                   .where("rows > 1").select("doc_id"), "repeated-ids")
    if again.isEmpty():
        return held.withColumn("row_id", F.col("doc_id"))
    texts = held.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    several = texts.groupBy("doc_id").agg(F.count("*").alias("texts")).where("texts > 1").select("doc_id", F.lit(True).alias("shared"))
    named = texts.join(several, "doc_id", "left").withColumn(
        "row_id", F.when(F.col("shared"), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id"))).drop("shared")
    once = held.join(again, "doc_id", "left_anti").withColumn("row_id", F.col("doc_id"))
    return once.unionByName(named)


def _with_text(changed: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs`` with a new text and its length."""
    old = F.col("document")
    new = {"text": text, "n_chars": F.when(text.isNull(), old["n_chars"]).otherwise(F.length(text).cast("long"))}
    return changed.select(*(new.get(c, old[c]).alias(c) for c in docs.columns))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeats),
    ("personal data", mask_identifiers),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
