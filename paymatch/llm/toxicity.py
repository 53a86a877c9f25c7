"""Grade the toxicity of documents with a cumulative-link ordinal model.

Severity has ordered grades: 0 harmless, 1 toxic, 2 heavily toxic. One weight
per word is shared by all grades, and each grade border has its own threshold:
``P(grade >= k) = sigmoid(w . x - threshold_k)``. The features are sparse: which
of the telling words a text holds. The model is fitted on a bounded sample of
labelled documents and then applied to every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymatch.llm.storage import read_table, stored
from paymatch.llm.words import NOT_LETTERS, text_blocks, words_of

GRADES = 3


@dataclass
class SeverityModel:
    """Sorted word hashes, their shared weights and the grade thresholds."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each grade from 1 up, a column per grade."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -60, 60)))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The weighted sum of the distinct telling words of each text."""
        out = np.zeros(len(texts))
        if not len(self.terms):
            return out
        for block in text_blocks(texts):
            words = words_of(block, NOT_LETTERS)
            place = np.searchsorted(self.terms, words.hashes)
            place[place == len(self.terms)] = 0
            found = np.flatnonzero(self.terms[place] == words.hashes)
            owner = np.searchsorted(words.first, found, side="right") - 1
            pairs = np.unique(owner * len(self.terms) + place[found])
            np.add.at(out, block.first + pairs // len(self.terms), self.weights[pairs % len(self.terms)])
        return out


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (row id, label, its distinct word hashes)."""
    for batch in batches:
        for block in text_blocks(batch["text"]):
            words = words_of(block, NOT_LETTERS)
            sets = [np.unique(words.hashes[a:b].view(np.int64)) for a, b in zip(words.first[:-1], words.first[1:])]
            rows = slice(block.first, block.last)
            yield pa.RecordBatch.from_arrays(
                [batch["id"][rows], batch["toxic"][rows], pa.array(sets, pa.list_(pa.int64()))],
                ["id", "toxic", "terms"])


def fit_severity(texts: DataFrame, sample_rows: int = 10_000, max_terms: int = 512,
                 steps: int = 600, ridge: float = 2e-5) -> SeverityModel:
    """Fit the model on at most ``sample_rows`` rows of ``texts``.

    ``texts`` has ``id``, ``text`` and ``toxic`` (0 or 1). Repeated texts count
    once, with the label of the smallest id, so that copies do not vote. The telling words are those far more
    common in toxic rows, at most ``max_terms``. A toxic row is graded 2 when
    it holds more of them than the median toxic row that holds any. Without
    rows of both kinds the model has no terms and calls everything harmless.
    """
    sample = texts.where("toxic is not null").orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    sample = sample.groupBy("text").agg(F.min(F.struct("id", "toxic")).alias("first")).select("first.*", "text")
    rows = stored(sample.mapInArrow(_distinct_words, "id long, toxic int, terms array<long>"), "toxicity-sample")
    totals = rows.agg(F.sum(F.col("toxic")).alias("bad"), F.count("*").alias("n")).first()
    bad, good = totals["bad"] or 0, (totals["n"] or 0) - (totals["bad"] or 0)
    nothing = SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([6.0, 8.0]))
    if not bad or not good:
        return nothing
    counts = (rows.select("toxic", F.explode("terms").alias("term")).groupBy("term")
              .agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")))
    lift = F.log((F.col("a") + 0.5) / (bad + 1)) - F.log((F.col("b") + 0.5) / (good + 1))
    found = (counts.where(F.col("a") >= max(2, bad // 50)).withColumn("lift", lift)
             .where("lift > 1.5").orderBy(F.desc(F.col("lift") * F.col("a")), "term").limit(max_terms).toPandas())
    if not len(found):
        return nothing
    terms = np.sort(found["term"].to_numpy(np.int64).view(np.uint64))
    known = F.array(*[F.lit(int(t)) for t in terms.view(np.int64)])
    held = rows.select("toxic", F.array_intersect("terms", known).alias("terms")).toPandas()
    x = np.zeros((len(held), len(terms)), np.float32)
    for i, row in enumerate(held["terms"]):
        x[i, np.searchsorted(terms, np.asarray(row, np.int64).view(np.uint64))] = 1
    toxic, hits = held["toxic"].to_numpy() == 1, x.sum(axis=1)
    telling = hits[toxic & (hits > 0)]
    grades = toxic.astype(int) + (toxic & (hits > (np.median(telling) if len(telling) else 0)))
    weights, thresholds = _fit(x, grades, steps, ridge)
    return SeverityModel(terms, weights, thresholds)


def _fit(x: np.ndarray, grades: np.ndarray, steps: int, ridge: float) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the likelihood of the grades by Adam; a positive gap keeps thresholds ordered."""
    theta = np.zeros(x.shape[1] + GRADES - 1)
    theta[-2:] = [2.0, 0.0]
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        w, border, gap = theta[:-2], theta[-2], np.exp(theta[-1])
        score = x @ w
        above = [np.ones(len(x)), *(1 / (1 + np.exp(np.clip(t - score, -60, 60))) for t in (border, border + gap)), np.zeros(len(x))]
        p = np.stack(above)
        rows = np.arange(len(x))
        upper, lower = p[grades, rows], p[grades + 1, rows]
        share = np.maximum(upper - lower, 1e-12)
        slope_upper, slope_lower = upper * (1 - upper) / share, lower * (1 - lower) / share
        by_score = slope_upper - slope_lower
        by_first = -(slope_upper * (grades == 1)) + slope_lower * (grades == 0)
        by_second = -(slope_upper * (grades == 2)) + slope_lower * (grades == 1)
        gradient = np.concatenate([x.T @ by_score / len(x) - ridge * w,
                                   [(by_first + by_second).mean(), by_second.mean() * gap]])
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        theta = theta + 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return theta[:-2], np.array([theta[-2], theta[-2] + np.exp(theta[-1])])


def grade_texts(texts: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """Add ``severity`` (expected grade, 0 to 2) and ``toxic`` (more likely toxic than not).

    A null or empty text has only the base risk and is harmless.
    """
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.scores(column))

    borders = [float(t) for t in model.thresholds]
    value = F.col("score_of_terms")
    at_least = [1 / (1 + F.exp(F.lit(b) - value)) for b in borders]
    graded = texts.withColumn("score_of_terms", score(F.col(text)))
    return graded.withColumns({"severity": at_least[0] + at_least[1], "toxic": at_least[0] > 0.5}).drop("score_of_terms")


def labelled_texts(documents: DataFrame, labels: DataFrame, sample_rows: int) -> DataFrame:
    """Documents of at most ``sample_rows`` labelled rows, which is small enough to broadcast."""
    chosen = (labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.col("doc_id").alias("id"), F.col("text"), F.col("toxic").cast("int").alias("toxic")))


def toxicity_grades(spark: SparkSession, root: str, sample_rows: int = 10_000) -> DataFrame:
    """Severity of every document: doc_id, severity, toxic, kept."""
    documents = read_table(spark, root, "documents")
    model = fit_severity(labelled_texts(documents, read_table(spark, root, "labels"), sample_rows), sample_rows)
    graded = grade_texts(documents.select("doc_id", "text"), model)
    return graded.select("doc_id", "severity", "toxic", (~F.col("toxic")).alias("kept"))
