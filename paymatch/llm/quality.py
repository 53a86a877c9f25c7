"""Quality rules: documents kept or rejected by boosted trees over their statistics.

Statistics of every text are counted once and stored. Trees are fitted on a
bounded sample of labelled documents and then score the stored statistics.
Fixed base rules reject very short and very repetitive texts beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymatch.llm.storage import read_table, stored
from paymatch.llm.trees import Forest, fit_forest
from paymatch.llm.words import byte_set, gram_hashes, text_blocks, words_of

SYMBOLS = byte_set(b"#*$%&|<>")
UPPER = byte_set(bytes(range(65, 91)))
DIGITS = byte_set(b"0123456789")
MARKS = byte_set(b"!?.,;:")

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_chars", "n_upper", "n_digits", "n_marks", "n_distinct_words"]

#: Features of the trees, each with its direction: more symbols or repetition never help a text.
FEATURES = {"symbols_per_word": -1, "repeat_share": -1, "dup_line_share": -1, "upper_share": 0,
            "digit_share": 0, "mark_share": 0, "word_length": 0, "distinct_share": 0, "log_words": 0}


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _repeats(hashes: np.ndarray) -> tuple[int, int]:
    """Words inside three-word windows that occur at least twice, and distinct words."""
    grams = gram_hashes(hashes, 3)
    distinct = len(np.unique(hashes))
    if len(grams) < 2:
        return 0, distinct
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    covered = np.zeros(len(hashes), bool)
    found = np.concatenate([order[1:][same], order[:-1][same]])
    for i in range(3):
        covered[found + i] = True
    return int(covered.sum()), distinct


def _repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"]):
            data, offsets = block.data, block.offsets
            words = words_of(block, lower=False)
            character = (data & 0xC0) != 0x80
            in_word = np.concatenate([[0], np.cumsum(character, dtype=np.int64)])
            lengths = np.concatenate([[0], np.cumsum(in_word[words.ends] - in_word[words.starts])])
            repeats = [_repeats(words.hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]
            raw = data.tobytes()
            columns = [np.diff(words.first), lengths[words.first[1:]] - lengths[words.first[:-1]],
                       _per_text(SYMBOLS[data], offsets),
                       [_repeated_lines(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:])],
                       [r[0] for r in repeats], _per_text(character, offsets), _per_text(UPPER[data], offsets),
                       _per_text(DIGITS[data], offsets), _per_text(MARKS[data], offsets), [r[1] for r in repeats]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"][block.first:block.last], *(pa.array(c, pa.int64()) for c in columns)], ["id", *COUNTS])


def text_statistics(texts: DataFrame) -> DataFrame:
    """Counts over each whole ``text``, one row per ``id``; a null text counts as empty.

    Words are runs of characters other than blanks. ``n_repeat_words`` counts
    the words inside three-word windows found at least twice in the text, and
    ``n_dup_lines`` the lines with a word that equal an earlier one.
    """
    return texts.select("id", "text").mapInArrow(_counts, "id long, " + ", ".join(f"{c} long" for c in COUNTS))


def _features(counts: pd.DataFrame) -> np.ndarray:
    words, chars = counts["n_words"].clip(lower=1), counts["n_chars"].clip(lower=1)
    return np.stack([counts["n_symbols"] / words, counts["n_repeat_words"] / words, counts["n_dup_lines"] / words,
                     counts["n_upper"] / chars, counts["n_digits"] / chars, counts["n_marks"] / words,
                     counts["word_chars"] / words, counts["n_distinct_words"] / words, np.log1p(counts["n_words"])],
                    axis=1).astype(float)


def fit_quality(statistics: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> Forest:
    """Fit trees for ``quality`` (0 or 1) on at most ``sample_rows`` labelled ids.

    With no labelled rows the forest has no opinion and keeps everything.
    """
    chosen = (labels.where("id is not null and quality is not null").select("id", "quality")
              .orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    sample = statistics.join(F.broadcast(chosen), "id").toPandas()
    if not len(sample):
        return Forest(np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 2)), 1.0)
    return fit_forest(_features(sample), sample["quality"].to_numpy(float), list(FEATURES.values()))


def judge(statistics: DataFrame, forest: Forest, least: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``quality`` (probability) and ``kept`` to text statistics.

    The base rules reject texts of fewer than 50 words and texts whose repeated
    windows cover more than half of the words.
    """
    @F.pandas_udf("double")
    def probability(counts: pd.DataFrame) -> pd.Series:
        return pd.Series(1 / (1 + np.exp(-forest.log_odds(_features(counts)))))

    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = statistics.withColumns({"base_failed": failed, "quality": probability(F.struct(*COUNTS))})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))


def quality_verdicts(spark: SparkSession, root: str, sample_rows: int = 20_000) -> DataFrame:
    """Statistics and verdict of every document, one row per doc_id."""
    documents = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    statistics = stored(text_statistics(documents), "text-statistics")
    labels = read_table(spark, root, "labels").select(F.col("doc_id").alias("id"), "quality")
    judged = judge(statistics, fit_quality(statistics, labels, sample_rows))
    return judged.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "quality")
