"""Score texts with a hidden Markov language model of word endings.

A text is a chain of hidden states. Each state emits a class of words, and the
class emits the word by its count in the corpus. Short words are classes of their
own; longer ones share a class by their last three bytes, which tells language and
part of speech. States, moves and what they emit are learned by Baum-Welch: every
task computes the expected counts of its texts, and Spark adds them up. So the
model that each task gets has a fixed size, whatever the vocabulary, while word
counts stay in a table that grows with the corpus.

The probability of a text is exact: the forward recursion runs over the whole text
and is scaled at every word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paymatch.llm.key_totals import BLOCK_TEXT, block_numbers, packed, unpacked, with_totals
from paymatch.llm.storage import read_table, stored
from paymatch.llm.words import LOWER, mix, text_blocks, words_of

STATES = 8
#: Word classes; the first is the end of a text.
CLASSES = 1 << 14
#: Longer words share a class with all words of the same ending.
OWN_CLASS_BYTES, ENDING_BYTES = 4, 3
#: Training reads a text in stretches of this many words, several at a time.
STRETCH, STRETCHES = 256, 2048
#: The first passes of training read one block in so many, the last ones every block.
EARLY_SHARE = 8

_END = np.uint64(0x5851F42D4C957F2D)
_TEXTS = [("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("training", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int64())),
          ("codes", pa.binary()), ("classes", pa.binary())]
_RAW = pa.schema([*_TEXTS, ("keys", pa.binary()), ("counts", pa.binary()), ("entries", pa.int64())])
_COUNTED = pa.schema([*_TEXTS, ("totals", pa.binary())])


@dataclass
class StateModel:
    """Probabilities of the first state, of each move, and of each class by state."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    def log10(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log-probability of each of several sequences, which follow one another in ``classes``."""
        order = np.argsort(-lengths, kind="stable")
        begins = (np.cumsum(lengths) - lengths)[order]
        longest = lengths[order]
        total = np.zeros(len(lengths))
        state = np.broadcast_to(self.start, (len(lengths), len(self.start)))
        running = np.searchsorted(-longest, -np.arange(longest[0] if len(longest) else 0), side="left")
        for step, count in enumerate(running):
            moved = state[:count] @ self.moves if step else state[:count]
            state = moved * self.emits[classes[begins[:count] + step]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            total[:count] += np.log10(scale)
        out = np.empty(len(lengths))
        out[order] = total
        return out


def _expected(model: StateModel, classes: np.ndarray, begins: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Baum-Welch counts of some stretches: a row per class, then per state moved from, then of first states.

    ``lengths`` fall. A stretch that is not the ``first`` of its text starts in any
    state, as often as the model is in it.
    """
    states, longest = len(model.start), int(lengths[0])
    moves, emits = model.moves.astype(np.float32), model.emits.astype(np.float32)
    anywhere = np.linalg.matrix_power(model.moves, 64).mean(axis=0)
    running = np.searchsorted(-lengths, -np.arange(longest), side="left")
    at = np.concatenate([begins[:count] + step for step, count in enumerate(running)])
    heard = classes[at]
    seen, ends = emits[heard], np.cumsum(running)
    ahead, scales = np.empty_like(seen), np.empty(len(seen), np.float32)
    state = np.where(first[:, None], model.start, anywhere).astype(np.float32)
    for step, (end, count) in enumerate(zip(ends, running)):
        state = (state[:count] @ moves if step else state) * seen[end - count:end]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        ahead[end - count:end], scales[end - count:end] = state, scale
    seen /= scales[:, None]
    moved = np.zeros((states, states))
    behind = np.ones((running[-1], states), np.float32)
    for step in range(longest - 1, -1, -1):
        end, count = ends[step], running[step]
        if step:
            weighted = seen[end - count:end] * behind
            before = ends[step - 1] - running[step - 1]
            moved += ahead[before:before + count].T @ weighted
            ahead[end - count:end] *= behind
            behind = np.ones((running[step - 1], states), np.float32)
            behind[:count] = weighted @ moves.T
        else:
            ahead[:count] *= behind
    out = np.zeros((CLASSES + states + 1, states))
    for k in range(states):
        out[:CLASSES, k] = np.bincount(heard, ahead[:, k], CLASSES)
    out[CLASSES:-1] = moved * model.moves
    out[-1] = ahead[:running[0]][first].sum(axis=0)
    return out


def _stretches(lengths: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, ...]:
    """Begin, length and whether it opens its text, for the stretches of the chosen texts, longest first."""
    begins, lengths = (np.cumsum(lengths) - lengths)[chosen], lengths[chosen]
    pieces = -(-lengths // STRETCH)
    place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    size = np.minimum(np.repeat(lengths, pieces) - place * STRETCH, STRETCH)
    order = np.argsort(-size, kind="stable")
    return (np.repeat(begins, pieces) + place * STRETCH)[order], size[order], (place == 0)[order]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Each block with the class of every word and the length of every text."""
    for batch in batches:
        for i in range(batch.num_rows):
            block = batch.slice(i, 1).to_pylist()[0]
            classes = unpacked(block["classes"], np.uint16)[unpacked(block["codes"], np.int32)]
            yield block, classes, np.array(block["lengths"], np.int64)


def _summed(blocks: DataFrame, width: int, count: Callable[[dict, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``count``, an array of ``width`` columns, over all blocks; its size does not grow with them."""
    names = [f"s{k}" for k in range(width)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(count(*read) for read in _read(batches))
        if isinstance(total, np.ndarray):
            full = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), *(pa.array(total[full, k]) for k in range(width))], ["row", *names])

    rows = blocks.mapInArrow(add_up, "row int, " + ", ".join(f"{n} double" for n in names))
    found = rows.groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toPandas()
    out = np.zeros((CLASSES + width + 1, width))
    out[found["row"].to_numpy(int)] = found[names].to_numpy(float)
    return out


def _improved(counts: np.ndarray, usual: np.ndarray) -> StateModel:
    """The model with the highest likelihood for some counts; rare classes lean on their ``usual`` share."""
    states = counts.shape[1]
    prior = 1 + np.count_nonzero(usual > usual.min())
    heard = counts[:CLASSES]
    emits = (heard + prior * usual[:, None]) / (heard.sum(axis=0) + prior)
    moves, start = counts[CLASSES:-1] + 1 / states, counts[-1] + 1 / states
    return StateModel(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits)


def fit_states(blocks: DataFrame, usual: np.ndarray, states: int = STATES, early: int = 8, full: int = 3) -> StateModel:
    """Learn a model from the training texts of all blocks.

    ``early`` passes over a share of the blocks find where the states settle, then
    ``full`` passes count every text.
    """
    noise = np.random.default_rng(1)
    emits = usual[:, None] * noise.gamma(1.0, size=(CLASSES, states))
    model = StateModel(np.full(states, 1 / states), np.full((states, states), 0.2 / states) + 0.8 * np.eye(states), emits / emits.sum(axis=0))
    first = blocks.agg(F.min("block")).first()[0]
    some = blocks.where((F.pmod(F.xxhash64("block"), F.lit(EARLY_SHARE)) == 0) | (F.col("block") == first))
    for number in range(early + full):
        def count(block: dict, classes: np.ndarray, lengths: np.ndarray, model: StateModel = model) -> np.ndarray:
            begins, sizes, first = _stretches(lengths, np.array(block["training"], bool))
            total = np.zeros((CLASSES + states + 1, states))
            for i in range(0, len(begins), STRETCHES):
                part = slice(i, i + STRETCHES)
                total += _expected(model, classes, begins[part], sizes[part], first[part])
            return total

        counts = _summed(some if number < early else blocks, states, count)
        if counts.any():
            model = _improved(counts, usual)
    return model


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts as codes of their words, each text closed by an end."""
    numbers = block_numbers()
    for batch in batches:
        for block in text_blocks(batch["text"], BLOCK_TEXT):
            words = words_of(block)
            ending = sum(LOWER[block.data[words.ends - i]].astype(np.uint64) << np.uint64(8 * i) for i in range(1, ENDING_BYTES + 1))
            told = np.where(words.ends - words.starts > OWN_CLASS_BYTES, ending, words.hashes)
            kinds = (mix(told) % np.uint64(CLASSES - 1) + np.uint64(1)).astype(np.uint16)
            lengths = np.diff(words.first) + 1
            codes, keys = pd.factorize(np.insert(words.hashes, words.first[1:], _END).view(np.int64))
            classes = np.zeros(len(keys), np.uint16)
            classes[codes] = np.insert(kinds, words.first[1:], 0)
            rows = slice(block.first, block.last)
            training = batch["training"][rows].to_numpy(zero_copy_only=False).astype(bool)
            counts = np.bincount(codes[np.repeat(training, lengths)], minlength=len(keys))
            yield pa.RecordBatch.from_pylist([{
                "block": next(numbers), "ids": batch["id"][rows], "training": training, "lengths": lengths, "codes": packed(codes.astype(np.int32)),
                "classes": packed(classes), "keys": packed(keys), "counts": packed(counts), "entries": len(keys)}], _RAW)


def _counted(texts: DataFrame) -> DataFrame:
    """Blocks of the texts with the corpus-wide training count of every word."""
    raw = stored(texts.mapInArrow(_word_blocks, from_arrow_schema(_RAW)), "word-blocks")
    entries = raw.agg(F.sum("entries")).first()[0] or 0
    return stored(with_totals(
        raw, entries, lambda block: (unpacked(block["keys"], np.uint64), unpacked(block["counts"], np.int64)),
        lambda block, totals: {name: packed(totals) if name == "totals" else block[name] for name in _COUNTED.names}, _COUNTED), "counted-words")


def text_likelihoods(texts: DataFrame, states: int = STATES) -> DataFrame:
    """Log10-probability of every text under a model learned from those marked for training.

    ``texts`` has a long ``id``, a ``text`` and a boolean ``training``; a null text is
    empty, and a null mark counts as training. Returns id, training, n_tokens (words and the end), n_known
    (tokens that training texts hold), train_tokens, base_score (by word counts
    alone, add-one smoothed) and score. Repeated rows are scored one by one. Without
    training texts every word is equally unknown.
    """
    rows = texts.select(F.col("id").cast("long").alias("id"), "text", F.coalesce("training", F.lit(True)).alias("training"))
    blocks = _counted(rows)

    def words_by_class(block: dict, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        kinds, totals = unpacked(block["classes"], np.uint16), unpacked(block["totals"], np.int64)
        heard = np.bincount(classes[np.repeat(np.array(block["training"], bool), lengths)], minlength=CLASSES)
        return np.stack([heard, np.bincount(kinds[totals < 0], minlength=CLASSES)], axis=1).astype(float)

    heard, distinct = _summed(blocks, 2, words_by_class)[:CLASSES].T
    tokens, vocabulary = int(heard.sum()), int(distinct.sum())
    model = fit_states(blocks, (heard + 1 / CLASSES) / (tokens + 1), states)
    # A class shares itself out by count plus one; one more part is for all its unknown words.
    shares = np.log10(heard + distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, classes, lengths in _read(batches):
            counts = np.abs(unpacked(block["totals"], np.int64))[unpacked(block["codes"], np.int32)]
            owner = np.repeat(np.arange(len(lengths)), lengths)
            logs = np.log10(counts + 1.0)
            by_text = lambda values: np.bincount(owner, values, len(lengths))
            yield pa.RecordBatch.from_arrays(
                [pa.array(block["ids"], pa.int64()), pa.array(block["training"]), pa.array(lengths),
                 pa.array(by_text(counts > 0).astype(np.int64)), pa.array(np.full(len(lengths), tokens)),
                 pa.array(by_text(logs) - lengths * np.log10(tokens + vocabulary + 1)),
                 pa.array(by_text(logs - shares[classes]) + model.log10(classes, lengths))], names)

    names = ["id", "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return blocks.mapInArrow(score, "id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; a seventh of them, chosen by id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    texts = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text", (~held_out).alias("training"))
    return text_likelihoods(texts).select(
        F.col("id").alias("doc_id"), (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
