"""Language model, phrase mining and whitening against brute-force versions on small made-up rows."""

from __future__ import annotations

import itertools
import math
import re
import tracemalloc
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from paymatch.llm import characteristic, hidden_markov
from paymatch.llm.collocations import collocations
from paymatch.llm.hidden_markov import StateModel, document_likelihoods, text_likelihoods
from paymatch.llm.whitening import whiten, whitened_embeddings
from paymatch.llm.words import text_blocks, words_of

LOWER = lambda text: re.sub("[A-Z]", lambda found: found[0].lower(), text)
MODEL = StateModel(np.array([0.7, 0.3]), np.array([[0.8, 0.2], [0.4, 0.6]]),
                   np.pad(np.array([[0.1, 0.5], [0.3, 0.4], [0.6, 0.1]]), ((0, hidden_markov.CLASSES - 3), (0, 0))))


def _paths(classes):
    """Probability of each way through the states, with the sequence."""
    for path in itertools.product((0, 1), repeat=len(classes)):
        chance = MODEL.start[path[0]] * MODEL.emits[classes[0], path[0]]
        for a, b, c in zip(path, path[1:], classes[1:]):
            chance *= MODEL.moves[a, b] * MODEL.emits[c, b]
        yield path, chance


def test_likelihood_is_the_sum_over_all_paths():
    texts = [[2, 1, 0], [0], [1, 1, 2, 2, 0]]
    found = MODEL.log10(np.array(sum(texts, [])), np.array([len(t) for t in texts]))
    assert found == pytest.approx([math.log10(sum(p for _, p in _paths(t))) for t in texts])


def test_expected_counts_are_those_of_all_paths():
    texts = [[1, 1, 2, 2, 0], [2, 1, 0], [0]]
    expected = np.zeros((hidden_markov.CLASSES + 3, 2))
    for text in texts:
        total = sum(p for _, p in _paths(text))
        for path, chance in _paths(text):
            expected[-1, path[0]] += chance / total
            for state, heard in zip(path, text):
                expected[heard, state] += chance / total
            for a, b in zip(path, path[1:]):
                expected[hidden_markov.CLASSES + a, b] += chance / total
    begins, lengths, first = hidden_markov._stretches(np.array([5, 3, 1]), np.ones(3, bool))
    found = hidden_markov._expected(MODEL, np.array(sum(texts, [])), begins, lengths, first)
    assert found == pytest.approx(expected, abs=1e-5)


def test_base_score_counts_words_of_training_texts(spark):
    rows = [(1, "The cat  sat\non the mat", True), (2, "the dog sat", False), (3, None, True), (4, "", False),
            (5, " \t ", None), (None, "cat", True), (1, "The cat  sat\non the mat", True)]
    frame = spark.createDataFrame(rows, "id long, text string, training boolean").selectExpr("*", "1 as score", "'x' as codes")
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for _, t, _ in rows]
    counts = Counter(w for words, (_, _, training) in zip(tokens, rows) if training is not False for w in words)
    total = sum(counts.values())
    expected = sorted((str(i), training is not False, len(w), sum(counts[x] > 0 for x in w), total,
                       round(sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w), 9))
                      for w, (i, _, training) in zip(tokens, rows))
    found = text_likelihoods(frame).collect()
    assert sorted((str(r[0]), *r[1:5], round(r["base_score"], 9)) for r in found) == expected
    assert all(r["score"] < 0 for r in found)
    assert text_likelihoods(frame.where("id = 99")).count() == 0


def test_the_model_predicts_held_out_documents_better_than_word_counts(spark, data_dir):
    held_out = document_likelihoods(spark, f"{data_dir}/sf0.001").where("held_out").agg({"score": "sum", "base_score": "sum"}).first()
    assert held_out["sum(score)"] > held_out["sum(base_score)"]


def _phrases(rows, least, longest, top):
    """All phrases scored by hand, as tuples."""
    found = []
    for lang in {lang or "und" for _, lang in rows}:
        pieces = [re.findall(r"[^\x20\x09]+", piece) for text, own in rows if (own or "und") == lang
                  for piece in re.split(r"[.,;:!?\x0A-\x0D]", LOWER(text or ""))]
        f = Counter(tuple(p[i:i + k]) for p in pieces for k in range(1, longest + 1) for i in range(len(p) - k + 1))
        n, chosen = sum(map(len, pieces)), {w: a for w, a in f.items() if a >= least and len(w) > 1}
        best = []
        for words, a in chosen.items():
            inside = any(len(o) > len(words) and 100 * b >= 80 * a and any(o[i:i + len(words)] == words for i in range(len(o)))
                         for o, b in chosen.items())
            if not inside:
                score, cut = min((2_000_000 * a // (f[words[:k]] + f[words[k:]]), k) for k in range(1, len(words)))
                best.append((-score, -a, " ".join(words).encode(), a, f[words[:cut]], f[words[cut:]], n, score))
        found += [(lang, rank, row[2].decode(), *row[3:]) for rank, row in enumerate(sorted(best)[:top], 1)]
    return sorted(found)


def test_phrases_equal_a_count_by_hand(spark):
    # Made-up texts in which few words form many phrases, with ties and other scripts.
    pick = np.random.default_rng(3)
    words = np.array(["new", "york", "city", "hall", "Été", "a", "ｚ", "𝒛"])
    rows = [("".join(w + pick.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for w in words[pick.zipf(1.6, 40) % 8]), lang)
            for lang in ("en", "fr", None) for _ in range(30)] + [(None, "en"), ("", "de"), ("new york " * 3000, "en")]
    frame = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "0 as n", "'y' as phrase")
    found = sorted(tuple(r) for r in collocations(frame, least=5, top=40).collect())
    assert found == _phrases(rows, 5, 4, 40)
    assert collocations(frame.where("lang = 'xx'")).count() == 0


def test_words_of_large_blocks_take_little_memory():
    # Made-up words; one is longer than the part of a text that is hashed at a time.
    text = "reconciliation of payments " * 300_000 + "x" * 3_000_000 + " payments"
    (block,) = text_blocks(pa.array([text]), len(text))
    tracemalloc.start()
    try:
        words = words_of(block)
        assert tracemalloc.get_traced_memory()[1] < 20 * len(text)
    finally:
        tracemalloc.stop()
    assert len(words.hashes) == 900_002 and len(set(words.hashes.tolist())) == 4
    assert words.hashes[-1] == words.hashes[2]


def test_polynomial_and_roots_are_exact(spark):
    # Eigenvalues 0, 3, 3 and 12, hidden by a change of basis that keeps entries whole.
    turn = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]])
    matrix = (turn @ np.diag([0, 3, 3, 12]) @ turn.T).tolist()
    polynomial = characteristic.characteristic_polynomial(spark, matrix)
    assert polynomial == [0, -12 * 12 * 48, 12 * 12 + 2 * 12 * 48, -72, 1]
    assert [round(float(Fraction(*r)), 12) for r in characteristic.largest_roots(polynomial, 4)] == [48, 12, 12, 0]


def test_whitened_vectors_match_a_dense_decomposition(spark):
    pick = np.random.default_rng(5)
    vectors = np.round(pick.normal(size=(300, 6)) * [9, 5, 5, 2, 1, 1e3] + [0, 1e7, 0, 0, -3, 0], 3)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, vectors[0].tolist()), (301, None), (302, [1.0, None, *[0.0] * 4]),
                                                               (303, [float("nan")] * 6), (304, [float("inf")] * 6), (305, []), (306, [1.0])]
    frame = spark.createDataFrame(rows, "id long, vector array<double>").selectExpr("*", "0 as n", "1 as entries")
    found = sorted(whiten(frame, 4).collect())
    assert [r["id"] for r in found] == list(range(301))
    whole = np.floor(64 * np.vstack([vectors, vectors[:1]])).astype(np.int64)
    distinct = np.unique(whole, axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T.astype(float), bias=True))
    expected = (whole - distinct.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([r["whitened"] for r in found])
    assert np.abs(got) == pytest.approx(np.abs(expected), abs=1e-6)
    assert found[0]["identity_error"] < 1e-9
    assert found[0]["explained"] == pytest.approx(values[::-1][:4] / values.sum())
    n, sums = len(distinct), [sum(int(x) for x in column) for column in distinct.T]
    assert [int(r["deviation"]) for r in found] == [sum((n * int(x) - s) ** 2 for x, s in zip(row, sums)) for row in whole]


def test_equal_vectors_and_empty_tables_have_no_components(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id long, vector array<float>")
    assert [tuple(r)[:4] for r in whiten(frame).orderBy("id").collect()] == [(1, 1, 0, []), (2, 1, 0, [])]
    assert whiten(frame.where("id > 5")).count() == 0


def test_every_embedding_gets_all_components(spark, data_dir):
    found = whitened_embeddings(spark, f"{data_dir}/sf0.001")
    assert found.groupBy("component").count().count() == 16
    assert found.agg({"identity_error": "max"}).first()[0] < 1e-4
