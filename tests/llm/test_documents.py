"""Text operators against brute-force versions on small made-up corpora."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
import pytest

from paymatch.llm import components, embedding_links, identifiers, packing, quality, sentence_spans, shingle_join, suffix_repeats, toxicity, trees
from paymatch.llm.tokens import WordEncoder, tokenizer_json

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus() -> dict[int, str | None]:
    """Made up for the tests: unrelated texts, copies, edited copies, shared passages and odd rows."""
    draw = random.Random(5)
    words = lambda n: [draw.choice("río été straße the of and lamp Tree stone river cloud".split()) + str(draw.randrange(400)) for _ in range(n)]
    texts: dict[int, str | None] = {i: " ".join(words(60)) for i in range(12)}
    shared = " ".join(words(50))
    for i in range(12, 18):
        copy = texts[i % 3].split(" ")
        copy[draw.randrange(len(copy))] = "changed"
        texts[i] = " ".join(copy)
    texts |= {18: texts[4], 19: texts[4], 20: None, 21: "", 22: " \n\t ", 23: "one two", 24: "one two", 25: "a", 26: "x" * 5000,
              27: f"{words(1)[0]}. {shared} tail", 28: f"{shared} other end", 29: "same " * 300}
    return texts


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, "extra", i) for i, t in corpus().items()]
    return spark.createDataFrame(rows, "id long, text string, n string, part long").repartition(3)


def groups_of(links: list[tuple[int, int]], ids) -> dict[int, int]:
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_similar_groups_match_all_pairs(texts):
    sets = {}
    for i, text in corpus().items():
        w = WORD.findall((text or "").lower())
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = groups_of(links, sets)
    got = {r["id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.similar_groups(texts, 4, 85).collect()}
    assert len(links) > 3 and got == {i: (len(sets[i]), want[i]) for i in sets}


def test_templated_texts_without_near_copies_are_told_apart(spark):
    draw = np.random.default_rng(3)
    pool = [[f"w{k}" for k in draw.integers(0, 5000, 12)] for _ in range(60)]
    rows = {i: sum((pool[k] for k in draw.choice(60, 12, replace=False)), []) for i in range(300)}
    rows |= {i: rows[i - 300][:-2] for i in range(300, 320)}
    sets = {i: {tuple(w[k:k + 4]) for k in range(len(w) - 3)} for i, w in rows.items()}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in rows.items()], "id long, text string")
    got = {r["id"]: r["component_id"] for r in shingle_join.similar_groups(table, 4, 85).collect()}
    assert len(links) == 20 and got == groups_of(links, sets)


def test_bands_grow_with_the_number_of_vectors():
    for rows in (0, 1000, 50_000, 10 ** 7, 10 ** 10):
        bands, bits = embedding_links.band_layout(rows, 0.95, 0.999)
        assert rows / 2 ** bits <= embedding_links.BUCKET_ROWS
        assert 1 - (1 - (1 - np.arccos(0.95) / np.pi) ** bits) ** bands >= 0.999


def assert_repeats_removed(texts, data: dict[int, bytes]) -> None:
    seen: dict[bytes, int] = {}
    for text in data.values():
        for p in range(len(text) - 199):
            seen[text[p:p + 200]] = seen.get(text[p:p + 200], 0) + 1
    for row in suffix_repeats.remove_repeats(texts).collect():
        text = data[row["id"]]
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - 199):
            if seen[text[p:p + 200]] > 1:
                gone[p:p + 200] = True
        left = bytes(b for b, g in zip(text, gone) if not g)
        assert (row["n_bytes"], row["n_removed"]) == (len(text), int(gone.sum()))
        assert (text if row["kept"] is None else bytes(row["kept"])) == left


def test_removed_repeats_match_every_window(texts):
    assert_repeats_removed(texts, {i: (t or "").encode() for i, t in corpus().items()})


def test_repeats_shared_with_exact_copies_are_removed(spark):
    draw = random.Random(8)
    rows = []
    for first in range(0, 40, 4):  # made up: a text, two exact copies and an edited one
        words = [f"w{draw.randrange(10**6)}" for _ in range(120)]
        rows += [(first + i, " ".join(words)) for i in (1, 2, 3)] + [(first, " ".join([*words[:60], "changed", *words[61:]]))]
    # The last copies come first, so that they are the first to be seen.
    table = spark.createDataFrame(sorted(rows, reverse=True), "id long, text string").coalesce(1)
    assert_repeats_removed(table, {i: t.encode() for i, t in rows})


def test_statistics_and_verdicts(spark, texts):
    rows = {r["id"]: r for r in quality.text_statistics(texts).collect()}
    for i, text in corpus().items():
        w = WORD.findall(text or "")
        grams = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        covered = {k + j for k, g in enumerate(grams) if grams.count(g) > 1 for j in range(3)}
        assert (rows[i]["n_words"], rows[i]["word_chars"], rows[i]["n_repeat_words"]) == (len(w), sum(map(len, w)), len(covered))
    labels = spark.createDataFrame([], "id long, quality int")
    kept = {r["id"] for r in quality.judge(quality.text_statistics(texts), quality.fit_quality(quality.text_statistics(texts), labels)).collect() if r["kept"]}
    assert 0 in kept and not kept & {20, 21, 25, 29}


def test_trees_learn_and_keep_their_direction():
    draw = np.random.default_rng(3)
    x = draw.uniform(size=(4000, 2))
    y = ((x[:, 0] < 0.5) & (x[:, 1] > 0.3)).astype(float)
    noisy = np.where(draw.uniform(size=4000) < 0.1, 1 - y, y)
    forest = trees.fit_forest(x[:3000], noisy[:3000], [-1, 0])
    assert ((forest.log_odds(x[3000:]) > 0) == y[3000:]).mean() > 0.93
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.8)], axis=1)
    assert (np.diff(forest.log_odds(line)) <= 1e-9).all()


def test_packing_places_every_piece_once(spark, texts):
    pieces = packing.token_pieces(texts, capacity=64, with_ids=True).persist()
    rows = packing.pack_pieces(pieces, capacity=64).collect()
    encoder = WordEncoder(tokenizer_json())
    for i, text in corpus().items():
        own = sorted((r for r in rows if r["id"] == i), key=lambda r: r["piece"])
        ids = [t for r in own for t in r["ids"]]
        assert ids == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64 and len(ends) <= -(-sum(ends.values()) // 64) + 1
    assert packing.pack_pieces(pieces.limit(0)).count() == 0


def test_fullest_combination_matches_all_subsets():
    draw = random.Random(2)
    for _ in range(200):
        counts = {draw.randint(1, 20): draw.randint(1, 3) for _ in range(4)}
        sums = {0}
        for n, c in counts.items():
            sums = {s + n * k for s in sums for k in range(c + 1)}
        chosen = packing.fullest(counts, 30)
        assert sum(chosen) == max(s for s in sums if s <= 30) and all(chosen.count(n) <= counts[n] for n in set(chosen))


# Made-up addresses and numbers.
DISGUISES = [("write to jo dot ann at mail dot example dot com", "email", "jo dot ann at mail dot example dot com"),
             ("jane [at] example (dot) org!", "email", "jane [at] example (dot) org"),
             ("dial plus one four one five five five five two six seven one", "phone", "plus one four one five five five five two six seven one"),
             ("from pаul@exаmple.com", "email", "pаul@exаmple.com")]


@pytest.mark.parametrize("text, kind, found", DISGUISES)
def test_disguised_identifiers_keep_source_offsets(text, kind, found):
    assert [(s["kind"], text[s["start"]:s["end"]], s["disguised"]) for s in identifiers.all_spans(text)] == [(kind, found, True)]


@pytest.mark.parametrize("text", ["p\u0430ul@example.com", "jo [dot] ann@example.com", "jo@example.co [dot] uk"])
def test_half_disguised_identifiers_are_masked_whole(text):
    # Made-up addresses of which a part is written plainly.
    spans = identifiers.all_spans(f"to {text} now")
    assert [s["disguised"] for s in spans].count(False) == 1
    plain = identifiers.plain_spans(f"to {text} now")
    assert identifiers.masked(f"to {text} now", plain + identifiers.disguised_spans(f"to {text} now", plain)) == "to <EMAIL> now"


def test_a_million_blanks_take_linear_time():
    began = time.process_time()
    identifiers.all_spans("a" + " " * 1_000_000 + "(dot) b@c.de one" + "\t" * 1_000_000)
    assert time.process_time() - began < 5


def test_report_of_plain_identifiers_equals_the_patterns(spark, local_scratch):
    # Made-up numbers: cards with a right and a wrong check-sum, phones that are too short or long.
    draw = random.Random(8)
    parts = ["4111 1111 1111 1111", "4111-1111-1111-1112", "6011000990139424123", "+49 (30) 123456", "+1 23", "+1234567890123456", "1.2.3.4",
             "1.2.3.456", "a.b@c-d.example", "x@y", "word", "2024-01-02 03:04", "é"]
    rows = [(i, draw.choice([" ", ", ", "\n", ""]).join(draw.choices(parts, k=draw.randint(0, 9)))) for i in range(300)] + [(300, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{local_scratch}/documents.parquet")

    def luhn(digits):
        turned = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(t // 10 + t % 10 for t in turned) % 10 == 0

    def spans(text):
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
        found += [("card", m) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
        found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]
        return [(kind, *m.span()) for kind, m in found]

    report = {r["doc_id"]: r for r in identifiers.identifier_report(spark, local_scratch).collect()}
    for i, text in rows:
        want = spans(text or "")
        assert [report[i][f"n_{k}"] for k in identifiers.KINDS] == [sum(s[0] == k for s in want) for k in identifiers.KINDS]
        assert report[i]["base_sha256"] == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in want).encode()).hexdigest()
        assert {f"{k}:{a}:{b}" for k, a, b in want} <= set(report[i]["spans"].split(","))


def test_plain_identifiers_match_the_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    draw = random.Random(1)
    for _ in range(20000):
        text = "".join(draw.choice("a1@.+-_ 2(03%\n5") for _ in range(draw.randint(1, 40)))
        want = [("email", *m.span()) for m in re.finditer(patterns["email"], text)]
        want += [("ip", *m.span()) for m in re.finditer(patterns["ip"], text) if all(int(p) < 256 for p in m[0].split("."))]
        assert [tuple(s) for s in identifiers.plain_spans(text) if s.kind in patterns] == want


def test_toxic_texts_are_graded_on_held_out_rows(spark):
    draw = random.Random(4)
    rows = []
    for i in range(600):
        words = [f"w{draw.randrange(300)}" for _ in range(40)]
        toxic = i % 5 == 0
        if toxic:  # made-up insults
            words[::8 if i % 2 else 20] = draw.choices(["blorp", "snarg", "vilk"], k=len(words[::8 if i % 2 else 20]))
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame([*rows, (600, None, 0), (601, "", None)], "id long, text string, toxic int")
    model = toxicity.fit_severity(table.where("id < 400 or id > 599"))
    graded = toxicity.grade_texts(table.withColumnRenamed("toxic", "label"), model).collect()
    held = [r for r in graded if 400 <= r["id"] < 600]
    assert sum(r["toxic"] == bool(r["label"]) for r in held) >= 196
    assert not any(r["toxic"] for r in graded if r["id"] >= 600)
    assert toxicity.fit_severity(table.limit(0)).terms.size == 0


def test_repeated_sentences_stay_in_their_first_place(spark):
    passage = "The lamp stood on the wide table. Nobody had moved it since the long winter ended there. Then it fell down with a crash."
    table = spark.createDataFrame([(1, f"Start here now. {passage} More."), (2, f"Élan. {passage} Other words."), (3, None), (4, "Short. Short.")], "id long, text string")
    spans = sentence_spans.repeated_spans(table)
    rows = table.join(spans, "id", "left").select("id", sentence_spans.without_spans(table["text"], spans["spans"]).alias("text")).collect()
    assert dict(map(tuple, rows)) == {1: f"Start here now. {passage} More.", 2: "Élan.  Other words.", 3: None, 4: "Short. Short."}


def test_repeated_passages_are_removed_up_to_short_last_sentences(spark):
    passage = ("The old lamp stood on the wide table by the door of the house. "
               "Nobody had moved it. Then it fell down again.")
    table = spark.createDataFrame([(1, f"{passage} Here the first text goes on with many other words."),
                                   (2, f"Before. {passage} There the second one ends in quite another way."), (3, passage)], "id long, text string")
    spans = {r["id"]: [tuple(s) for s in r["spans"]] for r in sentence_spans.repeated_spans(table).collect()}
    assert spans == {2: [(8, 8 + len(passage))], 3: [(0, len(passage))]}


def test_near_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(1)
    base = draw.standard_normal((40, 64))
    vectors = np.concatenate([base, base[:20] + 0.15 * draw.standard_normal((20, 64)), base[:3], base[:3] * 2])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(100, None), (101, []), (102, [0.0] * 64), (103, [float("nan")] * 64), (104, [None] * 64), (105, [1.0, 2.0])]
    got = {r["id"]: (r["n_links"], r["component_id"]) for r in embedding_links.near_vectors(
        spark.createDataFrame(rows + odd, "id long, embedding array<double>")).collect()}
    root = groups_of(list(zip(*map(np.ndarray.tolist, np.nonzero(near)))), range(len(rows)))
    assert got == {i: (int(near[i].sum()) - 1, root[i]) for i in range(len(rows))} | {i: (0, i) for i, _ in odd}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(50)] + [(60, 61), (61, 60), (70, 70)]
    got = {r["id"]: r["component"] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 51)} | {61: 60}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "id long, text string")
    assert shingle_join.similar_groups(none).count() == 0
    assert suffix_repeats.remove_repeats(none).count() == 0
    assert sentence_spans.repeated_spans(none).count() == 0
    assert embedding_links.near_vectors(spark.createDataFrame([], "id long, embedding array<float>")).count() == 0
