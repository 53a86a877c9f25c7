"""Mine frequent word sequences by joining sorted occurrence relations.

The relation of length ``k`` lists where frequent phrases of ``k`` words occur,
sorted by place. Neighbouring places differ by one only within a piece of text, so
merging the relation with itself at adjacent places gives all phrases of ``k + 1``
words whose two parts are frequent. They are grouped and counted over the whole
corpus, the relation keeps the occurrences of frequent ones, is written, and the
next length starts from there. A relation is stored in blocks of a few megabytes of
text in one language.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paymatch.llm.key_totals import BLOCK_TEXT, block_numbers, packed, unpacked, with_totals
from paymatch.llm.storage import read_table, stored
from paymatch.llm.words import LOWER, byte_set, mix, text_blocks, words_of

#: Marks and line breaks that no phrase crosses.
PIECE_ENDS = byte_set(b".,;:!?\n\x0b\x0c\r")
_NO_WORD = PIECE_ENDS | byte_set(b" \t")
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

#: ``keys`` name the phrases of a block; ``codes`` point to them, one for each of the sorted ``places``.
_RELATION = [("block", pa.int64()), ("lang", pa.string()), ("keys", pa.binary()), ("places", pa.binary()), ("codes", pa.binary()),
             ("entries", pa.int64())]
_WORDS = pa.schema([*_RELATION, ("spellings", pa.binary()), ("words", pa.int64())])
_PHRASE = pa.struct([("key", pa.int64()), ("front", pa.int64()), ("back", pa.int64()), ("count", pa.int64()), ("text", pa.string())])
_FREQUENT = pa.schema([*_RELATION, ("phrases", pa.list_(_PHRASE))])


def _spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """The given spans of bytes, each with a blank after it."""
    sizes = ends - starts + 1
    places = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - starts, sizes)
    out = data[np.minimum(places, len(data) - 1)]
    out[np.cumsum(sizes) - 1] = 32
    return out.tobytes()


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word with its place, in blocks of one language."""
    numbers = block_numbers()
    for batch in batches:
        langs = batch["lang"]
        for lang in pc.unique(langs):
            own = np.frombuffer(hashlib.blake2b(lang.as_py().encode(), digest_size=8).digest(), np.uint64)
            for block in text_blocks(batch["text"].filter(pc.equal(langs, lang)), BLOCK_TEXT):
                words = words_of(block, _NO_WORD)
                passed = np.searchsorted(np.flatnonzero(PIECE_ENDS[block.data]), words.starts)
                owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
                breaks = (np.diff(passed, prepend=0) > 0) | (np.diff(owner, prepend=0) > 0)
                codes, keys = pd.factorize(words.hashes.view(np.int64))
                one = np.zeros(len(keys), np.int64)
                one[codes] = np.arange(len(codes))
                yield pa.RecordBatch.from_pylist([{
                    "block": next(numbers), "lang": lang.as_py(), "keys": packed(mix(keys.view(np.uint64) + own)),
                    "places": packed(np.diff(np.arange(len(codes)) + np.cumsum(breaks), prepend=0).astype(np.int32)), "codes": packed(codes.astype(np.int32)), "entries": len(keys), "words": len(codes),
                    "spellings": packed(np.frombuffer(_spelled(LOWER[block.data], words.starts[one], words.ends[one]), np.uint8))}], _WORDS)


def _relation(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrase keys, places and codes of a block."""
    return unpacked(block["keys"], np.uint64), np.cumsum(unpacked(block["places"], np.int32), dtype=np.int64), unpacked(block["codes"], np.int32)


def _extended(block: dict) -> tuple[np.ndarray, ...]:
    """Merge a relation with itself at adjacent places.

    Returns the places and codes of the longer phrases, and their keys with the
    codes of both parts.
    """
    keys, places, codes = _relation(block)
    near = np.flatnonzero(places[1:] - places[:-1] == 1)
    pairs = codes[near].astype(np.int64) << 32 | codes[near + 1]
    longer, distinct = pd.factorize(pairs)
    front, back = distinct >> 32, distinct & 0xFFFFFFFF
    return places[near], longer, mix(keys[front] * _LEFT + keys[back] * _RIGHT), front, back


def _frequent(raw: DataFrame, size: int, least: int) -> DataFrame:
    """The relation of frequent phrases of ``size`` words, from the one before or from all words."""
    def entries(block: dict) -> tuple[np.ndarray, np.ndarray]:
        keys, codes = (_extended(block)[i] for i in (2, 1)) if size > 1 else (_relation(block)[i] for i in (0, 2))
        return keys, np.bincount(codes, minlength=len(keys))

    def finish(block: dict, totals: np.ndarray) -> dict:
        keep, told = np.abs(totals) >= least, totals <= -least
        if size > 1:
            places, codes, keys, front, back = _extended(block)
            older = unpacked(block["keys"], np.int64)
            parts = older[front[told]].tolist(), older[back[told]].tolist(), [None] * int(told.sum())
        else:
            keys, places, codes = _relation(block)
            spellings = unpacked(block["spellings"], np.uint8).tobytes().split(b" ")[:-1]
            parts = [None] * int(told.sum()), [None] * int(told.sum()), [spellings[i].decode("utf-8", "replace") for i in np.flatnonzero(told)]
        phrases = zip(keys[told].view(np.int64).tolist(), *parts[:2], (-totals[told]).tolist(), parts[2])
        held = keep[codes]
        places, codes = places[held], (np.cumsum(keep) - 1)[codes[held]]
        near = int((places[1:] - places[:-1] == 1).sum())
        return {"block": block["block"], "lang": block["lang"], "keys": packed(keys[keep]), "places": packed(np.diff(places, prepend=0).astype(np.int32)),
                "codes": packed(codes.astype(np.int32)), "entries": near,
                "phrases": [dict(zip(_PHRASE.names, phrase)) for phrase in phrases]}

    total = raw.agg(F.sum("entries")).first()[0] or 0
    return stored(with_totals(raw, total, entries, finish, _FREQUENT), f"phrases-of-{size}")


def frequent_phrases(texts: DataFrame, least: int = 30, longest: int = 4) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times in a language, and the words per language.

    ``texts`` has ``text`` and ``lang``; a null text is empty, and a null language
    is ``und``. Phrases have columns lang, size, key, front and back (keys of the
    phrases without the last and the first word), phrase, last (word), fronts and
    backs (counts of all phrases that it starts and ends with, by length).
    """
    rows = texts.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    raw = stored(rows.mapInArrow(_occurrences, from_arrow_schema(_WORDS)), "word-occurrences")
    totals = raw.groupBy("lang").agg(F.sum("words").alias("n"))
    relation, levels = raw, []
    for size in range(1, longest + 1):
        relation = _frequent(relation, size, least)
        new = relation.select("lang", F.explode("phrases").alias("p")).select("lang", F.lit(size).alias("size"), "p.*")
        if size == 1:
            named = new.select("lang", "size", "key", "front", "back", F.col("text").alias("phrase"), F.col("text").alias("last"),
                               F.array("count").alias("fronts"), F.array("count").alias("backs"))
        else:
            before = levels[-1]
            starts = before.select("lang", F.col("key").alias("front"), F.col("phrase").alias("start"), "fronts")
            ends = before.select("lang", F.col("key").alias("back"), "last", "backs")
            own = F.array("count")
            named = new.join(starts, ["lang", "front"]).join(ends, ["lang", "back"]).select(
                "lang", "size", "key", "front", "back", F.concat_ws(" ", "start", "last").alias("phrase"), "last",
                F.concat("fronts", own).alias("fronts"), F.concat("backs", own).alias("backs"))
        levels.append(stored(named, f"named-phrases-of-{size}"))
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    return phrases, totals


def _weakest_cut() -> Column:
    """The cut of a phrase with the lowest score, the first of several: score, its place, and the counts of both parts."""
    def cut(first: Column) -> Column:
        l, r = F.element_at("fronts", first), F.element_at("backs", F.col("size") - first)
        score = F.call_function("div", F.lit(2_000_000).cast("decimal(10,0)") * F.col("a").cast("decimal(20,0)"), (l + r).cast("decimal(20,0)"))
        return F.struct(score.alias("score"), first.alias("first"), l.alias("l"), r.alias("r"))
    return F.array_min(F.transform(F.sequence(F.lit(1), F.col("size") - 1), cut))


def collocations(texts: DataFrame, least: int = 30, longest: int = 4, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together far more than apart.

    A phrase of two words or more scores ``2000000 * a / (l + r)``, rounded down,
    where a is its count and l and r are those of the parts at its weakest cut. A
    phrase that stands inside a longer frequent one at least 80% of the time is
    left out. Columns: lang, rank, phrase, a, l, r, n (words of the language), score.
    """
    phrases, totals = frequent_phrases(texts, least, longest)
    several = phrases.where("size > 1").withColumn("a", F.element_at("fronts", -1))
    # A longer phrase is at most as common as the one between, so the next length decides.
    around = several.select("lang", (F.col("size") - 1).alias("size"), F.explode(F.array("front", "back")).alias("key"), F.col("a").alias("longer"))
    around = around.where("size > 1").groupBy("lang", "size", "key").agg(F.max("longer").alias("longer"))
    alone = (several.join(around, ["lang", "size", "key"], "left")
             .where("longer is null or 100 * longer < 80 * a").withColumn("cut", _weakest_cut()))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = alone.select("lang", place.alias("rank"), "phrase", "a", "cut").where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(read_table(spark, root, "documents").select("text", "lang"))
