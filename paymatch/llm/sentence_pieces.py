"""SentencePiece models run by the tokenizers library, both ways.

The model file is parsed once and rebuilt: its pieces and scores as a BPE or
unigram model with byte fallback, and its treatment of blanks. No piece goes on
past the end of a word into the next marker, so a text's ids are those of its
words in turn, and each distinct word is encoded and decoded once per worker.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer, decoders, models, normalizers

from paymatch.llm.storage import read_table

SPACE = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
#: Bytes of words and ids kept in each of the two generations of a worker's table, with so many more for each word.
KNOWN_BYTES, WORD_BYTES = 24 << 20, 100
#: Byte pieces stand in for unknown characters only. Their score keeps them from matching text that looks like them.
BYTE_SCORE = -1e6
BATCH_CHARACTERS = 1 << 20


def _merges(pieces: list, ids: dict[str, int]) -> list[tuple[str, str]]:
    """Every way to put a piece together from two others, best pieces first."""
    found = []
    for piece in pieces:
        if piece.type in (NORMAL, USER_DEFINED):
            text = piece.piece
            found += [(-piece.score, ids[text[:i]], ids[text[i:]], text[:i], text[i:])
                      for i in range(1, len(text)) if text[:i] in ids and text[i:] in ids]
    return [(left, right) for _, _, _, left, right in sorted(found)]


def _matched(place: int, piece) -> tuple[str, float]:
    """A unigram piece with its score; control and unknown pieces get a text that none can hold."""
    if piece.type == BYTE:
        return piece.piece, BYTE_SCORE
    return (piece.piece, piece.score) if piece.type in (NORMAL, USER_DEFINED) else (f"\uffff{place}\uffff", 0.0)


class PieceTokenizer:
    """A SentencePiece model: ``encode`` texts to ids and ``decode`` ids to text."""

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        pieces, rules = list(proto.pieces), proto.normalizer_spec
        usable = {p.piece: i for i, p in enumerate(pieces) if p.type in (NORMAL, USER_DEFINED)}
        unknown = next(i for i, p in enumerate(pieces) if p.type == UNKNOWN)
        fallback = any(p.type == BYTE for p in pieces)
        if proto.trainer_spec.model_type == BPE:
            core = models.BPE({p.piece: i for i, p in enumerate(pieces)}, _merges(pieces, usable),
                              unk_token=pieces[unknown].piece, fuse_unk=True, byte_fallback=fallback)
        elif proto.trainer_spec.model_type == UNIGRAM:
            core = models.Unigram([_matched(i, p) for i, p in enumerate(pieces)], unknown, fallback)
        else:
            raise ValueError("only BPE and unigram models can be rebuilt")
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", text) for text in usable)
        self.tokenizer = Tokenizer(core)
        self.tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()])
        self.charsmap = normalizers.Precompiled(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self.squeeze, self.prefix = rules.remove_extra_whitespaces, rules.add_dummy_prefix
        self.held = 0
        self.known: dict[str, tuple[bytes, bool]] = {}
        self.older: dict[str, tuple[bytes, bool]] = {}

    def normalise(self, text: str) -> str:
        """The text as the model sees it, with markers for blanks."""
        if self.charsmap:
            text = self.charsmap.normalize_str(text)
        if self.squeeze:
            text = re.sub(" +", " ", text).strip(" ")
        return (SPACE if text and self.prefix else "") + text.replace(" ", SPACE)

    def words(self, text: str) -> list[str]:
        return WORD.findall(text) if self.by_word else [text] * bool(text)

    def encode(self, texts: list[str]) -> list[tuple[bytes, bool]]:
        """For each text its little-endian 32-bit ids, and whether they decode to the same text."""
        split = [self.words(self.normalise(text)) for text in texts]
        fresh = []
        for word in set().union(*split).difference(self.known):
            if word in self.older:
                self.known[word] = self.older[word]
                self.held += WORD_BYTES + len(word) + len(self.known[word][0])
            else:
                fresh.append(word)
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False)]
        decoded = self.tokenizer.decode_batch(encoded, skip_special_tokens=False)
        for word, ids, back in zip(fresh, encoded, decoded):
            self.known[word] = np.array(ids, "<u4").tobytes(), back == word.replace(SPACE, " ")
            self.held += WORD_BYTES + len(word) + 4 * len(ids)
        rows = []
        for words in split:
            parts = [self.known[word] for word in words]
            rows.append((b"".join([p[0] for p in parts]), all([p[1] for p in parts])))
        if self.held > KNOWN_BYTES:
            self.older, self.known, self.held = self.known, {}, 0
        return rows

    def decode(self, ids: list[int]) -> str:
        text = self.tokenizer.decode(ids, skip_special_tokens=False)
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=1)
def shared_tokenizer(model: bytes) -> PieceTokenizer:
    """The worker process's tokenizer, which keeps its known words from task to task."""
    return PieceTokenizer(model)


def encode_pieces(texts: DataFrame, model_path: str | None = None, threads: int = 2) -> DataFrame:
    """Encode each whole ``text``: id, n_tokens, ids, ids_crc32, round_trip.

    ``round_trip`` says that the ids decode to the normalised text. A null or
    empty text has no ids. The model file is read by the driver and sent along;
    it defaults to the piece model in ``TOKENIZER_DIR``. Distinct words of a
    batch are encoded by ``threads`` threads.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = texts.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.update(TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(threads))
        tokenizer = shared_tokenizer(model.value)
        for batch in batches:
            strings = [text or "" for text in batch["text"].to_pylist()]
            sizes, first = np.cumsum([len(text) for text in strings]), 0
            while first < len(strings):
                before = sizes[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(sizes, before + BATCH_CHARACTERS, side="right")))
                rows = tokenizer.encode(strings[first:last])
                counts = np.array([len(ids) // 4 for ids, _ in rows])
                values = np.frombuffer(b"".join([ids for ids, _ in rows]), "<u4").astype(np.int32)
                borders = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][first:last], pa.array(counts, pa.int64()), pa.ListArray.from_arrays(borders, pa.array(values)),
                     pa.array([zlib.crc32(ids) for ids, _ in rows], pa.int64()), pa.array([same for _, same in rows])],
                    ["id", "n_tokens", "ids", "ids_crc32", "round_trip"])
                first = last

    return texts.select(F.col("id").cast("long").alias("id"), "text").mapInArrow(
        encode, "id long, n_tokens long, ids array<int>, ids_crc32 long, round_trip boolean")


def encoded_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document."""
    documents = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    return encode_pieces(documents).withColumnRenamed("id", "doc_id")
