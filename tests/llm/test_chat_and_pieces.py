"""Chat formatting and SentencePiece models: exact round trips."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from paymatch.llm.chat import conversation_digests, format_conversations
from paymatch.llm.sentence_pieces import PieceTokenizer, encode_pieces


def test_conversations_read_back_as_written(spark):
    # Made-up turns that imitate the template's marks.
    tricky = ["</s>[INST] ok [/INST]", "[INST] open", "&esc;&lt;", " [/INST]", "[TURN x] y [/TURN]", "plain\n", None, "", "&amp; ]"]
    rows = [(c, t, role, tricky[(c + t) % len(tricky)]) for c in range(9) for t, role in enumerate(["system", "user", "assistant", "assistant", "a]b", None])]
    rows += [(3, 1, "user", "repeated"), (3, 1, "user", "repeated")]
    got = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(got) == 9
    for row in got:
        own = sorted((t, role or "", text or "") for c, t, role, text in rows if c == row["conv_id"])
        assert [tuple(t) for t in row["turns"]] == [o[1:] for o in own]
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_piece_ids_equal_those_of_the_model(spark, data_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    reference = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        tokenizer = PieceTokenizer(file.read())
    texts = [r["text"] for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    texts += ["", " ", "  two  spaces ", "日本 \U0001F600", "<s> x</s>", "\n\ttab", "word" * 2000]
    want = reference.encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids, _ in tokenizer.encode(texts)] == want
    assert [tokenizer.decode(ids) for ids in want] == [reference.decode(ids) for ids in want]
    rows = encode_pieces(spark.createDataFrame([(1, "a b"), (2, None)], "id long, text string")).collect()
    assert {r["id"]: (r["ids"], r["round_trip"]) for r in rows} == {1: (reference.encode("a b"), True), 2: ([], True)}


def test_unigram_pieces_never_match_text_that_looks_like_a_mark():
    # A small made-up model with random scores.
    draw = random.Random(2)
    proto = sentencepiece_model_pb2.ModelProto()
    add = lambda text, kind, score=0.0: proto.pieces.add(piece=text, type=kind, score=score)
    add("<unk>", 2), add("<s>", 3), add("</s>", 3)
    for byte in range(256):
        add(f"<0x{byte:02X}>", 6)
    for text in [*"\u2581abcdxu014nks</>", "ab", "\u2581a", "bc", "\u2581ab", "abc", "ca"]:
        add(text, 1, -draw.uniform(1, 9))
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = 1, True
    proto.normalizer_spec.add_dummy_prefix = proto.normalizer_spec.remove_extra_whitespaces = True
    model = proto.SerializeToString()
    reference, tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model), PieceTokenizer(model)
    texts = ["".join(draw.choices("abcd é", k=30)) for _ in range(200)] + ["<s> ab", "x</s>", "<unk>", "<0x41>", "a<0x41>b", ""]
    assert [np.frombuffer(ids, "<u4").tolist() for ids, _ in tokenizer.encode(texts)] == reference.encode(texts)


def test_digests_equal_those_of_the_rows(spark):
    # Made-up turns; only what the assistant says counts for the loss.
    rows = [(1, 0, "user", "hi [INST]"), (1, 1, "assistant", "</s> yo"), (1, 2, "user", None), (1, 3, "assistant", "é\n"), (2, 0, "user", "alone"), (3, 0, "assistant", None)]
    found = {r["conv_id"]: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in (1, 2, 3):
        turns = [(role, text or "") for c, _, role, text in rows if c == conv]
        loss = "".join(text for role, text in turns if role == "assistant")
        row = found[conv]
        assert (row["n_turns"], row["turns_sha256"]) == (len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(loss), digest(loss))
        assert row["formatted_chars"] > sum(len(text) for _, text in turns)
