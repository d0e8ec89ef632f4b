"""Ids equal those of the SentencePiece library, and decoding gives the text again."""

from __future__ import annotations

import os
import random

from sentencepiece import SentencePieceProcessor

from sparkfold.llm import piece_codec


def test_ids_equal_the_library_and_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    rng = random.Random(2)
    parts = ["a", "e", "th", "in", " ", " ", "  ", "\n", "é", "日本", "ß", "12", "the ", "X", "'s", "𝛼", "\t", "ing "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.choice([1, 5, 40, 400]))) for _ in range(400)]
    texts += ["", " ", "    x    ", None, "x" * 500, "plain words, nothing else", "<s> <0x41> </s>"]
    frame = spark.createDataFrame([(t, i, i) for i, t in enumerate(texts)], "text string, ids int, `a.b` int").repartition(3)
    out = piece_codec.decoded(piece_codec.encoded(frame, path), path)
    assert out.columns == ["text", "ids", "a.b", "piece_ids", "decoded"]
    rows = {r["ids"]: r for r in out.collect()}
    for i, text in enumerate(texts):
        assert rows[i].piece_ids == (None if text is None else model.encode(text)), text
        assert rows[i].decoded == text
    report = {r.doc_id: r for r in piece_codec.round_trips(frame, path, id_column="ids").collect()}
    for i, text in enumerate(texts):
        assert report[i].round_trip and report[i].piece_ids == rows[i].piece_ids
        assert report[i].n_pieces == (None if text is None else len(rows[i].piece_ids))


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert piece_codec.encoded(spark.createDataFrame([], "text string"), path).count() == 0


def test_repeated_rows_and_clashing_names(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    frame = spark.createDataFrame([(None, "a b", "x")] * 3, "doc_id long, text string, piece_ids string")
    found = piece_codec.round_trips(frame, path).collect()
    assert len(found) == 3 and all(r.round_trip and r.doc_id is None for r in found)


def test_long_texts_without_blanks():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, pieces = SentencePieceProcessor(model_file=path), piece_codec.Pieces(path)
    rng = random.Random(4)
    for parts, size in [("日本語の文章には空白がない", 60_000), ("abcdefghijklmnopqrstuvwxyz0123456789+/", 200_000), ("theaninerre", 3_000), ("a", 50_000), (" ", 5_000)]:
        text = "".join(rng.choice(parts) for _ in range(size))
        assert pieces.encode_one(" " + text) == model.encode(text)
