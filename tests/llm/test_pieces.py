"""Piece encoding: exact round trips, and segmentations against an exhaustive search."""

from __future__ import annotations

import os
from functools import cache

import pytest
from pyspark.sql import functions as F

from fuellake.llm import pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
TEXTS = [
    None, "", " ", "  ", "\n", "one", " one  two\n\tthree ", "über é ñandú 漢字 🙂", "a▁b ▁", "x" * 300,
    "the cat sat on the mat. " * 40, "zero​width\x00nul\r\n", "▁", "tail ",
]


@pytest.fixture(scope="module")
def encoded(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (3, "  ")], "doc_id long, text string")
    return {(r["doc_id"], r["text"]): r for r in pieces.decode_ids(pieces.encode_documents(docs, MODEL), MODEL).collect()}


def test_round_trip(encoded):
    assert len(encoded) == len(TEXTS)
    for (_, text), row in encoded.items():
        assert row["decoded"] == (text or "")


def test_rare_words_come_by_a_join(spark, monkeypatch, encoded):
    monkeypatch.setattr(pieces, "FREQUENT_WORDS", 3)
    docs = spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string")
    for row in pieces.encode_documents(docs, MODEL).collect():
        assert row["ids"] == encoded[row["doc_id"], row["text"]]["ids"]


def test_cheapest_segmentation(spark):
    table, of_bytes = pieces.piece_table(spark, MODEL)
    cost = {r["piece"]: (r["cost"], r["id"]) for r in table.collect()}
    words = [" international", "unbelievably", " überall", "q7é", " a"]

    @cache
    def least(text):
        if not text:
            return 0.0
        options = [cost[text[:i]][0] + least(text[i:]) for i in range(1, len(text) + 1) if text[:i] in cost]
        return min([*options, pieces.BYTE_COST * len(text[0].encode()) + least(text[1:])])

    by_id = {i: c for c, i in cost.values()}
    frame = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    for row in pieces.segment_words(frame, table, of_bytes).collect():
        got = sum(by_id.get(i, pieces.BYTE_COST) for i in row["ids"])
        assert got == pytest.approx(least(row["word"].replace(" ", "▁")))


def test_only_pieces_with_white_space_cross_words(spark):
    table, _ = pieces.piece_table(spark, MODEL)
    plain = [r["piece"].replace(pieces.SPACE, " ") for r in table.collect()]
    crossing = [p for p in plain if len(pieces.cut_words(p)) > 1]
    assert all(p[1:].strip() != p[1:] or not p.strip() for p in crossing)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, ids string")
    assert pieces.encode_documents(docs, MODEL).where(F.col("ids").isNotNull()).count() == 0
