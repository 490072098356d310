"""Lattice likelihood: sums over all segmentations, and scores of held-out texts."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fuellake.llm import lattice_lm
from fuellake.llm.common import in_fold

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
PIECES = ["▁", "a", "b", "ab", "▁a", "ba", "aba", "▁ab"]


def segmentations(text, scores, k):
    if not text:
        return [0.0]
    out = [scores[p][k] + rest for p in PIECES if text.startswith(p) for rest in segmentations(text[len(p) :], scores, k)]
    if text[0] not in PIECES:
        cost = len(text[0].encode()) * math.log(lattice_lm.BYTE_SHARE / 256)
        out += [cost + rest for rest in segmentations(text[1:], scores, k)]
    return out


def test_marginal_and_best_of_all_segmentations():
    scores = np.log(np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 2)).T
    lattice, by_piece = lattice_lm.Lattice(PIECES, scores), dict(zip(PIECES, scores))
    words = ["", "a", "abab", "éa🙂b", "bbabaab", "x"]
    got = lattice.log_marginals(words)
    word, piece = lattice.best_pieces(words)
    for i, w in enumerate(words):
        for k in range(2):
            assert got[i, k] == pytest.approx(np.logaddexp.reduce(segmentations("▁" + w, by_piece, k)))
        in_bytes = sum(len(c.encode()) for c in w if c not in "ab") * math.log(lattice_lm.BYTE_SHARE / 256)
        assert scores[piece[word == i], 0].sum() + in_bytes == pytest.approx(max(segmentations("▁" + w, by_piece, 0)))


def test_scores_beat_the_word_unigram_on_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(lattice_lm, "FREQUENT_WORDS", 50)
    rng = random.Random(0)
    parts = {"x": ["ka", "lo", "mi", "tu", "ren"], "y": ["sho", "bri", "gel", "nar", "qui"]}
    known = {k: ["".join(rng.choices(v, k=rng.randint(1, 5))) for _ in range(80)] for k, v in parts.items()}
    rows = [(0, None, None), (3, "", "x"), (7, "ka" * 4000, "x")]
    for i in range(300):
        kind = rng.choice("xy")
        text = " ".join(rng.choices(known[kind], k=40))
        rows.append((i + 10, text, kind))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    got = {r["doc_id"]: r for r in lattice_lm.score_documents(docs, ~in_fold("doc_id", 1), MODEL).collect()}
    assert len(got) == len(rows)
    held = [r for r in got.values() if r["held_out"]]
    assert {r["doc_id"] for r in held} == {i for i, _, _ in rows if zlib.crc32(str(i).encode()) % 5 == 1}
    # The word of 8,000 letters is far less likely than any unseen word of the base; it has no floor.
    assert got[7]["held_out"] and math.isfinite(got[7]["score"]) and got[7]["score"] < -1000
    usual = [r for r in held if r["doc_id"] != 7]
    assert sum(r["score"] for r in usual) > sum(r["base_score"] for r in usual)
    tokens = {i: [*(text or "").split(), None] for i, text, _ in rows}
    seen = Counter(t for i, found in tokens.items() if not got[i]["held_out"] for t in found)
    total = sum(seen.values())
    for i, found in tokens.items():
        base = sum(math.log10((seen[t] + 0.5) / (total + 0.5 * (len(seen) + 1))) for t in found)
        assert got[i]["base_score"] == pytest.approx(base)
        assert (got[i]["n_known"], got[i]["train_tokens"]) == (sum(t in seen for t in found), total)
    assert all(r["score"] < 0 for r in got.values())
    assert got[0]["n_tokens"] == 1 and got[3]["n_tokens"] == 1


def test_a_long_unseen_word_has_its_exact_probability(spark):
    size = 5000
    docs = spark.createDataFrame([(1, "\U00013000" * size, None)], "doc_id long, text string, lang string")
    (row,) = lattice_lm.score_documents(docs, F.lit(False), MODEL).collect()
    # Without training all pieces are equally likely; the word's start and the end are one piece each.
    piece = math.log10((1 - lattice_lm.BYTE_SHARE) / len(lattice_lm.vocabulary_pieces(MODEL)))
    assert row["score"] == pytest.approx(2 * piece + 4 * size * math.log10(lattice_lm.BYTE_SHARE / 256))


def test_rare_classes_dont_count_as_the_largest(spark, monkeypatch):
    counted, count_words = [], lattice_lm.count_words
    monkeypatch.setattr(lattice_lm, "MAX_CLASSES", 1)
    monkeypatch.setattr(lattice_lm, "count_words", lambda *a: counted.append(count_words(*a)) or counted[-1])
    rows = [(i, kind, kind) for i, kind in enumerate(["x"] * 3 + ["y"] * 2 + ["z"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert lattice_lm.score_documents(docs, F.lit(True), MODEL).count() == len(rows)
    found = {r["word"]: (r["c0"], r["c1"]) for r in counted[0].collect()}
    assert found == {"x": (3, 0), "y": (0, 2), "z": (0, 1), "": (3, 3)}
