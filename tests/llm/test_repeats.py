"""Repeated passages against a brute-force search of every stretch."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from fuellake.llm import repeats

SCHEMA = "doc_id long, text string, start string"


def plain_digests(rows, length):
    seen, out = set(), []
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - length + 1):
            stretch = raw[i : i + length]
            if stretch in seen:
                gone[i : i + length] = [True] * length
            seen.add(stretch)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out.append((doc_id, len(raw), sum(gone), runs, sha256(kept).hexdigest()))
    return out


def made_up_texts(rng):
    """Texts with shared passages, copies, periods and accents, made up for the test."""
    word = lambda: "".join(rng.choices("abcdeéñ ", k=rng.randint(1, 12)))
    passages = ["".join(word() for _ in range(40)) for _ in range(5)]
    texts = [None, "", "short", "a" * 400, "ab" * 300, "a" * 99, "é" * 130]
    for _ in range(50):
        parts = []
        for _ in range(rng.randint(1, 6)):
            passage = rng.choice(passages)
            cut = sorted(rng.sample(range(len(passage)), 2))
            parts += ["".join(word() for _ in range(rng.randint(0, 20))), passage[cut[0] : cut[1]]]
        texts.append("".join(parts))
    return texts + texts[:20]


@pytest.mark.parametrize("piece", [repeats.PIECE, 512])
def test_marks_exactly_the_repeated_bytes(spark, monkeypatch, piece):
    monkeypatch.setattr(repeats, "PIECE", piece)
    rng = random.Random(3)
    texts = made_up_texts(rng)
    rows = [(i, t, "x") for i, t in zip(rng.sample(range(1000), len(texts)), texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = sorted(map(tuple, repeats.repeat_digests(docs).collect()))
    assert got == plain_digests(rows, 100)


def test_a_common_short_line_is_spread_over_the_tasks(spark, monkeypatch):
    rng = random.Random(5)
    line, notice = ("".join(rng.choices("abcdefgh ", k=n)) for n in (70, 130))
    other = lambda: "".join(rng.choices("ijklmnop ", k=90))
    rows = [(i, f"{other()}{line}{other()}{notice}{other()}", "x") for i in range(400)]
    unpacked = repeats.unpacked

    def bounded(frame):
        found = unpacked(frame)
        assert len(found["row"]) < 6000, "too many rows in one place"
        return found

    monkeypatch.setattr(repeats, "unpacked", bounded)
    monkeypatch.setattr(repeats, "STRETCHES_TOGETHER", 1000, raising=False)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    assert sorted(map(tuple, repeats.repeat_digests(docs).collect())) == plain_digests(rows, 100)


def test_cut_texts_keep_whole_characters_and_columns(spark):
    passage = "".join(random.Random(1).choices("éèñabc", k=120))
    rows = [(1, f"x{passage}y", "s"), (2, f"é{passage}ñ!", "s"), (3, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = repeats.remove_repeats(docs)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect())) == [rows[0], (2, "éñ!", "s"), rows[2]]


def test_empty_table(spark):
    assert repeats.repeat_digests(spark.createDataFrame([], SCHEMA)).count() == 0
