"""Aligned tokens of two tokenizers against a plain search for common ends."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from fuellake.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
# Made up for the test: loose and repeated spaces, signs that a model can't give back, special tokens.
TEXTS = [
    None, "", " ", "  a b", "a  b", "a \n b\n\n \n c", "tail ", "x▁y b", "<|endoftext|> hi <s> </s>", "\n", "a" * 4000,
    "é漢 字\t\t x\x00 \x00 🙂", "Ordinary words, repeated words; ordinary ends.", "the cat " * 500, "x \x1c y　z",
]


def plain_alignment(text: str | None) -> tuple[int, int, str, list[tuple[int, int]]]:
    a_model, b_model = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a_model.encode_special_tokens = True
    letters = alignment.letters_of_bytes()
    a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
    b = b_model.encode(text) if text else []
    of_a = [bytes(letters[c] for c in a_model.id_to_token(i)) for i in a]
    pieces = [(b_model.is_byte(i), b_model.id_to_piece(i)) for i in b]
    of_b = [bytes([int(p[3:-1], 16)]) if is_byte else p.replace("▁", " ").encode() for is_byte, p in pieces]
    if not text or not b"".join(of_a) == b"".join(of_b) == (" " + text).encode():
        return 0, 0, "", []
    ends_a, ends_b = np.cumsum([*map(len, of_a)]).tolist(), np.cumsum([*map(len, of_b)]).tolist()
    groups, links, p, q = [], [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        i, j = ends_a.index(end), ends_b.index(end)
        groups.append(",".join(map(str, a[p : i + 1])) + "|" + ",".join(map(str, b[q : j + 1])))
        links.append((a[i], b[j]))
        p, q = i + 1, j + 1
    return len(a), len(b), ";".join(groups), links


def test_digests_equal_a_plain_alignment(spark, monkeypatch):
    monkeypatch.setattr(alignment, "STEPS", 7)
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, "  a b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string").repartition(3)
    want = {i: plain_alignment(t) for i, t in enumerate(TEXTS)}
    counts = Counter(link for i, _, _ in rows for link in want[i][3])
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    got = alignment.alignment_digests(docs, A, B).collect()
    assert len(got) == len(rows)
    for row in got:
        n_a, n_b, groups, links = want[row["doc_id"]]
        hashed = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        n_best = sum(counts[link] == best[link[1]] for link in links)
        expected = (n_a, n_b, len(links), len(links), n_best, sum(counts[link] for link in links), hashed)
        assert tuple(row)[1:] == expected


def test_common_ends_of_any_two_lists():
    rng = random.Random(4)
    for size in (0, 1, 5, 300, 3000):
        a = np.array(sorted(rng.sample(range(9000), size)), "int64")
        b = np.array(sorted(rng.sample(range(9000), rng.randint(0, 2 * size))), "int64")
        i, j = alignment.common_ends(a, b)
        assert a[i].tolist() == b[j].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.alignment_digests(docs, A, B).count() == 0
