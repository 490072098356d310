"""Spelling groups against a brute-force comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

from fuellake.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    forms, found = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        found[word] = (n, len(near))
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        found[word] = (form, root, *found[word], counts[form] if form else None)
    return found


def test_equals_brute_force_over_texts(spark, monkeypatch):
    # Words made up for the test: few letters, so that many are near each other.
    rng = random.Random(5)
    words = {"".join(rng.choices("abé÷", k=rng.randint(3, 9))) for _ in range(700)}
    words |= {"ka" * 800, "ka" * 800 + "k", "ka" * 399 + "a" + "ka" * 400}
    texts = []
    for word in sorted(words):
        texts.append(" ".join([word.upper() if rng.random() < 0.3 else word] * int(rng.paretovariate(0.7) + 1)))
    texts += [None, "", "12 !? ж", texts[5], texts[5]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    counts = Counter()
    for text in texts:
        found = re.findall("[A-Za-zÀ-ÿ]+", text or "")
        counts.update("".join(c.lower() if c.isascii() else c for c in w) for w in found)
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert len(counts) > 200
    for at_once in (spelling.LETTERS_AT_ONCE, 50):
        monkeypatch.setattr(spelling, "LETTERS_AT_ONCE", at_once)
        monkeypatch.setattr(spelling, "WORDS_AT_ONCE", at_once)
        rows = spelling.spelling_variants(docs.repartition(3)).collect()
        assert len(rows) == len(counts)
        assert {r["word"]: tuple(r)[1:] for r in rows} == expected(counts)


def test_chains_of_forms_reach_their_end(spark):
    words = ["aaaaaaaa"[:i] + "bcdefghi"[i:] for i in range(9)]
    counts = {w: 3 * 2**i for i, w in enumerate(words)}
    rows = spelling.group_spellings(spark.createDataFrame([*counts.items()], "word string, n long")).collect()
    assert {r["word"]: tuple(r)[1:] for r in rows} == expected(counts)
    assert {r["root"] for r in rows} == {"aaaaaaaa"}


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "few words")], "doc_id long, text string")
    assert spelling.spelling_variants(docs).count() == 0
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
