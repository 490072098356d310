"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from fuellake.llm import simhash


def plain_fingerprint(text: str, n: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], ids: list, distance: int) -> list:
    group = list(range(len(prints)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                group[top(i)] = top(j)
    return [min(ids[j] for j in range(len(ids)) if top(j) == top(i)) for i in range(len(ids))]


@pytest.mark.parametrize("text", ["", " \t\n", "one", "One TWO", "É a b C d\x0be", "a b c " * 50, "x y z w"])
def test_fingerprint_of_odd_texts(text):
    assert simhash.fingerprint_of(text, 3) == plain_fingerprint(text)


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    words = ["w%d" % i for i in range(400)]
    texts = [None, "", "  ", "one", "one", "two words"]
    for _ in range(40):
        base = rng.choices(words, k=rng.randint(60, 400))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):  # near copies: one word changed
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    ids = rng.sample(range(10_000), len(texts))
    docs = spark.createDataFrame(
        [(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, fingerprint string"
    )
    prints = [plain_fingerprint(t or "") for t in texts]
    got = {r["doc_id"]: r for r in simhash.near_duplicate_digests(docs.repartition(5)).collect()}
    assert len(got) == len(ids)
    wanted = plain_groups(prints, ids, 2)
    assert len(set(wanted)) < len(set(prints))  # some groups come from bits that differ
    for i, fingerprint, group in zip(ids, prints, wanted):
        assert got[i]["fingerprint"] == f"{fingerprint:016x}"
        assert got[i]["component_id"] == group


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
@pytest.mark.parametrize("pairwise", [2, 256])
def test_links_of_random_fingerprints(spark, monkeypatch, distance, pairwise):
    monkeypatch.setattr(simhash, "PAIRWISE_UP_TO", pairwise)
    rng = random.Random(distance)
    prints = [rng.getrandbits(64) for _ in range(30)]
    for p in list(prints):
        for _ in range(8):
            prints.append(p := p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    prints = sorted(set(prints))
    frame = spark.createDataFrame(
        pd.DataFrame({"fingerprint": np.array(prints, "uint64").view("int64")})
    )
    links = simhash.fingerprint_links(frame, distance)
    from fuellake.llm.components import connected_components

    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    wanted = plain_groups(prints, list(range(len(prints))), distance)
    members = {}
    for p, w in zip(prints, wanted):
        members.setdefault(got.get(simhash.signed(p), p), set()).add(w)
    assert all(len(m) == 1 for m in members.values())
    assert len(members) == len(set(wanted))


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_digests(empty).count() == 0
    docs = spark.createDataFrame([(4, "a b c d"), (4, "a b c d"), (2, "a b c d"), (None, "a b c d")], empty.schema)
    rows = simhash.near_duplicate_groups(docs).collect()
    assert [r["component_id"] for r in rows] == [2] * 4


def test_components_of_a_long_path(spark):
    from fuellake.llm.components import connected_components

    order = random.Random(1).sample(range(200), 200)
    edges = spark.createDataFrame([*zip(order, order[1:]), (500, 501), (7, 7), (None, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(order, 0), 500: 500, 501: 500}
    assert connected_components(edges.where(F.lit(False))).count() == 0
