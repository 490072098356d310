"""Toxicity, phrase index, token files, URL rules and page text on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from fnmatch import fnmatchcase

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fuellake.llm import main_text, phrase_index, token_files, toxicity, url_rules
from fuellake.llm.jobs import URL_RULES

BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
DOCS = "doc_id long, text string"


def test_lexicon_sees_through_disguise_and_spares_exceptions():
    lexicon = toxicity.Lexicon({" numskui": 3.0}, {" dear numskuii "})
    weigh = toxicity.Matcher(lexicon).weigh
    assert weigh("You NUMSKULL!") == (3.0, 2)
    assert weigh("a num5ku11, а nümskull")[0] == 6.0
    assert weigh("dear numskull")[0] == 0.0
    assert weigh("unnumskull")[0] == 0.0
    assert weigh(None) == weigh(" \n") == (0.0, 0)


def test_contexts_are_handed_on_in_small_parts_and_counted_once(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "CONTEXTS_AT_ONCE", 4)
    rows = [(1, "red tea pot"), (2, "red tea pot"), (3, "green tea pot red"), (4, None)]
    found = toxicity.context_counts(spark.createDataFrame(rows, DOCS).coalesce(1), {" tea ", " red "}).collect()
    assert {r["entry"]: r["n"] for r in found} == {" tea ": 2, " red ": 2}


def test_encoder_forgets_words_before_it_holds_too_many(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED_WORDS", 6)
    encoder = token_files.WordwiseEncoder(BPE)
    for text in ("one two three four", "five six seven eight", "one two nine"):
        assert np.frombuffer(encoder.encode(text), "<i4").tolist() == encoder.tokenizer.encode(text).ids
        assert len(encoder.known) <= 6


def test_every_phrase_is_found_as_by_brute_force(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(30)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    items = [("a", text(12)), ("b", text(3)), ("c", None), ("d", "W1, w2"), ("e", "unseen word"), ("f", text(4))]
    docs = [(i, text(60) + " " + (rng.choice(items)[1] or "")) for i in range(40)] + [(40, None), (41, ""), (3, "w1-W2")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    wanted = []
    for doc_id, body in docs:
        have, hits, found = split(body), set(), set()
        for item_id, item in items:
            want = split(item)
            for k in range(max(1, len(want) - 3)) if want else []:
                part = want[k : k + 4]
                for s in range(len(have)):
                    if have[s : s + len(part)] == part:
                        hits.update(range(s, s + len(part)))
                        found.add(item_id)
        wanted.append((doc_id, len(have), len(hits), len(found)))
    frame = spark.createDataFrame(docs, DOCS)
    out = phrase_index.contamination(frame, spark.createDataFrame(items, "item_id string, text string"), window=4)
    assert sorted(tuple(r)[:4] for r in out.collect()) == sorted(wanted)
    empty = spark.createDataFrame([], "item_id string, text string")
    assert phrase_index.contamination(frame, empty).where("contaminated").count() == 0


def test_proximity_in_any_order(spark):
    docs = spark.createDataFrame([(1, "x b y a z c"), (2, "a " + "x " * 30 + "b c"), (3, None)], DOCS)
    items = spark.createDataFrame([("i", "a b c")], "item_id string, text string")
    assert [tuple(r) for r in phrase_index.proximity_matches(docs, items, 3, 10).collect()] == [(1, "i", 1)]


def test_token_files_read_back(spark, tmp_path):
    texts = [
        None, "", "two words", "two  spaces ", "tab\t and\n line", "a <|endoftext|> b <|endoftext", "two words", "x\n\n \n y über 漢字",
    ]
    docs = spark.createDataFrame([(9 - i, t) for i, t in enumerate(texts)], DOCS).repartition(3)
    rows = token_files.token_digests(docs, str(tmp_path / "t"), BPE).orderBy("doc_id").collect()
    library, start = Tokenizer.from_file(BPE), 0
    for row, text in zip(rows, reversed(texts), strict=True):
        raw = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert tuple(row)[1:] == (start, len(raw) // 4, zlib.crc32(raw))
        start += len(raw) // 4


def test_url_rules_and_wide_automaton(spark):
    urls = {
        "https://A.example.org/es/1?x=/en/": ("example.org/es/", "block"),
        "http://example.org/en/12": ("example.org/en/1", "block"),
        "http://x.com/fr/#": ("com/fr/", "allow"),
        "http://x.com/a.org/": (None, "allow"),
        "http://notexample.org/es/": ("org/", "allow"),
        "no scheme": (None, "allow"),
        None: (None, "allow"),
    }
    frame = spark.createDataFrame([(u, "kept?") for u in urls], "url string, rule string")
    for row in url_rules.judge_urls(frame, URL_RULES).collect():
        assert (row["rule"], row["verdict"]) == urls[row["url"]]
    rng = random.Random(1)
    globs = ["".join(rng.choices(["a", "b", "**"], k=6)) for _ in range(40)]
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 12))) for _ in range(60)]
    got = url_rules.GlobAutomaton(globs).matches([t.encode() for t in texts])
    assert got.tolist() == [[fnmatchcase(t, g) for g in globs] for t in texts]


def test_page_text_keeps_the_article(spark):
    html = (
        "<body><nav><a href=x>Menu</a></nav><div class='cookie-notice'>We use cookies</div><article><h1>Title &amp; more</h1>"
        "<p>One<br>two <b>three</b><p>Yes.</p><aside>Related</aside></article><div id=comments>First!</div><footer>End</footer>"
    )
    pages = spark.createDataFrame([(html, "old"), (None, "old"), ("", None)], "html string, text string")
    rows = [(r["text"], r["n_chars"]) for r in main_text.extract_main_text(pages).collect()]
    text = "Title & more\n\nOne two three\n\nYes."
    assert rows == [(text, len(text)), ("", 0), ("", 0)]


def test_page_text_without_the_end_of_the_head():
    article = "<article><p>One two three four.</p></article>"
    for start in ("<body>", "", "<div>", "<noscript><img src=x></noscript><body>"):
        assert main_text.page_text(f"<html><head><meta charset=utf-8><title>T</title>{start}{article}") == "One two three four."
    plain = "Words " * 20
    assert main_text.page_text(f"<head><title>T</title>\n{plain}") == plain.strip()


def test_names_made_from_headings_dont_cost_an_article_its_text():
    told = "The trial followed two hundred patients for a year and noted what they felt."
    html = (
        f"<main><h1>Drug</h1><h2 id='side-effects'>Side effects</h2><p>{told}</p>"
        f"<section id='social-history'><h2>History</h2><p>Short.</p></section><div id='related-work'><p>{told}</p></div>"
        "<div class='share'><a href=x>Post this</a></div><div role='navigation'>Next page</div>"
        f"<div id='comments'><ol class='comment-list'><li><article class='comment'><p>{told}</p></article></ol></div></main>"
    )
    assert main_text.page_text(html).split("\n\n") == ["Drug", "Side effects", told, "History", "Short.", told]
    plain = f"<body><div><h2 id='side-effects'>Side effects</h2><p>{told * 3}</p></div>"
    assert main_text.page_text(plain) == f"Side effects\n\n{told * 3}"


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(6)
    for _ in range(60):
        n = rng.randint(1, 7)
        costs = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a) if rng.random() < 0.5]
        price = lambda keep: sum(abs(c) for c, k in zip(costs, keep) if (c > 0) != k) + sum(w for a, b, w in edges if keep[a] != keep[b])
        least = min(price([bool(i >> b & 1) for b in range(n)]) for i in range(1 << n))
        assert abs(price(main_text.minimum_cut(costs, edges)) - least) < 1e-6
