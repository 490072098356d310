"""BPE by merge rounds against the tokenizers library, on ordinary and odd texts."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fuellake.llm import merge_rounds

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def odd_texts() -> list[str | None]:
    """Texts made up for the test: runs, long words, rare scripts and marks, special tokens."""
    rng = random.Random(3)
    return [
        None, "", " ", "\n\t ", "one", "One  TWO\nthree's I'LL 2024 ½", "a" * 5001, "ha" * 900 + "y" + "a" * 99,
        "text <|endoftext|>x<|startoftext|> <|endoftext", "é É Σας ΣΑΣ İ 漢字仮名 🙂🙂 \x00\x1c\x85 end",
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=30_000)), "".join(rng.choices("eta", k=3_000)),
        "".join(map(chr, rng.choices(range(1, 0xD800), k=3_000))), "!?." * 400,
    ]


def test_ids_and_text_are_those_of_the_library(spark):
    texts = odd_texts()
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(4, "one", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = merge_rounds.decode_ids(merge_rounds.encode_documents(docs, FILE), FILE).collect()
    library = Tokenizer.from_file(FILE)
    assert len(got) == len(rows)
    for row in got:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_digests(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    library = Tokenizer.from_file(FILE)
    got = merge_rounds.encoding_digests(docs, FILE).collect()
    assert len(got) == len(texts)
    for row in got:
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_remembered_words_are_dropped_when_many(monkeypatch):
    encoder = merge_rounds.TextEncoder(FILE)
    before = encoder.encode(["some words here", "other words"])
    monkeypatch.setattr(merge_rounds, "REMEMBERED", 4)
    assert encoder.encode(["some words here", "other words"]) == before
    encoder.encode(["entirely new text with many words"])
    assert len(encoder.known) == 6


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert merge_rounds.encoding_digests(docs, FILE).count() == 0
    nulls = spark.range(1).select(F.lit(None).cast("array<int>").alias("ids"))
    assert merge_rounds.decode_ids(nulls, FILE).first()["decoded"] is None


def test_vocabularies_out_of_order_are_refused():
    vocab = {t: i for i, t in enumerate(["a", "b", "ab", "aba", "aab"])}
    merge_rounds.MergeRules(vocab, [["a", "b"], ["ab", "a"]])
    with pytest.raises(ValueError):
        merge_rounds.MergeRules(vocab, [["ab", "a"], ["a", "b"]])
