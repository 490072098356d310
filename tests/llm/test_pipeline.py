"""The cleaning pipeline on a small corpus, made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_out_its_own(spark, tmp_path):
    rng = random.Random(4)
    words = ["".join(rng.choices("aeioubdgklmnrst", k=rng.randint(2, 9))) for _ in range(3000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    clean = [text(rng.randint(30, 200)) for _ in range(60)]
    insult = lambda: " ".join(w + (" numskull" if rng.random() < 0.1 else "") for w in text(80).split())
    toxic = [insult() for _ in range(30)]
    benchmark = text(25)
    passage = text(40)
    rows = [(i, t, 0) for i, t in enumerate(clean)] + [(100 + i, t, 1) for i, t in enumerate(toxic)]
    extra = [
        (200, clean[5], None),  # a copy
        (201, f"{text(60)} {benchmark} {text(60)}", None),
        (202, f"{text(60)} {passage} {text(60)}", None),
        (203, f"{text(60)} {passage} {text(60)}", None),
        (204, None, None),
        (205, None, None),
        (None, text(50), None),
    ]
    docs = [(i, t, "en", "s", len(t or "")) for i, t, _ in rows + extra]
    folder = str(tmp_path)
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b", benchmark), ("none", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    kept = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: {r["doc_id"] for r in df.select("doc_id").collect()}
    expected = ids(kept)
    gone = [set(range(100, 130)), {200, 205}, set(), {201}, set()]
    for (name, stage), out in zip(corpus_pipeline.STAGES, gone, strict=True):
        columns = kept.columns
        kept = corpus_pipeline.written(stage(spark, kept, folder), "test")
        expected -= out
        assert ids(kept) == expected, name
        assert name == "piece encoding" or kept.columns == columns
        if name == "repeated passages":
            texts = {r["doc_id"]: r for r in kept.collect()}
            assert passage in texts[202]["text"] and passage not in texts[203]["text"]
            assert texts[203]["n_chars"] == len(texts[203]["text"])


def test_every_group_keeps_one_row_when_ids_are_reused(spark, tmp_path):
    rng = random.Random(6)
    one, two, three = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(50)) for _ in range(3))
    rows = [(5, one), (5, two), (3, two), (5, one), (None, one), (None, three), (None, three)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(5, one), (3, two), (None, three)], key=str)
