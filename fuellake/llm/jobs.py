"""Ready-made jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame.

The folder holds ``documents`` (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``), ``labels`` (``doc_id``, ``toxic``), ``pages`` (``page_id``,
``url``, ``html``) and ``benchmark`` (``item_id``, ``text``). Every job works on
its whole table. Vocabularies are read from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from fuellake.llm import (
    alignment,
    lattice_lm,
    main_text,
    merge_rounds,
    phrase_index,
    pieces,
    ranked_search,
    repeats,
    simhash,
    token_files,
    toxicity,
    url_rules,
)
from fuellake.llm.common import in_fold, read_table, scratch_folder

URL_RULES = [
    url_rules.Rule("org", "/", True),
    url_rules.Rule("example.org", "/es/", False),
    url_rules.Rule("example.org", "/en/1", False),
    url_rules.Rule("com", "/fr/", True),
    url_rules.Rule("com", "/de/", False),
]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def lattice_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    return lattice_lm.score_documents(docs, ~in_fold("doc_id", 1), vocabulary("piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    model = vocabulary("piece_bpe_32k.model")
    encoded = pieces.encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), model)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return pieces.decode_ids(encoded, model).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), same.alias("decodes")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents by BM25 for each document whose id is divisible by 100."""
    docs = read_table(spark, folder, "documents")
    return ranked_search.top_documents(docs, docs.where("doc_id % 100 = 0").withColumnRenamed("doc_id", "query_id"), 10)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that repeat passages of 100 bytes seen earlier."""
    return repeats.repeat_digests(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    return simhash.near_duplicate_digests(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words, items and verdict of every document."""
    return phrase_index.contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of four fifths."""
    docs = read_table(spark, folder, "documents")
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, folder, "labels"), ~in_fold("doc_id", 0))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), lexicon)
    return scored.select("doc_id", in_fold("doc_id", 0).alias("held_out"), "score", "predicted")


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, written to the shared folder and described as read back."""
    path = scratch_folder(spark, "tokens")
    return token_files.token_digests(read_table(spark, folder, "documents"), path, vocabulary("byte_bpe_50k.json"))


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's BPE ids and of the text that they decode to."""
    return merge_rounds.encoding_digests(read_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    files = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    return alignment.alignment_digests(read_table(spark, folder, "documents"), *files)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")
