"""Clean a corpus for language-model training, stage by stage.

Toxic documents go, one document of each near-duplicate group stays, repeated
passages are cut out, documents that hold benchmark text go, and what is left is
encoded. Each stage works on everything its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuellake.llm import phrase_index, pieces, repeats, simhash, toxicity
from fuellake.llm.common import ROW, read_table, with_row, written
from fuellake.llm.jobs import vocabulary


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity lexicon doesn't reject; it is learned from the labels in ``folder``."""
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, folder, "labels"), F.lit(True))
    return toxicity.score_toxicity(docs, lexicon).where("predicted = 0").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the least id of each SimHash group (3-word shingles, at most 2 bits apart).

    Of rows that share that id the first stays. A row without an id stays only if
    no row of its group has one.
    """
    keyed = with_row(docs)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW).alias("doc_id")
    groups = simhash.near_duplicate_groups(keyed.select(place, "text"), shingle_words=3, max_distance=2)
    first = groups.where("doc_id = component_id").select(f"doc_id.{ROW}")
    return keyed.join(first, ROW, "left_semi").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of 100 bytes or more that an earlier document holds.

    ``n_chars`` follows the text; a document of which nothing is left goes.
    """
    cut = repeats.remove_repeats(docs, length=100)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.where("text IS NULL OR text <> ''")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any ten consecutive words of a ``benchmark`` item."""
    found = phrase_index.phrase_matches(docs, read_table(spark, folder, "benchmark"), window=10)
    return found.where(F.size("matches") == 0).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id`` and piece ids of every document."""
    encoded = pieces.encode_documents(docs.select("doc_id", "text"), vocabulary("piece_bpe_32k.model"))
    return encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_benchmark_text),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``, each written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
