"""Benchmark passages in training documents, found with a positional inverted index.

The index holds one posting (term, document, position) for every training token
whose term the benchmark uses. Each window of benchmark words is sought by its
two rarest terms: their posting lists, shifted by the terms' places in the item,
must meet at the same alignment. Only aligned windows are then compared word by
word with the document. Everything is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuellake.llm.common import ROW, with_row, written

# Distinct benchmark terms up to which their table is sent to every task.
BROADCAST_TERMS = 1_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything in ASCII that is neither a digit nor a letter parts words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str | Column) -> Column:
    """Words of a text with A-Z lower-cased; none for null."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), BETWEEN_WORDS), "")


def item_terms(items: DataFrame) -> DataFrame:
    """``item`` (row key), ``place`` and ``term`` of every benchmark word; ``items`` have a row key."""
    return items.select(F.col(ROW).alias("item"), F.posexplode(words_of("text")).alias("place", "term"))


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings ``term_no``, row key and ``position`` of the ``terms`` (``term``, ``term_no``) in ``docs``."""
    small = terms.count() <= BROADCAST_TERMS
    tokens = docs.select(ROW, F.posexplode(words_of("text")).alias("position", "term"))
    return tokens.join(F.broadcast(terms) if small else terms, "term").select("term_no", ROW, "position")


def indexed_items(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The written index of ``docs`` for all terms of ``items``, and the items' terms with their frequency."""
    terms = written(item_terms(items), "item-terms")
    numbered = terms.select("term").distinct().withColumn("term_no", F.xxhash64("term"))
    index = written(positional_index(docs, numbered), "postings")
    frequency = index.groupBy("term_no").agg(F.count("*").alias("frequency"))
    terms = terms.withColumn("term_no", F.xxhash64("term")).join(frequency, "term_no", "left")
    return index, written(terms, "item-frequencies")


def rare_pairs(terms: DataFrame, window: int) -> DataFrame:
    """One row per item: its words, and for each window its start and the places of its two rarest terms.

    A window with a term that no document holds can't occur and is left out.
    """
    items = terms.groupBy("item").agg(
        F.array_sort(F.collect_list(F.struct("place", "term", "term_no", "frequency"))).alias("words")
    )
    return items.selectExpr(
        "item",
        f"least(size(words), {window}) AS length",
        "transform(words, w -> w.term) AS terms",
        "transform(words, w -> w.term_no) AS numbers",
        f"""filter(
            transform(
                sequence(0, greatest(size(words) - {window}, 0)),
                s -> struct(s AS start, slice(array_sort(transform(
                    slice(words, s + 1, {window}), w -> struct(coalesce(w.frequency, 0L) AS frequency, w.place)
                )), 1, 2) AS rarest)),
            p -> p.rarest[0].frequency > 0) AS windows""",
    )


def phrase_matches(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Every occurrence of ``window`` consecutive words of an item in every document.

    ``docs`` needs ``text``, ``items`` need ``item_id`` and ``text``. Items with
    fewer words count as one window; a null or empty text has none. Returns all
    rows and columns of ``docs`` with ``n_words`` and ``matches``: item id (as
    text), first word and the word after the last, sorted. Input columns named
    like these are replaced.
    """
    docs, items = with_row(docs), with_row(items)
    index, terms = indexed_items(docs, items)
    pairs = written(rare_pairs(terms, window), "rare-pairs")
    ids = items.select(F.col(ROW).alias("item"), F.col("item_id").cast("string").alias("item_id"))
    sought = pairs.selectExpr("item", "numbers", "explode(windows) AS w").selectExpr(
        "item", "numbers", "explode(w.rarest.place) AS place"
    )
    sought = sought.selectExpr("item", "place", "numbers[place] AS term_no").distinct()
    aligned = (
        index.join(sought, "term_no")
        .groupBy(ROW, "item", (F.col("position") - F.col("place")).alias("shift"))
        .agg(F.collect_set("place").alias("places"))
        .join(pairs.drop("numbers").join(ids, "item"), "item")
        .selectExpr(
            ROW,
            "item_id",
            "shift",
            "length",
            "terms",
            """transform(
                filter(windows, w -> shift + w.start >= 0 AND forall(w.rarest, r -> array_contains(places, r.place))),
                w -> w.start) AS starts""",
        )
        .where("size(starts) > 0")
    )
    # As many entries as the document has aligned passages.
    candidates = aligned.groupBy(ROW).agg(
        F.collect_list(F.struct("item_id", "shift", "length", "terms", "starts")).alias("__candidates")
    )
    return (
        docs.join(candidates, ROW, "left")
        .withColumn("__words", words_of("text"))
        .withColumn("n_words", F.size("__words").cast("long"))
        .withColumn(
            "matches",
            F.expr(
                """array_sort(array_distinct(flatten(transform(
                    coalesce(__candidates, array()),
                    c -> transform(
                        filter(c.starts, s ->
                            slice(__words, c.shift + s + 1, c.length) = slice(c.terms, s + 1, c.length)),
                        s -> struct(c.item_id AS item_id, c.shift + s AS start, c.shift + s + c.length AS end))))))"""
            ),
        )
        .drop("__candidates", "__words", ROW)
    )


def proximity_matches(docs: DataFrame, items: DataFrame, terms: int = 3, span: int = 20) -> DataFrame:
    """Documents that hold an item's rarest ``terms`` within ``span`` words, in any order.

    Returns ``doc_id``, ``item_id`` and ``start``, the first such place. Items
    with fewer different terms, or with one that no document holds, are left out.
    """
    docs, items = with_row(docs), with_row(items)
    index, found = indexed_items(docs, items)
    distinct = found.groupBy("item", "term_no").agg(F.max(F.coalesce("frequency", F.lit(0))).alias("frequency"))
    rarest = distinct.groupBy("item").agg(F.array_sort(F.collect_list(F.struct("frequency", "term_no"))).alias("t"))
    rarest = rarest.where((F.size("t") >= terms) & (F.col("t")[0]["frequency"] > 0))
    rarest = rarest.selectExpr("item", f"explode(slice(t, 1, {terms}).term_no) AS term_no")
    near = (
        index.join(rarest, "term_no")
        .groupBy(ROW, "item")
        .agg(F.array_sort(F.collect_list(F.struct("position", "term_no"))).alias("p"))
        .selectExpr(
            ROW,
            "item",
            f"""get(filter(p, a -> size(array_distinct(transform(
                filter(p, b -> b.position >= a.position AND b.position < a.position + {span}), b -> b.term_no
            ))) = {terms}), 0).position AS start""",
        )
        .where("start IS NOT NULL")
    )
    ids = items.select(F.col(ROW).alias("item"), F.col("item_id").cast("string").alias("item_id"))
    return near.join(ids, "item").join(docs.select(ROW, "doc_id"), ROW).select("doc_id", "item_id", "start")


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """How much of each document is benchmark text.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any match),
    ``n_items``, ``items_sha256`` (of the matched item ids, sorted and joined by
    commas) and ``contaminated``, one row per input row.
    """
    found = phrase_matches(docs.select("doc_id", "text"), items, window)
    hit = F.expr(
        """aggregate(
            array_sort(array_distinct(transform(matches, m -> struct(m.start AS start, m.end AS end)))),
            struct(0L AS n, 0 AS upto),
            (a, m) -> struct(a.n + greatest(0, m.end - greatest(m.start, a.upto)) AS n, greatest(a.upto, m.end) AS upto),
            a -> a.n)"""
    )
    items_found = F.expr("array_sort(array_distinct(transform(matches, m -> m.item_id)))")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), items_found.alias("ids")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
