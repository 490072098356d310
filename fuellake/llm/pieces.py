"""SentencePiece encoding and decoding as relations.

A text is cut into words that keep the space before them. For each distinct word
all substrings up to the longest piece are listed and joined to the piece table;
the edges of a word are gathered again and folded into its likeliest segmentation
(Viterbi) by Spark's ``aggregate``. Letters that no piece covers are written as
byte pieces, so that decoding gives back every text exactly.

Segmentations of the frequent words go to every task in a table of bounded size.
Each rare word is segmented once and sent to the documents that hold it. The texts
travel compressed to meet them.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuellake.llm.common import ROW, shuffle_partitions, with_row, written

SPACE = "▁"
# A run of letters, of digits or of other signs with the space before it, or white
# space of another kind. Only pieces for runs of white space cross such a border, so
# a word has the same pieces whatever sign follows it, and is segmented once. The sign that stands for a space parts words too: as
# ordinary text it is written in bytes.
WORDS = re.compile(r" ?[^\W\d_²]+| ?\d+| ?(?:[^\w\s▁]|[_²])+|\s|▁")
# Words in the table that every task holds.
FREQUENT_WORDS = 200_000
# Documents whose words are counted to find the frequent ones. The choice decides
# which words travel with the tasks, never how a word is segmented.
COUNTED_DOCUMENTS = 40_000
# Characters of text whose rare words one task segments, and the most tasks for that;
# each word has some dozens of edges to sort.
CHARACTERS_PER_PARTITION, MOST_PARTITIONS = 6_000_000, 20_000
# Occurrences of rare words that a task gathers before it hands them on.
RARE_AT_ONCE = 100_000
# Words that a task counts before it hands the counts on.
COUNTED_AT_ONCE = 150_000
# Characters of a word that are segmented together. Longer words are cut, so that
# the edges of one word stay few.
LONGEST_WORD = 64
# Cost of a byte piece, above that of any ordinary piece.
BYTE_COST = 15.0
# Costs are summed in whole units, so that sums are exact and ties are real.
COST_UNITS = 1_000_000
# Bits of a place in a word, of an edge's cost and of a piece id.
PLACE_BITS, COST_BITS, ID_BITS = 7, 26, 20
# Stands for a letter without a piece.
NO_PIECE = 2**ID_BITS - 1


def piece_table(spark: SparkSession, model_file: str) -> tuple[DataFrame, list[int]]:
    """Pieces with ids and costs, and the ids of the 256 byte pieces.

    The model ranks its pieces; the cost is the negative log of a Zipf
    distribution over the ranks.
    """
    from math import log

    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rows, of_bytes = [], [0] * 256
    for i in range(model.get_piece_size()):
        if model.is_byte(i):
            of_bytes[int(model.id_to_piece(i)[3:-1], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i)):
            rows.append((model.id_to_piece(i), i, log(len(rows) + 10) + 2.3))
    return spark.createDataFrame(rows, "piece string, id int, cost double"), of_bytes


def cut_words(text: str | None) -> list[str]:
    """Words whose concatenation is the text, none longer than ``LONGEST_WORD``."""
    words = WORDS.findall(text or "")
    if text and max(map(len, words)) > LONGEST_WORD:
        words = [w[i : i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]
    return words


def distinct_words(docs: DataFrame) -> DataFrame:
    """``word`` and the number ``n`` of its occurrences in all texts."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from collections import Counter

        found = Counter()
        for frame in frames:
            for text in frame["text"]:
                found.update(cut_words(text))
                if len(found) > COUNTED_AT_ONCE:
                    yield pd.DataFrame({"word": list(found), "n": list(found.values())})
                    found.clear()
        if found:
            yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def segment_words(words: DataFrame, pieces: DataFrame, of_bytes: list[int]) -> DataFrame:
    """Add ``ids``, the cheapest segmentation, to every row of ``words``, whose ``word`` is distinct.

    If ``words`` is partitioned by ``word``, the edges are gathered where they are made.
    An edge is one long: its end in the word, start, cost and piece, from the
    highest bits down. So is the best way to each place: cost, start and piece.
    Both then sort and compare as numbers; equal costs fall to the earlier start.
    """
    others = [c for c in words.columns if c != "word"]
    longest = pieces.agg(F.max(F.length("piece"))).first()[0] or 1
    # The vocabulary's size is fixed by its file.
    table = F.broadcast(
        pieces.groupBy("piece")
        .agg(F.min(F.struct("cost", "id")).alias("p"))
        .selectExpr("piece", f"shiftleft(cast(round(p.cost * {COST_UNITS}) AS long), {ID_BITS}) + p.id AS priced")
    )
    marked = F.when(F.col("word") == SPACE, "").otherwise(F.regexp_replace("word", "^ ", SPACE))
    starts = words.select("*", marked.alias("marked")).selectExpr(
        "*", "explode_outer(if(marked = '', array(), sequence(1, length(marked)))) AS start"
    )
    # One edge of a word carries its other columns.
    carried = [f"if(start > 1 OR size > 1, NULL, {c}) AS {c}" for c in others]
    substrings = starts.selectExpr(
        "*", f"explode_outer(sequence(1, least({longest}, length(marked) - start + 1))) AS size"
    ).selectExpr("word", "start", "size", "substring(marked, start, size) AS piece", *carried)
    # Single characters stay without a piece as well: they become bytes.
    edges = substrings.join(table, "piece", "left").where("priced IS NOT NULL OR size = 1 OR size IS NULL")
    in_bytes = f"shiftleft(cast({BYTE_COST * COST_UNITS} * octet_length(replace(piece, '{SPACE}', ' ')) AS long), {ID_BITS}) + {NO_PIECE}"
    place = f"shiftleft(cast(start + size - 1 AS long), {PLACE_BITS}) + start - 1"
    lattice = (
        edges.selectExpr("word", f"shiftleft({place}, {COST_BITS + ID_BITS}) + coalesce(priced, {in_bytes}) AS edge", *others)
        # Sorting by a number first is faster than by the word.
        .groupBy(F.xxhash64("word").alias("hash"), "word")
        .agg(F.sort_array(F.collect_list("edge")).alias("edges"), *[F.first(c, ignorenulls=True).alias(c) for c in others])
    )
    # Edges come by their end, so each either reaches the next place or competes for the last one.
    end = f"shiftright(e, {PLACE_BITS + COST_BITS + ID_BITS})"
    start = f"cast(shiftright(e, {COST_BITS + ID_BITS}) & {2**PLACE_BITS - 1} AS int)"
    cost = f"(shiftright(reached[{start}], {PLACE_BITS + ID_BITS}) + (shiftright(e, {ID_BITS}) & {2**COST_BITS - 1}))"
    way = f"shiftleft(shiftleft({cost}, {PLACE_BITS}) + {start}, {ID_BITS}) + (e & {NO_PIECE})"
    best = f"""aggregate(edges, array(0L), (reached, e) ->
        if(size(reached) <= {end},
            array_append(reached, {way}),
            array_append(slice(reached, 1, size(reached) - 1), least(element_at(reached, -1), {way}))))"""
    # Walk back from the end of the word along the kept edges; -i stands for the bytes of letter i.
    back = f"""aggregate(
        reverse(sequence(0, size(best) - 1)),
        struct(size(best) - 1 AS at, cast(array() AS array<int>) AS ids),
        (w, i) -> if(i = w.at AND i > 0,
            struct(
                cast(shiftright(best[i], {ID_BITS}) & {2**PLACE_BITS - 1} AS int) AS at,
                array_append(w.ids, if(best[i] & {NO_PIECE} = {NO_PIECE}, -i, cast(best[i] & {NO_PIECE} AS int))) AS ids),
            w),
        w -> reverse(w.ids))"""
    literal = "array(" + ", ".join(map(str, of_bytes)) + ")"
    # The sign for a space, as a word of its own, has no edges and is written in bytes.
    spelled = f"""flatten(transform(
        if(word = '{SPACE}', array(-1), ids),
        id -> if(id >= 0, array(id), transform(
            sequence(1, octet_length(substring(word, -id, 1))),
            k -> {literal}[cast(conv(hex(substring(encode(substring(word, -id, 1), 'UTF-8'), k, 1)), 16, 10) AS int)]))))"""
    found = lattice.selectExpr("word", *others, f"{best} AS best").selectExpr("word", *others, f"{back} AS ids")
    return found.selectExpr("word", *others, f"if(word = '{SPACE}' OR exists(ids, id -> id < 0), {spelled}, ids) AS ids")


def frequent_words(docs: DataFrame) -> DataFrame:
    """At most ``FREQUENT_WORDS`` words, the most frequent ones of some documents."""
    share = COUNTED_DOCUMENTS / max(docs.count(), 1)
    some = docs.select("text") if share >= 1 else docs.select("text").sample(share, seed=0)
    counted = written(distinct_words(some), "counted-words")
    least, held = 1 << 62, 0
    for row in counted.groupBy("n").count().orderBy(F.desc("n")).limit(FREQUENT_WORDS).collect():
        held += row["count"]
        if held > FREQUENT_WORDS:
            break
        least = row["n"]
    return counted.where(F.col("n") >= least).select("word")


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``ids``, the piece ids of the whole text, to every row of ``docs``.

    A null or empty text has no ids. An input column named ``ids`` is replaced.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c != "ids"]
    docs = with_row(docs.select(columns))
    pieces, of_bytes = piece_table(spark, model_file)
    parts = shuffle_partitions(spark)
    frequent = segment_words(frequent_words(docs).repartition(parts, "word"), pieces, of_bytes).collect()
    known = spark.sparkContext.broadcast({w: array("i", ids).tobytes() for w, ids in frequent})

    def rare_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, found = known.value, []
        for frame in frames:
            for row, text in zip(frame[ROW], frame["text"], strict=True):
                rare = dict.fromkeys([w for w in cut_words(text) if w not in held])
                found += [(w, row, place) for place, w in enumerate(rare)]
                if len(found) > RARE_AT_ONCE:
                    yield pd.DataFrame(found, columns=["word", ROW, "place"])
                    found = []
        if found:
            yield pd.DataFrame(found, columns=["word", ROW, "place"])

    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(parts, min(characters // CHARACTERS_PER_PARTITION, MOST_PARTITIONS))
    rare = docs.select(ROW, "text").mapInPandas(rare_words, f"word string, {ROW} long, place int").repartition(parts, "word")
    rare = segment_words(rare.groupBy("word").agg(F.collect_list(F.struct(ROW, "place")).alias("holders")), pieces, of_bytes)
    # As many entries as the document has rare words, in the order of the text.
    rare = (
        rare.select("ids", F.explode("holders").alias("holder"))
        .groupBy(F.col(f"holder.{ROW}").alias(ROW))
        .agg(F.sort_array(F.collect_list(F.struct("holder.place", "ids"))).alias("__rare"))
    )

    # Plain functions of arrays, as Spark runs those of one step in the same Python worker.
    def pack(texts: pa.Array) -> pa.Array:
        from zstandard import ZstdCompressor

        compress = ZstdCompressor().compress
        return pa.array([compress(t.as_buffer()) if t.is_valid else None for t in texts], "binary")

    def unpack(texts: pa.Array) -> pa.Array:
        from zstandard import ZstdDecompressor

        decompress = ZstdDecompressor().decompress
        return pa.array([decompress(t.as_buffer()).decode() if t.is_valid else None for t in texts], "string")

    def assemble(texts: pa.Array, sizes: pa.Array, ids: pa.Array) -> pa.Array:
        import numpy as np
        from zstandard import ZstdDecompressor

        held, decompress = known.value, ZstdDecompressor().decompress
        out, ends = [], [0]
        for text, own_sizes, own_ids in zip(texts, sizes, ids, strict=True):
            words = cut_words(decompress(text.as_buffer()).decode()) if text.is_valid else []
            found = list(map(held.get, words))
            if own_sizes.is_valid:
                raw, stops = own_ids.values.to_numpy().tobytes(), (4 * np.cumsum(own_sizes.values.to_numpy())).tolist()
                own = dict.fromkeys([w for w, x in zip(words, found, strict=True) if x is None])
                own = {w: raw[a:b] for w, a, b in zip(own, [0, *stops], stops, strict=False)}
                found = [own[w] if x is None else x for w, x in zip(words, found, strict=True)]
            out.append(b"".join(found))
            ends.append(ends[-1] + len(out[-1]) // 4)
        return pa.ListArray.from_arrays(pa.array(ends, "int32"), pa.array(np.frombuffer(b"".join(out), "<i4")))

    joined = docs.withColumn("text", F.arrow_udf(pack, "binary")("text")).join(rare, ROW, "left")
    sizes, own = F.expr("transform(__rare, r -> size(r.ids))"), F.flatten("__rare.ids")
    return joined.select(
        *[F.arrow_udf(unpack, "string")("text").alias("text") if c == "text" else c for c in columns],
        F.arrow_udf(assemble, "array<int>")("text", sizes, own).alias("ids"),
    )


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text that ``ids`` stand for, to every row; null ids give a null text."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [
        bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace(SPACE, " ").encode()
        for i in range(model.get_piece_size())
    ]

    def decode(lists: pa.Array) -> pa.Array:
        spelled = (map(pieces.__getitem__, x.values.to_numpy().tolist()) if x.is_valid else None for x in lists)
        return pa.array([None if x is None else b"".join(x).decode("utf-8", "replace") for x in spelled], "string")

    return encoded.withColumn("decoded", F.arrow_udf(decode, "string")("ids"))
