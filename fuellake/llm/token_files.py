"""Token ids of documents as Parquet list columns.

Layout of a token table, one row per document in ascending id order:

``doc_id``       id of the document
``part``         number of the file
``local_start``  ids of earlier documents in the same file
``n_tokens``     ids of this document, the end id included
``ids``          the ids, dictionary encoded

Row groups and pages are small and carry page indexes, and integers other than
the ids are delta encoded, so that a reader of a few documents, or of the
counts alone, reads little else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuellake.llm.common import shuffle_partitions

WRITER_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(128 << 10),
    "parquet.dictionary.page.size": str(1 << 20),
    "compression": "zstd",
}

SCHEMA = "doc_id {id_type}, part int, local_start long, n_tokens long, ids array<int>"

# Distinct words whose ids a Python worker remembers (about 160 bytes each) before it starts afresh.
REMEMBERED_WORDS = 1_250_000


# A space that isn't followed by a word. Elsewhere a space always starts a new word.
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
# A text without loose spaces in parts that the tokenizer never merges: a word with the space
# before it, the sign or line end after it, or else everything up to the next space.
WORDS = re.compile(
    r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[\s.,;:!?]|\Z)|[.,;:!?](?=[ \n]|\Z)|\n(?=\S)| ?[^ ]+"
)


class WordwiseEncoder:
    """A byte-level BPE tokenizer that encodes each distinct word once.

    The tokenizer parts letters, signs and white space before it merges, so a
    text's ids are those of its ``WORDS``. Texts with loose spaces are encoded whole,
    and so are those that hold the text of a special token, unless ``plain`` makes
    that ordinary text.
    """

    def __init__(self, tokenizer_file: str, plain: bool = False):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = plain
        self.special = [] if plain else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.tab = self.whole("\t")
        self.known: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        import numpy as np

        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<i4").tobytes()

    def learn(self, words: list[str]) -> None:
        """Encode new words in one call, divided by tabs, and cut the ids at the tabs."""
        import numpy as np

        plain = [w for w in words if w[:1] == " " and "\t" not in w and not w[-1].isspace()]
        if len(plain) < len(words) or len(self.tab) != 4:
            plain = plain if len(self.tab) == 4 else []
            taken = set(plain)
            self.known.update((w, self.whole(w)) for w in words if w not in taken)
        if plain:
            ids = np.array(self.tokenizer.encode("\t".join(plain), add_special_tokens=False).ids, "<i4")
            cuts = np.flatnonzero(ids == np.frombuffer(self.tab, "<i4")[0])
            raw, start = ids.tobytes(), 0
            if len(cuts) != len(plain) - 1:
                raise ValueError("the tokenizer doesn't keep tabs apart; it isn't byte-level BPE")
            for word, end in zip(plain, [*(cuts * 4).tolist(), len(raw)]):
                self.known[word] = raw[start:end]
                start = end + 4

    def encode(self, text: str) -> bytes:
        """Ids of the whole text as little-endian 32-bit integers."""
        if LOOSE_SPACE.search(text) or any(t in text for t in self.special):
            return self.whole(text)
        words = WORDS.findall(text)
        known = self.known
        new = set(words).difference(known)
        if new:
            if len(known) + len(new) > REMEMBERED_WORDS:
                known.clear()
                new = set(words)
            self.learn(list(new))
        return b"".join(map(known.__getitem__, words))


def worker_encoder(tokenizer_file: str) -> WordwiseEncoder:
    """The encoder of this Python worker, kept from task to task with the words that it knows."""
    import sys
    import types

    kept = sys.modules.setdefault("fuellake_worker_state", types.ModuleType("fuellake_worker_state")).__dict__
    if tokenizer_file not in kept:
        kept[tokenizer_file] = WordwiseEncoder(tokenizer_file)
    return kept[tokenizer_file]


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, partitions: int | None = None
) -> None:
    """Encode every whole text, append ``end_id`` and write the token table to ``path``.

    Only ``doc_id`` and ``text`` are read. A null text counts as empty and holds
    just the end id. Null ids come first; rows that share an id stay separate,
    in the order of their texts. An empty input gives an empty table.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = T._parse_datatype_string(SCHEMA.format(id_type=id_type))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np
        from pyspark import TaskContext

        encoder, part, start = worker_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<i4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                piece = batch.slice(at, 500)
                raw = [encoder.encode(t.as_py() or "") + end for t in piece.column(1)]
                counts = np.array([len(r) // 4 for r in raw], "int64")
                offsets = np.concatenate([[0], np.cumsum(counts)])
                ids = pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(raw), "<i4"))
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column(0),
                        pa.array(np.full(len(raw), part, "int32")),
                        pa.array(start + offsets[:-1]),
                        pa.array(counts),
                        ids,
                    ],
                    names=schema.names,
                )
                start += int(offsets[-1])

    ordered = (
        docs.select("doc_id", "text")
        .repartitionByRange(partitions or shuffle_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(encoded, schema).write.options(**WRITER_OPTIONS).parquet(path)


def token_starts(spark: SparkSession, path: str) -> DataFrame:
    """Start and length of each document in the sequence of all ids, from the counts alone."""
    table = spark.read.parquet(path)
    parts = table.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row per file: the only list here that is put in order as a whole.
    before = parts.selectExpr(
        "part", "coalesce(sum(n) over (order by part rows between unbounded preceding and 1 preceding), 0) AS before"
    )
    return table.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("local_start")).alias("start"), *[c for c in table.columns if c != "doc_id"]
    )


def ids_crc32(ids: str = "ids") -> Column:
    """Unsigned CRC-32 of a list of ids as little-endian unsigned 32-bit integers."""

    def of(lists: pa.Array) -> pa.Array:
        from zlib import crc32

        # The ids of all lists lie in one buffer, already as 32-bit integers.
        raw = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)).cast("B")
        at = (lists.offsets.to_numpy() * 4).tolist()
        return pa.array([crc32(raw[a:b]) for a, b in zip(at, at[1:])], pa.int64())

    return F.arrow_udf(of, "long")(ids)


def token_digests(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Write the token files of ``docs`` to ``path`` and describe each document as read back from them."""
    write_token_files(docs, path, tokenizer_file, end_id)
    return token_starts(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32")
    )
