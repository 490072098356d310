"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, a
group of tokens ends, and the two tokens that end there are linked. The ends of both
are merged as two sorted lists: the merge path is cut at equal distances by binary
search along its diagonals, so that all pieces take the same number of steps and run
side by side in numpy. A group that such a cut divides is put together from both
pieces, as the ends are numbered through.

Neither tokenizer merges letters with signs or white space after them, so each distinct word is aligned
once by a worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuellake.llm.common import written
from fuellake.llm.token_files import LOOSE_SPACE, WORDS, WordwiseEncoder

# Steps of each piece of the merge path.
STEPS = 64
# Distinct words that a Python worker remembers (about 400 bytes each) before it starts afresh.
REMEMBERED = 200_000
# Texts aligned together, and rows handed on at once.
TEXTS_AT_ONCE = 200
# Before a single space that starts a word.
WORD_START = re.compile(r"(?<! )(?= \S)")
# What a piece must not hold if texts are to be cut into words.
ACROSS_WORDS = re.compile(r"[^▁]▁|[A-Za-zÀ-ÖØ-öø-ÿ][.,;:!?]|[^▁]\n|\n.")

SCHEMA = "n_a long, n_b long, groups string, links array<int>"


def common_ends(a, b) -> tuple:
    """Indices (i, j) of all equal values of two strictly ascending arrays, by merge-path pieces."""
    import numpy as np

    # How many of the first d merged values come from a, for every STEPS-th d; equal values: a first.
    cut = np.arange(0, len(a) + len(b), STEPS)
    low, high = np.maximum(cut - len(b), 0), np.minimum(cut, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        ahead = np.zeros(len(cut), bool)
        ahead[open_] = a[middle[open_]] <= b[cut[open_] - middle[open_] - 1]
        low, high = np.where(open_ & ahead, middle + 1, low), np.where(open_ & ~ahead, middle, high)
    i, j = low, cut - low
    a_end, b_end = np.r_[a, np.iinfo("int64").max], np.r_[b, np.iinfo("int64").max]
    partner = np.full(len(b) + 1, -1)
    for _ in range(STEPS):
        from_a = a_end[i] <= b_end[j]
        # A value of b meets its equal just before it, also where that ended the piece before.
        met = ~from_a & (i > 0) & (a_end[i - 1] == b_end[j])
        partner[j[met]] = i[met] - 1
        i, j = np.minimum(i + from_a, len(a)), np.minimum(j + ~from_a, len(b))
    j = np.flatnonzero(partner >= 0)
    return partner[j], j


def letters_of_bytes() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: itself if printable, else from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Aligns texts under a byte-level BPE tokenizer (A) and a SentencePiece model (B)."""

    def __init__(self, a_file: str, b_file: str):
        import numpy as np
        import sentencepiece

        self.a = WordwiseEncoder(a_file, plain=True)
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_file)
        of_byte = letters_of_bytes()
        vocab = self.a.tokenizer.get_vocab(with_added_tokens=False)
        a_bytes = {i: bytes(map(of_byte.__getitem__, token)) for token, i in vocab.items()}
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.b_bytes = [
            bytes([int(p[3:-1], 16)]) if self.b.is_byte(i)
            else b"" if self.b.is_control(i) or self.b.is_unknown(i)
            else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.a_size = np.zeros(max(a_bytes) + 1, "int64")
        self.a_size[list(a_bytes)] = [*map(len, a_bytes.values())]
        self.b_size = np.array([*map(len, self.b_bytes)])
        if any(ACROSS_WORDS.search(self.b.id_to_piece(i)) for i in range(len(self.b_bytes)) if not self.b.is_control(i)):
            raise ValueError("the model has pieces that go on across the end of a word")
        # Only a token and an ending of it can be linked, so the letters of both vocabularies bound the pairs.
        a_of, b_of = {}, {}
        for i, raw in a_bytes.items():
            a_of.setdefault(raw, []).append(i)
        for i, raw in enumerate(self.b_bytes):
            b_of.setdefault(raw, []).append(i)
        pairs = {(i, k) for i, raw in a_bytes.items() for at in range(len(raw)) for k in b_of.get(raw[at:], ())}
        pairs |= {(i, k) for k, raw in enumerate(self.b_bytes) for at in range(len(raw)) for i in a_of.get(raw[at:], ())}
        self.pairs = np.array(sorted(pairs), "int64")
        self.pair_keys = self.pairs[:, 0] * len(self.b_bytes) + self.pairs[:, 1]
        self.known: dict[str, tuple | None] = {}

    def _learn(self, words: list[str]) -> None:
        """Align new words, which hold the space before them; None if their bytes don't come back."""
        import numpy as np

        self.a.learn(words)
        a_raw = [*map(self.a.known.pop, words)]
        # The model puts a space first. Behind a line end, which is a piece of its own, a word has none.
        b_ids = self.b.encode([w[1:] if w[0] == " " else "\n" + w for w in words], num_threads=1)
        b_ids = [ids if w[0] == " " else ids[2:] for w, ids in zip(words, b_ids)]
        right = [b"".join(map(self.b_bytes.__getitem__, ids)) == w.encode("utf-8", "replace") for ids, w in zip(b_ids, words)]
        self.known.update((w, None) for w, ok in zip(words, right) if not ok)
        words = [w for w, ok in zip(words, right) if ok]
        a_raw = [r for r, ok in zip(a_raw, right) if ok]
        b_ids = [r for r, ok in zip(b_ids, right) if ok]
        a = np.frombuffer(b"".join(a_raw), "<i4")
        b = np.array([i for ids in b_ids for i in ids], "int64")
        a_at, b_at = np.cumsum([len(r) // 4 for r in a_raw], dtype=int), np.cumsum([*map(len, b_ids)], dtype=int)
        i, j = common_ends(np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b]))
        links = np.searchsorted(self.pair_keys, a[i].astype("int64") * len(self.b_bytes) + b[j]).astype("<i4").tobytes()
        a_text, b_text = [*map(str, a.tolist())], [*map(str, b.tolist())]
        i, j = (i + 1).tolist(), (j + 1).tolist()
        groups = [
            ",".join(a_text[p:q]) + "|" + ",".join(b_text[r:s]) for p, q, r, s in zip([0, *i], i, [0, *j], j)
        ]
        # Every word ends a group.
        ends = (np.searchsorted(np.array(i), a_at) + 1).tolist()
        n_a, n_b = np.diff(a_at, prepend=0).tolist(), np.diff(b_at, prepend=0).tolist()
        for word, x, y, p, q in zip(words, n_a, n_b, [0, *ends], ends):
            self.known[word] = (x, y, ";".join(groups[p:q]), links[4 * p : 4 * q])

    def align(self, texts: list[str | None]) -> list[tuple[int, int, str, bytes]]:
        """Per text: tokens of A and of B, the groups, and the links as 32-bit pair numbers."""
        spaced = [" " + text if text else "" for text in texts]
        cut = [(WORD_START.split(t) if LOOSE_SPACE.search(t) else WORDS.findall(t)) if t else [] for t in spaced]
        cut = [words if not words or words[0] else words[1:] for words in cut]
        new = set().union(*cut).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set().union(*cut)
        if new:
            self._learn(list(new))
        found = []
        for words in cut:
            parts = [*map(self.known.__getitem__, words)]
            if not parts or None in parts:
                found.append((0, 0, "", b""))
            else:
                a, b, groups, links = zip(*parts)
                found.append((sum(a), sum(b), ";".join(groups), b"".join(links)))
        return found


def worker_aligner(a_file: str, b_file: str) -> Aligner:
    """The aligner of this Python process, kept from task to task with the words that it knows."""
    import sys
    import types

    kept = sys.modules.setdefault("fuellake_alignment", types.ModuleType("fuellake_alignment")).__dict__
    if (a_file, b_file) not in kept:
        kept[a_file, b_file] = Aligner(a_file, b_file)
    return kept[a_file, b_file]


def align_documents(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """``doc_id`` and the alignment of every whole text, with a space put before it.

    ``n_a`` and ``n_b`` count tokens; ``groups`` lists ids as ``a1,a2|b1;a3|b2,b3``;
    ``links`` holds for each pair of tokens that end together its number in
    ``linked_pairs``. Special tokens are ordinary text. A null or empty text has no
    tokens, nor has one that a tokenizer doesn't give back byte by byte.
    """

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import numpy as np

        aligner = worker_aligner(a_file, b_file)
        for frame in frames:
            for at in range(0, len(frame), TEXTS_AT_ONCE):
                rows = frame.iloc[at : at + TEXTS_AT_ONCE]
                n_a, n_b, groups, links = zip(*aligner.align(rows["text"].tolist()))
                lists = pd.Series([np.frombuffer(x, "<i4") for x in links], rows.index, dtype=object)
                texts = pd.Series(groups, rows.index, dtype=object)
                yield rows[["doc_id"]].assign(n_a=n_a, n_b=n_b, groups=texts, links=lists)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(align, f"doc_id {id_type}, {SCHEMA}")


def linked_pairs(aligned: DataFrame, a_file: str, b_file: str) -> pd.DataFrame:
    """Per possible pair, in order of its number: ``a_id``, ``b_id``, and how many links ``n`` hold it.

    The vocabularies bound the number of pairs, whatever the corpus.
    """
    pairs = pd.DataFrame(worker_aligner(a_file, b_file).pairs, columns=["a_id", "b_id"])
    counts = aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    found = {r["pair"]: r["n"] for r in counts.collect()}
    return pairs.assign(n=[found.get(i, 0) for i in range(len(pairs))])


def alignment_digests(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Per document: tokens, groups and links, how usual its links are, and a hash of its groups.

    ``n_best`` counts links that hold the A token most often linked with their B token in the
    corpus, ties included; ``count_sum`` sums the corpus-wide counts of all links.
    """
    hashed = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_documents(docs, a_file, b_file).select("doc_id", "n_a", "n_b", hashed.alias("groups_sha256"), "links")
    aligned = written(aligned, "aligned")
    pairs = linked_pairs(aligned, a_file, b_file)
    best = pairs["n"] == pairs.groupby("b_id")["n"].transform("max")
    held = docs.sparkSession.sparkContext.broadcast((pairs["n"].to_numpy(), best.to_numpy()))

    def weigh(lists: pd.Series) -> pd.DataFrame:
        counts, best = held.value
        return pd.DataFrame([(int(best[x].sum()), int(counts[x].sum())) for x in lists], columns=["n_best", "count_sum"])

    weight = F.pandas_udf(weigh, "n_best long, count_sum long")("links")
    size = F.size("links").cast("long")
    return aligned.select("doc_id", "n_a", "n_b", size.alias("n_links"), weight.alias("w"), "groups_sha256").select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "w.n_best", "w.count_sum", "groups_sha256"
    )
