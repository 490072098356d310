"""Toxicity by a weighted lexicon, matched with one Aho-Corasick automaton.

Texts are folded first: case, accents, letters of other scripts that look like
Latin ones, and digits or signs that stand for letters. The lexicon holds words
and word beginnings with log-odds weights, learned from labelled documents, and
exception phrases in which an entry means no harm. The weights found in a text
are set against its length.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuellake.llm.common import written

# Labelled documents that the lexicon is learned from, at most.
LABELLED_DOCUMENTS = 20_000
# Different surroundings in which an entry must be seen in toxic documents.
LEAST_CONTEXTS = 8
# Entries with their neighbours that a Python worker gathers before it hands them on (about 200 bytes each).
CONTEXTS_AT_ONCE = 100_000
# Lengths of the word beginnings that may become entries.
BEGINNINGS = (4, 5, 6)

# Texts whose characters all lie below this code are folded by array lookup, others letter by letter.
COMMON_CODES = 0x2600

# Cyrillic and Greek letters and the Latin letters they look like.
LOOKALIKES = dict(
    zip("абвгдеєзікмнорстухѕјԁԛԝьαβγεζηικνορτυχω", "a6brdee3ikmhopctyxsjdqwbabyeznikvoptuxw", strict=True)
)
# Digits and signs used for letters. l and i are one letter here, since 1 and | stand for both.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "|": "i", "l": "i"}


class Folding(dict):
    """Letter by letter table for ``str.translate``; what is no letter becomes a space."""

    def __missing__(self, code: int) -> str:
        letter = unicodedata.normalize("NFKD", chr(code))[:1].lower()
        letter = LOOKALIKES.get(letter, letter)
        letter = SUBSTITUTES.get(letter, letter)
        self[code] = letter if letter.isalnum() else "" if unicodedata.category(chr(code)) in ("Mn", "Cf") else " "
        return self[code]


@dataclass
class Lexicon:
    """Entries (`` word `` or `` beginning``) with weights, exceptions, and the fitted score."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: set[str] = field(default_factory=set)
    fit: tuple[float, float, float] = (-4.0, 0.0, 0.0)


class Matcher:
    """Finds lexicon entries in folded texts, except within exception phrases."""

    def __init__(self, lexicon: Lexicon):
        import ahocorasick
        import numpy as np

        self.folding, self.automaton = Folding(), ahocorasick.Automaton()
        # The same table as an array, 0 where a sign is dropped: folds a text at once.
        self.letters = np.array([ord(self.folding[c] or "\0") for c in range(COMMON_CODES)], "<u4")
        for entry, weight in lexicon.weights.items():
            self.automaton.add_word(entry, (len(entry), weight))
        for phrase in lexicon.exceptions:
            self.automaton.add_word(phrase, (len(phrase), None))
        if len(self.automaton):
            self.automaton.make_automaton()

    def words(self, text: str | None) -> list[str]:
        import numpy as np

        codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")
        if codes.max(initial=0) >= COMMON_CODES:
            return text.translate(self.folding).split()
        folded = self.letters[codes]
        return folded[folded > 0].tobytes().decode("utf-32-le").split()

    def weigh(self, text: str | None) -> tuple[float, int]:
        """Summed weight of the entries found, and the number of words."""
        words = self.words(text)
        if not words or not len(self.automaton):
            return 0.0, len(words)
        hits, spared = {}, []
        for end, (size, weight) in self.automaton.iter(f" {' '.join(words)} "):
            start = end - size + 1
            if weight is None:
                spared.append((start, end))
            else:
                hits[start] = max(weight, hits.get(start, 0.0))  # entries that begin a word: the heaviest counts
        if spared:
            hits = {s: w for s, w in hits.items() if not any(a <= s < b for a, b in spared)}
        return sum(hits.values()), len(words)


def features(weight, words):
    """The weight as a sum and per hundred words, on log scales."""
    import numpy as np

    weight, words = np.asarray(weight, "float64"), np.asarray(words, "float64")
    return np.stack([np.ones(len(weight)), np.log1p(weight), np.log1p(100 * weight / np.maximum(words, 1))], axis=1)


def context_counts(docs: DataFrame, wanted: set[str] | None, phrases: bool = False) -> DataFrame:
    """``entry`` and the number ``n`` of different neighbour pairs around it.

    Copies of a text repeat a word with its neighbours, so they count once.
    With ``phrases``, entries are ``wanted`` words joined to their neighbours.
    """

    def contexts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from zlib import crc32

        matcher, found = Matcher(Lexicon()), set()
        for text in (t for frame in frames for t in frame["text"]):
            words = matcher.words(text)
            for before, word, after in zip(["", *words], words, [*words[1:], ""], strict=False):
                entries = [f" {word} ", *[f" {word[:n]}" for n in BEGINNINGS if len(word) > n]]
                if wanted is not None:
                    entries = [e for e in entries if e in wanted]
                if entries and phrases:
                    entries = [f" {before} {word} " if before else "", f" {word} {after} " if after else ""]
                if entries:
                    context = crc32(f"{before} {after}".encode("utf-8", "replace"))
                    found.update((e, context) for e in entries if e)
                if len(found) >= CONTEXTS_AT_ONCE:
                    yield pd.DataFrame(list(found), columns=["entry", "context"])
                    found = set()
        if found:
            yield pd.DataFrame(list(found), columns=["entry", "context"])

    rows = docs.select("text").mapInPandas(contexts, "entry string, context long").distinct()
    return rows.groupBy("entry").agg(F.count("*").alias("n"))


def learn_lexicon(docs: DataFrame, labels: DataFrame, training: Column, most: int = LABELLED_DOCUMENTS) -> Lexicon:
    """Learn entries, exceptions and the score from at most ``most`` labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1; other rows are ignored). ``training`` picks label rows.
    The sample is the ``most`` documents with the least hash of their id.
    Without toxic labels the lexicon is empty.
    """
    import numpy as np

    chosen = labels.where(training & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    # A sample of bounded size: ids and labels go to every task, not the texts.
    sample = written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-sample")
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sample.where("toxic = 1"), sample.where("toxic = 0")
    if not sizes.get(1):
        return Lexicon()
    seen = {r["entry"]: r["n"] for r in context_counts(toxic, None).where(F.col("n") >= LEAST_CONTEXTS).collect()}
    harmless = {r["entry"]: r["n"] for r in context_counts(clean, set(seen)).collect()}
    weights = {}
    for entry, n in seen.items():
        m = harmless.get(entry, 0)
        odds = np.log((n + 0.5) / (sizes[1] + 1)) - np.log((m + 0.5) / (sizes.get(0, 0) + 1))
        if odds - 2.5 * np.sqrt(1 / (n + 0.5) + 1 / (m + 0.5)) > 0 and n > m:
            weights[entry] = float(odds)
    # A beginning covers the longer entries that start with it.
    weights = {e: w for e, w in weights.items() if not any(e[: n + 1] in weights and e != e[: n + 1] for n in BEGINNINGS)}
    lexicon = Lexicon(weights)
    if weights and not clean.isEmpty():
        calm = {r["entry"]: r["n"] for r in context_counts(clean, set(weights), True).where("n >= 3").collect()}
        harsh = {r["entry"] for r in context_counts(toxic, set(weights), True).collect()} if calm else set()
        lexicon.exceptions = set(calm) - harsh
    rows = weigh_texts(sample, lexicon).select("weight", "words", "toxic").toPandas()
    x, y, beta = features(rows["weight"], rows["words"]), rows["toxic"].to_numpy("float64"), np.zeros(3)
    for _ in range(30):  # Newton steps of a logistic regression with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        ridge = 0.01 * np.diag([0.0, 1.0, 1.0]) + 1e-9 * np.eye(3)
        beta += np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + ridge, x.T @ (y - p) - ridge @ beta)
    lexicon.fit = tuple(map(float, beta))
    return lexicon


def weigh_texts(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``weight`` and ``words`` of every whole text."""

    def weigh(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(lexicon)
        for series in texts:
            yield pd.DataFrame([matcher.weigh(t) for t in series], columns=["weight", "words"])

    weigh.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    found = docs.withColumn("__found", F.pandas_udf(weigh, "weight double, words long")("text"))
    return found.withColumns({"weight": F.col("__found.weight"), "words": F.col("__found.words")}).drop("__found")


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) to every row of ``docs``.

    A null text counts as empty; it has no weight and gets the lowest score.
    Columns of the input named ``weight``, ``words``, ``score`` or ``predicted``
    are replaced. Every input row gives one row.
    """
    a, b, c = lexicon.fit
    line = a + b * F.log1p("weight") + c * F.log1p(100 * F.col("weight") / F.greatest("words", F.lit(1)))
    scored = weigh_texts(docs, lexicon).withColumn("score", 1 / (1 + F.exp(-line)))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int")).drop("weight", "words")
