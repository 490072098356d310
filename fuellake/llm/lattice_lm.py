"""Probability of texts under a subword lattice.

A word is a path through a lattice whose edges are the pieces of an existing
vocabulary; the log-space forward recursion sums the probability of all its
segmentations. Words seen in training have one more edge, the whole word, with
its share of the training tokens; the mass that this edge leaves to the pieces
is the share of words seen once (Good-Turing). A document is a sequence of
words and one end, drawn from one of a few classes (languages): its probability
is the sum over the classes, so the class of a scored text is never used.

All counts come from the whole training part of the corpus. Frequent words go
to every task in a table of bounded size; the others are joined by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuellake.llm.common import ROW, with_row, written

# Words in the table that every task holds; the rest is joined.
FREQUENT_WORDS = 200_000
# Most frequent classes that stand alone in the mixture; all rarer ones form one more.
MAX_CLASSES = 8
# Of the mass for words not seen in a class, the part that goes to words of the other classes.
OTHER_CLASSES = 0.1
# Words that a task counts before it hands the counts on.
COUNTED_AT_ONCE = 150_000
# Log probability of a byte that no piece covers, before its share is divided among 256 bytes.
BYTE_SHARE = 1e-4
WORD_START = "▁"
# Letters of a word that form one lattice.
LONGEST_WORD = 256


def split_words(text: str | None) -> list[str]:
    """Lower-cased (A-Z) words between ASCII white space."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return [w.decode("utf-8", "replace") for w in words]


def vocabulary_pieces(model_file: str) -> list[str]:
    """The ordinary pieces of a SentencePiece model, most frequent merges first."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    return [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


class Lattice:
    """Lattices of many words at once: edges are looked up, and places reached, for all words together.

    ``scores`` has a row of log probabilities (one per class) for each piece.
    Letters that no piece covers are written in bytes. A word of more than
    ``LONGEST_WORD`` letters is cut, and no edge crosses a cut.
    """

    def __init__(self, pieces: list[str], scores):
        import numpy as np

        self.scores = np.vstack([scores, np.full((1, scores.shape[1]), np.log(BYTE_SHARE / 256))])
        self.longest = max(map(len, pieces), default=1)
        hashes = np.array([self.hashed(self.codes(p)) for p in pieces], "uint64")
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.slot(self.hashes)] = True

    @staticmethod
    def codes(text: str):
        import numpy as np

        return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype("uint64")

    @staticmethod
    def step(hashes, codes):
        import numpy as np

        return hashes * np.uint64(0x9E3779B97F4A7C15) + codes + np.uint64(1)

    @staticmethod
    def slot(hashes):
        import numpy as np

        return (hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(44)

    def hashed(self, codes):
        import numpy as np

        found = np.zeros(1, "uint64")
        for i in range(len(codes)):
            found = self.step(found, codes[i : i + 1])
        return found[0]

    def edges(self, parts: list[str]):
        """Edges by their end in the part, then by part: end, first and last place, piece, letters' bytes."""
        import numpy as np

        codes = self.codes("".join(parts))
        sizes = np.array([len(p) for p in parts])
        ends = np.repeat(np.cumsum(sizes), sizes)
        part = np.repeat(np.arange(len(parts)), sizes)
        first = ends - sizes[part]
        found, hashes = [], np.zeros(len(codes), "uint64")
        single = np.zeros(len(codes), bool)
        for size in range(1, min(self.longest, sizes.max(initial=0)) + 1):
            hashes = self.step(hashes[: len(codes) - size + 1], codes[size - 1 :])
            at = np.flatnonzero(self.maybe[self.slot(hashes)] & (np.arange(len(hashes)) + size <= ends[: len(hashes)]))
            place = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
            hit = self.hashes[place] == hashes[at]
            found.append((at[hit], np.full(hit.sum(), size), self.order[place[hit]]))
            if size == 1:
                single[at[hit]] = True
        rest = np.flatnonzero(~single)
        found.append((rest, np.ones(len(rest), "int64"), np.full(len(rest), len(self.scores) - 1)))
        start, size, piece = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((part[start], start + size - first[start]))
        start, size, piece = start[order], size[order], piece[order]
        letter = codes[start]
        in_bytes = 1 + (letter >= 0x80) + (letter >= 0x800).astype(int) + (letter >= 0x10000)
        times = np.where(piece == len(self.scores) - 1, in_bytes, 1)
        # Each part has one place more than letters: that before its first.
        low = start + part[start]
        return start + size - first[start], low, low + size, piece, times, np.cumsum(sizes + 1) - 1

    def rounds(self, end):
        """Slices of the edges with the same end in their part."""
        import numpy as np

        cuts = np.searchsorted(end, np.arange(1, end.max(initial=0) + 2))
        return [slice(a, b) for a, b in zip(cuts, cuts[1:], strict=False)]

    def log_marginals(self, words: list[str]):
        """Natural log, for each word and class, of the summed probability of all segmentations."""
        import numpy as np

        parts, of = cut_parts(words)
        end, low, high, piece, times, last = self.edges(parts)
        reached = np.zeros((last[-1] + 1 if len(last) else 0, self.scores.shape[1]))
        for now in self.rounds(end):
            terms = reached[low[now]] + self.scores[piece[now]] * times[now, None]
            to = high[now]
            firsts = np.flatnonzero(np.append(True, to[1:] != to[:-1]))
            top = np.maximum.reduceat(terms, firsts)
            sizes = np.diff(np.append(firsts, len(to)))
            reached[to[firsts]] = top + np.log(np.add.reduceat(np.exp(terms - np.repeat(top, sizes, axis=0)), firsts))
        out = np.zeros((len(words), self.scores.shape[1]))
        np.add.at(out, of, reached[last])
        return out

    def best_pieces(self, words: list[str]):
        """Word and piece numbers of the likeliest segmentations in the first class, without bytes."""
        import numpy as np

        parts, of = cut_parts(words)
        end, low, high, piece, times, last = self.edges(parts)
        best, back = np.zeros(last[-1] + 1 if len(last) else 0), np.full(last[-1] + 1 if len(last) else 0, -1)
        for now in self.rounds(end):
            terms, to = best[low[now]] + self.scores[piece[now], 0] * times[now], high[now]
            order = np.lexsort((-terms, to))
            firsts = order[np.append(True, to[order][1:] != to[order][:-1])]
            best[to[firsts]], back[to[firsts]] = terms[firsts], now.start + firsts
        found, at, word = [], last, of
        while len(at):
            edge = back[at]
            word, edge = word[edge >= 0], edge[edge >= 0]
            found.append((word, piece[edge]))
            at = low[edge]
        word, piece = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (of, of)
        known = piece < len(self.scores) - 1
        return word[known], piece[known]


def cut_parts(words: list[str]):
    """Marked words, long ones cut, and the number of the word that each part belongs to."""
    import numpy as np

    parts, of = [], []
    for i, word in enumerate(words):
        word = WORD_START + word
        for at in range(0, len(word), LONGEST_WORD):
            parts.append(word[at : at + LONGEST_WORD])
            of.append(i)
    return parts, np.array(of, "int64")


def count_words(docs: DataFrame, training: Column, classes: list, class_column: str) -> DataFrame:
    """``word``, ``seen`` (in all rows) and ``c0``, ``c1``, ... (training rows of each class).

    Rows of a class that isn't listed count as the last one.
    """
    number = {c: i for i, c in enumerate(classes)}

    def counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from collections import Counter, defaultdict

        held = defaultdict(Counter)

        def flush():
            for group, words in held.items():
                yield pd.DataFrame({"word": list(words), "class": group, "n": list(words.values())})
            held.clear()

        for frame in frames:
            for text, train, kind in frame.itertuples(index=False):
                held[number.get(kind, len(classes) - 1) if train else -1].update([*split_words(text), ""])
                if sum(map(len, held.values())) > COUNTED_AT_ONCE:
                    yield from flush()
        yield from flush()

    rows = docs.select("text", training.alias("train"), F.col(class_column).cast("string"))
    rows = rows.mapInPandas(counts, "word string, class int, n long")
    per_class = [F.coalesce(F.sum(F.when(F.col("class") == k, F.col("n"))), F.lit(0)).alias(f"c{k}") for k in range(len(classes))]
    return rows.groupBy("word").agg(F.sum("n").alias("seen"), *per_class)


def piece_scores(words: DataFrame, classes: list[str], pieces: list[str]):
    """Log probabilities of the pieces in each class, from the likeliest segmentations of all training words.

    ``classes`` names the count columns. The first segmentation ranks pieces by
    their place in the vocabulary. Each distinct word counts once: the pieces
    have to describe words not seen yet.
    """
    import numpy as np

    zipf = -np.log((np.arange(len(pieces)) + 10) * np.log(len(pieces) + 10))[:, None]

    def used(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice, found = Lattice(pieces, zipf), np.zeros((len(classes), len(pieces)), "int64")
        for frame in frames:
            word, piece = lattice.best_pieces(frame["word"].tolist())
            for k, name in enumerate(classes):
                found[k] += np.bincount(piece[frame[name].to_numpy()[word] > 0], minlength=len(pieces))
        k, piece = np.nonzero(found)
        yield pd.DataFrame({"piece": piece, "k": k, "n": found[k, piece]})

    counts = words.select("word", *classes).mapInPandas(used, "piece long, k long, n long")
    total = np.full((len(pieces), len(classes)), 0.1)
    # As many rows as the vocabulary has pieces, for each class, at most.
    for piece, k, n in counts.groupBy("piece", "k").agg(F.sum("n")).collect():
        total[piece, k] += n
    return np.log((1 - BYTE_SHARE) * total / total.sum(axis=0))


def score_documents(
    docs: DataFrame, training: Column, vocabulary_file: str, class_column: str = "lang"
) -> DataFrame:
    """Score every whole text by the lattice, having learned from the rows where ``training`` is true.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (a
    word unigram with 0.5 added to each count) and ``score`` (log10 of the
    text's probability under the model). A null text is empty: only its end is
    scored. Repeated rows are scored each; other columns are ignored. Without
    training rows every word is scored by its pieces alone.
    """
    from math import log

    spark = docs.sparkSession
    docs = with_row(docs.select("doc_id", "text", class_column)).withColumn("held_out", ~F.coalesce(training, F.lit(False)))
    kinds = docs.where("NOT held_out").groupBy(F.col(class_column).cast("string").alias("kind")).count()
    classes = [r["kind"] for r in kinds.orderBy(F.desc("count"), "kind").limit(MAX_CLASSES + 1).collect()] or [None]
    names = [f"c{k}" for k in range(len(classes))]
    words = written(count_words(docs, ~F.col("held_out"), classes, class_column), "word-counts")
    words = words.withColumn("c", sum((F.col(c) for c in names), F.lit(0).cast("long")))

    totals = words.agg(
        F.count(F.when(F.col("c") > 0, 1)).alias("distinct"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(f"{c}_all") for c in ["c", *names]],
        *[F.count(F.when(F.col(c) == 1, 1)).alias(f"{c}_once") for c in ["c", *names]],
        *[F.coalesce(F.sum(F.when(F.col("word") == "", F.col(c))), F.lit(0)).alias(f"{c}_docs") for c in names],
    ).first()
    n, log10 = totals["c_all"], log(10)
    divisor = n + 0.5 * (totals["distinct"] + 1)
    pieces = vocabulary_pieces(vocabulary_file)
    scores = piece_scores(words.where("c > 0 AND word <> ''"), names, pieces)

    def marginal(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lattice = Lattice(pieces, scores)
        for series in texts:
            yield pd.Series(list(lattice.log_marginals(series.tolist())), dtype=object)

    marginal.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}

    def share(name: str) -> Column:
        return F.col(name) / F.lit(float(max(totals[f"{name}_all"], 1)))

    def chance(k: int) -> Column:
        """Log10 probability of the word in a class: its own share, then the corpus's, then the pieces'.

        The sum is taken in log space: a long word's pieces are too unlikely for a double.
        """
        name = names[k]
        once, size = totals[f"{name}_once"], totals[f"{name}_all"]
        own = 1 - max(once, 1) / size if size > 1 else 0.0
        other = OTHER_CLASSES if n else 0.0
        counted = F.lit(own) * share(name) + F.lit((1 - own) * other) * share("c")
        spelled = F.col("pieces")[k] + F.lit(log((1 - own) * (1 - other)))
        both = F.greatest(F.log(counted), spelled) + F.log1p(F.exp(-F.abs(F.log(counted) - spelled)))
        return F.when(counted > 0, both).otherwise(spelled) / F.lit(log10)

    valued = words.withColumn("pieces", F.pandas_udf(marginal, "array<double>")("word")).select(
        "word",
        "seen",
        (F.col("c") > 0).cast("long").alias("known"),
        F.log10((F.col("c") + 0.5) / F.lit(float(max(divisor, 0.5)))).alias("base"),
        *[chance(k).alias(f"s{k}") for k in range(len(names))],
    )
    valued = written(valued, "word-scores")
    columns = ["known", "base", *[f"s{k}" for k in range(len(classes))]]

    # The least count whose words still fit into the table of frequent words.
    sizes = valued.groupBy("seen").count().orderBy(F.desc("seen")).limit(FREQUENT_WORDS).collect()
    least, held = None, 0
    for row in sizes:
        held += row["count"]
        if held > FREQUENT_WORDS:
            break
        least = row["seen"]
    frequent = F.col("seen") >= (least if least is not None else (1 << 62))
    table = spark.sparkContext.broadcast(
        (lambda p: (p["word"].tolist(), p[columns].to_numpy("float64")))(valued.where(frequent).toPandas())
    )

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import numpy as np

        names, values = table.value
        place = {w: i for i, w in enumerate(names)}
        values = np.vstack([values, np.zeros((1, len(columns)))])  # the last row stands for words to be joined
        for frame in frames:
            out, rest, tokens = np.zeros((len(frame), len(columns))), [], []
            for i, text in enumerate(frame["text"]):
                found = [*split_words(text), ""]
                at = [place.get(w, -1) for w in found]
                out[i] = values[at].sum(axis=0)
                rest.append([w for w, p in zip(found, at, strict=True) if p < 0])
                tokens.append(len(found))
            yield frame.drop(columns="text").assign(n_tokens=tokens, rest=rest, **dict(zip(columns, out.T, strict=True)))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"{ROW} long, doc_id {id_type}, held_out boolean, n_tokens long, rest array<string>, " + ", ".join(
        f"{c} double" for c in columns
    )
    summed = written(docs.select(ROW, "doc_id", "held_out", "text").mapInPandas(sums, schema), "document-sums")
    rare = summed.select(ROW, F.explode("rest").alias("word")).join(valued.where(~frequent), "word")
    rare = rare.groupBy(ROW).agg(*[F.sum(c).cast("double").alias(f"more_{c}") for c in columns])
    joined = summed.drop("rest").join(rare, ROW, "left")
    total = {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0.0)) for c in columns}
    trained = sum(totals[f"{c}_docs"] for c in names)
    chances = [log((totals[f"{c}_docs"] + 0.5) / (trained + 0.5 * len(names))) / log10 for c in names]
    joined = joined.withColumns({f"t{k}": total[f"s{k}"] + F.lit(p) for k, p in enumerate(chances)})
    joined = joined.withColumn("top", F.array_max(F.array(*[f"t{k}" for k in range(len(classes))])))
    odds = sum((F.pow(F.lit(10.0), F.col(f"t{k}") - F.col("top")) for k in range(len(classes))), F.lit(0.0))
    return joined.select(
        "doc_id",
        "held_out",
        "n_tokens",
        F.round(total["known"]).cast("long").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        total["base"].alias("base_score"),
        (F.col("top") + F.log10(odds)).alias("score"),
    )
