"""Groups of spelling variants: words one letter apart, and the commoner form each stands for.

Words within one edit agree outside one of three parts of the word, so every word
is sorted into a few groups of words with the same beginning and end. Within a
group the sorted words are scanned for all words at once: a row of the edit matrix,
kept to the band that one edit allows, is computed once for each beginning that
neighbours in the sorted list share, and a range of words whose common beginning
is already more than one edit away is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuellake.llm.common import written

# Letters of a word, in UTF-8: A-Z, a-z and U+00C0 to U+00FF.
LETTERS = rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+"
# Words that a task counts before it hands the counts on.
COUNTED_AT_ONCE = 200_000
# Parts of a word; near words differ in one of them only.
PARTS = 3
# Letters scanned together, and words compared with the sorted list at once.
LETTERS_AT_ONCE = 4_000_000
WORDS_AT_ONCE = 50_000


def count_words(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and its number ``n`` in all whole texts; A-Z are lower-cased, other letters stay.

    Words below ``min_letters`` letters or ``min_count`` occurrences are left out. A null text has none.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import re
        from collections import Counter

        words, found = re.compile(LETTERS), Counter()

        def handed() -> pd.DataFrame:
            return pd.DataFrame({"word": [w.decode() for w in found], "n": list(found.values())}, dtype=object)

        for frame in frames:
            for text in frame["text"]:
                if text:
                    found.update(words.findall(text.encode("utf-8", "replace").lower()))
                if len(found) > COUNTED_AT_ONCE:
                    yield handed()
                    found.clear()
        yield handed()

    counts = docs.select("text").mapInPandas(count, "word string, n long").where(F.length("word") >= min_letters)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def one_edit_apart(inner: list[str], group, short, last) -> tuple:
    """Index pairs (i, j) whose inner parts are exactly one edit apart, within each group.

    ``inner`` is sorted within its ``group``; ``i`` is ``short`` and ``j`` as long
    or a letter longer. A letter added at the end of the inner part counts only
    where ``last`` is true: elsewhere the next part's group finds that pair.
    """
    import numpy as np

    rows, width = len(inner), max(map(len, inner))
    letters = np.zeros((rows, width + 4), "<u4")
    letters[:, 2 : width + 2] = np.array(inner, f"<U{width or 1}").view("<u4").reshape(rows, -1)[:, :width]
    sizes = np.array([*map(len, inner)])
    # Letters that each part shares with the one before it; -1 where a group starts.
    same = letters[1:, 2:-1] == letters[:-1, 2:-1]
    shared = np.r_[-1, np.where(same.all(axis=1), width, same.argmin(axis=1))]
    shared[1:][group[1:] != group[:-1]] = -1
    first = np.flatnonzero(shared < 0)
    of_group = np.cumsum(shared < 0) - 1
    found = []
    for at in range(0, int(short.sum()), WORDS_AT_ONCE):
        word = np.flatnonzero(short)[at : at + WORDS_AT_ONCE]
        low, high = first[of_group[word]], np.r_[first[1:], rows][of_group[word]]
        # Edits between the first t letters of a range and the first t - 1, t and t + 1 of the word.
        less, equal, more = (np.full(len(word), v, "int8") for v in (2, 0, 1))
        begins = np.zeros(len(word), bool)
        for t in range(width + 1):
            # Each range splits where fewer than t + 1 letters are shared.
            starts = np.flatnonzero(shared <= t)
            a, b = np.searchsorted(starts, low), np.searchsorted(starts, high)
            of = np.repeat(np.arange(len(word)), b - a)
            place = np.arange(len(of)) - np.repeat(np.cumsum(b - a) - (b - a), b - a) + a[of]
            low, high = starts[place], np.r_[starts[1:], rows][place]
            word, less, equal, more, begins = word[of], less[of], equal[of], more[of], begins[of]
            size, letter = sizes[word], letters[low, t + 2]
            near = np.where(size == t, equal, np.where((size == t - 1) & (last[word] | ~begins), less, 2)) == 1
            near &= sizes[low] == t
            found.append((word[near], low[near]))
            begins = equal == 0
            new_less = np.minimum(less + (letters[word, t + 1] != letter), equal + 1)
            new_equal = np.minimum(np.minimum(equal + (letters[word, t + 2] != letter), more + 1), new_less + 1)
            new_more = np.minimum(more + (letters[word, min(t + 3, width + 3)] != letter), new_equal + 1)
            on = (sizes[low] > t) & (np.minimum(np.minimum(new_less, new_equal), new_more) <= 1)
            word, low, high, begins = word[on], low[on], high[on], begins[on]
            less, equal, more = new_less[on], new_equal[on], new_more[on]
            if not len(word):
                break
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (np.empty(0, int), np.empty(0, int))


def near_pairs(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n``: each ordered pair of distinct ``word`` exactly one edit apart, once."""
    size, extra = F.length("word"), F.length("word") - F.col("shorter")
    grouped = (
        words.select("word", "n", F.explode(F.array(size, size - 1)).alias("shorter"))
        .where("shorter > 0")
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
        .selectExpr("*", f"shorter * part DIV {PARTS} AS start", f"shorter * (part + 1) DIV {PARTS} AS stop")
        .withColumn("stop", (F.col("stop") + extra).cast("int"))
        .selectExpr(
            "shorter", "part", "concat(substring(word, 1, int(start)), substring(word, stop + 1)) AS outer",
            "substring(word, int(start) + 1, stop - int(start)) AS inner", "n",
        )
    )

    def pairs_of(rows: pd.DataFrame) -> pd.DataFrame:
        import numpy as np

        keys = [rows[c].to_numpy() for c in ("shorter", "part", "outer")]
        new = np.r_[True, np.any([k[1:] != k[:-1] for k in keys], axis=0)]
        group = np.cumsum(new)
        kept = np.bincount(group)[group] > 1
        rows, group = rows[kept], group[kept]
        if rows.empty:
            return pd.DataFrame({"word": [], "near": [], "near_n": []}, dtype=object)
        shorter, part = rows["shorter"].to_numpy(), rows["part"].to_numpy()
        start, stop = shorter * part // PARTS, shorter * (part + 1) // PARTS
        outer, inner, n = rows["outer"].tolist(), rows["inner"].tolist(), rows["n"].to_numpy()
        short = np.array([*map(len, inner)]) == stop - start
        a, b = one_edit_apart(inner, group, short, part == PARTS - 1)
        # Words of equal length find each other; a longer word is only found.
        a, b = np.r_[a, b[~short[b]]], np.r_[b, a[~short[b]]]

        def spelled(at) -> list[str]:
            return [outer[i][:s] + inner[i] + outer[i][s:] for i, s in zip(at.tolist(), start[at].tolist())]

        found = {"word": spelled(a), "near": spelled(b)}
        return pd.DataFrame(found, dtype=object).assign(near_n=n[b])

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, letters, most = [], 0, LETTERS_AT_ONCE
        for frame in frames:
            held.append(frame)
            letters += len(frame) * int(frame["inner"].str.len().max())
            if letters < most:
                continue
            rows = pd.concat(held, ignore_index=True)
            # The last group may go on in the next frame.
            final = rows.iloc[-1]
            begun = (rows["outer"] == final["outer"]) & (rows["part"] == final["part"]) & (rows["shorter"] == final["shorter"])
            whole = int((~begun).sum())
            if whole:
                yield pairs_of(rows[:whole])
            most = LETTERS_AT_ONCE if whole else 2 * most
            held, letters = [rows[whole:]], 0 if whole else letters
        if held:
            yield pairs_of(pd.concat(held, ignore_index=True))

    keys = ["shorter", "part", "outer"]
    together = grouped.repartition(*keys).sortWithinPartitions(*keys, "inner")
    return together.mapInPandas(compare, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of ``form`` that starts at each word.

    Each step doubles the length of the chains followed, so a few steps reach every end.
    """
    reached = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "forms")
    while not reached.where("moved").isEmpty():
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached = written(
            reached.join(further, "root", "left").select(
                "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")
            ),
            "forms",
        )
    return reached.select("word", "root")


def group_spellings(words: DataFrame) -> DataFrame:
    """The form that each word is a variant of, for distinct words with counts (``word``, ``n``).

    ``n_near`` counts the words exactly one inserted, deleted or replaced letter
    away. ``form`` is the commonest of them (ties: the least by code points) if it is
    at least twice as common as the word, else null; ``form_n`` is its count.
    ``root`` is where the forms of forms lead, or the word itself. An empty table
    gives an empty result.
    """
    words = written(words.select("word", "n"), "words")
    nearest = near_pairs(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"),
    )
    commoner = -F.col("best.less") >= 2 * F.col("n")
    found = written(
        words.join(nearest, "word", "left").select(
            "word",
            F.when(commoner, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(commoner, -F.col("best.less")).alias("form_n"),
        ),
        "nearest-words",
    )
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """Spelling variants among the words of all whole texts (see ``count_words`` and ``group_spellings``)."""
    return group_spellings(count_words(docs, min_letters, min_count))
