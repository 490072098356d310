"""Passages that repeat across or within documents, found by sampled, named and sorted suffixes.

Each stretch of ``length`` bytes that also starts earlier in the corpus is
marked, exactly, whatever its alignment. Sorting a suffix for every byte would
move many times the text, so the sort takes a cover of positions instead: of
the short grams in a stretch, the one with the least hash. Equal stretches sample
equal grams at equal offsets, as in a difference cover, but the sample follows
the content and holds about one position in 35.

1. Neighbouring stretches with the same sampled gram form a segment. Segments are
   named by the hashes of the gram and of their whole text, dealt by gram and
   sorted: of equal neighbours all but the first are repeats.
2. Where one gram has segments of different text, their stretches may still
   agree in part. Only those segments are spread into single stretches, which are
   named, sorted and compared in the same way. The stretches of a very common gram
   are dealt by name, so that they don't all meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuellake.llm.common import ROW, shuffle_partitions, with_row, written

GRAM = 32
# Bytes hashed at once; longer texts are hashed in overlapping pieces.
PIECE = 1 << 19
BUCKETS_PER_PARTITION = 4
# Stretches of one gram that are compared in one place; those of a more common gram are dealt by their text.
STRETCHES_TOGETHER = 100_000
# Single stretches that a task names before it hands them on.
STRETCHES_AT_ONCE = 500_000

PACKED = {"gram": "<u8", "name": "<u8", "doc": "<i8", "row": "<i8", "start": "<i4", "n": "<i2"}
# Sent as differences from row to row, which are small and pack well.
DIFFERENCES = {"doc", "row", "start"}


class RangeHashes:
    """Hashes of any range of a byte string, from prefix sums of a polynomial modulo 2^64."""

    def __init__(self, size: int):
        import numpy as np

        base = 0x9E3779B97F4A7C15 | 1
        self.tables = np.random.Generator(np.random.PCG64(20240611)).integers(0, 1 << 64, (2, 256), "uint64")
        powers = np.full((2, size + 1), np.uint64(1))
        powers[0, 1:], powers[1, 1:] = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
        self.powers, self.inverses = np.multiply.accumulate(powers, axis=1, dtype="uint64")

    def prefixes(self, raw, table: int):
        import numpy as np

        sums = np.zeros(len(raw) + 1, "uint64")
        np.cumsum(self.tables[table][raw] * self.powers[: len(raw)], out=sums[1:])
        return sums

    def ranges(self, sums, starts, ends):
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts])


def mixed(x):
    """Spread the bits of 64-bit integers, so that every part of them can serve as a hash."""
    import numpy as np

    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def pieces_of(texts: list[bytes], length: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Groups of texts, or overlapping parts of long ones: text number, offset and bytes."""
    numbers, offsets, parts, size = [], [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, PIECE - length + 1):
            part = text[at : at + PIECE]
            if size + len(part) > PIECE:
                yield numbers, offsets, parts
                numbers, offsets, parts, size = [], [], [], 0
            numbers.append(i)
            offsets.append(at)
            parts.append(part)
            size += len(part)
    if parts:
        yield numbers, offsets, parts


def segments(hashes: RangeHashes, parts: list[bytes], length: int):
    """Segments of joined texts: part number, start in it, stretches, gram hash and text hash."""
    import numpy as np

    raw = np.frombuffer(b"".join(parts), "uint8")
    sizes = np.array([len(p) for p in parts])
    begins = np.cumsum(sizes) - sizes
    sums = hashes.prefixes(raw, 0)
    at = np.arange(len(raw) - GRAM + 1)
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * hashes.inverses[at])
    # The place in the low bits breaks ties to the left, in equal stretches alike.
    places = np.uint64(2 * PIECE - 1)
    least = (grams & ~places) | at.astype("uint64")
    width, reach = length - GRAM + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[: len(least) - width + reach], least[width - reach :])
    sampled = (least & places).astype("int64")
    whole = np.ones(len(sampled), bool)  # stretches that don't cross into the next text
    for end in (begins + sizes)[:-1]:
        whole[end - length + 1 : end] = False
    first = whole.copy()
    first[1:] &= (sampled[1:] != sampled[:-1]) | ~whole[:-1]
    starts = np.flatnonzero(first)
    stops = np.flatnonzero(whole & np.append(first[1:] | ~whole[1:], True)) + 1
    n, gram_at = stops - starts, sampled[starts]
    second = hashes.prefixes(raw, 1)
    names = hashes.ranges(second, starts, stops + length - 1)
    names = mixed(names + ((gram_at - starts) * 4096 + n).astype("uint64"))
    part = np.searchsorted(begins, starts, side="right") - 1
    return part, starts - begins[part], n, grams[gram_at], names


def packed_by_bucket(found: dict, buckets: int) -> pd.DataFrame:
    """One row per bucket of grams, each column a byte string of its numbers."""
    import numpy as np

    bucket = (found["gram"] >> np.uint64(20)) % np.uint64(buckets)
    order = np.lexsort([found["start"], found["row"], bucket])
    numbers, firsts = np.unique(bucket[order], return_index=True)
    ends = [*firsts[1:].tolist(), len(order)]
    columns = {}
    for name, kind in PACKED.items():
        values = found[name][order].astype(kind)
        if name in DIFFERENCES:
            values[1:] -= values[:-1].copy()
            values[firsts] = found[name][order[firsts]]
        columns[name] = [values[a:b].tobytes() for a, b in zip(firsts.tolist(), ends, strict=True)]
    return pd.DataFrame({"bucket": numbers.astype("int32"), **columns})


PACKED_SCHEMA = "bucket int, " + ", ".join(f"{name} binary" for name in PACKED)
FOUND_SCHEMA = f"{ROW} long, gram long, start int, n int, repeated boolean, common boolean"


def unpacked(frame: pd.DataFrame) -> dict:
    import numpy as np

    found = {}
    for name, kind in PACKED.items():
        parts = [np.frombuffer(part, kind) for part in frame[name]]
        found[name] = np.concatenate([np.cumsum(p, dtype=kind) for p in parts] if name in DIFFERENCES else parts)
    return found


def in_order(found: dict):
    """Sorted by gram, name and place in the corpus, with marks where a gram and where a name starts."""
    import numpy as np

    order = np.lexsort([found[k] for k in ("start", "row", "doc", "name", "gram")])
    found = {k: v[order] for k, v in found.items()}
    gram, name = np.ones(len(order), bool), np.ones(len(order), bool)
    gram[1:] = found["gram"][1:] != found["gram"][:-1]
    name[1:] = gram[1:] | (found["name"][1:] != found["name"][:-1])
    return found, gram, name


def selected(found: dict, rows, repeated, common=False) -> pd.DataFrame:
    return pd.DataFrame(
        {
            ROW: found["row"][rows],
            "gram": found["gram"][rows].view("int64"),
            "start": found["start"][rows],
            "n": found["n"][rows].astype("int32"),
            "repeated": repeated,
            "common": common,
        }
    )


def marked(found: dict) -> dict:
    """Settle at once the segments or stretches that repeat an earlier one of the same batch.

    They are repeats for certain, so they need no comparison: a negative ``n``
    says so, and a hash of their row stands in for the gram. A text that very
    many documents share then goes to its bucket once per batch.
    """
    found, _, name = in_order(found)
    place = mixed(found["row"].astype("uint64"))
    return found | {"gram": found["gram"] * name + place * ~name, "n": found["n"] * (2 * name.astype("int64") - 1)}


def repeated_stretches(docs: DataFrame, length: int) -> DataFrame:
    """Row key and ``spans``: sorted (start, end) byte ranges of the repeated stretches; other rows are left out.

    ``docs`` has a row key, ``doc_id`` (an integer; null ids come first) and ``text``.
    """
    if length < GRAM or length - GRAM >= 4096:
        raise ValueError(f"the length must lie between {GRAM} and {GRAM + 4095} bytes")
    buckets = BUCKETS_PER_PARTITION * shuffle_partitions(docs.sparkSession)
    texts = docs.select(ROW, "doc_id", "text")
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc")

    def name_segments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import numpy as np

        hashes = RangeHashes(PIECE)
        for frame in frames:
            rows, ids = frame[ROW].to_numpy(), frame["doc"].to_numpy()
            raw = [(t or "").encode("utf-8", "surrogatepass") for t in frame["text"]]
            every = []
            for numbers, offsets, parts in pieces_of(raw, length):
                part, start, n, gram, name = segments(hashes, parts, length)
                text = np.array(numbers)[part]
                every.append((gram, name, ids[text], rows[text], start + np.array(offsets)[part], n))
            if every:
                found = dict(zip(PACKED, map(np.concatenate, zip(*every, strict=True)), strict=True))
                yield packed_by_bucket(marked(found), buckets)

    def compare_segments(frame: pd.DataFrame) -> pd.DataFrame:
        import numpy as np

        found = unpacked(frame)
        settled = np.flatnonzero(found["n"] < 0)
        certain = selected(found, settled, True)
        certain["n"] *= -1
        found, gram, name = in_order({k: v[found["n"] > 0] for k, v in found.items()})
        # Grams with segments of different text: the first of each is looked at again.
        group = np.cumsum(gram) - 1
        several = np.bincount(group, weights=name) > 1
        again = name & several[group]
        common = np.bincount(group, weights=found["n"] * again) > STRETCHES_TOGETHER
        rows = np.flatnonzero(again | ~name)
        return pd.concat([certain, selected(found, rows, ~name[rows], common[group[rows]])])

    dealt = texts.select(ROW, doc, "text").mapInPandas(name_segments, PACKED_SCHEMA)
    found = written(dealt.groupBy("bucket").applyInPandas(compare_segments, FOUND_SCHEMA), "segments")

    def name_stretches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import numpy as np

        def packed(every):
            found = dict(zip(PACKED, map(np.concatenate, zip(*every, strict=True)), strict=True))
            return packed_by_bucket(marked(found), buckets)

        hashes, every, size = RangeHashes(PIECE), [], 0
        for frame in frames:
            for row, doc, text, grams, starts, counts, common in frame.itertuples(index=False):
                raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), "uint8")
                at = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                names = np.zeros(len(at), "uint64")
                for first in range(0, len(raw) - length + 1, PIECE - length + 1):
                    here = (at >= first) & (at <= first + PIECE - length)
                    if here.any():
                        sums = hashes.prefixes(raw[first : first + PIECE], 1)
                        names[here] = hashes.ranges(sums, at[here] - first, at[here] - first + length)
                same = np.ones(len(at), "int64")
                common = np.repeat(common.astype(bool), counts)
                grams = np.where(common, names, np.repeat(grams, counts).view("uint64"))
                every.append((grams, names, same * doc, same * row, at, same))
                size += len(at)
                if size > STRETCHES_AT_ONCE:
                    yield packed(every)
                    every, size = [], 0
        if every:
            yield packed(every)

    def compare_stretches(frame: pd.DataFrame) -> pd.DataFrame:
        import numpy as np

        found = unpacked(frame)
        settled = found["n"] < 0
        rest, _, name = in_order({k: v[~settled] for k, v in found.items()})
        found = {k: np.concatenate([v[settled], rest[k][~name]]) for k, v in found.items()}
        order = np.lexsort([found["start"], found["row"]])
        found = {k: v[order] for k, v in found.items()}
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(found["row"]) != 0) | (np.diff(found["start"]) != 1)
        firsts = np.flatnonzero(new)
        found["n"] = np.zeros(len(order), "int32")
        found["n"][firsts] = np.diff(np.append(firsts, len(order)))
        return selected(found, firsts, True)

    unclear = found.where("NOT repeated").groupBy(ROW).agg(F.collect_list(F.struct("gram", "start", "n", "common")).alias("wanted"))
    # Lists of numbers, as a list of structs takes many times their memory in Python.
    wanted = [F.col(f"wanted.{name}").alias(name) for name in ("gram", "start", "n", "common")]
    parted = texts.join(unclear, ROW).select(ROW, doc, "text", *wanted).mapInPandas(name_stretches, PACKED_SCHEMA)
    partly = parted.groupBy("bucket").applyInPandas(compare_stretches, FOUND_SCHEMA)
    spans = found.where("repeated").unionByName(partly).select(ROW, "start", (F.col("start") + F.col("n") + length - 1).alias("end"))
    return spans.groupBy(ROW).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def merged(spans) -> list[tuple[int, int]]:
    """Maximal ranges covered by sorted spans; ranges that touch are one."""
    out: list[list[int]] = []
    for start, end in spans if spans is not None else []:
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [tuple(x) for x in out]


def kept_text(text: str, removed: list[tuple[int, int]]) -> str:
    """The text without the characters that lie wholly in the removed byte ranges."""
    raw, kept, at = text.encode("utf-8", "surrogatepass"), [], 0
    for start, end in removed:
        while start < end and raw[start] & 0xC0 == 0x80:  # inside a character
            start += 1
        while end > start and end < len(raw) and raw[end] & 0xC0 == 0x80:
            end -= 1
        kept.append(raw[at:start])
        at = end
    return b"".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass")


def with_repeats(docs: DataFrame, length: int) -> DataFrame:
    """All rows of ``docs`` with the row key and the spans (null if nothing repeats)."""
    docs = with_row(docs)
    return docs.join(repeated_stretches(docs, length), ROW, "left")


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with every repeated passage of ``length`` bytes or more cut out of ``text``.

    The occurrence that starts first stays (smaller ``doc_id``, then row, then
    start). Characters are never split: one that lies partly outside a repeated
    stretch is kept. Other columns stay as they are; a null text stays null.
    """

    def cut(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, starts, ends in parts:
            spans = [list(zip(a, b, strict=True)) if a is not None else [] for a, b in zip(starts, ends, strict=True)]
            yield pd.Series([t and kept_text(t, merged(s)) for t, s in zip(texts, spans, strict=True)], dtype=object)

    cut.__annotations__ = {"parts": Iterator[tuple[pd.Series, pd.Series, pd.Series]], "return": Iterator[pd.Series]}
    found = with_repeats(docs, length)
    text = F.pandas_udf(cut, "string")("text", F.col("spans.start"), F.col("spans.end"))
    return found.withColumn("text", text).select(docs.columns)


def repeat_digests(docs: DataFrame, length: int = 100) -> DataFrame:
    """What cutting the repeated bytes leaves of each text, byte for byte.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept_sha256`` of the remaining bytes. A null text counts as empty.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"

    def digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from hashlib import sha256

        for frame in frames:
            rows = []
            for doc_id, text, starts, ends in frame.itertuples(index=False):
                raw, at, kept, removed = (text or "").encode("utf-8", "surrogatepass"), 0, sha256(), 0
                spans = merged(zip(starts, ends, strict=True) if starts is not None else None)
                for start, end in spans:
                    kept.update(raw[at:start])
                    removed, at = removed + end - start, end
                kept.update(raw[at:])
                rows.append((doc_id, len(raw), removed, len(spans), kept.hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found = with_repeats(docs.select("doc_id", "text"), length)
    return found.select("doc_id", "text", "spans.start", "spans.end").mapInPandas(digests, schema)
