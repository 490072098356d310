"""Near-duplicate documents by SimHash fingerprints, with pigeonring filtering.

A fingerprint is cut into segments laid on a ring. If two fingerprints differ
in at most ``d`` of all bits, then some start on the ring exists from which
every chain of ``l`` segments differs in at most ``l * d / segments`` bits: the
budget grows in proportion to the chain. The first segments of that chain
are therefore equal, and serve as join keys; the longer chains prune candidates
before the full Hamming distance is taken.

The key also holds one of the equal groups of segments that the chain's later
budget leaves, so that a key fixes most bits. Only distinct fingerprints are
compared, and few of them can share a key, however many copies a text has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuellake.llm.common import written
from fuellake.llm.components import connected_components

BITS = 64
SEGMENTS = 16
WIDTH = BITS // SEGMENTS

# Fingerprints under one key up to which all their pairs are tried; with more,
# each looks up the values that differ from it in few of the free bits.
PAIRWISE_UP_TO = 256


def fingerprint_of(text: str, shingle_words: int) -> int:
    """SimHash of word shingles under XXH64 with seed 42; 0 for a text without words.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle has its whole word sequence as the only one.
    """
    import numpy as np
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, ends, at = b" ".join(words), [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0, *[end + 1 for end in ends[:-1]]]
    counts, total = np.zeros((8, 256), "int64"), max(1, len(words) - shingle_words + 1)
    stops = ends[min(shingle_words, len(words)) - 1 :]
    for piece in range(0, total, 1 << 16):  # bounds the memory of a very long text
        spans = zip(starts[piece : min(piece + (1 << 16), total)], stops[piece : piece + (1 << 16)], strict=False)
        hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8").view("uint8").reshape(-1, 8)
        for byte in range(8):
            counts[byte] += np.bincount(hashes[:, byte], minlength=256)
    bits = np.unpackbits(np.arange(256, dtype="uint8")[:, None], axis=1, bitorder="little")
    majority = (counts @ bits > total / 2).astype("uint8")
    return int(np.packbits(majority, axis=1, bitorder="little").reshape(8).view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` (as a signed long) of every whole text; null counts as empty."""

    def of(texts: pd.Series) -> pd.Series:
        import numpy as np

        values = np.array([fingerprint_of(t or "", shingle_words) for t in texts], "uint64")
        return pd.Series(values.view("int64"))

    return docs.select("doc_id", F.pandas_udf(of, "long")(F.col("text")).alias("fingerprint"))


def chain_keys(max_distance: int) -> list[tuple[int, int]]:
    """Pairs of (first segment of a chain, bit mask of the segments that must be equal).

    The chain's budget is nought up to ``equal`` segments. The rest of the
    chain but for its last segment may differ in ``spare`` bits, so of
    ``spare + 1`` groups of its segments one is equal too.
    """
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"the largest distance must lie between 0 and {SEGMENTS - 1}")
    if max_distance == 0:
        return [(0, (1 << BITS) - 1)]
    equal = max(n for n in range(SEGMENTS) if n * max_distance < SEGMENTS)
    spare = (SEGMENTS - 1) * max_distance // SEGMENTS
    later = SEGMENTS - 1 - equal
    cuts = [equal + later * g // (spare + 1) for g in range(spare + 2)]
    keys = []
    for start in range(SEGMENTS):
        for a, b in zip(cuts, cuts[1:], strict=False):
            held = {(start + s) % SEGMENTS for s in [*range(equal), *range(a, b)]}
            keys.append((start, sum(((1 << WIDTH) - 1) << (WIDTH * s) for s in held)))
    return keys


def within_budget(differences, start, max_distance: int):
    """Which XOR differences keep the proportional budget of every chain from ``start``?"""
    import numpy as np

    good, spent = np.ones(len(differences), bool), np.zeros(len(differences), "int64")
    for length in range(1, SEGMENTS + 1):
        segment = (start + length - 1) % SEGMENTS
        part = differences >> (np.uint64(WIDTH) * segment.astype("uint64")) & np.uint64((1 << WIDTH) - 1)
        spent += np.bitwise_count(part)
        good &= spent * SEGMENTS <= length * max_distance
    return good


def bucket_links(code, key, value, keys: list[tuple[int, int]], max_distance: int):
    """Positions of linked fingerprints under the same key; rows are sorted by code, key and value."""
    import numpy as np

    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (key[1:] != key[:-1])
    firsts = np.flatnonzero(new)
    sizes = np.diff(np.append(firsts, len(code)))
    ends = np.repeat(firsts + sizes, sizes)
    small = np.repeat(sizes <= PAIRWISE_UP_TO, sizes)
    left, right = [], []
    at = np.flatnonzero(small & (np.arange(len(code)) + 1 < ends))
    step = 1
    while len(at):
        left.append(at)
        right.append(at + step)
        step += 1
        at = at[at + step < ends[at]]
    for first, size in zip(firsts[sizes > PAIRWISE_UP_TO], sizes[sizes > PAIRWISE_UP_TO], strict=True):
        values = value[first : first + size]
        free = [b for b in range(BITS) if not keys[code[first]][1] >> b & 1]
        for n in range(1, max_distance + 1):
            for bits in combinations(free, n):
                other = values ^ np.uint64(sum(1 << b for b in bits))
                found = np.minimum(np.searchsorted(values, other), size - 1)
                hit = np.flatnonzero((values[found] == other) & (values < other))
                left.append(first + hit)
                right.append(first + found[hit])
    left, right = (np.concatenate(x) if x else np.zeros(0, "int64") for x in (left, right))
    starts = np.array([s for s, _ in keys])[code[left]]
    kept = within_budget(value[left] ^ value[right], starts, max_distance)
    left, right = left[kept], right[kept]
    close = np.bitwise_count(value[left] ^ value[right]) <= max_distance
    return left[close], right[close]


def fingerprint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints within ``max_distance`` bits.

    Under each key every group of linked fingerprints gives links to its least
    member only: the components are those of all close pairs, but a dense group
    never gives more links than it has members.
    """
    keys = chain_keys(max_distance)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("code"), F.col("fingerprint").bitwiseAND(F.lit(signed(mask))).alias("key"))
                for i, (_, mask) in enumerate(keys)
            ]
        )
    )

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import numpy as np

        def linked(frame: pd.DataFrame) -> pd.DataFrame:
            value = frame["fingerprint"].to_numpy("int64").view("uint64")
            order = np.lexsort((value, frame["key"], frame["code"]))
            value = value[order]
            code, key = frame["code"].to_numpy()[order], frame["key"].to_numpy()[order]
            a, b = bucket_links(code, key, value, keys, max_distance)
            least, before = np.arange(len(value)), None
            while before is None or (least != before).any():
                before = least.copy()
                np.minimum.at(least, b, least[a])
                np.minimum.at(least, a, least[b])
                least = least[least]
            moved = np.flatnonzero(least != np.arange(len(value)))
            return pd.DataFrame({"a": value[moved].view("int64"), "b": value[least[moved]].view("int64")})

        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            if frame.empty:
                continue
            last = (frame["code"] == frame["code"].iloc[-1]) & (frame["key"] == frame["key"].iloc[-1])
            rest = frame[last]
            yield linked(frame[~last])
        if rest is not None:
            yield linked(rest)

    dealt = fingerprints.select("fingerprint", rows.alias("k")).select("k.code", "k.key", "fingerprint")
    dealt = dealt.repartition("code", "key").sortWithinPartitions("code", "key")
    return dealt.mapInPandas(links, "a long, b long").distinct()


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the least ``doc_id`` that links
    reach. Texts without words have fingerprint 0 and link like any other. Rows
    that repeat stay; a null id is passed over for the least id of its group,
    which is null only where all ids are. Other columns are ignored.
    """
    prints = written(with_fingerprint(docs, shingle_words), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct, max_distance))
    groups = groups.withColumnRenamed("node", "fingerprint")
    members = distinct.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    least = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = written(members.join(least, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_digests(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """As ``near_duplicate_groups``, with the fingerprint as 16 lowercase hex digits."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
