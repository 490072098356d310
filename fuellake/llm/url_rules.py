"""URL filters: all glob rules run at once, as one bit-parallel Shift-And automaton.

Every rule is a host and a path prefix (``example.org/en/``) and becomes the
glob ``*.host/path**`` over the canonical URL ``.host/path``: ``*`` stands for
any run without ``/``, ``**`` for any run at all. The letters of all globs lie
side by side in 64-bit words. One step of a URL's automaton shifts the words by
one bit and masks them with the word set of the URL's next byte; a whole batch
of URLs takes each step together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# URLs that take their steps together; each holds one state of the automaton.
BATCH_URLS = 4096


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def text(self) -> str:
        return self.host + self.path


class GlobAutomaton:
    """Shift-And masks of many globs over bytes.

    State bit ``i`` is on when the text read so far ends a match of its glob up
    to letter ``i``. ``wait`` and ``wait_all`` hold the bits that stay on while
    a ``*`` or ``**`` after the letter runs.
    """

    def __init__(self, globs: list[str]):
        import re

        import numpy as np

        letters, starts, self.ends, wait, wait_all = [], [], [], [], []
        for glob in globs:
            starts.append(len(letters))
            letters.append(-1)  # bit of the empty prefix
            for token in re.findall(rb"\*\*|\*|[^*]", glob.encode(), re.DOTALL):
                if token == b"**":
                    wait_all.append(len(letters) - 1)
                elif token == b"*":
                    wait.append(len(letters) - 1)
                else:
                    letters.append(token[0])
            self.ends.append(len(letters) - 1)
        self.words = max(1, -(-len(letters) // 64))
        self.start, self.wait, self.wait_all = (self.packed(bits) for bits in (starts, wait, wait_all))
        self.masks = np.zeros((256, self.words), "uint64")
        for bit, letter in enumerate(letters):
            if letter >= 0:
                self.masks[letter, bit // 64] |= np.uint64(1 << bit % 64)

    def packed(self, bits: list[int]):
        import numpy as np

        out = np.zeros(self.words, "uint64")
        for bit in bits:
            out[bit // 64] |= np.uint64(1 << bit % 64)
        return out

    def matches(self, texts: list[bytes]):
        """Boolean matrix: does glob ``j`` match the whole of text ``i``?"""
        import numpy as np

        lengths = np.array([len(t) for t in texts], "int64")
        order = np.argsort(-lengths, kind="stable")  # texts that go on lie in front
        begins = np.concatenate([[0], np.cumsum(lengths)])[:-1][order]
        raw = np.frombuffer(b"".join(texts), "uint8")
        state = np.repeat(self.start[None], len(texts), axis=0)
        going = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        for at, n in enumerate(going.tolist()):
            letter, now = raw[begins[:n] + at], state[:n]
            shifted = now << np.uint64(1)
            shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
            stay = np.where((letter == ord("/"))[:, None], self.wait_all, self.wait | self.wait_all)
            state[:n] = (shifted & self.masks[letter]) | (now & stay)
        out = np.empty((len(texts), len(self.ends)), bool)
        for j, bit in enumerate(self.ends):
            out[order, j] = state[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1) == 1
        return out


def url_host(url: str | Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else ''."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    # Only A-Z: other letters keep their case.
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str | Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; '' where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(urls: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, the longest fitting ``rule`` (or null) and the ``verdict``.

    ``urls`` has a string column ``url``; columns of its own named like the four
    results are replaced. Rules of equal length: the first listed wins. A null
    url, or one without ``://``, has an empty host and path, fits no rule and
    gets ``default``. Every input row gives one row.
    """
    ranked = sorted(rules, key=lambda r: -len(r.text))
    allow = [r.text for r in ranked if r.allow]

    def longest(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        import numpy as np

        automaton = GlobAutomaton([f"*.{r.host}{r.path}**" for r in ranked])
        names = np.array([*[r.text for r in ranked], None], object)
        for hosts, paths in parts:
            texts = [f".{h}{p}".encode() for h, p in zip(hosts, paths, strict=True)]
            found = []
            for at in range(0, len(texts), BATCH_URLS):
                fits = automaton.matches(texts[at : at + BATCH_URLS])
                found.append(np.where(fits.any(axis=1), fits.argmax(axis=1), len(ranked)))
            yield pd.Series(names[np.concatenate(found)] if found else [], dtype=object)

    longest.__annotations__ = {"parts": Iterator[tuple[pd.Series, pd.Series]], "return": Iterator[pd.Series]}
    rule = F.pandas_udf(longest, "string")
    judged = urls.withColumns({"host": url_host("url"), "path": url_path("url")})
    judged = judged.withColumn("rule", rule("host", "path") if ranked else F.lit(None).cast("string"))
    verdict = F.when(F.col("rule").isNull(), default).when(F.col("rule").isin(allow), "allow").otherwise("block")
    return judged.withColumn("verdict", verdict)
