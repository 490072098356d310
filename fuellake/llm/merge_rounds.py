"""BPE encoding and decoding by rounds of merges over many words at once.

The symbols of all new words of a batch lie in one flat array. Each round looks
up every neighbouring pair by binary search among the sorted pair keys of the
vocabulary, and merges in every word the pairs of lowest rank. The rounds end
when no word has a pair left to merge.

A long word needn't wait for its lowest pair everywhere: merges reach no further
than the longest token, so a pair goes ahead if no lower one lies within that
reach. Words of a million letters then take about as many rounds as short ones.

The tokenizers library prepares the text (Unicode form, case, word borders), as
the tokenizer's file says; each distinct stretch between spaces is encoded once
by a worker.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distinct stretches whose ids a Python worker remembers (about 150 bytes each) before it starts afresh.
REMEMBERED = 500_000
# Texts encoded together; their new words share the rounds.
TEXTS_AT_ONCE = 500
# No pair to merge.
NONE = 1 << 30


class MergeRules:
    """The merges of a vocabulary, as arrays that numpy can search."""

    def __init__(self, vocab: dict[str, int], merges: list, word_end: str = ""):
        import numpy as np

        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        made = [vocab[a + b] for a, b in pairs]
        first = {token: rank for rank, token in reversed([*enumerate(made)])}
        # Merging all equal pairs of a round is right only if no token is used before it is made.
        early = any(max(first.get(vocab[a], -1), first.get(vocab[b], -1)) >= i for i, (a, b) in enumerate(pairs))
        if early or len(first) < len(made):
            raise ValueError("the vocabulary makes a token twice or merges it before it is made")
        self.size = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], "int64")
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        self.made = np.array(made, "int64")
        self.letters = np.full(0x110000, -1, "int32")
        self.last_letters = self.letters.copy()
        for token, i in vocab.items():
            if len(token) == 1:
                self.letters[ord(token)] = i
            if len(token) == 1 + len(word_end) and token.endswith(word_end):
                self.last_letters[ord(token[0])] = i
        # Letters of the longest token: the reach of a merge.
        self.reach = max(len(t.removesuffix(word_end)) for t in vocab)

    def encode(self, words: list[str]) -> tuple:
        """Ids of all words in one array, and where each word starts in it (and the end)."""
        import numpy as np

        sizes = np.array([len(w) for w in words], "int64")
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        symbols = self.letters[letters].astype("int64")
        ends = np.cumsum(sizes)
        symbols[ends[sizes > 0] - 1] = self.last_letters[letters[ends[sizes > 0] - 1]]
        if (symbols < 0).any():
            raise ValueError("the vocabulary lacks a letter of the text")
        word = np.repeat(np.arange(len(words)), sizes)
        # A word in blocks as long as the reach; a short word is one block.
        block = (np.arange(len(letters)) - np.repeat(ends - sizes, sizes)) // self.reach
        done = []
        while len(symbols):
            ranks = self._ranks(symbols, word)
            first = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (block[1:] != block[:-1])])
            lowest = np.minimum.reduceat(ranks, first)
            # The lowest rank of a block and of those beside it in the same word.
            beside = word[first[1:]] == word[first[:-1]]
            near = lowest.copy()
            near[1:][beside] = np.minimum(near[1:][beside], lowest[:-1][beside])
            near[:-1][beside] = np.minimum(near[:-1][beside], lowest[1:][beside])
            here = np.repeat(near, np.diff(np.r_[first, len(symbols)]))
            merge = (ranks == here) & (ranks < NONE)
            # In a run such as "aaaa" every second pair merges, counted from the start of the run.
            at = np.arange(len(symbols))
            start = np.maximum.accumulate(np.where(np.r_[True, ranks[1:] != ranks[:-1]], at, 0))
            merge &= merge[start] & ((at - start) % 2 == 0)
            pairs = np.flatnonzero(merge)
            symbols[pairs] = self.made[ranks[pairs]]
            keep = np.ones(len(symbols), bool)
            keep[pairs + 1] = False
            # Words without any pair left are finished.
            word_first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            live = np.minimum.reduceat(ranks, word_first) < NONE
            live = np.repeat(live, np.diff(np.r_[word_first, len(symbols)]))
            done.append((word[~live], symbols[~live]))
            keep &= live
            symbols, word, block = symbols[keep], word[keep], block[keep]
        order = np.argsort(np.concatenate([w for w, _ in done]), kind="stable") if done else np.empty(0, int)
        ids = np.concatenate([s for _, s in done])[order] if done else np.empty(0, "int64")
        counts = np.bincount(np.concatenate([w for w, _ in done]), minlength=len(words)) if done else 0 * sizes
        return ids.astype("<u4"), np.r_[0, np.cumsum(counts)]

    def _ranks(self, symbols, word):
        """Rank of the pair that starts at each symbol, ``NONE`` where there is none."""
        import numpy as np

        pairs = symbols[:-1] * self.size + symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        known = (self.keys[at] == pairs) & (word[1:] == word[:-1])
        return np.r_[np.where(known, self.ranks[at], NONE), NONE]


class TextEncoder:
    """Encodes whole texts with the BPE tokenizer of a file, new words in common rounds."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as file:
            parts = json.load(file)
        model, added = parts["model"], parts["added_tokens"]
        if model["type"] != "BPE" or any(model.get(k) for k in ("unk_token", "continuing_subword_prefix", "ignore_merges")):
            raise ValueError("only plain BPE vocabularies are supported")
        if parts["decoder"] or parts["post_processor"]:
            raise ValueError("decoders and post-processors aren't supported")
        if any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] or t["content"].split() != [t["content"]] for t in added):
            raise ValueError("added tokens must stand for their plain text, without white space")
        self.rules = MergeRules(model["vocab"], model["merges"], model.get("end_of_word_suffix") or "")
        self.added = {t["content"]: t["id"] for t in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if added else None
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.tokens = [(tokenizer.id_to_token(i) or "").encode() for i in range(tokenizer.get_vocab_size())]
        self.known: dict[str, bytes] = {}

    def _words(self, stretch: str) -> list[str | int]:
        """Words of a stretch in the letters of the vocabulary; ids of added tokens as numbers."""
        found: list[str | int] = []
        for part in self.added_pattern.split(stretch) if self.added_pattern else [stretch]:
            if part in self.added:
                found.append(self.added[part])
            elif part:
                part = self.normalizer.normalize_str(part) if self.normalizer else part
                found += [word for word, _ in self.splitter.pre_tokenize_str(part)]
        return found

    def _words_of_all(self, stretches: list[str]) -> dict[str, list[str | int]]:
        """Words of each stretch; stretches without white space or added tokens are prepared in one call."""
        plain = [s for s in stretches if s.split() == [s] and not (self.added_pattern and self.added_pattern.search(s))]
        text = " ".join(plain)
        text = self.normalizer.normalize_str(text) if self.normalizer else text
        prepared = text.split(" ")
        if len(prepared) != len(plain):
            plain, prepared, text = [], [], ""
        found: dict[str, list[str | int]] = {s: [] for s in plain}
        words = iter(self.splitter.pre_tokenize_str(text))
        word, end = next(words, None), -1
        for stretch, letters in zip(plain, prepared):
            end += len(letters) + 1
            while word and word[1][0] < end:
                found[stretch].append(word[0])
                word = next(words, None)
        return found | {s: self._words(s) for s in stretches if s not in found}

    def _learn(self, stretches: list[str]) -> None:
        import numpy as np

        words = self._words_of_all(stretches)
        new = list({w for found in words.values() for w in found if isinstance(w, str)})
        ids, at = self.rules.encode(new)
        raw, at = ids.tobytes(), (at * 4).tolist()
        of_word = {w: raw[a:b] for w, a, b in zip(new, at, at[1:])}
        for stretch, found in words.items():
            self.known[stretch] = b"".join(
                of_word[w] if isinstance(w, str) else np.array([w], "<u4").tobytes() for w in found
            )

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; none for a null or empty text."""
        # No word and no composed letter crosses these signs.
        stretches = [(t or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for t in texts]
        new = set().union(*stretches).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set().union(*stretches)
        self._learn(list(new))
        return [b"".join(map(self.known.__getitem__, s)) for s in stretches]

    def decode(self, ids: list[int]) -> bytes:
        """The tokens of the ids, a space between them, in UTF-8; unknown ids are left out."""
        held = self.tokens
        try:
            return b" ".join(map(held.__getitem__, ids))
        except IndexError:
            return b" ".join(held[i] for i in ids if i < len(held))


def worker_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of this Python worker, kept from task to task with the words that it knows."""
    import sys
    import types

    kept = sys.modules.setdefault("fuellake_merge_rounds", types.ModuleType("fuellake_merge_rounds")).__dict__
    if tokenizer_file not in kept:
        kept[tokenizer_file] = TextEncoder(tokenizer_file)
    return kept[tokenizer_file]


def _iterator_udf(function, returns: str, *columns: str | Column) -> Column:
    function.__annotations__ = {"series": Iterator[pd.Series], "return": Iterator[pd.DataFrame if "," in returns else pd.Series]}
    return F.pandas_udf(function, returns)(*columns)


def token_ids(text: str | Column, tokenizer_file: str) -> Column:
    """Ids of a text column, as the tokenizers library gives them without tokens added at the ends.

    A null or empty text has no ids. The text of a special token gives its id.
    """

    def encode(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import numpy as np

        encoder = worker_encoder(tokenizer_file)
        for texts in series:
            found = []
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                found += encoder.encode(texts.iloc[at : at + TEXTS_AT_ONCE].tolist())
            yield pd.Series([np.frombuffer(ids, "<i4") for ids in found], dtype=object)

    return _iterator_udf(encode, "array<int>", text)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``ids`` to every row of ``docs``; a column of that name is replaced."""
    return docs.withColumn("ids", token_ids("text", tokenizer_file))


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``, the text that the library decodes ``ids`` to; null ids give a null text.

    A tokenizer without a decoder puts a space between tokens and keeps the marks of word ends.
    """

    def decode(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = worker_encoder(tokenizer_file)
        for lists in series:
            yield pd.Series([None if x is None else encoder.decode(x.tolist()).decode() for x in lists], dtype=object)

    return encoded.withColumn("decoded", _iterator_udf(decode, "string", "ids"))


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, number of ids, and SHA-256 of the ids (32-bit, little-endian) and of the decoded text."""

    def digest(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        from hashlib import sha256

        encoder = worker_encoder(tokenizer_file)
        for lists in series:
            rows = [
                (len(x), sha256(x.astype("<u4").tobytes()).hexdigest(), sha256(encoder.decode(x.tolist())).hexdigest())
                for x in lists
            ]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    digests = _iterator_udf(digest, schema, token_ids("text", tokenizer_file))
    return docs.select("doc_id", digests.alias("d")).select("doc_id", "d.*")
