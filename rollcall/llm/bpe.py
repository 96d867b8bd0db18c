"""Byte-pair encoding and decoding with a public byte-level vocabulary.

The distinct words of a batch lie one after another in a linked list of symbols. An index maps
each pair that the vocabulary merges to all its positions. The active pairs are applied in
ascending rank, each to all its positions at once; a merge changes only its neighbours' pairs,
whose new positions join the lists of their ranks. Words don't interact, so the result is the one
that merging each word by itself gives.

Null and empty texts have no tokens and decode to the empty text. The strings of special tokens
inside a text become those tokens. Rows are kept as they are, repeated ones too; the new columns
replace input columns of the same name.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.text_arrays import ragged, slices

# Word pattern of the byte-level vocabulary; White_Space is Unicode's property, as the tokenizer uses it.
WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
CACHE_WORDS = 250_000  # encoded words a task remembers before it starts anew; affects speed only
MERGED_AT_ONCE = 60_000  # words that share one pair index; bounds memory
NONE = np.int32(2**31 - 1)


def printable_bytes() -> dict[str, int]:
    """The vocabulary file writes each byte as one printable character; this maps it back."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in kept]
    return {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(moved)}


class Vocabulary:
    """Tokens, merge ranks and special tokens of a byte-level BPE file (JSON)."""

    def __init__(self, content: str):
        spec = json.loads(content)
        back, model = printable_bytes(), spec["model"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*model["vocab"].values(), *special.values()]) + 1
        self.tokens = [b""] * size
        for token, i in model["vocab"].items():
            if token not in special:
                self.tokens[i] = bytes(back[c] for c in token)
        for token, i in special.items():
            self.tokens[i] = token.encode()
        self.special = special
        self.byte_ids = np.zeros(256, np.int32)
        for c, b in back.items():
            self.byte_ids[b] = model["vocab"][c]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        v = model["vocab"]
        self.width = size + 1  # one more symbol marks the end of a word
        self.left = np.array([v[a] for a, _ in merges], np.int64)
        self.right = np.array([v[b] for _, b in merges], np.int64)
        self.merged = np.array([v[a + b] for a, b in merges], np.int32)
        keys = self.left * self.width + self.right
        self.order = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, NONE where the vocabulary has no such merge."""
        keys = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], NONE)


def merge_words(vocabulary: Vocabulary, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in a row, and the number of tokens of each word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    end = vocabulary.width - 1
    raw = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
    symbols = vocabulary.byte_ids[raw]
    symbols[np.cumsum(lengths + 1) - 1] = end
    n = len(symbols)
    after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
    rank = np.full(n, NONE, np.int32)
    rank[:-1] = vocabulary.ranks(symbols[:-1], symbols[1:])
    index: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def add(positions: np.ndarray, ranks: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        positions, ranks = positions[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        for r, part in zip(ranks[np.r_[0, cuts]].tolist(), np.split(positions, cuts)):
            if r not in index:
                index[r] = []
                heapq.heappush(active, r)
            index[r].append(part)

    found = np.flatnonzero(rank != NONE)
    if len(found):
        add(found, rank[found])
    while active:
        r = heapq.heappop(active)
        lists = index.pop(r)
        at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
        at = at[rank[at] == r]
        if vocabulary.left[r] == vocabulary.right[r] and len(at) > 1:
            chained = np.r_[False, after[at[:-1]] == at[1:]]  # in a run such as "aaaa" every second pair merges
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        symbols[at] = vocabulary.merged[r]
        symbols[gone] = -1
        rank[gone] = NONE
        follows = after[gone]
        after[at] = follows
        before[follows] = at
        left = before[at]
        left = left[left >= 0]
        changed = np.concatenate([at, left])
        fresh = vocabulary.ranks(symbols[changed], symbols[after[changed]])
        rank[changed] = fresh
        known = fresh != NONE
        if known.any():
            add(changed[known], fresh[known])
    kept = symbols[symbols >= 0]
    ends = np.flatnonzero(kept == end)
    return kept[kept != end], np.diff(np.r_[-1, ends]) - 1


class WordIds(dict):
    """Numbers words in the order in which they are first seen."""

    def __missing__(self, word: str) -> int:
        self[word] = i = len(self)
        return i


class Encoder:
    """Encodes texts; remembers the words it has merged."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = regex.compile(WORDS)
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.forget()

    def forget(self) -> None:
        self.known, self.done = WordIds(), 0
        self.tokens, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def word_numbers(self, text: str) -> np.ndarray:
        number = self.known.__getitem__
        if self.special and self.special.search(text):
            found: list[int] = []
            for part in self.special.split(text):
                found += [number((part,))] if part in self.vocabulary.special else map(number, self.words.findall(part))
            return np.array(found, np.int64)
        words = self.words.findall(text)
        return np.fromiter(map(number, words), np.int64, len(words))

    def learn(self) -> None:
        """Merge the words seen since the last call."""
        new = list(self.known)[self.done:] if self.done else list(self.known)
        for at in range(0, len(new), MERGED_AT_ONCE):
            self.add(new[at:at + MERGED_AT_ONCE])
        self.done = len(self.known)

    def add(self, new: list) -> None:
        """Append the tokens of some words."""
        tokens, lengths = merge_words(self.vocabulary, [b"" if isinstance(w, tuple) else w.encode() for w in new])
        special = [i for i, w in enumerate(new) if isinstance(w, tuple)]
        if special:
            ids = [self.vocabulary.special[new[i][0]] for i in special]
            tokens = np.insert(tokens, (np.cumsum(lengths) - lengths)[special], ids)
            lengths[special] = 1
        self.starts = np.concatenate([self.starts, len(self.tokens) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.tokens = np.concatenate([self.tokens, tokens.astype(np.int32)])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self.known) > CACHE_WORDS:
            self.forget()
        numbers = [self.word_numbers(t or "") for t in texts]
        self.learn()
        return [self.tokens[ragged(self.starts[w], self.lengths[w])] for w in numbers]


ENCODED = "struct<n_tokens:bigint,token_ids:binary>"


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add `n_tokens` and `token_ids` (little-endian unsigned 32-bit integers) of the whole text.

    `tokenizer_file` is read where this is called; tasks get its content (its size is the vocabulary's).
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf(ENCODED)
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, counts, packed = Encoder(Vocabulary(content.value)), [], []
        for piece, last in slices(batches):
            for ids in encoder.encode(piece.to_pylist()):
                counts.append(len(ids))
                packed.append(ids.astype("<u4").tobytes())
            if last:
                yield pa.StructArray.from_arrays(
                    [pa.array(counts, pa.int64()), pa.array(packed, pa.binary())], ["n_tokens", "token_ids"])
                counts, packed = [], []

    out = docs.withColumn("_encoded", encoded(F.col(text)))
    return out.withColumns({c: F.col(f"_encoded.{c}") for c in ("n_tokens", "token_ids")}).drop("_encoded")


def decode(docs: DataFrame, tokenizer_file: str, to: str = "decoded") -> DataFrame:
    """Add the text that `token_ids` stand for; bytes that aren't UTF-8 become U+FFFD, null the empty text."""
    with open(tokenizer_file, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = Vocabulary(content.value).tokens.__getitem__
        for batch in batches:
            texts = (b"".join(map(token, np.frombuffer(x.as_py() or b"", "<u4").tolist())) for x in batch)
            yield pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())

    return docs.withColumn(to, decoded(F.col("token_ids")))
