"""Byte-level BPE encoding and decoding with a segment tree per word.

A text is cut into words by the tokenizer's split pattern. Within a word the
pair of neighbouring parts with the lowest rank, the leftmost on ties, is merged
until no pair has a rank. A segment tree over the byte positions holds these pair
ranks, so each merge costs a few logarithmic updates and a word of a million
bytes takes n log n steps instead of n squared. Short words, nearly all of them,
are merged many at a time.

Token ids travel as binary columns of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
from array import array
from collections import defaultdict
from collections.abc import Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How texts are split into words before any merge, as the rank files expect it.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Encoded words that each Python worker remembers, and the longest of them in characters.
KEPT_WORDS, KEPT_LENGTH = 300_000, 40
#: Words of text that are looked up together, new words merged together, and the most bytes of such a word.
GROUP_WORDS, TOGETHER, SHORT = 200_000, 20_000, 64


class Pairs(NamedTuple):
    """Which two tokens join to which token, as sorted keys ``left * (none + 1) + right``."""
    keys: np.ndarray
    joined: np.ndarray
    single: np.ndarray  # the token of each byte
    none: int  # above all ids: no token

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * (self.none + 1) + right
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.joined[at], self.none)


def token_pairs(ranks: dict[bytes, int]) -> Pairs:
    none = max(ranks.values()) + 1
    found = sorted((ranks[t[:i]] * (none + 1) + ranks[t[i:]], rank) for t, rank in ranks.items()
                   for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
    keys, joined = np.array([*found, ((none + 1) ** 2, none)], np.int64).T.copy()
    return Pairs(keys, joined, np.array([ranks[bytes([b])] for b in range(256)], np.int64), none)


class Words(dict):
    """The ids of words, by word. When half of the places are taken, words not asked for since the last time are forgotten."""

    def __init__(self, ranks: dict[bytes, int], pairs: Pairs):
        self.ranks, self.pairs, self.older, self.passing = ranks, pairs, {}, []

    def learn(self, words: set[str]) -> None:
        """Hold the ids of all these words until the next call, and of those that aren't long for some time after it."""
        for word in self.passing:
            del self[word]
        if len(self) >= KEPT_WORDS // 2:
            self.older = dict(self)
            self.clear()
        new = words.difference(self)
        self.passing = [w for w in new if len(w) > KEPT_LENGTH]
        known = new.intersection(self.older)
        self.update((w, self.older[w]) for w in known)
        by_leaves = defaultdict(list)
        for word in new - known:
            data = word.encode()
            if data in self.ranks or len(data) > SHORT:
                self[word] = array("I", merge_word(data, self.ranks)).tobytes()
            else:
                by_leaves[(len(data) - 1).bit_length()].append((word, data))
        for alike in by_leaves.values():
            for i in range(0, len(alike), TOGETHER):
                names, data = zip(*alike[i:i + TOGETHER])
                self.update(zip(names, merge_words(data, self.pairs)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts."""
        split, ids, waiting, held = regex.compile(SPLIT).findall, [[] for _ in texts], [], 0

        def look_up() -> None:
            self.learn(set(chain.from_iterable(part for _, part in waiting)))
            for i, part in waiting:
                ids[i].append(b"".join(map(self.__getitem__, part)))
            waiting.clear()

        for i, text in enumerate(texts):
            found = split(text)
            for start in range(0, len(found), GROUP_WORDS):
                waiting.append((i, found[start:start + GROUP_WORDS]))
                held += len(waiting[-1][1])
                if held >= GROUP_WORDS:
                    look_up()
                    held = 0
        look_up()
        return [b"".join(parts) for parts in ids]


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file, each with its rank, which is also its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one non-empty word."""
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    leaves = 1 << (n - 1).bit_length()
    none = len(ranks) * leaves * 2
    # A leaf holds rank * leaves + position, so the root names the leftmost of the lowest pairs.
    tree = [none] * (2 * leaves)
    after, before = list(range(1, n + 2)), list(range(-1, n))
    for i in range(n - 1):
        if (rank := ranks.get(word[i:i + 2])) is not None:
            tree[leaves + i] = rank * leaves + i
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while (lowest := tree[1]) < none:
        start = lowest % leaves
        joined = after[start]
        after[start] = end = after[joined]
        before[end] = start
        changed = [(joined, none)]
        for i in (start, before[start]):
            if i >= 0:
                rank = ranks.get(word[i:after[after[i]]]) if after[i] < n else None
                changed.append((i, none if rank is None else rank * leaves + i))
        for i, value in changed:
            node = leaves + i
            tree[node] = value
            while node > 1:
                node >>= 1
                left, right = tree[2 * node], tree[2 * node + 1]
                value = left if left < right else right
                if tree[node] == value:
                    break
                tree[node] = value

    ids, start = [], 0
    while start < n:
        ids.append(ranks[word[start:after[start]]])
        start = after[start]
    return ids


def merge_words(words: Sequence[bytes], pairs: Pairs) -> list[bytes]:
    """The ids of words of two and more bytes, merged as in :func:`merge_word`.

    All words take each step together. Each has its own row of the tables, which hold its
    parts and its segment tree, so the words should be of like length.
    """
    lengths, none = np.array([len(w) for w in words]), pairs.none
    leaves = 1 << int(lengths.max() - 1).bit_length()
    places = np.arange(leaves + 1)
    token = pairs.single[np.frombuffer(b"".join(w.ljust(leaves + 1, b"\0") for w in words), np.uint8)].reshape(len(words), -1)
    token[places >= lengths[:, None]] = none
    after, before = np.tile(places + 1, (len(words), 1)), np.tile(places - 1, (len(words), 1))
    tree = np.empty((len(words), 2 * leaves), np.int64)
    tree[:, leaves:] = pairs.join(token[:, :-1], token[:, 1:]) * leaves + places[:-1]
    for node in range(leaves - 1, 0, -1):
        np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])

    row = np.arange(len(words))
    while True:
        lowest = tree[row, 1]
        row, lowest = row[lowest < none * leaves], lowest[lowest < none * leaves]
        if not len(row):
            break
        rank, start = np.divmod(lowest, leaves)
        joined = after[row, start]
        end = after[row, joined]
        token[row, start], token[row, joined] = rank, none
        after[row, start], before[row, end] = end, start
        earlier = before[row, start]
        changed = np.stack([start, np.where(earlier < 0, start, earlier)])
        tree[row, leaves + joined] = none * leaves + joined
        tree[row, leaves + changed] = pairs.join(token[row, changed], token[row, after[row, changed]]) * leaves + changed
        node = leaves + np.vstack([changed, joined])
        for _ in range(leaves.bit_length() - 1):
            node >>= 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

    left = token < none
    ends = (4 * np.cumsum(left.sum(axis=1))).tolist()
    ids = token[left].astype("<u4").tobytes()
    return [ids[a:b] for a, b in pairwise([0, *ends])]


def encoder(spark: SparkSession, ranks: dict[bytes, int]):
    """A column function from text to a struct of its token ids and the bytes these decode to; null counts as empty."""
    # Workers keep the broadcast value between tasks, and with it the words they have met.
    shared = spark.sparkContext.broadcast({"ranks": ranks, "pairs": token_pairs(ranks)})

    @F.arrow_udf("ids binary, decoded binary")
    def encode(texts: pa.Array) -> pa.Array:
        state = shared.value
        if "words" not in state:
            state["words"] = Words(state["ranks"], state["pairs"])
            state["tokens"] = {rank: token for token, rank in state["ranks"].items()}
        ids = state["words"].encode([t.as_py() or "" for t in texts])
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array([decode(i, state["tokens"]) for i in ids], pa.binary())],
                                          names=["ids", "decoded"])

    return encode.asNondeterministic()  # else Spark may encode once for every use of the column


def decode(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    """The bytes that token ids stand for."""
    return b"".join(map(tokens.__getitem__, array("I", ids)))


def encode_documents(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of each whole text, and ``decoded``, the bytes they decode to.

    Every row and column of ``docs`` stays; columns named ``ids`` or ``decoded``
    are replaced. A null text is encoded as an empty one, which has no ids.
    """
    spark, ranks = docs.sparkSession, read_ranks(rank_file)
    return (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), encoder(spark, ranks)(F.col(text_col)).alias("code"))
            .select(*[F.col(f"doc.`{c}`") for c in docs.columns if c not in ("ids", "decoded")], "code.ids", "code.decoded"))
