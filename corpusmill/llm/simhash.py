"""SimHash near-duplicates by a self-join of a binary trie.

A document's fingerprint has a bit set if more than half of its shingle hashes
have it. Documents are linked if their fingerprints differ in few bits, and
linked documents form one group.

Sorted fingerprints are a binary trie: the ones that share their first bits are a
node, and its children are told apart by the next bit. The join walks pairs of
nodes down together, adds up the bits in which they differ and drops a pair as
soon as these exceed the allowed number.

To spread the join, the 64 bits are cut into one block more than bits may differ.
Two linked fingerprints then agree in at least one whole block. So there is one
trie per block, with that block's bits first, and its walk starts below nodes
that agree in the block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.common import numbered, stored
from corpusmill.llm.components import components

SEED = 42
#: Fingerprints that one task joins: usually, and at most before a node is divided.
USUAL_NODE, LARGEST_NODE = 16_384, 1_000_000
#: Node pairs that are walked at once.
WALKED = 1_000_000


def fingerprint(text: str, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, 0 if it has no word."""
    words = text.encode().lower().split()  # bytes: only A-Z change, only ASCII space splits
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(r, SEED) for r in runs), np.uint64)
    ones = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
               for part in np.split(hashes, range(100_000, len(hashes), 100_000)))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "little")


def walk(keys: np.ndarray, pairs: np.ndarray, bit: int, most: int) -> Iterator[np.ndarray]:
    """Walk node pairs down a trie of sorted distinct keys; yields the linked key positions.

    A pair is a row (start, end, start, end, differing bits so far). Both nodes
    agree in all bits before ``bit`` but for those counted. A node stands in a
    pair with itself to find the links inside it.
    """
    while len(pairs):
        if len(pairs) > WALKED:
            for part in np.array_split(pairs, ceil(len(pairs) / WALKED * 2)):
                yield from walk(keys, part, bit, most)
            return
        a, a_end, b, b_end, _ = pairs.T
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():  # one key on each side: compare all remaining bits
            ends = pairs[single][:, [0, 2]]
            differ = np.bitwise_count(keys[ends[:, 0]] ^ keys[ends[:, 1]])
            yield ends[(differ <= most) & (ends[:, 0] != ends[:, 1])]
            pairs = pairs[~single]
            if not len(pairs):
                return
        ones = np.concatenate([[0], np.cumsum((keys >> np.uint64(63 - bit)) & np.uint64(1), dtype=np.int64)])
        a, a_end, b, b_end, errors = pairs.T
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        two = a != b  # the halves of one node meet once, those of two nodes both ways
        children = np.concatenate([
            np.column_stack([a, a_mid, b, b_mid, errors]), np.column_stack([a_mid, a_end, b_mid, b_end, errors]),
            np.column_stack([a, a_mid, b_mid, b_end, errors + 1]),
            np.column_stack([a_mid, a_end, b, b_mid, errors + 1])[two]])
        some = (children[:, 0] < children[:, 1]) & (children[:, 2] < children[:, 3]) & (children[:, 4] <= most)
        alone = (children[:, 0] == children[:, 2]) & (children[:, 1] - children[:, 0] == 1)
        pairs, bit = children[some & ~alone], bit + 1


def _joined(keys: np.ndarray, pairs: np.ndarray, bit: int, most: int) -> np.ndarray:
    """For each key, the first key that links lead to from it below the given node pairs."""
    label = np.arange(len(keys))
    for ends in walk(keys, pairs, bit, most):
        a, b = ends.T
        while True:
            la, lb = label[a], label[b]
            if (la == lb).all():
                break
            np.minimum.at(label, la, lb)
            np.minimum.at(label, lb, la)
            while (label[label] != label).any():
                label = label[label]
    return label


def _links(prints: DataFrame, most: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` that differ in at most ``most`` bits.

    These are not all links: within a node each fingerprint gets one at most.
    """
    blocks = most + 1
    first = 64 // blocks  # bits that the walks take as equal
    turns = [64 * i // blocks for i in range(blocks)]
    total = prints.count()
    top = min(first, max(0, ceil(log2(max(1, total) / USUAL_NODE))))
    turned = F.array(*[F.struct(F.lit(t).alias("turn"),
                                (F.shiftleft("fp", t).bitwiseOR(F.shiftrightunsigned("fp", 64 - t)) if t else F.col("fp")).alias("key"))
                       for t in turns])
    keys = prints.select(F.explode(turned).alias("k")).select("k.*").withColumn("block", F.shiftrightunsigned("key", 64 - first))
    # A block value with very many fingerprints is divided by its next bits, into pairs of
    # nodes that differ in the bits of a mask.
    large = (keys.groupBy("turn", "block").count().where(F.col("count") > LARGEST_NODE)
             .select("turn", "block", F.least(F.lit(12), F.ceil(F.log2(F.col("count") / LARGEST_NODE)) + 2).cast("int").alias("more")))
    masks = sorted(sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(12), n))
    more = F.coalesce("more", F.lit(0))
    inner = F.expr(f"shiftrightunsigned(shiftleft(key, {first}), 64 - more)")
    nodes = (keys.join(large, ["turn", "block"], "left")
             .withColumn("mask", F.explode(F.filter(F.array(*map(F.lit, masks)), lambda m: m < F.expr("shiftleft(1, coalesce(more, 0))"))))
             .select("turn", "key", more.alias("more"), "mask",
                     F.when(F.col("more").isNull(), F.shiftrightunsigned("key", 64 - top) if top else F.lit(0)).otherwise(F.col("block")).alias("node"),
                     F.when(F.col("more").isNotNull(), F.least(inner, inner.bitwiseXOR(F.col("mask")))).otherwise(F.lit(0)).alias("side")))

    def join(table: pa.Table) -> pa.Table:
        keys = np.sort(table["key"].to_numpy().view(np.uint64))
        turn, more, mask = (table[c][0].as_py() for c in ("turn", "more", "mask"))
        if mask:  # two nodes that differ in the mask's bits
            half = int(np.searchsorted(keys >> np.uint64(64 - first - more), keys[-1] >> np.uint64(64 - first - more)))
            pairs = np.array([[0, half, half, len(keys), mask.bit_count()]] if half else np.zeros((0, 5)), np.int64)
        else:  # every node that agrees in the block, with itself
            known = keys >> np.uint64(64 - first - more)
            starts = np.flatnonzero(np.concatenate([[True], known[1:] != known[:-1]]))
            ends = np.append(starts[1:], len(keys))
            starts, ends = starts[ends - starts > 1], ends[ends - starts > 1]
            pairs = np.column_stack([starts, ends, starts, ends, np.zeros_like(starts)])
        label = _joined(keys, pairs, first + more, most)
        linked = label != np.arange(len(keys))
        back = (keys >> np.uint64(turn)) | (keys << np.uint64(64 - turn)) if turn else keys
        return pa.table({"a": back[linked].view(np.int64), "b": back[label[linked]].view(np.int64)})

    return nodes.groupBy("turn", "node", "side", "more", "mask").applyInArrow(join, "a bigint, b bigint")


def _simhash(shingle: int):
    """A column function from text to fingerprint; null counts as empty."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py() or "", shingle) for t in texts], np.uint64).view(np.int64))

    return simhash


def _rooted(prints: DataFrame, most: int) -> DataFrame:
    """Add ``root``, the fingerprint that stands for all those linked to ``fp``."""
    roots = components(_links(prints, most)).withColumnsRenamed({"node": "fp"})
    return prints.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def near_duplicates(docs: DataFrame, shingle: int = 3, most: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ in at most ``most`` bits, directly or through others.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of the group. Texts shorter than a shingle
    are hashed whole. Null texts and texts without a word have fingerprint 0 and
    are linked like any other. Null ids are grouped too but never name a group;
    one of only null ids has a null ``component_id``. Repeated rows come back
    repeated, and an empty table gives an empty result.
    """
    rows = stored(docs.select(F.col(id_col).alias("id"), _simhash(shingle)(F.col(text_col)).alias("fp")), "simhash")
    prints = stored(rows.groupBy("fp").agg(F.min("id").alias("id")), "simhash-distinct")
    rooted = _rooted(prints, most)
    groups = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    named = rooted.join(groups, "root").select("fp", "component_id")
    return rows.join(named, "fp").select(F.col("id").alias(id_col),
                                         F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, most: int = 2, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One row of each group of near-duplicates, with all its columns.

    It is the row with the smallest id, where a null id comes last. Of rows that
    share this id the first one stays.
    """
    rows = numbered(docs, "simhash-rows")
    id_ = F.col(f"doc.`{id_col}`")
    first = F.min(F.struct(id_.isNull().alias("unnamed"), id_.alias("id"), "row")).alias("first")
    prints = stored(rows.withColumn("fp", _simhash(shingle)(F.col(f"doc.`{text_col}`"))).groupBy("fp").agg(first), "simhash-distinct")
    kept = _rooted(prints, most).groupBy("root").agg(F.min("first").alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")
