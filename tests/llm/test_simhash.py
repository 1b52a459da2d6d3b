import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from corpusmill.llm import simhash
from corpusmill.llm.components import components
from corpusmill.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates, walk
from tests.llm.rows import documents, odd_texts


def grouped(nodes, links):
    """Each node's group as its least member."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def near(prints, most):
    return [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= most]


def test_fingerprint_bits_are_majorities():
    text = "Aa É b\x0bb c aa d E b"
    words = ["aa", "É", "b", "b c", "aa", "d", "e", "b"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(6)]
    want = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) > 3)
    assert fingerprint(text, 3) == want
    assert fingerprint("Only TWO", 3) == xxhash.xxh64_intdigest(b"only two", 42)
    assert fingerprint(" \n", 3) == fingerprint("", 3) == 0


def test_walk_finds_every_close_pair_once():
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(5)]
    keys = np.unique(np.array([c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for c in centres for _ in range(80)], np.uint64))
    pairs = np.array([[0, len(keys), 0, len(keys), 0]])
    found = [tuple(sorted(p)) for part in walk(keys, pairs, 0, 2) for p in part.tolist()]
    assert sorted(found) == near(dict(enumerate(keys.tolist())), 2)


@pytest.mark.parametrize("usual, largest", [(16_384, 1_000_000), (16, 1_000_000), (16, 10)])
def test_groups_match_all_pairs(spark, monkeypatch, usual, largest):
    monkeypatch.setattr(simhash, "USUAL_NODE", usual)
    monkeypatch.setattr(simhash, "LARGEST_NODE", largest)
    rng = random.Random(usual)
    texts = odd_texts()
    for length in (60, 400):
        base = [rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(length)]
        for _ in range(60):  # copies that differ in a few words
            words = base[:]
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(length)] = "changed"
            texts.append(" ".join(words))
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    prints = {i: fingerprint(t or "", 3) for i, t in zip(ids, texts)}
    groups = grouped(sorted(prints), near(prints, 2))
    docs = documents(spark, texts, ids=ids)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (p, groups[i]) for i, p in prints.items()}
    if usual > 16:
        kept = drop_near_duplicates(docs)
        assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_long_chains_become_one_component(spark):
    links = [(i, i + 1) for i in range(1, 200)] + [(500, 501), (501, 500), (7, 7)]
    random.Random(1).shuffle(links)
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 1 for i in range(2, 201)} | {501: 500}


def test_null_ids_and_empty_tables(spark):
    got = near_duplicates(documents(spark, ["a b c", "a b c", "x y z q", None], ids=[None, 4, None, 2])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 4), (2, 2), (4, 4)]
    assert near_duplicates(documents(spark, ["a"]).where("false")).count() == 0


def test_one_row_stays_of_each_group_whatever_its_ids(spark):
    texts = ["a b c", "a b c", "x y z q", "x y z q", "k l m", "k l m", "u v w"]
    docs = documents(spark, texts, ids=[None, None, 4, None, 7, 7, 7])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [("a b c", None), ("k l m", 7), ("u v w", 7), ("x y z q", 4)]
