import zlib
from collections import defaultdict

import pytest

from corpusmill.llm import sharding
from corpusmill.llm.sharding import balanced_shards
from tests.llm.rows import documents, odd_texts


@pytest.mark.parametrize("piece_rows", [100_000, 7])
def test_shards_are_balanced_and_gapless(spark, monkeypatch, piece_rows):
    monkeypatch.setattr(sharding, "PIECE_ROWS", piece_rows)
    texts = [t for t in odd_texts() if len(t or "") < 1000] * 3 + ["hot text"] * 400
    got = balanced_shards(documents(spark, texts).repartition(4), shards=6).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in got:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert set(slots) == set(range(6))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(sizes.values()) / 6
    assert max(abs(n - mean) for n in sizes.values()) <= max(r["size"] for r in got) + 2 * sharding.WHOLE_GROUP * mean


def test_small_groups_of_equal_texts_share_a_shard(spark):
    texts = [f"text number {i % 500}" for i in range(1500)]
    shards = defaultdict(set)
    for r in balanced_shards(documents(spark, texts), shards=5).collect():
        shards[texts[r.doc_id]].add(r.shard)
    assert all(len(s) == 1 for s in shards.values())


def test_copies_of_a_frequent_short_text_are_spread_but_share_a_shard(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PIECE_ROWS", 100)
    pieces, in_pieces = [], sharding._in_pieces

    def seen(rows, cuts):
        got = in_pieces(rows, cuts)
        pieces.extend(got[0].groupBy("range", "piece").count().collect())
        return got

    monkeypatch.setattr(sharding, "_in_pieces", seen)
    texts = [f"{i} " * 400 for i in range(3000)] + [""] * 600
    got = balanced_shards(documents(spark, texts), shards=5).collect()
    assert sum(r["count"] for r in pieces) == len(got) == len(texts)
    assert max(r["count"] for r in pieces) <= 200
    assert len({r.shard for r in got if r["size"] == sharding.OVERHEAD}) == 1
    for shard in range(5):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots and slots == list(range(len(slots)))


def test_odd_tables(spark):
    assert balanced_shards(documents(spark, ["a"]).where("false")).count() == 0
    got = balanced_shards(documents(spark, ["a", "a", None], ids=[None, None, 3])).collect()
    assert len(got) == 3 and len({(r.shard, r.slot) for r in got}) == 3
