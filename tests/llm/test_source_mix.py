import re

import pytest

from corpusmill.llm import source_mix
from corpusmill.llm.source_mix import mix_sources, take_mix
from tests.llm.rows import documents, odd_texts

WEIGHTS = [5, 2, 1]


def expected_targets(sizes, weights=WEIGHTS, share=1.5, most=2):
    """Share the budget by weight, cap, and share the excess again until nothing is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = {}, share * sum(sizes.values()), set(order)
    while open_:
        total = sum(weight[s] for s in open_)
        above = {s for s in open_ if left * weight[s] / total > most * sizes[s]}
        if not above:
            return target | {s: left * weight[s] / total for s in open_}
        target |= {s: most * sizes[s] for s in above}
        left -= sum(target[s] for s in above)
        open_ -= above
    return target


def test_targets_and_taken_words(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "BUCKET_ROWS", 20)  # several buckets per source
    texts = odd_texts() * 4
    sources = [("b", "a", None, "é", "hot", "hot", "hot")[i % 7] for i in range(len(texts))]
    source_of = dict(enumerate(sources))
    size_of = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}
    got = mix_sources(documents(spark, texts, sources), WEIGHTS).collect()
    assert {r.doc_id: r["size"] for r in got} == size_of and len(got) == len(texts)
    sizes = {s: sum(n for i, n in size_of.items() if source_of[i] == s) for s in set(sources)}
    want = expected_targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        s = source_of[r.doc_id]
        assert r.source_size == sizes[s] and r.target == pytest.approx(want[s])
        assert r.taken in (0, r["size"], 2 * r["size"])
        taken[s] += r.taken
    longest = max(size_of.values())
    assert all(abs(taken[s] - want[s]) <= longest for s in sizes)
    assert sum(taken.values()) <= 1.5 * sum(sizes.values())
    again = mix_sources(documents(spark, texts, sources).repartition(3), WEIGHTS).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in got)


def test_mixed_table_repeats_documents(spark):
    texts, sources = [f"t{i} w w" for i in range(40)], ["a"] * 10 + ["b"] * 30
    docs = documents(spark, texts, sources)
    copies = {r.doc_id: r.copies for r in mix_sources(docs, WEIGHTS).collect()}
    mixed = take_mix(docs, WEIGHTS)
    assert mixed.columns == docs.columns
    rows = [r.doc_id for r in mixed.collect()]
    assert sorted(rows) == sorted(i for i, n in copies.items() for _ in range(n))


def test_empty_and_wordless_tables(spark):
    assert mix_sources(documents(spark, ["a"]).where("false"), WEIGHTS).count() == 0
    got = mix_sources(documents(spark, [None, "", " "]), WEIGHTS).collect()
    assert [(r.taken, r.target) for r in got] == [(0, 0.0)] * 3
    assert take_mix(documents(spark, ["a b", "c d"], ids=[None, None]), WEIGHTS).count() >= 2


@pytest.mark.parametrize("id_", [None, 5])
def test_rows_without_an_id_of_their_own_keep_to_the_budget(spark, id_):
    docs = documents(spark, [f"t{i} w w" for i in range(80)], ["a"] * 40 + ["b"] * 40, ids=[id_] * 80)
    rows = [r.source for r in take_mix(docs, [3, 1]).collect()]
    assert (rows.count("a"), rows.count("b")) == (80, 40)


def test_sources_that_are_used_up_together_get_their_whole_target(spark):
    sizes = {"a": 1000, "b": 500, "c": 250, "d": 1000}  # b and c are full at the same level
    rows = [(s, 100 if s in "ad" else 50) for s, n in sizes.items() for _ in range(n // (100 if s in "ad" else 50))]
    docs = documents(spark, ["w " * n for _, n in rows], [s for s, _ in rows])
    want = expected_targets(sizes)
    source_of = [s for s, _ in rows]
    assert all(r.target == pytest.approx(want[source_of[r.doc_id]]) for r in mix_sources(docs, WEIGHTS).collect())
