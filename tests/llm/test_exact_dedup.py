import hashlib
from collections import defaultdict

from corpusmill.llm.exact_dedup import drop_exact_copies, exact_copies
from tests.llm.rows import documents, odd_texts


def expected(texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    return {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}


def test_matches_plain_grouping(spark):
    texts = odd_texts()
    for most_frequent in (4000, 5):
        got = exact_copies(documents(spark, texts).repartition(5), most_frequent=most_frequent).collect()
        assert len(got) == len(texts)
        assert {tuple(r) for r in got} == expected(texts)


def test_repeated_rows_and_null_ids_leave_one_row(spark):
    docs = documents(spark, ["a", "a", "a", "b", None, "", "b"], ids=[1, 1, None, None, None, 4, None])
    got = exact_copies(docs).collect()
    assert len(got) == 7 and sum(r.kept for r in got) == 3
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text or "", r.doc_id) for r in kept.collect()) == [("", 4), ("a", 1), ("b", None)]


def test_empty_table(spark):
    docs = documents(spark, ["a"]).where("false")
    assert exact_copies(docs).count() == 0 and drop_exact_copies(docs).count() == 0
