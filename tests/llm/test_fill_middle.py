import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from corpusmill.llm.fill_middle import fill_in_middle, restored
from tests.llm.rows import documents, odd_texts

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    """(n, form, prefix, middle, output) by plain slicing."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_cuts_match_plain_slicing_and_texts_come_back(spark):
    rng = random.Random(3)
    # Made-up texts of marker pieces, money signs, line ends and letters outside the basic plane.
    odd = ["".join(rng.choices(["<", "P>", "S", ">", "<M", " ", "\n", " ", "\x85", "$1", "\\", "😀", "é"], k=rng.randint(1, 30)))
           for _ in range(400)]
    texts = odd_texts() + odd + ["a <S> b", "tail  ", "  head", "x" * 300_000] + ["w " * 500_000] * 6
    docs = documents(spark, texts)
    got = (fill_in_middle(docs).withColumn("text", restored(F.col("output"), F.col("form"))).collect())
    assert len(got) == len(texts) and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, texts[r.doc_id])
        assert r.text == (texts[r.doc_id] or "")


def test_other_markers_and_odd_tables(spark):
    docs = documents(spark, ["a b c d", "a b c d", None], ids=[None, None, 1])
    marks = ("$1<", "[mid", "\\end")
    rows = fill_in_middle(docs, percent=100, markers=marks).collect()
    assert len(rows) == 3 and len({r.output for r in rows if r.doc_id is None}) == 1
    back = fill_in_middle(docs, percent=100, markers=marks).select(restored(F.col("output"), F.col("form"), marks)).collect()
    assert sorted(r[0] for r in back) == ["", "a b c d", "a b c d"]
    assert fill_in_middle(docs.where("false")).count() == 0
    with pytest.raises(ValueError, match="overlap"):
        fill_in_middle(docs, markers=("ab", "bc", "x"))
