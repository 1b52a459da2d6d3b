import os

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corpusmill.llm.token_files import WordEncoder, read_documents, read_token_files, write_token_files
from tests.llm.rows import documents, odd_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
with open(FILE, encoding="utf-8") as f:
    ENCODER = WordEncoder(f.read())
LIBRARY = Tokenizer.from_file(FILE)
LIBRARY.encode_special_tokens = True


def ids_of(texts):
    return [np.array([*e.ids, 2], "<u4").tobytes() for e in
            LIBRARY.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.fixture(scope="module")
def texts():
    return odd_texts() + ["İI ǅ é  ́x", "don't STOP...now 'sword", "<|endoftext|> a", "x" * 500, "ΟΔΟΣ, Σ. ᄀ\u1161 각., . ,. a.,b ..a 1,000 été. e\u0301te \u01c5. ﬁ ß, ß\u0300"]


def test_files_give_back_every_document_in_order(spark, texts):
    files = write_token_files(documents(spark, texts).repartition(6), FILE)
    got = sorted(read_token_files(spark, files).collect())
    want = ids_of(texts)
    start = 0
    for r, (i, ids) in zip(got, enumerate(want), strict=True):
        assert (r.doc_id, r.start, r.ids) == (i, start, ids)
        start += len(ids) // 4
    assert sorted(r.doc_id for r in read_token_files(spark, files, {3, 77}).collect()) == [3, 77]
    # Standard tools see the ids of all documents and skip the seek table.
    path = files.orderBy("start").first().path.removeprefix("file:")
    with open(path, "rb") as f:
        assert b"".join(want).startswith(zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read())


def test_damage_is_noticed(spark, texts):
    path = write_token_files(documents(spark, texts[:20]).coalesce(1), FILE).first().path.removeprefix("file:")
    with open(path, "r+b") as f:
        f.seek(-12 - 20 + 16, os.SEEK_END)  # the last checksum of the seek table
        f.write(b"\0\0\0\1")
    assert len(list(read_documents(path, {0}))) == 1
    with pytest.raises(ValueError, match="damaged"):
        list(read_documents(path))


def test_null_ids_repeats_and_empty_tables(spark):
    files = write_token_files(documents(spark, ["a", "b", "b", None], ids=[None, 5, 5, 1]), FILE)
    got = [(r.doc_id, r.start) for r in read_token_files(spark, files).orderBy("start").collect()]
    assert got == [(None, 0), (1, 2), (5, 3), (5, 5)]
    assert read_token_files(spark, write_token_files(documents(spark, ["a"]).where("false"), FILE)).count() == 0


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.text(st.characters(categories=["L", "M", "N", "P"]), min_size=1, max_size=5), max_size=4), st.sampled_from(["", ".", ",", ".,", "..."]))
def test_any_letters_before_punctuation_match_the_library(words, end):
    text = " ".join(w + end for w in words)
    assert ENCODER.encode(text) + b"\2\0\0\0" == ids_of([text])[0]


@pytest.mark.parametrize("word", ["GELDİ.", "GELDİ", "ךּ,", "İ.,", "été.", "é."])
def test_letters_that_leave_a_mark_behind(word):
    assert ENCODER.encode(word) + b"\2\0\0\0" == ids_of([word])[0]
