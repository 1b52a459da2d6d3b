import os
import random
import time
from array import array

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from corpusmill.llm import byte_bpe
from corpusmill.llm.byte_bpe import SPLIT, Words, encode_documents, merge_word, read_ranks, token_pairs
from tests.llm.rows import documents, odd_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
RANKS = read_ranks(FILE)
PAIRS = token_pairs(RANKS)
LIBRARY = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=RANKS, special_tokens={})


def test_whole_texts_match_the_library_and_decode(spark):
    texts = odd_texts() + ["x" * 3000, "aaab" * 500, "<|endoftext|> don't", "a b  \n c"]
    rows = encode_documents(documents(spark, texts), FILE).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = LIBRARY.encode_ordinary(r.text or "")
        assert r.ids == b"".join(i.to_bytes(4, "little") for i in want)
        assert r.decoded == (r.text or "").encode()


@settings(max_examples=300, deadline=None)
@given(st.text(min_size=1, max_size=40))
def test_any_word_matches_the_library(word):
    assert merge_word(word.encode(), RANKS) == LIBRARY._core_bpe.encode_single_piece(word.encode())


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(max_size=80), max_size=30))
def test_texts_encoded_together_match_the_library(texts):
    words = Words(RANKS, PAIRS)
    for _ in range(2):
        assert [list(array("I", i)) for i in words.encode(texts)] == [LIBRARY.encode_ordinary(t) for t in texts]


def test_forgotten_and_regrouped_words_keep_their_ids(monkeypatch):
    monkeypatch.setattr(byte_bpe, "KEPT_WORDS", 60)
    monkeypatch.setattr(byte_bpe, "GROUP_WORDS", 50)
    monkeypatch.setattr(byte_bpe, "TOGETHER", 7)
    rng, words = random.Random(3), Words(RANKS, PAIRS)
    for _ in range(20):
        texts = [" ".join("".join(rng.choices("abdeinrstä", k=rng.choice([1, 3, 9, 30, 70]))) for _ in range(rng.randint(0, 90))) for _ in range(5)]
        assert [list(array("I", i)) for i in words.encode(texts * 2)] == [LIBRARY.encode_ordinary(t) for t in texts * 2]
        assert len(words) + len(words.older) < 400


def test_a_very_long_word_takes_little_more_than_linear_time():
    rng = random.Random(1)
    seconds = []
    for n in (20_000, 80_000):
        word = "".join(rng.choices("abcdeinrst", k=n)).encode()
        began = time.process_time()
        ids = merge_word(word, RANKS)
        seconds.append(time.process_time() - began)
        assert b"".join(LIBRARY.decode_single_token_bytes(i) for i in ids) == word
    assert seconds[1] < 9 * seconds[0]


def test_empty_table(spark):
    assert encode_documents(documents(spark, ["a"]).where("false"), FILE).count() == 0
