from datetime import datetime

import pytest
from pyspark.sql import functions as F

from corpusmill.functions import text as tx


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).collect()[0].x


def test_words_count_keeps_letters_only(spark):
    s = tx.profile_string(F.lit("Hi"), F.lit("a-b 2024 é გამარჯობა"), "\n")
    assert one(spark, tx.words_count(s), None) == 3


def test_words_count_whitespace_set(spark):
    # U+2003, U+00A0 and U+001C split words; U+200B (zero-width space) does not.
    text = "a b c\u001cd​e"
    assert one(spark, tx.words_count(F.col("s")), text) == 4
    assert one(spark, F.size(tx.tokens(F.col("s"))), text) == len(text.split())


def test_chars_count_of_empty_document_is_one(spark):
    assert one(spark, tx.chars_count(tx.profile_string(F.lit(""), F.lit(""), "\n")), None) == 1


def test_chars_count_counts_code_points(spark):
    assert one(spark, tx.chars_count(F.col("s")), "გ\U0001F600a") == 3


def test_strip_and_collapse(spark):
    assert one(spark, tx.strip_ws(F.col("s")), "　 a  b\n\t") == "a  b"
    assert one(spark, tx.collapse_ws(F.col("s")), "　 a   b\n\t") == "a b"
