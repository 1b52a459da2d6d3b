import os

import pytest
from pyspark.sql import functions as F

from corpusmill.plans import extract as X
from corpusmill.plans import stages as S
from tests.compare import assert_same


PLUMBING = [
    ("stage_scan", S.stage_scan, S.STAGE_SCAN_SQL),
    ("stage_write", S.stage_write, S.STAGE_WRITE_SQL),
    ("stage_append", S.stage_append, S.STAGE_APPEND_SQL),
    ("union_batches", S.union_batches, S.UNION_BATCHES_SQL),
    ("conform_articles", X.conform_articles, X.CONFORM_ARTICLES_SQL),
]


@pytest.mark.parametrize("name,job,sql", PLUMBING, ids=[c[0] for c in PLUMBING])
def test_stage_plumbing_matches_sql(spark, tables, name, job, sql):
    assert_same(job(spark, tables), tables, sql)
