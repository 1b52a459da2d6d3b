import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpusmill.llm import vector_search
from corpusmill.llm.vector_search import top_partners

SCHEMA = "vec_id bigint, embedding array<float>, score string, id string"


@pytest.mark.parametrize("queries", [16_384, 5])
def test_matches_all_pairs(spark, monkeypatch, queries):
    monkeypatch.setattr(vector_search, "QUERIES", queries)
    rng = random.Random(2)
    f32 = lambda x: np.float32(x).item()
    vectors = {i: [f32(rng.choice([-1.0, 0.0, 0.5, rng.uniform(-1, 1)])) for _ in range(6)] for i in range(300)}
    vectors |= {i: vectors[i - 300] for i in range(300, 340)}  # ties
    vectors |= {i: [f32(8.0 + i / 100), 0.0, 0.0, 0.0, 0.0, 0.0] for i in range(340, 350)}  # long ones
    odd = {1000: None, 1010: [math.nan] * 6, 1020: [1.0, None, 0.0, 0.0, 0.0, 0.0], 1030: [math.inf] * 6}
    table = spark.createDataFrame([(i, v, None, None) for i, v in (vectors | odd).items()], SCHEMA).repartition(5)
    got = [(r.query_id, r["rank"], r.vec_id, r.score) for r in top_partners(table, F.col("vec_id") % 10 == 0).collect()]
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    want = []
    for q in range(0, 350, 10):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, n, i, -s) for n, (s, i) in enumerate(scored[:5], 1)]
    assert sorted(got) == want


def test_few_and_no_candidates(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0], "", ""), (1, [1.0], "", ""), (None, [1.0], "", "")], SCHEMA)
    assert [tuple(r) for r in top_partners(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 65536)]
    assert top_partners(table.where("false"), F.col("vec_id") == 0).count() == 0
    assert top_partners(table, F.lit(False)).count() == 0
