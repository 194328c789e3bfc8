"""The search for the highest inner products against sorting all scores."""

from __future__ import annotations

import math
import random

import pytest

from fareline.llm import top_scores

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(queries, candidates, k, scale):
    usable = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    whole = lambda rows: [(i, [math.floor(scale * x) for x in v]) for i, v, _ in rows if i is not None and usable(v)]
    found = []
    for query, q in sorted(set((i, tuple(v)) for i, v in whole(queries))):
        scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in whole(candidates) if i != query)
        found += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:k])]
    return sorted(found)


@pytest.mark.parametrize("scale,size", [(64, 1), (1, 1), (1 << 20, 8)])
def test_search_equals_sorting_all_scores(spark, monkeypatch, scale, size):
    monkeypatch.setattr(top_scores, "BLOCK_QUERIES", 4)  # several blocks, few scores at a time
    monkeypatch.setattr(top_scores, "SCORES", 50)
    pick = random.Random(scale)
    rows = [(k, [pick.uniform(-size, size) for _ in range(5)], "own") for k in range(60)]
    rows += [(100 + k, rows[0][1], "own") for k in range(40)]  # many copies
    rows += [(0, rows[0][1], "own"), (7, rows[7][1], "own")]  # repeated rows
    rows += [(None, rows[1][1], "own"), (200, None, "own"), (201, [1.0, None], "own"), (202, [math.nan], "own"),
             (203, [math.inf, 1.0], "own"), (204, [], "own"), (205, [0.5], "own")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    rows = [tuple(r) for r in df.collect()]  # components as the table holds them
    queries = [r for r in rows if r[0] is None or r[0] % 10 == 0]
    got = top_scores.top_scores(df.where("vec_id is null or vec_id % 10 = 0"), df, 6, scale)
    assert sorted(tuple(r) for r in got.collect()) == brute(queries, rows, 6, scale)


def test_few_or_no_candidates(spark):
    df = spark.createDataFrame([(1, [0.5], "own"), (2, [0.25], "own")], SCHEMA)
    assert sorted(tuple(r) for r in top_scores.top_scores(df, df, 5).collect()) == [(1, 1, 2, 512), (2, 1, 1, 512)]
    one = df.where("vec_id = 1")
    assert top_scores.top_scores(one, one, 5).count() == 0
    assert top_scores.top_scores(df, df.limit(0), 5).count() == top_scores.top_scores(df.limit(0), df, 5).count() == 0
