"""Hard negatives against a comparison of all pairs, on vectors made up for the tests."""

import math

import numpy as np
import pytest

from pyspark.sql import functions as F
from shopmart.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, anchors):
    whole = {}
    for vec_id, vector, label, _ in rows:
        if vec_id is None or label is None or not vector or any(x is None or not math.isfinite(x) for x in vector):
            continue
        content = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        whole[vec_id] = min(content, whole.get(vec_id, content))
    length = max({len(v) for _, v in whole.values()}, key=lambda n: (sum(len(v) == n for _, v in whole.values()), n), default=0)
    whole = {i: r for i, r in whole.items() if len(r[1]) == length}
    out = set()
    for anchor in filter(anchors, whole):
        label, vector = whole[anchor]
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (_, v) in whole.items() if i != anchor)
        for score, positive in [(s, i) for s, i in scores if whole[i][0] == label][:5]:
            fits = [(s, i) for s, i in scores if whole[i][0] != label and 30 * -score <= 100 * -s <= 90 * -score]
            out |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(fits[:10], 1)}
    return out


@pytest.fixture
def small_parts(monkeypatch):
    """Many shards and blocks, and few rows scored at once, so that searches stop early."""
    for name, value in (("SHARD_ROWS", 300), ("BLOCK_ANCHORS", 20), ("ROWS_AT_ONCE", 8)):
        monkeypatch.setattr(hn, name, value)


def test_negatives_equal_all_pairs(spark, small_parts):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] * 0.3 + draw.normal(size=8) * 0.1).tolist(), i % 12 % 4, "own") for i in range(900)]
    rows += [(1000 + i, rows[i % 7][1], i % 3, "own") for i in range(60)]  # ties
    rows += [(2000, None, 1, ""), (2010, [], 1, ""), (2020, [0.1] * 8, None, ""), (2030, [0.1] * 7 + [None], 1, "")]
    rows += [(2040, [float("nan")] * 8, 1, ""), (2050, [float("inf")] * 8, 1, ""), (2060, [0.1] * 5, 1, ""), (None, [0.1] * 8, 1, "")]
    rows += [(2070, [0.0] * 8, 1, ""), (10, rows[10][1], 0, "again"), *rows[:30]]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = [tuple(r) for r in hn.mine(vectors, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force(rows, lambda i: i % 10 == 0)


def test_search_stops_before_far_cells():
    draw = np.random.default_rng(3)
    near = np.round(draw.normal(size=(50, 4)) + 100)
    vectors = np.vstack([near, np.round(draw.normal(size=(5000, 4)) - 100)])
    codes = [hn.fit_codes(vectors[:, :2]), hn.fit_codes(vectors[:, 2:])]
    index = hn.MultiIndex(np.arange(len(vectors)), np.zeros(len(vectors)), vectors, codes)
    seen = []
    wanted = lambda labels, ids: seen.append(len(ids)) or np.ones(len(ids), dtype=bool)
    [(rows, scores)] = index.search(near[0], wanted, [hn.Range(-np.inf, np.inf, 5)])
    assert scores.tolist() == sorted((vectors @ near[0]).tolist(), reverse=True)[:5]
    assert sum(seen) < len(vectors)


def test_too_few_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert hn.mine(nothing, F.col("vec_id") % 10 == 0).count() == 0
    alone = spark.createDataFrame([(0, [1.0, 2.0], 1, ""), (1, [1.0, 2.0], 2, "")], SCHEMA)
    assert hn.mine(alone, F.col("vec_id") == 0).count() == 0
    assert hn.mine(alone, F.col("vec_id") == 5).count() == 0
