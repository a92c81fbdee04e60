"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollwise.llm.hard_negatives import Rows, hard_negatives, search

SCHEMA = "vec_id BIGINT, label INT, embedding ARRAY<FLOAT>, id STRING, score STRING"


def expected(rows: list[tuple]) -> set[tuple]:
    seen = {}
    for i, label, vector, *_ in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        seen[i] = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
    out = set()
    for a, (label, v) in seen.items():
        if a % 5:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in seen.items() if i != a)
        for s, p, _ in [r for r in scores if r[2] == label][:5]:
            fit = [(n, ns) for ns, n, other in scores if other != label and 50 * -s <= 100 * -ns <= 95 * -s][:3]
            out |= {(a, p, rank, n, -s, -ns) for rank, (n, ns) in enumerate(fit, 1)}
    return out


def vectors(rows: int, seed: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, .5, (6, 5))
    made = [(i, int(rng.integers(0, 4)), (centres[i % 6] + rng.normal(0, .2, 5)).tolist(), "x", "y") for i in range(rows)]
    return made + [(rows + i, i % 3, made[0][2], "x", "y") for i in range(40)]  # one vector under many ids


@pytest.mark.parametrize("block_rows", [100, 8192])
def test_every_anchor_gets_its_hard_negatives(spark, block_rows):
    rows = vectors(360, 1)
    odd = [(None, 1, [1.0] * 5, "x", "y"), (1000, None, [1.0] * 5, "x", "y"), (1005, 1, None, "x", "y"), rows[5],
           (1010, 1, [1.0, None, 0.0, 0.0, 0.0], "x", "y"), (1015, 1, [float("nan")] * 5, "x", "y"), (1025, 2, [], "x", "y"),
           (1020, 1, [float("inf")] * 5, "x", "y"), (1030, 9, [0.3] * 5, "x", "y"), (1035, 2, [0.7, 0.1], "x", "y")]
    table = spark.createDataFrame([*rows, *odd], SCHEMA)
    found = hard_negatives(table, F.col("vec_id") % 5 == 0, block_rows=block_rows).collect()
    want = expected([*rows, *odd])
    assert len(found) == len(want) > 100
    assert {tuple(r) for r in found} == want


def test_the_tree_skips_leaves_of_far_clusters():
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 300, (40, 8))
    points = np.floor(centres[np.arange(8000) % 40] + rng.normal(0, 3, (8000, 8)))
    rows = Rows(np.arange(8000), np.zeros(8000), points)
    anchors = Rows(rows.ids[:50], rows.labels[:50], points[:50])
    anywhere = np.tile(np.array([-np.inf, np.inf]), (50, 1, 1))
    best, found, scored = search(anchors, rows, anywhere, 3, True)
    scores = points[:50] @ points.T
    scores[np.arange(50), np.arange(50)] = -np.inf
    assert np.array_equal(best[:, 0], -np.sort(-scores, axis=1)[:, :3])
    assert scored < 0.2 * scores.size


def test_no_rows_give_no_negatives(spark):
    assert not hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).collect()
    assert not hard_negatives(spark.createDataFrame([(5, 1, [1.0], "x", "y")], SCHEMA), F.col("vec_id") % 5 == 0).collect()
