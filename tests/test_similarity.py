"""Similarity joins skip work by bounds and still find every pair."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from rollwise.operators import tfidf
from rollwise.operators.factors import factor_similar, factor_similar_lists
from rollwise.operators.tfidf import candidate_pairs, cosine_above, tag_tfidf_exact


def products(n: int) -> list[tuple]:
    """Half of all products have the tag "common", alone or beside rarer ones."""
    rng = random.Random(5)
    return [(i, "|".join((["common"] if i % 2 else []) + rng.choices([f"t{k}" for k in range(40)], k=rng.randint(0, 3))))
            for i in range(n)]


@pytest.mark.parametrize("heavy", [10, 4096])
def test_a_common_tag_loses_no_pair(spark, monkeypatch, heavy):
    rows = products(300)
    monkeypatch.setattr(tfidf, "candidate_pairs", lambda prefix, bound: candidate_pairs(prefix, bound, heavy))
    weights = tag_tfidf_exact(spark.createDataFrame(rows, "pid INT, tags STRING"))
    vectors = defaultdict(dict)
    for r in weights.collect():
        vectors[r.pid][r.term] = r.weight
    want = {}
    for a, x in vectors.items():
        for b, y in vectors.items():
            sim = sum(w * y.get(t, 0) for t, w in x.items()) / math.hypot(*x.values()) / math.hypot(*y.values())
            if a != b and sim > 0.4:
                want[a, b] = sim
    found = {(r.pid, r.other_pid): r.sim for r in cosine_above(weights).collect()}
    assert found == pytest.approx(want) and len(found) > 1000


@pytest.mark.parametrize("heavy,tile", [(60, 16), (4096, 256)])
def test_only_vectors_are_shuffled_and_each_pair_comes_once(spark, monkeypatch, heavy, tile):
    monkeypatch.setattr(tfidf, "HEAVY_TERM", heavy)
    monkeypatch.setattr(tfidf, "TILE", tile)
    weights = tag_tfidf_exact(spark.createDataFrame(products(200), "pid INT, tags STRING")).toPandas()
    vectors = weights.pivot(index="pid", columns="term", values="weight").fillna(0)
    units = vectors.to_numpy() / np.linalg.norm(vectors.to_numpy(), axis=1, keepdims=True)
    close = vectors.index.to_numpy()[np.argwhere(units @ units.T > 0.4)]
    found = cosine_above(spark.createDataFrame(weights))
    assert Counter((r.pid, r.other_pid) for r in found.collect()) == Counter((a, b) for a, b in close.tolist() if a != b)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("FlatMapGroupsInPandas")  # nothing is shuffled after pairs are found


def test_vectors_of_a_heavy_term_meet_in_small_parts(spark):
    rows = [(f"v{i}", "common", 0.9 if i < 60 else 0.2) for i in range(120)]
    prefix = spark.createDataFrame(rows, "vid STRING, term STRING, _tail DOUBLE")
    for heavy in (7, 1000):
        found = Counter(map(tuple, candidate_pairs(prefix, 0.5, heavy).collect()))
        strong = sorted(v for v, _, tail in rows if tail > 0.5)
        assert found == Counter((x, y) for x in strong for y in strong if x < y)


def check_lists(lists, pairs) -> None:
    """The lists hold the pairs, best first, in order of their products, and nothing is shuffled after they are found."""
    want = defaultdict(list)
    for pid, other, sim in pairs.collect():
        want[pid].append((other, sim))
    found = lists.collect()
    assert [r.pid for r in found] == sorted(want)
    for r in found:
        assert dict(map(tuple, r.recs)) == pytest.approx(dict(want[r.pid])) and len(r.recs) == len(want[r.pid])
        assert [tuple(x) for x in r.recs] == sorted(map(tuple, r.recs), key=lambda x: (-x[1], x[0]))
    plan = lists._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange") > plan.index("MapInArrow")


def test_lists_of_factor_similar_products_are_built_where_pairs_are_found(spark):
    vectors = np.random.default_rng(6).normal(0, 1, (700, 4))
    vectors[:3] = 0
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "pid BIGINT, factors ARRAY<DOUBLE>")
    check_lists(factor_similar_lists(items), factor_similar(items))
