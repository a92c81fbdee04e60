"""Approximate similarity joins return only true pairs with exact cosines, symmetric, at high recall."""

from __future__ import annotations

import pytest

from rollwise.plans import recommend


@pytest.mark.parametrize("approx,exact,high,need_all,need_high", [
    (recommend.factor_similar_approx_job, recommend.factor_similar_job, 0.9, 0.95, 0.99),
    (recommend.content_similar_approx_job, recommend.content_similar_job, 0.6, 0.95, 0.90),
])
def test_subset_symmetry_and_recall(spark, sf001, approx, exact, high, need_all, need_high):
    got = {(r.pid, r.other_pid): r.sim for r in approx(spark, sf001).collect()}
    want = {(r.pid, r.other_pid): r.sim for r in exact(spark, sf001).collect()}
    assert all(k in want and abs(v - want[k]) < 1e-9 for k, v in got.items())
    assert all((q, p) in got for p, q in got)
    assert len(set(got) & set(want)) >= need_all * len(want)
    strong = [k for k, v in want.items() if v >= high]
    assert sum(k in got for k in strong) >= need_high * len(strong)
