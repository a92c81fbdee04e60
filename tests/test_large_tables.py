"""Jobs keep their work spread and their rows small when a phone, a user or a catalogue is large."""

from __future__ import annotations

import numpy as np

from rollwise.functions.ranking import latest_per_key
from rollwise.operators.live import Catalogue, score_candidates


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_of_equally_late_rows_the_greatest_is_taken_in_any_order(spark):
    for values in ([1, 2, 3], [3, 2, 1], [2, 3, 1]):
        rows = spark.createDataFrame([("a", 5, v) for v in values], "k STRING, at INT, v INT").coalesce(1)
        assert [tuple(r) for r in latest_per_key(rows, ["k"], ["at"], ["v"]).collect()] == [("a", 3, 5)]


def test_scoring_collects_no_table_to_send_it_to_every_machine(spark):
    candidates = spark.createDataFrame([(uid, 1, 10, 0.9) for uid in range(40)], "uid INT, rank INT, pid INT, sim DOUBLE")
    recent = spark.createDataFrame([(uid, 1, 11, 5.0) for uid in range(40)], "uid INT, position INT, pid INT, score DOUBLE")
    factors = spark.createDataFrame([(pid, [1.0, 0.0]) for pid in range(60)], "pid BIGINT, factors ARRAY<DOUBLE>")
    scored = score_candidates(candidates, recent, Catalogue(factors))
    assert sorted(tuple(r) for r in scored.collect()) == [(uid, 10, 5.0, 1) for uid in range(40)]
    assert "BroadcastHashJoin" not in plan_of(scored)  # the plan as it was run
