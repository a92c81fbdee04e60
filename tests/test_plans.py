"""Physical plans: no Cartesian products or row-at-a-time Python in the DataFrame-only jobs,
and range requests read only the month partitions they ask for."""

from __future__ import annotations

import pytest

from rollwise.plans import calls, graph, keyed, recommend, text, timeseries

SQL_ONLY = [
    calls.call_summary_job, calls.dedupe_calls_job, calls.call_store_balance_job, keyed.apply_cell_changes_job,
    keyed.replay_cell_calls_job, text.word_count_job, text.top_words_by_source_job, timeseries.monthly_top_days_job,
    graph.transition_weights_job, recommend.cooccurrence_job, recommend.item_cf_job, recommend.content_similar_job,
    recommend.score_candidates_job, recommend.predict_scores_job,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", SQL_ONLY, ids=[j.__name__ for j in SQL_ONLY])
def test_no_cartesian_or_python_rows(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan


def test_range_requests_prune_store_months(spark, sf0001):
    plan = _plan(calls.calls_in_range_job(spark, sf0001))
    scans = [line for line in plan.split("\n") if "FileScan" in line and "call-store" in line]
    assert scans
    for scan in scans:
        filters = scan.split("PartitionFilters: [", 1)[1].split("], ", 1)[0]
        assert filters.startswith("month#") and (" INSET " in filters or " IN (" in filters)
