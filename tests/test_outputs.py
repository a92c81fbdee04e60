"""Jobs that own a stored output: reruns replace rather than duplicate, replays change nothing."""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rollwise.operators import graph as graph_operators
from rollwise.operators.graph import pagerank
from rollwise.plans import calls, graph, keyed, text
from rollwise.sources.sinks import list_children, read_latest, write_delimited
from rollwise.sources.tables import RAW_SCHEMAS


def test_call_summary_rerun_replaces(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/summary"
    first = calls.call_summary_job(spark, sf0001, out=out).count()
    second = calls.call_summary_job(spark, sf0001, out=out).count()
    assert first == second == read_latest(spark, out).count()
    assert len(list_children(spark, out, "v=")) == 2


def write_changes(spark, folder, rows):
    spark.createDataFrame(
        [(seq, "r", "info", "name", value, datetime(2026, 1, 1, 0, minute), "put") for seq, value, minute in rows],
        RAW_SCHEMAS["cell_changes"]).write.parquet(f"{folder}/cell_changes.parquet")
    return folder


def test_cell_table_follows_its_input(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/cells"
    first = keyed.apply_cell_changes_job(spark, sf0001, out=out)
    again = keyed.apply_cell_changes_job(spark, sf0001, out=out)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    # a corrected row below the greatest seq, then an input whose greatest seq is smaller
    for number, rows in enumerate(([(1, "old", 1), (9, "late", 0)], [(1, "new", 1), (9, "late", 0)], [(2, "less", 1)])):
        keyed.upsert_cells_job(spark, write_changes(spark, f"{scratch_dir}/in-{number}", rows), out=out)
        assert [r.cell_value for r in read_latest(spark, out).collect()] == [rows[0][1]]


def write_links(spark, folder, links):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.table({"line_no": list(range(len(links))), "line": links}), f"{folder}/link_lines.parquet")


def test_rank_jobs_see_a_replaced_link_file(spark, scratch_dir):
    write_links(spark, scratch_dir, ["1,2", "2,1"])
    jobs = (graph.transition_weights_job, graph.pagerank_step_job, graph.pagerank_job)
    assert all(job(spark, scratch_dir).count() == 2 for job in jobs)
    write_links(spark, scratch_dir, ["1,2", "2,3", "3,1"])
    spark.catalog.refreshByPath(scratch_dir)
    assert all(job(spark, scratch_dir).count() == 3 for job in jobs)


def test_a_saved_round_is_returned_when_asked_for(spark, scratch_dir):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (1, 3)], "src BIGINT, dst BIGINT")
    state = f"{scratch_dir}/rounds"
    pagerank(edges, 5, state_dir=state)
    assert sorted(map(tuple, pagerank(edges, 3, state_dir=state).collect())) == sorted(map(tuple, pagerank(edges, 3).collect()))


def test_a_heavy_source_is_split(spark, monkeypatch):
    edges = spark.createDataFrame([(0, i) for i in range(1, 50)] + [(1, 0), (2, 0)], "src BIGINT, dst BIGINT")
    want = {r.node: round(r["rank"], 12) for r in pagerank(edges, 4).collect()}
    monkeypatch.setattr(graph_operators, "PART_LINKS", 7)
    assert {r.node: round(r["rank"], 12) for r in pagerank(edges, 4).collect()} == want
    assert graph_operators.prepare_graph(edges).links.where("src = 0").select("part").distinct().count() == 7


def test_null_fields_keep_their_place_in_text(spark, scratch_dir):
    write_delimited(spark.createDataFrame([("a", None, 3)], "x STRING, y STRING, z INT"), f"{scratch_dir}/text", "^")
    assert read_latest(spark, f"{scratch_dir}/text", fmt="text").first().value == "a^^3"


def test_range_requests_use_a_stored_call_store(spark, sf001, scratch_dir):
    store, out = f"{scratch_dir}/store", f"{scratch_dir}/ranges"
    first = calls.calls_in_range_job(spark, sf001, store, out).count()
    assert calls.calls_in_range_job(spark, sf001, store).count() == first > 0
    assert len(list_children(spark, store, "v=")) == 1
    assert read_latest(spark, f"{out}/rejects").count() == calls.call_range_rejects_job(spark, sf001).count() > 0


def rows_read(df) -> int:
    """Rows that the scan of a plan without shuffles gave to the rest of it."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_text_outputs(spark, sf001, scratch_dir):
    words = text.word_count_job(spark, sf001, out=f"{scratch_dir}/words")
    lines = read_latest(spark, f"{scratch_dir}/words", fmt="text")
    assert lines.count() == words.count()
    assert lines.filter(~F.col("value").rlike("^[^\\t]+\\t[0-9]+$")).count() == 0
    graph.normalize_ranks_job(spark, sf001, out=f"{scratch_dir}/ranks")
    ranks = read_latest(spark, f"{scratch_dir}/ranks", fmt="text")
    assert ranks.filter(~F.col("value").rlike("^[0-9]+\\t[0-9]+\\.[0-9]{6}$")).count() == 0
