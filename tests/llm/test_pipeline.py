"""The corpus pipeline keeps clean documents and the shape of the table between its stages."""

from __future__ import annotations

import corpus_pipeline
from rollwise.llm import jobs
from .helpers import prose


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = jobs.read(spark, sf001, "documents")
    stages = corpus_pipeline.STAGES
    assert [name for name, _ in stages] == [
        "quality classifier", "near-duplicates", "repeated passages", "benchmark leaks", "piece encoding"]
    before = docs.count()
    for _, stage in stages[:-1]:
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        assert 0.7 * before < docs.count() <= before
        before = docs.count()
    assert stages[-1][1](spark, docs, sf001).count() == before


def test_one_row_of_each_near_duplicate_group_is_kept(spark, sf001):
    long, other, third = prose(1, 80), prose(2, 80), prose(3, 80)
    rows = [(7, long, "en", "a"), (7, long, "en", "a"), (7, long, None, "en"), (7, long, "en", None), (9, long, "en", "a"),
            (None, long, "en", "a"), (None, other, "en", "a"), (None, third, "en", "a"), (None, third, "en", "a"),
            (3, None, None, None), (3, None, None, None), (None, "", "en", "a")]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows],
                                 "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf001)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(7, long), (None, other), (None, third), (3, None)], key=str)
    left = corpus_pipeline.drop_repeated_passages(spark, kept, sf001).where("text IS NOT NULL").collect()
    assert {r.text for r in left} == {long, other, third}


def test_leaks_are_judged_by_row(spark, sf001):
    leak = max((r.text for r in jobs.read(spark, sf001, "benchmark").collect()), key=len)
    clean = prose(5, 90)
    rows = [(None, f"{prose(4, 9)} {leak}"), (1, leak), (1, clean), (None, clean), (2, None), (2, None)]
    docs = spark.createDataFrame([(i, t, "en", "a", 5, "more") for i, t in rows],
                                 "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, key STRING")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, sf001).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted([(1, clean), (None, clean), (2, None), (2, None)], key=str)


def test_stages_take_an_empty_table(spark, sf001):
    docs = jobs.read(spark, sf001, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert not stage(spark, docs, sf001).collect()
