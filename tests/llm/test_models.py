"""Trained operators, by their accuracy on rows that they have not seen."""

from __future__ import annotations

import zlib

from rollwise.llm import jobs
from rollwise.llm.language_id import identify_languages, train_languages
from rollwise.llm.quality_classifier import fit, score_quality, train_quality
from .helpers import SCHEMA, odd_rows


def test_quality_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.quality for r in jobs.read(spark, folder, "labels").collect()}
    rows = jobs.quality_scores_job(spark, folder).collect()
    assert len(rows) == jobs.read(spark, folder, "documents").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    held = [(r.score, r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    good, bad = [s for s, _, y in held if y], [s for s, _, y in held if not y]
    assert sum(g > b for g in good for b in bad) / len(good) / len(bad) > 0.97
    assert sum(p == y for _, p, y in held) / len(held) > 0.96


def test_quality_of_odd_rows(spark, sf001):
    odd = spark.createDataFrame(odd_rows(), SCHEMA)
    docs, labels = jobs.read(spark, sf001, "documents"), jobs.read(spark, sf001, "labels")
    scores = score_quality(odd, train_quality(docs, labels)).collect()
    assert len(scores) == len(odd_rows()) and all(0 <= r.score <= 1 for r in scores)
    assert {r.score for r in score_quality(odd, train_quality(docs, labels.limit(0))).collect()} == {0.5}
    assert not score_quality(odd.limit(0), fit([])).collect()


def test_language_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    langs = {r.doc_id: r.lang for r in jobs.read(spark, folder, "documents").collect()}
    rows = jobs.languages_job(spark, folder).collect()
    assert len(rows) == len(langs)
    held = [(r.lang_pred, langs[r.doc_id]) for r in rows if r.held_out and langs[r.doc_id]]
    assert sum(a == b for a, b in held) / len(held) > 0.97


def test_language_of_odd_rows(spark, sf001):
    odd = spark.createDataFrame(odd_rows(), SCHEMA)
    docs = jobs.read(spark, sf001, "documents")
    net = train_languages(docs, docs.doc_id.isNotNull())
    found = identify_languages(odd, net).collect()
    assert len(found) == len(odd_rows())
    assert {r.lang_pred for r in found if r.doc_id in (0, 1, 2, 11)} == {"und"}
    assert all(0 <= r.score <= 1 for r in found)
    signs = spark.createDataFrame([(1, "½ ² ①"), (2, "Ⅷ 12_")], "doc_id BIGINT, text STRING")
    assert {r.lang_pred for r in identify_languages(signs, net).collect()} == {"und"}
    assert train_languages(docs.limit(0), docs.doc_id.isNotNull()) is None
    assert {r.lang_pred for r in identify_languages(odd, None).collect()} == {"und"}
