"""Small hand-built inputs with hand-worked answers, one group per workload.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollwise.functions.hashing import java_string_hash, salt_bucket
from rollwise.operators import keyed as K
from rollwise.operators import text as T
from rollwise.operators.capacity import line_capacity
from rollwise.operators.live import candidate_products, recent_ratings, score_candidates, triggers
from rollwise.operators.tfidf import cosine_above, tag_tfidf_exact
from rollwise.sources.catalog import load_products, load_ratings

A, B, Cc = "10000000001", "10000000002", "10000000003"
FEED = "msg_offset bigint, feed_partition int, log_time timestamp_ntz, line string"


def _t(s: str) -> dt.datetime:
    return dt.datetime.strptime(s, "%Y%m%d%H%M%S")


@pytest.fixture()
def call_feed(spark):
    rows = [
        (1, 0, _t("20261201000001"), f"{A}\t{B}\t20190131235959\t0050"),
        (2, 0, _t("20261201000002"), f"{A}\t{B}\t20190131235959\t0060"),
        (3, 0, _t("20261201000003"), f"{B}\t{A}\t20190201000000\t0030"),
        (4, 0, _t("20261201000004"), f"{Cc}\t{Cc}\t20200101120000\t0005"),
        (4, 0, _t("20261201000004"), f"{Cc}\t{Cc}\t20200101120000\t0005"),   # delivered twice
        (5, 0, _t("20261201000005"), "   "),                                  # blank
        (6, 0, _t("20261201000006"), f"{A}\t{B}\t20191301000000\t0010"),      # month 13
        (7, 0, _t("20261201000007"), f"{A}\t{B}\t20190131235959\t12x4"),      # bad re-send
        (8, 0, _t("20261201000008"), f"{A}\t{B}\t20190131235959"),            # three fields
        (9, 0, _t("20261201000009"), f"{A}\t{B}\t20190230000000\t0001\r"),    # 30 February
    ]
    return spark.createDataFrame(rows, FEED)


def test_string_hash_and_short_phones(spark):
    df = spark.createDataFrame([("Aa", "x"), ("BB", "x"), ("", "x"), ("123", "201901")], "s string, m string")
    got = df.select(java_string_hash(F.col("s")).alias("h"), salt_bucket(F.col("s"), F.col("m")).alias("b")).collect()
    assert [g.h for g in got] == [2112, 2112, 0, 48690]
    assert got[3].b == 0


CELLS = "seq bigint, row_key string, family string, qualifier string, cell_value string, ts timestamp_ntz, op string"


def _changes(spark):
    t = dt.datetime(2026, 12, 1)
    rows = [(1, "r1", "cf", "a", "1", t, "put"), (2, "r1", "cf", "b", "2", t, "put"),
            (3, "r1", "cf", "a", "3", t, "put"), (4, "r2", "cf", "a", "4", t, "put"),
            (5, "r2", None, None, None, t, "get"), (6, "r2", None, None, None, t, "delete_row"),
            (7, "r2", "cf", "b", "5", t, "put"), (8, "r3", None, None, None, t, "get"),
            (9, "r1", None, None, None, t, "get"),
            (10, "r1", "cf", "a", "old", t - dt.timedelta(days=1), "put")]   # late put with an older time
    return spark.createDataFrame(rows, CELLS)


def test_cells_put_delete_get(spark):
    changes = _changes(spark)
    cells = {(r.row_key, r.qualifier): r.cell_value for r in K.apply_cell_changes(changes).collect()}
    assert cells == {("r1", "a"): "3", ("r1", "b"): "2", ("r2", "b"): "5"}
    keys = changes.filter(F.col("op") == "get").select("row_key")
    got = {(r.row_key, r.qualifier) for r in K.lookup_rows(K.apply_cell_changes(changes), keys).collect()}
    assert got == {("r1", "a"), ("r1", "b"), ("r2", "b")}
    view = {r.row_key: (dict(r.cells), r.n_cells) for r in K.cell_row_view(K.apply_cell_changes(changes)).collect()}
    assert view["r1"] == ({"cf:a": "3", "cf:b": "2"}, 2)
    replay = {(r.get_seq, r.qualifier, r.cell_value) for r in K.replay_cell_calls(changes).collect()}
    assert replay == {(5, "a", "4"), (9, "a", "3"), (9, "b", "2")}


def test_word_counts(spark):
    lines = spark.createDataFrame([("Map-Reduce isn’t map_reduce; café “MAP” 42",), (None,)], "line string")
    wc = {r.word: r["count"] for r in T.word_count(lines).collect()}
    assert wc == {"map": 3, "reduce": 2, "isn": 1, "t": 1, "café": 1, "42": 1}
    ascii_wc = {r.word: r["count"] for r in T.word_count_ascii(lines).collect()}
    assert ascii_wc == {"map": 2, "map-reduce": 1, "isn": 1, "t": 1, "reduce": 1, "caf": 1, "42": 1}
    kelvin = spark.createDataFrame([("Kelvin -- x",)], "line string")
    assert {r.word for r in T.word_count(kelvin).collect()} == {"kelvin", "x"}
    assert {r.word for r in T.word_count_ascii(kelvin).collect()} == {"elvin", "--", "x"}


def test_top_words_ties_by_word(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1)], "word string, count bigint")
    assert [(r["rank"], r.word) for r in T.top_words(counts, 2).collect()] == [(1, "a"), (2, "b")]


def _edges(spark, pairs):
    return spark.createDataFrame(list(enumerate(f"{s},{d}" for s, d in pairs)), "line_no bigint, line string")


def _ranks(df):
    return [round(r["rank"], 6) for r in df.orderBy("node").collect()]


RATINGS = [(1, 10, 5.0), (1, 20, 3.0), (2, 10, 4.0), (2, 20, 2.0), (2, 30, 5.0), (3, 10, 3.0), (4, 40, 1.0)]


def _ratings(spark, rows=RATINGS):
    lines = [(i, f"{u},{p},{s},1600000000") for i, (u, p, s) in enumerate(rows)]
    return load_ratings(spark.createDataFrame(lines, "line_no bigint, line string")).rows


def test_tag_similarity(spark):
    lines = [(i, f"{pid}^name^1^v^url^cat^{tags}") for i, (pid, tags) in enumerate(
        [(1, "steel|mug|blue"), (2, "steel|mug|red"), (3, "wool|hat|red"), (4, "Wool|HAT|red")])]
    products = load_products(spark.createDataFrame(lines, "line_no bigint, line string")).rows
    sims = {(r.pid, r.other_pid): round(r.sim, 6) for r in cosine_above(tag_tfidf_exact(products), 0.4).collect()}
    assert sims == {(1, 2): 0.591554, (2, 1): 0.591554, (3, 4): 1.0, (4, 3): 1.0}


def test_live_scoring(spark):
    t0 = dt.datetime(2026, 12, 1)
    ev = spark.createDataFrame(
        [(0, 1, t0 + dt.timedelta(seconds=i), 9, p, s, t0 + dt.timedelta(seconds=i))
         for i, (p, s) in enumerate([(3, 2.0), (2, 4.0), (1, 5.0)])],
        "feed_partition int, msg_offset bigint, log_time timestamp_ntz, uid int, pid int, score double, "
        "ts timestamp_ntz")
    ev = ev.withColumn("msg_offset", F.unix_seconds(F.col("ts").cast("timestamp")).cast("bigint"))
    pairs = {(1, 2): 0.99, (1, 7): 0.9, (2, 7): 0.8, (3, 7): 0.7, (1, 8): 0.75, (3, 8): 0.95}
    sims = spark.createDataFrame([(a, b, s) for (a, b), s in pairs.items()] + [(b, a, s) for (a, b), s in pairs.items()],
                                 "pid int, other_pid int, sim double")
    cands = candidate_products(triggers(ev), sims, ev.select("uid", "pid"), 20)
    assert {r.pid for r in cands.collect()} == {7, 8}
    scored = {r.pid: round(r.score, 6) for r in score_candidates(cands, recent_ratings(ev, 20), sims).collect()}
    assert scored == {7: 3.726481, 8: 2.825}


def test_als_recovers_planted_low_rank_matrix(spark):
    from rollwise.operators.factors import fit_als, predict_scores, model_factors, rmse
    rng = np.random.default_rng(3)
    u, v = rng.normal(size=(60, 3)), rng.normal(size=(40, 3))
    rows = [(i, j, float(u[i] @ v[j])) for i in range(60) for j in range(40) if rng.random() < 0.6]
    ratings = spark.createDataFrame(rows, "uid int, pid int, score double")
    model = fit_als(ratings, rank=3, iterations=20, reg=0.001)
    users, items = model_factors(model)
    err = rmse(ratings, predict_scores(ratings, users, items)).first()
    spread = float(np.std([r[2] for r in rows]))
    assert err.n == len(rows) and err.rmse < 0.1 * spread


def test_split_is_reproducible_and_partition_independent(spark):
    from rollwise.operators.factors import split_ratings
    lines = spark.range(0, 20000).select(F.col("id").alias("line_no"),
                                         F.concat_ws(",", F.col("id") % 97, F.col("id") % 89, F.lit("4"),
                                                     F.lit("1600000000")).alias("line"))
    ratings = load_ratings(lines).rows
    a = {r.line_no: r.subset for r in split_ratings(ratings).collect()}
    b = {r.line_no: r.subset for r in split_ratings(ratings.repartition(7).orderBy(F.rand(1))).collect()}
    assert a == b
    share = sum(v == "validation" for v in a.values()) / len(a)
    assert abs(share - 0.2) < 0.01


def test_replay_carries_writes_across_time_buckets(spark):
    t = dt.datetime(2026, 12, 1)
    m = dt.timedelta(minutes=1)
    rows = [(1, "r", "cf", "a", "1", t, "put"),
            (2, "r", None, None, None, t + 2 * m, "get"),          # sees a=1 from an earlier minute
            (3, "r", None, None, None, t + 3 * m, "delete_row"),
            (4, "r", None, None, None, t + 4 * m, "get"),          # sees nothing
            (5, "r", "cf", "b", "2", t + 5 * m, "put"),
            (6, "r", None, None, None, t + 9 * m, "get"),          # sees b=2 only
            (7, "r", "cf", "a", "3", t + 9 * m, "put"),            # same minute, after the get
            (8, "r", None, None, None, t + 20 * m, "get")]         # sees a=3 and b=2
    got = {(r.get_seq, r.qualifier, r.cell_value) for r in K.replay_cell_calls(spark.createDataFrame(rows, CELLS)).collect()}
    assert got == {(2, "a", "1"), (6, "b", "2"), (8, "a", "3"), (8, "b", "2")}


def test_line_capacity_over_midnight_and_month_end(spark):
    rows = [(A, _t("20190131233000"), 3600), (A, _t("20190131235900"), 60), (A, _t("20190201000000"), 10),
            (A, _t("20190201003000"), 5), (B, _t("20190105100000"), 0), (B, _t("20190105100000"), 7), (B, _t("20190105100007"), 7)]
    found = line_capacity(spark.createDataFrame(rows, "telephone string, call_time timestamp_ntz, duration bigint"))
    assert sorted(map(tuple, found.collect())) == [
        (A, "201901", 2, _t("20190131235900"), 1800),
        (A, "201902", 2, _t("20190201000000"), 1805),
        (B, "201901", 1, _t("20190105100000"), 14)]


def test_cell_history_gives_every_earlier_state(spark):
    cell, other = ("r", "f", "q"), ("r", "f", "other")
    rows = [(1, "put", *cell, "a", _t("20240101100000")), (2, "put", *cell, "a", _t("20240101100030")),
            (3, "delete_row", "r", None, None, None, _t("20240101120000")), (4, "put", *other, None, _t("20240101110000")),
            (5, "put", *cell, "b", _t("20240102000000")), (6, "get", *cell, None, _t("20240103000000")),
            (7, "put", "r", None, "q", "x", _t("20240103000000"))]
    changes = spark.createDataFrame(
        rows, "seq bigint, op string, row_key string, family string, qualifier string, cell_value string, ts timestamp_ntz")
    history = K.cell_history(changes)
    ends = {r.seq: (r.valid_to, r.ended_by) for r in history.collect()}
    deleted = (_t("20240101120000"), "delete_row")
    assert ends == {1: (_t("20240101100030"), "put"), 2: deleted, 4: deleted, 5: (None, None)}
    for moment in (row[-1] for row in rows):
        until = changes.filter(F.col("ts") <= F.lit(moment))
        want = sorted(map(str, K.apply_cell_changes(until, keep_seq=True).select("seq", "cell_value").collect()))
        at = K.cells_at(history, F.lit(moment).cast("timestamp_ntz"))
        assert sorted(map(str, at.select("seq", "cell_value").collect())) == want
