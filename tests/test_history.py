"""Hand-worked cases of the jobs on the rating history, the home lists and the monthly statements."""

from __future__ import annotations

from datetime import datetime

from rollwise.operators.history import found_shares, hide_newest, refresh_ratings
from rollwise.operators.home import home_lists
from rollwise.operators.statements import directory_names, monthly_statement


def _day(n):
    return datetime(2026, 1, n)


def test_latest_rating_wins_and_live_wins_ties(spark):
    history = spark.createDataFrame([(1, 1, 10, 2.0, _day(5)), (2, 1, 11, 3.0, _day(5)), (3, 1, 11, 4.0, _day(5))],
                                    "line_no BIGINT, uid INT, pid INT, score DOUBLE, ts TIMESTAMP_NTZ")
    live = spark.createDataFrame([(0, 1, 1, 10, 5.0, _day(5)), (0, 2, 1, 11, 1.0, _day(4))],
                                 "feed_partition INT, msg_offset BIGINT, uid INT, pid INT, score DOUBLE, ts TIMESTAMP_NTZ")
    rows = {tuple(r) for r in refresh_ratings(history, live).collect()}
    assert rows == {(1, 10, 5.0, _day(5), True, 2), (1, 11, 4.0, _day(5), False, 3)}


def test_all_ratings_of_the_newest_product_are_hidden(spark):
    ratings = spark.createDataFrame([(1, 1, 10, _day(1)), (2, 1, 11, _day(2)), (3, 1, 10, _day(3)), (4, 2, 10, _day(1))],
                                    "line_no BIGINT, uid INT, pid INT, ts TIMESTAMP_NTZ")
    hidden, training = hide_newest(ratings)
    assert [tuple(r) for r in hidden.collect()] == [(1, 10)]
    assert {r.line_no for r in training.collect()} == {2, 4}


def test_found_shares(spark):
    ranks = spark.createDataFrame([(1, 3, None), (2, None, None)], "uid INT, cf_rank INT, popular_rank INT")
    assert tuple(found_shares(ranks).first()) == (2, 0.5, 0.0)


def test_home_lists_keep_first_places_and_fill_up(spark):
    users = spark.createDataFrame([(1,), (1,), (2,)], "uid INT")
    live = spark.createDataFrame([(1, 10, 2), (1, 11, 1)], "uid INT, pid INT, rank INT")
    offline = spark.createDataFrame([(1, 10, 1), (1, 12, 2)], "uid INT, pid INT, rank INT")
    popular = spark.createDataFrame([(12,), (13,), (14,), (15,)], "pid INT").coalesce(1)
    products = spark.createDataFrame([(11, "mug")], "pid INT, name STRING")
    rows = sorted(tuple(r) for r in home_lists(users, live, offline, popular, products, 4).collect())
    assert rows == [
        (1, 1, 11, "live", "mug"), (1, 2, 10, "live", None), (1, 3, 12, "offline", None), (1, 4, 13, "popular", None),
        (2, 1, 12, "popular", None), (2, 2, 13, "popular", None), (2, 3, 14, "popular", None),
        (2, 4, 15, "popular", None)]


def test_statement_counts_self_calls_both_ways(spark):
    calls = spark.createDataFrame([("1", "1", _day(1), 5, 1), ("1", "1", _day(1), 5, 0), ("1", "2", _day(2), 10, 1)],
                                  "telephone STRING, peer STRING, call_time TIMESTAMP_NTZ, duration BIGINT, is_caller INT")
    contacts = spark.createDataFrame([(1, "1", "Old"), (2, "1", None)], "line_no BIGINT, tel STRING, name STRING")
    rows = [tuple(r) for r in monthly_statement(calls, directory_names(contacts)).collect()]
    assert rows == [("1", "202601", None, 2, 15, 1, 5, 2, "1", None)]
