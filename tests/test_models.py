"""Fitted-model jobs meet their quality bar on the sf0.01 tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from rollwise.operators.factors import als_estimator, factor_similar
from rollwise.plans import recommend
from rollwise.sources.tables import read_table


def test_fit_als_beats_the_global_mean(spark, sf001):
    ratings = recommend.load_ratings_job(spark, sf001)
    preds = recommend.fit_als_job(spark, sf001)
    joined = ratings.join(preds, ["uid", "pid"])
    assert joined.count() == ratings.count()
    mean = ratings.agg(F.avg("score")).first()[0]
    model_rmse, base_rmse = joined.agg(
        F.sqrt(F.avg(F.pow(F.col("score") - F.col("prediction"), 2))),
        F.sqrt(F.avg(F.pow(F.col("score") - F.lit(mean), 2)))).first()
    assert model_rmse <= 0.8 * base_rmse


def test_tune_als_marks_one_best_setting(spark, sf0001):
    grid = recommend.tune_als_job(spark, sf0001).collect()
    assert len(grid) == 20 and sum(r.is_best for r in grid) == 1
    best = min((r for r in grid if r.rmse is not None), key=lambda r: (r.rmse, r["rank"], r.reg))
    assert best.is_best


def test_a_fit_keeps_shuffle_files_of_few_iterations(spark):
    assert als_estimator().getCheckpointInterval() <= 2 < als_estimator().getMaxIter()


def test_wanted_products_have_the_neighbours_of_the_full_comparison(spark, sf0001):
    factors = read_table(spark, sf0001, "item_factors")
    wanted = factors.where("pid % 7 = 0").select("pid")
    full = factor_similar(factors).join(wanted, "pid", "left_semi")
    want = {(r.pid, r.other_pid): round(r.sim, 9) for r in full.collect()}
    got = {(r.pid, r.other_pid): round(r.sim, 9) for r in factor_similar(factors, block_size=64, wanted=wanted).collect()}
    assert want and got == want
