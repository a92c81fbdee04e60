"""Factor models: ALS fitting, scoring with stored factors, error measures,
the reproducible train/validation split, the settings search, all-user top-k
lists and factor similarity."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.functions.ranking import top_k_per_group
from rollwise.operators.blocks import ASKED, neighbours, similar_lists, similar_pairs, top_scores, unit_vectors
from rollwise.session import ensure_checkpoint_dir

CHECKPOINT_EVERY = 2  # iterations of a fit whose shuffle files are on disk at a time


def dot(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def split_ratings(ratings: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = 0) -> DataFrame:
    """Tag each rating ``train`` or ``validation`` by a seeded hash of its ``line_no``.

    The hash depends only on the row id and the seed, so the split does not
    change with partitioning or row order.
    """
    u = (F.xxhash64(F.lit(seed), F.col("line_no")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double")
         / F.lit(float(2**63)))
    share = weights[0] / (weights[0] + weights[1])
    return ratings.select("line_no", "uid", "pid", "score",
                          F.when(u < F.lit(share), F.lit("train")).otherwise(F.lit("validation")).alias("subset"))


def als_estimator(rank: int = 10, iterations: int = 20, reg: float = 0.01, seed: int = 0):
    from pyspark.ml.recommendation import ALS
    return ALS(rank=rank, maxIter=iterations, regParam=reg, seed=seed, userCol="uid", itemCol="pid",
               ratingCol="score", coldStartStrategy="drop", nonnegative=False, implicitPrefs=False,
               checkpointInterval=CHECKPOINT_EVERY)


def fit_als(ratings: DataFrame, rank: int = 10, iterations: int = 20, reg: float = 0.01, seed: int = 0):
    """Explicit-feedback matrix factorisation of ``(uid, pid, score)`` by alternating least squares.

    Users and products are cut into as many blocks as the cluster runs tasks, ten at least. Spark deletes
    the shuffle files of earlier iterations at each checkpoint, for which it needs a checkpoint folder.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    blocks = max(10, ratings.sparkSession.sparkContext.defaultParallelism)
    return als_estimator(rank, iterations, reg, seed).setNumBlocks(blocks).fit(ratings.select("uid", "pid", "score"))


def model_factors(model) -> tuple[DataFrame, DataFrame]:
    """``(user_factors(uid, factors), item_factors(pid, factors))`` of a fitted model, as doubles."""
    users = model.userFactors.select(F.col("id").alias("uid"), F.col("features").cast("array<double>").alias("factors"))
    items = model.itemFactors.select(F.col("id").alias("pid"), F.col("features").cast("array<double>").alias("factors"))
    return users, items


def predict_scores(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """``(uid, pid, prediction)``: the dot product of stored factors; unknown users or products drop out."""
    uf = user_factors.select(F.col("uid").cast("int").alias("uid"), F.col("factors").alias("_uf"))
    itf = item_factors.select(F.col("pid").cast("int").alias("pid"), F.col("factors").alias("_if"))
    return (pairs.select("uid", "pid").join(uf, "uid").join(itf, "pid")
                 .select("uid", "pid", dot(F.col("_uf"), F.col("_if")).alias("prediction")))


def rmse(actual: DataFrame, predicted: DataFrame) -> DataFrame:
    """One row ``(rmse, n)`` over ratings joined to predictions on ``(uid, pid)``; null rmse when n is 0."""
    joined = actual.select("uid", "pid", "score").join(predicted.select("uid", "pid", "prediction"), ["uid", "pid"])
    return joined.agg(F.sqrt(F.avg(F.pow(F.col("score") - F.col("prediction"), 2))).alias("rmse"),
                      F.count(F.lit(1)).alias("n"))


def tune_als(train: DataFrame, validation: DataFrame, ranks: Sequence[int] = (10, 20, 30, 40, 50),
             regs: Sequence[float] = (0.01, 0.1, 0.5, 1.0), iterations: int = 20, seed: int = 0,
             parallelism: int = 4) -> DataFrame:
    """Validation RMSE of every (rank, reg) fit; ``is_best`` marks the lowest (ties to lower rank, reg).

    Fits are independent Spark jobs, so up to ``parallelism`` of them run at
    once from a thread pool, as Spark's own validation estimators do. Only the
    20 one-row error summaries reach the driver.
    """
    spark = train.sparkSession
    train = train.select("uid", "pid", "score").persist()
    validation = validation.select("uid", "pid", "score").persist()

    def evaluate(setting: tuple[int, float]) -> tuple[int, float, float | None]:
        rank, reg = setting
        model = fit_als(train, rank, iterations, reg, seed)
        error = F.col("score") - F.col("prediction")  # of each row: a pair may be rated more than once
        return int(rank), float(reg), model.transform(validation).agg(F.sqrt(F.avg(error * error))).first()[0]

    grid = [(r, g) for r in ranks for g in regs]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(evaluate, grid))
    train.unpersist()
    validation.unpersist()
    valid = [r for r in results if r[2] is not None]
    best = min(valid, key=lambda r: (r[2], r[0], r[1])) if valid else None
    rows = [(r[0], r[1], r[2], r == best) for r in results]
    return spark.createDataFrame(rows, "rank int, reg double, rmse double, is_best boolean")


def user_recommendations(user_factors: DataFrame, item_factors: DataFrame, k: int = 20,
                         min_score: float = 0.0, block_size: int = ASKED) -> DataFrame:
    """Every user's ``k`` best products by dot product, scores ``>= min_score``: ``(uid, pid, score, rank)``."""
    users = user_factors.select(F.col("uid").cast("int").alias("uid"), "factors")
    items = item_factors.select(F.col("pid").cast("int").alias("pid"), "factors")
    best = top_scores(users, items, "uid", "pid", k, min_score, block_size)
    return top_k_per_group(best, ["uid"], [F.desc("score"), F.asc("pid")], k).select("uid", "pid", "score", "rank")


def factor_similar(item_factors: DataFrame, threshold: float = 0.7, block_size: int = ASKED,
                   wanted: DataFrame | None = None) -> DataFrame:
    """Ordered product pairs with factor cosine ``>= threshold``: ``(pid, other_pid, sim)``; zero vectors skipped.

    With ``wanted``, a table of ``pid``, only those products are compared with the catalogue. If it also has a
    column ``most``, each gets only so many of its most similar products.
    """
    units = unit_vectors(item_factors.select(F.col("pid").cast("int").alias("pid"), "factors"), "pid")
    pairs = (similar_pairs(units, "pid", threshold, block_size) if wanted is None
             else neighbours(units, wanted, "pid", threshold, block_size))
    return pairs.select("pid", F.col("other").alias("other_pid"), "sim")


def factor_similar_lists(item_factors: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The pairs of ``factor_similar`` as one best-first list per product, ``(pid, recs)``, in order of ``pid``."""
    units = unit_vectors(item_factors.select(F.col("pid").cast("int").alias("pid"), "factors"), "pid")
    return similar_lists(units, "pid", threshold)
