"""The rating history over time: folding live ratings in, and testing recommenders on what users rated next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.functions.ranking import top_k_per_group


def refresh_ratings(history: DataFrame, live: DataFrame) -> DataFrame:
    """Each user's current rating of every product: ``(uid, pid, score, ts, is_live, n_ratings)``.

    The latest ``ts`` wins, whenever it arrived. At equal times a live rating
    beats history, then the later message or line wins.
    """
    none = F.lit(0)
    rows = history.select("uid", "pid", "ts", F.lit(False).alias("is_live"), none.alias("part"),
                          F.col("line_no").alias("place"), "score").unionByName(
        live.select("uid", "pid", "ts", F.lit(True).alias("is_live"), F.col("feed_partition").alias("part"),
                    F.col("msg_offset").alias("place"), "score"))
    latest = F.max(F.struct("ts", "is_live", "part", "place", "score")).alias("latest")
    return rows.groupBy("uid", "pid").agg(latest, F.count(F.lit(1)).alias("n_ratings")).select(
        "uid", "pid", "latest.score", "latest.ts", "latest.is_live", "n_ratings")


def hide_newest(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ratings into ``(hidden, training)``.

    ``hidden`` has ``(uid, pid)`` of the product that each user with at least two
    products rated last; training lacks all of that user's ratings of it.
    """
    products = ratings.groupBy("uid", "pid").agg(F.max(F.struct("ts", "line_no")).alias("last"))
    hidden = (products.groupBy("uid").agg(F.max_by("pid", "last").alias("pid"), F.count(F.lit(1)).alias("n"))
                      .filter("n >= 2").select("uid", "pid"))
    return hidden, ratings.join(hidden, ["uid", "pid"], "left_anti")


def neighbour_ranks(hidden: DataFrame, owned: DataFrame, neighbours: DataFrame, k: int) -> DataFrame:
    """``(uid, pid, cf_rank)`` of hidden products among each user's ``k`` best neighbours of owned ones."""
    near = owned.join(neighbours, "pid").select("uid", F.col("other_pid").alias("pid"), F.round("sim", 9).alias("sim"))
    known = owned.select("uid", "pid", F.lit(None).cast("double").alias("sim"))
    candidates = (near.withColumn("own", F.lit(False)).unionByName(known.withColumn("own", F.lit(True)))
                      .groupBy("uid", "pid").agg(F.max("sim").alias("sim"), F.max("own").alias("own"))
                      .filter("NOT own"))
    best = top_k_per_group(candidates, ["uid"], [F.desc("sim"), F.asc("pid")], k, "cf_rank")
    return best.join(hidden, ["uid", "pid"], "left_semi").select("uid", "pid", "cf_rank")


def popularity_ranks(hidden: DataFrame, owned: DataFrame, training: DataFrame, k: int) -> DataFrame:
    """``(uid, pid, popular_rank)`` of hidden products among the ``k`` most rated ones that a user does not own.

    A user's list ends within the first ``k`` products plus as many as the user
    owns, so only that head of the ranking is numbered.
    """
    most_owned = owned.groupBy("uid").count().agg(F.max("count")).first()[0] or 0
    counts = training.groupBy(F.lit(0).alias("all"), "pid").agg(F.count(F.lit(1)).alias("n"))
    head = top_k_per_group(counts, ["all"], [F.desc("n"), F.asc("pid")], k + most_owned, "place")
    head = head.select("pid", "place").checkpoint()
    wanted = hidden.join(head, "pid")
    before = (owned.join(head, "pid").select("uid", F.col("place").alias("own_place"))
                   .join(wanted, "uid").filter("own_place < place").groupBy("uid").agg(F.count(F.lit(1)).alias("skipped")))
    rank = (F.col("place") - F.coalesce("skipped", F.lit(0))).cast("int")
    return (wanted.join(before, "uid", "left").select("uid", "pid", rank.alias("popular_rank"))
                  .filter(F.col("popular_rank") <= k))


def found_shares(ranks: DataFrame) -> DataFrame:
    """One row ``(users, cf_share, popular_share)``: the share of users whose hidden product each list holds."""
    users = F.count(F.lit(1))
    return ranks.agg(users.alias("users"), (F.count("cf_rank") / users).alias("cf_share"),
                     (F.count("popular_rank") / users).alias("popular_share"))
