"""Event-driven re-ranking in batch form, shared by the streaming jobs.

For each user: the latest-n rating list, the trigger (the user's last
arrived event), candidate products similar to the trigger that the user has
not rated, and the score

    score(c) = avg(sim * r.score) + ln(max(high, 1)) - ln(max(low, 1))

over the user's recent ratings r with ``sim(c, r.pid) > min_sim``, where high
counts ratings above ``like`` and low the rest. Everything is joins and
aggregates keyed by user, so no per-event lookups are made. Both sides of these joins grow with the
users, so they are merged; the planner, which can't tell their sizes, might collect one side
and send it to every machine.

Similarities come from a table of pairs or from a ``Catalogue`` of factor vectors.
The pairs of a catalogue grow with the square of its products, so a catalogue is
asked only for what the lists need: a user who has rated m products finds n others
among the n + m most similar, and candidates are compared with recent ratings only.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.functions.ranking import latest_per_key, rank_rows, top_k_per_group
from rollwise.operators.blocks import unit_vectors
from rollwise.operators.factors import dot, factor_similar

ARRIVAL = ["log_time", "feed_partition", "msg_offset"]


class Catalogue(NamedTuple):
    """Products with factor vectors ``(pid, factors)``, similar from a cosine of ``threshold`` on."""

    factors: DataFrame
    threshold: float = 0.7


def recent_ratings(events: DataFrame, n: int = 20) -> DataFrame:
    """Each user's ``n`` latest ratings by ``(ts, feed_partition, msg_offset)``: ``(uid, position, pid, score)``."""
    ranked = top_k_per_group(events, ["uid"], [F.desc("ts"), F.desc("feed_partition"), F.desc("msg_offset")],
                             n, "position")
    return ranked.select("uid", "position", "pid", "score")


def triggers(events: DataFrame) -> DataFrame:
    """Each user's last-arrived event by ``(log_time, feed_partition, msg_offset)``: ``(uid, pid)``."""
    return latest_per_key(events, ["uid"], ARRIVAL, ["pid"]).select("uid", "pid")


def candidate_products(trigger_rows: DataFrame, sims: DataFrame | Catalogue, rated: DataFrame, n: int = 20) -> DataFrame:
    """Neighbours of each trigger product not rated by the user, best ``n``: ``(uid, rank, pid, sim)``."""
    if isinstance(sims, Catalogue):
        owned = rated.groupBy("uid").agg(F.count(F.lit(1)).alias("owned"))
        enough = (F.max(F.coalesce("owned", F.lit(0))) + n).alias("most")
        wanted = trigger_rows.join(owned.hint("merge"), "uid", "left").groupBy("pid").agg(enough)
        sims = factor_similar(sims.factors, sims.threshold, wanted=wanted)
    neighbours = (trigger_rows.join(sims.hint("merge"), "pid")
                              .select("uid", F.col("other_pid").alias("pid"), "sim"))
    unrated = neighbours.join(rated.select("uid", "pid").distinct().hint("merge"), ["uid", "pid"], "left_anti")
    return top_k_per_group(unrated, ["uid"], [F.desc("sim"), F.asc("pid")], n).select("uid", "rank", "pid", "sim")


def _compared(candidates: DataFrame, recent: DataFrame, sims: DataFrame | Catalogue) -> DataFrame:
    """Each user's candidates beside their recent ratings: ``(uid, pid, r_pid, r_score, _sim)``, null if not similar."""
    mine = candidates.select("uid", "pid")
    latest = recent.select("uid", F.col("pid").alias("r_pid"), F.col("score").alias("r_score"))
    if isinstance(sims, Catalogue):
        units = unit_vectors(sims.factors.select(F.col("pid").cast("int").alias("pid"), "factors"), "pid")
        mine = mine.join(units.hint("merge"), "pid", "left")
        rated = units.select(F.col("pid").alias("r_pid"), F.col("unit").alias("r_unit"))
        latest = latest.join(rated.hint("merge"), "r_pid", "left")
        cosine = dot(F.col("unit"), F.col("r_unit"))
        return (mine.join(latest.hint("merge"), "uid").withColumn("_sim", cosine).withColumn(
            "_sim", F.when((F.col("_sim") >= sims.threshold) & (F.col("pid") != F.col("r_pid")), F.col("_sim"))))
    lookup = sims.select(F.col("pid").alias("r_pid"), F.col("other_pid").alias("pid"), F.col("sim").alias("_sim"))
    return mine.join(latest.hint("merge"), "uid").join(lookup.hint("merge"), ["pid", "r_pid"], "left")


def score_candidates(candidates: DataFrame, recent: DataFrame, sims: DataFrame | Catalogue,
                     min_sim: float = 0.6, like: float = 3.0) -> DataFrame:
    """Score each user's candidates against their recent ratings: ``(uid, pid, score, rank)``.

    A table of ``sims`` is looked up by the rated product, so it needs no rows for products that nobody rated lately.
    """
    with_sim = (_compared(candidates, recent, sims)
                .withColumn("_sim", F.coalesce("_sim", F.lit(0.0)))
                .filter(F.col("_sim") > min_sim))
    scored = with_sim.groupBy("uid", "pid").agg(
        F.avg(F.col("_sim") * F.col("r_score")).alias("_base"),
        F.count_if(F.col("r_score") > like).alias("_high"),
        F.count_if(F.col("r_score") <= like).alias("_low"),
    ).select("uid", "pid", (F.col("_base") + F.log(F.greatest("_high", F.lit(1)))
                            - F.log(F.greatest("_low", F.lit(1)))).alias("score"))
    return scored.select("uid", "pid", "score",
                         rank_rows(["uid"], [F.desc("score"), F.asc("pid")]).alias("rank"))
