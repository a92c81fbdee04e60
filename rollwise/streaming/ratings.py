"""Streaming rating jobs: typed rating events, per-user recent lists kept in
Spark state, and the live re-ranker that republishes a user's list whenever
they rate something."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from rollwise.operators.live import Catalogue, candidate_products, recent_ratings, score_candidates, triggers
from rollwise.operators.nesting import REC_TYPE, nest_recommendations
from rollwise.sources.catalog import FEED_ID, RATING_EVENT_COLUMNS, parse_rating_messages
from rollwise.sources.sinks import replace_table
from rollwise.streaming.common import (
    fold_batches, read_batches, read_stream, resolve_latest, start_batches, write_batch,
)

EVENT_SCHEMA = ("feed_partition INT, msg_offset BIGINT, log_time TIMESTAMP_NTZ, uid INT, pid INT, "
                "score DOUBLE, ts TIMESTAMP_NTZ, user_bucket INT")
LISTS_SCHEMA = f"uid INT, recs {REC_TYPE}"
RECENT_SCHEMA = "uid INT, recent array<struct<pid:int,score:double>>"
# Stored events are partitioned by a hash of the user, so a batch reads only its users' buckets.
USER_BUCKETS = 64


def _with_user_bucket(events: DataFrame) -> DataFrame:
    return events.withColumn("user_bucket", F.pmod(F.xxhash64("uid"), F.lit(USER_BUCKETS)).cast("int"))


def rating_events(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a (streaming) feed into valid typed events and bad messages with a reason."""
    parsed = parse_rating_messages(feed).filter(~F.col("skip"))
    good = parsed.filter(F.col("reason").isNull()).select(*RATING_EVENT_COLUMNS)
    bad = parsed.filter(F.col("reason").isNotNull()).select(*FEED_ID, "log_time", "value", "reason")
    return good, bad


def _batch_events(batch: DataFrame, quarantine: str, batch_id: int) -> DataFrame:
    good, bad = rating_events(batch)
    write_batch(bad.dropDuplicates(FEED_ID), quarantine, batch_id)
    return good.dropDuplicates(FEED_ID)


def store_rating_events(feed: DataFrame, events: str, quarantine: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Persist valid events (one row per message per batch) and quarantine bad ones."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        fold_batches(batch.sparkSession, events, EVENT_SCHEMA, batch_id,
                     lambda rows: rows.dropDuplicates(FEED_ID), ("user_bucket",))
        write_batch(_with_user_bucket(_batch_events(batch, quarantine, batch_id)), events, batch_id, ("user_bucket",))

    return start_batches(feed, handle, checkpoint, trigger)


def read_events(spark: SparkSession, events: str, before: int | None = None,
                buckets: list[int] | None = None) -> DataFrame:
    """Stored events, each message once even if delivered in several batches.

    ``buckets`` limits the read to those user buckets (a partition filter).
    """
    rows = read_batches(spark, events, EVENT_SCHEMA, before)
    if buckets is not None:
        rows = rows.filter(F.col("user_bucket").isin(buckets))
    return rows.drop("batch_id", "user_bucket").dropDuplicates(FEED_ID)


def track_recent_ratings(events: DataFrame, n: int = 20) -> DataFrame:
    """Per-user state holding the ``n`` latest ratings by ``(ts, feed_partition, msg_offset)``.

    Late events slot in by event time; a redelivered message is recognised by
    its id and not added twice. Emits ``(uid, recent)`` for users whose list
    changed in the batch (update mode).
    """
    state_schema = ("ts ARRAY<BIGINT>, fp ARRAY<INT>, off ARRAY<BIGINT>, pid ARRAY<INT>, score ARRAY<DOUBLE>")
    keyed = events.select("uid", "pid", "score", "ts", "feed_partition", "msg_offset")

    def update(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        cols = ["ts_us", "feed_partition", "msg_offset", "pid", "score"]
        # Times have no zone, so they are counted as they are written, whatever the session's zone.
        frames = [b.assign(ts_us=b["ts"].astype("datetime64[us]").astype("int64"))[cols] for b in batches]
        before = None
        if state.exists:
            ts, fp, off, pid, score = state.get
            before = list(zip(fp, off))
            frames.append(pd.DataFrame({"ts_us": ts, "feed_partition": fp, "msg_offset": off,
                                        "pid": pid, "score": score}))
        merged = (pd.concat(frames, ignore_index=True)
                    .drop_duplicates(["feed_partition", "msg_offset"])
                    .sort_values(["ts_us", "feed_partition", "msg_offset"], ascending=False)
                    .head(n))
        if before == list(zip(merged["feed_partition"], merged["msg_offset"])):
            return
        state.update((merged["ts_us"].astype("int64").tolist(), merged["feed_partition"].astype("int32").tolist(),
                      merged["msg_offset"].astype("int64").tolist(), merged["pid"].astype("int32").tolist(),
                      merged["score"].astype("float64").tolist()))
        recent = [{"pid": int(p), "score": float(s)} for p, s in zip(merged["pid"], merged["score"])]
        yield pd.DataFrame({"uid": [int(key[0])], "recent": [recent]})

    return keyed.groupBy("uid").applyInPandasWithState(
        update, RECENT_SCHEMA, state_schema, "update", GroupStateTimeout.NoTimeout)


def _newest_recent(rows: DataFrame) -> DataFrame:
    return resolve_latest(rows, ["uid"], ["batch_id"], ["recent"])


def write_recent_lists(recent: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store each batch's changed recent lists in its own partition."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        fold_batches(batch.sparkSession, out, RECENT_SCHEMA, batch_id, _newest_recent)
        write_batch(batch, out, batch_id)

    writer = (recent.writeStream.outputMode("update").foreachBatch(handle)
                    .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "2 seconds"})))
    return writer.start()


def read_recent_lists(spark: SparkSession, out: str) -> DataFrame:
    """Each user's newest recent list."""
    return _newest_recent(read_batches(spark, out, RECENT_SCHEMA)).select("uid", "recent")


def recommend_batch(batch_events: DataFrame, arrived: DataFrame, ratings: DataFrame, sims: DataFrame | Catalogue,
                    n_recent: int = 20, n_candidates: int = 20, min_sim: float = 0.6,
                    like: float = 3.0) -> tuple[DataFrame, DataFrame]:
    """Lists for the users of one batch: ``(scored rows, nested lists incl. empty ones)``.

    Every user with an event in the batch is re-ranked. The trigger is the
    user's last-arriving event by ``(log_time, feed_partition, msg_offset)``
    among all events received so far, which is the batch's last event for a
    feed delivered in order, and stays right when an old message is
    redelivered late. Recent ratings and the rated set also include every
    event that has arrived so far.
    """
    users = batch_events.select("uid").distinct().hint("merge")
    mine = arrived.join(users, "uid", "left_semi")
    rated = ratings.select("uid", "pid").join(users, "uid", "left_semi").unionByName(mine.select("uid", "pid"))
    cands = candidate_products(triggers(mine), sims, rated, n_candidates)
    scored = score_candidates(cands, recent_ratings(mine, n_recent), sims, min_sim, like)
    return scored, nest_recommendations(scored, "uid", "pid", "score", keys=users)


def _user_histories(feed: DataFrame, rated: DataFrame) -> DataFrame:
    """Each user's live events and earlier rated products so far, kept in Spark's state under the user.

    ``last`` is the time of the batch that brought the user's last event and ``now`` that of
    the current one. Bad messages are keys of their own.
    """
    parsed = parse_rating_messages(feed).filter(~F.col("skip"))
    bad = F.col("reason").isNotNull()
    event = F.struct(*[c for c in RATING_EVENT_COLUMNS if c != "uid"])
    live = parsed.select(F.when(~bad, F.col("uid")).alias("uid"), F.when(~bad, event).alias("event"),
                         F.when(bad, F.struct(*FEED_ID, "log_time", "value", "reason")).alias("bad"),
                         F.lit(None).cast("int").alias("rated"), F.current_timestamp().alias("seen"))
    rows = live.unionByName(rated.select("uid", F.col("pid").alias("rated")), allowMissingColumns=True)
    return (rows.groupBy("uid", "bad").agg(F.collect_set("event").alias("events"), F.collect_set("rated").alias("rated"),
                                           F.max("seen").alias("last"), F.min("seen").alias("first"))
                .withColumn("now", F.current_timestamp()))


def stream_recommendations(feed: DataFrame, ratings: DataFrame, sims: DataFrame | Catalogue, history: str, lists: str,
                           quarantine: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Every trigger interval, recompute and publish the list of each user who rated something.

    Streaming state holds what each user has rated. It starts from ``ratings``, which the first run
    stores under ``history`` and streams into the state, and grows with the
    feed, so a batch reads neither that table nor earlier events. ``sims``, the similarity
    table or the catalogue that similarities are worked out from, is read in each
    batch (load it once, before starting). Each batch stores its users' lists in its own folder.
    """
    spark = ratings.sparkSession
    start = replace_table(ratings.select("uid", "pid").distinct(), history, label="start")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fold_batches(batch.sparkSession, lists, LISTS_SCHEMA, batch_id, _newest_lists)
        batch = batch.filter("last = now").persist()
        write_batch(batch.filter("bad IS NOT NULL AND first = now").select("bad.*"), quarantine, batch_id)
        users = batch.filter("bad IS NULL")
        arrived = users.select("uid", F.inline("events"))
        rated = users.select("uid", F.explode("rated").alias("pid"))
        _, nested = recommend_batch(users, arrived, rated, sims)
        write_batch(nested, lists, batch_id)
        batch.unpersist()

    known = read_stream(spark, start, "uid INT, pid INT")
    return start_batches(_user_histories(feed, known), handle, checkpoint, trigger, output_mode="update")


def _newest_lists(rows: DataFrame) -> DataFrame:
    return resolve_latest(rows, ["uid"], ["batch_id"], ["recs"])


def read_latest_lists(spark: SparkSession, lists: str) -> DataFrame:
    """Every user's newest published list (possibly empty)."""
    return _newest_lists(read_batches(spark, lists, LISTS_SCHEMA)).select("uid", "recs")


def compact_lists(spark: SparkSession, lists: str, new_path: str) -> DataFrame:
    """Publish the resolved lists as a new compact table version under ``new_path``."""
    return spark.read.parquet(replace_table(read_latest_lists(spark, lists), new_path, cluster_by=["uid"]))


def lists_as_rows(lists: DataFrame) -> DataFrame:
    """Published lists as ``(uid, pid, score, rank)`` rows; empty lists give none."""
    return lists.select("uid", F.posexplode("recs").alias("_pos", "_r")).select(
        "uid", F.col("_r.pid").alias("pid"), F.col("_r.score").alias("score"),
        (F.col("_pos") + 1).cast("int").alias("rank"))
