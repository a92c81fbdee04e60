"""Account of every message of a topic: lost, repeated, blank, valid and bad ones per partition."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollwise.sources.calls import parse_call_lines
from rollwise.sources.catalog import parse_rating_messages
from rollwise.sources.tables import read_messages
from rollwise.streaming.common import fold_batches, read_batches, start_batches, write_batch

INTAKE_SCHEMA = ("feed_partition INT, msg_offset BIGINT, log_time TIMESTAMP_NTZ, verdict STRING, deliveries BIGINT")


def parse_calls(messages: DataFrame) -> DataFrame:
    return parse_call_lines(read_messages(messages, "line"))


def parse_ratings(messages: DataFrame) -> DataFrame:
    return parse_rating_messages(read_messages(messages, "value"))


def track_topic(messages: DataFrame, parse: Callable[[DataFrame], DataFrame], store: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Note a verdict on every message of one topic, given in the columns of a Kafka source.

    ``parse`` adds ``skip`` for blank messages and ``reason`` for bad ones. Only
    ids, times and verdicts are stored, each batch in its own place, so a
    replayed batch replaces its notes and a restart neither loses nor repeats any.
    """
    verdict = F.when(F.col("skip"), "blank").when(F.col("reason").isNull(), "valid").otherwise("bad")

    def handle(batch: DataFrame, batch_id: int) -> None:
        noted = parse(batch).groupBy("feed_partition", "msg_offset").agg(
            F.max("log_time").alias("log_time"), F.min(verdict).alias("verdict"), F.count(F.lit(1)).alias("deliveries"))
        fold_batches(messages.sparkSession, store, INTAKE_SCHEMA, batch_id, _merge_notes)
        write_batch(noted, store, batch_id)

    return start_batches(messages, handle, checkpoint, trigger)


def _merge_notes(rows: DataFrame) -> DataFrame:
    """One row for each message, from its notes in all batches."""
    return rows.groupBy("feed_partition", "msg_offset").agg(
        F.max("log_time").alias("log_time"), F.min("verdict").alias("verdict"), F.sum("deliveries").alias("deliveries"),
        F.max("batch_id").alias("batch_id"))


def read_intake(spark: SparkSession, topic: str, store: str) -> DataFrame:
    """One row for each partition of a topic, over all its messages so far.

    Deliveries with the same offset are one message; ``repeats`` counts those
    beyond the first, ``missing`` the offsets between the first and the last
    that never came.
    """
    messages = _merge_notes(read_batches(spark, store, INTAKE_SCHEMA))
    count = F.count(F.lit(1))
    first, last = F.min("msg_offset"), F.max("msg_offset")
    return messages.groupBy(F.lit(topic).alias("topic"), "feed_partition").agg(
        first.alias("first_offset"), last.alias("last_offset"), count.alias("messages"),
        (F.sum("deliveries") - count).alias("repeats"), (last - first + 1 - count).alias("missing"),
        *[F.count_if(F.col("verdict") == v).alias(v) for v in ("blank", "valid", "bad")],
        F.max("log_time").alias("last_time"))
