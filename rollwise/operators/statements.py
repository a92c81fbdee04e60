"""Monthly statements: what each phone did in a month, with names from the directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.functions.ranking import latest_per_key


def directory_names(contacts: DataFrame) -> DataFrame:
    """``(tel, name)``: the last entry of each phone, whose name may be null."""
    return latest_per_key(contacts, ["tel"], ["line_no"], ["name"]).select("tel", "name")


def monthly_statement(party_calls: DataFrame, names: DataFrame) -> DataFrame:
    """One row for each phone and month with a call: calls and seconds each way, and the top contact.

    ``top_peer`` is the peer with the most talk time over both directions, the
    lower number winning ties. Calls are first summed for each peer, so a busy
    number's month is spread over its peers. ``names`` has one row per ``tel``;
    phones that it lacks get null names.
    """
    out, seconds = F.col("is_caller") == 1, F.col("duration")
    none = F.lit(0).cast("bigint")
    peers = party_calls.groupBy("telephone", F.date_format("call_time", "yyyyMM").alias("month"), "peer").agg(
        F.count_if(out).alias("calls_out"), F.sum(F.when(out, seconds).otherwise(none)).alias("seconds_out"),
        F.count_if(~out).alias("calls_in"), F.sum(F.when(out, none).otherwise(seconds)).alias("seconds_in"))
    most = F.min(F.struct((-F.col("seconds_out") - F.col("seconds_in")).alias("less"), "peer"))
    months = peers.groupBy("telephone", "month").agg(
        *[F.sum(c).alias(c) for c in ("calls_out", "seconds_out", "calls_in", "seconds_in")],
        F.count(F.lit(1)).alias("peers"), most.peer.alias("top_peer"))
    own = names.select(F.col("tel").alias("telephone"), "name")
    other = names.select(F.col("tel").alias("top_peer"), F.col("name").alias("top_peer_name"))
    return months.join(own, "telephone", "left").join(other, "top_peer", "left").select(
        "telephone", "month", "name", "calls_out", "seconds_out", "calls_in", "seconds_in", "peers",
        "top_peer", "top_peer_name")
