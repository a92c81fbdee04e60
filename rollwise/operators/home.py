"""The list of products that each user is shown, put together from several recommenders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def home_lists(users: DataFrame, live: DataFrame, offline: DataFrame, popular: DataFrame, products: DataFrame,
               n: int = 20) -> DataFrame:
    """``(uid, rank, pid, source, name)``: each user's first ``n`` products of the live, offline and popular lists.

    ``live`` and ``offline`` are ``(uid, pid, rank)`` with short lists per user,
    ``popular`` is in order. A product keeps its first place only. The ``n`` most
    popular products always fill a list up, so no more of them are needed.
    """
    everyone = [row.pid for row in popular.select("pid").limit(n).collect()]
    shown = F.array(*[F.struct(F.lit(p).cast("int").alias("pid"), F.lit("popular").alias("source"))
                      for p in everyone]) if everyone else F.array().cast("array<struct<pid:int,source:string>>")
    picks = (users.select("uid").distinct().withColumn("pick", F.lit(None).cast("struct<turn:int,rank:int,pid:int>"))
             .unionByName(live.select("uid", F.struct(F.lit(0).alias("turn"), "rank", "pid").alias("pick")))
             .unionByName(offline.select("uid", F.struct(F.lit(1).alias("turn"), "rank", "pid").alias("pick")))
             .groupBy("uid").agg(F.sort_array(F.collect_list("pick")).alias("picks")))
    own = F.transform("picks", lambda p: F.struct(
        p.pid.alias("pid"), F.when(p.turn == 0, "live").otherwise("offline").alias("source")))
    lists = picks.select("uid", F.concat(own, shown).alias("items")).select("uid", F.slice(F.filter(
        "items", lambda item, i: F.array_position(F.col("items.pid"), item.pid) == i + 1), 1, n).alias("items"))
    rows = lists.select("uid", F.posexplode("items").alias("place", "item")).select(
        "uid", (F.col("place") + 1).alias("rank"), "item.pid", "item.source")
    return rows.join(products.select("pid", "name"), "pid", "left").select("uid", "rank", "pid", "source", "name")
