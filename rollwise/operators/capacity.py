"""How many calls a number carries at once, to plan the lines that it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def line_capacity(party_calls: DataFrame) -> DataFrame:
    """Busiest moment and busy time of each phone and month: ``(telephone, month, peak_calls, peak_time, busy_seconds)``.

    A call occupies its phone from ``call_time`` up to, not including, its end. Calls
    are cut at midnight, so every day of a phone is swept by itself, however many calls the phone
    has in all; days then fold into months. Times are counted in seconds of the
    day as written, in no time zone.
    """
    start = F.hour("call_time") * 3600 + F.minute("call_time") * 60 + F.second("call_time")
    cut = (party_calls.filter(F.col("duration") > 0)
                      .select("telephone", F.to_date("call_time").alias("first_day"), start.alias("start"),
                              (start + F.col("duration")).cast("int").alias("end"))
                      .select("*", F.explode(F.sequence(F.lit(0), F.expr(f"int((end - 1) div {DAY})"))).alias("later"))
                      .select("telephone", F.date_add("first_day", F.col("later")).alias("day"),
                              F.greatest(F.col("start") - F.col("later") * DAY, F.lit(0)).alias("start"),
                              F.least(F.col("end") - F.col("later") * DAY, F.lit(DAY)).alias("end")))
    changes = (cut.select("telephone", "day", F.inline(F.array(
                       F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                       F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))))
                  .groupBy("telephone", "day", "at").agg(F.sum("change").alias("change")))
    in_day = Window.partitionBy("telephone", "day").orderBy("at")
    levels = changes.select("telephone", "day", "at", F.sum("change").over(in_day).alias("calls"),
                            F.lead("at").over(in_day).alias("until")).filter(F.col("calls") > 0)
    first_most = F.struct("calls", (-F.datediff("day", F.lit("1970-01-01"))).alias("day"), (-F.col("at")).alias("at"))
    months = levels.groupBy("telephone", F.date_format("day", "yyyyMM").alias("month")).agg(
        F.max(first_most).alias("peak"), F.sum(F.col("until") - F.col("at")).alias("busy_seconds"))
    peak_day = F.date_add(F.lit("1970-01-01").cast("date"), -F.col("peak.day")).cast("timestamp_ntz")
    return months.select("telephone", "month", F.col("peak.calls").alias("peak_calls"),
                         (peak_day + F.make_dt_interval(secs=-F.col("peak.at"))).alias("peak_time"), "busy_seconds")
