"""Temperature readings: daily maxima, the hottest days and values of each
month, and the year-grouped sorted export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.functions.ranking import top_k_per_group


def with_date_parts(readings: DataFrame) -> DataFrame:
    return readings.select(F.year("ts").alias("year"), F.month("ts").alias("month"),
                           F.dayofmonth("ts").alias("day"), "temp")


def daily_max(readings: DataFrame) -> DataFrame:
    """Highest reading of each calendar day: ``(year, month, day, temp)``."""
    return with_date_parts(readings).groupBy("year", "month", "day").agg(F.max("temp").alias("temp"))


def monthly_top_days(readings: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` hottest distinct days of each month (ties to the earlier day)."""
    ranked = top_k_per_group(daily_max(readings), ["year", "month"], [F.desc("temp"), F.asc("day")], k)
    return ranked.select("year", "month", "rank", "day", "temp")


def monthly_top_values(readings: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` highest distinct values of each month, each with the earliest day it was read."""
    per_value = with_date_parts(readings).groupBy("year", "month", "temp").agg(F.min("day").alias("day"))
    ranked = top_k_per_group(per_value, ["year", "month"], [F.desc("temp")], k)
    return ranked.select("year", "month", "rank", "day", "temp")


def top_values_text(top: DataFrame) -> DataFrame:
    """Text form ``year-month-day TAB tempC`` with unpadded month and day."""
    return top.select(F.concat(F.col("year"), F.lit("-"), F.col("month"), F.lit("-"), F.col("day"),
                               F.lit("\t"), F.col("temp"), F.lit("C")).alias("value"))


def sort_readings(readings: DataFrame) -> DataFrame:
    """All readings, each year in one partition, ordered by date then by temperature descending."""
    parts = with_date_parts(readings)
    return (parts.repartition("year")
                 .sortWithinPartitions("year", "month", "day", F.desc("temp")))
