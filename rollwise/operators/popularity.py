"""Rating statistics: all-time popularity, mean scores and monthly popularity.

All three are combinable aggregates, so best-selling products are pre-counted
in every map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def popular_products(ratings: DataFrame) -> DataFrame:
    """Rating rows per product, most rated first (ties by pid): ``(pid, count)``."""
    return (ratings.groupBy("pid").agg(F.count(F.lit(1)).alias("count"))
                   .orderBy(F.desc("count"), F.asc("pid")))


def average_scores(ratings: DataFrame) -> DataFrame:
    """Mean score per product, highest first (ties by pid): ``(pid, avg_score)``."""
    return (ratings.groupBy("pid").agg(F.avg("score").alias("avg_score"))
                   .orderBy(F.desc("avg_score"), F.asc("pid")))


def monthly_popular(ratings: DataFrame) -> DataFrame:
    """Ratings per product and calendar month: ``(pid, count, date)`` with ``date`` as the number yyyyMM."""
    month = F.date_format("ts", "yyyyMM").cast("bigint")
    return (ratings.groupBy("pid", month.alias("date")).agg(F.count(F.lit(1)).alias("count"))
                   .select("pid", "count", "date")
                   .orderBy(F.desc("date"), F.desc("count"), F.asc("pid")))
