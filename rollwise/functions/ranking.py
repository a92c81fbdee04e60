"""Top-k and latest-row helpers expressed with windows and aggregates.

``top_k_per_group`` filters directly on a ``row_number`` so Spark plans a
``WindowGroupLimit`` before the shuffle: only k rows per group and partition
travel. ``latest_per_key`` takes the ``max`` of a struct that starts with the ordering columns, which
aggregates partially on the map side, so a hot key never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_rows(partition_by: Sequence[str], order_by: Sequence[Column]) -> Column:
    """Dense 1-based position within each group, ties broken by ``order_by`` in full."""
    return F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))


def top_k_per_group(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group, adding their 1-based ``rank_col``."""
    return (df.withColumn(rank_col, rank_rows(partition_by, order_by))
              .filter(F.col(rank_col) <= k))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                   value_cols: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order_cols``, compared in order.

    Of rows with equal ``order_cols`` the one with the greatest values is taken.
    """
    packed = F.struct(*[F.col(c) for c in [*order_cols, *value_cols]])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return agg.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [*value_cols, *order_cols]])
