"""Typed scans of the raw input tables.

Every raw table is read with a declared schema, never an inferred one, and
callers name the columns they need so Parquet reads only those.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Declared DDL schemas of the raw input tables.
RAW_SCHEMAS: dict[str, str] = {
    "call_feed": (
        "msg_offset BIGINT, feed_partition INT, log_time TIMESTAMP_NTZ, line STRING"),
    "phone_book": ("line_no BIGINT, line STRING"),
    "call_ranges": (
        "req_id BIGINT, telephone STRING, start_month STRING, end_month STRING"),
    "reading_lines": ("line_no BIGINT, source_file STRING, line STRING"),
    "text_lines": ("line_no BIGINT, source_file STRING, line STRING"),
    "link_lines": ("line_no BIGINT, line STRING"),
    "rank_lines": ("line_no BIGINT, line STRING"),
    "product_lines": ("line_no BIGINT, line STRING"),
    "rating_lines": ("line_no BIGINT, line STRING"),
    "rating_feed": (
        "msg_offset BIGINT, feed_partition INT, log_time TIMESTAMP_NTZ, value STRING"),
    "item_factors": ("pid BIGINT, factors ARRAY<DOUBLE>"),
    "user_factors": ("uid BIGINT, factors ARRAY<DOUBLE>"),
    "cell_changes": (
        "seq BIGINT, row_key STRING, family STRING, qualifier STRING, cell_value STRING, "
        "ts TIMESTAMP_NTZ, op STRING"),
}


class Loaded(NamedTuple):
    """Result of a loader: the typed rows and the quarantined bad lines."""

    rows: DataFrame
    rejects: DataFrame


def line_id(lines: DataFrame) -> list[str]:
    """Columns that say where a line comes from: its number, and its source where the table names one."""
    return [c for c in ("line_no", "source_file") if c in lines.columns]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: Sequence[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Scan table ``name`` of ``tables_dir`` with its declared schema, optionally only ``columns``."""
    reader = spark.read.format(fmt)
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    df = reader.load(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Scan text files or folders by line as the loaders take them: ``(line_no, source_file, line)``.

    ``line_no`` is unique and rises within each file; it is not a count.
    """
    return spark.read.text(paths if isinstance(paths, str) else list(paths)).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("_metadata.file_path").alias("source_file"),
        F.col("value").alias("line"))


def number_lines(spark: SparkSession, path: str, store: str) -> DataFrame:
    """Lines of the text files under ``path/source_file=<source>/``, numbered from 1: ``(line_no, source_file, line)``.

    Numbers rise by file name, then by place in the file. The lines are first
    stored in a new folder under ``store`` with their place in the block of the file
    that a task read; only the blocks are then put in order, of which there are
    as many as the scan has splits.
    """
    lines = spark.read.schema("line STRING, source_file STRING").text(path).select(
        "source_file", "line", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"))
    folder = f"{store}/{uuid.uuid4().hex}"
    lines.write.parquet(folder)
    lines = spark.read.schema(lines.schema).parquet(folder)
    earlier = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first")).select(
        "file", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(F.broadcast(blocks), ["file", "block"]).select(
        (F.col("place") + F.col("shift")).alias("line_no"), "source_file", "line")


def read_messages(topic: DataFrame, value: str = "line") -> DataFrame:
    """Messages of a Kafka source, batch or streaming, in the columns of the feeds: their text is named ``value``.

    Times are kept as UTC wall-clock times, whatever the session's time zone.
    """
    return topic.select(
        F.col("offset").alias("msg_offset"), F.col("partition").alias("feed_partition"),
        F.timestamp_add("MICROSECOND", F.unix_micros("timestamp"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
        .alias("log_time"), F.col("value").cast("string").alias(value))
