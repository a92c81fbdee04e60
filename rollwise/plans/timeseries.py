"""Temperature jobs over reading lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollwise.operators.timeseries import (
    daily_max, monthly_top_days, monthly_top_values, sort_readings, top_values_text,
)
from rollwise.sources.readings import load_readings
from rollwise.sources.sinks import publish, replace_table
from rollwise.sources.tables import read_table


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_readings(read_table(spark, tables_dir, "reading_lines")).rows


def load_readings_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Typed readings; bad lines go to ``out/rejects``."""
    loaded = load_readings(read_table(spark, tables_dir, "reading_lines"))
    if out:
        replace_table(loaded.rejects, f"{out}/rejects")
        replace_table(loaded.rows, f"{out}/readings")
    return loaded.rows


def daily_max_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest reading of each calendar day."""
    return daily_max(_readings(spark, tables_dir))


def monthly_top_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two hottest distinct days of each month."""
    return monthly_top_days(_readings(spark, tables_dir), 2)


def monthly_top_values_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The two highest distinct values of each month with their earliest day; ``out`` gets the text form."""
    top = monthly_top_values(_readings(spark, tables_dir), 2)
    if out:
        publish(lambda w, p: w.text(p), top_values_text(top), out)
    return top


def sort_readings_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """All readings grouped by year, sorted by date and temperature descending; ``out`` gets one folder per year."""
    ordered = sort_readings(_readings(spark, tables_dir))
    if out:
        publish(lambda w, p: w.partitionBy("year").parquet(p), ordered, out)
    return ordered


LOAD_READINGS_SQL = r"""
WITH s AS (
  SELECT line_no, source_file, string_split(line, chr(9)) AS p FROM reading_lines
  WHERE line IS NOT NULL AND regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') <> ''
),
v AS (SELECT line_no, source_file, p[1] AS t, left(p[2], length(p[2]) - 1) AS n FROM s
      WHERE len(p) >= 2 AND length(p[2]) >= 1)
SELECT line_no, source_file, try_strptime(t, '%Y-%m-%d %H:%M:%S') AS ts, CAST(n AS INTEGER) AS temp
FROM v
WHERE regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
  AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND regexp_matches(n, '^-?[0-9]+$') AND TRY_CAST(n AS INTEGER) IS NOT NULL
"""

DAILY_MAX_SQL = f"""
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day, max(temp) AS temp
FROM ({LOAD_READINGS_SQL}) GROUP BY 1, 2, 3
"""

MONTHLY_TOP_DAYS_SQL = f"""
SELECT year, month, rank, day, temp FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY temp DESC, day) AS INTEGER) AS rank
  FROM ({DAILY_MAX_SQL})
) WHERE rank <= 2
"""

MONTHLY_TOP_VALUES_SQL = f"""
SELECT year, month, rank, day, temp FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY temp DESC) AS INTEGER) AS rank
  FROM (SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, temp,
               CAST(min(day(ts)) AS INTEGER) AS day
        FROM ({LOAD_READINGS_SQL}) GROUP BY 1, 2, 3)
) WHERE rank <= 2
"""

SORT_READINGS_SQL = f"""
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day, temp
FROM ({LOAD_READINGS_SQL})
"""
