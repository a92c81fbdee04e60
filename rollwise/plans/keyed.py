"""Keyed-cell jobs over the recorded client calls of a wide-column table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.operators.keyed import (
    CELL_COLUMNS, apply_cell_changes, cell_history, cell_row_view, lookup_rows, replay_cell_calls, upsert_cells,
)
from rollwise.session import work_dir
from rollwise.sources.sinks import replace_table
from rollwise.sources.tables import read_table


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cell_changes")


def upsert_cells_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Bulk put: the newest value of every cell written by a put call."""
    changes = _changes(spark, tables_dir)
    cells = upsert_cells(changes)
    if out:
        return spark.read.parquet(replace_table(cells, out, cluster_by=["row_key"]))
    return cells


def apply_cell_changes_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The cell table after all puts and row deletes."""
    changes = _changes(spark, tables_dir)
    cells = apply_cell_changes(changes)
    if out:
        return spark.read.parquet(replace_table(cells, out, cluster_by=["row_key"]))
    return cells


def lookup_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk get: current cells of every row key that a get call asked for."""
    changes = _changes(spark, tables_dir)
    keys = changes.filter(F.col("op") == "get").select("row_key")
    return lookup_rows(apply_cell_changes(changes), keys)


def cell_row_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The row view of the final cell table."""
    return cell_row_view(apply_cell_changes(_changes(spark, tables_dir)))


def replay_cell_calls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded get answered as of its own moment."""
    return replay_cell_calls(_changes(spark, tables_dir))


def cell_history_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every cell value with the time it was valid, published as the newest version of a table."""
    history = cell_history(_changes(spark, tables_dir))
    return spark.read.parquet(replace_table(history, out or work_dir(spark, "cell-history"), cluster_by=["row_key"]))


_PUTS = "SELECT * FROM cell_changes WHERE op = 'put' AND family IS NOT NULL AND qualifier IS NOT NULL"

UPSERT_CELLS_SQL = f"""
SELECT {', '.join(CELL_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, seq DESC) AS rn
  FROM ({_PUTS})
) WHERE rn = 1
"""

APPLY_CELL_CHANGES_SQL = f"""
WITH p AS ({_PUTS}),
d AS (SELECT row_key, ts, seq FROM cell_changes WHERE op = 'delete_row'),
s AS (SELECT * FROM p WHERE NOT EXISTS (
        SELECT 1 FROM d WHERE d.row_key = p.row_key AND (d.ts > p.ts OR (d.ts = p.ts AND d.seq > p.seq))))
SELECT {', '.join(CELL_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, seq DESC) AS rn FROM s
) WHERE rn = 1
"""

LOOKUP_ROWS_SQL = f"""
SELECT * FROM ({APPLY_CELL_CHANGES_SQL}) c
WHERE row_key IN (SELECT row_key FROM cell_changes WHERE op = 'get')
"""

CELL_ROW_VIEW_SQL = f"""
SELECT row_key, map_from_entries(list(struct_pack(k := family || ':' || qualifier, v := cell_value))) AS cells,
       CAST(count(*) AS INTEGER) AS n_cells, max(ts) AS last_write
FROM ({APPLY_CELL_CHANGES_SQL}) GROUP BY row_key
"""

REPLAY_CELL_CALLS_SQL = f"""
WITH g AS (SELECT seq AS get_seq, row_key, ts AS get_ts FROM cell_changes WHERE op = 'get'),
p AS (SELECT g.get_seq, g.get_ts, x.* FROM g JOIN ({_PUTS}) x
      ON x.row_key = g.row_key AND (x.ts < g.get_ts OR (x.ts = g.get_ts AND x.seq < g.get_seq))),
s AS (SELECT * FROM p WHERE NOT EXISTS (
        SELECT 1 FROM cell_changes d WHERE d.op = 'delete_row' AND d.row_key = p.row_key
          AND (d.ts < p.get_ts OR (d.ts = p.get_ts AND d.seq < p.get_seq))
          AND (d.ts > p.ts OR (d.ts = p.ts AND d.seq > p.seq))))
SELECT get_seq, row_key, family, qualifier, cell_value, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY get_seq, family, qualifier ORDER BY ts DESC, seq DESC) AS rn FROM s
) WHERE rn = 1
"""

CELL_HISTORY_SQL = f"""
WITH p AS ({_PUTS}),
w AS (SELECT row_key, NULL AS family, NULL AS qualifier, ts, seq, op FROM cell_changes WHERE op = 'delete_row'
      UNION ALL SELECT row_key, family, qualifier, ts, seq, op FROM p),
e AS (SELECT p.seq, min(struct_pack(ts := w.ts, seq := w.seq, op := w.op)) AS ending FROM p JOIN w
      ON w.row_key = p.row_key AND (w.op = 'delete_row' OR (w.family = p.family AND w.qualifier = p.qualifier))
         AND (w.ts > p.ts OR (w.ts = p.ts AND w.seq > p.seq)) GROUP BY p.seq)
SELECT seq, row_key, family, qualifier, cell_value, ts AS valid_from, e.ending.ts AS valid_to, e.ending.op AS ended_by
FROM p LEFT JOIN e USING (seq)
"""
