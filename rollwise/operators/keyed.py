"""Wide-column cell tables as bulk Spark jobs: put, row delete, get, the row
view and a replay of a recorded client session.

Writes are ordered by ``(ts, seq)``: write time first, arrival order to break
ties, so a late-arriving put with an older time loses. Every resolution is an
aggregate (``max_by``/``max`` over that ordering), which Spark combines map-side,
so a hot row key is pre-aggregated before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollwise.functions.ranking import latest_per_key

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = [*CELL_KEY, "cell_value", "ts"]


def _puts(changes: DataFrame) -> DataFrame:
    return changes.filter((F.col("op") == "put") & F.col("family").isNotNull() & F.col("qualifier").isNotNull())


def _write_order(prefix: str = "") -> F.Column:
    return F.struct(F.col(f"{prefix}ts").alias("ts"), F.col(f"{prefix}seq").alias("seq"))


def upsert_cells(changes: DataFrame, keep_seq: bool = False) -> DataFrame:
    """Bulk put: for each cell the put with the greatest ``(ts, seq)`` gives value and time."""
    latest = latest_per_key(_puts(changes), CELL_KEY, ["ts", "seq"], ["cell_value"])
    return latest.select(*CELL_COLUMNS, *(["seq"] if keep_seq else []))


def apply_cell_changes(changes: DataFrame, keep_seq: bool = False) -> DataFrame:
    """Apply puts and row deletes: a delete removes its row's cells written up to it.

    Only a cell's newest put can survive (any older put is also older than a
    delete that beats the newest), so the newest put per cell is compared with
    the newest delete of its row: one aggregate per side and a join on the key.
    """
    cells = upsert_cells(changes, keep_seq=True)
    last_delete = (changes.filter(F.col("op") == "delete_row")
                          .groupBy("row_key").agg(F.max(_write_order()).alias("_last_delete")))
    kept = (cells.join(last_delete, "row_key", "left")
                 .filter(F.col("_last_delete").isNull() | (_write_order() > F.col("_last_delete"))))
    return kept.select(*CELL_COLUMNS, *(["seq"] if keep_seq else []))


def lookup_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Bulk get: the current cells of every asked row key (each key answered once)."""
    return cells.join(keys.select("row_key").distinct(), "row_key", "left_semi").select(*CELL_COLUMNS)


def cell_row_view(cells: DataFrame) -> DataFrame:
    """One row per row key: its cells as a ``family:qualifier -> value`` map, their count and last write."""
    entry = F.struct(F.concat_ws(":", "family", "qualifier").alias("key"), F.col("cell_value").alias("value"))
    return cells.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(entry)).alias("cells"),
        F.count(F.lit(1)).cast("int").alias("n_cells"),
        F.max("ts").alias("last_write"),
    )


def replay_cell_calls(changes: DataFrame) -> DataFrame:
    """Answer each recorded get with the cells its row held just before that get.

    Every get and every row delete is replicated to the cells its row ever
    had. Each cell's timeline is then cut into minutes (of the write time as
    written, in no time zone, which keeps ``(ts, seq)`` order): a small aggregate per
    (cell, bucket) carries the newest put and delete of all earlier buckets
    forward, and a running window inside each (cell, bucket) adds what came
    before the get within its own bucket. A get sees a cell when that put
    exists and is newer than that delete. A cell written very often is spread
    over its buckets instead of being sorted whole in one task.
    """
    puts = _puts(changes)
    cells_of_row = puts.select(*CELL_KEY).distinct()
    events = puts.select(*CELL_KEY, "ts", "seq", F.lit("put").alias("kind"), "cell_value")
    for kind, op in (("delete", "delete_row"), ("get", "get")):
        side = changes.filter(F.col("op") == op).select("row_key", "ts", "seq")
        events = events.unionByName(
            side.join(cells_of_row, "row_key").select(
                *CELL_KEY, "ts", "seq", F.lit(kind).alias("kind"), F.lit(None).cast("string").alias("cell_value")))
    put_struct = F.struct(F.col("ts").alias("ts"), F.col("seq").alias("seq"), F.col("cell_value").alias("v"))
    last_put = F.max(F.when(F.col("kind") == "put", put_struct))
    last_del = F.max(F.when(F.col("kind") == "delete", _write_order()))
    events = events.withColumn("_b", F.substring(F.col("ts").cast("string"), 1, 16))
    per_bucket = events.groupBy(*CELL_KEY, "_b").agg(last_put.alias("_bp"), last_del.alias("_bd"))
    earlier = (Window.partitionBy(*CELL_KEY).orderBy("_b")
                     .rowsBetween(Window.unboundedPreceding, -1))
    carried = per_bucket.select(*CELL_KEY, "_b", F.max("_bp").over(earlier).alias("_cp"),
                                F.max("_bd").over(earlier).alias("_cd"))
    upto = (Window.partitionBy(*CELL_KEY, "_b").orderBy("ts", "seq")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = (events.select(*CELL_KEY, "_b", "seq", "kind", last_put.over(upto).alias("_put"),
                             last_del.over(upto).alias("_del"))
                     .filter(F.col("kind") == "get")
                     .join(carried, [*CELL_KEY, "_b"])
                     .select(*CELL_KEY, "seq", F.greatest("_put", "_cp").alias("_put"),
                             F.greatest("_del", "_cd").alias("_del")))
    visible = scanned.filter(F.col("_put").isNotNull() & (
        F.col("_del").isNull() | (F.struct(F.col("_put.ts"), F.col("_put.seq")) > F.col("_del"))))
    return visible.select(F.col("seq").alias("get_seq"), "row_key", "family", "qualifier",
                          F.col("_put.v").alias("cell_value"), F.col("_put.ts").alias("ts"))


def cell_history(changes: DataFrame) -> DataFrame:
    """Every put value with the time it was valid: ``(seq, *cell, cell_value, valid_from, valid_to, ended_by)``.

    A value ends with the next write in ``(ts, seq)`` order that puts the same cell
    or deletes its row; the current one has no end. Row deletes are copied to the cells that
    their row ever had. Like in the replay, a cell's timeline is cut into minutes: the next write is
    looked for in the same minute, else it is the first one of the next minute that has any.
    """
    puts = _puts(changes)
    columns = [*CELL_KEY, "ts", "seq", "op"]
    deletes = (changes.filter(F.col("op") == "delete_row").select("row_key", "ts", "seq", "op")
                      .join(puts.select(*CELL_KEY).distinct(), "row_key"))
    writes = (puts.select(*columns, "cell_value")
                  .unionByName(deletes.select(*columns, F.lit(None).cast("string").alias("cell_value")))
                  .withColumn("_b", F.substring(F.col("ts").cast("string"), 1, 16)))
    write = F.struct("ts", "seq", "op")
    first = writes.groupBy(*CELL_KEY, "_b").agg(F.min(write).alias("_first"))
    later = first.select(*CELL_KEY, "_b", F.lead("_first").over(Window.partitionBy(*CELL_KEY).orderBy("_b")).alias("_later"))
    in_minute = Window.partitionBy(*CELL_KEY, "_b").orderBy("ts", "seq")
    ended = (writes.withColumn("_next", F.lead(write).over(in_minute)).filter(F.col("op") == "put")
                   .join(later, [*CELL_KEY, "_b"]).withColumn("_end", F.coalesce("_next", "_later")))
    return ended.select("seq", *CELL_KEY, "cell_value", F.col("ts").alias("valid_from"),
                        F.col("_end.ts").alias("valid_to"), F.col("_end.op").alias("ended_by"))


def cells_at(history: DataFrame, moment: Column) -> DataFrame:
    """The cells as they were right after all writes up to ``moment``."""
    return history.filter((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
