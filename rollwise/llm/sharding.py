"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by a hash of their text, then by a hash of their id. Each
round counts the exact bytes that lie below candidate boundaries, over all
partitions at once, and narrows the search to where the wanted boundaries must be. When
every boundary is close enough, all rows move to their shard in one exchange.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollwise.llm.common import Workspace

PROBES = 256  # candidate boundaries for each wanted one and round
TOGETHER = 0.1  # of a shard: equal texts up to this size are never split
CELL_ROWS = 5000  # rows of a shard that one task numbers, on average
LOWEST = -(1 << 63)


class Search(NamedTuple):
    """Where a boundary must lie: keys from ``low`` to ``high``, with ``below`` bytes before them.

    ``text`` is None while text keys are searched; afterwards it is the one text
    key whose documents are told apart by their id keys.
    """

    low: int
    high: int
    below: int
    text: int | None = None


def text_key(text: Column) -> Column:
    """A position in text order; one bit short, so that differences fit in a long."""
    return F.shiftright(F.xxhash64(text), 1)


def find_boundaries(keys: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """First ``(text_key, id_key)`` of each shard but the first, from ``(text_key, id_key, size)``.

    A boundary is accepted when the bytes below it are within ``tolerance``
    shard sizes of the even split. Boundaries between different texts are tried first, so
    equal texts stay together unless their group is a large part of a shard. Only
    counts reach the driver, at most PROBES for each boundary in a round.
    """
    total, low, high = keys.agg(F.sum("size"), F.min("text_key"), F.max("text_key")).first()
    if not total:
        return []
    wanted = {j: total * j / shards for j in range(1, shards)}
    slack = tolerance * total / shards
    searches, found = {j: Search(low, high, 0) for j in wanted}, {}
    while searches:
        places = sorted(set(searches.values()), key=str)
        place, bucket, key = F.lit(None), F.lit(None), F.lit(None)
        for i, s in enumerate(places):
            value = F.col("text_key" if s.text is None else "id_key")
            here = value.between(s.low, s.high) if s.text is None else (
                (F.col("text_key") == s.text) & value.between(s.low, s.high))
            place = F.when(here, i).otherwise(place)
            share = (value - s.low).cast("double") / float(s.high - s.low + 1)
            bucket = F.when(here, F.least(F.floor(share * PROBES), F.lit(PROBES - 1))).otherwise(bucket)
            key = F.when(here, value).otherwise(key)
        counts: dict[int, list] = {i: [] for i in range(len(places))}
        for row in (keys.select(place.alias("place"), bucket.alias("bucket"), key.alias("key"), "size")
                    .where("place IS NOT NULL").groupBy("place", "bucket")
                    .agg(F.min("key").alias("low"), F.max("key").alias("high"), F.sum("size").alias("bytes")).collect()):
            counts[row.place].append((row.low, row.high, row.bytes))
        for j, s in list(searches.items()):
            below = s.below
            for first, last, size in sorted(counts[places.index(s)]):
                if below + size >= wanted[j]:
                    break
                below += size
            before, after = abs(wanted[j] - below), abs(below + size - wanted[j])
            # Rows that no key tells apart, or a group of equal texts that is too small to matter.
            whole = first == last and (s.text is not None or size <= TOGETHER * total / shards)
            if min(before, after) <= slack or whole:
                edge = first if before <= after else last + 1
                found[j] = (edge, LOWEST) if s.text is None else (s.text, edge)
                del searches[j]
            elif first == last:
                searches[j] = Search(-(1 << 62), (1 << 62) - 1, below, first)
            else:
                searches[j] = Search(first, last, below, s.text)
    return [found[j] for j in sorted(found)]


def shard_documents(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text",
                    tolerance: float = 0.002) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (from 0) and ``slot``, a gapless number from 0 within the shard.

    ``size`` is the text's UTF-8 bytes plus one; a null text has size one and
    counts as empty. Shards have nearly equal sizes: each end is within
    ``tolerance`` shard sizes of the even split, or as near as the document there, or its group of
    equal texts, allows. Such a group is split only if it is larger than a tenth of a shard. Rows
    with equal id and text stay in one shard. Columns of ``docs`` named like the
    new ones are replaced.
    """
    ws = Workspace(docs.sparkSession, "shards")
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.struct(*docs.columns).alias("row"), (F.octet_length(text).cast("bigint") + 1).alias("size"),
                        text_key(text).alias("text_key"), F.shiftright(F.xxhash64(id_col), 1).alias("id_key"))
    keys = ws.save(keyed.select("text_key", "id_key", "size"), "keys")
    cells = max(1, keys.count() // (shards * CELL_ROWS))
    shard = F.lit(0)
    for text_edge, id_edge in find_boundaries(keys, shards, tolerance):
        shard += F.when((F.col("text_key") > text_edge)
                        | ((F.col("text_key") == text_edge) & (F.col("id_key") >= id_edge)), 1).otherwise(0)
    placed = {"shard": shard, "cell": F.pmod("id_key", F.lit(cells))}
    earlier = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = ws.save(keys.withColumns(placed).groupBy("shard", "cell").count()
                     .select("shard", "cell", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start")), "starts")
    within = Window.partitionBy("shard", "cell").orderBy("id_key", "text_key")
    return (keyed.withColumns(placed).withColumn("place", F.row_number().over(within) - 1)
            .join(starts, ["shard", "cell"])
            .select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in ("size", "shard", "slot")],
                    "size", "shard", (F.col("start") + F.col("place")).alias("slot")))
