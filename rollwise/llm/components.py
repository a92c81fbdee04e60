"""Connected components of an edge table by alternating star contractions.

In a large-star step every node hands its larger neighbours to its smallest
one; in a small-star step its smaller neighbours. Both keep the components and
flatten them until each node points at the smallest node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.llm.common import Workspace


def _star(edges: DataFrame, large: bool, ws: Workspace, name: str) -> DataFrame:
    """``edges`` are ``(src, dst)`` with ``src < dst``.

    Minima are combined before the shuffle and stored, so that Spark can split
    a hub's edges over several tasks when they are joined.
    """
    if large:
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = ws.save(both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("root")), name)
        moved = edges.join(least, "src").select(F.col("root").alias("src"), "dst")
    else:
        least = ws.save(edges.groupBy("dst").agg(F.min("src").alias("root")), name)
        moved = edges.join(least, "dst")
        moved = moved.select(F.col("root").alias("src"), F.col("src").alias("dst")).unionByName(
            least.select(F.col("root").alias("src"), "dst"))
    return moved.where("src < dst").distinct()


def connected_components(edges: DataFrame, ws: Workspace) -> DataFrame:
    """``(node, component)`` for every node that has an edge; ``component`` is its smallest member.

    ``edges`` has ``src`` and ``dst``; null ends and self-links are ignored. Each
    round is stored in ``ws``, which cuts lineage.
    """
    now = ws.save(edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
                  .where("src < dst").distinct(), "edges-0")
    state, step = None, 0
    while True:
        summary = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if summary == state or not summary[0]:
            break
        state, step = summary, step + 1
        large = ws.save(_star(now, True, ws, f"large-minima-{step}"), f"large-{step}")
        after = ws.save(_star(large, False, ws, f"small-minima-{step}"), f"edges-{step}")
        ws.drop(f"edges-{step - 1}")
        now = after
    return (now.select(F.col("dst").alias("node"), F.col("src").alias("component"))
            .unionByName(now.select(F.col("src").alias("node"), F.col("src").alias("component")).distinct()))
