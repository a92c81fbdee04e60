"""Hard negatives for contrastive training: rows of another label that an anchor scores nearly as high as a positive.

Scores are inner products. One more coordinate gives all candidates the same norm, so
that a higher inner product means a smaller distance, and a cover tree can search
by distance: each node has a centre and a radius that covers all rows under it, which
bound their inner products with any anchor. An anchor visits leaves best bound first,
skips those that lie outside its score windows or can't improve its list, and
scores the rows of the others exactly.

Candidates are dealt over blocks of bounded size, each with a tree of its own, and
anchors meet every block. Each meeting returns a few rows for an anchor.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollwise.functions.ranking import top_k_per_group
from rollwise.llm.common import Workspace

BLOCK_ROWS = 8192
LEAF_ROWS = 256
CHILDREN = 16
NO_ID = np.iinfo(np.int64).max


class CoverTree(NamedTuple):
    """Nodes in level order; ``leaves`` holds the node and the row places of each leaf."""

    centres: np.ndarray
    radii: np.ndarray
    parents: list[int]
    leaves: list[tuple[int, np.ndarray]]


def _divide(points: np.ndarray, members: np.ndarray) -> list[tuple[int, float, np.ndarray]]:
    """Centre, covering radius and members of up to CHILDREN parts; each centre is the row farthest from those before."""
    part, picks, pick = points[members], [], 0
    nearest, owner = np.full(len(members), np.inf), np.zeros(len(members), int)
    while len(picks) < CHILDREN and nearest[pick] > 0:
        away = np.linalg.norm(part - part[pick], axis=1)
        owner[away < nearest] = len(picks)
        nearest = np.minimum(nearest, away)
        picks.append(pick)
        pick = int(nearest.argmax())
    return [(members[p], nearest[owner == n].max(), members[owner == n]) for n, p in enumerate(picks)]


def build_tree(vectors: np.ndarray) -> CoverTree:
    """A cover tree over the rows, lengthened by a coordinate that gives them all the norm of the longest."""
    squares = (vectors ** 2).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squares.max() - squares)])
    centres, radii, parents, leaves = [], [], [], []
    level = [(-1, part) for part in _divide(points, np.arange(len(points)))]
    while level:
        below = []
        for parent, (centre, radius, members) in level:
            node = len(centres)
            centres.append(centre), radii.append(radius), parents.append(parent)
            if len(members) <= LEAF_ROWS or radius == 0:
                leaves.append((node, members))
            else:
                below += [(node, part) for part in _divide(points, members)]
        level = below
    return CoverTree(vectors[centres], np.array(radii), parents, leaves)


def score_bounds(tree: CoverTree, anchors: np.ndarray, norm: float) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest inner product that each anchor can have with the rows of each leaf."""
    reach = (anchors ** 2).sum(axis=1)[:, None] + norm ** 2
    away = np.sqrt(np.maximum(reach - 2 * anchors @ tree.centres.T, 0))
    slack = 1 + 1e-9 * reach  # rounding must not hide a row
    high = (reach - np.maximum(away - tree.radii, 0) ** 2) / 2 + slack
    low = (reach - (away + tree.radii) ** 2) / 2 - slack
    for node, parent in enumerate(tree.parents):
        if parent >= 0:
            high[:, node] = np.minimum(high[:, node], high[:, parent])
            low[:, node] = np.maximum(low[:, node], low[:, parent])
    nodes = [node for node, _ in tree.leaves]
    return low[:, nodes], high[:, nodes]


class Rows(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def search(anchors: Rows, rows: Rows, windows: np.ndarray, k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, int]:
    """For each anchor and score window, the ``k`` best rows of its label, or of others, in the window.

    ``windows`` is ``[anchor, window, lowest and highest]``. Returns scores (minus infinity where there is no row) and
    ids, both ``[anchor, window, place]``, ties to the smaller id, and how many scores were computed.
    """
    tree = build_tree(rows.vectors)
    norm = math.sqrt((rows.vectors ** 2).sum(axis=1).max())
    low, high = score_bounds(tree, anchors.vectors, norm)
    order, every = np.argsort(-high, axis=1), np.arange(len(anchors.ids))
    best = np.full((*windows.shape[:2], k), -np.inf)
    found = np.full(best.shape, NO_ID)
    scored = 0
    for turn in range(len(tree.leaves)):
        leaf = order[:, turn]
        top, bottom = high[every, leaf][:, None], low[every, leaf][:, None]
        alive = (top >= windows[..., 0]) & (top >= best[..., -1])
        if not alive.any():
            break
        wanted = alive & (bottom <= windows[..., 1]) & (windows[..., 1] >= best[..., -1])
        open_ = np.nonzero(wanted.any(axis=1))[0]
        for number in np.unique(leaf[open_]):
            who, members = open_[leaf[open_] == number], tree.leaves[number][1]
            scores = anchors.vectors[who] @ rows.vectors[members].T
            scored += scores.size
            allowed = (anchors.labels[who][:, None] == rows.labels[members]) == same_label
            scores[~allowed | (anchors.ids[who][:, None] == rows.ids[members])] = -np.inf
            for w in range(windows.shape[1]):
                least = np.maximum(best[who, w, -1], windows[who, w, 0])[:, None]
                fits = (scores >= least) & (scores <= windows[who, w, 1][:, None]) & (scores > -np.inf)
                better = np.nonzero(fits.any(axis=1))[0]
                if len(better):
                    mine = who[better]
                    values = np.column_stack([best[mine, w], np.where(fits[better], scores[better], -np.inf)])
                    ids = np.column_stack([found[mine, w], np.where(fits[better], rows.ids[members], NO_ID)])
                    keep = np.lexsort((ids, -values), axis=1)[:, :k]
                    best[mine, w] = np.take_along_axis(values, keep, axis=1)
                    found[mine, w] = np.take_along_axis(ids, keep, axis=1)
    return best, found, scored


def _matrix(vectors: pd.Series, scale: int) -> np.ndarray:
    """Whole numbers ``floor(scale * x)``; shorter vectors end in zeros."""
    width = max(map(len, vectors))
    filled = [v if len(v) == width else np.pad(v, (0, width - len(v))) for v in vectors]
    return np.floor(scale * np.array(filled, np.float64))


def _meet(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], k: int, scale: int, same_label: bool) -> DataFrame:
    """``(anchor, window, id, score)``: each anchor's ``k`` best rows for each of its windows, over all blocks.

    ``anchors`` has an array column ``windows`` of lowest and highest scores.
    """
    def own(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    n_anchors, n_rows = blocks
    columns = ["id", "label", "vector"]
    sides = anchors.select(*columns, "windows", own(n_anchors).alias("a"), each(n_rows).alias("b")).unionByName(
        rows.select(*columns, F.lit(None).cast("array<array<double>>").alias("windows"),
                    each(n_anchors).alias("a"), own(n_rows).alias("b")))

    def meet(pdf: pd.DataFrame) -> pd.DataFrame:
        asking = pdf["windows"].notna()
        vectors = _matrix(pdf["vector"], scale)
        left, right = (Rows(pdf["id"].to_numpy()[side], pdf["label"].to_numpy()[side], vectors[side])
                       for side in (asking.to_numpy(), ~asking.to_numpy()))
        if not len(left.ids) or not len(right.ids):
            return pd.DataFrame({"anchor": [], "window": [], "id": [], "score": []})
        given = [np.array([list(w) for w in ws]) for ws in pdf["windows"][asking]]
        windows = np.full((len(given), max(map(len, given)), 2), np.array([np.inf, -np.inf]))
        for n, ws in enumerate(given):
            windows[n, :len(ws)] = ws
        best, found, _ = search(left, right, windows, k, same_label)
        anchor, window, place = np.nonzero(best > -np.inf)
        return pd.DataFrame({"anchor": left.ids[anchor], "window": window, "id": found[anchor, window, place],
                             "score": best[anchor, window, place].astype("int64")})

    met = sides.groupBy("a", "b").applyInPandas(meet, "anchor BIGINT, window INT, id BIGINT, score BIGINT")
    return top_k_per_group(met, ["anchor", "window"], [F.desc("score"), F.asc("id")], k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50,
                   most: int = 95, scale: int = 256, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``, scores as whole numbers.

    Vector components become ``floor(scale * x)``. An anchor's positives are its
    ``positives`` best rows of the same label. For each, the ``negatives`` best rows of other
    labels are returned whose score is between ``least`` and ``most`` percent of the positive's; ties go to the
    smaller id. Scores are exact up to 2 ** 53. Rows with a null id, label or vector, or with a
    null or non-finite component, take no part. Rows that share an id count once, with the smallest label and
    vector. Shorter vectors end in zeros. Other columns are not carried.
    """
    ws = Workspace(rows.sparkSession, "hard-negatives")
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("string").alias("label"),
                        F.col(vector_col).alias("vector"), is_anchor.alias("anchor")).dropna(subset=["id", "label", "vector"])
    valid = valid.where(~bad).groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
    known = ws.save(valid.select("id", "row.*"), "rows")
    total, asking = known.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    blocks = (max(1, math.ceil(asking / block_rows)), max(1, math.ceil(total / block_rows)))

    anywhere = F.array(F.array(F.lit(float("-inf")), F.lit(float("inf"))))
    anchors = known.where("anchor").withColumn("windows", anywhere)
    near = _meet(anchors, known, blocks, positives, scale, same_label=True)
    near = ws.save(near.select("anchor", "rank", "id", "score"), "positives")

    # Windows are in the order of the positives, so their places name them.
    window = F.array(F.ceil(F.col("score") * least / 100), F.floor(F.col("score") * most / 100)).cast("array<double>")
    windows = near.groupBy(F.col("anchor").alias("id")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", window.alias("window")))), lambda w: w["window"]).alias("windows"))
    hard = _meet(known.join(windows, "id"), known, blocks, negatives, scale, same_label=False)
    return (hard.select("anchor", (F.col("window") + 1).alias("place"), "rank", F.col("id").alias("negative_id"),
                        F.col("score").alias("negative_score"))
            .join(near.select("anchor", F.col("rank").alias("place"), F.col("id").alias("positive_id"),
                              F.col("score").alias("positive_score")), ["anchor", "place"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
