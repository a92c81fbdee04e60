"""Text quality classifier: naive Bayes support vectors.

Indicators of n-grams are scaled by the log ratio of their frequencies in good
and bad texts, and a linear hinge-loss model is fitted to them by dual coordinate
descent. The n-grams are four-byte ones, which cover spelling and punctuation,
and runs of up to four words marked as new or as a repetition of the word before.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.llm.common import map_texts

SLOTS_LOG2 = 18
SAMPLE_ROWS = 6000  # labelled rows that a model is fitted on at most


class Model(NamedTuple):
    """Weight of each n-gram slot, and the line that turns margins into log odds."""

    weights: np.ndarray
    slope: float
    offset: float


def ngram_slots(text: bytes) -> np.ndarray:
    """Sorted distinct slots of a text's n-grams."""
    data = np.frombuffer(b" " + text + b"   ", np.uint8).astype(np.uint32)
    grams = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    words = text.split()
    again = np.array([a == b for a, b in zip(words, words[1:])], np.uint32)
    runs = [again[:max(0, len(again) - k)] for k in range(3)]
    for k in range(1, 3):
        for j in range(1, k + 1):
            runs[k] = runs[k] * 2 + again[j:j + len(runs[k])]
    runs = [(r + 2 ** (k + 1)).astype(np.uint32) for k, r in enumerate(runs)]  # bytes 1 to 15 alone are no text's n-gram
    hashed = np.concatenate([grams, *runs]) * np.uint32(2654435761)
    return np.unique(hashed >> np.uint32(32 - SLOTS_LOG2))


def fit(rows: list[tuple[np.ndarray, int]], cost: float = 1.0, rounds: int = 12) -> Model:
    """Fit to (slots, label) rows. A fifth of them, kept out of the weights, sets the scale of the scores.

    With no rows, or labels of one kind only, every text gets the share of good
    labels (half without any).
    """
    labels = np.array([y for _, y in rows])
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return Model(np.zeros(1 << SLOTS_LOG2, np.float32), 0.0, float(np.log(share / (1 - share))))
    counts = np.ones((2, 1 << SLOTS_LOG2))
    learn = [i for i in range(len(rows)) if i % 5] if len(rows) >= 50 else list(range(len(rows)))
    for i in learn:
        counts[labels[i], rows[i][0]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    weights, alpha = np.zeros(1 << SLOTS_LOG2), np.zeros(len(rows))
    values = {i: ratio[rows[i][0]] / np.sqrt(len(rows[i][0])) for i in learn}
    norms = {i: float(v @ v) + 1.0 for i, v in values.items()}
    bias, order = 0.0, np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(learn):
            slots, sign = rows[i][0], 2 * labels[i] - 1
            gradient = sign * (weights[slots] @ values[i] + bias) - 1
            step = min(max(alpha[i] - gradient / norms[i], 0.0), cost) - alpha[i]
            if step:
                alpha[i] += step
                weights[slots] += step * sign * values[i]
                bias += step * sign
    weights *= ratio

    held = [i for i in range(len(rows)) if i % 5 == 0] if len(rows) >= 50 else learn
    margins = np.array([weights[rows[i][0]].sum() / np.sqrt(len(rows[i][0])) + bias for i in held])
    slope, offset = logistic_line(margins, labels[held])
    return Model(weights.astype(np.float32), slope, offset + slope * bias)


def logistic_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log odds of ``y`` over ``x``, by damped Newton steps on smoothed targets."""
    target = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    line, design = np.array([1.0, 0.0]), np.stack([x, np.ones_like(x)], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
        curve = design.T @ (design * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        line += np.clip(np.linalg.solve(curve, design.T @ (target - p)), -2, 2)
    return max(float(line[0]), 0.0), float(line[1])


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of their ids.

    Rows of ``labels`` without an id or a label of 0 or 1 are ignored.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .where("id IS NOT NULL AND label IN (0, 1)").orderBy(F.xxhash64("id"), "label").limit(sample_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    marked = map_texts(texts, "text", ["id", "label"], "slots BINARY",
                       lambda: lambda bodies: {"slots": [ngram_slots(b).astype("<u4").tobytes() for b in bodies]})
    rows = sorted((r.id, r.label, bytes(r.slots)) for r in marked.toLocalIterator())
    return fit([(np.frombuffer(slots, "<u4"), label) for _, label, slots in rows])


def score_quality(docs: DataFrame, model: Model, text_col: str = "text",
                  carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``carry`` and ``score``: how likely a text is a good one, from 0 to 1.

    Null and empty texts are scored alike. Repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))  # plain, so that workers can read it without this package

    def make():
        weights, slope, offset = shared.value

        def score(texts: list[bytes]) -> dict[str, list[float]]:
            slots = [ngram_slots(t) for t in texts]
            margins = np.array([weights[s].sum(dtype=np.float64) / np.sqrt(len(s)) for s in slots])
            return {"score": 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))}

        return score

    return map_texts(docs, text_col, carry, "score DOUBLE", make)
