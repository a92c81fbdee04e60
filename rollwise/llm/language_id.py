"""Language identification by a small convolutional network over bytes.

A text is cut into windows of a fixed length. Filters of several widths slide
over each window's bytes, the largest response of each filter is kept, and a
softmax layer turns them into language probabilities. A text's probabilities are
the average over all its windows, weighted by their length. The network is trained in NumPy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollwise.llm.common import map_texts

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16  # of each width
EMBED = 8
SAMPLE_ROWS = 1500  # labelled texts that a network is trained on at most, each in whole


class Network(NamedTuple):
    """``tables[width][offset]`` is a filter bank's response to each byte value at an offset."""

    languages: list[str]
    tables: list[list[np.ndarray]]
    biases: list[np.ndarray]
    dense: np.ndarray
    dense_bias: np.ndarray


def windows(text: bytes) -> np.ndarray:
    """All bytes of a text in rows of WINDOW, the last one filled up with zeros."""
    rows = max(1, -(-len(text) // WINDOW))
    return np.frombuffer(text.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def probabilities(net: Network, rows: np.ndarray) -> np.ndarray:
    """Language probabilities of each window."""
    pooled = []
    for width, tables, bias in zip(WIDTHS, net.tables, net.biases):
        span = WINDOW - width + 1
        response = tables[0][rows[:, :span]]
        for k in range(1, width):
            response += tables[k][rows[:, k:k + span]]
        pooled.append(np.maximum(response.max(axis=1) + bias, 0))
    return softmax(np.concatenate(pooled, axis=1) @ net.dense + net.dense_bias)


def train(texts: list[bytes], names: list[str], epochs: int = 4, batch: int = 64, rate: float = 4e-3) -> Network:
    """Train on all windows of each text with Adam, from a fixed seed."""
    rng = np.random.default_rng(0)
    languages = sorted(set(names))
    cut = [windows(t) for t in texts]
    rows = np.concatenate(cut)
    goal = np.eye(len(languages), dtype=np.float32)[np.repeat([languages.index(n) for n in names], [len(c) for c in cut])]
    scale = lambda *shape: (rng.standard_normal(shape) * (2 / shape[0]) ** 0.5).astype(np.float32)
    params = [rng.standard_normal((256, EMBED)).astype(np.float32) * 0.5]
    params += [scale(w * EMBED, FILTERS) for w in WIDTHS] + [np.zeros(FILTERS, np.float32) for _ in WIDTHS]
    params += [scale(FILTERS * len(WIDTHS), len(languages)), np.zeros(len(languages), np.float32)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    n, step = len(WIDTHS), 0
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // batch)):
            x, y = rows[part], goal[part]
            embedded, at = params[0][x], np.arange(len(x))[:, None]
            kept, pooled = [], []
            for i, width in enumerate(WIDTHS):
                span = WINDOW - width + 1
                seen = np.concatenate([embedded[:, k:k + span] for k in range(width)], axis=2)
                response = seen @ params[1 + i]
                best = response.argmax(axis=1)
                pooled.append(np.take_along_axis(response, best[:, None], axis=1)[:, 0] + params[1 + n + i])
                kept.append((best, seen[at, best]))
            hidden = np.concatenate(pooled, axis=1)
            active = np.maximum(hidden, 0)
            error = (softmax(active @ params[-2] + params[-1]) - y) / len(x)
            grads = [np.zeros_like(p) for p in params]
            grads[-2], grads[-1] = active.T @ error, error.sum(axis=0)
            back = (error @ params[-2].T) * (hidden > 0)
            for i, (best, seen) in enumerate(kept):
                g = back[:, i * FILTERS:(i + 1) * FILTERS]
                grads[1 + i], grads[1 + n + i] = np.einsum("bfe,bf->ef", seen, g), g.sum(axis=0)
                spread = np.einsum("ef,bf->bfe", params[1 + i], g)
                for k in range(WIDTHS[i]):
                    np.add.at(grads[0], x[at, best + k], spread[:, :, k * EMBED:(k + 1) * EMBED])
            step += 1
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    tables = [[params[0] @ params[1 + i][k * EMBED:(k + 1) * EMBED] for k in range(w)] for i, w in enumerate(WIDTHS)]
    return Network(languages, tables, params[1 + n:1 + 2 * n], params[-2], params[-1])


def train_languages(docs: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang", sample_rows: int = SAMPLE_ROWS) -> Network | None:
    """Train on at most ``sample_rows`` texts that ``usable`` admits, chosen by a hash of their ids.

    The sampled texts are used in whole. Rows without a language or text are
    ignored; without any other rows the result is None.
    """
    known = docs.where(usable & F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).withColumn("h", F.xxhash64(id_col))
    share = min(1.0, 1.2 * sample_rows / max(known.count(), 1))  # no more than about the sample leaves the executors
    rows = (known.where(F.pmod("h", F.lit(1 << 30)) < int(share * (1 << 30)))
            .select("h", F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).collect())
    rows = sorted(rows)[:sample_rows]
    return train([r.text.encode() for r in rows], [r.lang for r in rows]) if rows else None


def identify_languages(docs: DataFrame, net: Network | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score)``: the likeliest language of every whole text and its probability.

    A null text, or one without any letter, is ``und`` with score zero, and so is
    every text when there is no network. Repeated rows stay repeated; other
    columns are not carried.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net and tuple(net))  # plain, so that workers can read it without this package

    def make():
        net = shared.value and Network(*shared.value)

        def identify(texts: list[bytes]) -> dict[str, list]:
            langs, scores = ["und"] * len(texts), [0.0] * len(texts)
            known = [i for i, t in enumerate(texts) if net and any(map(str.isalpha, t.decode()))]
            if known:
                cut = [windows(texts[i]) for i in known]
                rows = np.concatenate(cut)
                seen = np.concatenate([probabilities(net, rows[k:k + 256]) for k in range(0, len(rows), 256)])
                seen *= np.maximum((rows != 0).sum(axis=1, keepdims=True), 1)
                totals = np.add.reduceat(seen, np.cumsum([0] + [len(c) for c in cut[:-1]]), axis=0)
                totals /= totals.sum(axis=1, keepdims=True)
                for i, p in zip(known, totals):
                    langs[i], scores[i] = net.languages[int(p.argmax())], float(min(p.max(), 1.0))
            return {"lang_pred": langs, "score": scores}

        return identify

    return map_texts(docs, text_col, [id_col], "lang_pred STRING, score DOUBLE", make)
