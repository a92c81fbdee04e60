"""Removal of long repeated passages by recompression.

Recompression replaces runs of equal words, then chosen pairs of neighbours, by
new symbols, round after round. A symbol's name is a digest of what it stands
for, so every task gives equal runs and pairs the same name. Whether two neighbours are
joined depends on their names alone; equal passages are therefore cut into equal symbols,
but for a few at their ends, whose making looked at words outside.

A window of ``window`` words is represented by the lowest-named symbol made from
its words alone. Neighbouring windows mostly share it and form a span. Spark then
compares names in three rounds, each over what the one before left open:

1. symbols that occur once rule out all windows they stand for;
2. equal spans around shared symbols are repeats as a whole;
3. windows of the other spans, at the ends of repeats, are compared one by one.

Only names and positions are shuffled for this. Names have 64 bits, and spans
and windows count as equal only if their symbols are equal too.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.llm.common import Workspace, map_texts

WINDOW = 35
ROUNDS = 2  # more rounds make longer symbols, of which a window of this length may hold none
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; no two values become equal."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Content:
    """Digests of any stretch of a word sequence, from running sums."""

    def __init__(self, words: np.ndarray):
        powers = np.full(len(words) + 1, BASE, np.uint64)
        powers[0] = 1
        inverse = np.full(len(words) + 1, BASE_INVERSE, np.uint64)
        inverse[0] = 1
        self.inverse = np.cumprod(inverse)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(words * np.cumprod(powers)[:-1])])

    def digest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def compress(words: np.ndarray, edges: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """The stretch of words ``[low, high)`` that each symbol's making looked at, after some rounds.

    ``edges`` are the positions where texts meet; nothing is joined across them,
    and symbols next to one have looked beyond it.
    """
    n = len(words)
    names, low, high = words, np.arange(n + 1), np.arange(n + 1)  # low and high: what each border depends on
    closed = np.zeros(n + 1, bool)
    closed[edges] = True
    for step in range(2 * rounds):
        if step % 2 == 0:
            joined = names[:-1] == names[1:]
        else:
            second = mix(names + np.uint64(step)) & np.uint64(1) == 1
            joined = ~second[:-1] & second[1:]
        border = np.ones(len(names) + 1, bool)
        border[1:-1] = ~joined | closed[1:-1]
        first = np.flatnonzero(border[:-1])
        length = np.diff(np.append(first, len(names)))
        last = names[first + length - 1]
        joint = mix(names[first] * np.uint64(3) + mix(last + length.astype(np.uint64)))
        names = np.where(length > 1, joint, names[first])
        low, high = np.append(-1, low[:-1])[border], np.append(high[1:], n + 1)[border]
        closed = closed[border]
    return low[:-1], high[1:]


def spans(words: np.ndarray, edges: np.ndarray, window: int = WINDOW) -> dict[str, np.ndarray]:
    """Spans of neighbouring windows that one symbol represents.

    ``start`` is the first window, ``windows`` their number. A run of equal
    windows is one span with ``times`` over one.
    """
    content = Content(words)
    low, high = compress(words, edges)
    names = content.digest(np.maximum(low, 0), np.minimum(high, len(words)))
    order = np.argsort(names, kind="stable")
    rank = np.empty(len(names), np.int64)
    rank[order] = np.arange(len(names))
    lowest = [rank]  # lowest[k][i]: lowest rank of 2**k symbols from i on
    while 2 ** len(lowest) <= window:
        gap = 2 ** (len(lowest) - 1)
        lowest.append(np.minimum(lowest[-1], np.append(lowest[-1][gap:], np.full(min(gap, len(rank)), len(rank)))))
    lowest = np.stack(lowest)

    inside = np.ones(len(words), bool)
    for back in range(1, window):
        inside[np.maximum(edges[1:] - back, edges[:-1])] = False
    start = np.flatnonzero(inside)
    if not len(start):
        return {k: start for k in ("start", "windows", "times", "anchor", "span")}
    first, last = np.searchsorted(low, start), np.searchsorted(high, start + window, "right") - 1
    count = np.maximum(last - first + 1, 1)
    level = np.frexp(count.astype(float))[1] - 1
    found = np.minimum(lowest[level, np.minimum(first, len(rank) - 1)], lowest[level, np.maximum(last - 2 ** level + 1, 0)])
    alone = last < first  # no symbol was made from the window's words alone: it stands for itself
    symbol = np.where(alone, -1 - start, order[np.minimum(found, len(rank) - 1)])
    anchor = np.where(alone, content.digest(start, start + window), names[np.maximum(symbol, 0)])

    new = np.ones(len(start), bool)
    new[1:] = (symbol[1:] != symbol[:-1]) | (start[1:] != start[:-1] + 1)
    at = np.flatnonzero(new)
    windows = np.diff(np.append(at, len(start)))
    start, anchor = start[at], anchor[at]
    span = content.digest(start, start + windows - 1 + window)

    new = np.ones(len(start), bool)
    new[1:] = (span[1:] != span[:-1]) | (start[1:] != start[:-1] + 1) | (windows[1:] > 1) | (windows[:-1] > 1)
    at = np.flatnonzero(new)
    times = np.diff(np.append(at, len(start)))
    return {"start": start[at], "windows": windows[at] + times - 1, "times": times,
            "anchor": anchor[at].view(np.int64), "span": span[at].view(np.int64)}


def word_names(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def span_rows(texts: list[bytes], window: int) -> dict[str, np.ndarray]:
    """Spans of all texts, computed in one pass over their joined words."""
    words = [t.split() for t in texts]
    edges = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
    if edges[-1] < window:
        return {k: np.zeros(0, np.int64) for k in ("row", "start", "windows", "times", "anchor", "span")}
    held = np.flatnonzero(np.diff(edges))
    filled = np.append(edges[held], edges[-1])
    found = spans(word_names([w for text in words for w in text]), filled, window)
    place = np.searchsorted(filled, found["start"], "right") - 1
    return found | {"row": held[place], "start": found["start"] - filled[place]}


def window_rows(texts: list[bytes], wanted: list[list[dict]], window: int) -> dict[str, list]:
    """Digest of every single window of the wanted spans."""
    out: dict[str, list] = {k: [] for k in ("row", "start", "anchor", "digest", "open")}
    for row, (text, found) in enumerate(zip(texts, wanted)):
        content = Content(word_names(text.split()))
        for span in found:
            start = np.arange(span["start"], span["start"] + span["windows"])
            out["start"] += start.tolist()
            out["digest"] += content.digest(start, start + window).view(np.int64).tolist()
            for name, value in (("row", row), ("anchor", span["anchor"]), ("open", span["open"])):
                out[name] += [value] * len(start)
    return out


def cut(texts: list[bytes], covered: list[list[dict] | None]) -> dict[str, list]:
    """Take the covered stretches of words out of each text."""
    out: dict[str, list] = {"n_words": [], "n_removed": [], "kept": []}
    for text, stretches in zip(texts, covered):
        words = text.split()
        kept = words
        if stretches:
            depth = np.zeros(len(words) + 1, np.int64)
            np.add.at(depth, [s["start"] for s in stretches], 1)
            np.add.at(depth, [s["end"] for s in stretches], -1)
            kept = [w for w, d in zip(words, np.cumsum(depth).tolist()) if not d]
        out["n_words"].append(len(words))
        out["n_removed"].append(len(words) - len(kept))
        out["kept"].append(b" ".join(kept).decode())
    return out


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = (),
                   window: int = WINDOW) -> DataFrame:
    """``(id, *carry, n_words, n_removed, kept)`` without words of passages that occur more than once.

    A word is removed if any window of ``window`` words around it also starts
    elsewhere, in the same document or another; all occurrences are removed.
    Words are runs of anything but ASCII white space, compared as they are, and
    ``kept`` joins those left by one space. Texts with fewer words than a window,
    and null ones, lose nothing. Repeated rows count as separate documents, so long ones lose
    all their words. ``carry`` names further columns to return.

    Equal texts share one key, a 128-bit digest, and their spans are compared once,
    with the number of copies, in the row whose id hashes lowest; work grows with the copies, not with pairs of them.
    """
    ws = Workspace(docs.sparkSession, "repeats")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *[
        F.col(c).alias(f"c{i}") for i, c in enumerate(carry)]).withColumns({
            "doc": F.substring(F.unhex(F.sha2("text", 256)), 1, 16), "copy": F.xxhash64("id")})

    found = ws.save(map_texts(source, "text", ["doc", "copy"],
                              "start INT, windows INT, times INT, anchor BIGINT, span BIGINT",
                              lambda: lambda texts: span_rows(texts, window)), "spans")
    # Aggregates are stored before they are joined: Spark then splits the rows of a frequent name over several tasks.
    shared = ws.save(found.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1").select("anchor"), "shared")
    # Document and start decide the other columns. Grouping by these two alone leaves Spark free to split the join by name.
    around = ws.save(found.join(shared, "anchor", "left_semi").groupBy("doc", "start").agg(
        *[F.min(c).alias(c) for c in ("copy", "windows", "times", "anchor", "span")], F.count(F.lit(1)).alias("copies")), "around-shared")
    ws.drop("spans", "shared")

    place = F.struct("doc", "start")
    equal = ws.save(around.groupBy("anchor", "span").agg(
        F.sum(F.col("times") * F.col("copies")).alias("n"), F.min(place).alias("first")), "equal")
    judged = ws.save(around.join(equal, ["anchor", "span"]).select(
        "doc", "copy", "start", "windows", "times", "anchor", (F.col("n") > 1).alias("repeated"),
        (place == F.col("first")).alias("is_first")), "judged")
    ws.drop("around-shared", "equal")

    # An open window may equal one of a repeated span, so one of each kind of those is compared as well.
    wanted = (judged.where("NOT repeated OR is_first").groupBy("doc", "copy").agg(F.collect_list(F.struct(
        "start", F.when(F.col("times") > 1, 1).otherwise(F.col("windows")).alias("windows"), "anchor",
        (~F.col("repeated")).alias("open"))).alias("wanted")))
    single = ws.save(map_texts(source.select("doc", "copy", "text").join(wanted, ["doc", "copy"]), "text", ["doc"],
                               "start INT, anchor BIGINT, digest BIGINT, open BOOLEAN",
                               lambda: lambda texts, spans: window_rows(texts, spans, window), also=["wanted"]), "windows")
    again = ws.save(single.groupBy("anchor", "digest").count().where("count > 1").select("anchor", "digest"), "again")
    ends = single.where("open").join(again, ["anchor", "digest"], "left_semi").select("doc", "start", F.lit(1).alias("windows"))
    covered = (judged.where("repeated").select("doc", "start", "windows").unionByName(ends).groupBy("doc")
               .agg(F.collect_list(F.struct("start", (F.col("start") + F.col("windows") + (window - 1)).alias("end"))).alias("covered")))
    return map_texts(source.join(covered, "doc", "left"), "text", ["id", *[f"c{i}" for i in range(len(carry))]],
                     "n_words BIGINT, n_removed BIGINT, kept STRING", lambda: cut, also=["covered"]).toDF(
                         id_col, *carry, "n_words", "n_removed", "kept")
