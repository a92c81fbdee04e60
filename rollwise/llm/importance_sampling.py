"""Draw the documents that look most like a target set, by importance weights over hashed word runs.

Runs of one to three words are counted in 10,000 buckets. A bucket's gain says how much
more common it is in the target set than in the corpus, and a document's weight
is the sum of its features' gains. Counts are held in bit planes: plane k has a bit
for every bucket whose count has bit k. Gains are held likewise, positive and
negative ones apart, so the bits that two planes share, counted and scaled by powers of
two, add up to the exact weight.

Drawing without replacement in proportion to ``exp(weight / 1000)`` takes the highest sums of weight and
Gumbel noise, which comes from a digest of the document's id.
"""

from __future__ import annotations

import math
from hashlib import sha256
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.llm.common import Workspace, map_texts

BUCKETS = 10_000
WORDS = 64 * math.ceil(BUCKETS / 64)  # bits of a plane, in whole 64-bit words
GROUP = 256  # documents whose planes are compared at a time
# Lower-case letters for A-Z, and a space for every other ASCII character that is no letter or digit.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def feature_buckets(text: bytes) -> tuple[int, list[int]]:
    """The number of words, and the bucket of every run of one to three words."""
    words = text.translate(FOLD).split()
    found, two, one = [], None, None  # checksums of the two words before, and of the last word
    for word in words:
        last, spaced = crc32(word), b" " + word
        pair = None if one is None else crc32(spaced, one)
        found.append(last)
        if pair is not None:
            found.append(pair)
        if two is not None:
            found.append(crc32(spaced, two))
        one, two = last, pair
    return len(words), [c % BUCKETS for c in found]


def bit_planes(counts: np.ndarray) -> np.ndarray:
    """Planes of rows of counts: ``[plane, row, word]``, as many as the largest count has bits."""
    row, bucket = np.nonzero(counts)
    values, planes = counts[row, bucket], []
    for k in range(int(values.max(initial=0)).bit_length()):
        held, bits = (values >> k & 1).astype(bool), np.zeros((len(counts), WORDS), bool)
        bits[row[held], bucket[held]] = True
        planes.append(np.packbits(bits, axis=1).view(np.uint64))
    return np.array(planes, np.uint64).reshape(len(planes), len(counts), WORDS // 64)


def weigh(counts: np.ndarray, gains: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Exact sums of count times gain for each row; ``gains`` are the planes of positive and of negative gains."""
    total = np.zeros(len(counts), np.int64)
    for k, plane in enumerate(bit_planes(counts)):
        for sign, signed in zip((1, -1), gains):
            for j, gain in enumerate(signed):
                total += sign * (np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64) << (k + j))
    return total


def bucket_totals(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Features in each bucket over all rows; at most BUCKETS sums reach Spark's driver."""
    def make():
        def count(texts: list[bytes]) -> dict:
            total = np.zeros(BUCKETS, np.int64)
            for text in texts:
                found = feature_buckets(text)[1]
                if found:
                    total += np.bincount(found, minlength=BUCKETS)
            used = np.nonzero(total)[0]
            return {"row": np.zeros(len(used), np.int64), "bucket": used, "n": total[used]}

        return count

    sums = map_texts(docs, text_col, [], "bucket INT, n BIGINT", make).groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS, np.int64)
    for row in sums.collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """Each bucket's gain in thousandths: the log ratio of its smoothed shares of the target set and the corpus."""
    s_all, t_all = int(corpus.sum()), int(target.sum())
    return [math.floor(1000 * math.log((t + 1) * (s_all + BUCKETS) / ((s + 1) * (t_all + BUCKETS))))
            for s, t in zip(corpus.tolist(), target.tolist())]


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, fixed by the seed and the id (null as no digits)."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def sample_like_target(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_features, weight, score, rank)`` of every document; undrawn ones have no rank.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn, highest
    score first, ties to the smaller id (null first). Null and empty texts have no features and weight 0.
    Repeated rows are drawn each for itself. Other columns are not carried.
    """
    ws = Workspace(docs.sparkSession, "importance")
    gains = np.array(bucket_gains(bucket_totals(docs, text_col), bucket_totals(target, text_col)))[None]
    signed = tuple(bit_planes(np.maximum(g, 0))[:, 0] for g in (gains, -gains))
    shared = docs.sparkSession.sparkContext.broadcast(signed)

    def make():
        def score(texts: list[bytes], ids: list) -> dict:
            found = [feature_buckets(t) for t in texts]
            weights = []
            for i in range(0, len(found), GROUP):
                part = found[i:i + GROUP]
                cells = np.concatenate([np.array(b, np.int64) + n * BUCKETS for n, (_, b) in enumerate(part)])
                counts = np.bincount(cells, minlength=len(part) * BUCKETS).reshape(-1, BUCKETS)
                weights += weigh(counts, shared.value).tolist()
            return {"n_words": [n for n, _ in found], "n_features": [len(b) for _, b in found], "weight": weights,
                    "score": [w + noise(i, seed) for w, i in zip(weights, ids)]}

        return score

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    columns = "n_words BIGINT, n_features BIGINT, weight BIGINT, score BIGINT"
    scored = ws.save(map_texts(rows, "text", ["id"], columns, make, also=["id"]), "scored")  # sorting reads it twice
    order = [(F.col("n_words") < min_words).asc(), F.desc("score"), F.asc("id"), F.asc("weight")]
    ranked = scored.repartitionByRange(*order).sortWithinPartitions(*order)
    # The number that Spark gives each row holds its partition and its place there.
    ranked = ws.save(ranked.withColumn("place", F.monotonically_increasing_id()), "ranked")
    parts = ranked.groupBy(F.shiftright("place", 33).alias("part")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("n_words") >= min_words).alias("eligible")).collect()
    before, starts = 0, {}
    for part in sorted(parts, key=lambda p: p.part):
        starts[part.part], before = before, before + part.n
    drawn = sum(p.eligible for p in parts) * percent // 100
    start = F.broadcast(docs.sparkSession.createDataFrame(list(starts.items()), "part BIGINT, before BIGINT"))
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (ranked.withColumn("part", F.shiftright("place", 33)).join(start, "part")
            .select(F.col("id").alias(id_col), "n_features", "weight", "score",
                    F.when(rank <= drawn, rank).alias("rank")))
