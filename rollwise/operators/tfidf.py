"""Tag TF-IDF weights and cosine similarity between products.

Exact similarity uses prefix filtering (Bayardo, Ma and Srikant, WWW 2007):
with terms in one global order, rarest first, a vector's suffix whose length
is at most the threshold t can never reach t alone, so any pair with cosine
above t shares a term in both vectors' prefixes, and the rarest term that the two
share is such a term. Vectors are therefore sent to each term of their prefix, which keeps
the commonest terms (placed last) out of most prefixes, and a pair is scored
and returned where its rarest shared term is, so only vectors are shuffled and never pairs.
Vectors that meet at a heavy term are cut into parts, and each two
parts meet for themselves, so a tag on half of all products makes no hot task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Word splitting white space for tags: space, tab, LF, CR and form feed.
TAG_SPACE = "[ \\t\\n\\r\\f]+"
# Slack on the prefix bound so rounding can only lengthen prefixes.
_BOUND_SLACK = 1e-9
# Vectors in one part of a heavy term.
HEAVY_TERM = 4096
# Vectors of a part that are scored against the other part at a time.
TILE = 256


def tag_terms(products: DataFrame) -> DataFrame:
    """``(pid, term)`` per tag token: pipes become spaces, lower-case, split on white space."""
    tokens = F.split(F.lower(F.translate(F.col("tags"), "|", " ")), TAG_SPACE)
    return (products.filter(F.col("tags").isNotNull())
                    .select("pid", F.explode(tokens).alias("term")).filter(F.col("term") != ""))


def tag_tfidf_exact(products: DataFrame) -> DataFrame:
    """``(pid, term, weight)`` with ``weight = tf * ln((m + 1) / (df + 1))`` over exact terms.

    ``m`` counts every product, with or without terms.
    """
    m = products.count()
    tf = tag_terms(products).groupBy("pid", "term").agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return tf.join(df, "term").select(
        "pid", "term", (F.col("tf") * F.log((F.lit(m) + 1.0) / (F.col("df") + 1.0))).alias("weight"))


def tag_tfidf_hashed(products: DataFrame, num_features: int = 800) -> DataFrame:
    """``(pid, slot, weight)``: MLlib tokenising, hashing into ``num_features`` slots and IDF."""
    from pyspark.ml.feature import HashingTF, IDF, Tokenizer
    from pyspark.ml.functions import vector_to_array

    docs = products.select("pid", F.translate(F.coalesce("tags", F.lit("")), "|", " ").alias("text"))
    words = Tokenizer(inputCol="text", outputCol="words").transform(docs)
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features).transform(words)
    weighted = IDF(inputCol="tf", outputCol="tfidf").fit(tf).transform(tf)
    slots = F.transform(vector_to_array("tfidf"), lambda w, i: F.struct(i.alias("slot"), w.alias("weight")))
    return weighted.select("pid", F.inline(F.filter(slots, lambda s: s["weight"] != 0.0)))


def term_meetings(prefix: DataFrame, heavy: int) -> DataFrame:
    """Rows of ``prefix``, which has a column ``vid``, once for each pair of parts ``own``, ``met`` of their term.

    Vectors of a term are dealt over parts of about ``heavy``; each is sent once for every part.
    """
    parts = prefix.groupBy("term").agg(F.ceil(F.count(F.lit(1)) / heavy).cast("int").alias("parts")).filter("parts > 1")
    own = F.pmod(F.xxhash64("vid"), F.coalesce("parts", F.lit(1))).cast("int")
    return prefix.join(parts, "term", "left").select(
        *prefix.columns, own.alias("own"), F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("met"))


def candidate_pairs(prefix: DataFrame, bound: float, heavy: int = HEAVY_TERM) -> DataFrame:
    """Pairs ``(v1, v2)`` that share a term of ``prefix`` and can have a squared cosine above ``bound``.

    ``prefix`` holds ``(vid, term, _tail)``, where ``_tail`` is the vector's squared length from
    the term on.
    """
    dealt = term_meetings(prefix, heavy)
    left = dealt.filter("own <= met").select("term", F.col("own").alias("a"), F.col("met").alias("b"),
                                             F.col("vid").alias("x"), F.col("_tail").alias("_tx"))
    right = dealt.filter("met <= own").select("term", F.col("met").alias("a"), F.col("own").alias("b"),
                                              F.col("vid").alias("y"), F.col("_tail").alias("_ty"))
    return (left.join(right, ["term", "a", "b"])
                .filter((F.col("_tx") * F.col("_ty") > bound) & F.expr("a < b OR x < y"))
                .select(F.least("x", "y").alias("v1"), F.greatest("x", "y").alias("v2")).distinct())


def _matrices(entries: pd.DataFrame, first: int, last: int, place: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of rows ``first`` to ``last`` by the places of their terms, and 1 for each term before the one they meet at."""
    part = entries.iloc[slice(*np.searchsorted(entries["row"], [first, last]))]
    part = part[place[part["code"]] >= 0]
    weights, earlier = np.zeros((last - first, width)), np.zeros((last - first, width), np.float32)
    at = part["row"] - first, place[part["code"]]
    weights[at], earlier[at] = part["u"], part["earlier"]
    return weights, earlier


def tag_vectors(weights: DataFrame, term: str = "term") -> DataFrame:
    """``(pid, terms, weights)``: each product's terms, rarest first, scaled to length one.

    ``weights`` holds ``(pid, term, weight)``; all-zero or empty vectors take no part.
    """
    w = weights.select("pid", F.col(term).cast("string").alias("term"), "weight").filter("weight != 0")
    df = w.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    norm = F.sqrt(F.aggregate("entries", F.lit(0.0), lambda acc, e: acc + e["weight"] * e["weight"]))
    return (w.join(df, "term").groupBy("pid").agg(F.array_sort(F.collect_list(F.struct("df", "term", "weight"))).alias("entries"))
             .select("pid", F.col("entries.term").alias("terms"), F.transform("entries", lambda e: e["weight"] / norm).alias("weights")))


def cosine_above(weights: DataFrame, threshold: float = 0.4, term: str = "term", certain: float | None = None) -> DataFrame:
    """Ordered pairs ``(pid, other_pid, sim)`` of different products with cosine strictly above ``threshold``.

    ``weights`` holds ``(pid, term, weight)``; all-zero or empty vectors take no part. With ``certain``, a
    higher cosine, prefixes are cut for that one: vectors meet less often, all pairs above it are found, and of the
    others those that share a term of both prefixes.
    """
    vectors = tag_vectors(weights, term).withColumnsRenamed({"pid": "vid", "weights": "us"})
    bound = ((certain or threshold) - _BOUND_SLACK) ** 2
    tail = F.aggregate(F.slice("us", F.col("at") + 1, F.size("us")), F.lit(0.0), lambda acc, u: acc + u * u)
    prefix = (vectors.select("vid", "terms", "us", F.posexplode("terms").alias("at", "term")).filter(tail > bound)
                     .checkpoint(eager=True))

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(frames)).sort_values("own", kind="stable")
        ids, sizes = rows["vid"].to_numpy(), rows["terms"].map(len).to_numpy()
        row = np.repeat(np.arange(len(rows)), sizes)
        terms, code = np.unique(np.concatenate(rows["terms"].to_numpy()), return_inverse=True)
        earlier = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < np.repeat(rows["at"].to_numpy(), sizes)
        entries = pd.DataFrame({"row": row, "code": code, "u": np.concatenate(rows["us"].to_numpy()), "earlier": earlier})
        same = (rows["own"] == rows["met"]).all()
        n_left = len(rows) if same else int((rows["own"] < rows["met"]).sum())
        for i in range(0, n_left, TILE):
            i_end = min(i + TILE, n_left)
            held = np.unique(code[slice(*np.searchsorted(row, [i, i_end]))])
            place = np.full(len(terms), -1)
            place[held] = np.arange(len(held))
            x, x_earlier = _matrices(entries, i, i_end, place, len(held))
            for j in range(i if same else n_left, len(rows), TILE):
                y, y_earlier = _matrices(entries, j, min(j + TILE, len(rows)), place, len(held))
                sims = x @ y.T
                # A pair that also shares a rarer term is returned there.
                hit = (sims > threshold) & (x_earlier @ y_earlier.T == 0)
                li, ri = np.nonzero(np.triu(hit, 1) if same and i == j else hit)
                a, b, sim = ids[i + li], ids[j + ri], sims[li, ri]
                yield pd.DataFrame({"pid": np.r_[a, b], "other_pid": np.r_[b, a], "sim": np.r_[sim, sim]})

    kind = dict(vectors.dtypes)["vid"]
    return (term_meetings(prefix, HEAVY_TERM)
            .withColumns({"a": F.least("own", "met"), "b": F.greatest("own", "met")})
            .groupBy("term", "a", "b").applyInPandas(scored, f"pid {kind}, other_pid {kind}, sim double"))
