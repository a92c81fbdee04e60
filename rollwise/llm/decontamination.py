"""Benchmark decontamination with DataFrame operations only.

A document leaks a benchmark item if some stretch of it, as long as the item,
has a weighted-shingle similarity of at least 0.8 to it. Such a stretch shares
shingles with the item, so only windows that a shared shingle lines up with the
item, and those between two such windows that overlap or nearly do, are formed.
Shared shingles thus find all pairs of window and item. Multi-index Hamming blocks
only discard pairs whose SimHashes lie further apart than a radius; the others
are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollwise.llm.common import Workspace

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 23  # bits; windows as similar as asked for differ in about 10 of 64, with a deviation of 3
BROADCAST_SHINGLES = 1_000_000  # benchmark shingles that are sent to all executors at most

# SimHash of the array column {0}: a bit is set if it is set in over half of the hashes.
SIMHASH_SQL = """aggregate(sequence(0, 63), 0L, (bits, b) -> bits | if(
    2 * aggregate({0}, 0, (n, x) -> n + int(shiftrightunsigned(x, b) & 1L)) > size({0}), shiftleft(1L, b), 0L))"""

# Shingles that array columns {0} and {1} have in common, each as often as it is in both.
COMMON_SQL = """aggregate(array_distinct({0}), 0, (n, x) -> n + least(
    size(filter({0}, y -> y = x)), size(filter({1}, y -> y = x))))"""


def shingle_hashes(text: Column) -> Column:
    """Hashes of a text's runs of five words, in order; one hash of all its words if it has fewer.

    Words are runs of letters and digits in lower case, so neither case nor
    punctuation hides a passage. A text without words, or null, has none.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    hashes = F.transform(F.array(words), lambda w: F.when(F.size(w) > 0, F.transform(  # w: split once for all shingles
        F.sequence(F.lit(1), F.greatest(F.size(w) - (SHINGLE - 1), F.lit(1))),
        lambda i: F.xxhash64(F.slice(w, i, SHINGLE)))))
    return F.coalesce(F.element_at(hashes, 1), F.array().cast("array<bigint>"))


def hamming_blocks(fp: Column, radius: int) -> Column:
    """Blocks of a fingerprint; two of them within ``radius`` bits have at least one in common."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return F.array(*[F.struct(F.lit(i).alias("number"), fp.bitwiseAND(
        F.lit(m - (1 << 64) if m >> 63 else m).cast("bigint")).alias("bits")) for i, m in enumerate(masks)])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", similarity: float = SIMILARITY,
                    radius: int = RADIUS) -> DataFrame:
    """One row for each document and benchmark item that it leaks, with the most similar window.

    Returns ``(id, item, start, n_shingles, distance, similarity)``: the window's
    first word counted from 0, its length, its SimHash distance from the item, and the weighted Jaccard
    similarity of their shingles. Documents without a leak have no row. Null
    and empty texts leak nothing, and such items are leaked by none. The default ``radius`` misses
    about one true leak in 100,000; with 64 no pair is discarded before the exact comparison. Repeated
    documents or items give one row; other columns are not carried.
    """
    ws = Workspace(docs.sparkSession, "decontamination")
    items = benchmark.select(F.col(item_col).alias("item"), shingle_hashes(F.col(item_text_col)).alias("wanted"))
    items = ws.save(items.where(F.size("wanted") > 0).distinct(), "items")
    items = ws.save(items.withColumn("item_print", F.expr(SIMHASH_SQL.format("wanted")))
                    .withColumn("item_key", F.xxhash64("item", "wanted")), "prints")
    shingles = items.select("item_key", F.size("wanted").alias("length"), F.posexplode("wanted").alias("offset", "shingle"))
    few = shingles.count() <= BROADCAST_SHINGLES

    length = F.least("length", "size")
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("offset"), F.col("size") - length))
    stretch = F.slice("hashes", F.col("start") + 1, 2 * F.col("length")).alias("stretch")
    hashed = docs.select(F.col(id_col).alias("id"), shingle_hashes(F.col(text_col)).alias("hashes"))
    hashed = hashed.select("id", "hashes", F.xxhash64("hashes").alias("doc"), F.size("hashes").alias("size"))
    place = F.posexplode("hashes").alias("at", "shingle")
    if few:
        met = hashed.select("id", "doc", "size", "hashes", place).join(F.broadcast(shingles), "shingle")
        starts = met.select("id", "doc", "hashes", "item_key", start.alias("start"), length.alias("length"))
        starts = starts.select("id", "doc", "item_key", "start", "length", stretch).distinct()
    else:  # both sides are shuffled, so a document's hashes follow only where it shares shingles
        met = hashed.select("id", "doc", "size", place).join(shingles, "shingle")
        starts = met.select(F.col("id").alias("in"), F.col("doc").alias("of"), "item_key", start.alias("start"), length.alias("length"))
        starts = starts.distinct().join(hashed.dropDuplicates(["id", "doc"]), F.expr("in <=> id AND of = doc")).select(
            "id", "doc", "item_key", "start", "length", stretch)
    # Words put in, taken out or moved give an item several starts; the best window can lie between two of them.
    following = F.lead("start").over(Window.partitionBy("id", "doc", "item_key").orderBy("start"))
    last = F.when(F.col("next") < F.col("start") + 2 * F.col("length"),
                  F.least(F.col("next"), F.col("start") + F.col("length")) - 1).otherwise(F.col("start"))
    windows = ws.save(
        starts.withColumn("next", following)
        .select("id", "item_key", "length", "stretch", F.col("start").alias("first"),
                F.explode(F.sequence("start", last)).alias("start"))
        .select("id", "item_key", "start", F.slice("stretch", F.col("start") - F.col("first") + 1, F.col("length")).alias("window")),
        "windows")
    windows = ws.save(windows.withColumn("print", F.expr(SIMHASH_SQL.format("window"))), "window-prints")

    block = lambda fp: F.explode(hamming_blocks(F.col(fp), radius)).alias("block")
    near = (windows.select("item_key", "print").distinct().select("item_key", "print", block("print"))
            .join(items.select("item_key", "item_print", block("item_print")), ["item_key", "block"])
            .withColumn("distance", F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))))
            .where(F.col("distance") <= radius).select("item_key", "print", "distance").distinct())
    common = F.expr(COMMON_SQL.format("window", "wanted"))
    compared = (windows.join(near, ["item_key", "print"]).join(items.select("item_key", "item", "wanted"), "item_key")
                .withColumn("common", common)
                .withColumn("similarity", F.col("common") / (F.size("window") + F.size("wanted") - F.col("common"))))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"), F.size("window").alias("n_shingles"),
                          (-F.col("distance")).alias("nearness"))).alias("best")
    return (compared.where(F.col("similarity") >= similarity).groupBy("id", "item").agg(best)
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), (-F.col("best.back")).alias("start"),
                    "best.n_shingles", (-F.col("best.nearness")).alias("distance"), "best.similarity"))
