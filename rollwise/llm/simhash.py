"""Near-duplicate detection by SimHash and pigeonhole blocks.

Fingerprints of 64 bits are cut into ``max_distance + 2`` blocks. Two of them
that differ in at most ``max_distance`` bits agree on at least two whole blocks, so
every close pair meets in a join on pairs of blocks, which are long enough
to keep chance meetings rare. Equal fingerprints are folded into one class before.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollwise.llm.common import Workspace, map_texts
from rollwise.llm.components import connected_components

BITS = 64
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
CROWD = 64  # fingerprints under one key from which they are linked through shared neighbours


def fingerprint(text: bytes, shingle: int) -> int:
    """Bit i is set if it is set in over half of the shingles' hashes, repeats included."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), 42) for i in range(count)),
                         ">u8", count)
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(count, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``(id, fingerprint BIGINT)`` of every document; a text without words has fingerprint zero."""
    return map_texts(docs, text_col, [id_col], "fingerprint BIGINT",
                     lambda: lambda texts: {"fingerprint": [fingerprint(t, shingle) for t in texts]})


def block_keys(fp: Column, max_distance: int) -> Column:
    """Array of keys such that fingerprints within ``max_distance`` bits share one at least."""
    n = max_distance + 2
    edges = [BITS * i // n for i in range(n + 1)]
    keys = []
    for number, pair in enumerate(combinations(range(n), 2)):
        mask = sum(((1 << (edges[b + 1] - edges[b])) - 1) << edges[b] for b in pair)
        keys.append(F.struct(F.lit(number).alias("blocks"),
                             fp.bitwiseAND(F.lit(mask - (1 << BITS) if mask >> 63 else mask)).alias("bits")))
    return F.array(*keys)


def close_pairs(classes: DataFrame, max_distance: int, ws: Workspace) -> DataFrame:
    """Pairs ``(src, dst)`` of representatives whose distinct fingerprints differ in at most ``max_distance`` bits.

    Keys that many fingerprints share are not compared all with all: their
    fingerprints are joined on every value within half the distance of them,
    which two close ones always have in common and few others share.
    """
    keyed = classes.select("fingerprint", "rep", F.explode(block_keys(F.col("fingerprint"), max_distance)).alias("key"))
    keyed = ws.save(keyed.select("fingerprint", "rep", "key.blocks", "key.bits"), "keys")
    sizes = ws.save(keyed.groupBy("blocks", "bits").count().where("count > 1"), "key-sizes")
    few, many = sizes.where(F.col("count") <= CROWD), sizes.where(F.col("count") > CROWD)
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_distance
    ordered = F.col("a.fingerprint") < F.col("b.fingerprint")

    meeting = keyed.join(few.drop("count"), ["blocks", "bits"], "left_semi")
    pairs = (meeting.alias("a").join(meeting.alias("b"), (F.col("a.blocks") == F.col("b.blocks"))
                                     & (F.col("a.bits") == F.col("b.bits")) & ordered & near)
             .select(F.col("a.rep").alias("src"), F.col("b.rep").alias("dst")))

    crowded = keyed.join(many.drop("count"), ["blocks", "bits"], "left_semi").select("fingerprint", "rep").distinct()
    flips = [0]
    for size in range(1, (max_distance + 1) // 2 + 1):
        flips += [sum(1 << b for b in bits) for bits in combinations(range(BITS), size)]
    flips = [f - (1 << BITS) if f >> 63 else f for f in flips]
    around = crowded.withColumn("centre", F.explode(F.transform(
        F.array(*[F.lit(f).cast("bigint") for f in flips]), lambda f: f.bitwiseXOR(F.col("fingerprint")))))
    shared = (around.alias("a").join(around.alias("b"), (F.col("a.centre") == F.col("b.centre")) & ordered & near)
              .select(F.col("a.rep").alias("src"), F.col("b.rep").alias("dst")))
    return pairs.unionByName(shared).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``(id, fingerprint, component_id)``: documents linked by chains of close fingerprints share a component.

    ``component_id`` is the smallest id of the component. Documents without
    words all have fingerprint zero and so belong together. Repeated rows stay
    repeated. A row whose id is null takes part by its text; a component whose
    ids are all null has a null ``component_id``. Other columns are not carried.
    """
    ws = Workspace(docs.sparkSession, "simhash")
    marked = ws.save(fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                                  "id", "text", shingle), "fingerprints")
    classes = ws.save(marked.groupBy("fingerprint").agg(F.min("id").alias("least")), "classes")
    alone = classes.select("fingerprint", F.col("fingerprint").alias("rep"))
    linked = connected_components(close_pairs(alone, max_distance, ws), ws)
    rooted = ws.save(classes.join(linked, classes.fingerprint == linked.node, "left")
                     .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("root")), "roots")
    smallest = ws.save(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "smallest")
    components = ws.save(rooted.join(smallest, "root").select("fingerprint", "component_id"), "components")
    return marked.join(components, "fingerprint", "left").select(F.col("id").alias(id_col), "fingerprint", "component_id")
