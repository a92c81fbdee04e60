"""Token counts kept in a cache by content.

A count depends only on a text and on the tokenizer, so it is stored under the
digests of both. A run joins its documents to the stored counts, encodes each
distinct text that has none once, and appends the new counts to the cache.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.llm.common import Workspace, map_texts
from rollwise.llm.piece_encoding import ChunkTable, default_model

CACHE = "content BINARY, version STRING, n_tokens BIGINT"


def tokenizer_version(model_path: str) -> str:
    """Digest of the tokenizer's model file."""
    with open(model_path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


def read_cache(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """Stored counts of one tokenizer version, each content once; none if the cache does not exist yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(cache)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], "content BINARY, n_tokens BIGINT")
    return (spark.read.schema(CACHE).parquet(cache).where(F.col("version") == version)
            .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))


def count_pieces(texts: DataFrame, model_path: str) -> DataFrame:
    """``(content, n_tokens)`` of ``(content, text)``."""

    def make():
        table = ChunkTable(model_path)

        def count(bodies: list[bytes]) -> dict[str, list[int]]:
            cut = table.chunks([b.decode() for b in bodies])
            return {"n_tokens": [sum(len(table.ids[c]) for c in chunks) // 4 for chunks in cut]}

        return count

    return map_texts(texts, "text", ["content"], "n_tokens BIGINT", make)


def token_counts(docs: DataFrame, cache: str, id_col: str = "doc_id", text_col: str = "text",
                 model_path: str | None = None) -> DataFrame:
    """``(id, n_bytes, n_tokens)`` of every document, without begin and end ids.

    ``cache`` is the folder of stored counts in storage that all executors share;
    it is made on first use. Content is normalised as far as the count allows:
    null and empty texts are one content with no tokens. Two runs that append
    the same content at once do no harm. Repeated rows stay repeated; other
    columns are not carried.
    """
    spark, path = docs.sparkSession, model_path or default_model()
    version = tokenizer_version(path)
    content = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keyed = content.withColumn("content", F.unhex(F.sha2("text", 256)))
    known = read_cache(spark, cache, version)
    ws = Workspace(spark, "token-counts")
    hits = ws.save(keyed.select("content").distinct().join(known, "content"), "hits")
    misses = keyed.select("content", "text").dropDuplicates(["content"]).join(known, "content", "left_anti")
    counted = ws.save(count_pieces(misses, path), "counted")
    (counted.select("content", F.lit(version).alias("version"), "n_tokens").write.mode("append").parquet(cache))
    sizes = keyed.select("id", "content", F.octet_length("text").cast("bigint").alias("n_bytes"))
    return (sizes.join(hits.unionByName(counted), "content", "left")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens"))
