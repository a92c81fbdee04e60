"""A text corpus from raw documents to token ids, in stages that each store their result.

Every stage is a function of the session, the documents that the stage before
kept, and the folder of tables; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.llm import jobs
from rollwise.llm.common import Workspace

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def row_key() -> Column:
    """Orders documents by id, null ids last, and tells rows of one id apart by a digest of the other columns."""
    others = [c for name in COLUMNS[1:] for c in (F.col(name).isNull(), F.col(name))]  # hashes skip nulls
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
                    F.xxhash64(*others).alias("digest"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject.

    Every row is scored by its text alone, so null ids and repeated rows change nothing.
    """
    model = jobs.train_quality(jobs.read(spark, sf_dir, "documents"), jobs.read(spark, sf_dir, "labels"))
    scores = jobs.score_quality(docs, model, carry=COLUMNS)
    return scores.where(F.col("score") >= jobs.GOOD_SCORE).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest id.

    Null ids come last. Among rows of the same id, a digest of the other columns
    decides; rows that are equal in all columns count as one.
    """
    ranked = docs.select(*COLUMNS, row_key().alias("rank"))
    groups = jobs.near_duplicates(ranked, "rank", shingle=3, max_distance=2)
    first = groups.select(F.col("component_id").alias("rank")).distinct()
    return ranked.join(first, "rank", "left_semi").select(*COLUMNS).distinct()


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur more than once; texts without any stay as they are."""
    cut = jobs.remove_repeats(docs, carry=("text", "lang", "source"))
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item.

    Each row is judged by its own text, whatever its id; repeated rows stay or go together.
    """
    keyed = docs.select(*COLUMNS, row_key().alias("key"))
    leaks = jobs.benchmark_leaks(keyed, jobs.read(spark, sf_dir, "benchmark"), "key")
    return keyed.join(leaks.select("key").distinct(), "key", "left_anti").select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document that is left, and the text that they decode to."""
    return jobs.encode_pieces(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing each result for the next one."""
    ws = Workspace(spark, "corpus")
    docs = jobs.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = ws.save(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
