"""Corpus jobs: each operator applied to a whole folder of tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.llm import quality_rules
from rollwise.llm.chat_windows import chat_windows, read_windows
from rollwise.llm.common import Workspace
from rollwise.llm.decontamination import benchmark_leaks
from rollwise.llm.hard_negatives import hard_negatives
from rollwise.llm.importance_sampling import sample_like_target
from rollwise.llm.language_id import identify_languages, train_languages
from rollwise.llm.piece_encoding import encode_pieces
from rollwise.llm.quality_classifier import score_quality, train_quality
from rollwise.llm.recompression import remove_repeats
from rollwise.llm.sharding import shard_documents
from rollwise.llm.simhash import near_duplicates
from rollwise.llm.token_counts import token_counts
from rollwise.llm.token_records import read_records, write_records
from rollwise.session import work_dir

GOOD_SCORE = 0.3  # texts below are rejected
TOKEN_LIMIT = 4096
END_ID = 2


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fold(column: Column, folds: int) -> Column:
    """A fixed fold of each id, from 0."""
    return F.crc32(column.cast("string").cast("binary")) % folds


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and failure bits of every document, and the current policy's verdict.

    The ledger is stored first. Verdicts and the policy's ablation report, which is
    stored beside it, are read from there, and texts are measured once.
    """
    ws = Workspace(spark, "quality-rules")
    ledger = ws.save(quality_rules.rule_ledger(read(spark, tables_dir, "documents")), "ledger")
    ws.save(quality_rules.ablation(ledger, "v1"), "ablation-v1")
    return (ledger.withColumn("base_failed", quality_rules.breaks("base"))
            .withColumn("kept", ~F.col("base_failed") & ~quality_rules.breaks("v1")))


def token_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to record files and return what is read back from them."""
    ws = Workspace(spark, "records")
    folder = f"{ws.root}/files"
    manifest = write_records(read(spark, tables_dir, "documents"), folder, ws, END_ID)
    return read_records(manifest, folder).select(
        F.col("id").alias("doc_id"), "start", F.expr("octet_length(ids) div 4").cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and component of near-duplicates of every document."""
    found = near_duplicates(read(spark, tables_dir, "documents"), shingle=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items they leak."""
    return benchmark_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document from a model that has not seen the held-out fifth of ids."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read(spark, tables_dir, "labels")
    model = train_quality(docs, labels.where(fold(F.col("doc_id"), 5) != 0))
    return score_quality(docs, model).select(
        "doc_id", F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and token count of every document, through a cache of counts by content."""
    counts = token_counts(read(spark, tables_dir, "documents"), work_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without passages of 35 words or more that occur elsewhere."""
    return remove_repeats(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    placed = shard_documents(read(spark, tables_dir, "documents").select("doc_id", "text"), 8)
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def piece_encoding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    return encode_pieces(read(spark, tables_dir, "documents")).select(
        "doc_id", F.expr("octet_length(ids) div 4").cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document from a network that has not seen the held-out quarter of ids."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    net = train_languages(docs, fold(F.col("doc_id"), 4) != 2)
    return identify_languages(docs, net).select(
        "doc_id", F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, then sum up each one as it reads back from its windows."""
    windows = chat_windows(turns, budget=2048, history=512).withColumn("chars", F.length("text"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    parts = read_windows(windows, "conv_id", "section", "number", "chars").select("conv_id", F.struct(
        "section", "number", "chars", F.size("turns").alias("turns"), F.array_join(said, "").alias("said"),
        F.array_join("targets", "").alias("loss")).alias("part"))
    whole = parts.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("part")).alias("parts"), F.sum("part.turns").alias("n_turns"),
        F.sum("part.chars").cast("bigint").alias("formatted_chars"))
    loss = F.array_join("parts.loss", "")
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"),
                        F.length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                        "formatted_chars")


def target_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance weight of every document for the benchmark's texts, and the rank of those drawn."""
    return sample_like_target(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"),
                              percent=5, min_words=20, seed=42)
