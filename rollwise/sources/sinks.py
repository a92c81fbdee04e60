"""Writers for job outputs.

Outputs are published, never overwritten: each write goes to a new folder
``<target>/v=<label>/a=<attempt>`` and readers take the newest version that
has a committed attempt (a ``_SUCCESS`` marker). Replacing a table therefore
means publishing a newer version; earlier versions stay until an operator
expires them, and nothing the caller named is ever deleted. A write whose
label is derived from its input (such as the newest change applied) is
skipped when that version is already committed, so a replay changes nothing.

Table writers can cluster rows by lookup columns (a range shuffle plus a sort
within partitions), which gives Parquet row groups tight min/max statistics
for later point lookups.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path in its form."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix`` (empty if ``path`` is missing)."""
    fs, root = file_system(spark, path)
    if not fs.exists(root):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(root)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def committed_attempt(spark: SparkSession, version_path: str) -> str | None:
    """The last committed attempt folder of one version, or None."""
    for name in reversed(list_children(spark, version_path, "a=")):
        fs, p = file_system(spark, f"{version_path}/{name}/_SUCCESS")
        if fs.exists(p):
            return f"{version_path}/{name}"
    return None


def time_label() -> str:
    """A version label that sorts after every label made earlier."""
    return f"{time.time_ns():020d}"


def publish(write: Callable[[DataFrameWriter, str], None], df: DataFrame, target: str,
            label: str | None = None) -> str:
    """Write ``df`` as a new version of ``target`` and return the committed folder.

    ``write(writer, path)`` performs the save; the path is always a new folder.
    With an explicit ``label`` an already committed version is kept as it is.
    """
    label = label or time_label()
    version = f"{target}/v={label}"
    existing = committed_attempt(df.sparkSession, version)
    if existing:
        return existing
    path = f"{version}/a={uuid.uuid4().hex[:12]}"
    write(df.write.mode("errorifexists"), path)
    return path


def latest_version(spark: SparkSession, target: str) -> str | None:
    """The committed folder of the newest version of ``target``, or None."""
    for name in reversed(list_children(spark, target, "v=")):
        found = committed_attempt(spark, f"{target}/{name}")
        if found:
            return found
    return None


def read_latest(spark: SparkSession, target: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame:
    """Read the newest committed version of ``target``."""
    path = latest_version(spark, target)
    if path is None:
        raise FileNotFoundError(f"no committed version under {target}")
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    return reader.load(path)


def write_delimited(df: DataFrame, path: str, sep: str = "\t",
                    columns: Sequence[str | Column] | None = None, label: str | None = None) -> str:
    """Publish rows as ``sep``-joined text lines, null fields as empty ones; returns the version folder."""
    cols = [F.col(c) if isinstance(c, str) else c for c in (columns or df.columns)]
    lines = df.select(F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols]).alias("value"))
    return publish(lambda w, p: w.text(p), lines, path, label)


def replace_table(df: DataFrame, path: str, cluster_by: Sequence[str] = (),
                  partition_by: Sequence[str] = (), fmt: str = "parquet", label: str | None = None) -> str:
    """Publish ``df`` as the newest version of the table at ``path``; returns the version folder.

    ``cluster_by`` range-partitions and sorts rows for lookups.
    """
    out = df
    if cluster_by:
        out = out.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)

    def save(writer: DataFrameWriter, target: str) -> None:
        writer = writer.format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(target)

    return publish(save, out, path, label)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                       sort_by: Sequence[str] = (), fmt: str = "parquet", search_by: Sequence[str] = ()) -> str:
    """Publish a version holding the partitions ``df`` has rows for; see ``read_partition_versions``.

    Rows are rebalanced on the partition columns (AQE splits a hot partition
    across several writers and merges small ones), then sorted within each
    task so files carry tight statistics on ``sort_by``. Parquet files also get a
    Bloom filter on each column of ``search_by``, for equality searches.
    """
    out = df.hint("rebalance", *partition_by)
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    blooms = {f"parquet.bloom.filter.enabled#{c}": "true" for c in search_by}
    return publish(lambda w, p: w.format(fmt).options(**blooms).partitionBy(*partition_by).save(p), out, path)


def read_partition_versions(spark: SparkSession, path: str, schema: str, first_level: str,
                            fmt: str = "parquet") -> DataFrame:
    """Read a table published by ``replace_partitions``, newest version per first-level partition.

    A later version replaces the partitions it holds (for example the months it
    wrote) and leaves the others as earlier versions had them.
    """
    chosen: dict[str, str] = {}
    for name in list_children(spark, path, "v="):
        attempt = committed_attempt(spark, f"{path}/{name}")
        if attempt:
            for part in list_children(spark, attempt, f"{first_level}="):
                chosen[part] = attempt
    by_version: dict[str, list[str]] = {}
    for part, attempt in chosen.items():
        by_version.setdefault(attempt, []).append(f"{attempt}/{part}")
    frames = [spark.read.format(fmt).schema(schema).option("basePath", attempt).load(parts)
              for attempt, parts in sorted(by_version.items())]
    if not frames:
        return spark.createDataFrame([], schema)
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None, batchsize: int = 10_000,
               column_types: str | None = None) -> None:
    """Write rows through a JDBC connection in batches.

    Errors propagate and fail the job. ``mode='overwrite'`` uses truncation,
    which keeps the table definition (and so a database-assigned id column)
    while replacing its rows, so a rerun never duplicates them.
    """
    writer = df.write.mode(mode).option("batchsize", str(batchsize))
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})
