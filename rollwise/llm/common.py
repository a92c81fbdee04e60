"""Shared pieces of the corpus operators: Arrow passes over texts and stored intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollwise.session import work_dir

PIECE_BYTES = 4 << 20  # text handed to a Python function at a time


def pieces(batch: pa.RecordBatch, text: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``limit`` text bytes; a longer text gets a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if held and held + size > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def map_texts(docs: DataFrame, text: str, keep: Sequence[str], new: str,
              make: Callable[[], Callable[..., dict]], also: Sequence[str] = ()) -> DataFrame:
    """Add columns computed in Python from whole texts.

    ``make()`` runs once per task and returns a function from a list of UTF-8
    texts (null as empty), and one list for each column of ``also``, to a dict of
    equally long columns, which ``new`` declares as DDL. There is one row out per
    row in, unless the dict has ``row``: the position of the text that each row is
    for. Only ``keep`` and the new columns are returned.
    """
    source = docs.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)],
                         *[F.col(c).alias(f"a{i}") for i, c in enumerate(also)], F.col(text).alias("body"))
    added = T.StructType.fromDDL(new)
    schema = T.StructType(source.schema.fields[:len(keep)] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        compute = make()
        types = [to_arrow_type(f.dataType) for f in added.fields]
        for batch in batches:
            for part in pieces(batch, "body"):
                bodies = [b or b"" for b in part.column("body").cast(pa.binary()).to_pylist()]
                columns = compute(bodies, *[part.column(f"a{i}").to_pylist() for i in range(len(also))])
                kept = part.columns[:len(keep)]
                if "row" in columns:
                    kept = [c.take(pa.array(columns["row"])) for c in kept]
                yield pa.RecordBatch.from_arrays(
                    [*kept, *[pa.array(columns[f.name], t) for f, t in zip(added.fields, types)]], names=schema.names)

    return source.mapInArrow(run, schema).toDF(*keep, *added.names)


class Workspace:
    """Intermediate tables of one run, written under the cluster's shared checkpoint folder.

    A stored table cuts lineage and survives the loss of executors. ``drop``
    removes a table that this run wrote and no longer reads.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_dir(spark, name)
        self.written: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self.written.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            path = f"{self.root}/{name}"
            if path in self.written:
                target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
                self.written.remove(path)
