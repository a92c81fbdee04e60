"""Published outputs: new versions never delete old ones, and readers see the newest."""

from __future__ import annotations

import os

from rollwise.sources.sinks import (
    latest_version, read_latest, read_partition_versions, replace_partitions, replace_table, write_delimited,
)


def test_versions_accumulate_and_newest_wins(spark, scratch_dir):
    target = f"{scratch_dir}/table"
    first = replace_table(spark.createDataFrame([(1, "a")], "k int, v string"), target, cluster_by=["k"])
    second = replace_table(spark.createDataFrame([(2, "b"), (3, "c")], "k int, v string"), target)
    assert first != second and os.path.exists(first.replace("file:", ""))
    assert latest_version(spark, target) == second
    assert sorted(tuple(r) for r in read_latest(spark, target).collect()) == [(2, "b"), (3, "c")]


def test_labelled_version_is_written_once(spark, scratch_dir):
    target = f"{scratch_dir}/cells"
    a = replace_table(spark.createDataFrame([(1,)], "k int"), target, label="00000000000000000007")
    b = replace_table(spark.createDataFrame([(9,)], "k int"), target, label="00000000000000000007")
    assert a == b
    assert [r.k for r in read_latest(spark, target).collect()] == [1]


def test_text_lines_round_trip(spark, scratch_dir):
    target = f"{scratch_dir}/words"
    # Made-up word counts.
    path = write_delimited(spark.createDataFrame([("map", 3), ("café", 1)], "word string, count bigint"), target)
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["café\t1", "map\t3"]


def test_partition_versions_replace_only_their_months(spark, scratch_dir):
    target = f"{scratch_dir}/store"
    schema = "x int, month string"
    replace_partitions(spark.createDataFrame([(1, "201901"), (2, "201902")], schema), target, ["month"])
    replace_partitions(spark.createDataFrame([(3, "201902")], schema), target, ["month"])
    got = sorted(tuple(r) for r in read_partition_versions(spark, target, schema, "month").collect())
    assert got == [(1, "201901"), (3, "201902")]
