"""Lists stored by key: what lookups read and what changes rewrite. The lists are made up for the tests."""

import os
import re

import pytest
from pyspark.sql import functions as F

from ludora.plans import neighbor_store as store


@pytest.fixture
def lists(spark):
    return spark.range(300).select(
        F.col("id").alias("query_id"), F.explode(F.array(F.lit(1), F.lit(2))).alias("rank"), (F.col("id") + 1).alias("item_id")
    )


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def files_of(path):
    return {f"{folder}/{name}": os.stat(f"{folder}/{name}").st_mtime_ns
            for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_lookup_reads_only_the_partitions_of_its_games(spark, lists, tmp_path):
    path = str(tmp_path / "lists")
    store.write_lists(lists, path)
    assert rows_of(store.read_lists(spark, path)) == rows_of(lists)
    ids = spark.createDataFrame([(5,), (5,), (77,), (9999,), (None,)], "app_id bigint")
    found = store.read_lists(spark, path, ids)
    assert rows_of(found) == [(5, 1, 6), (5, 2, 6), (77, 1, 78), (77, 2, 78)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    read = re.search(r"PartitionFilters: \[part#\d+ IN \(([0-9,]+)\)", plan)
    assert len(read[1].split(",")) <= 4


def test_changes_leave_other_files_alone(spark, lists, tmp_path):
    path = str(tmp_path / "lists")
    store.write_lists(lists, path)
    before = files_of(path)
    changed = spark.createDataFrame([(5, 1, 50), (1000, 1, 51)], lists.schema)
    parts = lists.select("query_id", store._partition(F.col("query_id")).alias("part")).distinct()
    emptied = parts.where(F.col("part") == parts.where("query_id = 7").first().part)  # nothing is left in this one
    store.replace_lists(spark, path, changed, emptied)
    gone = {r.query_id for r in emptied.collect()}
    kept = [r for r in rows_of(lists) if r[0] not in gone | {5}]
    assert rows_of(store.read_lists(spark, path)) == sorted([*kept, *map(tuple, changed.collect())])
    same = set(before.items()) & set(files_of(path).items())
    assert len(before) - 3 <= len(same) < len(before)
    store.replace_lists(spark, path, changed.limit(0), emptied.limit(0))
    assert set(files_of(path).items()) >= same
