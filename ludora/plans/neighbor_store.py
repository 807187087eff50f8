"""Neighbour lists stored by key, so that lookups and changes touch only the files they concern.

Lists are dealt to partitions by a hash of their game. Looking up games reads
the partitions of those games, and replacing lists rewrites only the partitions
that hold one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludora.operators.common import materialize

PARTITIONS = 64


def _partition(query_id: Column) -> Column:
    return F.pmod(F.xxhash64(query_id), F.lit(PARTITIONS)).cast("int")


def _write(lists: DataFrame, path: str, partitions: list[int], mode: str) -> None:
    # Each partition starts with a row without a game, so that it also replaces its old files when no list is left.
    markers = lists.sparkSession.createDataFrame([(p,) for p in partitions], "part int")
    placed = lists.withColumn("part", _partition(F.col("query_id"))).unionByName(markers, allowMissingColumns=True)
    (
        placed.repartition("part")
        .sortWithinPartitions("part", "query_id", "rank")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy("part")
        .parquet(path)
    )


def write_lists(lists: DataFrame, path: str) -> None:
    """Store all lists, replacing the previous store."""
    _write(lists, path, list(range(PARTITIONS)), "static")


def read_lists(spark: SparkSession, path: str, ids: DataFrame | None = None) -> DataFrame:
    """All lists, or those of the games in the first column of ``ids``; a game without a list gives no rows."""
    stored = spark.read.parquet(path).where(F.col("query_id").isNotNull())
    if ids is None:
        return stored.drop("part")
    chosen = ids.select(F.col(ids.columns[0]).alias("query_id")).distinct()
    # At most PARTITIONS numbers reach the driver; they become a filter on folders.
    parts = [r.part for r in chosen.select(_partition(F.col("query_id")).alias("part")).distinct().collect()]
    return stored.where(F.col("part").isin(parts)).drop("part").join(chosen, "query_id", "left_semi")


def replace_lists(spark: SparkSession, path: str, changed: DataFrame, deleted: DataFrame) -> None:
    """Put the ``changed`` lists in place of their old ones and drop those of the games in ``deleted`` (query_id)."""
    gone = materialize(changed.select("query_id").union(deleted.select("query_id")).distinct(), "replaced")
    parts = [r.part for r in gone.select(_partition(F.col("query_id")).alias("part")).distinct().collect()]
    if not parts:
        return
    affected = spark.read.parquet(path).where(F.col("part").isin(parts) & F.col("query_id").isNotNull()).drop("part")
    kept = affected.join(gone, "query_id", "left_anti")
    _write(materialize(kept.unionByName(changed.select(kept.columns)), "lists"), path, parts, "dynamic")
