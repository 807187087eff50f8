"""History of the catalog: every version of every app, with the time in which it held.

Versions come from the crawled catalog, from store replies and from the message
topic. Whole records are moved twice only, to pick one version for each time and
to join the result. In between, versions are compared by hashes of their columns,
day by day, so an app with very many versions is spread over its days.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludora.functions import json as js
from ludora.functions import records
from ludora.operators.common import latest_per_key, materialize
from ludora.plans import ingest, merge
from ludora.sources import files
from ludora.sources.tables import read_table
from ludora.sources.workspace import new_run_folder

COLUMNS = merge.RECORD_COLUMNS


def all_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed record of every app: catalog rows, usable store replies and decodable messages."""
    replies = ingest.detail_replies(ingest.first_valid_responses(spark, source_dir, "details"), keep_body=True)
    crawled = replies.select(
        "app_id",
        F.col("fetched_at").alias("version_at"),
        F.lit("crawl").alias("source"),
        F.lit(merge.SOURCE_RANK["crawl"]).alias("source_rank"),
        "request_id",
        *records.exact_columns(F.col("body"), F.col("data_path")),
    )
    messages = merge.message_versions(read_table(spark, source_dir, "catalog_messages"), full=True)
    landed = merge.catalog_versions(read_table(spark, source_dir, "game_catalog"), full=True)
    return landed.unionByName(messages).unionByName(crawled, allowMissingColumns=True)


def _mark(column: str, kind: str) -> Column:
    """A hash that tells values apart; requirements and platforms that are the same JSON value have the same one."""
    value = F.col(column)
    if column in records.RAW_TEXT_FIELDS:
        value = F.coalesce(F.to_json(js.parse(value)), value)
    return F.xxhash64(value if kind == "string" else F.to_json(value))


def _beside(rows: DataFrame, value: str, name: str, step: Callable, edge: Callable) -> DataFrame:
    """``rows`` with ``value`` of the app's previous (``lag``, ``max_by``) or next (``lead``, ``min_by``) row as ``name``."""
    rows = rows.withColumn("_day", F.to_date("valid_from"))
    days = rows.groupBy("app_id", "_day").agg(edge(value, "valid_from").alias("_edge"))
    other_day = step("_edge").over(Window.partitionBy("app_id").orderBy("_day"))
    same_day = step(value).over(Window.partitionBy("app_id", "_day").orderBy("valid_from"))
    found = rows.withColumn(name, same_day).join(days.select("app_id", "_day", other_day.alias("_far")), ["app_id", "_day"])
    return found.withColumn(name, F.coalesce(name, "_far")).drop("_day", "_far")


def version_history(versions: DataFrame) -> DataFrame:
    """One row for each version that differs from the app's version before it.

    Of versions with equal time one counts: a message before a store reply before
    a catalog row, then the greatest position or request. The order in which
    versions arrive doesn't matter. ``changed`` names the columns that differ from
    the row before; ``valid_to`` is null while a version holds.
    """
    js.accept_repeated_keys(versions)
    names, kinds = sorted(COLUMNS), dict(versions.dtypes)
    picked = latest_per_key(versions, ["app_id", "version_at"], [*merge.VERSION_KEY[1:], "request_id"])
    marks = F.array(*[_mark(c, kinds[c]) for c in names]).alias("marks")
    stored = materialize(picked.select("app_id", F.col("version_at").alias("valid_from"), "source", *COLUMNS, marks), "versions")
    compared = _beside(stored.select("app_id", "valid_from", "marks"), "marks", "before", F.lag, F.max_by)
    differing = F.array_compact(F.array(*[F.when(F.col("before")[i] != F.col("marks")[i], c) for i, c in enumerate(names)]))
    kept = compared.select("app_id", "valid_from", "before", differing.alias("changed")).where(
        "before is null or size(changed) > 0"
    )
    periods = _beside(materialize(kept.drop("before"), "changes"), "valid_from", "valid_to", F.lead, F.min_by)
    return periods.join(stored, ["app_id", "valid_from"]).select(
        "app_id", "valid_from", "valid_to", "source", "changed", *COLUMNS
    )


def catalog_at(history: DataFrame, time: Column) -> DataFrame:
    """The catalog as it was at ``time``: one row for each app known by then."""
    held = (F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))
    return history.where(held).select("app_id", F.col("valid_from").alias("crawled_at"), *COLUMNS)


def run_catalog_history(spark: SparkSession, source_dir: str, history_path: str) -> DataFrame:
    """Write the history table, sorted by app and time, and return it."""
    files.write_table(version_history(all_versions(spark, source_dir)), history_path, sort_by=["app_id", "valid_from"])
    return spark.read.parquet(history_path)


def catalog_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_catalog_history(spark, source_dir, new_run_folder(spark, "catalog-history"))
