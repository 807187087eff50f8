"""Keeps the complete catalog current from the message topic.

Each micro-batch leaves the newest version of each of its apps in a log of a few
places that are used in turn. Before the first place is used again, the log is
merged into one of two tables, also used in turn. So at any time the tables and
the log together hold the newest version of every app, whatever stopped the job
and however often a batch is repeated, and old versions take no more room than
the log. Versions are chosen by an order that doesn't depend on their arrival.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludora.plans import catalog as cat
from ludora.plans import merge
from ludora.sources import files
from ludora.sources.workspace import new_run_folder
from ludora.streaming import messages as msg

LOG_PLACES = 8


def _stored(spark: SparkSession, paths: list[str]) -> DataFrame | None:
    """The versions in those of ``paths`` that have been written."""
    found = None
    for path in paths:
        try:
            rows = spark.read.parquet(path)
        except AnalysisException as err:
            if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                continue
            raise
        found = rows if found is None else found.unionByName(rows)
    return found


def _places(out_dir: str, log_places: int) -> tuple[list[str], list[str]]:
    return [f"{out_dir}/merged/{i}" for i in range(2)], [f"{out_dir}/log/{i}" for i in range(log_places)]


def _merge_batch(out_dir: str, log_places: int):
    merged, log = _places(out_dir, log_places)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        turn, place = divmod(batch_id, log_places)
        merge.newest_versions(batch).write.mode("overwrite").parquet(log[place])
        if place == log_places - 1:
            # The table that isn't replaced has all versions up to the last merge.
            versions = _stored(spark, [merged[1 - turn % 2], *log])
            merge.newest_versions(versions).write.mode("overwrite").parquet(merged[turn % 2])

    return apply


def run_full_catalog(
    spark: SparkSession, source: msg.MessageSource, start: DataFrame, out_dir: str, log_places: int = LOG_PLACES
) -> DataFrame:
    """Apply all waiting messages and replace the catalog table in ``out_dir`` by the newest version of every app.

    ``start`` is the catalog as crawled, one record per app. ``log_places`` must
    stay the same for one ``out_dir``. Undecodable values are kept with their
    position in ``quarantine``.
    """
    stream = merge.message_versions(msg.read_messages(spark, source), full=True)
    applied = (
        stream.writeStream.foreachBatch(_merge_batch(out_dir, log_places))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    undecodable = msg.decode(msg.read_messages(spark, source)).where("not ok")
    refused = (
        undecodable.select(*msg.POSITION, "timestamp", "value")
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/quarantine")
        .option("checkpointLocation", f"{out_dir}/_checkpoint_quarantine")
        .trigger(availableNow=True)
        .start()
    )
    applied.awaitTermination()
    refused.awaitTermination()
    merged, log = _places(out_dir, log_places)
    versions = merge.catalog_versions(start, full=True)
    if (streamed := _stored(spark, [*merged, *log])) is not None:
        versions = versions.unionByName(streamed)
    newest = merge.newest_versions(versions).select(
        "app_id", F.col("version_at").alias("crawled_at"), *merge.RECORD_COLUMNS
    )
    files.write_table(newest, f"{out_dir}/catalog", sort_by=["app_id"])
    return spark.read.parquet(f"{out_dir}/catalog")


def stream_full_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    start = cat.catalog_latest(spark, source_dir)
    return run_full_catalog(spark, msg.landed_topic(source_dir), start, new_run_folder(spark, "full-catalog"))
