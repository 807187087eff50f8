"""Crawl ingestion: replies become catalog records, review summaries, app lists and progress reports.

The crawlers' network loops are replaced by the crawl log (one row per reply);
these jobs turn that log into tables. Every request is processed, the last one
included, and every considered failure is recorded with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludora.functions import json as js
from ludora.operators import replies
from ludora.operators.common import first_per_key, materialize
from ludora.sources import files
from ludora.sources.tables import read_table
from ludora.sources.workspace import new_run_folder

PROGRESS_ENDPOINTS = ["details", "reviews"]


def responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "api_responses")


def classified_replies(spark: SparkSession, source_dir: str, *endpoints: str) -> DataFrame:
    """Classified replies of the given endpoints (all without any); the filter reaches the scan."""
    log = responses(spark, source_dir)
    return replies.classify(log.where(F.col("endpoint").isin(*endpoints)) if endpoints else log)


def first_valid_responses(spark: SparkSession, source_dir: str, *endpoints: str) -> DataFrame:
    return replies.first_valid(classified_replies(spark, source_dir, *endpoints))


def rejected_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return replies.rejects(classified_replies(spark, source_dir))


def crawl_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    replies_once = responses(spark, source_dir).dropDuplicates(["request_id", "attempt"])
    return replies_once.groupBy("endpoint", "status").agg(
        F.count(F.lit(1)).alias("replies"),
        F.countDistinct("request_id").alias("requests"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )


# ---------------------------------------------------------------- details and reviews


def detail_replies(valid: DataFrame, keep_body: bool = False) -> DataFrame:
    """(app_id, request_id, attempt, record, fetched_at) of every usable details reply.
    ``keep_body`` also keeps the reply body and the path of the record inside it."""
    details = valid.where(F.col("endpoint") == "details").withColumn("app_id", js.integer_text(F.col("target")))
    entry = F.try_element_at(js.as_object(js.parse(F.col("body"))), F.col("target"))
    return details.where(F.col("app_id").isNotNull()).select(
        "app_id",
        "request_id",
        "attempt",
        F.to_json(js.at(entry, "$.data")).alias("record"),
        "fetched_at",
        *([F.col("body"), F.array(F.col("target"), F.lit("data")).alias("data_path")] if keep_body else []),
    )


def detail_records(valid: DataFrame, keep_body: bool = False) -> DataFrame:
    """``detail_replies`` with one record per app, that of the lowest request id."""
    return first_per_key(detail_replies(valid, keep_body), ["app_id"], ["request_id", "attempt"])


def ingest_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return detail_records(first_valid_responses(spark, source_dir, "details")).drop("fetched_at")


def run_ingest_details(spark: SparkSession, source_dir: str, records_path: str, rejects_path: str) -> None:
    classified = classified_replies(spark, source_dir, "details")
    records = detail_records(replies.first_valid(classified))
    files.write_json_lines(records.select(F.col("record").alias("line")), records_path)
    rejected = replies.rejects(classified).where(F.col("endpoint") == "details")
    files.write_table(rejected, rejects_path)


def review_summaries(valid: DataFrame) -> DataFrame:
    reviews = valid.where(F.col("endpoint") == "reviews").withColumn("app_id", js.integer_text(F.col("target")))
    summaries = reviews.where(F.col("app_id").isNotNull()).select(
        "app_id",
        "request_id",
        "attempt",
        F.to_json(js.at(js.parse(F.col("body")), "$.query_summary")).alias("summary"),
    )
    return first_per_key(summaries, ["app_id"], ["request_id", "attempt"]).select("app_id", "summary")


def ingest_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_summaries(first_valid_responses(spark, source_dir, "reviews"))


def run_ingest_reviews(spark: SparkSession, source_dir: str, summaries_path: str, rejects_path: str) -> None:
    classified = classified_replies(spark, source_dir, "reviews")
    summaries = review_summaries(replies.first_valid(classified))
    files.write_json_lines(summaries.select(F.col("summary").alias("line")), summaries_path)
    files.write_table(replies.rejects(classified).where(F.col("endpoint") == "reviews"), rejects_path)


def scores(summaries: DataFrame) -> DataFrame:
    s = js.parse(F.col("summary"))
    total = js.integer_value(js.at(s, "$.total_reviews"))
    positive = js.integer_value(js.at(s, "$.total_positive"))
    return summaries.select(
        "app_id",
        total.alias("total_reviews"),
        positive.alias("total_positive"),
        js.integer_value(js.at(s, "$.total_negative")).alias("total_negative"),
        js.integer_value(js.at(s, "$.review_score")).alias("review_score"),
        F.try_variant_get(s, "$.review_score_desc", "string").alias("review_score_desc"),
        F.try_divide(positive.cast("double"), total.cast("double")).alias("positive_share"),
    )


def review_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return scores(ingest_reviews(spark, source_dir))


# ---------------------------------------------------------------- app lists


def app_list_rows(valid: DataFrame, *carried: str) -> DataFrame:
    """(request_id, app_id, name) per listed element with an integer appid, and columns ``carried`` from its reply."""
    lists = valid.where(F.col("endpoint") == "app_list")
    body = js.parse(F.col("body"))
    apps = F.coalesce(js.as_array(js.at(body, "$.applist.apps")), js.as_array(body))
    elements = lists.select("request_id", *carried, F.explode(apps).alias("e"))
    return elements.select(
        "request_id",
        js.integer_value(js.at(F.col("e"), "$.appid")).alias("app_id"),
        js.string_value(js.at(F.col("e"), "$.name")).alias("name"),
        *carried,
    ).where(F.col("app_id").isNotNull())


def read_app_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return app_list_rows(first_valid_responses(spark, source_dir, "app_list"))


def current_list(valid: DataFrame) -> DataFrame:
    """Rows of the newest usable full app list (target 'all'), by fetch time then request id."""
    full = valid.where((F.col("endpoint") == "app_list") & (F.col("target") == "all"))
    newest = full.select(
        F.max_by("request_id", F.struct("fetched_at", "request_id")).alias("request_id")
    ).where(F.col("request_id").isNotNull())
    return app_list_rows(full, "fetched_at").join(newest, "request_id", "left_semi")


def listed_apps(valid: DataFrame) -> DataFrame:
    return current_list(valid).select("app_id").distinct()


def snapshot(snapshots: DataFrame, newest: bool) -> DataFrame:
    edge = (F.max if newest else F.min)("snapshot_at")
    return snapshots.where(F.col("snapshot_at") == snapshots.select(edge).scalar())


def list_changes(old_ids: DataFrame, new_ids: DataFrame) -> DataFrame:
    old = old_ids.select("app_id").distinct().withColumn("in_old", F.lit(True))
    new = new_ids.select("app_id").distinct().withColumn("in_new", F.lit(True))
    both = old.join(new, "app_id", "full_outer")
    return both.where(F.col("in_old").isNull() | F.col("in_new").isNull()).select(
        "app_id", F.when(F.col("in_new"), "added").otherwise("removed").alias("change")
    )


def app_list_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    snaps = read_table(spark, source_dir, "app_snapshots")
    return list_changes(snapshot(snaps, newest=False), snapshot(snaps, newest=True))


def apps_to_crawl(saved_ids: DataFrame, new_ids: DataFrame) -> DataFrame:
    """Every app of the new list when it differs from the saved one as a set; nothing otherwise."""
    changed = list_changes(saved_ids, new_ids).exists()
    return new_ids.select("app_id").distinct().where(changed)


def refresh_app_list(spark: SparkSession, source_dir: str) -> DataFrame:
    saved = snapshot(read_table(spark, source_dir, "app_snapshots"), newest=True)
    return apps_to_crawl(saved, current_list(first_valid_responses(spark, source_dir, "app_list")))


def run_refresh_app_list(spark: SparkSession, source_dir: str, snapshot_path: str, crawl_path: str) -> bool:
    """Save the new list as the snapshot and write the apps to crawl, only when a list came and differs."""
    saved = snapshot(read_table(spark, source_dir, "app_snapshots"), newest=True)
    return save_changed_list(saved, fetched_list(spark, source_dir), snapshot_path, crawl_path)


def fetched_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """(app_id, name, snapshot_at) of the newest usable app list, stored so that all its readers see the same."""
    rows = current_list(first_valid_responses(spark, source_dir, "app_list"))
    return materialize(rows.select("app_id", "name", F.col("fetched_at").alias("snapshot_at")), "app-list")


def save_changed_list(saved: DataFrame, fetched: DataFrame, snapshot_path: str, crawl_path: str | None = None) -> bool:
    """Write ``fetched`` as the next snapshot if it has rows and other apps than ``saved``; else change nothing."""
    if fetched.isEmpty() or list_changes(saved, fetched).isEmpty():
        return False
    files.write_table(fetched, snapshot_path)
    if crawl_path:
        files.write_table(fetched.select("app_id").distinct(), crawl_path)
    return True


def save_app_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The saved app list as the next comparison reads it: replaced by a changed list, never by a failed fetch."""
    saved = snapshot(read_table(spark, source_dir, "app_snapshots"), newest=True)
    path = new_run_folder(spark, "snapshot")
    if save_changed_list(saved, fetched_list(spark, source_dir), path):
        return spark.read.parquet(path)
    return saved.select("app_id", "name", "snapshot_at")


# ---------------------------------------------------------------- progress


def ingest_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    listed = listed_apps(first_valid_responses(spark, source_dir, "app_list"))
    targets = (
        responses(spark, source_dir)
        .where(F.col("endpoint").isin(PROGRESS_ENDPOINTS))
        .select("endpoint", js.integer_text(F.col("target")).alias("app_id"))
        .distinct()
    )
    processed = targets.join(listed, "app_id", "left_semi").groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("processed")
    )
    endpoints = spark.createDataFrame([(e,) for e in PROGRESS_ENDPOINTS], "endpoint string")
    total = listed.select(F.count(F.lit(1))).scalar()
    out = endpoints.join(processed, "endpoint", "left").select(
        "endpoint", total.alias("listed"), F.coalesce("processed", F.lit(0)).cast("bigint").alias("processed")
    )
    return out.withColumn("share", F.try_divide(F.col("processed").cast("double"), F.col("listed").cast("double")))


def missing_app_records(spark: SparkSession, source_dir: str) -> DataFrame:
    valid = first_valid_responses(spark, source_dir, "app_list", "details")
    listed = listed_apps(valid)
    records = detail_records(valid).select("app_id")
    requested = (
        responses(spark, source_dir)
        .where(F.col("endpoint") == "details")
        .select(js.integer_text(F.col("target")).alias("app_id"))
        .distinct()
        .withColumn("requested", F.lit(True))
    )
    missing = listed.join(records, "app_id", "left_anti")
    return missing.join(requested, "app_id", "left").select(
        "app_id", F.coalesce("requested", F.lit(False)).alias("requested")
    )


def pending_details(spark: SparkSession, source_dir: str) -> DataFrame:
    classified = classified_replies(spark, source_dir, "app_list", "details")
    listed = listed_apps(replies.first_valid(classified))
    finished = replies.finished_requests(classified.where(F.col("endpoint") == "details"))
    requests = (
        responses(spark, source_dir)
        .where(F.col("endpoint") == "details")
        .select("request_id", js.integer_text(F.col("target")).alias("app_id"))
        .distinct()
    )
    flagged = requests.join(finished.withColumn("finished", F.lit(True)), "request_id", "left")
    per_app = flagged.groupBy("app_id").agg(
        F.max(F.coalesce("finished", F.lit(False)).cast("int")).alias("done"),
        F.max(F.col("finished").isNull().cast("int")).alias("tried"),
    )
    candidates = listed.join(per_app, "app_id", "left").where(F.coalesce("done", F.lit(0)) == 0)
    return candidates.select("app_id", (F.coalesce("tried", F.lit(0)) == 1).alias("tried"))
