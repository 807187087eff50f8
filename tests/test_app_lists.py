"""The saved app list survives failed fetches, carries its time and settles after one run."""

import datetime as dt

from pyspark.sql import functions as F

from ludora.functions import json as js
from ludora.plans import ingest, users

AT = dt.datetime(2019, 5, 1)
SCHEMA = "app_id bigint, name string, snapshot_at timestamp"


def test_failed_fetch_changes_nothing(spark, tmp_path):
    saved = spark.createDataFrame([(10, "a", AT)], SCHEMA)
    path = str(tmp_path / "list")
    assert not ingest.save_changed_list(saved, saved.limit(0), path)
    assert not (tmp_path / "list").exists()


def test_changed_list_is_saved_once(spark, tmp_path):
    saved = spark.createDataFrame([(10, "a", AT)], SCHEMA)
    fetched = spark.createDataFrame([(10, "b", AT), (20, None, AT)], SCHEMA)
    path = str(tmp_path / "list")
    assert ingest.save_changed_list(saved, fetched, path)
    again = spark.read.parquet(path)
    assert again.columns == ["app_id", "name", "snapshot_at"] and again.count() == 2
    assert not ingest.save_changed_list(again, fetched, str(tmp_path / "next"))


def test_json_is_one_whole_value(spark):
    # Made up for the test: complete, trailing, joined and broken JSON texts.
    texts = ['{"a": 1}', '{"a":1} junk', "1,2", "null", "", "[1", ' [1] ', None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(js.parse(F.col("t")).isNotNull())
    assert [r[0] for r in rows.collect()] == [True, False, False, True, False, False, True, False]


def test_endpoint_filter_reaches_the_scan(spark, sf0001):
    plan = ingest.ingest_details(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(endpoint,details)" in plan


def test_recommendations_by_name_equal_those_of_all_users(spark, sf001):
    named = users.recommend_by_name(spark, sf001)
    known = {(r.user_id, r.seed_id, r["rank"], r.item_id) for r in users.user_recommendations(spark, sf001).collect()}
    asked = {r.user_id for r in users.resolve_names(spark, sf001).collect()}
    got = {(r.user_id, r.seed_id, r["rank"], r.item_id) for r in named.collect()}
    assert got == {row for row in known if row[0] in asked}
