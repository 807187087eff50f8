"""Whole jobs with sinks: laws on reruns, skips and incremental updates."""

from pyspark.sql import functions as F

from ludora.plans import catalog as cat
from ludora.plans import features as feat
from ludora.plans import ingest, users


def test_feature_job_tables(spark, sf001, tmp_path):
    out = str(tmp_path / "features")
    feat.run_feature_job(spark, sf001, out)
    vectors = spark.read.parquet(f"{out}/vectors")
    assert {"app_id", "name", "header_image", *feat.CHANNEL_NAMES} <= set(vectors.columns)
    assert vectors.count() == cat.complete_games(spark, sf001).count()
    rows = spark.read.parquet(f"{out}/features").count()
    assert rows == feat.catalog_features(spark, sf001).count()


def test_validation_quarantines_and_passes_the_rest(spark, sf001, tmp_path):
    clean = cat.run_catalog_validation(spark, sf001, str(tmp_path / "quarantine"))
    bad = spark.read.parquet(str(tmp_path / "quarantine"))
    latest = cat.catalog_latest(spark, sf001)
    assert clean.count() + bad.count() == latest.count()
    assert clean.join(bad, "app_id").count() == 0
    assert bad.where(F.size("problems") == 0).count() == 0


def test_refresh_saves_only_on_change(spark, sf001, tmp_path):
    changed = ingest.run_refresh_app_list(spark, sf001, str(tmp_path / "snap"), str(tmp_path / "crawl"))
    assert changed == (ingest.refresh_app_list(spark, sf001).count() > 0)
    if changed:
        crawl = spark.read.parquet(str(tmp_path / "crawl"))
        assert crawl.count() == crawl.distinct().count()


def test_upsert_libraries_rerun_changes_nothing(spark, sf001, tmp_path):
    first = users.upsert_libraries(spark, sf001)
    again = users.upsert_libraries(spark, sf001)
    assert sorted(first.collect()) == sorted(again.collect())
    assert first.groupBy("user_id").agg(F.countDistinct("source").alias("s")).where("s > 1").count() == 0
