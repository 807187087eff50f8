"""Sinks write what they promise and read back unchanged."""

import json

from pyspark.sql import functions as F

from ludora.plans import catalog as cat
from ludora.plans import features as feat
from ludora.plans import ingest
from ludora.plans import neighbors as nb


def test_catalog_lines_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "lines")
    cat.run_export_catalog_lines(spark, sf001, out)
    lines = [r.value for r in spark.read.text(out).collect()]
    latest = {r.app_id: r for r in cat.catalog_latest(spark, sf001).collect()}
    assert len(lines) == len(latest)
    for line in lines:
        assert "\n" not in line and "\r" not in line
        rec = json.loads(line)
        row = latest[rec["app_id"]]
        assert rec.get("name") == row.name
        assert rec.get("detailed_description") == row.detailed_description
        assert rec.get("genres") == ([g.asDict() for g in row.genres] if row.genres is not None else None)


def test_feature_vectors_shape(spark, sf001):
    complete = cat.complete_games(spark, sf001)
    features, vocabulary = feat.build_features(complete)
    sizes = {r.channel: r["count"] for r in vocabulary.groupBy("channel").count().collect()}
    rows = feat.feature_vectors(complete, features, vocabulary).collect()
    assert len(rows) == complete.count()
    for r in rows[:50]:
        for c in feat.CHANNEL_NAMES:
            v = r[c]
            assert v.size == sizes.get(c, 0)
            assert list(v.indices) == sorted(v.indices)


def test_neighbor_table_and_export(spark, sf001, tmp_path):
    stored = nb.run_neighbor_job(spark, sf001, str(tmp_path / "table"), str(tmp_path / "lists"))
    some = [r.query_id for r in stored.select("query_id").distinct().limit(3).collect()]
    looked = nb.lookup_lists(stored, some + some + [-1])
    assert looked.count() == stored.where(F.col("query_id").isin(some)).count()
    exported = spark.read.json(str(tmp_path / "lists"))
    assert exported.count() == stored.count()


def test_ingest_details_writes_records_and_rejects(spark, sf001, tmp_path):
    ingest.run_ingest_details(spark, sf001, str(tmp_path / "records"), str(tmp_path / "rejects"))
    lines = spark.read.text(str(tmp_path / "records")).count()
    assert lines == ingest.ingest_details(spark, sf001).count()
    rejects = spark.read.parquet(str(tmp_path / "rejects"))
    assert rejects.where(F.col("endpoint") != "details").count() == 0


def test_query_views_binds_parameters(spark, sf001):
    from ludora.plans import views

    latest = cat.catalog_latest(spark, sf001)
    out = views.query_views(
        spark, {"latest": latest}, "SELECT count(*) AS n FROM latest WHERE type = :t", {"t": "game"}
    )
    assert out.first().n == latest.where(F.col("type") == "game").count()


def test_lookup_pushes_the_id_filter_to_the_scan(spark, sf001, tmp_path):
    stored = nb.run_neighbor_job(spark, sf001, str(tmp_path / "table"))
    ids = [r.query_id for r in stored.select("query_id").distinct().limit(2).collect()]
    plan = nb.lookup_lists(stored, ids)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(query_id" in plan or "PushedFilters: [IsNotNull(query_id), In(query_id" in plan
