"""The catalog's history against a plain walk through the versions."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from ludora.functions import records
from ludora.plans import history
from ludora.sources.tables import SCHEMAS


def plain_history(rows):
    best = {}
    for r in rows:
        rank = (r["source_rank"], r["topic"] or "", r["partition"] or 0, r["offset"] or 0, r["request_id"] or "")
        key = (r["app_id"], r["version_at"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)

    def value(r, c):
        if c in records.RAW_TEXT_FIELDS and r[c] is not None:
            try:
                return ("json", json.dumps(json.loads(r[c]), sort_keys=True))
            except ValueError:
                return r[c]
        return r[c]

    out = []
    for (app, at), (_, r) in sorted(best.items(), key=lambda e: e[0]):
        last = out[-1] if out and out[-1]["app_id"] == app else None
        changed = [c for c in sorted(history.COLUMNS) if last and value(last, c) != value(r, c)]
        if last is None or changed:
            if last:
                last["valid_to"] = at
            out.append({**r, "valid_from": at, "valid_to": None, "changed": changed})
    return {(r["app_id"], r["valid_from"]): (r["valid_to"], r["source"], r["changed"], r["name"], r["platforms"]) for r in out}


def found_history(table):
    return {(r.app_id, r.valid_from): (r.valid_to, r.source, r.changed, r.name, r.platforms) for r in table.collect()}


def test_landed_tables(spark, sf001, tmp_path):
    found = history.run_catalog_history(spark, sf001, str(tmp_path / "history"))
    assert found.columns[5:] == [c for c in SCHEMAS["game_catalog"].names if c not in ("app_id", "crawled_at")]
    versions = [r.asDict(recursive=True) for r in history.all_versions(spark, sf001).collect()]
    expected = plain_history([r | {"request_id": str(r["request_id"] or "").zfill(12)} for r in versions])
    assert len(expected) > 100 and found_history(found) == expected
    day = F.lit("2019-06-01").cast("timestamp")
    then = history.catalog_at(found, day)
    known = {r["app_id"] for r in versions if r["version_at"] <= dt.datetime(2019, 6, 1)}
    assert sorted(r.app_id for r in then.select("app_id").collect()) == sorted(known)


def test_record_inside_a_reply_keeps_its_text(spark):
    body = '{ "7": {"success": true, "data": {"name": "n", "required_age": 17.0, "platforms": {"windows" :true}}}}'
    row = spark.createDataFrame([(body, ["7", "data"])], "body string, path array<string>")
    got = row.select(*records.exact_columns(F.col("body"), F.col("path"))).first()
    assert (got.name, got.required_age, got.platforms) == ("n", "17.0", '{"windows" :true}')
