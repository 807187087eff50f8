"""Stream jobs: restart from the checkpoint adds nothing and misses nothing."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ludora.functions import records
from ludora.streaming import messages as msg


def split_topic(src_dir, tmp_path):
    table = pq.read_table(f"{src_dir}/catalog_messages.parquet")
    n = table.num_rows
    first, second = table.slice(0, n // 2), table.slice(n // 2)
    # A redelivered copy of the first row lands in the second file as well.
    second = pa.concat_tables([second, table.slice(0, 1)])
    folder = tmp_path / "topic"
    folder.mkdir()
    return folder, first, second


def test_decode_flags_undecodable_values(spark):
    # Made-up message values: valid record, truncated JSON, non-JSON, array, missing appid.
    rows = [
        ("t", 0, 0, None, b'{"appid": 5, "type": "game", "name": "A"}'),
        ("t", 0, 1, None, b'{"appid": 6, "type": "ga'),
        ("t", 0, 2, None, b"hello"),
        ("t", 0, 3, None, b"[1, 2]"),
        ("t", 0, 4, None, b'{"name": "no id"}'),
        ("t", 0, 5, None, None),
    ]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key binary, value binary")
    df = df.withColumn("timestamp", F.current_timestamp())
    got = {r.offset: (r.ok, r.app_id) for r in msg.decode(df).collect()}
    assert got == {0: (True, 5), 1: (False, None), 2: (False, None), 3: (False, None), 4: (False, None), 5: (False, None)}


def test_raw_requirement_text_is_kept(spark):
    # A made-up record whose requirements object has spacing and a Unicode escape.
    text = '{"appid": 7, "pc_requirements": {"minimum": "<b>caf\\u00e9</b>",  "x": [1, 2.50]}, "platforms": []}'
    df = spark.createDataFrame([(text,)], "v string")
    row = df.select(*records.catalog_columns(F.col("v"))).first()
    assert row.pc_requirements == '{"minimum": "<b>caf\\u00e9</b>",  "x": [1, 2.50]}'
    assert row.platforms == "[]"


def test_describe_lines(spark, sf001):
    lines = msg.describe_messages(spark, sf001).collect()
    table = pq.read_table(f"{sf001}/catalog_messages.parquet").to_pylist()
    assert len(lines) == len(table)

    def show(b):
        return "None" if b is None else bytes(b).decode("utf-8", "replace")

    want = sorted(
        f"{r['topic']}:{r['partition']}:{r['offset']}: key={show(r['key'])} value={show(r['value'])}" for r in table
    )
    assert sorted(r.line for r in lines) == want


def test_subscription_by_topic_list_and_pattern(spark, sf001, tmp_path):
    batch = spark.read.parquet(f"{sf001}/catalog_messages.parquet")
    topic = batch.select("topic").first().topic
    want = batch.where(F.col("topic") == topic).select(*msg.POSITION).distinct().count()
    for i, source in enumerate(
        [
            msg.MessageSource(path=sf001, file_glob="catalog_messages.parquet", topics=[topic]),
            msg.MessageSource(path=sf001, file_glob="catalog_messages.parquet", pattern=topic[:3] + ".*"),
        ]
    ):
        out = str(tmp_path / f"sub{i}")
        msg.run_landing(spark, source, out)
        landed = msg.landed_messages(spark, out)
        if i == 0:
            assert landed.count() == want
        assert landed.where(F.col("topic") == topic).count() == want


def test_every_field_as_written(spark):
    # Made-up records with spacing, escapes, numbers where text is declared and values of the wrong type.
    text = (
        '{"appid": 7, "name": 1.50, "type": "caf\\u00e9\\n", "platforms": {"a" : [1, 2e3]}, "required_age": 18, '
        '"genres": [{"id": 1.0, "description": "A"}, {"id": "2"}, 5, null], "categories": [{"id": "2"}, {"id": 3, "x": 1}], '
        '"developers": ["a", {"b": 1}, null, ""], "publishers": "p", "release_date": {"coming_soon": 0, "date": true}, '
        '"mac_requirements": [], "header_image": null, "name": "last"}'
    )
    df = spark.createDataFrame([(text,), (None,)], "v string").select(*records.exact_columns(F.col("v")))
    row, nothing = df.collect()
    assert set(nothing) == {None}
    assert (row.type, row.name, row.required_age, row.header_image) == ("café\n", "last", "18", None)
    assert (row.platforms, row.mac_requirements, row.publishers) == ('{"a" : [1, 2e3]}', "[]", None)
    assert [g and tuple(g) for g in row.genres] == [("1.0", "A"), ("2", None), None, None]
    assert [tuple(c) for c in row.categories] == [(None, None), (3, None)]
    assert row.developers == ["a", '{"b": 1}', None, ""]
    assert tuple(row.release_date) == (None, "true")
