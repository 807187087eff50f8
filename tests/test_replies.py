import datetime as dt

from pyspark.sql import functions as F

from ludora.functions import json as js
from ludora.operators import replies

T0 = dt.datetime(2019, 1, 1)

# Made-up crawl replies covering the hand-worked cases: rate limits, unsuccessful and
# truncated bodies, replies keyed by another app id.
OK = '{"%s": {"success": true, "data": {"type": "game", "name": "x"}}}'
FAIL = '{"%s": {"success": false}}'


def reply_rows():
    rows = []

    def add(req, target, replies_):
        for attempt, (status, body) in enumerate(replies_, start=1):
            rows.append((req, attempt, "details", target, status, body, T0))

    add("r0", "10", [(200, OK % 10)])
    add("r1", "11", [(429, None), (429, ""), (200, OK % 11)])
    add("r2", "12", [(200, FAIL % 12), (200, OK % 12)])
    add("r3", "13", [(200, '{"13": {"succ'), (200, OK % 13)])
    add("r4", "14", [(200, FAIL % 14), (200, FAIL % 14), (200, OK % 14)])
    add("r5", "15", [(200, OK % 99), (200, OK % 99)])
    return rows


def test_reply_cases(spark):
    df = spark.createDataFrame(
        reply_rows(),
        "request_id string, attempt int, endpoint string, target string, status int, body string, fetched_at timestamp",
    )
    classified = replies.classify(df)
    kept = {r.request_id: r.attempt for r in replies.first_valid(classified).collect()}
    assert kept == {"r0": 1, "r1": 3, "r2": 2, "r3": 2}
    rejects = sorted((r.request_id, r.attempt, r.reason) for r in replies.rejects(classified).collect())
    assert rejects == [
        ("r2", 1, "unsuccessful"),
        ("r3", 1, "malformed"),
        ("r4", 1, "unsuccessful"),
        ("r4", 2, "unsuccessful"),
        ("r5", 1, "wrong_key"),
        ("r5", 2, "wrong_key"),
    ]


def test_one_whole_json_value(spark):
    # Made-up texts: repeated keys are valid, text after a value isn't, whatever it imitates.
    cases = {
        '{"a":1,"a":2}': '{"a":2}', ' {"a":1} ': '{"a":1}', "5": "5", '{"a":1},0]junk': None, '{"a":1}x': None,
        '1,"1"]': None, '{"a":1': None, "": None, '"a': None, "[1],[2]": None,
    }
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    js.accept_repeated_keys(df)
    found = {r.t: r.v for r in df.select("t", js.parse(F.col("t")).cast("string").alias("v")).collect()}
    assert found == cases
