"""Classification of crawl replies: which replies count, which are usable, why others failed.

A request's replies are ordered by attempt. Rate-limited replies (429) do not
count; only the first two counted replies are considered. A considered reply is
usable when it is a 200 whose JSON body has the shape its endpoint needs. The
first usable considered reply is the request's answer; considered replies
before it (or all of them, if there is none) are rejects with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludora.functions import json as js
from ludora.operators.common import top_k_per_group

RATE_LIMITED = 429
CONSIDERED_REPLIES = 2


def _usable_shape(endpoint: Column, body: Column, target: Column) -> Column:
    entry = F.try_element_at(js.as_object(body), target)
    success = js.at(body, "$.success")
    return (
        F.when(endpoint == "app_list", js.is_array(body) | js.is_array(js.at(body, "$.applist.apps")))
        .when(endpoint == "details", js.is_true(js.at(entry, "$.success")) & js.is_object(js.at(entry, "$.data")))
        .when(
            endpoint == "reviews",
            (js.integer_value(success) == 1) & js.is_object(js.at(body, "$.query_summary")),
        )
        .when(endpoint.isin("resolve", "owned", "recent"), js.is_object(js.at(body, "$.response")))
        .when(endpoint == "friends", js.is_object(js.at(body, "$.friendslist")))
        .otherwise(F.lit(False))
    )


def _reason(endpoint: Column, status: Column, parsed: Column, target: Column) -> Column:
    shaped = js.is_object(parsed) | ((endpoint == "app_list") & js.is_array(parsed))
    has_key = F.array_contains(F.map_keys(js.as_object(parsed)), target)
    return (
        F.when(status != 200, "http_status")
        .when(parsed.isNull() | ~shaped, "malformed")
        .when((endpoint == "details") & ~F.coalesce(has_key, F.lit(False)), "wrong_key")
        .otherwise("unsuccessful")
    )


def classify(responses: DataFrame) -> DataFrame:
    """Considered replies with ``usable``, ``reason`` (null when usable) and ``first_usable``
    (the request's first usable considered attempt, null if none)."""
    js.accept_repeated_keys(responses)
    # Copies (equal request and attempt) share their status, so the rate-limit filter goes first and
    # reaches the scan. One shuffle by request id then serves the copy removal and the per-request
    # window: the bodies, the widest column, cross the network once.
    counted = (
        responses.where(F.col("status") != RATE_LIMITED)
        .repartition("request_id")
        .dropDuplicates(["request_id", "attempt"])
    )
    considered = top_k_per_group(
        counted, ["request_id"], [F.col("attempt")], CONSIDERED_REPLIES, rank_col="counted_rank"
    )
    parsed = js.parse(F.col("body"))
    ep, st, tg = F.col("endpoint"), F.col("status"), F.col("target")
    usable = (st == 200) & parsed.isNotNull() & F.coalesce(_usable_shape(ep, parsed, tg), F.lit(False))
    flagged = considered.select(
        "request_id", "attempt", "endpoint", "target", "status", "body", "fetched_at",
        usable.alias("usable"),
    ).withColumn("reason", F.when(~F.col("usable"), _reason(ep, st, js.parse(F.col("body")), tg)))
    first = F.min(F.when(F.col("usable"), F.col("attempt"))).over(Window.partitionBy("request_id"))
    return flagged.withColumn("first_usable", first)


def first_valid(classified: DataFrame) -> DataFrame:
    chosen = classified.where(F.col("usable") & (F.col("attempt") == F.col("first_usable")))
    return chosen.select("request_id", "endpoint", "target", "attempt", "body", "fetched_at")


def rejects(classified: DataFrame) -> DataFrame:
    failed = classified.where(
        ~F.col("usable") & (F.col("first_usable").isNull() | (F.col("attempt") < F.col("first_usable")))
    )
    return failed.select("endpoint", "request_id", "attempt", "reason")


def finished_requests(classified: DataFrame) -> DataFrame:
    """Requests that need no further attempt: answered, or two counted replies received."""
    per_request = classified.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("considered"), F.max(F.col("usable").cast("int")).alias("answered")
    )
    return per_request.where((F.col("answered") == 1) | (F.col("considered") >= CONSIDERED_REPLIES)).select(
        "request_id"
    )
