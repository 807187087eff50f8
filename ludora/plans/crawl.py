"""What to request next from the store, most wanted first."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludora.functions import json as js
from ludora.operators import replies
from ludora.operators.common import materialize, number_rows
from ludora.plans import friends, ingest, users
from ludora.sources import files
from ludora.sources.tables import read_table

PRIVATE = 1
NEEDED = ("details", "reviews", "owned", "friends", "recent")


def finished_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """(endpoint, target_id) of requests that need no further attempt."""
    finished = replies.finished_requests(ingest.classified_replies(spark, source_dir, *NEEDED))
    requests = ingest.responses(spark, source_dir).where(F.col("endpoint").isin(*NEEDED))
    targets = requests.select("request_id", "endpoint", js.integer_text(F.col("target")).alias("target_id"))
    return targets.join(finished, "request_id", "left_semi").select("endpoint", "target_id").distinct()


def _needs(targets: DataFrame, endpoint: str, *known: DataFrame) -> DataFrame:
    """``targets`` (target_id) that none of the tables ``known`` has in its first column, as needs of ``endpoint``."""
    for table in known:
        targets = targets.join(table.select(F.col(table.columns[0]).alias("target_id")), "target_id", "left_anti")
    return targets.select(F.lit(endpoint).alias("endpoint"), "target_id")


def open_needs(spark: SparkSession, source_dir: str) -> DataFrame:
    """(endpoint, target_id): everything about listed apps and public players that is neither landed nor asked for in full."""
    apps = ingest.listed_apps(ingest.first_valid_responses(spark, source_dir, "app_list"))
    apps = materialize(apps.select(F.col("app_id").alias("target_id")), "listed")
    names = read_table(spark, source_dir, "player_names").where(F.col("visibility") != PRIVATE)
    players = names.select(F.col("user_id").alias("target_id"))
    catalog, owned, recent, links = (
        read_table(spark, source_dir, t) for t in ("game_catalog", "owned_games", "recent_games", "friend_links")
    )
    needs = [
        _needs(apps, "details", catalog.select("app_id")),
        _needs(apps, "reviews"),
        _needs(players, "owned", owned.select("user_id")),
        _needs(players, "friends", links.select("user_id")),
        # Who played nothing lately leaves no recent row, so a landed library counts as well.
        _needs(players, "recent", recent.select("user_id"), owned.select("user_id")),
    ]
    return reduce(DataFrame.union, needs).join(finished_targets(spark, source_dir), ["endpoint", "target_id"], "left_anti")


def demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """(app, target_id, demand): owners of each app, and friends of each player."""
    owners = users.latest_libraries(spark, source_dir).groupBy(F.col("app_id").alias("target_id"))
    friend_counts = friends.friend_edges_clean(spark, source_dir).groupBy(F.col("user_id").alias("target_id"))
    counts = [(True, owners), (False, friend_counts)]
    rows = [g.agg(F.count(F.lit(1)).alias("demand")).select(F.lit(a).alias("app"), "*") for a, g in counts]
    return rows[0].union(rows[1])


def crawl_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """(endpoint, target_id, demand, rank): every request still open, those that matter to most players first."""
    needs = open_needs(spark, source_dir).withColumn("app", F.col("endpoint").isin(*ingest.PROGRESS_ENDPOINTS))
    wanted = needs.join(demand(spark, source_dir), ["app", "target_id"], "left").select(
        "endpoint", "target_id", F.coalesce("demand", F.lit(0)).cast("bigint").alias("demand")
    )
    return number_rows(wanted, "endpoint", [F.desc("demand"), F.asc("target_id")])


def run_crawl_plan(spark: SparkSession, source_dir: str, out_path: str) -> None:
    """Write the plan in the order in which to send its requests."""
    files.write_table(crawl_plan(spark, source_dir), out_path, sort_by=["endpoint", "rank"])
