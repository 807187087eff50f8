"""User-side jobs: profile unwrapping, libraries, seeds, recommendations and listings.

Libraries are the largest table and their keys are skewed (one free title is
in most libraries; a few users own thousands of games). Every step is a
pre-aggregated ``groupBy`` or a join that adaptive execution can split, and the
per-user top-n uses a row_number filter that is limited map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludora.functions import display
from ludora.functions import json as js
from ludora.functions.text import match_form
from ludora.operators import replies
from ludora.operators.common import DEFAULT_BROADCAST_ROWS, bounded_broadcast, broadcast_check, join_hot_keys
from ludora.operators.common import latest_per_key, materialize, top_k_per_group
from ludora.plans import catalog as cat
from ludora.plans import ingest, neighbor_store
from ludora.plans import neighbors as nb
from ludora.sources import files
from ludora.sources.tables import read_table

SEEDS = 5
FIRST_QUOTA = 11
RECENT_CAP = 100
PROFILE_ENDPOINTS = ["owned", "recent", "friends", "resolve"]


# ---------------------------------------------------------------- unwrapping profile replies


def chosen_user_replies(valid: DataFrame, endpoint: str) -> DataFrame:
    """Per user (integer target), the request whose answer was fetched last, ties by request id."""
    rows = valid.where(F.col("endpoint") == endpoint).withColumn("user_id", js.integer_text(F.col("target")))
    rows = rows.where(F.col("user_id").isNotNull()).select("user_id", "request_id", "body", "fetched_at")
    return latest_per_key(rows, ["user_id"], ["fetched_at", "request_id"])


def _games(chosen: DataFrame, cap: int | None = None) -> DataFrame:
    games = js.as_array(js.at(js.parse(F.col("body")), "$.response.games"))
    if cap is not None:
        games = F.slice(games, 1, cap)
    return chosen.select("user_id", "fetched_at", F.posexplode(games).alias("position", "e"))


def owned_rows(valid: DataFrame) -> DataFrame:
    e = F.col("e")
    games = _games(chosen_user_replies(valid, "owned"))
    return games.select(
        "user_id",
        js.integer_value(js.at(e, "$.appid")).alias("app_id"),
        F.try_variant_get(e, "$.playtime_forever", "bigint").alias("playtime"),
        F.col("position").cast("int"),
        "fetched_at",
    ).where(F.col("app_id").isNotNull())


def unwrap_owned(spark: SparkSession, source_dir: str) -> DataFrame:
    return owned_rows(ingest.first_valid_responses(spark, source_dir, "owned")).drop("fetched_at")


def recent_rows(valid: DataFrame, cap: int = RECENT_CAP) -> DataFrame:
    e = F.col("e")
    games = _games(chosen_user_replies(valid, "recent"), cap)
    return games.select(
        "user_id",
        js.integer_value(js.at(e, "$.appid")).alias("app_id"),
        F.try_variant_get(e, "$.playtime_2weeks", "bigint").alias("playtime_2weeks"),
        F.try_variant_get(e, "$.playtime_forever", "bigint").alias("playtime"),
        F.col("position").cast("int"),
    ).where(F.col("app_id").isNotNull())


def unwrap_recent(spark: SparkSession, source_dir: str, cap: int = RECENT_CAP) -> DataFrame:
    return recent_rows(ingest.first_valid_responses(spark, source_dir, "recent"), cap)


def friend_rows(valid: DataFrame) -> DataFrame:
    chosen = chosen_user_replies(valid, "friends")
    friends = js.as_array(js.at(js.parse(F.col("body")), "$.friendslist.friends"))
    e = F.col("e")
    since = F.try_variant_get(e, "$.friend_since", "bigint")
    return (
        chosen.select("user_id", F.explode(friends).alias("e"))
        .select(
            "user_id",
            F.try_variant_get(e, "$.userid", "bigint").alias("friend_id"),
            F.when(since != 0, F.timestamp_seconds(since)).alias("friend_since"),
        )
        .where(F.col("friend_id").isNotNull())
    )


def unwrap_friends(spark: SparkSession, source_dir: str) -> DataFrame:
    return friend_rows(ingest.first_valid_responses(spark, source_dir, "friends"))


def resolved_users(valid: DataFrame) -> DataFrame:
    """(user_id, user_name): names the resolve endpoint answered with a user id."""
    rows = valid.where(F.col("endpoint") == "resolve")
    uid = F.try_variant_get(js.parse(F.col("body")), "$.response.userid", "bigint")
    return rows.select(uid.alias("user_id"), F.col("target").alias("user_name")).where(
        F.col("user_id").isNotNull()
    ).distinct()


# ---------------------------------------------------------------- names


def typed_names(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = read_table(spark, source_dir, "api_responses").where(F.col("endpoint") == "resolve")
    return rows.select(F.col("target").alias("name")).distinct()


def resolve(names: DataFrame, players: DataFrame) -> DataFrame:
    """(name, user_id): each distinct typed name with the smallest matching user id, or null."""
    directory = (
        players.where(F.col("vanity_name").isNotNull())
        .groupBy(match_form(F.col("vanity_name")).alias("form"))
        .agg(F.min("user_id").alias("user_id"))
    )
    typed = names.select("name").distinct().withColumn("form", match_form(F.col("name")))
    return typed.join(directory, "form", "left").select("name", "user_id")


def resolve_names(spark: SparkSession, source_dir: str, names: list[str] | None = None) -> DataFrame:
    typed = (
        spark.createDataFrame([(n,) for n in names], "name string")
        if names is not None
        else typed_names(spark, source_dir)
    )
    return resolve(typed, read_table(spark, source_dir, "player_names"))


def vanity_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    players = read_table(spark, source_dir, "player_names").where(F.col("vanity_name").isNotNull())
    named = players.select(match_form(F.col("vanity_name")).alias("match_form"), "user_id", "vanity_name")
    shared = named.groupBy("match_form").agg(F.countDistinct("user_id").alias("users")).where(F.col("users") > 1)
    return named.join(shared, "match_form").select("match_form", "user_id", "vanity_name", "users")


def profile_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "api_responses").where(F.col("endpoint").isin(PROFILE_ENDPOINTS))


def ingest_user_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    resp = profile_responses(spark, source_dir)
    valid = replies.first_valid(replies.classify(resp))
    users = (
        resp.where(F.col("endpoint").isin("owned", "recent", "friends"))
        .select(js.integer_text(F.col("target")).alias("user_id"))
        .where(F.col("user_id").isNotNull())
        .distinct()
    )

    def counts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))

    owned_reply = chosen_user_replies(valid, "owned")
    response = js.at(js.parse(F.col("body")), "$.response")
    private_owned = owned_reply.where(js.is_object(response) & js.at(response, "$.games").isNull()).select(
        "user_id"
    )
    private_friends = resp.where((F.col("endpoint") == "friends") & (F.col("status") == 401)).select(
        js.integer_text(F.col("target")).alias("user_id")
    )
    private = private_owned.union(private_friends).distinct().withColumn("private", F.lit(True))
    answered = (
        resp.where(F.col("endpoint") == "resolve")
        .select(F.try_variant_get(js.parse(F.col("body")), "$.response.userid", "bigint").alias("user_id"))
        .where(F.col("user_id").isNotNull())
        .distinct()
        .withColumn("resolved", F.lit(True))
    )
    out = (
        users.join(counts(owned_rows(valid), "owned_games"), "user_id", "left")
        .join(counts(recent_rows(valid), "recent_games"), "user_id", "left")
        .join(counts(friend_rows(valid), "friends"), "user_id", "left")
        .join(private, "user_id", "left")
        .join(answered, "user_id", "left")
    )
    return out.select(
        "user_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["owned_games", "recent_games", "friends"]],
        F.coalesce("private", F.lit(False)).alias("private"),
        F.coalesce("resolved", F.lit(False)).alias("resolved"),
    )


def run_ingest_user_profiles(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Write ownership, recent play, friend edges, resolved users and rejects; return the report."""
    resp = profile_responses(spark, source_dir)
    classified = replies.classify(resp)
    valid = replies.first_valid(classified)
    files.write_table(owned_rows(valid).drop("fetched_at"), f"{out_dir}/ownership", sort_by=["user_id"])
    files.write_table(recent_rows(valid), f"{out_dir}/recent_play", sort_by=["user_id"])
    files.write_table(friend_rows(valid), f"{out_dir}/friends", sort_by=["user_id"])
    files.write_table(resolved_users(valid), f"{out_dir}/users")
    files.write_table(replies.rejects(classified), f"{out_dir}/rejects")
    return ingest_user_profiles(spark, source_dir)


# ---------------------------------------------------------------- libraries


def latest_fetch_rows(rows: DataFrame) -> DataFrame:
    """Rows of each user's greatest fetched_at, copies (equal user, app, fetch time) once.

    The copy removal runs first, on well-spread keys; the semi-join with each
    user's latest fetch time is then a join that adaptive execution may split
    for users with very large libraries.
    """
    once = rows.dropDuplicates(["user_id", "app_id", "fetched_at"])
    newest = rows.groupBy("user_id").agg(F.max("fetched_at").alias("fetched_at"))
    return once.join(newest, ["user_id", "fetched_at"], "left_semi")


def libraries(owned: DataFrame) -> DataFrame:
    latest = latest_fetch_rows(owned)
    return latest.select(
        "user_id", "app_id", F.col("playtime_forever").alias("playtime"), "position", "fetched_at"
    )


def latest_libraries(spark: SparkSession, source_dir: str) -> DataFrame:
    return libraries(read_table(spark, source_dir, "owned_games"))


def latest_recent(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_fetch_rows(read_table(spark, source_dir, "recent_games"))


def seeds(library: DataFrame, n: int = SEEDS) -> DataFrame:
    ranked = top_k_per_group(
        library, ["user_id"], [F.desc("playtime"), F.asc("position"), F.asc("app_id")], n, rank_col="seed_rank"
    )
    return ranked.select(
        "user_id", F.col("seed_rank").cast("int"), F.col("app_id").alias("seed_id"), "playtime"
    )


def top_played_seeds(spark: SparkSession, source_dir: str, n: int = SEEDS) -> DataFrame:
    return seeds(latest_libraries(spark, source_dir), n)


def recommend(
    user_seeds: DataFrame,
    neighbors: DataFrame,
    base_url: str = display.DEFAULT_STORE_URL,
    first_quota: int = FIRST_QUOTA,
    max_list_rows: int = DEFAULT_BROADCAST_ROWS,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Neighbours of each seed, ``first_quota + 1 - seed_rank`` of them (11, 10, 9, 8, 7).

    The neighbour table is broadcast when a count proves it small. Beyond that
    both sides are shuffled, and seeds that very many users share are split, so
    that none of them fills a task. ``carried`` names further columns of the
    lists to keep.
    """
    lists = neighbors.where(F.col("rank") <= first_quota).select(
        F.col("query_id").alias("seed_id"), "rank", "item_id", "name", "header_image", *carried
    )
    lists, small = broadcast_check(lists, max_list_rows)
    joined = (
        user_seeds.join(F.broadcast(lists), "seed_id") if small else join_hot_keys(user_seeds, lists, "seed_id", "user_id")
    ).where(
        F.col("rank") <= F.lit(first_quota + 1) - F.col("seed_rank")
    )
    return joined.select(
        "user_id",
        "seed_rank",
        "seed_id",
        "rank",
        "item_id",
        "name",
        "header_image",
        display.item_url(F.col("item_id"), base_url).alias("url"),
        *carried,
    )


def user_recommendations(
    spark: SparkSession, source_dir: str, base_url: str = display.DEFAULT_STORE_URL
) -> DataFrame:
    """All users' recommendations from freshly computed neighbour lists (stored once, then broadcast
    when small); ``run_user_recommendations`` reads a stored neighbour table instead."""
    return recommend(top_played_seeds(spark, source_dir), nb.item_neighbors(spark, source_dir), base_url)


def run_user_recommendations(spark: SparkSession, source_dir: str, neighbors_path: str, out_path: str) -> None:
    """Recommendations for all users from the lists that ``neighbor_store`` keeps, reading only those of the seeds."""
    user_seeds = top_played_seeds(spark, source_dir)
    lists = neighbor_store.read_lists(spark, neighbors_path, user_seeds.select("seed_id"))
    files.write_table(recommend(user_seeds, lists), out_path, sort_by=["user_id"])


def recommend_by_name(
    spark: SparkSession,
    source_dir: str,
    names: list[str] | None = None,
    base_url: str = display.DEFAULT_STORE_URL,
) -> DataFrame:
    resolved = resolve_names(spark, source_dir, names).where(F.col("user_id").isNotNull())
    asked = top_played_seeds(spark, source_dir).join(resolved, "user_id", "left_semi")
    recs = recommend(asked, nb.item_neighbors(spark, source_dir), base_url).withColumnRenamed("name", "item_name")
    return resolved.join(recs, "user_id").select(
        "name",
        "user_id",
        "seed_rank",
        "seed_id",
        "rank",
        "item_id",
        "item_name",
        "header_image",
        "url",
    )


def recommendation_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often the recommendations of each seed rank and text channel name games that the user owns and plays.

    A seed recommended by another seed says nothing, so such rows are left out.
    """
    library = materialize(latest_libraries(spark, source_dir), "libraries")
    user_seeds = materialize(seeds(library), "seeds")
    recommended = recommend(user_seeds, nb.item_neighbors(spark, source_dir), carried=("channel",))
    own_seeds = user_seeds.select("user_id", F.col("seed_id").alias("item_id"))
    owned = library.select("user_id", F.col("app_id").alias("item_id"), F.lit(1).alias("has"), "playtime")
    judged = recommended.join(own_seeds, ["user_id", "item_id"], "left_anti").join(owned, ["user_id", "item_id"], "left")
    counts = judged.groupBy("seed_rank", "channel").agg(
        F.count(F.lit(1)).alias("recommended"),
        F.countDistinct("user_id").alias("users"),
        F.count("has").alias("owned"),
        F.count_if(F.col("playtime") > 0).alias("played"),
    )
    return counts.withColumn("owned_share", F.col("owned") / F.col("recommended"))


def seeds_without_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    user_seeds = top_played_seeds(spark, source_dir)
    stored = materialize(nb.item_neighbors(spark, source_dir), "neighbors")
    listed = stored.select(F.col("query_id").alias("seed_id")).distinct().withColumn("listed", F.lit(1))
    per_user = user_seeds.join(listed, "seed_id", "left").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("seeds"),
        F.sum(F.when(F.col("listed").isNull(), 1).otherwise(0)).cast("bigint").alias("seeds_without_list"),
    )
    rec_rows = recommend(user_seeds, stored).groupBy(
        "user_id"
    ).agg(F.count(F.lit(1)).alias("rows"))
    return per_user.join(rec_rows, "user_id", "left").select(
        "user_id", "seeds", "seeds_without_list", F.coalesce("rows", F.lit(0)).alias("rows")
    )


def library_listing(spark: SparkSession, source_dir: str, base_url: str = display.DEFAULT_STORE_URL) -> DataFrame:
    library = latest_libraries(spark, source_dir)
    cards = cat.item_cards(spark, source_dir, base_url)
    listed = library.join(bounded_broadcast(cards), "app_id", "left")
    return listed.select(
        "user_id",
        "position",
        "app_id",
        "playtime",
        "name",
        "short_description",
        "header_image",
        "url",
        "publishers",
        "release_date",
    )


def user_library_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    library = latest_libraries(spark, source_dir)
    recent = latest_recent(spark, source_dir).select("user_id", "app_id").distinct()
    owned = library.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("owned"),
        F.coalesce(F.sum("playtime"), F.lit(0)).alias("total_playtime"),
        F.count(F.when(F.col("playtime") == 0, 1)).alias("unplayed"),
    )
    flagged = recent.join(
        library.select("user_id", "app_id").withColumn("owned_flag", F.lit(1)), ["user_id", "app_id"], "left"
    )
    recent_counts = flagged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("recent"), F.count(F.when(F.col("owned_flag").isNull(), 1)).alias("recent_not_owned")
    )
    both = owned.join(recent_counts, "user_id", "full_outer")
    return both.select(
        "user_id",
        *[
            F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
            for c in ["owned", "total_playtime", "unplayed", "recent", "recent_not_owned"]
        ],
    )


def game_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    library = latest_libraries(spark, source_dir)
    return library.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("owners"),
        F.count(F.when(F.col("playtime") > 0, 1)).alias("played_owners"),
        F.sum("playtime").alias("total_playtime"),
        F.median("playtime").cast("double").alias("median_playtime"),
    )


def newest_fetches(landed: DataFrame, crawled: DataFrame, crawl_fetch: DataFrame) -> DataFrame:
    """Each user's rows of the newer fetch, landed or crawled; ties keep the landed one.

    Both have user_id and source; ``crawl_fetch`` (user_id, crawl_at) also names
    users whose reply showed no games, which then have no rows.
    """
    landed_fetch = landed.groupBy("user_id").agg(F.max("fetched_at").alias("landed_at"))
    fetches = crawl_fetch.join(landed_fetch, "user_id", "full_outer")
    newer = F.col("landed_at").isNull() | (F.col("crawl_at") > F.col("landed_at"))
    winner = fetches.select("user_id", F.when(newer, "crawl").otherwise("landed").alias("source"))
    return landed.unionByName(crawled, allowMissingColumns=True).join(winner, ["user_id", "source"], "left_semi")


def merged_recent(spark: SparkSession, source_dir: str) -> DataFrame:
    """(user_id, app_id): the games in each user's newest list of recent play, landed or crawled."""
    landed = latest_recent(spark, source_dir).select("user_id", "app_id", "fetched_at", F.lit("landed").alias("source"))
    valid = ingest.first_valid_responses(spark, source_dir, "recent")
    crawl_fetch = chosen_user_replies(valid, "recent").select("user_id", F.col("fetched_at").alias("crawl_at"))
    crawled = recent_rows(valid).select("user_id", "app_id", F.lit("crawl").alias("source"))
    return newest_fetches(landed, crawled, crawl_fetch).select("user_id", "app_id").distinct()


def upsert_libraries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge crawled owned-games replies into the landed libraries: per user the newer fetch wins,
    ties keep the landed one; a private reply still counts as a fetch with no rows."""
    landed = latest_libraries(spark, source_dir).withColumn("source", F.lit("landed"))
    valid = ingest.first_valid_responses(spark, source_dir, "owned")
    crawl_fetch = chosen_user_replies(valid, "owned").select("user_id", F.col("fetched_at").alias("crawl_at"))
    crawled = owned_rows(valid)
    crawled = crawled.groupBy("user_id", "app_id").agg(
        F.min_by(F.struct("playtime", "position", "fetched_at"), F.col("position")).alias("r")
    ).select("user_id", "app_id", "r.playtime", "r.position", "r.fetched_at", F.lit("crawl").alias("source"))
    return newest_fetches(landed, crawled, crawl_fetch).select(
        "user_id", "app_id", "playtime", "position", "fetched_at", "source"
    )


def run_upsert_libraries(spark: SparkSession, source_dir: str, out_path: str) -> None:
    """Write the merged ownership table; a user's rows change only when the crawl is newer."""
    files.write_table(upsert_libraries(spark, source_dir), out_path, sort_by=["user_id"])
