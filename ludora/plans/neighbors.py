"""Neighbour job: for every eligible game, the nearest games of the same genre set.

Plan, Spark-first:

* the item set table (eligible games with sorted term-index arrays of the three
  text channels) is materialized once with ``checkpoint()`` so every branch reads it;
* candidates are the ``cap`` lowest app ids of each genre block: a row_number
  filter that Spark pre-limits map-side (WindowGroupLimit), so a hot block is
  never shipped whole; without a cap, they are the whole block;
* query items meet their block's candidates in groups of bounded size, so a hot
  block is dealt over many tasks;
* the three channel distances of all pairs of a group are counted together, and
  only each query's nearest leave the group;
* the top 20 per query is a row_number filter on what is left.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludora.functions import similarity as sim
from ludora.functions.pair_distances import distance_function
from ludora.operators.common import bounded_broadcast, materialize, top_k_per_group
from ludora.plans import catalog as cat
from ludora.plans import features as feat
from ludora.sources import files

TEXT_CHANNELS = ["description", "about", "device"]
DEVICE_PENALTY = 0.1
DEFAULT_CAP = 500
DEFAULT_K = 20
CHANNEL_K = 500
# Candidate ids, or sizes of genre blocks, are broadcast up to this count.
CANDIDATE_BROADCAST_ROWS = 100_000
# Queries and candidates of a genre block that meet in one task at most, on average.
BLOCK_PART = 1000
# Rows of channel distances that one task ranks, about.
RANKED_ROWS = 2_000_000
SMALL_CATALOG_MIN_DF = 5


def item_sets(games: DataFrame, features: DataFrame) -> DataFrame:
    """Materialized item sets: the games with terms in all channels, with their genres and sorted term indices.

    Eligibility, genre set and the three term sets come from one aggregation of
    the feature rows per app, which keeps the app_id clustering of the features.
    """
    per_app = features.groupBy("app_id").agg(
        F.countDistinct("channel").alias("channels"),
        F.array_sort(F.collect_set(F.when(F.col("channel") == "genres", F.col("term")))).alias("genre_set"),
        *[
            F.array_sort(F.collect_list(F.when(F.col("channel") == c, F.col("term_index")))).alias(c)
            for c in TEXT_CHANNELS
        ],
    )
    kept = per_app.where(F.col("channels") == len(feat.CHANNEL_NAMES)).drop("channels")
    return materialize(games.select("app_id", "name", "header_image").join(kept, "app_id"))


def item_sets_of(latest: DataFrame, channels=feat.DEFAULT_CHANNELS) -> DataFrame:
    """Item sets of a latest-record catalog (vocabularies fitted on it)."""
    complete = cat.complete_records(latest)
    return item_sets(complete, feat.build_features(complete, channels)[0])


def stored_item_sets(spark: SparkSession, features_dir: str) -> DataFrame:
    """Item sets from the tables that the feature job stored in ``features_dir``."""
    games = files.read_table_at(spark, f"{features_dir}/vectors")
    return item_sets(games, files.read_table_at(spark, f"{features_dir}/features"))


def build_item_sets(spark: SparkSession, source_dir: str, channels=feat.DEFAULT_CHANNELS) -> DataFrame:
    return item_sets_of(cat.catalog_latest(spark, source_dir), channels)


# ---------------------------------------------------------------- candidates


def block_candidates(items: DataFrame, cap: int | None = DEFAULT_CAP) -> DataFrame:
    """The ``cap`` lowest app ids of each genre block (all of them without a cap)."""
    if cap is None:
        return items
    return top_k_per_group(items, ["genre_set"], [F.col("app_id")], cap, rank_col="block_rank")


def candidate_pairs(items: DataFrame, cap: int | None = DEFAULT_CAP) -> DataFrame:
    """(query_id, item_id): each item with its block's candidates other than itself."""
    cands = block_candidates(items.select("app_id", "genre_set"), cap).select(
        "genre_set", F.col("app_id").alias("item_id")
    )
    queries = items.select(F.col("app_id").alias("query_id"), "genre_set")
    pairs = queries.join(bounded_broadcast(cands, CANDIDATE_BROADCAST_ROWS), "genre_set")
    return pairs.where(F.col("query_id") != F.col("item_id")).select("query_id", "item_id")


def genre_candidates(spark: SparkSession, source_dir: str, cap: int | None = DEFAULT_CAP) -> DataFrame:
    return candidate_pairs(build_item_sets(spark, source_dir), cap)


def pair_distances(queries: DataFrame, cands: DataFrame, k: int | None = None, hashes: int = 0) -> DataFrame:
    """(query_id, item_id, d_description, d_about, d_device) of ``queries`` with each other game of their genre set.

    Both have the genre set and the term sets, ``cands`` names its games item_id.
    ``k`` keeps each query's nearest of at most ``BLOCK_PART`` candidates that
    meet in a task; ``hashes`` and a column ``limit`` are as ``distance_function`` has them.
    """
    sizes = [
        rows.groupBy("genre_set").agg(F.ceil(F.count(F.lit(1)) / BLOCK_PART).cast("int").alias(name))
        for rows, name in ((queries, "parts"), (cands, "slices"))
    ]
    sizes = bounded_broadcast(sizes[0].join(sizes[1], "genre_set"), CANDIDATE_BROADCAST_ROWS)

    def part(key: str, count: str) -> Column:
        return F.pmod(F.xxhash64(key), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    queries = queries.join(sizes, "genre_set").withColumn("part", part("query_id", "parts"))
    cands = cands.toDF(*cands.columns)  # both sides may come from one table
    cands = cands.join(sizes, "genre_set").withColumn("slice", part("item_id", "slices"))
    # Work grows with the pairs, not with the bytes, so the tasks are as many as configured.
    keys = ["genre_set", "part", "slice"]
    tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = [
        rows.drop("parts", "slices").repartition(tasks, *keys).groupBy(*keys)
        for rows in (queries.withColumn("slice", every("slices")), cands.withColumn("part", every("parts")))
    ]
    penalties = [DEVICE_PENALTY if c == "device" else 0.0 for c in TEXT_CHANNELS]
    columns = ", ".join(["query_id bigint", "item_id bigint", *[f"d_{c} double" for c in TEXT_CHANNELS]])
    return dealt[0].cogroup(dealt[1]).applyInArrow(distance_function(TEXT_CHANNELS, penalties, k, hashes), columns)


def capped_distances(
    sets: DataFrame,
    cap: int | None = DEFAULT_CAP,
    k: int | None = None,
    query_filter: Column | None = None,
    lsh: dict[str, list[tuple[int, int]]] | None = None,
) -> DataFrame:
    """``pair_distances`` of the games in ``sets`` with the candidates of their genre set.

    With ``lsh`` (channel -> MinHash coefficients) a channel distance is kept only
    when the two items' signatures collide in that channel; otherwise it is null.
    """
    carried = list(TEXT_CHANNELS)
    if lsh is not None:
        # Signatures are computed once per item, before the games meet.
        sets = sets.select("*", *[sim.minhash_signature(F.col(c), lsh[c]).alias(f"sig_{c}") for c in TEXT_CHANNELS])
        carried += [f"sig_{c}" for c in TEXT_CHANNELS]
    cands = block_candidates(sets.select("app_id", "genre_set", *carried), cap)
    queries = sets.select(F.col("app_id").alias("query_id"), "genre_set", *carried)
    if query_filter is not None:
        queries = queries.where(query_filter)
    hashes = 0 if lsh is None else len(lsh[TEXT_CHANNELS[0]])
    return pair_distances(queries, cands.select(F.col("app_id").alias("item_id"), "genre_set", *carried), k, hashes)


def with_names(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` with the name and header image of their item."""
    names = sets.select(F.col("app_id").alias("item_id"), "name", "header_image")
    distances = [f"d_{c}" for c in TEXT_CHANNELS]
    return pairs.join(names, "item_id").select("query_id", "item_id", "name", "header_image", *distances)


def scored_pairs(
    sets: DataFrame,
    cap: int | None = DEFAULT_CAP,
    k: int | None = None,
    lsh: dict[str, list[tuple[int, int]]] | None = None,
) -> DataFrame:
    """(query_id, item_id, name, header_image, d_description, d_about, d_device) per candidate pair.

    With ``k``, pairs that can't be among a game's ``k`` nearest are left out.
    """
    return with_names(capped_distances(sets, cap, k, lsh=lsh), sets)


def channel_rows(scored: DataFrame) -> DataFrame:
    """(query_id, item_id, channel, distance): one row per channel with a distance."""
    stacked = F.array(
        *[F.struct(F.lit(c).alias("channel"), F.col(f"d_{c}").alias("distance")) for c in TEXT_CHANNELS]
    )
    return scored.select("query_id", "item_id", F.inline(stacked)).where(F.col("distance").isNotNull())


def channel_scores(spark: SparkSession, source_dir: str, cap: int | None = DEFAULT_CAP) -> DataFrame:
    return channel_rows(capped_distances(build_item_sets(spark, source_dir), cap))


def nearest_per_channel(rows: DataFrame, k: int | None = CHANNEL_K, group=("query_id", "channel")) -> DataFrame:
    return top_k_per_group(rows, list(group), [F.col("distance"), F.col("item_id")], k)


def spread_rows(rows: DataFrame, sets: DataFrame, cap: int | None = DEFAULT_CAP) -> DataFrame:
    """``channel_rows`` of ``sets`` dealt by query over as many tasks as there are pairs for, so none sorts too many."""
    games = F.count(F.lit(1))
    pairs = sets.groupBy("genre_set").agg((games * (games if cap is None else F.least(games, F.lit(cap)))).alias("pairs"))
    most = len(TEXT_CHANNELS) * (pairs.agg(F.sum("pairs")).first()[0] or 0)
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(tasks, math.ceil(most / RANKED_ROWS)), "query_id")


def channel_top_k(spark: SparkSession, source_dir: str, k: int = CHANNEL_K) -> DataFrame:
    sets = build_item_sets(spark, source_dir)
    ranked = nearest_per_channel(spread_rows(channel_rows(capped_distances(sets)), sets), k)
    return ranked.select("query_id", "channel", F.col("rank").cast("int"), "item_id", "distance")


def best_channel(scored: DataFrame) -> DataFrame:
    """Smallest channel distance per candidate; ties go to description, then about, then device."""
    score = F.least(*[F.col(f"d_{c}") for c in TEXT_CHANNELS])
    channel = F.when(F.col("d_description") == F.col("score"), "description").when(
        F.col("d_about") == F.col("score"), "about"
    ).otherwise("device")
    with_score = scored.withColumn("score", score).where(F.col("score").isNotNull())
    return with_score.withColumn("channel", channel)


def top_neighbors(scored: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    ranked = top_k_per_group(best_channel(scored), ["query_id"], [F.col("score"), F.col("item_id")], k)
    return ranked.select(
        "query_id",
        F.col("rank").cast("int"),
        "item_id",
        "name",
        "header_image",
        "channel",
        F.col("score").alias("distance"),
    )


def item_neighbors(spark: SparkSession, source_dir: str, cap: int | None = DEFAULT_CAP, k: int = DEFAULT_K) -> DataFrame:
    return top_neighbors(scored_pairs(build_item_sets(spark, source_dir), cap, k), k)


def item_neighbors_uncapped(spark: SparkSession, source_dir: str) -> DataFrame:
    """``item_neighbors`` with every game of the same genre set as a candidate, however many there are."""
    return item_neighbors(spark, source_dir, cap=None)


def item_neighbors_small(spark: SparkSession, source_dir: str) -> DataFrame:
    """``item_neighbors`` for small catalogs: description terms count from five games on instead of a hundred."""
    first, *others = feat.DEFAULT_CHANNELS
    channels = (replace(first, min_df=SMALL_CATALOG_MIN_DF), *others)
    return top_neighbors(scored_pairs(build_item_sets(spark, source_dir, channels), DEFAULT_CAP, DEFAULT_K))


def similar_items_for_app(
    spark: SparkSession, source_dir: str, app_id: int | None = None, k: int = CHANNEL_K, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Per-channel nearest games of one chosen game (default: the lowest eligible app id)."""
    sets = build_item_sets(spark, source_dir)
    chosen = F.lit(app_id) if app_id is not None else sets.select(F.min("app_id")).scalar()
    rows = channel_rows(capped_distances(sets, cap, query_filter=F.col("query_id") == chosen))
    ranked = nearest_per_channel(rows, k, group=("query_id", "channel"))
    return ranked.select("channel", F.col("rank").cast("int"), "item_id", "distance")


def items_without_neighbors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The games whose genre set no other game has; every other game has a list."""
    sets = build_item_sets(spark, source_dir)
    alone = sets.groupBy("genre_set").agg(F.min("app_id").alias("app_id"), F.count(F.lit(1)).alias("games"))
    return sets.join(alone.where("games = 1").select("app_id"), "app_id", "left_semi").select("app_id", "name", "genre_set")


# ---------------------------------------------------------------- stored neighbour table


def run_neighbor_job(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    json_export_path: str | None = None,
    cap: int | None = DEFAULT_CAP,
    k: int = DEFAULT_K,
    features_dir: str | None = None,
) -> DataFrame:
    """Whole neighbour job from the raw catalog, or from the feature job's output in ``features_dir``:
    write the neighbour table (sorted by query id, so lookups skip row groups) and optionally one JSON
    list per query item. A full run replaces the whole export, so items that no longer have a list lose
    their old one."""
    sets = stored_item_sets(spark, features_dir) if features_dir else build_item_sets(spark, source_dir)
    files.write_table(top_neighbors(scored_pairs(sets, cap, k), k), table_path, sort_by=["query_id", "rank"])
    stored = spark.read.parquet(table_path)
    if json_export_path is not None:
        export_neighbor_lists(stored, json_export_path)
    return stored


def export_neighbor_lists(neighbors: DataFrame, path: str) -> None:
    """One JSON directory per query item, rank in line order (static overwrite of the export)."""
    (
        neighbors.repartition("query_id")
        .sortWithinPartitions("query_id", "rank")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("query_id")
        .json(path)
    )


def lookup_lists(neighbors: DataFrame, ids: DataFrame | list[int]) -> DataFrame:
    """Neighbour rows of the chosen query items only. A literal id list becomes a pushed-down
    ``IN`` filter; an id table becomes a semi-join (repeated ids never repeat rows)."""
    if isinstance(ids, list):
        return neighbors.where(F.col("query_id").isin(ids))
    chosen = ids.select(F.col(ids.columns[0]).alias("query_id"))
    return neighbors.join(chosen, "query_id", "left_semi")


def neighbor_lookup(spark: SparkSession, source_dir: str, ids: list[int] | None = None) -> DataFrame:
    """Stores the lists by key and reads those of the chosen games; by default the recently played ones."""
    from ludora.plans import neighbor_store
    from ludora.sources.tables import read_table
    from ludora.sources.workspace import new_run_folder

    path = new_run_folder(spark, "neighbors")
    neighbor_store.write_lists(item_neighbors(spark, source_dir), path)
    chosen = (
        spark.createDataFrame([(i,) for i in ids], "app_id bigint")
        if ids is not None
        else read_table(spark, source_dir, "recent_games").select("app_id")
    )
    return neighbor_store.read_lists(spark, path, chosen)
