from dataclasses import replace

from pyspark.sql import functions as F

from ludora.plans import features as feat
from ludora.plans import neighbors as nb

# Term sets of the hand-worked case: item -> (genres, description, about, device).
ITEMS = {
    1: (["Action"], [0, 1, 2], [10, 11], [20, 21]),
    2: (["Action"], [0, 1, 3], [12], [20, 21]),
    3: (["Action"], [4], [10, 11, 12], [22]),
    4: (["Action", "RPG"], [0, 1, 2], [10, 11], [20, 21]),
}


def sets(spark):
    rows = [(i, f"game {i}", None, g, d, a, v) for i, (g, d, a, v) in ITEMS.items()]
    return spark.createDataFrame(
        rows,
        "app_id bigint, name string, header_image string, genre_set array<string>, "
        "description array<int>, about array<int>, device array<int>",
    )


def lists(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.item_id, round(r.distance, 6), r.channel))
    return out


def test_hand_worked_neighbors(spark):
    got = lists(nb.top_neighbors(nb.scored_pairs(sets(spark))))
    assert got == {
        1: [(2, 0.1, "device"), (3, 0.333333, "about")],
        2: [(1, 0.1, "device"), (3, 0.666667, "about")],
        3: [(1, 0.333333, "about"), (2, 0.666667, "about")],
    }


def test_cap_applies_before_self_removal(spark):
    got = lists(nb.top_neighbors(nb.scored_pairs(sets(spark), cap=2)))
    assert [i for i, _, _ in got[1]] == [2]
    assert [i for i, _, _ in got[2]] == [1]
    assert [i for i, _, _ in got[3]] == [1, 2]


def test_block_beyond_the_cap_matches_all_pairs(spark, monkeypatch):
    items = {i: ({i % 7, 10 + i % 11}, {i}, {i % 5}) for i in range(600)}
    rows = [(i, f"game {i}", None, ["Action"], *map(sorted, terms)) for i, terms in items.items()]
    block = spark.createDataFrame(rows, sets(spark).schema)
    want = {}
    for q, a in items.items():
        scored = []
        for i, b in items.items():
            d = [1 - len(x & y) / len(x | y) for x, y in zip(a, b, strict=True)]
            d[2] += nb.DEVICE_PENALTY
            if i != q:
                scored.append((round(min(d), 6), i, nb.TEXT_CHANNELS[d.index(min(d))]))
        want[q] = [(i, d, c) for d, i, c in sorted(scored)[: nb.DEFAULT_K]]
    assert lists(nb.top_neighbors(nb.scored_pairs(block, cap=None))) == want
    monkeypatch.setattr(nb, "CANDIDATE_BROADCAST_ROWS", 0)
    assert lists(nb.top_neighbors(nb.scored_pairs(block, cap=None))) == want


def test_only_the_nearest_leave_a_large_genre_set(spark, monkeypatch):
    rows = [(i, f"game {i}", None, ["Action"], [i % 7, 10 + i % 11], [i], [i % 5]) for i in range(600)]
    block = spark.createDataFrame(rows, sets(spark).schema)
    monkeypatch.setattr(nb, "BLOCK_PART", 200)
    near = nb.scored_pairs(block, None, nb.DEFAULT_K)
    assert near.count() == 3 * 600 * nb.DEFAULT_K
    assert sorted(nb.top_neighbors(near).collect()) == sorted(nb.top_neighbors(nb.scored_pairs(block, None)).collect())


def test_channel_without_terms_has_no_distance(spark):
    rows = [(i, "n", None, ["Action"], [], [i], [1]) for i in range(2)]
    found = nb.scored_pairs(spark.createDataFrame(rows, sets(spark).schema)).collect()
    assert [(r.d_description, r.d_about, r.d_device) for r in found] == [(None, 1.0, 0.1)] * 2


def test_stored_features_give_the_same_lists(spark, sf001, tmp_path):
    channels = (replace(feat.DEFAULT_CHANNELS[0], min_df=nb.SMALL_CATALOG_MIN_DF), *feat.DEFAULT_CHANNELS[1:])
    feat.run_feature_job(spark, sf001, str(tmp_path / "features"), channels)
    stored = nb.run_neighbor_job(spark, sf001, str(tmp_path / "lists"), features_dir=str(tmp_path / "features"))
    want = nb.item_neighbors_small(spark, sf001).collect()
    assert want and sorted(map(str, stored.collect())) == sorted(map(str, want))


def test_laws_at_scale(spark, sf001):
    out = nb.item_neighbors(spark, sf001)
    assert out.where(F.col("query_id") == F.col("item_id")).count() == 0
    assert out.where((F.col("distance") < 0) | (F.col("distance") > 1.1)).count() == 0
    gaps = out.groupBy("query_id").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("n"))
    assert gaps.where(F.col("m") != F.col("n")).count() == 0
    items = nb.build_item_sets(spark, sf001).select("app_id", "genre_set")
    q = items.withColumnRenamed("app_id", "query_id").withColumnRenamed("genre_set", "qg")
    i = items.withColumnRenamed("app_id", "item_id").withColumnRenamed("genre_set", "ig")
    joined = out.join(q, "query_id").join(i, "item_id")
    assert joined.where(F.col("qg") != F.col("ig")).count() == 0


def test_repartitioning_changes_nothing(spark, sf001):
    a = nb.item_neighbors(spark, sf001)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = nb.item_neighbors(spark, sf001)
        assert sorted(a.collect()) == sorted(b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_shuffle_join_path_matches_broadcast_path(spark, sf001, monkeypatch):
    sets = nb.build_item_sets(spark, sf001)
    broadcast = nb.top_neighbors(nb.scored_pairs(sets)).collect()
    monkeypatch.setattr(nb, "CANDIDATE_BROADCAST_ROWS", 0)
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        shuffled = nb.top_neighbors(nb.scored_pairs(sets))
        rows = shuffled.collect()
        assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert sorted(rows) == sorted(broadcast)


def test_ranking_is_dealt_over_tasks_of_bounded_rows(spark, monkeypatch):
    monkeypatch.setattr(nb, "RANKED_ROWS", 1)
    games = sets(spark)
    rows = nb.channel_rows(nb.capped_distances(games))
    spread = nb.spread_rows(rows, games)
    # Three games with three candidates each and one with itself, in three channels.
    assert spread.rdd.getNumPartitions() == 3 * (3 * 3 + 1)
    assert sorted(spread.collect()) == sorted(rows.collect())
    # Each of the three games with neighbours is ranked in one task.
    assert spread.select("query_id", F.spark_partition_id()).distinct().count() == 3
