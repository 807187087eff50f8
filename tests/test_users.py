from ludora.plans import users as us


def test_quota_hand_worked(spark):
    library = spark.createDataFrame(
        [(7, 10, 5, 0), (7, 12, 90, 1), (7, 11, 90, 2), (7, 13, 0, 3), (7, 14, 40, 4), (7, 15, 7, 5)],
        "user_id bigint, app_id bigint, playtime bigint, position int",
    )
    seeds = us.seeds(library)
    assert [r.seed_id for r in seeds.orderBy("seed_rank").collect()] == [12, 11, 14, 15, 10]
    lists = [(s, r, 100 * s + r, "n", "h") for s in (10, 11, 12, 13, 14, 15) for r in range(1, 21)]
    neighbors = spark.createDataFrame(
        lists, "query_id bigint, rank int, item_id bigint, name string, header_image string"
    )
    assert us.recommend(seeds, neighbors).count() == 45
    without_11 = neighbors.where("query_id <> 11")
    recs = us.recommend(seeds, without_11)
    assert recs.count() == 35
    assert 13 not in {r.seed_id for r in recs.collect()}
