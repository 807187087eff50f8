"""The whole refresh: what it writes, what it carries over, and seeds that most users share."""

from pyspark.sql import functions as F
from ludora.plans import users as us


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_a_seed_of_half_the_users_is_split(spark, monkeypatch):
    from ludora.operators import common

    users = spark.range(20_000).select(
        F.col("id").alias("user_id"), F.lit(1).alias("seed_rank"), F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("seed_id")
    )
    lists = spark.createDataFrame(
        [(q, r, 100 + r, "n", "h") for q in (7, 11) for r in range(1, 4)],
        "query_id bigint, rank int, item_id bigint, name string, header_image string",
    )
    monkeypatch.setattr(common.join_hot_keys, "__defaults__", (500,))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = us.recommend(users, lists, max_list_rows=1)
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(sizes) == 3 * 10_002 and max(sizes) < sum(sizes) / 3
    assert rows_of(us.recommend(users, lists)) == rows_of(found)
