"""Recommendations from shared owners, and the comparison of recommenders, on small invented libraries."""

import random

import pytest
from pyspark.sql import functions as F

from ludora.operators.common import materialize, number_rows


@pytest.fixture(scope="module")
def libraries():
    """Players who own games of one of two series, and everyone the free game 1; one owns a single game, one all."""
    rng = random.Random(5)
    owned = {}
    for user in range(60):
        series = range(10, 40) if user % 2 else range(50, 80)
        owned[user] = [1, *rng.sample(series, 12)]
    owned[60] = [1]
    owned[61] = sorted({g for games in owned.values() for g in games})
    return owned


def _frame(spark, owned):
    rows = [(u, g, (u * 7 + g) % 5, i) for u, games in owned.items() for i, g in enumerate(games)]
    return materialize(spark.createDataFrame(rows, "user_id bigint, app_id bigint, playtime bigint, position int"))


def _hidden(owned):
    return {u: games[-1] for u, games in owned.items() if len(games) > 1}


def test_numbers_rows_of_large_groups(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 10 < 9, "a").otherwise("b").alias("g"), "id", (F.col("id") % 3).alias("n"))
    got = number_rows(rows.repartition(7), "g", [F.desc("n"), F.asc("id")]).collect()
    for group in "ab":
        mine = sorted((r for r in got if r.g == group), key=lambda r: (-r.n, r.id))
        assert [r["rank"] for r in mine] == list(range(1, len(mine) + 1))
