"""Stored intermediate tables: which stay and which go."""

import os

from pyspark.sql import functions as F

from ludora.operators.common import materialize, without_leftovers


def folder_of(df):
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_a_job_leaves_only_its_result(spark):
    before, inside = materialize(spark.range(3)), []

    @without_leftovers
    def inner(df):
        inside.append(folder_of(stored := materialize(df.withColumn("x", F.col("id") * 2))))
        return stored.where("x > 0")

    @without_leftovers
    def outer(df):
        part = inner(df)
        inside.append(folder_of(part))
        return part.select("x")

    result = outer(before)
    assert sorted(r.x for r in result.collect()) == [2, 4]
    assert os.path.isdir(folder_of(before)) and len(inside) == 2
    assert not any(os.path.exists(folder) for folder in inside)
