"""SQL over named intermediate tables, as the feature and neighbour scripts do with temp views."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def query_views(spark: SparkSession, views: Mapping[str, DataFrame], sql: str, args: Mapping | None = None) -> DataFrame:
    """Register each DataFrame as a temporary view under its name and run parameterized SQL on them.

    Parameters are bound with ``:name`` markers, never spliced into the text.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(args or {}))
