"""Generic DataFrame operators: latest version per key, per-group top-k, size-checked broadcast."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Largest number of rows a join side may have to be broadcast; above it the join shuffles and
# adaptive execution splits skewed partitions.
DEFAULT_BROADCAST_ROWS = 200_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Rows of one join key that a task should meet at most.
HOT_KEY_ROWS = 100_000

# Folders that ``materialize`` has written since the innermost ``without_leftovers`` job began.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, all columns kept.

    Expressed as ``max_by`` so the choice is pre-aggregated map-side; a key that
    holds a large share of the rows never lands whole in one task.
    """
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    key_struct = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), key_struct).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in rest])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple (``min_by``, pre-aggregated)."""
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    key_struct = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), key_struct).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in rest])


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int | None,
    rank_col: str = "rank",
) -> DataFrame:
    """Number rows 1.. within each group by ``order`` and keep the first ``k``.

    The filter on ``row_number`` with a literal lets Spark insert a partial
    WindowGroupLimit before the shuffle (for k up to 1000), so only k rows per
    group and map partition are exchanged.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked if k is None else ranked.where(F.col(rank_col) <= F.lit(k))


def number_rows(df: DataFrame, group: str, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows 1.. within each group by ``order``, however many rows a group has.

    Rows are stored in ranges of their order. A row's number is its place in its
    range plus the rows of its group in earlier ranges, so no task sorts a group.
    """
    ranged = df.repartitionByRange(F.col(group), *order).withColumn("_range", F.spark_partition_id())
    stored = materialize(ranged)
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = stored.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        group, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    place = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order))
    placed = stored.withColumn(rank_col, place).join(F.broadcast(before), [group, "_range"])
    return placed.withColumn(rank_col, (F.col("_before") + F.col(rank_col)).cast("int")).drop("_range", "_before")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut lineage by writing ``df`` as a Parquet table in the session's shared checkpoint folder.

    One job computes and writes the rows (an eager RDD checkpoint of an
    uncached plan would compute it twice), and the table reads back columnar,
    so later scans prune columns and push filters.
    """
    from ludora.sources.workspace import new_run_folder

    spark = df.sparkSession
    path = new_run_folder(spark, name)
    if (written := _written.get()) is not None:
        written.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def without_leftovers(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store the table that ``job`` returns, then delete those that it materialized on the way.

    For jobs whose intermediate tables are large beside their result. Nothing
    but the result may be read after the job.
    """

    @wraps(job)
    def run(*args, **kwargs) -> DataFrame:
        from ludora.sources.workspace import remove_run_folder

        folders: list[str] = []
        outer = _written.set(folders)
        try:
            try:
                result = job(*args, **kwargs)
            finally:
                _written.reset(outer)
            return materialize(result)
        finally:
            for folder in folders:
                remove_run_folder(SparkSession.active(), folder)

    return run


def join_hot_keys(many: DataFrame, few: DataFrame, key: str, deal_by: str, part_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Inner join on ``key`` in which no task gets a key's rows of ``many`` beyond about ``part_rows``.

    Only keys with more rows than that are split: their rows of ``many`` are
    dealt by a hash of ``deal_by``, and their rows of ``few`` go to every part.
    """
    parts = (1 + F.floor(F.count(F.lit(1)) / part_rows)).cast("int").alias("_parts")
    hot = bounded_broadcast(many.groupBy(key).agg(parts).where("_parts > 1"))
    count = F.coalesce("_parts", F.lit(1))
    dealt = many.join(hot, key, "left").withColumn("_part", F.pmod(F.xxhash64(deal_by), count).cast("int"))
    copied = few.join(hot, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), count - 1)))
    return dealt.drop("_parts").join(copied.drop("_parts"), [key, "_part"]).drop("_part")


def bounded_broadcast(
    df: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
    weight: Column | None = None,
) -> DataFrame:
    """Mark ``df`` for broadcast only when it is proven small, in rows and in estimated bytes.

    ``df`` is first materialized in the checkpoint folder, so the check and the
    join read the same stored rows and nothing upstream runs twice. ``weight``
    estimates one row's bytes (default: the length of its JSON text). Beyond
    either bound the join is left to a shuffle, where adaptive execution
    splits skewed keys.
    """
    stored, small = broadcast_check(df, max_rows, max_bytes, weight)
    return F.broadcast(stored) if small else stored


def broadcast_check(
    df: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
    weight: Column | None = None,
) -> tuple[DataFrame, bool]:
    """(``df`` materialized, whether it is within both bounds) — see ``bounded_broadcast``."""
    stored = materialize(df)
    row_bytes = weight if weight is not None else F.length(F.to_json(F.struct(*[F.col(c) for c in stored.columns])))
    stats = stored.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes).alias("b")).first()
    return stored, stats["n"] <= max_rows and (stats["b"] or 0) <= max_bytes
