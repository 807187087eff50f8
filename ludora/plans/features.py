"""Feature job: vocabularies and sparse term counts of the seven channels.

Plan shape:

    catalog ─ max_by per app ─ dealt by app ─ tokens ─ explode ─ count per (app, channel, term), stored
                                                     │
                                                     ├─ sum per (channel, term) (partial agg)
                                                     │     └─ keep by doc_count, cut to `size`, number terms
                                                     └─ join with the vocabulary

The vocabulary is broadcast where it is small and else joined by shuffle;
numbering adds up counts of groups of terms, so no window holds the terms of a
whole channel.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ludora.functions import text
from ludora.operators.common import broadcast_check, materialize
from ludora.plans import catalog as cat
from ludora.sources import files


@dataclass(frozen=True)
class Channel:
    name: str
    size: int
    min_df: int
    source: str  # column of complete_games holding the token or label array


# The feature job's vocabulary settings per channel: (vocabulary size, minimum document frequency).
DEFAULT_CHANNELS = (
    Channel("description", 100_000, 100, "description_tokens"),
    Channel("about", 1_000_000, 1, "about_tokens"),
    Channel("device", 50_000, 2, "device_tokens"),
    Channel("genres", 500, 10, "genre_labels"),
    Channel("categories", 500, 10, "category_labels"),
    Channel("developers", 100_000, 1, "developers"),
    Channel("publishers", 100_000, 1, "publishers"),
)
CHANNEL_NAMES = [c.name for c in DEFAULT_CHANNELS]

# Letters of text whose terms one task counts, about.
TASK_LETTERS = 16_000_000

# Terms of one count are numbered in groups that share this many first letters.
START_LETTERS = 3


def _tag_with(channel: str):
    return lambda t: F.struct(F.lit(channel).alias("channel"), t.alias("term"))


def channel_terms(complete: DataFrame, channels=DEFAULT_CHANNELS) -> DataFrame:
    """(app_id, channel, term, count): occurrences of each term in each app's channel list.

    Texts are dealt by app over as many tasks as their length asks for, since a
    task holds the counts of all its terms. One explode over all channels keeps
    that clustering, so the count needs no other shuffle. The counts are stored,
    so that the vocabulary and its lookup don't prepare all texts again.
    """
    read = ["app_id", *cat.TEXT_CHANNELS, "genre_labels", "category_labels", "developers", "publishers"]
    games = materialize(complete.select(read), "games")
    letters = games.agg(F.sum(sum((F.length(c) for c in cat.TEXT_CHANNELS), F.lit(0)))).first()[0] or 0
    tasks = max(games.sparkSession.sparkContext.defaultParallelism, math.ceil(letters / TASK_LETTERS))
    tokens = cat.with_channel_tokens(games.repartition(tasks, "app_id"), remove_stop_words=False)
    parts = [
        F.transform(F.filter(F.col(c.source), lambda t: t.isNotNull()), _tag_with(c.name)) for c in channels
    ]
    exploded = tokens.select("app_id", F.inline(F.concat(*parts)))
    # Stop words leave the free-text channels after the explode, as a code-generated set lookup.
    stop = F.col("channel").isin(cat.TEXT_CHANNELS) & F.col("term").isin(text.STOP_WORDS)
    kept = exploded.where(~stop)
    counts = kept.groupBy("app_id", "channel", "term").agg(F.count(F.lit(1)).cast("int").alias("count"))
    return materialize(counts, "terms")


def fit_vocabulary(terms: DataFrame, channels=DEFAULT_CHANNELS) -> DataFrame:
    """(channel, term, term_index, term_count, doc_count) for every channel.

    Keeps terms in at least ``min_df`` apps, then the ``size`` terms with the
    largest total count, ties by term in binary order; ``term_index`` is the
    0-based position in that order.
    """
    size = F.lit(None).cast("int")
    min_df = F.lit(None).cast("int")
    for c in channels:
        size = F.when(F.col("channel") == c.name, F.lit(c.size)).otherwise(size)
        min_df = F.when(F.col("channel") == c.name, F.lit(c.min_df)).otherwise(min_df)
    stats = (
        terms.groupBy("channel", "term")
        .agg(F.sum("count").alias("term_count"), F.count(F.lit(1)).alias("doc_count"))
        .withColumn("size", size)
        .where(F.col("doc_count") >= min_df)
    )
    # A term's position is the number of terms with a larger count, plus those of its count that start
    # with earlier letters, plus its place among those that share both. So no task holds a whole channel,
    # nor all terms of one count (most terms occur once).
    stats = stats.withColumn("start", F.substring("term", 1, START_LETTERS))
    by_start = stats.groupBy("channel", "size", "term_count", "start").agg(F.count(F.lit(1)).alias("terms"))
    by_count = by_start.groupBy("channel", "size", "term_count").agg(F.sum("terms").alias("terms"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    larger = F.sum("terms").over(before.partitionBy("channel").orderBy(F.desc("term_count")))
    earlier = F.sum("terms").over(before.partitionBy("channel", "term_count").orderBy("start"))  # UTF-8 byte order
    by_count = by_count.select("channel", "term_count", F.coalesce(larger, F.lit(0)).alias("larger"))
    first = (F.col("larger") + F.coalesce(earlier, F.lit(0))).alias("first")
    starts = by_start.join(by_count, ["channel", "term_count"]).select("channel", "term_count", "start", "size", first)
    kept = stats.drop("size").join(starts.where("first < size"), ["channel", "term_count", "start"])
    place = F.row_number().over(Window.partitionBy("channel", "term_count", "start").orderBy("term"))
    numbered = kept.withColumn("term_index", (F.col("first") + place - 1).cast("int"))
    return numbered.where(F.col("term_index") < F.col("size")).select(
        "channel", "term", "term_index", "term_count", "doc_count"
    )


def lookup_terms(terms: DataFrame, vocabulary: DataFrame, channels=DEFAULT_CHANNELS) -> DataFrame:
    """(app_id, channel, term, term_index, count) for terms in the vocabulary of ``channels``."""
    wanted = vocabulary.where(F.col("channel").isin([c.name for c in channels]))
    vocab, small = broadcast_check(wanted.select("channel", "term", "term_index"))
    # The term counts compress so well that Spark would take them for the smaller side and broadcast them.
    vocab = F.broadcast(vocab) if small else vocab.hint("merge")
    return terms.join(vocab, ["channel", "term"]).select("app_id", "channel", "term", "term_index", "count")


def build_features(complete: DataFrame, channels=DEFAULT_CHANNELS) -> tuple[DataFrame, DataFrame]:
    """(feature rows, vocabulary) of the complete games."""
    terms = channel_terms(complete, channels)
    vocabulary = fit_vocabulary(terms, channels)
    return lookup_terms(terms, vocabulary, channels), vocabulary


def channel_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    return fit_vocabulary(channel_terms(cat.complete_games(spark, source_dir)))


def catalog_features(spark: SparkSession, source_dir: str) -> DataFrame:
    features, _ = build_features(cat.complete_games(spark, source_dir))
    return features


def run_feature_job(spark: SparkSession, source_dir: str, out_dir: str, channels=DEFAULT_CHANNELS) -> None:
    """Whole feature job, replacing earlier output: the vocabulary, the feature rows and the
    per-game vector table that keeps name and header image with the seven vectors."""
    complete = cat.complete_games(spark, source_dir)
    terms = channel_terms(complete, channels)
    files.write_table(fit_vocabulary(terms, channels), f"{out_dir}/vocabulary")
    vocabulary = spark.read.parquet(f"{out_dir}/vocabulary")
    files.write_table(lookup_terms(terms, vocabulary, channels), f"{out_dir}/features", sort_by=["app_id"])
    features = spark.read.parquet(f"{out_dir}/features")
    files.write_table(feature_vectors(complete, features, vocabulary), f"{out_dir}/vectors", sort_by=["app_id"])


# ---------------------------------------------------------------- vectors and eligibility


def feature_vectors(complete: DataFrame, features: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """One row per complete game with one sparse vector per channel (size = vocabulary size)."""
    from pyspark.ml.linalg import VectorUDT

    per_app = features.groupBy("app_id").pivot("channel", CHANNEL_NAMES).agg(
        F.sort_array(F.collect_list(F.struct("term_index", F.col("count").cast("double").alias("value"))))
    )
    games = complete.select("app_id", "name", "header_image").join(per_app, "app_id", "left")
    # Each channel's vector size is a scalar subquery over the vocabulary.
    sizes = {
        c: vocabulary.where(F.col("channel") == c).select(F.count(F.lit(1)).cast("int")).scalar()
        for c in CHANNEL_NAMES
    }

    def stored_form(channel: str) -> Column:
        entries = F.coalesce(F.col(channel), F.array())
        return F.struct(
            F.lit(0).alias("type"),  # sparse
            sizes[channel].alias("size"),
            entries["term_index"].alias("indices"),
            entries["value"].alias("values"),
        ).alias(channel)

    # Spark SQL has no constructor for ML vectors, but its JSON reader fills them from their stored form.
    vectors = StructType([StructField(c, VectorUDT()) for c in CHANNEL_NAMES])
    text = F.to_json(F.struct(*[stored_form(c) for c in CHANNEL_NAMES]))
    return games.select("app_id", "name", "header_image", F.from_json(text, vectors).alias("v")).select(
        "app_id", "name", "header_image", "v.*"
    )


def export_feature_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    complete = cat.complete_games(spark, source_dir)
    terms = channel_terms(complete)
    # Stored once: it feeds the term lookup and the seven vector-size subqueries.
    vocabulary = materialize(fit_vocabulary(terms))
    return feature_vectors(complete, lookup_terms(terms, vocabulary), vocabulary)


def run_export_feature_vectors(spark: SparkSession, source_dir: str, out_path: str) -> None:
    export_feature_vectors(spark, source_dir).write.mode("overwrite").parquet(out_path)


def eligible(complete: DataFrame, features: DataFrame) -> DataFrame:
    """Complete games with a non-empty term set in all seven channels, with their genre set."""
    per_app = features.groupBy("app_id").agg(
        F.countDistinct("channel").alias("channels"),
        F.array_sort(F.collect_set(F.when(F.col("channel") == "genres", F.col("term")))).alias("genre_set"),
    )
    kept = per_app.where(F.col("channels") == len(CHANNEL_NAMES)).select("app_id", "genre_set")
    return complete.select("app_id", "name", "header_image").join(kept, "app_id")


def eligible_items(spark: SparkSession, source_dir: str) -> DataFrame:
    complete = cat.complete_games(spark, source_dir)
    features, _ = build_features(complete)
    return eligible(complete, features)


def block_profile(items: DataFrame) -> DataFrame:
    counted = items.groupBy("genre_set").agg(F.count(F.lit(1)).alias("items"))
    return counted.withColumn("pairs", F.col("items") * (F.col("items") - 1))


def genre_block_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return block_profile(eligible_items(spark, source_dir))
