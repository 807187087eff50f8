"""Cleans a document collection and packs it for training, stage by stage.

Each stage takes the session, the documents that its predecessor kept and the
folder of the source tables, and is stored before the next one starts. All but
the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludora.llm.decontaminate import find_benchmark_passages
from ludora.llm.line_quality import GOOD_SCORE, learned_quality, score_quality
from ludora.llm.packing import pack_documents
from ludora.llm.pieces import tokenizer_folder
from ludora.llm.repeated_passages import remove_repeated_passages
from ludora.llm.similar_texts import group_similar_texts
from ludora.operators.common import materialize, without_leftovers


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line model scores as good, learned from the labelled ones among them."""
    model = learned_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).where(F.col("score") >= GOOD_SCORE).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; ids may repeat or be missing, as rows are known by their hash.

    Should different rows ever have the same hash, one more copy stays and no document is lost.
    """
    key = F.xxhash64(*docs.columns)
    groups = group_similar_texts(docs.select(key.alias("doc_id"), "text")).where("doc_id = component_id")
    kept = groups.groupBy(F.col("doc_id").alias("_row")).agg(F.count_if(F.col("n_shingles") > 0).alias("_copies"))
    rows = docs.withColumn("_row", key).join(kept, "_row")
    repeated = rows.where("_copies > 1").select(docs.columns).distinct()
    return rows.where("_copies <= 1").select(docs.columns).union(repeated)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that they share; those that were nothing else go."""
    cut = remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(
        docs.columns
    )


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where("n_hit = 0").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all training sequences, with their token ids."""
    return pack_documents(docs, os.path.join(tokenizer_folder(), "word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


@without_leftovers
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents and returns the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return docs
