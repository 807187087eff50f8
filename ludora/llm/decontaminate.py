"""Finds passages of benchmark items in a collection, as a set join with prefix filtering.

A text can only hold a window of an item if it holds the window's rarest word.
So the words of all documents are joined with one word for each window, the
window's place and length bound where it can lie, and only there is it compared
word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludora.operators.common import bounded_broadcast

WINDOW_WORDS = 10
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark_words(text: Column) -> Column:
    """Words of ASCII letters, digits and any non-ASCII characters, A-Z in lower case. A null text has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _NO_WORD), "")


def item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """(window, items): each distinct window of ``size`` words, or whole shorter item, and whose it is."""
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), benchmark_words(F.col("text")).alias("words"))
    length = F.size("words")
    starts = F.when(length > 0, F.sequence(F.lit(1), F.greatest(length - (size - 1), F.lit(1))))
    windows = words.select("item", F.transform(starts, lambda i: F.slice("words", i, size)).alias("windows"))
    each = windows.select("item", F.explode("windows").alias("window"))
    return each.groupBy("window").agg(F.array_sort(F.collect_set("item")).alias("items"))


def rarest_words(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """(word, spots): the rarest word of each window, counted over all documents, and where it stands in which window."""
    placed = windows.select("window", "items", F.posexplode("window").alias("at", "word"))
    vocabulary = bounded_broadcast(placed.select("word").distinct())
    spoken = docs.select(F.explode(benchmark_words(F.col("text"))).alias("word"))
    counts = spoken.join(vocabulary, "word").groupBy("word").count()
    rarest = (
        placed.join(counts, "word", "left")
        .groupBy("window")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word", "at")).alias("rarest"), F.first("items").alias("items"))
    )
    return rarest.where("rarest.n > 0").select("rarest.word", "rarest.at", "window", "items")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` and ``items``: words, words inside benchmark passages, and whose they are.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text. A passage is
    any run of ``size`` consecutive words of an item, or a whole item of fewer
    words. ``items`` has each item's id as text, sorted; an item without id
    marks words but isn't listed. Null and empty texts have no words. Repeated
    rows each keep their result. Input columns with the names of results are
    replaced.
    """
    results = ["n_words", "n_hit", "items"]
    rows = docs.select(*[c for c in docs.columns if c not in results])
    anchors = bounded_broadcast(rarest_words(item_windows(benchmark, size), rows))
    keys = [F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text")]
    spoken = rows.select(*keys, F.posexplode(benchmark_words(F.col("text"))).alias("_at", "word"))
    start = F.col("_at") - F.col("at")
    possible = (
        spoken.join(anchors, "word")
        .where(start >= 0)
        .groupBy("_id", "_text")
        .agg(F.collect_set(F.struct(start.alias("start"), "window", "items")).alias("_possible"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_text"))
    joined = rows.join(possible, same, "left")

    def verified(words: Column) -> Column:
        def holds(p: Column) -> Column:
            size = F.size(p["window"])
            return (p["start"] + size <= F.size(words)) & (F.slice(words, p["start"] + 1, size) == p["window"])

        found = F.filter(F.coalesce("_possible", F.array()), holds)
        return F.struct(F.size(words).alias("n"), F.array_sort(found).alias("found"))

    # A lambda over a single array splits the text once; a column would be inlined and split for every window.
    marked = joined.select(
        *rows.columns, F.explode(F.transform(F.array(benchmark_words(F.col("text"))), verified)).alias("_words")
    )

    def add(total: Column, passage: Column) -> Column:
        end = passage["start"] + F.size(passage["window"])
        new = F.greatest(end - F.greatest(total["upto"], passage["start"]), F.lit(0))
        return F.struct(F.greatest(total["upto"], end).alias("upto"), (total["n"] + new).alias("n"))

    none = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n"))
    return marked.select(
        *rows.columns,
        F.col("_words.n").cast("bigint").alias("n_words"),
        F.aggregate("_words.found", none, add)["n"].cast("bigint").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("_words.found.items"))).alias("items"),
    )


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, with a digest of the items found."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_passages(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
