"""Catalog jobs: latest record per app, validation, complete games, tokens, cards, JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludora.functions import display, text
from ludora.functions import json as js
from ludora.operators.common import latest_per_key
from ludora.sources import files
from ludora.sources.tables import read_table

REQUIREMENT_COLUMNS = ["pc_requirements", "linux_requirements", "mac_requirements"]
REQUIRED_COLUMNS = [
    "detailed_description",
    "about_the_game",
    *REQUIREMENT_COLUMNS,
    "genres",
    "categories",
    "developers",
    "publishers",
]
TEXT_CHANNELS = ["description", "about", "device"]


# ---------------------------------------------------------------- latest records


def latest_records(catalog: DataFrame) -> DataFrame:
    """One row per app: its most recent crawl, all columns exactly as stored."""
    return latest_per_key(catalog, ["app_id"], ["crawled_at"])


def catalog_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_records(read_table(spark, source_dir, "game_catalog"))


def count_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct apps per raw type value (case and spaces kept; null is a group)."""
    catalog = read_table(spark, source_dir, "game_catalog")
    return catalog.groupBy("type").agg(F.countDistinct("app_id").alias("apps"))


# ---------------------------------------------------------------- validation


def catalog_problems(latest: DataFrame) -> DataFrame:
    """One row per (app_id, problem) found in the latest records."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in REQUIRED_COLUMNS]
    for c in REQUIREMENT_COLUMNS:
        parsed = js.parse(F.col(c))
        well_formed = js.is_object(parsed) | js.is_array(parsed)
        checks.append(F.when(F.col(c).isNotNull() & ~well_formed, F.lit("bad_requirements")))
    typ = F.col("type")
    checks.append(F.when(typ.isNotNull() & (typ != text.match_form(typ)), F.lit("type_variant")))
    checks.append(F.when(typ.isNull(), F.lit("null_type")))
    checks.append(
        F.when(F.col("name").isNull() | (F.regexp_replace("name", r"(?U)\s", "") == ""), F.lit("blank_name"))
    )
    found = latest.select("app_id", F.array_distinct(F.filter(F.array(*checks), lambda p: p.isNotNull())).alias("ps"))
    return found.select("app_id", F.explode("ps").alias("problem"))


def split_valid(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records without problems, unchanged; problem rows for the quarantine table)."""
    problems = catalog_problems(latest)
    clean = latest.join(problems.select("app_id").distinct(), "app_id", "left_anti")
    return clean, problems


def catalog_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog_problems(catalog_latest(spark, source_dir))


def run_catalog_validation(spark: SparkSession, source_dir: str, quarantine_path: str) -> DataFrame:
    """Write the quarantine table (records with their problems) and return the passing records."""
    latest = catalog_latest(spark, source_dir)
    clean, problems = split_valid(latest)
    bad = latest.join(
        problems.groupBy("app_id").agg(F.sort_array(F.collect_list("problem")).alias("problems")), "app_id"
    )
    files.write_table(bad, quarantine_path)
    return clean


# ---------------------------------------------------------------- complete games and tokens


def complete_records(latest: DataFrame) -> DataFrame:
    """Games with all seven feature inputs present, with label arrays and the device text."""
    device = F.concat(
        F.col("pc_requirements"), F.lit(" "), F.col("linux_requirements"), F.lit(" "), F.col("mac_requirements")
    )
    shaped = latest.where(F.col("type") == F.lit("game")).select(
        "app_id",
        "name",
        "header_image",
        F.col("detailed_description").alias("description"),
        F.col("about_the_game").alias("about"),
        device.alias("device"),
        F.col("genres.description").alias("genre_labels"),
        F.col("categories.description").alias("category_labels"),
        "developers",
        "publishers",
    )
    required = ["description", "about", "device", "genre_labels", "category_labels", "developers", "publishers"]
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return shaped.where(cond)


def complete_games(spark: SparkSession, source_dir: str) -> DataFrame:
    return complete_records(catalog_latest(spark, source_dir))


def with_channel_tokens(complete: DataFrame, remove_stop_words: bool = True) -> DataFrame:
    """Adds the token arrays of the three free-text channels (optionally still with stop words,
    for callers that explode the tokens and filter them afterwards)."""

    def prepare(col: str, keep_digits: bool = False):
        cleaned = (text.keep_alnum if keep_digits else text.keep_letters)(text.strip_tags(F.col(col)))
        tokens = text.tokenize(cleaned)
        return text.remove_stop_words(tokens) if remove_stop_words else tokens

    return complete.select(
        "*",
        prepare("description").alias("description_tokens"),
        prepare("about").alias("about_tokens"),
        prepare("device", keep_digits=True).alias("device_tokens"),
    )


def token_rows(complete: DataFrame) -> DataFrame:
    tokens = with_channel_tokens(complete)
    per_channel = F.array(
        *[F.struct(F.lit(c).alias("channel"), F.col(f"{c}_tokens").alias("tokens")) for c in TEXT_CHANNELS]
    )
    return tokens.select("app_id", F.inline(per_channel))


def text_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    return token_rows(complete_games(spark, source_dir))


# ---------------------------------------------------------------- cards and JSON lines


def cards(latest: DataFrame, base_url: str = display.DEFAULT_STORE_URL) -> DataFrame:
    return latest.select(
        "app_id",
        "name",
        "short_description",
        "header_image",
        display.item_url(F.col("app_id"), base_url).alias("url"),
        display.join_publishers(F.col("publishers")).alias("publishers"),
        display.release_date(F.col("release_date.date")).alias("release_date"),
    )


def item_cards(spark: SparkSession, source_dir: str, base_url: str = display.DEFAULT_STORE_URL) -> DataFrame:
    return cards(catalog_latest(spark, source_dir), base_url)


def json_lines(records: DataFrame, key: str = "app_id") -> DataFrame:
    """Each record as one-line JSON (newlines in values are escaped by the JSON writer)."""
    opts = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "true"}
    return records.select(key, F.to_json(F.struct(*records.columns), opts).alias("line"))


def export_catalog_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return json_lines(catalog_latest(spark, source_dir))


def run_export_catalog_lines(spark: SparkSession, source_dir: str, out_path: str) -> None:
    files.write_json_lines(export_catalog_lines(spark, source_dir), out_path)
