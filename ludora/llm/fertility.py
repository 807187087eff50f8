"""Quality rules from how well a public vocabulary fits a text.

A tokenizer trained on ordinary text spends few tokens on ordinary text. Text
that needs many tokens for its length, falls back to single bytes or repeats a
handful of tokens is seldom prose. How many tokens are usual differs by language
and how varied they are by length, so a text is held against the quartiles of
the collection's texts of its own language and length. Each script has wide
outer bands besides, which also hold where there is little to compare with.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludora.llm.pieces import sentence_pieces, tokenizer_folder
from ludora.llm.words import NEWLINE, WHITE_SPACE, Block, blocks, covered, gram_hashes, mix, per_row
from ludora.operators.common import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_SIZE = 3
SYMBOLS = b"#*$%&|<>"

# Different texts that a language, or one length of it, needs to have bands of its own.
LEAST_TEXTS = 50
FENCE = 1.5

# Scripts by the first UTF-8 byte of their letters.
SCRIPT_LEADS = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCB)],
    "greek": [0xCE, 0xCF],
    "cyrillic": range(0xD0, 0xD5),
    "semitic": range(0xD7, 0xDC),
    "indic": [0xE0, 0xE1],
    "east_asian": range(0xE3, 0xEE),
}
SCRIPTS = [*SCRIPT_LEADS, "other"]


@dataclass(frozen=True)
class Band:
    """Accepted measures of a text; the bounds themselves are accepted.

    Entropy is that of the text's tokens as a share of the most it could be for
    so many tokens, so that short texts are not at a disadvantage.
    """

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy: float


BANDS = {
    "latin": Band(1.2, 8.0, 0.10, 0.40),
    "greek": Band(0.5, 6.0, 0.50, 0.40),
    "cyrillic": Band(0.8, 7.0, 0.30, 0.40),
    "semitic": Band(0.4, 6.0, 0.70, 0.35),
    "indic": Band(0.2, 5.0, 0.95, 0.25),
    "east_asian": Band(0.2, 3.0, 0.95, 0.25),
    "other": Band(0.2, 8.0, 0.95, 0.25),
}

SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, script string, n_tokens bigint, chars_per_token double, byte_share double, "
    "token_entropy double"
)


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def repeated_lines(block: Block, words: np.ndarray) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line."""
    starts, ends, rows = block.spans(NEWLINE)
    worded = np.searchsorted(words, ends) > np.searchsorted(words, starts)
    starts, ends, rows = starts[worded], ends[worded], rows[worded]
    keys = block.hashes(starts, ends) ^ mix(rows.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    return per_row(rows, len(block)) - per_row(rows[first], len(block))


def token_measures(block: Block, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, model: str):
    """Tokens, share of byte fallbacks and relative token entropy of each text."""
    pieces, is_byte = sentence_pieces(model)
    sizes, ids = pieces.ids(block, starts, ends)
    token_rows = np.repeat(rows, sizes)
    n = per_row(token_rows, len(block))
    fallbacks = np.bincount(token_rows, weights=is_byte[ids], minlength=len(block))
    pairs, counts = np.unique((token_rows.astype(np.uint64) << np.uint64(32)) | ids, return_counts=True)
    logs = np.bincount((pairs >> np.uint64(32)).astype(np.int64), counts * np.log2(counts), minlength=len(block))
    bits = np.log2(np.maximum(n, 1)) - _share(logs, n)
    most = np.log2(np.clip(n, 2, len(is_byte)))
    return n, _share(fallbacks, n), np.clip(bits / most, 0.0, 1.0)


def measure_block(block: Block, model: str, bands: dict[str, Band]) -> list[np.ndarray]:
    """All columns after ``doc_id`` for one block of texts."""
    starts, ends, rows = block.spans()
    n_words = per_row(rows, len(block))
    in_word = np.ones(256, dtype=bool)
    in_word[list(WHITE_SPACE)] = False
    word_chars = block.totals((in_word & ((np.arange(256) & 0xC0) != 0x80))[block.data])
    symbol = np.zeros(256, dtype=bool)
    symbol[list(SYMBOLS)] = True
    first, grams = gram_hashes(block.hashes(starts, ends), rows, REPEAT_SIZE)
    again = first[_repeats(grams ^ mix(rows[first].astype(np.uint64)))]
    n_repeat = np.bincount(rows, weights=covered(again, REPEAT_SIZE, len(rows)), minlength=len(block)).astype(np.int64)
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED_PERCENT * n_words)

    leads = []
    for codes in SCRIPT_LEADS.values():
        lead = np.zeros(256, dtype=bool)
        lead[list(codes)] = True
        leads.append(block.totals(lead[block.data]))
    leads.append(np.zeros(len(block), dtype=np.int64))
    script = np.where(np.max(leads, axis=0) > 0, np.argmax(leads, axis=0), len(SCRIPTS) - 1)

    n_tokens, byte_share, entropy = token_measures(block, starts, ends, rows, model)
    chars = _share(word_chars, n_tokens)
    limits = np.array(
        [
            (b.min_chars_per_token, b.max_chars_per_token, b.max_byte_share, b.min_entropy)
            for b in (bands[s] for s in SCRIPTS)
        ]
    )[script]
    fits = (chars >= limits[:, 0]) & (chars <= limits[:, 1]) & (byte_share <= limits[:, 2]) & (entropy >= limits[:, 3])
    return [
        n_words, word_chars, block.totals(symbol[block.data]), repeated_lines(block, starts), n_repeat,
        failed, ~failed & fits, np.array(SCRIPTS, dtype=object)[script], n_tokens, chars, byte_share, entropy,
    ]


def narrow_bands(measured: DataFrame) -> DataFrame:
    """``measured`` without the ``kept`` of texts that fit the vocabulary far worse than others of their language.

    Far means more than ``FENCE`` times the distance of the quartiles below the
    lower one, in characters per token or in entropy. There is no such bound
    above: a text that fits better than the others is no worse for it. Only
    texts that pass the base rules set the quartiles, and copies count once.
    Quartiles are those of texts of like length, or of the whole language where
    these are few. A text of unknown language has to fit as well as the language
    with the lowest bound; one of a language with few texts has no such bound.
    """
    measures = ["chars_per_token", "token_entropy"]
    measured = measured.withColumn("length_class", F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))))
    columns = ["script", "lang", "length_class", "n_tokens", *measures]
    ordinary = materialize(measured.where("not base_failed and lang is not null").select(columns).distinct())

    def fences(*kind: str) -> DataFrame:
        # Rounded values are few, so that exact quartiles need little memory.
        quartiles = [F.percentile(F.round(m, 3), F.array(F.lit(0.25), F.lit(0.75))).alias(m) for m in measures]
        known = ordinary.groupBy(*kind).agg(F.count("*").alias("n"), *quartiles).where(F.col("n") >= LEAST_TEXTS)
        return known.select(*kind, *[(F.col(m)[0] - FENCE * (F.col(m)[1] - F.col(m)[0])).alias(m) for m in measures])

    languages = fences("script", "lang")
    lowest = languages.groupBy("script").agg(*[F.min(m).alias(m) for m in measures]).withColumn("lang", F.lit(""))
    bounds = {"own": fences("script", "lang", "length_class"), "wide": languages.unionByName(lowest)}
    measured = measured.withColumn("lang", F.coalesce("lang", F.lit("")))
    for name, table in bounds.items():
        keys = [c for c in table.columns if c not in measures]
        table = table.select(*keys, *[F.col(m).alias(f"{name}_{m}") for m in measures])
        measured = measured.join(F.broadcast(table), keys, "left")
    fits = F.lit(True)
    for m in measures:
        fits &= F.round(m, 3) >= F.coalesce(f"own_{m}", f"wide_{m}", F.lit(0.0))
    return measured.withColumn("kept", F.col("kept") & fits)


def fertility_rules(docs: DataFrame, model: str, bands: dict[str, Band] = BANDS) -> DataFrame:
    """Word, line and repetition counts, token measures and a verdict for every row of ``docs`` (doc_id, text, lang).

    ``model`` is the path of a ``sentencepiece`` model with byte fallback that
    every executor can open. A text fails the base rules with fewer than
    ``MIN_WORDS`` words or with over half of its words in repeated three-word
    runs; ``kept`` also needs the measures to lie in the band of its main
    script and in those of its language and length, see ``narrow_bands``.
    ``lang`` may be null or missing. A null or empty text has no words and fails.
    Repeated rows and null ids are kept as rows; other columns are ignored.
    """
    names = [field.split()[0] for field in SCHEMA.split(", ")]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                part = batch.slice(block.first, len(block))
                columns = [part.column(0), *map(pa.array, measure_block(block, model, bands)), part.column(2)]
                yield pa.RecordBatch.from_arrays(columns, [*names, "lang"])

    language = (F.nullif("lang", F.lit("")) if "lang" in docs.columns else F.lit(None)).cast("string").alias("lang")
    measured = docs.select("doc_id", "text", language).mapInArrow(measure, SCHEMA + ", lang string")
    return narrow_bands(materialize(measured)).select(names)


def document_fertility(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rules applied to all documents under the 32k vocabulary with byte fallback."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return fertility_rules(docs, os.path.join(tokenizer_folder(), "piece_bpe_32k.model"))
