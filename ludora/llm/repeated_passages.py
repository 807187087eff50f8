"""Removes passages that occur more than once in a collection, word for word.

Every window of a fixed number of words is hashed (Rabin-Karp). Documents are
dealt to buckets, and each bucket asks once about every distinct window it
holds; windows are counted by ranges of their hash, and the answer is one bit
for each question. A window that a third of all documents share is therefore
one entry for each bucket, and no task sees more than its bucket or its range.
Overlapping repeated windows merge into the longest stretches to remove.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ludora.llm.words import Block, blocks, covered, from_planes, gram_hashes, to_planes

WINDOW_WORDS = 35
BUCKET_BYTES = 8 << 20
RANGE_WINDOWS = 1 << 20
_BYTES_PER_WORD = 6
RESULTS = ["n_words", "n_removed"]


@dataclass
class _Windows:
    """Word spans of a block and the hashes of its windows."""

    block: Block
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def _windows(texts: pa.Array, size: int) -> list[_Windows]:
    out = []
    for block in blocks(texts):
        starts, ends, rows = block.spans()
        first, grams = gram_hashes(block.hashes(starts, ends), rows, size)
        out.append(_Windows(block, starts, ends, rows, first, grams))
    return out


def _distinct(windows: list[_Windows]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct window hashes and how often each occurs."""
    every = [np.empty(0, dtype=np.uint64), *(w.hashes for w in windows)]
    return np.unique(np.concatenate(every), return_counts=True)


def _cut(text: bytes, starts: list[int], removed: np.ndarray) -> str:
    """The text without its removed words; white space after a removed word goes with it."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], removed, [False])).astype(np.int8))).tolist()
    starts = [*starts, len(text)]
    kept, at = [], 0
    for a, b in zip(edges[::2], edges[1::2], strict=True):
        kept.append(text[at : starts[a]])
        at = starts[b]
    return b"".join([*kept, text[at:]]).decode("utf-8")


def _clean(w: _Windows, repeated: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, list[str | None]]:
    """Words, removed words and remaining text of each document; the text is None where nothing goes."""
    n = len(w.block)
    removed = covered(w.first[repeated], size, len(w.rows))
    words = np.bincount(w.rows, minlength=n)
    gone = np.bincount(w.rows[removed], minlength=n)
    begin = np.concatenate(([0], np.cumsum(words)))
    texts: list[str | None] = [None] * n
    for i in np.flatnonzero(gone):
        a, b, low, high = begin[i], begin[i + 1], w.block.offsets[i], w.block.offsets[i + 1]
        texts[i] = _cut(w.block.data[low:high].tobytes(), (w.starts[a:b] - low).tolist(), removed[a:b])
    return words.astype(np.int64), gone.astype(np.int64), texts


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with every word cut from ``text`` that lies in a window of ``size`` words found elsewhere too.

    Elsewhere means any other starting place, in the same document as well;
    windows are judged on the given texts, so every copy of a passage goes.
    Words are runs of anything but ASCII white space. Adds ``n_words`` (before)
    and ``n_removed``; input columns of those names are replaced. Texts from
    which nothing goes are unchanged; a null text has no words and stays null.
    Repeated rows are copies of each other. Columns other than ``text`` are
    carried along.
    """
    names = [c for c in docs.columns if c not in RESULTS]
    text = f"c{names.index('text')}"
    plain = docs.select([F.col(c).alias(f"c{i}") for i, c in enumerate(names)])
    total = plain.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES
    range_bits = max(0, int(total // _BYTES_PER_WORD // RANGE_WINDOWS).bit_length())
    dealt = plain.withColumn("bucket", F.pmod(F.xxhash64(*plain.columns), F.lit(buckets)))

    def ask(table: pa.Table) -> pa.Table:
        """One row for each range of hashes: the bucket's distinct windows, and which it holds twice."""
        hashes, counts = _distinct(_windows(table[text], size))
        parts = (hashes >> np.uint64(64 - range_bits)).astype(np.int64) if range_bits else np.zeros(len(hashes), int)
        cuts = np.searchsorted(parts, np.arange((1 << range_bits) + 1))
        full = np.flatnonzero(np.diff(cuts))
        return pa.table(
            {
                "bucket": pa.array([table["bucket"][0].as_py()] * len(full), pa.int64()),
                "part": pa.array(full, pa.int64()),
                "hashes": pa.array([to_planes(hashes[cuts[p] : cuts[p + 1]]) for p in full], pa.binary()),
                "twice": pa.array([np.packbits(counts[cuts[p] : cuts[p + 1]] > 1).tobytes() for p in full], pa.binary()),
            }
        )

    def answer(table: pa.Table) -> pa.Table:
        """For each bucket, which of its windows occur anywhere else or twice in it."""
        hashes = [from_planes(h, np.uint64) for h in table["hashes"].to_pylist()]
        twice = [
            np.unpackbits(np.frombuffer(t, dtype=np.uint8), count=len(h))
            for t, h in zip(table["twice"].to_pylist(), hashes, strict=True)
        ]
        _, inverse = np.unique(np.concatenate(hashes), return_inverse=True)
        seen = np.bincount(inverse, weights=1 + np.concatenate(twice))
        repeated = np.split(seen[inverse] > 1, np.cumsum([len(h) for h in hashes])[:-1])
        return pa.table(
            {
                "bucket": table["bucket"],
                "part": table["part"],
                "n": pa.array([len(h) for h in hashes], pa.int64()),
                "repeated": pa.array([np.packbits(r).tobytes() for r in repeated], pa.binary()),
            }
        )

    def clean(table: pa.Table, answers: pa.Table) -> pa.Table:
        windows = _windows(table[text], size)
        hashes, _ = _distinct(windows)
        repeated = np.zeros(len(hashes), dtype=bool)
        at = 0
        for row in answers.sort_by("part").to_pylist():
            bits = np.unpackbits(np.frombuffer(row["repeated"], dtype=np.uint8), count=row["n"])
            repeated[at : at + row["n"]] = bits
            at += row["n"]
        words, gone, texts = [], [], []
        for w in windows:
            n, g, t = _clean(w, repeated[np.searchsorted(hashes, w.hashes)], size)
            words.append(n)
            gone.append(g)
            texts += t
        old = table[text].combine_chunks()
        new = pc.coalesce(pa.array(texts, old.type), old)
        out = table.drop_columns("bucket").set_column(table.column_names.index(text), text, new)
        return out.append_column("n_words", pa.array(np.concatenate(words))).append_column(
            "n_removed", pa.array(np.concatenate(gone))
        )

    asked = dealt.groupBy("bucket").applyInArrow(ask, "bucket bigint, part bigint, hashes binary, twice binary")
    answers = asked.groupBy("part").applyInArrow(answer, "bucket bigint, part bigint, n bigint, repeated binary")
    schema = StructType([*plain.schema.fields, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    cleaned = dealt.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(clean, schema)
    return cleaned.toDF(*names, *RESULTS)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document once repeated passages are gone, as a digest of its words."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(docs).select("doc_id", *RESULTS, F.sha2(words, 256).alias("kept_sha256"))
