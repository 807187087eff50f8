"""Document quality from labels on its lines.

A linear-chain conditional random field marks every line good or bad, by the
line's own features, those of its neighbours and the marks beside it. The
forward-backward marginals, weighted by line length, make the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludora.llm.samples import fit_logistic, fold, logistic, sample_labelled
from ludora.llm.words import NEWLINE, Block, blocks, bound_arrow_batches, mix

GOOD_SCORE = 0.7
SHORT_CHARS = 300
STEPS = 200
RATE = 0.1
RIDGE = 1e-3

_KINDS = np.zeros((8, 256), dtype=bool)
_KINDS[0, 97:123] = _KINDS[0, 65:91] = True
_KINDS[0, 0xC3:] = True
_KINDS[1, 65:91] = True
_KINDS[2, 48:58] = True
_KINDS[3, list(b".,;:'\"()-?")] = True
_KINDS[4, list(b"!")] = True
_KINDS[5, list(b"|<>\\/_=+{}[]~^")] = True
_KINDS[6, list(b"#*$%&@")] = True
_KINDS[7] = (np.arange(256) & 0xC0) != 0x80


def line_features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line with a word (neighbours' included), its length in characters, and its text."""
    starts, ends, rows = block.spans(NEWLINE)
    words, word_ends, _ = block.spans()
    low, high = np.searchsorted(words, starts), np.searchsorted(words, ends)
    full = high > low
    starts, ends, rows, low, high = (x[full] for x in (starts, ends, rows, low, high))
    n = len(starts)
    if not n:
        return np.empty((0, 3 * 13)), np.empty(0), rows
    counts = []
    for kind in _KINDS:
        sums = np.concatenate(([0], np.cumsum(kind[block.data], dtype=np.int64)))
        counts.append(sums[ends] - sums[starts])
    shares = np.column_stack(counts[:7]) / np.maximum(counts[7], 1)[:, None]
    hashes = block.hashes(words, word_ends)
    size = high - low
    line = np.repeat(np.arange(n), size)
    spoken = hashes[np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())]
    _, first = np.unique(spoken ^ mix(line.astype(np.uint64)), return_index=True)
    distinct = np.bincount(line[first], minlength=n)
    _, earliest = np.unique(block.hashes(starts, ends) ^ mix(rows.astype(np.uint64)), return_index=True)
    again = np.ones(n)
    again[earliest] = 0
    own = np.column_stack(
        (
            np.sqrt(shares),
            1 - distinct / size,
            again,
            np.log1p(size) / 5,
            np.minimum(counts[7] / size, 30) / 10,
            size < 4,
            np.ones(n),
        )
    )
    edge = rows[1:] == rows[:-1]
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:][edge], after[:-1][edge] = own[:-1][edge], own[1:][edge]
    return np.column_stack((own, before, after)), counts[7].astype(float), rows


def marginals(bad: np.ndarray, switch: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each line's mark (good, bad) and the expected number of each pair of neighbouring marks.

    ``bad`` is the log odds of each line by itself, ``switch`` the 2 x 2 scores of neighbours.
    """
    n = len(bad)
    node = np.column_stack((np.ones(n), np.exp(np.clip(bad, -30, 30))))
    pair = np.exp(switch)
    _, first, size = np.unique(rows, return_index=True, return_counts=True)
    order = np.argsort(-size, kind="stable")
    first, size = first[order], size[order]
    longest = int(size[0]) if len(size) else 0
    active = [first[: np.searchsorted(-size, -t, side="left")] + t for t in range(longest)]
    forward, backward = node / node.sum(axis=1, keepdims=True), np.full((n, 2), 0.5)
    for at in active[1:]:
        step = (forward[at - 1] @ pair) * node[at]
        forward[at] = step / step.sum(axis=1, keepdims=True)
    for at in active[:0:-1]:
        step = (backward[at] * node[at]) @ pair.T
        backward[at - 1] = step / step.sum(axis=1, keepdims=True)
    both = forward * backward
    later = np.flatnonzero(np.concatenate(([False], rows[1:] == rows[:-1])))
    pairs = forward[later - 1][:, :, None] * pair * (node[later] * backward[later])[:, None, :]
    pairs /= np.maximum(pairs.sum(axis=(1, 2), keepdims=True), 1e-300)
    return both / both.sum(axis=1, keepdims=True), pairs.sum(axis=0)


@dataclass
class LineModel:
    weights: np.ndarray
    switch: np.ndarray
    curve: np.ndarray

    def measure(self, block: Block) -> np.ndarray:
        """Log odds of bad text in each document, by length, and the same for short documents, which show less.

        Documents without a word are all bad.
        """
        features, length, rows = line_features(block)
        bad = marginals(features @ self.weights, self.switch, rows)[0][:, 1] if len(rows) else np.empty(0)
        total = np.bincount(rows, weights=length, minlength=len(block))
        share = np.bincount(rows, weights=length * bad, minlength=len(block)) / np.maximum(total, 1)
        share = np.clip(np.where(total > 0, share, 1.0), 1e-4, 1 - 1e-4)
        odds = np.log(share / (1 - share))
        return np.column_stack((odds, odds * (total < SHORT_CHARS), (total > 0) & (total < SHORT_CHARS)))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of good quality."""
        return np.concatenate([np.empty(0), *(logistic(self.measure(b), self.curve) for b in blocks(texts))])


def fit_lines(sample: list[tuple[str, int]]) -> LineModel:
    """Fits the field on (text, 1 if good) rows, each line starting from its document's label."""
    sample = sorted(sample)
    good = np.array([label > 0 for _, label in sample], dtype=float)
    parts = list(blocks(pa.array([t for t, _ in sample], pa.string())))
    lines = [line_features(b) for b in parts]
    model = LineModel(np.zeros(3 * 13), np.zeros((2, 2)), np.array([-1.0, 0.0, 0.0, 0.0]))
    if not len(good) or good.min() == good.max():
        return model
    x = np.concatenate([f for f, _, _ in lines])
    rows = np.concatenate([r + b.first for (_, _, r), b in zip(lines, parts, strict=True)])
    bad = 1 - good[rows]
    weight = np.where(bad > 0, 0.5 / max(bad.mean(), 1e-3), 0.5 / max(1 - bad.mean(), 1e-3))
    together = rows[1:] == rows[:-1]
    seen = np.zeros((2, 2))
    np.add.at(seen, (bad[:-1][together].astype(int), bad[1:][together].astype(int)), 1)
    speed, size = np.zeros(x.shape[1] + 4), np.zeros(x.shape[1] + 4)
    for step in range(1, STEPS + 1):
        p, pairs = marginals(x @ model.weights, model.switch, rows)
        slope = np.concatenate(
            (x.T @ (weight * (p[:, 1] - bad)) / len(x) + RIDGE * model.weights, ((pairs - seen) / len(x)).ravel())
        )
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        move = RATE * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
        model.weights = model.weights - move[:-4]
        model.switch = np.clip(model.switch - move[-4:].reshape(2, 2), -2, 2)
    model.curve = fit_logistic(np.concatenate([model.measure(b) for b in parts]), good, ridge=0.1)
    return model


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """``docs`` with ``score``, the probability of good quality of each whole ``text``.

    Null and empty texts count as bad throughout. An input column named score is
    replaced; all others are carried along, and all rows are kept.
    """
    bound_arrow_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.drop("score")
    at = rows.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("score", pa.array(shared.value.score(batch.column(at)), pa.float64()))

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(score, f"{fields}, score double")


def learned_quality(docs: DataFrame, labels: DataFrame) -> LineModel:
    """The model of labelled documents (doc_id, quality), without the fold that is held out."""
    known = labels.where(fold(F.col("doc_id"), 4) != 2).select("doc_id", F.col("quality").alias("label"))
    return fit_lines(sample_labelled(docs, known))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of all documents, learned from three quarters of the labelled ones; the rest is held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    model = learned_quality(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id",
        (fold(F.col("doc_id"), 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )
