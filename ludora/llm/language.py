"""Language identification by string kernels.

Two texts are as similar as the share of byte n-grams of two to four bytes that
both hold (a blended-spectrum presence kernel). A sample of texts serves as
Nystroem landmarks; kernel ridge regression gives each language one weight
vector against the rest. As the kernel is a scalar product of presence vectors,
landmarks and weights fold into one matrix, and a batch of texts is scored by a
single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludora.llm.samples import fold, sample_labelled
from ludora.llm.words import Block, blocks

GRAMS = (2, 3, 4)
COLUMNS = 1 << 13
LANDMARKS = 400
LANDMARKS_PER_LANGUAGE = 4
PER_LANGUAGE = 600
RIDGE = 1e-2
SHARPNESS = 6.0
# Texts whose n-grams are held at a time; each takes 32 kB.
BLOCK_TEXTS = 512
UNKNOWN = "und"

# Letters in lower case; digits, punctuation and white space all count as one kind of gap.
_CODES = np.full(256, 32, dtype=np.uint32)
_CODES[97:123] = _CODES[65:91] = np.arange(97, 123)
_CODES[128:] = np.arange(128, 256)


def presence(block: Block) -> np.ndarray:
    """One row for each text with equal, unit-length weight on every n-gram that it holds."""
    x = np.zeros((len(block), COLUMNS), dtype=np.float32)
    codes = _CODES[block.data]
    base = np.repeat(np.arange(len(block), dtype=np.int64) * COLUMNS, np.diff(block.offsets))
    key = codes.copy()
    flat = x.reshape(-1)
    for size in range(2, max(GRAMS) + 1):
        key = (key[:-1] * np.uint32(257)) + codes[size - 1 :]
        if size in GRAMS and len(key):
            column = ((key * np.uint32(2654435769)) ^ np.uint32(size * 40503)) >> np.uint32(32 - 13)
            inside = base[: len(key)] == base[size - 1 :]
            flat[(base[: len(key)] + column)[inside]] = 1.0
    return x / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1.0))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray

    def classify(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score from 0 to 1 of each text; a text without letters is of unknown language."""
        names, scores = [], [np.empty(0)]
        for block in blocks(texts, most=BLOCK_TEXTS):
            margins = presence(block) @ self.weights
            odds = np.exp(SHARPNESS * (margins - margins.max(axis=1, keepdims=True)))
            best = margins.argmax(axis=1)
            score = odds[np.arange(len(best)), best] / odds.sum(axis=1)
            raw = block.texts(block.offsets[:-1], block.offsets[1:])
            lettered = np.array([any(map(str.isalpha, t)) for t in raw])
            names += [self.languages[b] if known else UNKNOWN for b, known in zip(best, lettered, strict=True)]
            scores.append(np.where(lettered, score, 0.0))
        return names, np.concatenate(scores)


def fit_languages(sample: list[tuple[str, str]]) -> LanguageModel:
    """One-versus-rest kernel ridge regression on (text, language) rows."""
    if not sample:
        return LanguageModel([UNKNOWN], np.zeros((COLUMNS, 1), dtype=np.float32))
    sample = sorted(sample)
    languages = sorted({language for _, language in sample})
    label = np.searchsorted(languages, [language for _, language in sample])

    def present(rows: np.ndarray) -> Iterator[np.ndarray]:
        texts = pa.array([sample[i][0] for i in rows])
        return (presence(b).astype(np.float64) for b in blocks(texts, most=BLOCK_TEXTS))

    most = max(LANDMARKS, LANDMARKS_PER_LANGUAGE * len(languages))
    landmarks = np.concatenate([*present(np.random.default_rng(7).permutation(len(sample))[:most])])
    # Nystroem: texts in the space that the landmarks span, where plain ridge regression is kernel ridge regression.
    values, vectors = np.linalg.eigh(landmarks @ landmarks.T)
    good = values > 1e-8 * values.max()
    to_space = landmarks.T @ (vectors[:, good] / np.sqrt(values[good]))
    z = np.concatenate([x @ to_space for x in present(np.arange(len(sample)))])
    ridge = RIDGE * len(z) * np.eye(z.shape[1])
    products, total = z.T @ z, z.sum(axis=0)
    weights = []
    for k in range(len(languages)):
        # A language weighs as much as all others together.
        own = z[label == k]
        inside, outside = 0.5 * len(z) / len(own), 0.5 * len(z) / max(len(z) - len(own), 1)
        if len(own) == len(z):
            outside = 0.0
        own_products, own_total = own.T @ own, own.sum(axis=0)
        left = inside * own_products + outside * (products - own_products)
        weights.append(np.linalg.solve(left + ridge, inside * own_total - outside * (total - own_total)))
    return LanguageModel(languages, (to_space @ np.array(weights).T).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text), whole texts, all rows kept.

    Null texts, empty ones and those without any letter are ``und`` with score 0;
    fractions, circled numbers and the like are no letters. Repeated rows stay and
    score alike, other columns are ignored, and an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.classify(batch.column(1))
            columns = [batch.column(0), pa.array(names, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(classify, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of all documents, learned from two thirds of the labelled ones; the rest is held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    third = fold(F.col("doc_id"), 3)
    known = docs.where(third != 1).select("doc_id", F.col("lang").alias("label"))
    model = fit_languages(sample_labelled(docs, known, PER_LANGUAGE))
    found = identify_languages(docs, model)
    return found.select("doc_id", (third == 1).alias("held_out"), "lang_pred", "score")
