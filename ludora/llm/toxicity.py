"""Toxicity scores from a weighted lexicon.

Texts are folded first: look-alike letters and digits that stand for letters
become plain letters. One Aho-Corasick automaton then finds all word beginnings
of the lexicon in one pass. Matches inside an exception phrase don't count, the
sum of weights is set against the text's length, and a logistic curve turns both
into a score. The lexicon starts from common insults and learns further word
beginnings from labelled texts in any language.
"""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludora.llm.samples import fit_logistic, fold, logistic, sample_labelled

INSULTS = (
    "asshole bastard bitch clown coward cretin creep degenerate disgusting dumbass filth fool idiot imbecile jerk loser "
    "maggot moron pathetic pig scum stupid trash vermin worthless"
).split()
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pig iron", "guinea pig", "fool proof", "class clown")
INSULT_WEIGHT = 3.0
STEM_LETTERS = range(3, 13)
MIN_EVIDENCE = 15.0
MIN_ODDS = 2.0

# Cyrillic, Greek and other letters that look like Latin ones.
LOOK_ALIKES = dict(
    zip(
        "авекмнорстухіјѕԁԛԝɡαβεικνορτυχωıłøđ",
        "abekmhopctyxijsdqwgabeikvoptuxwilod",
        strict=True,
    )
)
# Digits and signs written for letters. 1, ! and | may stand for i or l, so those two are one letter here.
SUBSTITUTES = dict(zip("013457@$!|l", "oieastasiii", strict=True))


class _Folding(dict):
    """Translation of characters, worked out when first met."""

    def __missing__(self, code: int) -> str:
        out = []
        for c in unicodedata.normalize("NFKD", chr(code)).lower():
            c = LOOK_ALIKES.get(c, c)
            c = SUBSTITUTES.get(c, c)
            if c.isalnum():
                out.append(c)
            elif not unicodedata.combining(c) and unicodedata.category(c) != "Cf":
                out.append(" ")
        self[code] = "".join(out)
        return self[code]


_FOLDING = _Folding()


def folded(text: str) -> str:
    """``text`` as words of plain letters, each after one space."""
    return " " + " ".join(text.translate(_FOLDING).split()) + " "


@dataclass
class ToxicityModel:
    """Weights by folded word beginning, phrases that excuse a match, and the score's curve."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: np.ndarray = field(default_factory=lambda: np.array([2.0, 0.0, -3.0]))

    @cached_property
    def automaton(self):
        from ahocorasick import Automaton

        out = Automaton()
        for stem, weight in self.weights.items():
            out.add_word(f" {stem}", (len(stem) + 1, weight))
        for phrase in self.exceptions:
            text = folded(phrase)
            out.add_word(text, (len(text), None))
        out.make_automaton()
        return out

    def measure(self, text: str | None) -> tuple[float, float]:
        """Sum of matched weights, as it is and by length."""
        plain = folded(text or "")
        # Backwards, a match is excused if one of the phrases that end after it starts before it.
        kept, earliest = [], len(plain)
        for end, (size, weight) in reversed(list(self.automaton.iter(plain))):
            start = end - size + 1
            if weight is None:
                earliest = min(earliest, start)
            elif start < earliest:
                kept.append(weight)
        total = sum(reversed(kept))
        return np.log1p(total), np.log1p(100 * total / (plain.count(" ") + 20))

    def score(self, texts: list[str | None]) -> np.ndarray:
        return logistic(np.array([self.measure(t) for t in texts]).reshape(-1, 2), self.curve)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}


def learn_stems(texts: list[str], toxic: np.ndarray) -> dict[str, float]:
    """Word beginnings that tell toxic texts from others, with their log odds.

    The most telling ones come first, the longest of equals, and each further one must explain toxic
    texts that hold none so far; chance finds are too weak to pass.
    """

    def beginnings(text: str) -> set[str]:
        words = set(folded(text).split())
        return {w[:n] for w in words for n in STEM_LETTERS if len(w) >= n}

    holders = defaultdict(set)
    for i in np.flatnonzero(toxic):
        for stem in beginnings(texts[i]):
            holders[stem].add(int(i))
    holders = {s: found for s, found in holders.items() if len(found) >= 3}
    others = Counter(s for i in np.flatnonzero(~toxic) for s in beginnings(texts[i]) & holders.keys())
    n_bad, n_good = int(toxic.sum()), int((~toxic).sum())
    ranked = []
    for stem, found in holders.items():
        a, b = len(found), others[stem]
        expected = (a + b) * n_bad / (n_bad + n_good)
        evidence = 2 * (a * np.log(a / expected) + (b * np.log(b / (a + b - expected)) if b else 0.0))
        odds = np.log((a + 0.5) / (n_bad + 1)) - np.log((b + 0.5) / (n_good + 1))
        if evidence >= MIN_EVIDENCE and odds >= MIN_ODDS:
            ranked.append((-evidence, -len(stem), stem, float(odds)))
    explained: set[int] = set()
    chosen: dict[str, float] = {}
    for _, _, stem, odds in sorted(ranked):
        if len(holders[stem] - explained) >= 3:
            explained |= holders[stem]
            chosen[stem] = odds
    return chosen


def fit_toxicity(sample: list[tuple[str, int]], exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """A lexicon and its curve from (text, 1 if toxic) rows; without both labels, the common insults alone."""
    insults = {folded(w).strip(): INSULT_WEIGHT for w in INSULTS}
    sample = sorted(sample)
    toxic = np.array([label > 0 for _, label in sample], dtype=bool)
    if not toxic.any() or toxic.all():
        return ToxicityModel(insults, exceptions)
    texts = [t for t, _ in sample]
    model = ToxicityModel(insults | learn_stems(texts, toxic), exceptions)
    model.curve = fit_logistic(np.array([model.measure(t) for t in texts]), toxic.astype(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text); null and empty texts score as texts without a match."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labelled ones; the rest is held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out)
    model = fit_toxicity(sample_labelled(docs, labels.select("doc_id", F.col("toxic").alias("label"))))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
