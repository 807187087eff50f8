"""Takes personal data out of texts, together with the words that would give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
Each different one is a protected entity. A word discloses an entity as far as
it tells that the entity is near: with ``p`` the share of the word's occurrences
in the whole corpus that lie beside the entity, ``-log2(p)`` bits of the
entity's information stay hidden (its information content less the pointwise
mutual information of both). Where too few bits stay hidden, a text that
mentions the entity loses the word, or has it replaced by a general one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludora.llm.words import blocks
from ludora.operators.common import bounded_broadcast, materialize

KINDS = ["email", "ip", "card", "phone"]
WORD_KIND = "word"
# Words that count as beside an entity, on each side.
CONTEXT_WORDS = 8
# Places with different neighbouring words that a word must share with an entity; copies of a passage are one place.
LEAST_PLACES = 3
REMOVED_BITS, GENERALISED_BITS = 1.0, 3.0

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile("[0-9]")
# A number that isn't preceded by a digit: starting later in it can't match either.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = regex.compile(r"\p{L}{3,}")
_WORD_BACKWARDS = regex.compile(r"(?r)\p{L}{3,}")

_SPANS = "array<struct<kind:string,start:int,end:int>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each at-sign is looked at once, so long runs of letters cost no more."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        free = at + 1
        if start < at and (domain := _DOMAIN.match(text, free)):
            free = domain.end()
            yield start, free
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def personal_data(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of all matches in order; the kind is its place in ``KINDS``."""
    found = [(a, b, 0) for a, b in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.group().split(".")):
                found.append((*m.span(), 1))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m.group())) <= 19 and passes_luhn(digits):
                found.append((*m.span(), 2))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 9 <= len(_digits(m.group())) <= 15:
                    found.append((*m.span(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def _without(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with blanks in place of the spans."""
    parts, end = [], 0
    for a, b, _ in spans:
        if b > end:
            parts += [text[end : max(a, end)], " " * (b - max(a, end))]
            end = b
    return "".join(parts) + text[end:]


def mentions(text: str) -> list[dict]:
    """Each entity in ``text`` with the words beside it; ``place`` is the closest two words of either side."""
    spans = personal_data(text)
    rest = _without(text, spans) if spans else text
    out = []
    for start, end, kind in spans:
        value = text[start:end].lower() if kind == 0 else text[start:end] if kind == 1 else _digits(text[start:end])
        before = [m.group() for m in islice(_WORD_BACKWARDS.finditer(rest, 0, start), CONTEXT_WORDS)]
        after = [m.group() for m in islice(_WORD.finditer(rest, end), CONTEXT_WORDS)]
        place = " ".join([*before[1::-1], "-", *after[:2]])
        out.append({"entity": f"{KINDS[kind]}:{value}", "place": place, "words": list({*before, *after})})
    return out


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of about a megabyte of text."""
    for batch in batches:
        for block in blocks(batch["text"]):
            yield batch.slice(block.first, len(block))


def disclosing_words(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(entity, word, bits) of words that leave at most ``GENERALISED_BITS`` of an entity hidden.

    ``found`` has entity, place and words of every mention in ``docs``.
    """
    beside = found.select("entity", "place", F.explode("words").alias("word"))
    places = beside.groupBy("entity", "word", "place").agg(F.count("*").alias("times"))
    pairs = places.groupBy("entity", "word").agg(F.sum("times").alias("times"), F.count("*").alias("places"))
    pairs = materialize(pairs.where(F.col("places") >= LEAST_PLACES))
    words = docs.select(F.explode(F.split("text", r"[^\p{L}]+")).alias("word")).where(F.length("word") >= 3)
    total = words.join(bounded_broadcast(pairs.select("word").distinct()), "word").groupBy("word").agg(
        F.count("*").alias("total")
    )
    bits = F.greatest(F.lit(0.0), F.log2(F.col("total") / F.col("times")))
    return pairs.join(total, "word").select("entity", "word", bits.alias("bits")).where(F.col("bits") <= GENERALISED_BITS)


def sanitise(docs: DataFrame) -> DataFrame:
    """(doc_id, text, spans) of every row of ``docs`` (doc_id, text) without personal data and what discloses it.

    ``spans`` are the places in the given text that were changed, in code
    points, as (kind, start, end) by start and kind. Matches become their kind
    in brackets. A disclosing word is removed if it leaves an entity at most
    ``REMOVED_BITS``, and otherwise becomes ``[Name]`` or ``[word]``.

    Null texts are empty. Repeated rows are treated alike and count as
    occurrences each, though as one place. Rows without id take part, and other
    columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keyed = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    mention = {"entity": pa.string(), "place": pa.string(), "words": pa.list_(pa.string())}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            rows, found = [], []
            for row, text in zip(part["row"].to_pylist(), part["text"], strict=True):
                for m in mentions(text.as_py()):
                    rows.append(row)
                    found.append(m)
            columns = [pa.array([m[c] for m in found], t) for c, t in mention.items()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), *columns], ["row", *mention])

    found = materialize(
        keyed.select("row", "text").mapInArrow(find, "row bigint, entity string, place string, words array<string>")
    )
    telling = disclosing_words(docs, found)
    marked = found.select("row", "entity").distinct().join(telling, "entity").groupBy("row", "word").agg(
        F.min("bits").alias("bits")
    )
    marked = marked.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("telling"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*KINDS, WORD_KIND]
        kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}))
        for part in _parts(batches):
            texts, spans = [], []
            for text, telling in zip(part["text"], part["telling"], strict=True):
                text = text.as_py()
                changed = personal_data(text)
                general = {s: f"[{KINDS[s[2]]}]" for s in changed}
                if telling.is_valid:
                    bits = dict(telling.as_py())
                    for m in _WORD.finditer(_without(text, changed)):
                        if (hidden := bits.get(m.group())) is not None:
                            name = "[Name]" if m.group()[0].isupper() else "[word]"
                            general[(*m.span(), len(KINDS))] = "" if hidden <= REMOVED_BITS else name
                    changed = sorted(general, key=lambda s: (s[0], s[2]))
                pieces, end = [], 0
                for s in changed:
                    if s[0] >= end:  # of overlapping matches, the first is named
                        pieces += [text[end : s[0]], general[s]]
                    end = max(end, s[1])
                texts.append("".join(pieces) + text[end:] if changed else text)
                spans.append([{"kind": names[k], "start": a, "end": b} for a, b, k in changed])
            columns = [part["doc_id"], pa.array(texts, pa.string()), pa.array(spans, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(bounded_broadcast(marked), "row", "left").select("doc_id", "text", "telling").mapInArrow(
        clean, f"doc_id {id_type}, text string, spans {_SPANS}"
    )


def document_disclosures(spark: SparkSession, source_dir: str) -> DataFrame:
    """What ``sanitise`` finds in every document: matches by kind, a digest of them, and all spans as text."""
    docs = sanitise(spark.read.parquet(f"{source_dir}/documents.parquet"))

    def listed(spans):
        shown = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(shown, ",")

    matches = F.filter("spans", lambda s: s["kind"] != WORD_KIND)
    counts = [F.size(F.expr(f"filter(spans, s -> s.kind = '{k}')")).cast("bigint").alias(f"n_{k}") for k in KINDS]
    return docs.select("doc_id", *counts, F.sha2(listed(matches), 256).alias("base_sha256"), listed("spans").alias("spans"))
