"""Packs documents into training sequences of one length, neighbours in content side by side.

Documents over a window fill sequences of their own. What is left of them and
all others are put in an order in which texts with many common tokens tend to be
close, and cut into shards. Each shard keeps an inverted index of its documents'
tokens; the first unused document seeds a sequence, BM25 ranks the
unused rest against it, and the best matches fill the window. The last one is
cut where the window ends and its rest is used later, so only a shard's last
sequence can be short.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludora.llm.pieces import json_pieces, tokenizer_folder
from ludora.llm.words import blocks, from_planes, mix, to_planes
from ludora.operators.common import materialize

WINDOW = 2048
END_ID = 1
SHARD_DOCUMENTS = 2000
# Tokens that more than one in so many documents of a shard hold have a weight for every document.
COMMON = 16
K1, B = 1.2, 0.75

SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
)


class TokenIndex:
    """BM25 over the token ids of a shard's documents."""

    def __init__(self, documents: list[np.ndarray]):
        sizes = np.array([len(d) for d in documents], dtype=np.int64)
        rows = np.repeat(np.arange(len(documents)), sizes).astype(np.uint64)
        tokens = np.concatenate(documents).astype(np.uint64)
        pairs, counts = np.unique((tokens << np.uint64(32)) | rows, return_counts=True)
        self.rows = (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
        self.tokens, self.begin, held = np.unique(pairs >> np.uint64(32), return_index=True, return_counts=True)
        self.end = self.begin + held
        idf = np.log1p((len(documents) - held + 0.5) / (held + 0.5))
        norm = K1 * (1 - B + B * sizes / max(1.0, sizes.mean()))
        self.weights = np.repeat(idf, held) * counts * (K1 + 1) / (counts + norm[self.rows])
        self.size = len(documents)
        common = held * COMMON > self.size
        self.place = np.where(common, np.cumsum(common) - 1, -1)
        self.common = np.zeros((int(common.sum()), self.size))
        place = np.repeat(self.place, held)
        self.common[place[place >= 0], self.rows[place >= 0]] = self.weights[place >= 0]

    def scores(self, query: np.ndarray) -> np.ndarray:
        """Score of every document against all distinct tokens of ``query``, which the index must know."""
        terms = np.searchsorted(self.tokens, np.unique(query))
        place = self.place[terms]
        begin, end = self.begin[terms[place < 0]], self.end[terms[place < 0]]
        cuts = np.cumsum(end - begin)
        at = np.arange(cuts[-1] if len(cuts) else 0) + np.repeat(end - cuts, end - begin)
        rare = np.bincount(self.rows[at], weights=self.weights[at], minlength=self.size)
        return rare + self.common[place[place >= 0]].sum(axis=0)


def fill_windows(documents: list[np.ndarray], window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of (document, first token, end), which together hold every token once."""
    index = TokenIndex(documents)
    used = [0] * len(documents)
    left = np.ones(len(documents), dtype=bool)
    seed = 0
    while True:
        while seed < len(documents) and not left[seed]:
            seed += 1
        if seed == len(documents):
            return
        scores = np.where(left, index.scores(documents[seed]), -1.0)
        scores[seed] = np.inf
        sequence, room = [], window
        while room and scores[d := int(scores.argmax())] >= 0:
            end = min(len(documents[d]), used[d] + room)
            sequence.append((d, used[d], end))
            room -= end - used[d]
            used[d] = end
            left[d] = end < len(documents[d])
            scores[d] = -1.0
        yield sequence


def content_keys(ids: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The least hash of the tokens of each document, which starts at ``begin`` in ``ids``.

    Two documents have the same one with a probability equal to the share of
    their different tokens that both hold.
    """
    return np.minimum.reduceat(mix(ids.astype(np.uint64) + np.uint64(0x51ED270B)), begin).view(np.int64)


def pack_documents(
    docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID, keep_ids: bool = False
) -> DataFrame:
    """Every token of ``docs`` (doc_id, text) in sequences of at most ``window`` tokens; one row for each piece.

    A document is its ids by the ``tokenizers`` file at path ``tokenizer``,
    without special tokens around it, then ``end_id``. Documents over a window
    fill whole sequences first; their rest is packed with other documents. A
    piece has its place in the document (``start``, ``length``), the CRC-32 of
    its ids as little-endian 32-bit numbers, and its place in the sequence;
    ``keep_ids`` adds the ids as ``ids``. A null text is empty and still has its
    end token. Repeated rows and null ids are packed as rows of their own; other
    columns are ignored.
    """
    names = [field.split()[0] for field in SCHEMA.split(", ")]

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = json_pieces(tokenizer)
        for batch in batches:
            for block in blocks(batch.column(1)):
                starts, ends, rows = block.spans()
                sizes, ids = pieces.ids(block, starts, ends)
                totals = np.bincount(rows, weights=sizes, minlength=len(block)).astype(np.int64)
                ids = np.insert(ids, np.cumsum(totals), np.uint32(end_id))
                totals += 1
                begin = np.cumsum(totals) - totals
                # Whole windows of a document come first, each a row of its own, then what is left of it.
                parts = -(-totals // window)
                row = np.repeat(np.arange(len(block)), parts)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)) * window
                length = np.minimum(totals[row] - start, window)
                tokens = [ids[a : a + n] for a, n in zip(begin[row] + start, length, strict=True)]
                full = length == window
                columns = [
                    batch.column(0).take(pa.array(row + block.first)),
                    pa.array(start),
                    pa.array(length),
                    pa.array([zlib.crc32(t.astype("<u4").tobytes()) for t in tokens], pa.int64()),
                    pa.array(totals[row]),
                    pa.array(content_keys(ids, begin)[row], mask=full),
                    pa.array([to_planes(t) if keep_ids or not f else None for t, f in zip(tokens, full, strict=True)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, [*names[:5], "content", "packed"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            # A range of documents is one shard, unless it is much larger than planned.
            if waiting and (batch is None or sum(map(len, waiting)) + len(batch) > 2 * SHARD_DOCUMENTS):
                table = pa.Table.from_batches(waiting)
                ids = [from_planes(x, np.uint32) for x in table["packed"].to_pylist()]
                before = table["start"].to_numpy()
                documents, out = [], []
                for sequence in fill_windows(ids, window):
                    offset = 0
                    for d, a, b in sequence:
                        documents.append(d)
                        piece = ids[d][a:b].astype("<u4")
                        kept = to_planes(piece) if keep_ids else None
                        out.append((before[d] + a, b - a, zlib.crc32(piece.tobytes()), number, offset, kept))
                        offset += b - a
                    number += 1
                start, length, crc, sequence_id, offset, packed = map(pa.array, zip(*out, strict=True))
                rows = table.take(pa.array(documents))
                columns = [rows["doc_id"], start, length, crc, rows["doc_tokens"], sequence_id, offset, packed.cast(pa.binary())]
                yield from pa.table(columns, [*names, "packed"]).to_batches()
                waiting = []
            if batch is not None:
                waiting.append(batch)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [from_planes(x, np.uint32).astype(np.int32) for x in batch["packed"].to_pylist()]
            columns = [*batch.columns[:-1], pa.array(ids, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, [*names, "ids"])

    schema = ", ".join(SCHEMA.split(", ")[:5]) + ", content bigint, packed binary"
    tokens = docs.select("doc_id", "text").mapInArrow(tokenize, schema)
    stored = materialize(tokens.withColumn("piece", F.monotonically_increasing_id()))
    # Even sequence numbers are windows that one document fills, odd ones are packed.
    whole = stored.where("content is null").select(
        *names[:5], (F.col("piece") * 2).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"), "packed"
    )
    rest = stored.where("content is not null")
    shards = 1 + rest.count() // SHARD_DOCUMENTS
    # Neighbours in content are neighbours in this order; the second key splits large groups of copies.
    order = ["content", F.xxhash64("doc_id", "ids_crc32"), "piece"]
    ranges = rest.repartitionByRange(shards, *order).sortWithinPartitions(*order)
    packed = ranges.select("doc_id", "start", "doc_tokens", "packed").mapInArrow(pack, SCHEMA + ", packed binary")
    pieces = whole.union(packed.withColumn("sequence_id", F.col("sequence_id") * 2 + 1))
    return pieces.mapInArrow(unpack, SCHEMA + ", ids array<int>") if keep_ids else pieces.drop("packed")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens of the 49k lower-case vocabulary."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(tokenizer_folder(), "word_bpe_49k.json"))
