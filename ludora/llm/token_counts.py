"""Token counts of whole texts without token ids.

Byte-level vocabularies split a text into pre-tokens before they merge bytes,
and a pre-token's number of pieces never depends on its neighbours. Each
distinct pre-token is counted once and looked up for every occurrence; a
document's count is the sum. Nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ludora.llm.pieces import json_pieces, json_tokenizer, tokenizer_folder
from ludora.llm.words import Block, blocks

TOKEN_LIMIT = 512
# White space beyond ASCII, as UTF-8. Next to ASCII white space it can join one pre-token, so texts
# that hold any of it are given to the tokenizer whole.
WIDE_SPACES = list(map(chr, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def rows_with_wide_space(block: Block) -> np.ndarray:
    """Texts that hold white space beyond ASCII."""
    lead = np.zeros(256, dtype=bool)
    lead[[s.encode()[0] for s in WIDE_SPACES]] = True
    at = np.flatnonzero(lead[block.data])
    data = np.concatenate((block.data, np.zeros(2, dtype=np.uint8))).astype(np.uint32)
    two = (data[at] << 8) | data[at + 1]
    three = (two << 8) | data[at + 2]
    codes = [int.from_bytes(s.encode()) for s in WIDE_SPACES]
    found = at[np.isin(two, [c for c in codes if c < 1 << 16]) | np.isin(three, [c for c in codes if c >= 1 << 16])]
    return np.unique(np.searchsorted(block.offsets, found, side="right") - 1)


def block_token_counts(block: Block, tokenizer: str) -> np.ndarray:
    """Number of tokens of each text of a block."""
    starts, ends, rows = block.spans()
    # A pre-token may begin with the white space before its word, so each word is taken with it;
    # white space at the end of a text stands alone.
    heads = np.concatenate(([0], ends[:-1])) if len(ends) else ends
    heads = np.maximum(heads, block.offsets[rows])
    last = block.offsets[:-1].copy()
    last[rows] = ends
    tail = np.flatnonzero(last < block.offsets[1:])
    heads = np.concatenate((heads, last[tail]))
    ends = np.concatenate((ends, block.offsets[1:][tail]))
    rows = np.concatenate((rows, tail))
    order = np.argsort(heads, kind="stable")
    sizes = json_pieces(tokenizer, keep_ids=False).lengths(block, heads[order], ends[order])
    counts = np.bincount(rows[order], weights=sizes, minlength=len(block)).astype(np.int64)
    whole = rows_with_wide_space(block)
    if len(whole):
        texts = block.texts(block.offsets[whole], block.offsets[whole + 1])
        counts[whole] = [len(ids) for ids in json_tokenizer(tokenizer)(texts)]
    return counts


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs`` (doc_id, text).

    ``tokenizer`` is the path of a byte-level ``tokenizers`` file that every
    executor can open. A null text is empty and has no tokens; repeated rows
    and null ids are kept as they are; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, counts = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
            for block in blocks(batch.column(1)):
                sizes.append(np.diff(block.offsets))
                counts.append(block_token_counts(block, tokenizer))
            n = np.concatenate(counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(sizes)), pa.array(n), pa.array(n > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
    )


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of all documents under the 50k byte-level vocabulary."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return count_tokens(docs, os.path.join(tokenizer_folder(), "byte_bpe_50k.json"))
