"""Token ids of text spans, asking the tokenizer once for each distinct span a worker meets.

A word's tokens do not depend on the words around it, so a worker keeps the
result of every distinct span it has seen, found again by 64-bit hash. The
table has a fixed size; when it is full it starts anew, which costs time and
changes no result.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cache

import numpy as np

from ludora.llm.words import Block

CELLS = 1 << 22
ENTRIES = 1 << 21
_STEP = 1 << 19

Encode = Callable[[list[str]], list[list[int]]]


class Pieces:
    """Tokens by distinct span. ``keep_ids=False`` keeps only how many there are."""

    def __init__(self, encode: Encode, keep_ids: bool = True):
        self.encode, self.keep_ids = encode, keep_ids
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(CELLS, dtype=np.uint64)
        self.entry = np.zeros(CELLS, dtype=np.int32)
        self.count = 0
        self.length = np.zeros(1 << 16, dtype=np.int32)
        self.begin = np.zeros(1 << 16, dtype=np.int64)
        self.pool = np.zeros(1 << 18, dtype=np.uint32)
        self.used = 0

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        """The cell that holds each hash, or the free cell where it belongs."""
        cells = (hashes & np.uint64(CELLS - 1)).astype(np.int64)
        left = np.arange(len(cells))
        while len(left):
            held = self.keys[cells[left]]
            left = left[(held != hashes[left]) & (held != 0)]
            cells[left] = (cells[left] + 1) & (CELLS - 1)
        return cells

    def _grow(self, name: str, need: int) -> None:
        old = getattr(self, name)
        if need > len(old):
            new = np.zeros(max(need, 2 * len(old)), dtype=old.dtype)
            new[: len(old)] = old
            setattr(self, name, new)

    def _add(self, hashes: np.ndarray, tokens: list[list[int]]) -> None:
        n = len(hashes)
        sizes = np.fromiter(map(len, tokens), dtype=np.int64, count=n)
        for name in ("length", "begin"):
            self._grow(name, self.count + n)
        self.length[self.count : self.count + n] = sizes
        if self.keep_ids:
            total = int(sizes.sum())
            self._grow("pool", self.used + total)
            self.begin[self.count : self.count + n] = self.used + np.cumsum(sizes) - sizes
            self.pool[self.used : self.used + total] = np.fromiter(
                (t for row in tokens for t in row), dtype=np.uint32, count=total
            )
            self.used += total
        left = np.arange(n)
        while len(left):
            cells = self._cells(hashes[left])
            self.keys[cells] = hashes[left]
            won = self.keys[cells] == hashes[left]
            self.entry[cells[won]] = self.count + left[won]
            left = left[~won]
        self.count += n

    def _entries(self, block: Block, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if self.count > ENTRIES:
            self._clear()
        hashes = np.maximum(block.hashes(starts, ends), np.uint64(1))
        cells = self._cells(hashes)
        missing = np.flatnonzero(self.keys[cells] == 0)
        if len(missing):
            new, at = np.unique(hashes[missing], return_index=True)
            at = missing[at]
            self._add(new, self.encode(block.texts(starts[at], ends[at])))
            cells[missing] = self._cells(hashes[missing])
        return self.entry[cells]

    def lengths(self, block: Block, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of tokens of each span."""
        sizes = [np.empty(0, dtype=np.int64)]
        for i in range(0, len(starts), _STEP):
            entries = self._entries(block, starts[i : i + _STEP], ends[i : i + _STEP])
            sizes.append(self.length[entries].astype(np.int64))
        return np.concatenate(sizes)

    def ids(self, block: Block, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each span, and the ids of all spans in a row."""
        sizes, tokens = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.uint32)]
        for i in range(0, len(starts), _STEP):
            entries = self._entries(block, starts[i : i + _STEP], ends[i : i + _STEP])
            size = self.length[entries].astype(np.int64)
            skip = self.begin[entries] - (np.cumsum(size) - size)
            sizes.append(size)
            tokens.append(self.pool[np.arange(int(size.sum())) + np.repeat(skip, size)])
        return np.concatenate(sizes), np.concatenate(tokens)


@cache
def json_tokenizer(path: str) -> Encode:
    """Encoder of a ``tokenizers`` file; special strings inside a text follow the file's default."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    return encode


@cache
def json_pieces(path: str, keep_ids: bool = True) -> Pieces:
    """The table of a ``tokenizers`` file, shared by all tasks of a worker."""
    return Pieces(json_tokenizer(path), keep_ids)


def tokenizer_folder() -> str:
    """Folder of the tokenizer files: environment variable TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]


@cache
def sentence_pieces(path: str) -> tuple[Pieces, np.ndarray]:
    """The table of a ``sentencepiece`` model, and which of its ids are byte fallbacks."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    is_byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
    return Pieces(lambda texts: model.encode(texts, num_threads=1)), is_byte
