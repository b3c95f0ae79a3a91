"""Small numpy helpers that run inside Spark tasks: word hashes, and blocks of documents.

A word is a run of bytes other than ASCII white space (0x20, 0x09-0x0D), so
splitting the UTF-8 bytes gives the same words as splitting the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = re.compile(rb"[ \t-\r]")
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_PIECE = 1 << 18
_MIX = 0x9E3779B97F4A7C15
_IS_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: A random odd number for each byte; white space counts as nothing.
_BYTE = np.where(_IS_WHITE, 0, np.random.default_rng(2024).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)).astype(np.uint64)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd number modulo 2**64, and their inverses."""
    return tuple(np.cumprod(np.full(size, x, np.uint64)) for x in (_MIX, pow(_MIX, -1, 1 << 64)))


_POWERS = _powers(2 * _PIECE)


def _pieces(texts: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Each text's number with its bytes, long texts cut before white space."""
    for number, text in enumerate(texts):
        start = 0
        while start < len(text):
            cut = WHITE.search(text, start + _PIECE) if len(text) - start > _PIECE else None
            end = cut.start() if cut else len(text)
            yield number, text[start:end]
            start = end


def _hash_joined(joined: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts in the bytes, and its 64-bit hash."""
    data = np.frombuffer(joined, np.uint8)
    up, down = _POWERS if len(data) <= len(_POWERS[0]) else _powers(len(data))
    black = ~_IS_WHITE[data]
    start = np.flatnonzero(black[1:] & ~black[:-1]) + 1
    if black[0]:
        start = np.concatenate([[0], start])
    if not len(start):
        return start, np.empty(0, np.uint64)
    return start, mixed(np.add.reduceat(_BYTE[data] * up[: len(data)], start) * down[start])


def mixed(value: np.ndarray) -> np.ndarray:
    """The hashes with their bits spread, as a bijection."""
    value = value ^ (value >> np.uint64(32))
    value *= np.uint64(0xBF58476D1CE4E5B9)
    value ^= value >> np.uint64(29)
    return value


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words in order, and the number of the text that each is from."""
    values, numbers = [np.empty(0, np.uint64)], [np.empty(0, np.int32)]
    waiting: list[tuple[int, bytes]] = []
    size = 0

    def hash_waiting() -> None:
        start, value = _hash_joined(b" ".join(piece for _, piece in waiting))
        ends = np.cumsum([len(piece) + 1 for _, piece in waiting])
        per_piece = np.diff(np.searchsorted(start, ends), prepend=0)
        values.append(value)
        numbers.append(np.repeat(np.array([number for number, _ in waiting], np.int32), per_piece))

    for number, piece in _pieces(texts):
        waiting.append((number, piece))
        size += len(piece)
        if size >= _PIECE:
            hash_waiting()
            waiting, size = [], 0
    if waiting:
        hash_waiting()
    return np.concatenate(values), np.concatenate(numbers)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` words, by where it starts."""
    count = max(0, len(words) - width + 1)
    value = np.zeros(count, np.uint64)
    for i in range(width if count else 0):
        value *= np.uint64(_MIX)
        value += words[i : i + count]
    return mixed(value)


def free_name(name: str, columns: Iterable[str]) -> str:
    """The name, made longer until no column has it in any case."""
    taken = {column.lower() for column in columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_bytes(column) -> list[bytes]:
    """The UTF-8 bytes of an Arrow string column; a null text is empty."""
    return [text or b"" for text in column.cast("binary").to_pylist()]


def block_count(docs: DataFrame, text: str, block_bytes: int) -> int:
    """How many blocks hold the texts at about ``block_bytes`` each: a power of two."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return 1 << max(0, int(total / block_bytes)).bit_length()


def block_of(doc_id: str, blocks: int) -> Column:
    """The block of a document, from its id alone, so that any task finds the same."""
    return F.pmod(F.xxhash64(doc_id), F.lit(blocks)).cast("int")
