"""Byte-level BPE: texts to token ids by a rank file, and ids back to bytes."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The split pattern of the rank files: contractions, letters, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Where a blank does not start the next piece by itself.
BLANK_RUN = re.compile(r" \s")
#: Stretches of text that a process remembers before it starts afresh.
REMEMBERED = 500_000
#: Leaves of a tree for short pieces.
WIDTHS = [max(2, 1 << (n - 1).bit_length()) for n in range(1, 65)]
WIDTHS.insert(0, 2)
#: Texts are encoded together until they have so many characters.
TOGETHER = 1 << 20


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """The tokens of a rank file, each line a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_file.splitlines() if line)}


class Merger:
    """Merges many pieces side by side, each under a segment tree of its own.

    A tree has a leaf for every byte position. The leaf of a live token holds the
    rank of that token joined with the next, so the root is the leftmost lowest
    rank. A merge changes the leaves of one token and its live neighbours, and only
    the nodes above them, whatever the length of the piece.
    """

    def __init__(self, ranks: dict[bytes, int]):
        joined = {(ranks[t[:i]] << 32) | ranks[t[i:]]: rank for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.array(sorted(joined), np.int64)
        self.joined = np.array([joined[key] for key in self.pairs.tolist()], np.int64)
        self.byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.never = len(ranks)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of two tokens joined, or more than any where they don't join."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.joined[at], self.never)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The token ids of each piece, packed as 32-bit integers."""
        out = [b""] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            by_width.setdefault(WIDTHS[len(piece)] if len(piece) < len(WIDTHS) else 1 << (len(piece) - 1).bit_length(), []).append(i)
        for width, members in by_width.items():
            room = max(1, (1 << 20) // width)
            for start in range(0, len(members), room):
                own = members[start : start + room]
                token = self._merge([pieces[i] for i in own], width)
                live = token >= 0
                ids = token[live].astype(np.int32).tobytes()
                begin = 0
                for i, end in zip(own, (4 * np.cumsum(live.sum(axis=1))).tolist(), strict=True):
                    out[i] = ids[begin:end]
                    begin = end
        return out

    def _merge(self, pieces: list[bytes], width: int) -> np.ndarray:
        """A row per piece: the token that starts at each position, or -1."""
        n = len(pieces)
        length = np.array([len(piece) for piece in pieces])
        data = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), np.uint8).reshape(n, width)
        token = np.full((n, width + 1), -1, np.int64)
        token[:, :width] = np.where(np.arange(width) < length[:, None], self.byte[data], -1)
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width + 1), (n, 1))
        tree = np.empty((n, 2 * width), np.int64)
        tree[:, width:] = self._rank(token[:, :width], token[:, 1:]) * width + np.arange(width)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        rows = np.flatnonzero(tree[:, 1] < self.never * width)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            following = after[rows, gone]
            token[rows, at], token[rows, gone] = rank, -1
            after[rows, at], before[rows, following] = following, at
            previous = before[rows, at]
            tree[rows, width + gone] = self.never * width + gone
            tree[rows, width + at] = self._rank(rank, token[rows, np.minimum(following, width)]) * width + at
            has = previous >= 0
            tree[rows[has], width + previous[has]] = self._rank(token[rows[has], previous[has]], rank[has]) * width + previous[has]
            for changed in (gone, at, np.where(has, previous, at)):
                node = (width + changed) >> 1
                while node[0]:
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
                    node >>= 1
            rows = rows[tree[rows, 1] < self.never * width]
        return token[:, :width]


def stretches(text: str) -> list[str] | None:
    """The text cut before every blank, or nothing if white space follows one."""
    if BLANK_RUN.search(text) or "\0" in text:
        return None
    return text.replace(" ", "\0 ").split("\0")


class Remembered(dict):
    """What is known of stretches of text, learned for all missing ones at once."""

    def learn(self, stretches: set[str], work_out: Callable[[list[str]], Iterable]) -> None:
        if len(self) > REMEMBERED:
            self.clear()
        missing = [x for x in stretches if x not in self]
        self.update(zip(missing, work_out(missing), strict=True))


class Coder:
    """Encodes with one rank file.

    The pattern starts a new piece at every blank that no white space follows, so
    texts are cut there first and equal stretches are merged once. Texts where white
    space follows a blank are split by the pattern as a whole.
    """

    def __init__(self, rank_file: bytes):
        self.ranks = read_ranks(rank_file)
        self.merger = Merger(self.ranks)
        self.split = regex.compile(PATTERN)
        self.known = Remembered()

    def _work_out(self, stretches: list[str]) -> list[bytes]:
        """The packed ids of each stretch; a blank and letters are one piece, and known pieces aren't merged again."""
        pieces = [(x,) if x[1:].isalpha() and x[0] == " " else self.split.findall(x) for x in stretches]
        ids = {x: self.known.get(x) for x in chain.from_iterable(pieces)}
        missing = [x for x, found in ids.items() if found is None]
        ids.update(zip(missing, self.merger.merge([x.encode() for x in missing]), strict=True))
        return [ids[own[0]] if len(own) == 1 else b"".join(map(ids.__getitem__, own)) for own in pieces]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        cut = [stretches(text) or self.split.findall(text) for text in texts]
        self.known.learn(set().union(*cut), self._work_out)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, own)), np.int32) for own in cut]


def in_turns(texts: list[str | None]) -> Iterator[list[str]]:
    """The texts in groups of bounded size, null as empty; a long text is a group by itself."""
    group: list[str] = []
    size = 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= TOGETHER:
            yield group
            group, size = [], 0
    if group:
        yield group


@lru_cache(maxsize=1)
def _coder(rank_file: bytes) -> Coder:
    """One coder per process, so that later tasks find its pieces merged."""
    return Coder(rank_file)


def encode(text: str | Column, rank_file: bytes) -> Column:
    """The token ids of a text column as an array; a null text has none.

    Special tokens are not looked for: their strings are ordinary text.
    """

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(rank_file)
        for batch in batches:
            lists = [ids for group in in_turns(batch.to_pylist()) for ids in coder.encode(group)]
            offsets = np.cumsum([0, *map(len, lists)], dtype=np.int32)
            yield pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *lists]))

    return ids(text)


def decode(ids: str | Column, rank_file: bytes) -> Column:
    """The bytes that an array of token ids stands for; null or no ids give no bytes.

    Each id looks up its token's hexadecimal digits in one constant array, so no
    Python process is needed. An id without a token fails the query.
    """
    token = {rank: token.hex() for token, rank in read_ranks(rank_file).items()}
    if sorted(token) != list(range(len(token))):
        raise ValueError("the ranks of a rank file must count up from 0 without gaps")
    digits = F.split(F.lit(" ".join(token[rank] for rank in range(len(token)))), " ")
    known = F.transform(ids, lambda i: F.coalesce(F.get(digits, i), F.raise_error(F.format_string("no token has the id %d", i)).cast("string")))
    return F.coalesce(F.unhex(F.array_join(known, "")), F.unhex(F.lit("")))
