"""Language identification by cross-parsing.

A text is cut into the longest phrases that occur in a language's training text.
The language whose training text needs the fewest phrases, each weighted by the
logarithm of that text's length, describes the text best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Characters of a text that are parsed on their own, many stretches side by side.
STRETCH = 256
_SLICE = 1 << 20
_LETTER = regex.compile(r"\p{L}")
#: Bits of a phrase at least, as of a letter written out; or little training text would make phrases cheap.
_LEAST_BITS = 8.0


def _letters(text: str) -> np.ndarray:
    """The text's letters as lower-case UTF-8 bytes, with one blank for anything between them."""
    data = np.frombuffer((text + " ").lower().encode(), np.uint8)
    data = np.where((data >= 128) | ((data >= 97) & (data <= 122)), data, np.uint8(32))
    return data[(data != 32) | (np.concatenate([[0], data[:-1]]) != 32)]


def suffix_automaton(symbols: np.ndarray, n_symbols: int) -> np.ndarray:
    """Transitions of the suffix automaton of a sequence: a row per state, -1 where none leads."""
    step = np.full((2 * len(symbols) + 2, n_symbols), -1, np.int32)
    link, length, last, size = [-1], [0], 0, 1
    for symbol in symbols.tolist():
        new, size = size, size + 1
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and step[state, symbol] < 0:
            step[state, symbol] = new
            state = link[state]
        if state >= 0:
            target = int(step[state, symbol])
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy, size = size, size + 1
                length.append(length[state] + 1)
                link.append(link[target])
                step[copy] = step[target]
                while state >= 0 and step[state, symbol] == target:
                    step[state, symbol] = copy
                    state = link[state]
                link[target] = link[new] = copy
        last = new
    return step[:size]


@dataclass
class Model:
    """One walk table for all languages, and where each language's root stands in it."""

    languages: list[str]
    code: np.ndarray
    walk: np.ndarray
    roots: np.ndarray
    weights: np.ndarray

    def phrases(self, texts: list[str]) -> np.ndarray:
        """How many phrases each text needs in each language."""
        lines = [self.code[_letters(text)] for text in texts]
        pieces = [-(-len(line) // STRETCH) for line in lines]
        grid = np.full(sum(pieces) * STRETCH, self.code[0], np.int32)
        for line, start in zip(lines, np.cumsum([0, *pieces]), strict=False):
            grid[start * STRETCH : start * STRETCH + len(line)] = line
        state = np.repeat(self.roots[:, None], sum(pieces), axis=1)
        count = np.zeros(state.shape, np.int32)
        for column in np.ascontiguousarray(grid.reshape(-1, STRETCH).T):
            state = self.walk[state + column]
            again = state >> 31
            count -= again
            state ^= again
        return np.stack([np.bincount(np.repeat(np.arange(len(texts)), pieces), row, len(texts)) for row in count], axis=1)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The language of each text, and its share of the evidence."""
        bits = self.phrases([text or "" for text in texts]) * self.weights
        best = bits.argmin(axis=1)
        score = 1 / np.exp2(-np.minimum(bits - bits.min(axis=1, keepdims=True), 1000)).sum(axis=1)
        return [(self.languages[b], float(s)) if text and _LETTER.search(text) else (UNDETERMINED, 0.0) for text, b, s in zip(texts, best, score, strict=True)]


def build_model(texts: dict[str, list[str]], chars: int) -> Model:
    """Automata over up to ``chars`` letters and blanks of each language's texts, as long for each."""
    lines = {lang: np.concatenate([_letters(x) for x in own]) for lang, own in sorted(texts.items())}
    lines = {lang: line[:chars] for lang, line in lines.items()}
    known = np.unique(np.concatenate(list(lines.values())))
    unknown, blank = len(known), len(known) + 1
    code = np.full(256, unknown, np.int32)
    code[known] = np.arange(len(known))
    code[0] = blank
    width = len(known) + 2
    walks, roots, before = [], [], 0
    for line in lines.values():
        step = suffix_automaton(code[line], width)
        own = (np.arange(len(step), dtype=np.int32) * width + before)[:, None]
        fresh = np.where(step[0] < 0, 0, step[0]) * width + before
        walk = np.where(step < 0, ~fresh[None, :], step * width + before).astype(np.int32)
        walk[:, blank] = own[:, 0]
        walks.append(walk.ravel())
        roots.append(before)
        before += len(step) * width
    return Model(list(lines), code, np.concatenate(walks), np.array(roots, np.int32), np.array([max(_LEAST_BITS, np.log2(len(x) + 2)) for x in lines.values()]))


def fair_share(lengths: list[int], total: int) -> int:
    """The most that each may give so that all together give no more than ``total``."""
    share = 0
    for n, length in enumerate(sorted(lengths)):
        share = max(share, total // (len(lengths) - n))
        total -= length
    return share


def train(labelled: DataFrame, texts_each: int = 80, chars: int = 30_000) -> Model | None:
    """A model from rows of ``doc_id``, ``text`` and ``lang``.

    Learns from at most ``texts_each`` texts of a language, chosen by a hash of
    their id, and from ``chars`` characters of those: the bound on what reaches the
    driver. Short texts are taken whole and long ones give equal pieces from their
    middle, so no text fills a language's share. Rows without a language or a letter
    teach nothing; if there are no others, there is no model.
    """
    rows = labelled.where("lang is not null").where(F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = rows.select("lang", "doc_id", F.length("text").alias("length")).withColumn("n", F.row_number().over(order)).where(F.col("n") <= texts_each).collect()
    lengths: dict[str, list[int]] = {}
    for r in chosen:
        lengths.setdefault(r.lang, []).append(r.length)
    if not lengths:
        return None
    shares = F.create_map(*(F.lit(x) for lang, own in lengths.items() for x in (lang, fair_share(own, chars))))
    taken = rows.where(F.col("doc_id").isin([r.doc_id for r in chosen])).withColumn("share", shares[F.col("lang")])
    middle = F.greatest(F.floor((F.length("text") - F.col("share")) / 2), F.lit(0)).cast("int") + 1
    texts: dict[str, list[str]] = {}
    for r in taken.select("doc_id", "lang", F.substring("text", middle, F.col("share")).alias("piece")).orderBy("doc_id").collect():
        texts.setdefault(r.lang, []).append(r.piece)
    return build_model(texts, chars)


def identify(text: str | Column, model: Model | None) -> Column:
    """``lang_pred`` and ``score`` (0 to 1) of a text column.

    ``und`` with score 0 where the text is null or has no letter, or without a model.
    """
    if model is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    held = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred string, score double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found: list[tuple[str, float]] = []
            waiting: list[str | None] = []
            size = 0
            for value in batch.to_pylist():
                waiting.append(value)
                size += len(value or "")
                if size >= _SLICE:
                    found += held.value.predict(waiting)
                    waiting, size = [], 0
            if waiting:
                found += held.value.predict(waiting)
            yield pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())], names=["lang_pred", "score"])

    return predicted(text)
