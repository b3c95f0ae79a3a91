"""A quality score for texts: a generalised additive model with pairwise interactions.

Each feature has a lookup table over its bins, and a few pairs of features have a
table over both. The tables are sums of shallow trees, boosted on one feature after
the other in turn, so a score is a sum of table entries that anyone can read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = [
    "log_words", "word_length", "letter_share", "upper_share", "digit_share", "sign_share", "end_mark_share", "wide_share",
    "distinct_share", "top_word_share", "marked_word_share", "sign_word_share", "distinct_line_share", "line_words",
]
_UPPER, _LOWER, _DIGIT = slice(65, 91), slice(97, 123), slice(48, 58)
_END_MARKS = [ord(c) for c in ".,;:?'\"-()"]
_LETTERS = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum())


def features(text: str | None) -> list[float]:
    """What the model sees of a text: shares of characters, words and lines, none of what it says."""
    data = (text or "").encode()
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    n = max(1, len(words))
    black = max(1, len(data) - int(count[[9, 10, 11, 12, 13, 32]].sum()))
    upper, lower = int(count[_UPPER].sum()), int(count[_LOWER].sum())
    wide, digits, ends = int(count[128:].sum()), int(count[_DIGIT].sum()), int(count[_END_MARKS].sum())
    kinds: dict[bytes, int] = {}
    for word in words:
        kinds[word] = kinds.get(word, 0) + 1
    bare = {word: len(word.strip(_LETTERS)) for word in kinds}
    return [
        np.log1p(len(words)), black / n, (upper + lower + wide) / black, upper / max(1, upper + lower), digits / black,
        (black - upper - lower - wide - digits - ends) / black, ends / black, wide / black,
        len(kinds) / n, max(kinds.values(), default=0) / n,
        sum(c for word, c in kinds.items() if bare[word] > 1) / n, sum(c for word, c in kinds.items() if bare[word] == len(word)) / n,
        len(set(lines)) / max(1, len(lines)), np.log1p(len(words) / max(1, len(lines))),
    ]


def text_features(text: str | Column) -> Column:
    """The features of a text column as an array of doubles, in the order of ``FEATURES``."""

    @F.arrow_udf("array<double>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([features(x) for x in batch.to_pylist()], pa.list_(pa.float64()))

    return found(text)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> tuple[np.ndarray, float]:
    """A tree over ordered bins: each bin's value, and how much the tree gains."""
    g, w = gradient.sum(), weight.sum()
    whole = g * g / (w + 1)
    left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    gain = left_g**2 / (left_w + 1) + (g - left_g) ** 2 / (w - left_w + 1) - whole
    if not depth or not len(gain) or gain.max() <= 1e-9:
        return np.full(len(gradient), g / (w + 1)), whole
    cut = int(gain.argmax()) + 1
    (a, gain_a), (b, gain_b) = _tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)
    return np.concatenate([a, b]), gain_a + gain_b


def _tree_of_two(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree that cuts the first feature once, then the second on either side."""
    best: tuple[np.ndarray, float] = (np.zeros(gradient.shape), 0.0)
    for cut in range(1, len(gradient)):
        halves = [_tree(g.sum(axis=0), w.sum(axis=0), 1) for g, w in ((gradient[:cut], weight[:cut]), (gradient[cut:], weight[cut:]))]
        if (gain := halves[0][1] + halves[1][1]) > best[1]:
            best = np.concatenate([np.tile(halves[0][0], (cut, 1)), np.tile(halves[1][0], (len(gradient) - cut, 1))]), gain
    return best


@dataclass
class Model:
    """Bin edges and tables; a pair's table is over coarse bins, eight to a side."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]
    coarse: list[np.ndarray]

    def bins(self, values: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(edges, values[:, i], side="right") for i, edges in enumerate(self.edges)]

    def score(self, values: np.ndarray) -> np.ndarray:
        """The chance that each row of features is of good quality."""
        bins = self.bins(values)
        total = self.base + sum(table[own] for table, own in zip(self.tables, bins, strict=True))
        for (i, j), table in self.pairs.items():
            total = total + table[self.coarse[i][bins[i]], self.coarse[j][bins[j]]]
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fit(values: np.ndarray, good: np.ndarray, rounds: int = 60, n_pairs: int = 6, rate: float = 0.2, max_bins: int = 64) -> Model:
    """Tables for rows of features and their labels, 0 or 1."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, max_bins + 1)[1:-1])) for column in values.T]
    coarse = [np.arange(len(e) + 1) * 8 // (len(e) + 1) for e in edges]
    share = np.clip(good.mean(), 0.001, 0.999)
    model = Model(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges], {}, coarse)
    bins = model.bins(values)
    total = np.full(len(good), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return good - chance, chance * (1 - chance)

    for _ in range(rounds):
        for table, own in zip(model.tables, bins, strict=True):
            gradient, weight = slopes()
            value, _ = _tree(np.bincount(own, gradient, len(table)), np.bincount(own, weight, len(table)))
            table += rate * value
            total += rate * value[own]

    cells = {(i, j): coarse[i][bins[i]] * 8 + coarse[j][bins[j]] for i, j in combinations(range(len(edges)), 2)}
    grid = lambda cell, x: np.bincount(cell, x, 64).reshape(8, 8)
    gradient, weight = slopes()
    gains = {pair: _tree_of_two(grid(cell, gradient), grid(cell, weight))[1] for pair, cell in cells.items()}
    model.pairs = {pair: np.zeros((8, 8)) for pair in sorted(gains, key=gains.get)[::-1][:n_pairs]}
    for _ in range(rounds // 3):
        for pair, table in model.pairs.items():
            gradient, weight = slopes()
            value, _ = _tree_of_two(grid(cells[pair], gradient), grid(cells[pair], weight))
            table += rate * value
            total += rate * value.ravel()[cells[pair]]
    return model


def train(labelled: DataFrame, max_rows: int = 20_000) -> Model:
    """A model from rows of ``doc_id``, ``features`` and ``quality`` (1 good, 0 not).

    At most about ``max_rows`` rows, chosen by a hash of their id, reach the driver.
    Without labelled rows, all scores are 0.5.
    """
    rows = labelled.where("quality is not null and doc_id is not null")
    count = rows.count()
    if not count:
        return fit(np.zeros((1, len(FEATURES))), np.array([0.5]))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(min(1, max_rows / count) * 1_000_000)
    sample = rows.where(part).select("doc_id", "features", "quality").collect() or rows.limit(1).collect()
    sample.sort(key=lambda r: r.doc_id)
    return fit(np.array([r.features for r in sample]), np.array([float(r.quality > 0) for r in sample]))


def quality_score(found: str | Column, model: Model) -> Column:
    """The score (0 to 1) of a column of features."""
    held = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = batch.flatten().to_numpy().reshape(len(batch), len(FEATURES))
            yield pa.array(held.value.score(values))

    return score(found)
