"""Score texts by a word n-gram model with deleted interpolation.

A word's probability mixes how often it followed the last two words, the last one,
or anything at all, and a little for unknown words. How far each of these is trusted
depends on how often its context was seen. These weights are learned by expectation
maximisation: some documents are taken out of the counts, each in turn, and the
weights are those that foretell them best.

The counts cover all n-grams of all training documents. Documents are dealt into
blocks. A block asks for the totals of its distinct n-grams in packed arrays, one per
range of hashes, so a phrase in a third of all documents costs one entry per block.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.texts import ASCII_LOWER, block_count, block_of, text_bytes, window_hashes, word_hashes
from farebox.session import work_root

#: What stands before a text's first word, and after its last.
START, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
#: So many bits below their range tell keys apart: of longer n-grams, one in some thousands is mistaken.
_BITS = {"word": 48, "more": 32}
#: Weights differ by the binary logarithm of the context's count.
_CLASSES = 64

_ASKED = "kind string, bucket int, block int, keys binary, held binary"
_TOLD = "kind string, bucket int, block int, told binary"
_SEEN = "doc_id long, learn boolean, n_tokens long, new_words long, seen binary, others binary"
_SCORED = "doc_id long, learn boolean, n_tokens long, n_known long, base_score double, score double"


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers as bytes of one rank after the other, without the ranks that none needs."""
    values = np.ascontiguousarray(values, np.uint64)
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    return bytes([width]) + values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    ranks = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    values = np.zeros((ranks.shape[1], 8), np.uint8)
    values[:, : data[0]] = ranks.T
    return values.view(np.uint64).ravel()


def _press(values: np.ndarray) -> bytes:
    """Packed numbers for the shuffle, whose own compression sees no patterns in them."""
    data = _pack(values)
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpress(data: bytes) -> np.ndarray:
    return _unpack(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True))


def _grams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the 1-gram to n-gram that ends at each token, and each text's number of tokens."""
    words, text_of = word_hashes([text.translate(ASCII_LOWER) for text in texts])
    counts = np.bincount(text_of, minlength=len(texts)) + 1
    line = np.full(counts.sum() + (order - 1) * len(texts), START)
    line[np.arange(len(words)) + text_of * order + order - 1] = words
    line[np.cumsum(counts + order - 1) - 1] = END
    at = np.flatnonzero(line != START)
    return np.stack([line[at], *(window_hashes(line, k)[at - k + 1] for k in range(2, order + 1))]), counts


def _questions(kind: str, keys: np.ndarray, held: np.ndarray, block: int, buckets: int) -> pa.Table:
    """Packed sorted distinct keys with the times the block has each, one row for each range of keys."""
    bits = buckets.bit_length() - 1
    edges = [0, *np.searchsorted(keys, np.arange(1, buckets, dtype=np.uint64) << np.uint64(64 - bits)), len(keys)] if bits else [0, len(keys)]
    keys = (keys << np.uint64(bits)) >> np.uint64(64 - _BITS[kind])
    spans = [(i, a, b) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if b > a]
    packed = [_press(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in spans]
    columns = [pa.array([kind] * len(spans), pa.string()), pa.array([i for i, _, _ in spans], pa.int32()), pa.array([block] * len(spans), pa.int32()), pa.array(packed, pa.binary()), pa.array([_press(held[a:b]) for _, a, b in spans], pa.binary())]
    return pa.table(columns, names=["kind", "bucket", "block", "keys", "held"])


def _total(asked: pa.Table) -> pa.Table:
    """One range of keys: twice the total of each, plus one for the first block that holds it."""
    keys = [np.cumsum(_unpress(x), dtype=np.uint64) for x in asked["keys"].to_pylist()]
    held = np.concatenate([_unpress(x) for x in asked["held"].to_pylist()])
    every = np.concatenate(keys)
    order = np.lexsort((held == 0, every))
    ordered = every[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    totals = np.add.reduceat(held[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    told = np.empty(len(every), np.uint64)
    told[order] = totals * np.uint64(2) + (new & (totals > 0))
    parts = np.split(told, np.cumsum([len(x) for x in keys])[:-1])
    return pa.table([asked["kind"], asked["bucket"], asked["block"], [_press(x) for x in parts]], names=["kind", "bucket", "block", "told"])


def _answers(told: pa.Table, kind: str) -> np.ndarray:
    """A block's answers of one kind, in the order of its sorted distinct keys."""
    rows = sorted((r["bucket"], r["told"]) for r in told.to_pylist() if r["kind"] == kind)
    return np.concatenate([_unpress(x) for _, x in rows]) if rows else np.empty(0, np.uint64)


def _without_own(grams: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """A text's counts less what it adds to them itself."""
    left = np.empty_like(seen)
    for i, (own, total) in enumerate(zip(grams, seen, strict=True)):
        _, which, times = np.unique(own, return_inverse=True, return_counts=True)
        left[i] = total - np.minimum(total, times[which].astype(np.uint64))
    return left


def seen_counts(docs: DataFrame, learn: Column, order: int, deleted: int, block_bytes: int) -> DataFrame:
    """Per document, how often the training documents have each n-gram that ends at its tokens.

    ``others``: the same without the document itself, for one training document in
    ``deleted``. ``new_words`` adds up to the number of distinct words.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks, more = (block_count(docs.where(rows), "text", block_bytes) for rows in ("learn", "not learn"))
    block = F.when(F.col("learn"), block_of("doc_id", blocks)).otherwise(blocks + block_of("doc_id", more))
    weighs = F.col("learn") & (F.pmod(F.xxhash64(F.lit("weights"), "doc_id"), F.lit(deleted)) == 0)
    by_block = docs.select(block.alias("block"), "doc_id", "text", "learn", weighs.alias("weighs")).groupBy("block")

    def ask(rows: pa.Table) -> pa.Table:
        grams, _ = _grams(text_bytes(rows["text"]), order)
        counted = int(rows["learn"][0].as_py())
        tables = []
        for kind, keys in (("word", grams[0]), ("more", grams[1:].ravel())):
            keys, times = np.unique(keys, return_counts=True)
            tables.append(_questions(kind, keys, times * counted, rows["block"][0].as_py(), blocks))
        return pa.concat_tables(tables)

    def look_up(rows: pa.Table, told: pa.Table) -> pa.Table:
        grams, counts = _grams(text_bytes(rows["text"]), order)
        words, more = _answers(told, "word"), _answers(told, "more")
        seen = np.concatenate([x[np.unique(keys, return_inverse=True)[1]] for x, keys in ((words, grams[0]), (more, grams[1:].ravel()))]).reshape(order, -1) >> np.uint64(1)
        ends = np.cumsum(counts)
        spans = [slice(end - count, end) for end, count in zip(ends, counts, strict=True)]
        others = [_pack(_without_own(grams[:, own], seen[:, own]).ravel()) if weigh else None for own, weigh in zip(spans, rows["weighs"].to_pylist(), strict=True)]
        new = np.zeros(len(counts), np.int64)
        new[0] = (words & np.uint64(1)).sum()
        return pa.table([rows["doc_id"], rows["learn"], counts, new, pa.array([_pack(seen[:, own].ravel()) for own in spans], pa.binary()), pa.array(others, pa.binary())], names=["doc_id", "learn", "n_tokens", "new_words", "seen", "others"])

    told = by_block.applyInArrow(ask, _ASKED).groupBy("kind", "bucket").applyInArrow(_total, _TOLD)
    return by_block.cogroup(told.groupBy("block")).applyInArrow(look_up, _SEEN)


class Mixture:
    """The weights of each length of n-gram, by how often its context was seen."""

    def __init__(self, order: int, tokens: int, texts: int, words: int):
        self.tokens, self.texts, self.words = tokens, texts, words
        self.weights = np.full((order, _CLASSES), 0.5)

    def parts(self, seen: np.ndarray, less: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per length and token: the context's class, weight and estimate, and the mixture up to there."""
        contexts = np.empty(seen.shape)
        contexts[0] = self.tokens - less * seen.shape[1]
        contexts[1:, 0] = self.texts - less
        contexts[1:, 1:] = seen[:-1, :-1]
        known = contexts > 0
        kind = np.log2(np.maximum(contexts, 1)).astype(np.int64)
        weight = np.where(known, np.take_along_axis(self.weights, kind, 1), 0)
        estimate = np.minimum(seen, contexts) / np.maximum(contexts, 1)
        mixed = np.empty((len(seen) + 1, seen.shape[1]))
        mixed[0] = 1 / (self.words + 1)
        for i in range(len(seen)):
            mixed[i + 1] = weight[i] * estimate[i] + (1 - weight[i]) * mixed[i]
        return kind, weight, estimate, mixed

    def credit(self, others: np.ndarray) -> np.ndarray:
        """Per length and class: how many of a text's tokens it explains, and how many were left to it."""
        kind, weight, estimate, mixed = self.parts(others, 1)
        credit = np.zeros((2, *self.weights.shape))
        left = np.ones(others.shape[1])
        for i in reversed(range(len(others))):
            share = weight[i] * estimate[i] / mixed[i + 1]
            some = weight[i] > 0
            credit[0, i] = np.bincount(kind[i, some], (left * share)[some], _CLASSES)
            credit[1, i] = np.bincount(kind[i, some], left[some], _CLASSES)
            left = left * (1 - share)
        return credit

    def learn(self, held_out: DataFrame) -> None:
        """One round of expectation maximisation over texts taken out of the counts."""
        order = len(self.weights)

        def credits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((2, *self.weights.shape))
            for batch in batches:
                for others in batch["others"]:
                    total += self.credit(_unpack(others.as_py()).reshape(order, -1))
            places = np.flatnonzero(total)
            yield pa.record_batch([places, total.ravel()[places]], names=["place", "credit"])

        total = np.zeros((2, *self.weights.shape))
        for r in held_out.mapInArrow(credits, "place long, credit double").groupBy("place").agg(F.sum("credit").alias("credit")).collect():
            total.flat[r.place] = r.credit
        # One token more for and against, so that no weight is 0 or 1.
        self.weights = (total[0] + 1) / (total[1] + 2)


def score_texts(docs: DataFrame, learn: Column, order: int = 3, rounds: int = 8, deleted: int = 16, block_bytes: int = 8 << 20) -> DataFrame:
    """Each document's log10 probability under a model of those for which ``learn`` is true.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are ignored, and
    repeated rows and ids are scored each for itself. Words are runs of anything but
    ASCII white space, with A-Z lower-cased, and every text has an end as its last
    token; so null and blank texts have one. One training document in ``deleted``
    serves to learn the weights. Returns ``doc_id``, ``learn``, ``n_tokens``,
    ``n_known`` (tokens that the training documents have), ``train_tokens``,
    ``base_score`` (by single tokens, each counted once more) and ``score``. All
    words not seen in training share the probability of one. Without training
    documents nothing is foretold, and both scores are 0.
    """
    spark = docs.sparkSession
    folder = f"{work_root(spark)}/word-model-{uuid.uuid4().hex}"
    seen_counts(docs, learn, order, deleted, block_bytes).write.option("compression", "zstd").parquet(folder)
    seen = spark.read.schema(_SEEN).parquet(folder)
    sums = seen.agg(F.sum(F.when(F.col("learn"), F.col("n_tokens"))), F.count(F.when(F.col("learn"), 1)), F.sum("new_words")).first()
    tokens, texts, words = (x or 0 for x in sums)
    model = Mixture(order, tokens, texts, words)
    for _ in range(rounds):
        model.learn(seen.where("others is not null").select("others"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for data in batch["seen"]:
                own = _unpack(data.as_py()).reshape(order, -1)
                base = np.log10((own[0] + 1.0) / (tokens + words + 1)).sum()
                found.append(((own[0] > 0).sum(), base, np.log10(model.parts(own, 0)[-1][-1]).sum()))
            yield pa.record_batch([batch["doc_id"], batch["learn"], batch["n_tokens"], *(list(x) for x in zip(*found, strict=True))], names=["doc_id", "learn", "n_tokens", "n_known", "base_score", "score"])

    scored = seen.select("doc_id", "learn", "n_tokens", "seen").mapInArrow(score, _SCORED)
    return scored.select("doc_id", "learn", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
