"""Remove passages that an earlier document already has.

Every window of ``window`` words that also starts in a document with a smaller id
is cut out. Anchors make this cheap: positions whose remainder modulo 7 lies in
the difference cover {0, 1, 3} are hashed over ``window - 6`` words. The cover
holds every difference modulo 7, so two equal windows always have an anchor at
the same distance from their starts. Only windows around anchors that several
documents hold are extended to their full length and compared.
"""

from __future__ import annotations

import re
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.shared_keys import ANSWERED, ASKED, answers, ask, told
from farebox.llm.texts import block_count, block_of, free_name, text_bytes, window_hashes, word_hashes

PERIOD = 7
COVER = (0, 1, 3)
#: A missing id counts as later than every other.
NO_ID = np.iinfo(np.int64).max

_WORD = re.compile(rb"[^ \t-\r]+[ \t-\r]*")


def _ids(docs: pa.Table) -> np.ndarray:
    return np.array([NO_ID if x is None else x for x in docs["doc_id"].to_pylist()], np.int64)


def _starts(words: np.ndarray, text_of: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of ``width`` words start that lie in one text, and their hashes."""
    hashes = window_hashes(words, width)
    start = np.flatnonzero(text_of[: len(hashes)] == text_of[width - 1 :])
    return start, hashes[start]


def _anchors(words: np.ndarray, text_of: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the anchors are, by each text's own positions, and the hash at each."""
    start, hashes = _starts(words, text_of, width)
    place = start - np.searchsorted(text_of, np.arange(text_of[-1] + 1 if len(text_of) else 0))[text_of[start]]
    chosen = np.isin(np.arange(PERIOD), COVER)[place % PERIOD]
    return start[chosen], hashes[chosen]


def _candidates(words: np.ndarray, text_of: np.ndarray, known: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The windows around anchors that the corpus has more than once, and their hashes."""
    at, hashes = _anchors(words, text_of, window - PERIOD + 1)
    _, which = np.unique(hashes, return_inverse=True)
    shared = at[known[which] > 0]
    near = np.zeros(len(words) + 1, bool)
    for back in range(PERIOD):
        near[np.maximum(shared - back, 0)] = True
    start, hashes = _starts(words, text_of, window)
    chosen = near[start]
    return start[chosen], hashes[chosen]


def remove_repeats(docs: DataFrame, window: int = 13, block_bytes: int = 8 << 20) -> DataFrame:
    """The documents without the passages that a document with a smaller id has.

    ``docs`` needs ``doc_id`` and ``text``; other columns pass through. Adds
    ``n_words`` and ``n_removed`` (replacing columns of those names). Windows are
    judged on the input, not on what is left. Kept words keep the white space
    after them. A null text stays null and has no words; texts under ``window``
    words stay whole. Rows that share an id do not count as earlier than each
    other, and a row without id is later than all others. ``block_bytes`` is how
    much text one task holds at a time, besides its longest document; larger
    corpora want larger blocks.
    """
    if window < PERIOD:
        raise ValueError(f"window must have at least {PERIOD} words")
    docs = docs.drop("n_words", "n_removed")
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    blocks = block_count(docs, "text", block_bytes)
    dealt = docs.select(block_of("doc_id", blocks).alias("block"), F.col("doc_id").cast("long").alias("doc_id"), "text", F.struct(F.lit(0).alias(free_name("none", rest)), *rest).alias("rest"))

    def ask_anchors(rows: pa.Table) -> pa.Table:
        _, hashes = _anchors(*word_hashes(text_bytes(rows["text"])), window - PERIOD + 1)
        return ask("count", *np.unique(hashes, return_counts=True), rows["block"][0].as_py(), blocks)

    def ask_windows(rows: pa.Table, answered: pa.Table) -> pa.Table:
        words, text_of = word_hashes(text_bytes(rows["text"]))
        start, hashes = _candidates(words, text_of, told(answered, "count"), window)
        ids = _ids(rows)[text_of[start]]
        order = np.lexsort((ids, hashes))
        keys, first = np.unique(hashes[order], return_index=True)
        return ask("least", keys, ids[order][first], rows["block"][0].as_py(), blocks)

    def cut(rows: pa.Table, answered: pa.Table) -> pa.Table:
        texts, ids = rows["text"].to_pylist(), _ids(rows)
        words, text_of = word_hashes(text_bytes(rows["text"]))
        start, hashes = _candidates(words, text_of, told(answered, "count"), window)
        _, which = np.unique(hashes, return_inverse=True)
        repeated = start[told(answered, "least")[which] < ids[text_of[start]]]
        gone = np.zeros(len(words), bool)
        for ahead in range(window):
            gone[repeated + ahead] = True
        counts = np.bincount(text_of, minlength=len(texts))
        removed = np.bincount(text_of[gone], minlength=len(texts))
        ends = np.cumsum(counts)
        for i in np.flatnonzero(removed):
            kept = ~gone[ends[i] - counts[i] : ends[i]]
            texts[i] = b"".join(compress(_WORD.findall(texts[i].encode()), kept)).decode()
        return pa.table([rows["doc_id"], pa.array(texts, pa.string()), rows["rest"], counts, removed], names=["doc_id", "text", "rest", "n_words", "n_removed"])

    by_block = dealt.groupBy("block")
    shared = answers(by_block.applyInArrow(ask_anchors, ASKED))
    earliest = answers(by_block.cogroup(shared.groupBy("block")).applyInArrow(ask_windows, ASKED))
    both = shared.unionByName(earliest)
    schema = T.StructType([dealt.schema["doc_id"], dealt.schema["text"], dealt.schema["rest"], T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    done = by_block.cogroup(both.groupBy("block")).applyInArrow(cut, schema)
    out = {"doc_id": F.col("doc_id").cast(docs.schema["doc_id"].dataType), "text": F.col("text")}
    return done.select(*(out[c].alias(c) if c in out else F.col("rest")[c].alias(c) for c in docs.columns), "n_words", "n_removed")
