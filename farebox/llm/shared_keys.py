"""What all documents know about a 64-bit key: how many hold it, or the smallest id that does.

Counting every word window of a corpus with one row per window moves far more
bytes than the text has. Here the documents are dealt into blocks. A block sends
its distinct keys as packed arrays, one per range of keys; each range is combined
in one group, and answers in the order in which the block asked. A key held by a
third of all documents therefore costs one entry per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ASKED = "how string, bucket int, block int, keys binary, held binary"
ANSWERED = "how string, bucket int, block int, told binary"

_ASKED = pa.schema([("how", pa.string()), ("bucket", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("held", pa.binary())])
_ANSWERED = pa.schema([("how", pa.string()), ("bucket", pa.int32()), ("block", pa.int32()), ("told", pa.binary())])

#: Answers of ``count`` are eighths of the binary logarithm, so that one byte holds any count.
STEPS = 8


def ask(how: str, keys: np.ndarray, held: np.ndarray, block: int, buckets: int) -> pa.Table:
    """Packed questions about sorted distinct keys, one row for each range of keys.

    ``count`` adds up ``held`` and looks at 32 bits below the range only: it may
    overstate a count by a rare collision. ``least`` finds the smallest ``held``
    for the whole key. ``buckets`` is a power of two.
    """
    bits = buckets.bit_length() - 1
    edges = [0, *np.searchsorted(keys, np.arange(1, buckets, dtype=np.uint64) << np.uint64(64 - bits)), len(keys)] if bits else [0, len(keys)]
    if how == "count":
        keys, held = ((keys << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32), held.astype(np.uint32)
    else:
        held = held.astype(np.int64)
    spans = [(i, a, b) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if b > a]
    return pa.table(
        [[how] * len(spans), [i for i, _, _ in spans], [block] * len(spans), [keys[a:b].tobytes() for _, a, b in spans], [held[a:b].tobytes() for _, a, b in spans]],
        schema=_ASKED,
    )


def _answer(asked: pa.Table) -> pa.Table:
    """One range of keys: what all blocks hold of each key, told to every block that asked."""
    how = asked["how"][0].as_py()
    kind, value = (np.uint32, np.uint32) if how == "count" else (np.uint64, np.int64)
    keys = [np.frombuffer(x, kind) for x in asked["keys"].to_pylist()]
    held = np.concatenate([np.frombuffer(x, value) for x in asked["held"].to_pylist()])
    every = np.concatenate(keys)
    order = np.argsort(every, kind="stable")
    ordered = every[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    first = np.flatnonzero(new)
    if how == "count":
        total = np.add.reduceat(held[order].astype(np.int64), first)
        total = np.minimum(255, np.log2(total) * STEPS).astype(np.uint8)
    else:
        total = np.minimum.reduceat(held[order], first)
    told = np.empty(len(every), total.dtype)
    told[order] = total[np.cumsum(new) - 1]
    parts = np.split(told, np.cumsum([len(x) for x in keys])[:-1])
    return pa.table([asked["how"], asked["bucket"], asked["block"], [x.tobytes() for x in parts]], schema=_ANSWERED)


def answers(asked: DataFrame) -> DataFrame:
    """The answers to all questions, one row for each row asked."""
    return asked.groupBy("how", "bucket").applyInArrow(_answer, ANSWERED)


def told(answered: pa.Table, how: str) -> np.ndarray:
    """A block's answers of one kind, in the order of its sorted distinct keys."""
    rows = sorted((r["bucket"], r["told"]) for r in answered.to_pylist() if r["how"] == how)
    return np.frombuffer(b"".join(x for _, x in rows), np.uint8 if how == "count" else np.int64)
