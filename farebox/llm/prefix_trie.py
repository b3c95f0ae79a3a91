"""The prefix trie of conversations: which openings are shared, and what sharing them saves.

Most openings of a conversation belong to it alone. A count-min sketch over digests
of all openings shows that: where it counts one, there is one. Such openings become
trie nodes on the spot. Only openings that may be shared are shuffled and grouped
exactly, so a sketch that is too small costs time but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import checkpointed

#: Rows of the sketch, and binary logarithm of the most counters in one: 8 MB of bits are sent to tasks at most.
ROWS, MOST_BITS = 2, 25
_PIECES = 64
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
#: A node holding more than this share of all openings is joined by broadcast: there are fewer than 1000.
_HOT = 1000
KEY = ["key", "check"]


@dataclass(frozen=True)
class Trie:
    """``nodes``, and for each conversation where it ``ends``. A node is named by its least member and its depth."""

    nodes: DataFrame
    ends: DataFrame


def _openings(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row for every opening of every conversation, from the empty one on, with a digest.

    The digest is a sum over the turns' hashes with their places, so that it runs
    along a sorted conversation of any length. Texts stay where they are.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("part"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"), F.length(text).cast("long").alias("chars"))
    ids = said.select("conv_id") if conversations is None else said.select("conv_id").union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    empty = ids.distinct().select("conv_id", F.lit(0), F.lit(None).cast(turns.schema["turn"].dataType), F.lit(0).cast("long"), F.lit(0).cast("long"), F.lit(0).cast("long"))
    order = Window.partitionBy("conv_id").orderBy("part", F.col("turn").asc_nulls_first(), "a", "b")

    def digest(*parts: str) -> Column:
        own = F.when(F.col("depth") > 0, F.xxhash64(*parts)).otherwise(F.lit(0)).cast("decimal(20,0)")
        return F.pmod(F.sum(own).over(order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(Decimal(1 << 63))).cast("long")

    placed = said.union(empty).withColumn("depth", (F.row_number().over(order) - 1).cast("long"))
    keyed = placed.withColumn("key", digest("depth", "a", "b")).withColumn("check", digest("b", "a", "depth"))
    return keyed.select("conv_id", "depth", *KEY, "chars", F.lag("key").over(order).alias("before"), F.lead("key").over(order).alias("after"), F.lead("key", 2).over(order).isNull().alias("after_is_last"))


def _cells(keys: np.ndarray, bits: int) -> np.ndarray:
    """Each key's counter in each row of the sketch."""
    return (keys.view(np.uint64)[None, :] * _ODD[:, None]) >> np.uint64(64 - bits)


def _sketch(openings: DataFrame, bits: int) -> np.ndarray:
    """Per counter, whether it was met more than once.

    Counters stop at two, as all that matters is whether they are one. So a task
    keeps a bit for "met" and one for "met again", and pieces of these are merged.
    """
    size = ROWS << bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met, again = np.zeros((ROWS, 1 << bits), bool), np.zeros((ROWS, 1 << bits), bool)
        for batch in batches:
            for row, cells in enumerate(_cells(batch["key"].to_numpy(), bits)):
                own, times = np.unique(cells, return_counts=True)
                again[row, own[met[row, own] | (times > 1)]] = True
                met[row, own] = True
        pieces = [np.packbits(x).reshape(_PIECES, -1) for x in (met, again)]
        some = np.flatnonzero(pieces[0].any(1))
        yield pa.record_batch([some.astype(np.int32), *(pa.array([x[i].tobytes() for i in some], pa.binary()) for x in pieces)], names=["piece", "met", "again"])

    def merge(rows: pa.Table) -> pa.Table:
        met = again = np.zeros(size // 8 // _PIECES, np.uint8)
        for own_met, own_again in zip(rows["met"], rows["again"], strict=True):
            own = np.frombuffer(own_met.as_py(), np.uint8)
            again = again | np.frombuffer(own_again.as_py(), np.uint8) | (met & own)
            met = met | own
        return pa.table([rows["piece"][:1], [again.tobytes()]], names=["piece", "again"])

    counted = openings.select("key").mapInArrow(count, "piece int, met binary, again binary")
    merged = np.zeros((_PIECES, size // 8 // _PIECES), np.uint8)
    for r in counted.groupBy("piece").applyInArrow(merge, "piece int, again binary").collect():  # 64 at most
        merged[r.piece] = np.frombuffer(r.again, np.uint8)
    return merged.reshape(ROWS, -1)


def _only_one(again: np.ndarray, bits: int):
    """A function of a key column: whether the sketch proves that no other opening has that key."""

    @F.arrow_udf("boolean")
    def only_one(keys: pa.Array) -> pa.Array:
        cells = _cells(keys.fill_null(0).to_numpy(zero_copy_only=False), bits)
        shared = np.ones(len(keys), bool)
        for row, own in zip(again, cells, strict=True):
            shared &= (row[own >> np.uint64(3)] >> (np.uint64(7) - (own & np.uint64(7))).astype(np.uint8)) & 1 == 1
        return pa.array(~shared & keys.is_valid().to_numpy(zero_copy_only=False))

    return only_one


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most_bits: int = MOST_BITS) -> Trie:
    """The trie of all openings: sequences of first turns, equal in role and text.

    ``turns`` has ``conv_id``, ``turn`` (the order; null comes first), ``role`` and
    ``text``; other columns are ignored. Null roles and texts are empty. Turns with
    one number are ordered by a hash of role and text, and repeated ones all count.
    ``conversations`` may name further ones by ``conv_id``, which have no turns. Rows
    without ``conv_id`` are left out, as nothing could name them.

    ``nodes`` has a row per opening: ``conv_id`` (its least member), ``depth`` (turns),
    ``parent_conv_id`` (null at the root), ``n_convs`` (members), ``n_ends`` and
    ``first_end`` (members that end here, and the least of them), ``n_children``,
    ``n_leaves`` and ``saved_chars``: summed over all openings that start with this
    one, the characters of the last turn for every member but one. ``ends`` has
    ``conv_id``, ``node_conv_id`` and ``depth``. No conversations give no nodes.
    """
    openings = checkpointed(_openings(turns, conversations))
    bits = min(most_bits, max(10, (4 * openings.count()).bit_length()))
    only_one = _only_one(_sketch(openings, bits), bits)
    last = F.col("after").isNull()
    known = openings.withColumn("alone", only_one("key")).withColumn("after_alone", only_one("after"))

    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_ends", "first_end", "n_children", "n_leaves", "saved_chars"]

    def tail(rows: DataFrame, depth: Column, parent: Column, ends: Column) -> DataFrame:
        """Nodes with one member."""
        values = ["conv_id", depth, parent, one, ends.cast("long"), F.when(ends, F.col("conv_id")), (~ends).cast("long"), one, none]
        return rows.select(*(F.col(v).alias(n) if isinstance(v, str) else v.alias(n) for v, n in zip(values, names, strict=True)))

    # The top of a tail is made where its parent is known, below.
    alone = known.where("alone")
    tails = tail(alone.where(only_one("before") | (F.col("depth") == 0)), F.col("depth"), F.when(F.col("depth") > 0, F.col("conv_id")), last)

    maybe = checkpointed(known.where("not alone"))
    groups = checkpointed(maybe.groupBy(*KEY).agg(F.min("conv_id").alias("least"), F.count("*").alias("n_convs"), F.count(F.when(last, 1)).alias("n_ends"), F.min(F.when(last, F.col("conv_id"))).alias("first_end")))
    is_hot = F.col("n_convs") > (groups.agg(F.sum("n_convs")).first()[0] or 0) / _HOT
    hot = F.broadcast(groups.where(is_hot))
    placed = maybe.join(hot, KEY).unionByName(maybe.join(hot.select(*KEY), KEY, "left_anti").join(groups.where(~is_hot), KEY))

    along = Window.partitionBy("conv_id").orderBy("depth")
    onward = along.rowsBetween(0, Window.unboundedFollowing)
    first = F.col("least") == F.col("conv_id")
    next_is_new = (F.lead("depth").over(along) == F.col("depth") + 1) & F.lead(first).over(along)
    before = F.when(F.lag("depth").over(along) == F.col("depth") - 1, F.lag("least").over(along)).otherwise(F.col("conv_id"))
    summed = checkpointed(placed.select(
        "conv_id", "depth", *KEY, "least", "n_convs", "n_ends", "first_end", "after_alone", "after_is_last", last.alias("is_last"),
        F.when(F.col("depth") > 0, before).alias("parent"),
        (F.col("after_alone") | F.coalesce(next_is_new, F.lit(False))).cast("long").alias("children"),
        # A conversation reaches one leaf at most, and counts it if it is the leaf's least member.
        F.max((F.col("after_alone") | (first & (F.col("n_ends") == F.col("n_convs")))).cast("long")).over(onward).alias("leaves"),
        F.sum(F.when(first, 0).otherwise(F.col("chars"))).over(onward).alias("saved"),
    ))
    shared = summed.groupBy(*KEY).agg(
        F.min("least").alias("conv_id"), F.min("depth").alias("depth"), F.min(F.when(first, F.col("parent"))).alias("parent_conv_id"),
        F.min("n_convs").alias("n_convs"), F.min("n_ends").alias("n_ends"), F.min("first_end").alias("first_end"),
        F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_chars"),
    ).select(*names)
    tops = tail(summed.where("after_alone"), F.col("depth") + 1, F.col("least"), F.col("after_is_last"))
    ends = alone.where(last).select("conv_id", F.col("conv_id").alias("node_conv_id"), "depth").union(summed.where("is_last").select("conv_id", "least", "depth"))
    return Trie(shared.union(tops).union(tails), ends)
