"""Link documents whose sets of word n-grams are alike, exactly and without all pairs.

All n-grams of the corpus have one global order: rare ones first. The order is cut
into fragments, one for each doubling of the frequency. Two sets that are alike
must share an n-gram near the rare end of both, so only those n-grams propose
partners. Overlaps are counted within each fragment separately and summed per pair.

A group of documents around one n-gram is compared with one of its members, the
centre, not pair by pair: the one with the fewest n-grams of its own, as edited copies
are most like the text they were made from. Members that are linked to the centre are
in one component. Any other can only be linked to a member if the two share enough
n-grams that the centre lacks, or if the member is so small that the centre's are
enough. Only members that meet so, that are not yet in one component and whose known
overlaps leave room for a link are compared in a second step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.components import components
from farebox.llm.shared_keys import ANSWERED, ASKED, STEPS, answers, ask, told
from farebox.llm.texts import ASCII_LOWER, block_count, block_of, text_bytes, window_hashes, word_hashes
from farebox.session import checkpointed

_SETS = "doc_id long, n_shingles long, class_id long, rare array<long>, fragments array<array<long>>"


def _shingle_sets(rows: pa.Table, width: int) -> list[np.ndarray]:
    """Each text's distinct n-grams as sorted hashes; a shorter text is one n-gram."""
    texts = [text.translate(ASCII_LOWER) for text in text_bytes(rows["text"])]
    words, text_of = word_hashes(texts)
    hashes = window_hashes(words, width)
    sets = []
    start = 0
    for count in np.bincount(text_of, minlength=len(texts)):
        own = hashes[start : start + count - width + 1] if count >= width else window_hashes(words[start : start + count], count)[: min(1, count)]
        sets.append(np.unique(own))
        start += count
    return sets


def _whole(keys: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(keys.tobytes())


def shingle_sets(docs: DataFrame, width: int, percent: int, block_bytes: int) -> DataFrame:
    """Per document: set size, first document with the same set, and n-grams that others share.

    ``rare`` holds the n-grams that may propose partners, ``fragments`` all shared
    ones by the doubling of their frequency; both only for the first document of
    each set, and ``fragments`` only where there is a rare one.
    """
    blocks = block_count(docs, "text", block_bytes)
    dealt = docs.select(block_of("doc_id", blocks).alias("block"), F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")

    def ask_counts(rows: pa.Table) -> pa.Table:
        sets = _shingle_sets(rows, width)
        block = rows["block"][0].as_py()
        counts = ask("count", *np.unique(np.concatenate(sets), return_counts=True), block, blocks)
        whole, ids = np.array([_whole(x) for x in sets], np.uint64), rows["doc_id"].to_numpy()
        order = np.lexsort((ids, whole))
        keys, first = np.unique(whole[order], return_index=True)
        return pa.concat_tables([counts, ask("least", keys, ids[order][first], block, blocks)])

    def sort_out(rows: pa.Table, answered: pa.Table) -> pa.Table:
        sets = _shingle_sets(rows, width)
        _, which = np.unique(np.concatenate(sets), return_inverse=True)
        steps = np.split(told(answered, "count")[which], np.cumsum([len(x) for x in sets])[:-1])
        _, which = np.unique(np.array([_whole(x) for x in sets], np.uint64), return_inverse=True)
        classes = told(answered, "least")[which]
        rare, fragments = [], []
        for own, keys, step, first in zip(rows["doc_id"].to_pylist(), sets, steps, classes, strict=True):
            prefix = len(keys) - -(-percent * len(keys) // 100) + 1
            order = np.lexsort((keys, step))[:prefix] if own == first and step.any() else np.empty(0, np.int64)
            chosen = keys[order[step[order] > 0]].view(np.int64)
            rare.append(chosen)
            fragments.append([keys[(step > 0) & (step // STEPS == i)].view(np.int64) for i in range(step.max() // STEPS + 1)] if len(chosen) else [])
        longs = pa.list_(pa.int64())
        return pa.table([rows["doc_id"], [len(x) for x in sets], classes, pa.array(rare, longs), pa.array(fragments, pa.list_(longs))], names=["doc_id", "n_shingles", "class_id", "rare", "fragments"])

    by_block = dealt.groupBy("block")
    known = answers(by_block.applyInArrow(ask_counts, ASKED))
    return by_block.cogroup(known.groupBy("block")).applyInArrow(sort_out, _SETS)


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Per pair, how many n-grams both share, and which of b's a lacks, rare ones first."""
    pieces = sets.select("doc_id", F.posexplode("fragments").alias("fragment", "keys")).where(F.size("keys") > 0)
    of_b = pairs.join(pieces.withColumnRenamed("doc_id", "b"), "b")
    of_a = pieces.select(F.col("doc_id").alias("a"), "fragment", F.col("keys").alias("keys_a"))
    both = of_b.join(of_a, ["a", "fragment"], "left")
    lacks = F.when(F.col("keys_a").isNull(), F.col("keys")).otherwise(F.array_except("keys", "keys_a"))
    counted = both.select(*pairs.columns, "fragment", F.size("keys").alias("held"), lacks.alias("lacks"))
    ordered = F.array_sort(F.collect_list(F.struct("fragment", "lacks")))
    return counted.groupBy(*pairs.columns).agg(F.sum(F.col("held") - F.size("lacks")).alias("shared"), F.flatten(F.transform(ordered, lambda x: x["lacks"])).alias("lacks"))


def _size_class(size: Column) -> Column:
    """The place of a size among classes that are less than 1 % wide, or hold one size."""
    shift = F.greatest(F.length(F.bin(size)) - 8, F.lit(0))
    return shift * 128 + F.floor(size / F.pow(F.lit(2), shift)).cast("int")


def _least_size(size_class: Column) -> Column:
    """The smallest size of a class."""
    return F.when(size_class < 256, size_class).otherwise((size_class % 128 + 128) * F.pow(F.lit(2), F.floor(size_class / 128) - 1)).cast("long")


def _second_pairs(stars: DataFrame, percent: int) -> DataFrame:
    """Members of one star that may be linked to each other, though not both to the centre.

    ``stars`` has a pair per row, with both sizes and b's component. Two documents of
    given sizes need a certain overlap. What one of them does not share with the centre
    must come from n-grams that the centre lacks. So if it has too few of these, it is
    done, and if it needs several, its most common ones need not meet. Partners are
    taken by classes of their size.
    """
    needs = lambda n, m: F.ceil(percent * (n + m) / (100 + percent))
    own = stars.withColumn("of_size", _size_class(F.col("n_b"))).withColumn("more", F.size("lacks"))
    sizes = own.select("a", "of_size").distinct().withColumn("partner", _least_size(F.col("of_size")))
    least, most = F.ceil(F.col("n_b") * percent / 100), F.floor(F.col("n_b") * 100 / percent)
    seeking = own.where("not linked").drop("of_size").join(sizes, "a").where(F.col("partner") <= most)
    seeking = seeking.withColumn("needed", needs(F.col("n_b"), F.greatest("partner", least)) - F.col("shared")).where("needed <= more")
    member = ["a", "of_size", "b", "component", "n_b", "shared", "more"]
    rarest = F.slice("lacks", F.lit(1), (F.col("more") - F.greatest("needed", F.lit(1)) + 1).cast("int"))
    no_key = F.lit(None).cast("long").alias("key")
    asked = seeking.select(*member, F.explode(rarest).alias("key")).union(seeking.where("needed <= 0").select(*member, no_key))
    asked = asked.toDF("a", "of_size", "u", "of_u", "n_u", "shared_u", "more_u", "key")
    offered = own.select(*member, F.explode("lacks").alias("key")).union(own.select(*member, no_key))
    met = (asked["a"] == offered["a"]) & (asked["of_size"] == offered["of_size"]) & asked["key"].eqNullSafe(offered["key"]) & (F.col("of_u") != F.col("component"))
    room = F.least("shared_u", "shared") + F.least("more_u", "more") >= needs(F.col("n_u"), F.col("n_b"))
    return asked.join(offered, met & room).select(F.least("u", "b").alias("a"), F.greatest("u", "b").alias("b")).distinct()


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 75, block_bytes: int = 8 << 20) -> DataFrame:
    """Per document: ``n_shingles``, and ``component_id``, the smallest id reachable by links.

    ``docs`` needs an integer ``doc_id``, unique where not null, and ``text``; other
    columns are ignored. Words are runs of anything but ASCII white space, with A-Z
    lower-cased. Two documents link when their shared distinct n-grams are at least
    ``percent`` of all that either has. A text of fewer than ``width`` words is one
    n-gram; null and blank texts have none and link with nothing. Rows without an
    id are left out, as nothing could name them.
    """
    sets = checkpointed(shingle_sets(docs, width, percent, block_bytes))
    # The more documents have its n-grams, in doublings, the more a text is like those around it.
    doublings = F.aggregate(F.transform("fragments", lambda keys, i: (i + 1) * F.size(keys)), F.lit(0), lambda a, b: a + b)
    sizes = sets.select("doc_id", "n_shingles", "class_id", (doublings / F.greatest("n_shingles", F.lit(1))).alias("common"))
    alike = F.col("shared") * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b"))

    def compared(pairs: DataFrame) -> DataFrame:
        """The pairs with what they share, and whether that links them."""
        of = lambda side: sizes.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"))
        return checkpointed(_overlaps(pairs, sets).join(of("a"), "a").join(of("b"), "b").withColumn("linked", alike))

    proposed = sets.select(F.explode("rare").alias("key"), "doc_id").join(sizes.select("doc_id", "common"), "doc_id")
    centres = proposed.groupBy("key").agg(F.min(F.struct(-F.col("common"), "doc_id"))["doc_id"].alias("a"), F.count("*").alias("n")).where("n > 1")
    stars = compared(proposed.join(centres, "key").where("doc_id != a").select("a", F.col("doc_id").alias("b")).distinct())
    found = components(stars.where("linked").select("a", "b"))
    placed = checkpointed(stars.join(found.withColumnRenamed("node", "b"), "b", "left").withColumn("component", F.coalesce("component", "b")))
    rest = compared(_second_pairs(placed, percent)).where("linked").select("a", "b")
    found = components(rest.union(found))
    return sizes.join(found.withColumnRenamed("node", "class_id"), "class_id", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "class_id")).otherwise(F.col("doc_id")).alias("component_id"))
