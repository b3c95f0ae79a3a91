"""Fingerprints of texts that differ in few bits where the texts differ little."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64


def _words(text: Column) -> Column:
    """A hash for each word."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), lambda word: word != "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _terms(words: Column, width: int) -> Column:
    """A hash for each word with up to ``width`` - 1 words before it."""
    return F.transform(words, lambda _, i: F.xxhash64(F.slice(words, F.greatest(i + 2 - width, F.lit(1)), F.least(i + 1, F.lit(width)))))


def fingerprints(docs: DataFrame, text: str = "text", width: int = 5) -> DataFrame:
    """The fingerprint of each distinct text: rows of ``digest`` (its SHA-256) and ``fingerprint``.

    Every term's hash votes for or against each of 64 bits, as often as the term
    occurs. A term is a word with the words before it, ``width`` at most, so short
    texts have terms too. Null, empty and blank texts have no terms and the
    fingerprint 0. Votes are summed before the shuffle, so many copies of one text
    cost one row per task.
    """
    words = docs.select(F.sha2(F.coalesce(text, F.lit("")), 256).alias("digest"), _words(F.col(text)).alias("words"))
    votes = words.select("digest", F.explode_outer(_terms(F.col("words"), width)).alias("term"))
    # A sum for each bit: no number of copies that a corpus can hold makes it overflow.
    sums = [F.sum(F.shiftrightunsigned("term", i).bitwiseAND(F.lit(1).cast("long"))).alias(f"v{i}") for i in range(BITS)]
    counted = votes.groupBy("digest").agg(F.count("term").alias("n"), *sums)
    bits = [F.when(F.col(f"v{i}") * 2 > F.col("n"), F.shiftleft(F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")) for i in range(BITS)]
    joined = bits[0]
    for bit in bits[1:]:
        joined = joined.bitwiseOR(bit)
    return counted.select("digest", joined.alias("fingerprint"))


def likeness(a: str | Column, b: str | Column) -> Column:
    """The share of bits that two fingerprints have in common."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def near_fingerprints(queries: DataFrame, known: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs of distinct fingerprints, ``query`` and ``found``, within ``radius`` bits.

    Both inputs have a column ``fingerprint``; nulls find nothing. The bits are cut
    into ``blocks``. At most ``radius`` blocks can differ, so each choice of the
    others gives a table in which the two meet. More blocks make more tables with
    fewer chance meetings.
    """
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in kept) for kept in combinations(range(blocks), blocks - radius)]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]

    def tables(rows: DataFrame, name: str) -> DataFrame:
        own = rows.where("fingerprint is not null").select(F.col("fingerprint").alias(name)).distinct()
        return own.select(name, F.posexplode(F.array(*(F.col(name).bitwiseAND(F.lit(mask)) for mask in signed))).alias("table", "key"))

    met = tables(queries, "query").join(tables(known, "found"), ["table", "key"])
    return met.where(F.bit_count(F.col("query").bitwiseXOR(F.col("found"))) <= radius).select("query", "found").distinct()
