"""Find test passages in training texts, also where single words were changed."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A seed looks at so many words at most, within so many places, and a passage gets so many seeds at most.
WEIGHT, SPAN, SEEDS = 6, 8, 8
#: Seeds are chosen for passages of so many words at most; longer ones contain such a passage.
CHOSEN_FOR = 16
#: An item shorter than a passage can differ only if it has so many words for each change.
WORDS_A_CHANGE = 4
MOST_WORDS = (1 << 31) - 1
#: Letters of scripts that put no blanks between words.
UNSPACED = r"(?:[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]\p{M}*)"
#: So many seed rows of test items, some 100 MB, are sent to every executor at most.
BROADCAST_ROWS = 2_000_000


def seeds_for(length: int, changed: int) -> list[tuple[int, ...]]:
    """Seeds, each the places of the words it looks at, that miss no changed passage.

    Whichever ``changed`` of ``length`` words in a row differ, one of the seeds, laid
    at one of the words, sees only words that don't. Takes the heaviest seeds of
    which a few are enough.
    """
    if not 0 <= 2 * changed <= length or length < 1:
        raise ValueError("at most half of a passage's words can be changed")
    # Of several parts of a passage, one has no more than its share of the changes.
    parts = max(1, changed // 2)
    length, changed = min(length // parts, CHOSEN_FOR), changed // parts
    cases = set(combinations(range(length), changed))
    for weight in range(min(WEIGHT, length - changed), 0, -1):
        seeds = [(0, *others) for others in combinations(range(1, min(SPAN, length)), weight - 1)]
        found = {seed: {case for case in cases if any(all(at + i not in case for i in seed) for at in range(length - seed[-1]))} for seed in seeds}
        left, chosen = cases, []
        while left and len(chosen) < SEEDS:
            chosen.append(max(seeds, key=lambda seed: len(found[seed] & left)))
            left = left - found[chosen[-1]]
        if not left:
            break
    return chosen


def _words(text: str) -> Column:
    """Lower-case runs of letters with their marks and digits, as hashes; a letter of a script without blanks is a word."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    parted = F.when(lower.rlike(UNSPACED), F.regexp_replace(lower, UNSPACED, " $0 ")).otherwise(lower)
    words = F.filter(F.split(parted, r"[^\p{L}\p{M}\p{N}]+"), lambda word: word != "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _kinds(lengths: list[int], stretch: int, changed: int) -> list[tuple[int, int, list[tuple[int, ...]]]]:
    """The least and the most words of each kind of item there is, with its seeds.

    ``lengths`` are those of the items, at most ``stretch``.
    """
    whole = [n for n in lengths if n < stretch and (n < WORDS_A_CHANGE * changed or not changed)]
    edited = [n for n in lengths if n < stretch and n not in whole]
    kinds = [(n, n, [tuple(range(n))]) for n in whole]
    if edited:
        kinds.append((min(edited), stretch - 1, seeds_for(min(edited), changed)))
    return [*kinds, (stretch, MOST_WORDS, seeds_for(stretch, changed))]


def _keys(words: Column, kinds: list[tuple[int, int, list[tuple[int, ...]]]], of_item: bool) -> Column:
    """``at`` and ``key`` of every seed at every word from which it fits; an item has only its kind's."""

    def of(least: int, most: int, seed: tuple[int, ...]) -> Column:
        last = F.size(words) - 1 - seed[-1]
        fits = (last >= 0) & F.size(words).between(least, most) if of_item else last >= 0
        starts = F.when(fits, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        name = F.lit(f"{least} {seed}")
        return F.transform(starts, lambda at: F.struct(at.alias("at"), F.xxhash64(name, *(F.get(words, at + i) for i in seed)).alias("key")))

    return F.concat(*(of(least, most, seed) for least, most, seeds in kinds for seed in seeds))


def contaminated(docs: DataFrame, benchmark: DataFrame, stretch: int = 13, changed: int = 2) -> DataFrame:
    """Documents that hold a passage of a test item: ``doc_id``, ``item_id``, ``matched``, ``item_words``.

    A passage is ``stretch`` words in a row of which at most ``changed`` differ, or
    the whole item, if it is shorter. An item of fewer than 4 words for each change
    must be there word for word; so an item of one word is in every text that has it.
    ``matched`` is the most words of the item found in their places. Case and
    punctuation don't count, and each letter of a script without blanks between words
    is a word. Null and blank texts hold nothing. A row without id is not reported, as
    nothing could name it; rows that share an id are reported once.
    """
    items = benchmark.select("item_id", _words("text").alias("item")).where("item_id is not null")
    lengths = items.select(F.least(F.size("item"), F.lit(stretch)).alias("n")).where("n > 0").distinct().collect()
    kinds = _kinds(sorted(r.n for r in lengths), stretch, changed)
    of_items = items.select("item_id", F.explode(_keys(F.col("item"), kinds, True)).alias("seed")).select("item_id", F.col("seed.at").alias("item_at"), "seed.key")
    if of_items.count() <= BROADCAST_ROWS:
        of_items = F.broadcast(of_items)
    docs = docs.where("doc_id is not null")
    of_docs = docs.select("doc_id", _words("text").alias("words")).select("doc_id", F.explode(_keys(F.col("words"), kinds, False)).alias("seed"))
    hits = of_docs.select("doc_id", F.col("seed.at").alias("at"), "seed.key").join(of_items, "key")
    lines = hits.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("offset")).distinct()

    # Both sides are cut to where they lie over each other; then each word of the item is a row.
    skipped = F.greatest(-F.col("offset"), F.lit(0))
    beside = F.slice(_words("text"), F.greatest(F.col("offset"), F.lit(0)) + 1, F.size("item"))
    same = F.zip_with(F.slice("item", skipped + 1, F.size("item")), beside, lambda a, b: F.coalesce(a == b, F.lit(False)).cast("int"))
    line = ["doc_id", "item_id", "offset"]
    placed = lines.join(items, "item_id").join(docs.select("doc_id", "text"), "doc_id").select(*line, F.size("item").alias("item_words"), F.posexplode(same).alias("i", "same"))
    ahead = Window.partitionBy(*line).orderBy("i").rowsBetween(0, stretch - 1)
    runs = placed.withColumn("found", F.sum("same").over(ahead)).groupBy(*line).agg(F.max("found").alias("found"), F.sum("same").alias("matched"), F.first("item_words").alias("item_words"))
    length = F.least(F.lit(stretch), "item_words")
    may_differ = F.when((length == stretch) | (length >= WORDS_A_CHANGE * changed), changed).otherwise(0)
    passages = runs.where(F.col("found") >= length - may_differ)
    return passages.groupBy("doc_id", "item_id").agg(F.max("matched").alias("matched"), F.max("item_words").alias("item_words"))
