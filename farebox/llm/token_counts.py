"""Token counts with a stored cache, so that a text is encoded once per tokenizer.

The cache is a folder of Parquet files with the digest of the content, the digest
of the tokenizer file and the count. A run joins its texts to it, encodes one copy
of each text that is missing, and appends the counts.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm.byte_bpe import Remembered, in_turns, stretches
from farebox.llm.texts import free_name

CACHE = "content string, tokenizer string, n_tokens long"


class Counter:
    """Counts tokens as the tokenizer file's own library does.

    A byte-level tokenizer starts a new piece at every blank that no white space
    follows. There, equal stretches between blanks are counted once. Texts where
    white space follows a blank, and other tokenizers, are encoded as a whole.
    """

    def __init__(self, tokenizer_file: str):
        settings = json.loads(tokenizer_file)
        split = settings.get("pre_tokenizer") or {}
        self.tokenizer = Tokenizer.from_str(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        plain = all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]) for t in settings.get("added_tokens", []))
        self.by_stretch = plain and not settings.get("normalizer") and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space", True)
        self.known = Remembered()

    def _work_out(self, texts: list[str]) -> list[int]:
        return [len(x) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        cut = [self.by_stretch and stretches(text) or [text] for text in texts]
        self.known.learn(set().union(*cut), self._work_out)
        return [sum(map(self.known.__getitem__, own)) for own in cut]


@lru_cache(maxsize=1)
def _counter(tokenizer_file: str) -> Counter:
    """One counter per process, so that later tasks find its stretches counted."""
    return Counter(tokenizer_file)


def count_tokens(text: str | Column, tokenizer_file: str) -> Column:
    """The number of tokens of a text column, without begin, end or other added tokens."""

    @F.arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(tokenizer_file)
        for batch in batches:
            yield pa.array([n for group in in_turns(batch.to_pylist()) for n in counter.count(group)], pa.int64())

    return counts(text)


def cached_token_counts(docs: DataFrame, tokenizer_file: str, cache: str) -> DataFrame:
    """``docs`` with ``n_tokens``, from the cache folder or counted now and appended to it.

    ``docs`` needs ``text``; a null text counts as empty, and a column ``n_tokens``
    is replaced. ``tokenizer_file`` is the content of a tokenizers JSON file, and
    ``cache`` a folder on shared storage, made on first use. If two runs append the
    same text, either count serves.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(tokenizer_file.encode()).hexdigest()
    content = F.sha2(F.coalesce("text", F.lit("")), 256)

    def stored() -> DataFrame:
        try:
            rows = spark.read.schema(CACHE).parquet(cache)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = spark.createDataFrame([], CACHE)
        return rows.where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    texts = docs.select(content.alias("content"), "text")
    missing = texts.join(stored().select("content"), "content", "left_anti").dropDuplicates(["content"])
    counted = missing.select("content", F.lit(version).alias("tokenizer"), count_tokens("text", tokenizer_file).alias("n_tokens"))
    counted.write.mode("append").parquet(cache)
    docs = docs.drop("n_tokens")
    key = free_name("content", docs.columns)
    known = stored().withColumnRenamed("content", key)
    return docs.withColumn(key, content).join(known, key).select(*docs.columns, "n_tokens")
