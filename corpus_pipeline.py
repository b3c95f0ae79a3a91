"""From raw documents to token ids: filter, remove near copies and repeats, decontaminate, encode.

Each stage takes the documents that the one before kept, as written and read back,
and keeps their columns; the last adds the token ids. ``run`` applies all of them
to the documents of a folder of tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import byte_bpe, decontaminate, jaccard_join, quality, queries, substring_dedup
from farebox.llm.texts import free_name
from farebox.session import checkpointed, work_root

#: A document goes for a benchmark item only if the item has so many words.
LEAST_ITEM = 5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality model, trained on the labelled ones, takes for good."""
    own = free_name("features", docs.columns)
    found = checkpointed(docs.withColumn(own, quality.text_features("text")))
    labels = queries.read(spark, sf_dir, "labels").select("doc_id", "quality")
    model = quality.train(found.select("doc_id", F.col(own).alias("features")).join(labels, "doc_id"))
    return found.where(quality.quality_score(own, model) >= 0.5).drop(own)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies; texts without words are their own group."""
    groups = jaccard_join.similar_documents(docs)
    others = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages that an earlier one has; those with nothing left go."""
    left = substring_dedup.remove_repeats(docs)
    return left.where("n_removed = 0 or n_removed < n_words").withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no passage of the benchmark.

    Items of fewer than ``LEAST_ITEM`` words are left out: a clean text has them by chance.
    """
    found = decontaminate.contaminated(docs, queries.read(spark, sf_dir, "benchmark"))
    leaks = found.where(F.col("item_words") >= LEAST_ITEM).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids."""
    return docs.withColumn("token_ids", byte_bpe.encode("text", queries.tokenizer_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark passages", drop_leaks),
    ("token ids", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written to the shared work folder."""
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = queries.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
