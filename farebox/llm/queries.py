"""The corpus operators applied to whole tables: each takes a session and a folder of tables."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import byte_bpe, clusters, decontaminate, jaccard_join, language, quality, sharding, substring_dedup, token_counts, word_model
from farebox.llm.prefix_trie import Trie
from farebox.session import checkpointed, work_root


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A file of the folder of tokenizers, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def in_part(parts: int, part: int) -> F.Column:
    """Whether a document's checksum puts it in one part of several."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document without the 13-word passages that an earlier document has: counts and a digest."""
    left = substring_dedup.remove_repeats(read(spark, sf_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, by a model that never saw the held-out quarter."""
    docs = read(spark, sf_dir, "documents")
    held_out = in_part(4, 2)
    model = language.train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.identify("text", model).alias("found")).select("doc_id", "held_out", "found.*")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token ids and the text decoded from them, as counts and digests."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    ids = read(spark, sf_dir, "documents").select("doc_id", byte_bpe.encode("text", ranks).alias("ids"))
    digest = F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256)
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest.alias("ids_sha256"), F.sha2(byte_bpe.decode("ids", ranks), 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by five-word shingles."""
    return jaccard_join.similar_documents(read(spark, sf_dir, "documents"))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that hold a passage of the benchmark, with the item."""
    return decontaminate.contaminated(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))


def shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in 16 shards that hold each source in proportion."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, sf_dir, "documents").select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = sharding.interleave(docs, "source", "doc_id", 16)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def token_lengths(spark: SparkSession, sf_dir: str, limit: int = 512) -> DataFrame:
    """Every document's token count through the count cache of this session's shared folder."""
    folder = f"{work_root(spark)}/token-counts-{uuid.uuid4().hex}"
    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    counted = token_counts.cached_token_counts(read(spark, sf_dir, "documents").select("doc_id", "text"), tokenizer, folder)
    return counted.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score, by a model that never saw the labels of the held-out third."""
    found = checkpointed(read(spark, sf_dir, "documents").select("doc_id", quality.text_features("text").alias("features")))
    held_out = in_part(3, 1)
    model = quality.train(found.where(~held_out).join(read(spark, sf_dir, "labels"), "doc_id"))
    scored = found.select("doc_id", held_out.alias("held_out"), quality.quality_score("features", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector's cluster of eight and distance, the summed distances, and a digest of its centroid."""
    found, centroids = clusters.cluster(read(spark, sf_dir, "embeddings"))
    found = checkpointed(found)
    digests = [(i, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()) for i, centroid in enumerate(centroids)]
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    inertia = found.agg(F.sum("distance")).first()[0]
    return found.join(F.broadcast(sums), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(inertia).cast("long").alias("inertia"), "centroid_sha256")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the ids of each node, which come sorted by node and id, however many there are."""
    node, digest = None, hashlib.sha256()
    done: list[tuple[int, int, str]] = []
    for batch in batches:
        for *own, conv_id in zip(*(batch[name].to_pylist() for name in ("node_conv_id", "depth", "conv_id")), strict=True):
            if own == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = own, hashlib.sha256()
            digest.update(str(conv_id).encode())
        if done:
            yield pa.record_batch([list(column) for column in zip(*done, strict=True)], names=["conv_id", "depth", "ends_sha256"])
            done = []
    if node:
        yield pa.record_batch([[x] for x in (*node, digest.hexdigest())], names=["conv_id", "depth", "ends_sha256"])


def openings(trie: Trie) -> DataFrame:
    """The nodes of a prefix trie, each with a digest of the conversations that end there."""
    nodes, ends = trie.nodes, trie.ends
    many = F.col("n_ends") > 1
    named = nodes.where(many).select(F.col("conv_id").alias("node_conv_id"), "depth")
    ordered = ends.join(named, ["node_conv_id", "depth"], "left_semi").repartition("node_conv_id", "depth").sortWithinPartitions("node_conv_id", "depth", "conv_id")
    digests = ordered.select("node_conv_id", "depth", "conv_id").mapInArrow(_digests, "conv_id long, depth long, ends_sha256 string")
    few = nodes.where(~many).withColumn("ends_sha256", F.sha2(F.coalesce(F.col("first_end").cast("string"), F.lit("")), 256))
    whole = few.unionByName(nodes.where(many).join(digests, ["conv_id", "depth"]))
    return whole.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"), "ends_sha256")


def text_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability under a word model that never saw the held-out seventh."""
    scored = word_model.score_texts(read(spark, sf_dir, "documents"), ~in_part(7, 2))
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
