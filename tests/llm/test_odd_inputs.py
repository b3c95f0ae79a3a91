"""Empty tables, clashing columns, odd scripts and many small sources."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from farebox.llm import decontaminate, language, quality, sharding, substring_dedup

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_number_signs_are_no_letters_and_nothing_learned_is_undetermined(spark):
    docs = spark.createDataFrame([(1, "½ ² ①", "de"), (2, "guten Tag, wie geht es", "de")], "doc_id long, text string, lang string")
    for model, expected in ((language.train(docs), ["und", "de"]), (language.train(docs.limit(0)), ["und", "und"])):
        assert [r[0] for r in docs.orderBy("doc_id").select(language.identify("text", model)["lang_pred"]).collect()] == expected


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "a text", None)], "doc_id long, text string, quality int").withColumn("features", quality.text_features("text"))
    assert docs.select(quality.quality_score("features", quality.train(docs))).first()[0] == pytest.approx(0.5)


def test_words_that_differ_in_vowel_signs_differ(spark):
    docs = spark.createDataFrame([(1, "की " * 13), (2, "के " * 13)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "की " * 13)], "item_id long, text string")
    assert [r.doc_id for r in decontaminate.contaminated(docs, items).collect()] == [1]


def test_shards_hold_large_and_small_sources_alike(spark):
    rows = spark.range(8000).select("id", F.when(F.col("id") % 2 == 0, "large").otherwise(F.col("id").cast("string")).alias("source"))
    large = Counter(r.shard for r in sharding.interleave(rows, "source", "id", 8).where("source = 'large'").collect())
    assert len(large) == 8 and all(abs(n - 500) < 100 for n in large.values())


def test_a_column_named_none_passes_through(spark):
    docs = spark.createDataFrame([(1, "a b", 7)], "doc_id long, text string, none int")
    assert tuple(substring_dedup.remove_repeats(docs).first()) == (1, "a b", 7, 2, 0)


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES], ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_on_no_documents_and_with_clashing_columns(spark, small_dir, stage):
    docs = spark.createDataFrame([(1, "some words that stand for a text", "en", "web", 32), (2, None, None, None, None)], DOCS).withColumn("features", F.lit(1)).withColumn("none", F.lit(2))
    own = docs.columns + (["token_ids"] if stage is corpus_pipeline.to_tokens else [])
    assert stage(spark, docs.limit(0), small_dir).count() == 0
    kept = stage(spark, docs, small_dir)
    assert kept.columns == own and all(r.features == 1 and r.none == 2 for r in kept.collect())
