"""The word model against counts and probabilities worked out one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm.queries import text_probabilities
from farebox.llm.word_model import Mixture, score_texts, seen_counts, _unpack

DOCS = "doc_id long, text string, learn boolean, score string"


def _tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def _grams(tokens, order):
    line = [0] * (order - 1) + tokens
    return [[tuple(line[i + order - k : i + order]) for i in range(len(tokens))] for k in range(1, order + 1)]


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(1)
    known = [f"W{i}" for i in range(60)]
    texts = [" \n".join(rng.choices(known[: rng.choice([8, 60])], k=rng.randrange(40))) for _ in range(300)]
    texts += [None, "", " ", "é É w1", "new words", texts[0], texts[0]]
    return [(i, text, None if i % 9 == 0 else i % 7 != 2, "own") for i, text in enumerate(texts)] + [(None, "w1 w2", True, "own")]


def test_counts_of_all_ngrams(spark, docs):
    rows = seen_counts(spark.createDataFrame(docs, DOCS).repartition(4), F.col("learn"), 3, 2, 500).collect()
    totals = Counter(g for _, text, learn, _ in docs if learn for own in _grams(_tokens(text), 3) for g in own)
    texts = {i: text for i, text, *_ in docs}
    assert len(rows) == len(docs) and sum(r.new_words for r in rows) == len([g for g in totals if len(g) == 1])
    for r in rows:
        grams = _grams(_tokens(texts[r.doc_id]), 3)
        assert _unpack(r.seen).reshape(3, -1).tolist() == [[totals[g] for g in own] for own in grams]
        if r.others is not None:
            assert _unpack(r.others).reshape(3, -1).tolist() == [[totals[g] - own.count(g) for g in own] for own in grams]
    assert any(r.others for r in rows) and not any(r.others for r in rows if not r.learn)


def test_scores_by_single_tokens(spark, docs):
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(docs, DOCS), F.col("learn"), rounds=2).collect()}
    counts = Counter(t for _, text, learn, _ in docs if learn for t in _tokens(text))
    total = sum(counts.values())
    for i, text, learn, _ in docs:
        tokens = _tokens(text)
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        assert got[i][1:5] == (bool(learn), len(tokens), sum(t in counts for t in tokens), total)
        assert got[i].base_score == pytest.approx(base, rel=1e-12) and got[i].score < 0


def test_probabilities_of_all_next_tokens_sum_to_one():
    rng = random.Random(2)
    texts = [[rng.choice("abcd") for _ in range(rng.randrange(9))] + [None] for _ in range(50)]
    totals = Counter(g for t in texts for own in _grams(t, 3) for g in own)
    words = [g[0] for g in totals if len(g) == 1]
    model = Mixture(3, sum(map(len, texts)), len(texts), len(words))
    model.weights = np.random.default_rng(1).uniform(0.1, 0.9, model.weights.shape)
    for start in ([], ["a"], ["a", "b"], ["x", "a"], ["b", "x"]):
        chances = [model.parts(np.array([[totals[g] for g in own] for own in _grams([*start, word], 3)]), 0)[-1][-1][-1] for word in [*words, "unknown"]]
        assert sum(chances) == pytest.approx(1)


def test_the_model_foretells_held_out_texts_better_than_single_words(spark, sf_dir):
    got = text_probabilities(spark, sf_dir)
    assert got.columns == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    base, score, tokens = got.where("held_out").agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first()
    assert score > base + 0.1 * tokens


def test_empty_table_and_no_training_texts(spark):
    none = spark.createDataFrame([], DOCS)
    assert score_texts(none, F.col("learn")).count() == 0
    unlearned = spark.createDataFrame([(1, "a b", False, None)], DOCS)
    assert [tuple(r) for r in score_texts(unlearned, F.col("learn")).collect()] == [(1, False, 3, 0, 0, 0.0, 0.0)]
