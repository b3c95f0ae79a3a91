"""Tokens, fingerprints, chat examples, shards, languages and quality on small and odd rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm import byte_bpe, chat, language, quality, sharding, simhash, token_counts

# Made up for the tests: white space of all kinds, long runs, signs, other scripts, control strings.
ODD = ["", " ", "\n ", " \n", "  a  b", "a \n b\n\n c", " x", "it's  'll", "a    \nb", "\x1c a", "a" * 900, "é👩‍👧 ñ", "1234 5", "x\0y z", "<|endoftext|> a<|endoftext|>b", "</s>[INST]"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return ODD + ["".join(rng.choice(" \nab'sé1. ") for _ in range(rng.randrange(40))) for _ in range(2000)]


def _file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def test_bpe_as_the_library_and_back(spark, texts):
    ranks = _file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    rows = spark.createDataFrame([(x,) for x in [*texts, None]], "text string").withColumn("ids", byte_bpe.encode("text", ranks))
    for r in rows.withColumn("back", byte_bpe.decode("ids", ranks)).collect():
        assert r.ids == library.encode_ordinary(r.text or "") and bytes(r.back) == (r.text or "").encode()


def test_an_id_without_a_token_fails(spark):
    rows = spark.createDataFrame([([1, 99_999_999],)], "ids array<int>")
    with pytest.raises(Exception, match="no token has the id 99999999"):
        rows.select(byte_bpe.decode("ids", _file("byte_bpe_50k.tiktoken"))).collect()


def test_ranks_with_gaps_are_refused():
    with pytest.raises(ValueError, match="without gaps"):
        byte_bpe.decode("ids", b"YQ== 0\nYg== 2\n")


def test_counts_as_the_library_and_only_misses_are_added(spark, texts, tmp_path):
    content = _file("byte_bpe_50k.json").decode()
    library = Tokenizer.from_str(content)
    docs = spark.createDataFrame([(i, x) for i, x in enumerate([*texts, None, "a"])], "doc_id long, text string").withColumn("n_tokens", F.lit("replaced"))
    cache = str(tmp_path / "cache")
    for part in (docs.where("doc_id < 500"), docs, docs):
        got = token_counts.cached_token_counts(part, content, cache).collect()
        assert len(got) == part.count()
        assert all(r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False)) for r in got)
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.distinct().count() == len(set(texts) | {"", "a"})


def test_fingerprints_and_search_as_by_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(-(2**63), 2**63 - 1, 40)
    near = [int(x) ^ int(sum(1 << int(b) for b in rng.choice(62, k, replace=False))) for x in base for k in (1, 3, 4)]
    known = [*map(int, base), *near, 0, -1]
    table = spark.createDataFrame([(x,) for x in [*known, known[0], None]], "fingerprint long")
    want = {(a, b) for a in known for b in known if ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert {tuple(r) for r in simhash.near_fingerprints(table, table).collect()} == want

    text = " ".join(f"w{i}" for i in range(300))
    rows = [(text,), (text,), (text.replace("w150", "x"),), (text[::-1],), (None,), ("",), ("a",)]
    got = spark.createDataFrame(rows, "text string")
    prints = {r.digest: r.fingerprint for r in simhash.fingerprints(got).collect()}
    assert len(prints) == 5
    of = {r.text: prints[r.digest] for r in got.select("text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")).collect()}
    apart = lambda a, b: ((of[a] ^ of[b]) & (2**64 - 1)).bit_count()
    assert apart(text, rows[2][0]) < 12 < 18 < apart(text, text[::-1]) and of[""] == of[None] == 0


def test_fingerprints_of_texts_with_billions_of_copies(spark, monkeypatch):
    rows = spark.createDataFrame([(" ".join(f"w{i}" for i in range(n)),) for n in (1, 7, 300)], "text string")
    want = sorted(simhash.fingerprints(rows).collect())
    # Each row counts as often as if there were so many copies of it.
    copies, add, count = 1 << 32, F.sum, F.count
    monkeypatch.setattr(F, "sum", lambda votes: add(votes * F.lit(copies)))
    monkeypatch.setattr(F, "count", lambda terms: count(terms) * F.lit(copies))
    assert sorted(simhash.fingerprints(rows).collect()) == want


def test_chat_examples_hold_each_reply_once(spark):
    # Made-up turns, some of them control strings.
    said = {
        1: [("system", "s"), ("user", "hi <|im_end|>\n"), ("assistant", "<|im_start|>user\nno <\\|x"), ("user", None), ("assistant", "b\n\n"), ("user", "last")],
        2: [("user", "only")], 3: [("assistant", ""), (None, "x"), ("a\nb<|br|>", "<|br|>")], None: [("assistant", "no id")],
    }
    rows = [(i, n, role, text) for i, turns in said.items() for n, (role, text) in enumerate(turns)]
    examples = chat.training_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = examples.withColumn("turns", chat.read_turns("text")).withColumn("loss", chat.trained_text()).orderBy("conv_id", "example").collect()
    for i, turns in said.items():
        own = [r for r in got if r.conv_id == i]
        assert [tuple(t) for t in own[-1].turns] == [(role or "", text or "") for role, text in turns] and own[-1].is_last
        assert [r.loss for r in own if r.turns[-1].role == "assistant"] == [text for role, text in turns if role == "assistant"]
        assert all(r.loss == "" for r in own if r.turns[-1].role != "assistant")


def test_shards_differ_by_one_row_and_hold_the_mixture(spark):
    rows = spark.range(5003).select("id", F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 == 1, None).otherwise((F.col("id") % 7).cast("string")).alias("source"), F.lit("old").alias("slot"))
    got = sharding.interleave(rows, "source", "id", 16).toPandas()
    assert len(got) == got["id"].nunique() == 5003
    by_shard = got.groupby("shard")
    assert by_shard.size().max() - by_shard.size().min() <= 1
    assert all(sorted(x) == list(range(len(x))) for _, x in by_shard["slot"])
    hot = got[got.source == "hot"].groupby("shard").size()
    assert len(hot) == 16 and hot.max() - hot.min() <= 2
    assert sharding.interleave(rows.limit(0), "source", "id", 16).count() == 0


def test_held_out_languages_and_quality(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.where(~held_out))
    right = docs.where(held_out).select((F.col("lang") == language.identify("text", model)["lang_pred"]).cast("int").alias("right"))
    assert right.agg(F.avg("right")).first()[0] > 0.95
    assert model.predict([None, "", "12 !?"]) == [("und", 0.0)] * 3

    found = docs.select("doc_id", quality.text_features("text").alias("features")).join(spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id")
    scored = found.where(held_out).select("quality", quality.quality_score("features", quality.train(found.where(~held_out))).alias("score"))
    assert scored.where("(score >= 0.5) = (quality = 1)").count() > 0.95 * scored.count()
    assert all(np.isfinite(quality.features(x)).all() for x in [None, *ODD])


def test_languages_of_only_short_or_only_long_texts_are_learned(spark):
    # Made-up languages, each with words of its own letters.
    rng = random.Random(5)
    words = {lang: ["".join(rng.choices(letters, k=rng.randrange(2, 8))) for _ in range(60)] for lang, letters in {"posts": "abcdefgh", "books": "efghijkl", "mixed": "ijklmnop"}.items()}
    text = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    rows = [("posts", text("posts", 9)) for _ in range(60)] + [("books", text("books", 6000)) for _ in range(3)] + [("mixed", text("mixed", 200)) for _ in range(30)]
    rows += [("tiny", "ab kl"), ("blank", " 12 "), (None, "ab"), ("posts", None)]
    model = language.train(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, text string"))
    assert model.languages == ["books", "mixed", "posts", "tiny"]
    assert [lang for lang, _ in model.predict([text(lang, 40) for lang in words])] == list(words)


def test_no_text_fills_a_languages_share():
    assert language.fair_share([10, 1000, 20, 1000], 130) == 50
    assert language.fair_share([10, 20], 130) >= 20
    assert language.fair_share([1000], 130) == 130
