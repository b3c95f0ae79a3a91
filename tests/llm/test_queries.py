"""The corpus queries over a whole folder of tables, compared with plain Python."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from farebox.llm import byte_bpe, queries

BLANKS = r"[ \t-\r]+"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return [word for word in re.split(BLANKS, text or "") if word]


@pytest.fixture(scope="module")
def docs(odd_dir) -> dict[int, dict]:
    return {row["doc_id"]: row for row in pq.read_table(f"{odd_dir}/documents.parquet").to_pylist()}


def rows(df, *columns: str) -> dict[int, tuple]:
    """The stated columns by document, which has one row only."""
    assert df.columns[: len(columns) + 1] == ["doc_id", *columns]
    found = df.collect()
    assert len({row.doc_id for row in found}) == len(found)
    return {row.doc_id: tuple(row[name] for name in columns) for row in found}


def test_repeated_passages(spark, odd_dir, docs):
    first: dict[tuple, int] = {}
    expected = {}
    for doc_id in sorted(docs):
        own = words(docs[doc_id]["text"])
        windows = [tuple(own[i : i + 13]) for i in range(len(own) - 12)]
        gone = {i + ahead for i, window in enumerate(windows) if first.setdefault(window, doc_id) < doc_id for ahead in range(13)}
        expected[doc_id] = (len(own), len(gone), digest(" ".join(word for i, word in enumerate(own) if i not in gone)))
    assert rows(queries.repeated_passages(spark, odd_dir), "n_words", "n_removed", "kept_sha256") == expected


def test_similar_documents(spark, odd_dir, docs):
    sets = {}
    for doc_id, row in docs.items():
        own = words(re.sub("[A-Z]+", lambda m: m[0].lower(), row["text"] or ""))
        sets[doc_id] = {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    holders: dict[tuple, list[int]] = {}
    group = {doc_id: doc_id for doc_id in docs}
    for doc_id in sorted(sets):
        shared = Counter(other for shingle in sets[doc_id] for other in holders.get(shingle, ()))
        for other, n in shared.items():
            if 100 * n >= 75 * (len(sets[doc_id]) + len(sets[other]) - n):
                old, new = sorted((group[doc_id], group[other]), reverse=True)
                group = {x: new if y == old else y for x, y in group.items()}
        for shingle in sets[doc_id]:
            holders.setdefault(shingle, []).append(doc_id)
    found = rows(queries.similar_documents(spark, odd_dir), "n_shingles", "component_id")
    assert found == {doc_id: (len(sets[doc_id]), group[doc_id]) for doc_id in docs}


def test_token_ids_and_counts(spark, odd_dir, docs):
    ranks = byte_bpe.read_ranks(queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    other = Tokenizer.from_str(queries.tokenizer_file("byte_bpe_50k.json").decode())
    encoded = rows(queries.bpe_round_trip(spark, odd_dir), "n_tokens", "ids_sha256", "decoded_sha256")
    counted = rows(queries.token_lengths(spark, odd_dir), "n_bytes", "n_tokens", "over_limit")
    assert encoded.keys() == counted.keys() == docs.keys()
    for doc_id, row in docs.items():
        text = row["text"] or ""
        n = len(other.encode(text, add_special_tokens=False).ids)
        assert counted[doc_id] == (len(text.encode()), n, n > 512)
        ids = library.encode_ordinary(text)
        assert encoded[doc_id] == (len(ids), digest(" ".join(map(str, ids))), digest(text))


def test_shards(spark, odd_dir, docs):
    found = rows(queries.shards(spark, odd_dir), "size", "text_crc32", "law", "shard", "slot", "grown_shard")
    assert found.keys() == docs.keys()
    for doc_id, (size, checksum, law, _, _, grown) in found.items():
        text = (docs[doc_id]["text"] or "").encode()
        assert (size, checksum, law, grown) == (len(text) + 1, zlib.crc32(text), "rows", None)
    slots: dict[int, list[int]] = {}
    for _, _, _, shard, slot, _ in found.values():
        slots.setdefault(shard, []).append(slot)
    assert sorted(slots) == list(range(16))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


@pytest.mark.parametrize(("query", "parts", "part", "columns"), [
    (queries.languages, 4, 2, ("held_out", "lang_pred", "score")),
    (queries.quality_scores, 3, 1, ("held_out", "score", "predicted")),
])
def test_predictions(spark, odd_dir, docs, query, parts, part, columns):
    found = rows(query(spark, odd_dir), *columns)
    assert found.keys() == docs.keys()
    for doc_id, own in found.items():
        row = dict(zip(columns, own, strict=True))
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % parts == part)
        assert 0 <= row["score"] <= 1
        if "predicted" in row:
            assert row["predicted"] == (row["score"] >= 0.5)
        else:
            letters = any(c.isalpha() for c in docs[doc_id]["text"] or "")
            assert letters == (row["lang_pred"] != "und")
