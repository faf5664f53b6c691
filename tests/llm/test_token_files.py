"""Test that token shards store the exact tokenizer IDs and encode document boundaries compactly."""

import os
import random
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reachledger.llm import queries, token_files, tokenizing
from reachledger.llm.elias_fano import EliasFano
from reachledger.llm.files import open_random_access
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    documents,
    random_words,
    table,
)
from tests.support import values


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return tokenizing.Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))


def encode_texts(encoder, texts):
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(bounds)]


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 5) | st.integers(0, 2**64 - 1)))
@example([0] * 2000 + [2**40] * 2000)
def test_elias_fano_select_returns_every_value(numbers):
    encoded = EliasFano.from_bytes(EliasFano.encode(sorted(numbers)).to_bytes())
    assert encoded.select(np.arange(len(numbers))[::-1]).tolist() == sorted(
        numbers, reverse=True
    )
    with pytest.raises(IndexError):
        encoded.select([len(numbers)])


def test_elias_fano_overhead_is_about_two_bits_per_boundary():
    boundaries = np.random.default_rng(0).integers(1, 2048, 100_000).cumsum()
    assert (
        8 * len(EliasFano.encode(boundaries).to_bytes()) / len(boundaries)
        < np.log2(1024) + 2.25
    )
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode([2, 1])


FRAGMENTS = [
    *" \n\t\r\x0c\x1f\x85\u00a0\u2003\u180e\ufeff",
    " ",
    "a",
    "é",
    "7",
    "'s",
    "'",
    "🧴",
    "<|endoftext|>",
    "<|",
]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join) | st.text(),
        max_size=5,
    )
)
@example(texts=EDGE_CASE_TEXTS)
def test_piecewise_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encode_texts(encoder, texts) == list(map(ids_of, texts))


def test_cache_eviction_does_not_change_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    for seed in range(4):
        text = " ".join(random_words(random.Random(seed), 500))
        assert encode_texts(encoder, [text]) == [ids_of(text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )
    assert encode_texts(tokenizing.Encoder(tokenizer_json), ["Two  Words", None]) == [
        expected,
        [],
    ]


def test_sample_documents_round_trip(spark, sample_dir, ids_of):
    docs = sorted(
        values(
            queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    ids = [np.array([*ids_of(text), 2], "<u4") for _, text in docs]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, start, len(tokens), zlib.crc32(tokens))
        for (doc_id, _), tokens, start in zip(docs, ids, starts)
    ]
    assert sorted(values(queries.document_tokens(spark, sample_dir))) == expected


@pytest.mark.parametrize(("end_id", "shards"), [(2, 5), (70_000, 1)])
def test_edge_case_rows_round_trip(
    spark, tmp_path, tokenizer_file, ids_of, end_id, shards
):
    rows = [
        (-(2**63), "first"),
        *enumerate(EDGE_CASE_TEXTS),
        *[(40, "again")] * 9,
        (2**63 - 1, "long " * 500_000),
    ]
    docs_df = add_conflicting_columns(
        table(spark, "doc_id long, text string", [*rows[::-1], (None, "no id")]),
        "origin",
        "start",
    )
    manifest_df = token_files.write_token_shards(
        docs_df, str(tmp_path), tokenizer_file, end_id, shards
    )
    stored_rows = values(
        token_files.read_token_shards(spark, str(tmp_path)).orderBy("start"),
        "doc_id",
        "ids",
    )
    assert [
        (doc_id, np.frombuffer(ids, "<u4").tolist()) for doc_id, ids in stored_rows
    ] == [(doc_id, [*ids_of(text), end_id]) for doc_id, text in rows]
    with open_random_access(f"{tmp_path}/{min(values(manifest_df, 'file'))}") as file:
        assert token_files.TokenShard(file)[0].tolist() == [*ids_of("first"), end_id]
    with pytest.raises(FileExistsError):
        token_files.write_token_shards(docs_df, str(tmp_path), tokenizer_file, end_id)


def test_empty_input_produces_no_shards(spark):
    assert queries.tokenize_and_store(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="complete token shard"):
        token_files.TokenShard(pa.BufferReader(b"cut off"))
