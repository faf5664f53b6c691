"""Test the Bloom filter language model against exact counts and on held-out text."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reachledger.llm import language_model, queries, varints
from reachledger.llm.bloom_counts import LogFrequencyCode
from reachledger.llm.ngram_keys import FIRST_WORD_KEY, KeySpace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    documents,
    random_words,
    table,
)
from tests.support import assert_same_rows, values


def tokens(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), "end"]


def test_levels_are_never_underestimated_and_rarely_overestimated():
    code = LogFrequencyCode()
    rng = np.random.default_rng(0)
    stored_keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = np.minimum(rng.zipf(1.6, len(stored_keys)), 10**15)
    bits = code.build(stored_keys, counts)
    errors = code.probe(bits, stored_keys) - code.levels(counts)
    assert errors.min() == 0
    assert [
        np.mean(errors > 0),
        np.mean(code.probe(bits, absent_keys) > 0),
    ] == pytest.approx([1 / 14] * 2, rel=0.15)
    assert np.abs(code.estimates[code.levels(counts)] / counts - 1).max() <= 0.25


def test_high_precision_filter_matches_exact_interpolated_model(spark):
    rng = random.Random(0)
    texts = [
        *(" ".join(rng.choices("abcDdef", k=rng.randrange(8))) for _ in range(30)),
        *EDGE_CASE_TEXTS,
    ]
    counts, context_counts = Counter(), Counter()
    for text in texts[5:]:
        padded = ["start", "start", *tokens(text)]
        for ngram in (
            tuple(padded[end - size : end])
            for end in range(3, len(padded) + 1)
            for size in (1, 2, 3)
        ):
            counts[ngram] += 1
            context_counts[ngram[:-1]] += 1

    def reference_score(text):
        padded = ["start", "start", *tokens(text)]
        log_prob = 0
        for trigram in zip(padded, padded[1:], padded[2:]):
            probability = (counts[trigram[2:]] + 1) / (
                context_counts[()] + sum(len(key) == 1 for key in counts) + 1
            )
            for weight, ngram in ((0.3, trigram[1:]), (0.4, trigram)):
                if context_counts[ngram[:-1]]:
                    probability = (
                        weight * counts[ngram] / context_counts[ngram[:-1]]
                        + (1 - weight) * probability
                    )
            log_prob += math.log10(probability)
        return log_prob

    precise_code = LogFrequencyCode(base=1.01, hashes=8, bits_per_entry=2000)
    model = language_model.train_language_model(
        documents(spark, texts[5:]), weights=(0.3, 0.4), code=precise_code
    )
    scored_df = language_model.score_documents(
        documents(spark, [*texts, "a unseen b c"]), model
    )
    assert values(scored_df, "score") == pytest.approx(
        [*map(reference_score, texts), reference_score("a unseen b c")]
    )


def test_shuffle_scoring_matches_broadcast_scoring(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(rng, 2000)) for _ in range(200)),
        " ".join(random_words(rng, 400_000)),
    ]
    docs = add_conflicting_columns(
        table(
            spark, "doc_id long, text string", [*enumerate(texts), *[(None, "x")] * 2]
        ),
        "lot",
        "score",
    )
    model = language_model.train_language_model(
        docs.filter("doc_id < 100"), text_bytes_per_shard=50_000
    )
    shuffle_scores_df = language_model.score_documents(docs, model, broadcast_bytes=0)
    assert model.shards.count() > 20
    assert_same_rows(shuffle_scores_df, language_model.score_documents(docs, model))


def test_keys_in_empty_shards_are_treated_as_unseen(spark):
    model = language_model.train_language_model(
        documents(spark, ["a b"] * 2000), text_bytes_per_shard=500
    )
    docs = documents(spark, ["a b", " ".join(random_words(random.Random(2), 500))])
    shuffle_scores_df = language_model.score_documents(docs, model, broadcast_bytes=0)
    assert model.shards.count() < model.statistics.space.n_shards
    assert sorted(values(shuffle_scores_df, "doc_id", "n_known")) == [(0, 3), (1, 1)]
    assert_same_rows(shuffle_scores_df, language_model.score_documents(docs, model))


@pytest.mark.parametrize("text_bytes", [1_400_000, 10**10, 10**14])
def test_keys_rarely_collide_and_are_evenly_sharded_at_any_corpus_size(text_bytes):
    key_space = KeySpace.for_corpus(3, text_bytes, 100_000)
    keys, _ = key_space.keys(pa.array([" ".join(f"{i:06}" for i in range(200_000))]))
    assert len(np.unique(keys[0])) == 200_001
    assert keys[1:].max() < FIRST_WORD_KEY <= keys[0].min()
    assert len(np.unique(keys[1:])) > 0.99 * keys[1:].size
    shards, bounds = key_space.runs(np.unique(keys))
    assert 0 <= shards.min() <= shards.max() < key_space.n_shards
    assert np.bincount(
        shards * 3 // key_space.n_shards, np.diff(bounds)
    ) == pytest.approx([200_000] * 3, rel=0.02)


def test_partial_aggregation_preserves_total_counts():
    rng = np.random.default_rng(3)
    batches = []
    expected = Counter()
    for _ in range(50):
        keys, counts = np.unique(
            rng.zipf(1.5, 300).astype(np.uint64), return_counts=True
        )
        expected.update(dict(zip(keys.tolist(), counts.tolist())))
        bounds = np.array([0, len(keys)])
        packed = {
            "keys": varints.pack_ascending(keys, bounds),
            "counts": varints.pack(counts, bounds),
        }
        batches.append(pa.record_batch(packed))
    for max_pending_counts in (1, 200, 10**6):
        assert list(
            zip(*language_model._aggregate_shard_counts(batches, max_pending_counts))
        ) == sorted(expected.items())


@pytest.mark.parametrize("broadcast_bytes", [-1, 1000])
def test_handles_empty_input(spark, broadcast_bytes):
    model = language_model.train_language_model(documents(spark, []))
    assert (
        language_model.score_documents(
            documents(spark, []), model, broadcast_bytes
        ).collect()
        == []
    )
    assert values(
        language_model.score_documents(documents(spark, ["a"]), model, broadcast_bytes)
    ) == [(0, 2, 0, 0, 0)]


def test_sample_baseline_is_exact_and_model_outperforms_it(spark, sample_dir):
    texts = dict(
        values(
            queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokens(texts[doc_id])
    )
    total_tokens = counts.total()
    scored_rows = queries.language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in scored_rows) == sorted(texts)
    for row in scored_rows:
        token_counts = np.array([counts[token] for token in tokens(texts[row.doc_id])])
        base_score = np.log10(
            (token_counts + 1) / (total_tokens + len(counts) + 1)
        ).sum()
        assert row[1:6] == (
            row.doc_id in held_out_ids,
            len(token_counts),
            (token_counts > 0).sum(),
            total_tokens,
            pytest.approx(base_score, rel=1e-12),
        )
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0
