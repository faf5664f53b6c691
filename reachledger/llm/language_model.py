"""Score documents with an n-gram language model backed by a log-frequency Bloom filter.

All training n-grams are counted, without pruning. The filter is sharded by n-gram key range, so no build task
holds more than one shard. For scoring, the filter is broadcast if it is small enough. Otherwise the lookup
keys are shuffled to the shards, which produces the same scores. Texts are never shuffled.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    monotonically_increasing_id,
    octet_length,
)

from reachledger.llm import varints
from reachledger.llm.bloom_counts import LogFrequencyCode
from reachledger.llm.files import atomic_output, open_random_access
from reachledger.llm.ngram_keys import FIRST_WORD_KEY, KeySpace
from reachledger.llm.tasks import (
    Batches,
    consecutive_groups,
    repartition_round_robin,
    select_id_and_text,
    split_batches_by_key,
    map_batches,
    text_ranges,
    split_text_batches,
)
from reachledger.workspace import new_temp_path, work_table

_SHARDS_SCHEMA = "shard long, filter binary, words binary, word_counts binary, n_ngrams long, n_words long, n_tokens long"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_DOC_BATCH_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.large_string()})

_SLICE_BYTES = 4 << 20

# Use smaller batches because a worker holding the whole filter has less free memory.
_SCORE_BATCH_BYTES = 1 << 20

# A shard's partial counts are decoded in small batches and merged whenever the pending count exceeds the limit.
_DECODE_BATCH_BYTES = 256 << 10
_MAX_PENDING_COUNTS = 3_000_000


@dataclass(frozen=True)
class ModelStatistics:
    """Scoring parameters and corpus statistics. ``weights`` holds the interpolation weights for orders 2 and up."""

    code: LogFrequencyCode
    weights: tuple[float, ...]
    space: KeySpace
    n_docs: int
    n_tokens: int
    n_words: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, materialized as one row per shard containing its Bloom filter and exact unigram counts."""

    shards: DataFrame
    size_bytes: int
    statistics: ModelStatistics


class _Shard(NamedTuple):
    """One model shard. The defaults represent an empty shard with no training keys."""

    filter: bytes = bytes(8)
    words: bytes = b""
    word_counts: bytes = b""

    def answer(self, keys: np.ndarray, code: LogFrequencyCode) -> np.ndarray:
        """Return each key's filter level, plus ``exact_count * n_levels`` for unigrams."""
        results = code.probe(np.frombuffer(self.filter, np.uint64), keys)
        if len(words := np.frombuffer(self.words, np.uint64)):
            word_indices = np.flatnonzero(keys >= FIRST_WORD_KEY)
            positions = np.minimum(
                np.searchsorted(words, keys[word_indices]), len(words) - 1
            )
            counts = np.frombuffer(
                self.word_counts, f"u{len(self.word_counts) // len(words)}"
            )[positions]
            results[word_indices] += (
                counts.astype(np.int64)
                * (words[positions] == keys[word_indices])
                * len(code.estimates)
            )
        return results


def train_language_model(
    docs: DataFrame,
    *,
    weights: tuple[float, ...] = (0.2, 0.2),
    code: LogFrequencyCode = LogFrequencyCode(),
    text_bytes_per_shard: int = 8 << 20,
) -> LanguageModel:
    """Count all n-grams up to order ``len(weights) + 1``. Null texts are treated as empty; duplicate rows are counted.

    Each task pre-aggregates its counts before the shuffle, so frequent words do not cause skew.
    """
    if not all(0 <= weight < 1 for weight in weights):
        raise ValueError("Interpolation weights must be in [0, 1)")
    texts = select_id_and_text(docs).select("text")
    n_docs, text_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    space = KeySpace.for_corpus(
        len(weights) + 1, 8 * n_docs + (text_bytes or 0), text_bytes_per_shard
    )
    counts = map_batches(
        texts, partial(_count, space=space), "shard long, keys binary, counts binary"
    )
    counts = repartition_round_robin(counts, col("shard")).sortWithinPartitions("shard")
    shards = work_table(
        map_batches(counts, partial(_build_shards, code=code), _SHARDS_SCHEMA)
    )
    shard_bytes = sum(map(length, _Shard._fields))
    size_bytes, n_tokens, n_words = shards.agg(
        F.sum(shard_bytes), F.sum("n_tokens"), F.sum("n_words")
    ).first()
    statistics = ModelStatistics(
        code, tuple(weights), space, n_docs, n_tokens or 0, n_words or 0
    )
    return LanguageModel(shards, size_bytes or 0, statistics)


def _count(batches: Batches, space: KeySpace) -> Batches:
    for batch in split_text_batches(batches, _SLICE_BYTES):
        keys, counts = np.unique(space.keys(batch["text"])[0], return_counts=True)
        shard_ids, bounds = space.runs(keys)
        yield pa.record_batch(
            {
                "shard": shard_ids,
                "keys": varints.pack_ascending(keys, bounds),
                "counts": varints.pack(counts, bounds),
            }
        )


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum partial counts by key. The input list is cleared to free its arrays before the sort."""
    keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    partial_counts.clear()
    counts = counts[np.argsort(keys)]
    keys.sort()
    group_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    keys = keys[group_starts]
    return keys, np.add.reduceat(counts, group_starts)


def _aggregate_shard_counts(
    batches: Iterable[pa.RecordBatch], max_pending: int = _MAX_PENDING_COUNTS
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's distinct keys and total counts, incrementally merging keys that repeat across tasks."""
    partial_counts, n_pending = [], 0
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in text_ranges(batch["keys"], _DECODE_BATCH_BYTES)
    ):
        keys = varints.unpack_ascending(chunk["keys"])[0]
        partial_counts.append((keys, varints.unpack(chunk["counts"])[0].view(np.int64)))
        if (n_pending := n_pending + len(keys)) > max_pending:
            partial_counts = [_merge_counts(partial_counts)]
            n_pending = 0
    return _merge_counts(partial_counts)


def _build_shards(batches: Batches, code: LogFrequencyCode) -> Batches:
    for (shard_id,), shard_batches in groupby(
        split_batches_by_key(batches, ["shard"]), itemgetter(0)
    ):
        keys, counts = _aggregate_shard_counts(batch for _, batch in shard_batches)
        word_indices = np.flatnonzero(keys >= FIRST_WORD_KEY)
        word_counts = counts[word_indices].astype(
            np.min_scalar_type(counts[word_indices].max(initial=0))
        )
        shard = _Shard(
            code.build(keys, counts).tobytes(),
            keys[word_indices].tobytes(),
            word_counts.tobytes(),
        )
        totals = {
            "n_ngrams": len(keys),
            "n_words": len(word_indices),
            "n_tokens": counts[word_indices].sum(),
        }
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard_id, **shard._asdict(), **totals}]
        )


def score_documents(
    docs: DataFrame, model: LanguageModel, broadcast_bytes: int = 256 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities per row.

    ``score`` applies Jelinek-Mercer interpolation to the filter's counts. ``base_score`` is a baseline using
    add-one smoothing of the exact unigram counts. A null text is treated as empty and has only the end token. Null
    and duplicate ids are preserved. A model trained on an empty corpus assigns probability 1 to every text.
    Long texts are not truncated. Other columns are ignored, and empty input produces an empty result.
    """
    texts = select_id_and_text(docs)
    statistics = model.statistics
    if model.size_bytes > broadcast_bytes:
        return _score_with_shuffle(texts, model)
    rows = model.shards.select("shard", *_Shard._fields).toLocalIterator()
    # Broadcast values go straight to disk, so broadcasting per shard avoids holding the whole filter in this process.
    shards = {
        shard_id: docs.sparkSession.sparkContext.broadcast(_Shard(*fields))
        for shard_id, *fields in rows
    }
    return map_batches(
        texts,
        partial(_score_with_broadcast, shards=shards, statistics=statistics),
        _SCORES_SCHEMA,
    )


def _score_with_broadcast(
    batches: Batches, shards: Mapping[int, Broadcast], statistics: ModelStatistics
) -> Batches:
    loaded_shards = {shard_id: shard.value for shard_id, shard in shards.items()}
    for batch in split_text_batches(batches, _SCORE_BATCH_BYTES):
        keys, bounds = statistics.space.keys(batch["text"])
        unique_keys, positions = np.unique(keys, return_inverse=True)
        shard_ids, shard_bounds = statistics.space.runs(unique_keys)
        lookup_results = [
            loaded_shards.get(shard_id, _Shard()).answer(shard_keys, statistics.code)
            for shard_id, shard_keys in zip(
                shard_ids.tolist(),
                np.split(unique_keys, shard_bounds[1:-1]),
                strict=True,
            )
        ]
        yield _compute_scores(
            batch["doc_id"],
            bounds,
            positions,
            np.concatenate(lookup_results),
            statistics,
        )


def _compute_scores(
    doc_ids: pa.Array,
    bounds: np.ndarray,
    positions: np.ndarray,
    lookup_results: np.ndarray,
    statistics: ModelStatistics,
) -> pa.RecordBatch:
    n_levels = len(statistics.code.estimates)
    doc_starts = bounds[:-1]
    exact_counts = lookup_results[positions[0]] // n_levels
    estimates = statistics.code.estimates[lookup_results % n_levels]
    smoothed_total = statistics.n_tokens + statistics.n_words + 1
    counts = np.minimum(estimates[positions[0]], statistics.n_tokens)
    probability = (counts + 1) / smoothed_total
    for weight, ngram_indices in zip(statistics.weights, positions[1:], strict=True):
        context_counts = np.roll(counts, 1)
        context_counts[doc_starts] = statistics.n_docs
        # An n-gram's count cannot exceed that of its prefix or suffix. Capping it removes most false positives.
        counts = np.minimum(
            estimates[ngram_indices], np.minimum(context_counts, counts)
        )
        probability += (
            weight
            * (context_counts > 0)
            * (counts / np.maximum(context_counts, 1) - probability)
        )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_tokens": np.diff(bounds),
            "n_known": np.add.reduceat(exact_counts > 0, doc_starts, dtype=np.int64),
            "base_score": np.add.reduceat(
                np.log10((exact_counts + 1) / smoothed_total), doc_starts
            ),
            "score": np.add.reduceat(np.log10(probability), doc_starts),
        }
    )


def _score_with_shuffle(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each document batch (``lot``) by shuffling its distinct keys to their shards and gathering the results.

    Batches are persisted first, so retried tasks emit identical requests and only batch locations are shuffled.
    """
    statistics = model.statistics
    write_fn = partial(
        _write_doc_batches, folder=new_temp_path(texts.sparkSession, "lots")
    )
    batch_refs = map_batches(texts, write_fn, "path string, batch long")
    batch_refs = work_table(batch_refs.withColumn("lot", monotonically_increasing_id()))

    request_fn = partial(_emit_lookup_requests, space=statistics.space)
    requests = map_batches(
        repartition_round_robin(batch_refs, F.hash("lot")),
        request_fn,
        "shard long, lot long, run long, keys binary",
    )
    # Nulls sort first: a shard row (null lot) precedes its requests, and a batch reference (null run) its responses.
    messages = requests.unionByName(
        model.shards.select("shard", *_Shard._fields), allowMissingColumns=True
    )
    messages = repartition_round_robin(messages, col("shard")).sortWithinPartitions(
        "shard", "lot"
    )
    responses = map_batches(
        messages,
        partial(_serve_lookup_requests, code=statistics.code),
        "lot long, run long, answers binary",
    )
    messages = repartition_round_robin(
        responses.unionByName(batch_refs, allowMissingColumns=True), F.hash("lot")
    )
    return map_batches(
        messages.sortWithinPartitions("lot", "run"),
        partial(_score_doc_batches, statistics=statistics),
        _SCORES_SCHEMA,
    )


def _write_doc_batches(batches: Batches, folder: str) -> Batches:
    """Write a task's texts to a new random-access Arrow file and yield the path and index of each batch."""
    path = f"{folder}/{uuid4().hex}.arrow"
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with atomic_output(path) as output, pa.ipc.new_file(
        output, _DOC_BATCH_SCHEMA, options=options
    ) as writer:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            writer.write_batch(batch.cast(_DOC_BATCH_SCHEMA))
        n_batches = writer.stats.num_record_batches
    if n_batches:
        yield pa.record_batch(
            {"path": [path] * n_batches, "batch": np.arange(n_batches)}
        )


def _read_doc_batch(batch_ref: dict) -> pa.RecordBatch:
    with open_random_access(batch_ref["path"]) as source:
        return pa.ipc.open_file(
            source, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).get_batch(batch_ref["batch"])


def _emit_lookup_requests(batches: Batches, space: KeySpace) -> Batches:
    for batch_ref in (row for batch in batches for row in batch.to_pylist()):
        keys, _ = np.unique(
            space.keys(_read_doc_batch(batch_ref)["text"])[0], return_counts=True
        )
        shard_ids, bounds = space.runs(keys)
        request_ids = {
            "lot": np.full(len(shard_ids), batch_ref["lot"]),
            "run": np.arange(len(shard_ids)),
        }
        yield pa.record_batch(
            {
                "shard": shard_ids,
                **request_ids,
                "keys": varints.pack_ascending(keys, bounds),
            }
        )


def _serve_lookup_requests(batches: Batches, code: LogFrequencyCode) -> Batches:
    for _, shard_batches in groupby(
        split_batches_by_key(batches, ["shard"]), itemgetter(0)
    ):
        shard = _Shard()
        for _, batch in shard_batches:
            if batch["lot"].null_count:
                shard, batch = (
                    _Shard(*(batch[name][0].as_py() for name in _Shard._fields)),
                    batch[1:],
                )
            if len(batch):
                keys, bounds = varints.unpack_ascending(batch["keys"])
                lookup_results = varints.pack(shard.answer(keys, code), bounds)
                yield pa.record_batch(
                    {
                        "lot": batch["lot"],
                        "run": batch["run"],
                        "answers": lookup_results,
                    }
                )


def _score_doc_batches(batches: Batches, statistics: ModelStatistics) -> Batches:
    for messages in consecutive_groups(batches, ["lot"]):
        docs = _read_doc_batch(messages[:1].to_pylist()[0])
        keys, bounds = statistics.space.keys(docs["text"])
        _, positions = np.unique(keys, return_inverse=True)
        lookup_results = varints.unpack(messages["answers"][1:])[0].view(np.int64)
        yield _compute_scores(
            docs["doc_id"], bounds, positions, lookup_results, statistics
        )
