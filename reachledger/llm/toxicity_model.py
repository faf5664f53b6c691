"""Toxicity classifier: feature extraction, sliding-window scoring and training."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reachledger.llm import recurrent
from reachledger.llm.minhash import Banding, band_keys, hash_shingles
from reachledger.llm.words import (
    WordSpans,
    sizes_to_bounds,
    hash_spans,
    split_normalized_words,
    ragged,
)

_GRAM_BYTES = (3, 5, 7)
_WORD_BATCH_SIZE = 8192
_WINDOW_BATCH_SIZE = 512
_PRESENCE_BITS = 18

# Batches of parallel arrays: word ids in ascending order, and one feature hash per entry.
Features = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ToxicityConfig:
    """Model and training hyperparameters. Consecutive windows overlap by ``window - stride`` words.

    ``label_noise`` is the probability that a clean text is labelled toxic. Modelling this noise and scaling the
    embedding learning rate by ``embedding_pace`` keep the network from overfitting to individual outliers.
    """

    window: int = 128
    stride: int = 96
    embedding: int = 8
    units: int = 8
    vocabulary: int = 4096
    min_evidence: float = 14.0
    rounds: int = 3
    steps_per_round: int = 100
    batch: int = 48
    learning_rate: float = 0.03
    embedding_pace: float = 0.2
    label_noise: float = 0.1
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "The stride must be between 1 and the window, or some words would go unread"
            )


class TokenizedTexts(NamedTuple):
    """Texts dictionary-encoded as ids of ``distinct`` unique words. ``spellings`` holds one span per unique word."""

    tokens: np.ndarray
    bounds: np.ndarray
    distinct: int
    spellings: WordSpans

    def inputs(self) -> dict[str, Features]:
        """Return the two model inputs for each distinct word: the word itself and its character n-grams."""
        word_features = iter([(np.arange(self.distinct), self.spellings.hashes())])
        batch_starts = range(0, max(self.distinct, 1), _WORD_BATCH_SIZE)
        return {
            "words": word_features,
            "characters": map(self._character_grams, batch_starts),
        }

    def _character_grams(self, batch_start: int) -> tuple[np.ndarray, np.ndarray]:
        data, starts, lengths, _ = self.spellings
        # Pad each word with a space on both sides so that n-grams capture word boundaries.
        sizes = lengths[batch_start : batch_start + _WORD_BATCH_SIZE] + 2
        word_idx, position = ragged(sizes)
        remaining = sizes[word_idx] - position
        padded = data.take(starts[batch_start + word_idx] + position - 1, mode="clip")
        padded[(position == 0) | (remaining == 1)] = ord(" ")
        ngram_starts, size_idx = np.nonzero(remaining[:, None] >= _GRAM_BYTES)
        return batch_start + word_idx[ngram_starts], hash_spans(
            padded, ngram_starts, np.take(_GRAM_BYTES, size_idx)
        )


class Windows(NamedTuple):
    """Sliding windows over tokenized texts. Text ``i`` has windows ``bounds[i]:bounds[i + 1]``, always at least one."""

    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def read(texts: pa.Array) -> TokenizedTexts:
    words = split_normalized_words(texts)
    encoded = pa.array(words.hashes()).dictionary_encode()
    tokens = encoded.indices.to_numpy()
    span_idx = np.zeros(len(encoded.dictionary), np.int64)
    span_idx[tokens] = np.arange(len(tokens))
    spans = WordSpans(
        words.data,
        words.starts[span_idx],
        words.lengths[span_idx],
        np.array([0, len(span_idx)]),
    )
    return TokenizedTexts(tokens, words.bounds, len(span_idx), spans)


def build_sliding_windows(bounds: np.ndarray, window: int, stride: int) -> Windows:
    """Build overlapping windows covering every word. Each text's last window is aligned to the end of the text."""
    sizes = np.diff(bounds)
    last_start = np.maximum(sizes - window, 0)
    window_counts = 1 - (-last_start // stride)
    text_idx, window_idx = ragged(window_counts)
    starts = bounds[text_idx] + np.minimum(window_idx * stride, last_start[text_idx])
    return Windows(
        starts, np.minimum(sizes, window)[text_idx], sizes_to_bounds(window_counts)
    )


def _pad_windows(
    tokenized: TokenizedTexts, windows: Windows, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    timesteps = np.arange(max(windows.lengths[indices].max(), 1))[:, None]
    mask = timesteps < windows.lengths[indices]
    tokens = np.full(mask.shape, tokenized.distinct)
    tokens[mask] = tokenized.tokens[(windows.starts[indices] + timesteps)[mask]]
    return tokens, mask


def _scatter_add(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.stack(
        [np.bincount(rows, column, size) for column in values.T], axis=1
    ).astype(values.dtype)


@dataclass
class ToxicityModel:
    """A trained classifier. Its size is bounded by the settings: well under a megabyte by default."""

    settings: ToxicityConfig
    vocabularies: dict[str, np.ndarray]
    weights: recurrent.Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum toxicity probability over its windows. Null texts are treated as empty."""
        tokenized = read(texts)
        windows = build_sliding_windows(
            tokenized.bounds, self.settings.window, self.settings.stride
        )
        max_logits = np.maximum.reduceat(
            self.window_logits(tokenized, windows), windows.bounds[:-1]
        )
        return recurrent.sigmoid(max_logits.astype(np.float64))

    def window_logits(self, tokenized: TokenizedTexts, windows: Windows) -> np.ndarray:
        vectors = self.embed(self.known_features(tokenized), tokenized.distinct + 1)
        logits = np.empty(len(windows.starts), np.float32)
        length_order = np.argsort(windows.lengths, kind="stable")
        for start in range(0, len(length_order), _WINDOW_BATCH_SIZE):
            indices = length_order[start : start + _WINDOW_BATCH_SIZE]
            logits[indices], _ = recurrent.forward(
                self.weights, vectors, *_pad_windows(tokenized, windows, indices)
            )
        return logits

    def known_features(
        self, tokenized: TokenizedTexts
    ) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Return the word ids and embedding table rows of each input's in-vocabulary features."""
        vocab_features = {}
        for name, features in tokenized.inputs().items():
            vocabulary, parts = self.vocabularies[name], []
            # Prefilter on the leading hash bits to reject nearly all features without a binary search.
            prefix_filter = np.zeros(1 << _PRESENCE_BITS, bool)
            prefix_filter[vocabulary >> 64 - _PRESENCE_BITS] = True
            for word_ids, hashes in features:
                candidates = np.flatnonzero(
                    prefix_filter[(hashes >> 64 - _PRESENCE_BITS).view(np.int64)]
                )
                rows = np.searchsorted(vocabulary, hashes[candidates])
                in_vocab = vocabulary.take(rows, mode="clip") == hashes[candidates]
                parts.append((word_ids[candidates[in_vocab]], rows[in_vocab]))
            vocab_features[name] = tuple(map(np.concatenate, zip(*parts, strict=True)))
        return vocab_features

    def embed(
        self, features: dict[str, tuple[np.ndarray, np.ndarray]], size: int
    ) -> np.ndarray:
        """Concatenate each word's embedding with its summed character n-gram embeddings. Unknown features are zero."""
        return np.hstack(
            [
                _scatter_add(ids, self.weights[name][rows], size)
                for name, (ids, rows) in features.items()
            ]
        )


def _document_frequencies(
    tokenized: TokenizedTexts, is_toxic: np.ndarray
) -> np.ndarray:
    """Count the clean texts (row 0) and toxic texts (row 1) that contain each distinct word."""
    counts = np.zeros((2, tokenized.distinct), np.float32)
    for label, (start, stop) in zip(
        is_toxic.astype(int), pairwise(tokenized.bounds), strict=True
    ):
        counts[label, np.unique(tokenized.tokens[start:stop])] += 1
    return counts


def _sum_counts_by_hash(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    return unique_hashes, _scatter_add(inverse, counts, len(unique_hashes))


def _select_features(
    features: Features, doc_freqs: np.ndarray, settings: ToxicityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Select label-associated features by G-test. Return their sorted hashes and polarities (+1 toxic, -1 clean).

    Embedding every rare word would let the network memorize the small training set.
    """
    parts = [
        _sum_counts_by_hash(hashes, doc_freqs.T[word_ids])
        for word_ids, hashes in features
    ]
    hashes, observed = _sum_counts_by_hash(
        *map(np.concatenate, zip(*parts, strict=True))
    )
    observed = observed.T.astype(np.float64)
    class_shares = observed.sum(axis=1, keepdims=True) / max(observed.sum(), 1)
    expected = class_shares * observed.sum(axis=0)
    g_statistic = 2 * (
        observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
    ).sum(axis=0)
    # Language or genre differences alone can make common features significant, so also require a minimum rate ratio.
    rates = (observed + class_shares) / np.maximum(class_shares, 1e-9)
    meets_min_ratio = rates.max(axis=0) >= 4 * rates.min(axis=0)
    candidates = np.flatnonzero(
        (g_statistic >= settings.min_evidence) & meets_min_ratio
    )
    selected = candidates[
        np.argsort(-g_statistic[candidates], kind="stable")[: settings.vocabulary]
    ]
    selected = selected[np.argsort(hashes[selected])]
    return hashes[selected], np.sign(observed[1, selected] - expected[1, selected])


def _deduplication_mask(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask dropping near duplicates of earlier same-label texts, which would inflate feature significance."""
    keys = (
        band_keys(*hash_shingles(texts, 5), Banding(bands=16, rows=5))
        ^ is_toxic[:, None]
    )
    _, first_indices = np.unique(keys, return_index=True)
    return (
        np.bincount(first_indices // keys.shape[1], minlength=len(is_toxic))
        == keys.shape[1]
    )


def _argmax_windows(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the index of the highest-valued window in each text."""
    text_idx = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return np.lexsort((-values, text_idx))[bounds[:-1]]


def _compute_gradients(
    model: ToxicityModel,
    features: dict,
    tokens: np.ndarray,
    mask: np.ndarray,
    is_toxic: np.ndarray,
) -> recurrent.Weights:
    """Compute the gradients of the mean cross-entropy loss for one batch of windows."""
    batch_words, local_ids = np.unique(tokens, return_inverse=True)
    batch_features = {}
    for name, (word_ids, rows) in features.items():
        starts = np.searchsorted(word_ids, batch_words)
        word_idx, offsets = ragged(
            np.searchsorted(word_ids, batch_words, "right") - starts
        )
        batch_features[name] = word_idx, rows[starts[word_idx] + offsets]
    vectors = model.embed(batch_features, len(batch_words))
    logits, trace = recurrent.forward(
        model.weights, vectors, local_ids.reshape(tokens.shape), mask, traced=True
    )
    probs = recurrent.sigmoid(logits)
    noise = model.settings.label_noise
    posterior = is_toxic * np.divide(
        probs, probs + noise * (1 - probs), out=np.ones_like(probs), where=noise > 0
    )
    gradients, d_inputs = recurrent.backward(
        model.weights, trace, (probs - posterior) / len(is_toxic)
    )
    d_vectors = _scatter_add(
        local_ids.ravel(), d_inputs.reshape(local_ids.size, -1), len(batch_words)
    )
    for (name, (word_idx, rows)), grad in zip(
        batch_features.items(), np.hsplit(d_vectors, len(batch_features)), strict=True
    ):
        gradients[name] = _scatter_add(
            rows, grad[word_idx], len(model.vocabularies[name])
        )
    return gradients


def fit(
    texts: pa.Array,
    is_toxic: np.ndarray,
    prevalence: float,
    settings: ToxicityConfig = ToxicityConfig(),
) -> ToxicityModel:
    """Train on full texts with one label each. ``prevalence`` is the fraction of toxic texts in the population.

    Labels do not locate the toxic span, so each round trains on the highest-scoring window of every text,
    which for a clean text is its hardest negative. If either class is missing, every score equals the prevalence.
    """
    rng = np.random.default_rng(settings.seed)
    keep_mask = _deduplication_mask(texts, is_toxic)
    tokenized = read(texts.filter(keep_mask))
    is_toxic = is_toxic[keep_mask]
    inputs = tokenized.inputs()
    doc_freqs = _document_frequencies(tokenized, is_toxic)
    weights = recurrent.init_weights(
        len(inputs) * settings.embedding, settings.units, rng
    )
    model = ToxicityModel(settings, {}, weights)
    polarities = {}
    for name, features in inputs.items():
        model.vocabularies[name], polarities[name] = _select_features(
            features, doc_freqs, settings
        )
        weights[name] = rng.normal(
            0, 0.02, (len(polarities[name]), settings.embedding)
        ).astype(np.float32)
        weights[name][:, 0] += 0.5 * polarities[name]

    if is_toxic.any() and not is_toxic.all():
        _train(model, tokenized, is_toxic, polarities, rng)
    else:
        weights["output"][:] = 0
    # Training batches are class-balanced, so add the prior log-odds of toxicity to the bias afterwards.
    weights["bias"] += np.log(prevalence / (1 - prevalence))
    return model


def _train(
    model: ToxicityModel,
    tokenized: TokenizedTexts,
    is_toxic: np.ndarray,
    polarities: dict,
    rng: np.random.Generator,
) -> None:
    settings = model.settings
    features = model.known_features(tokenized)
    windows = build_sliding_windows(tokenized.bounds, settings.window, settings.stride)
    # The network is untrained in the first round, so score windows by the feature polarities of their words.
    word_scores = sum(
        np.bincount(ids, polarities[name][rows], tokenized.distinct)
        for name, (ids, rows) in features.items()
    )
    prefix_sums = np.concatenate(
        [[0], np.cumsum(np.sign(word_scores)[tokenized.tokens])]
    )
    initial_scores = (
        prefix_sums[windows.starts + windows.lengths] - prefix_sums[windows.starts]
    )

    class_indices = [np.flatnonzero(is_toxic), np.flatnonzero(~is_toxic)]
    optimizer = recurrent.Adam(
        model.weights, dict.fromkeys(features, settings.embedding_pace)
    )
    learning_rates = np.linspace(
        settings.learning_rate, 0, settings.rounds * settings.steps_per_round
    )
    for round_idx, schedule in enumerate(np.split(learning_rates, settings.rounds)):
        top_windows = _argmax_windows(
            model.window_logits(tokenized, windows) if round_idx else initial_scores,
            windows.bounds,
        )
        for learning_rate in schedule.tolist():
            text_idx = np.concatenate(
                [rng.choice(indices, settings.batch // 2) for indices in class_indices]
            )
            tokens, mask = _pad_windows(tokenized, windows, top_windows[text_idx])
            # Unmask the padding of half the short texts to simulate the neutral words that follow in a long document.
            mask |= rng.random(len(text_idx)) < 0.5
            optimizer.step(
                _compute_gradients(model, features, tokens, mask, is_toxic[text_idx]),
                learning_rate,
            )
