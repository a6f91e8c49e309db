"""A binary text classifier on averaged subword embeddings (Joulin et al., 2017).

A word's embedding is the sum of its character n-gram embeddings. A text's embedding is the mean
over its words and feeds a linear softmax layer. An unseen misspelling therefore still shares most
of its n-gram embeddings with the original word.

N-grams are hashed into a fixed number of buckets, each with one embedding (the hashing trick). This
bounds the model size without any n-gram evicting another.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from listingflow.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_indices,
    concat_ranges,
    find_run_offsets,
    slice_by_size,
)
from listingflow.llm.words import character_ngrams, split_words, chunk_texts
from listingflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

SUBWORD_SIZES = range(3, 8)
# Smoothing term added to each text's word count so that one word cannot dominate a short text.
_NEUTRAL_WORDS = 100
_BUCKET_BITS = 21
# Fraction of the standard error added to each subword's evidence so that all remain trainable.
_MIN_EVIDENCE = 0.02
# Epochs between full sweeps, which check whether any zero embedding should join the active set.
_SWEEP_EPOCHS = 20
# Sparse matrix entries processed per chunk, so that training never copies a whole matrix.
_CHUNK_ENTRIES = 1 << 17


class SubwordBags(NamedTuple):
    """A sparse COO matrix of each ``subword``'s weight (``share``) in the mean of each ``text``."""

    text: np.ndarray
    subword: np.ndarray
    share: np.ndarray


class TrainingExamples(NamedTuple):
    """Labelled bags of words: the ``count`` of each ``vocabulary`` ``word`` in each ``text``."""

    labels: np.ndarray
    vocabulary: pa.Array
    text: np.ndarray
    word: np.ndarray
    count: np.ndarray


class SubwordModel(NamedTuple):
    """Sorted n-gram buckets, a row of ``embeddings`` for each, and the softmax layer.

    Buckets not seen in training keep their initial zero embedding and are omitted.
    """

    subwords: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def folded(self) -> "SubwordModel":
        """Return an equivalent one-dimensional model that is cheaper to send to executors."""
        logits = self.embeddings @ np.diff(self.weights)
        nonzero = np.flatnonzero(logits)
        return SubwordModel(
            self.subwords[nonzero], logits[nonzero], np.array([[0.0, 1.0]]), self.bias
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text, without truncation.

        The output layer is linear, so it is applied to the embeddings before averaging.
        """
        words = split_words(texts)
        logits = np.einsum("sd,d->s", self.embeddings, np.diff(self.weights)[:, 0])
        bucket_logits = np.append(logits, 0)[_build_bucket_lookup(self.subwords)]
        word_logits = np.zeros(len(words.vocabulary))
        for word_ids, buckets in _iter_ngram_buckets(words.vocabulary):
            word_logits += np.bincount(
                word_ids, bucket_logits[buckets], len(word_logits)
            )
        sums = np.bincount(
            lengths_to_run_indices(words.per_text), word_logits[words.codes], len(texts)
        )
        return _sigmoid(sums / (words.per_text + _NEUTRAL_WORDS) + np.diff(self.bias))


class _Shares(NamedTuple):
    """:class:`SubwordBags` factorised into a text-word matrix and a subword-word matrix.

    ``holders`` is an inverted index listing the words that contain each subword.
    """

    word: np.ndarray
    share: np.ndarray | None
    per_text: np.ndarray
    holders: np.ndarray
    per_subword: np.ndarray
    n_words: int

    def of(self, subwords: np.ndarray) -> "_Shares":
        sizes = self.per_subword[subwords]
        starts = lengths_to_offsets(self.per_subword)[subwords]
        postings = np.empty(sizes.sum(), np.int32)
        has_subword = np.zeros(self.n_words, bool)
        for runs, entries in _chunk_runs(sizes):
            postings[entries] = self.holders[concat_ranges(starts[runs], sizes[runs])]
            has_subword[postings[entries]] = True
        mask = has_subword[self.word]
        per_text = _gather_sum(has_subword, self.word, self.per_text).astype(np.int64)
        return _Shares(
            self.word[mask], self.share[mask], per_text, postings, sizes, self.n_words
        )

    def by_text(self, subword_values: np.ndarray) -> np.ndarray:
        word_values = _scatter_add(
            subword_values, self.holders, self.per_subword, self.n_words
        )
        return _gather_sum(word_values, self.word, self.per_text, self.share)

    def by_subword(self, text_values: np.ndarray) -> np.ndarray:
        word_values = _scatter_add(
            text_values, self.word, self.per_text, self.n_words, self.share
        )
        return _gather_sum(word_values, self.holders, self.per_subword)


def build_subword_bags(texts: pa.Array, known_buckets: np.ndarray) -> SubwordBags:
    """Encode texts as bags of subwords, restricted to ``known_buckets``."""
    words = split_words(texts)
    word_ids, subwords = _find_known_subwords(words.vocabulary, known_buckets)
    per_word = np.bincount(word_ids, minlength=len(words.vocabulary))
    text, word, count = words.bags()
    subword_ids = subwords[np.argsort(word_ids)][
        concat_ranges(lengths_to_offsets(per_word)[word], per_word[word])
    ]
    keys, inverse = np.unique(
        np.repeat(text, per_word[word]) << 32 | subword_ids, return_inverse=True
    )
    counts = np.bincount(inverse, np.repeat(count, per_word[word]))
    text = keys >> 32
    return SubwordBags(
        text, keys & 0xFFFFFFFF, counts / (words.per_text[text] + _NEUTRAL_WORDS)
    )


def fit(
    examples: TrainingExamples,
    dimensions: int = 8,
    epochs: int = 400,
    sparsity: float = 0.003,
) -> SubwordModel:
    """Jointly train the embeddings and softmax layer with full-batch Adam on cross-entropy loss.

    A group lasso penalty on each embedding's norm drives unneeded subwords to zero. The more
    evidence that a subword indicates class 1, the weaker its penalty. An embedding stays at zero
    while the penalty exceeds its gradient, so epochs between sweeps only update the active set.
    """
    labels = examples.labels
    subwords, features = _compute_subword_shares(examples)
    evidence = _compute_evidence(examples, features)
    rng = np.random.default_rng(0)
    scales = evidence / evidence.max(initial=1e-9) * _NEUTRAL_WORDS
    weights = rng.normal(0, 1, (dimensions, 2))
    bias = np.log(np.bincount(labels, minlength=2) + 1.0)
    shape = len(subwords), dimensions
    if len(set(labels)) < 2:
        return SubwordModel(subwords, np.zeros(shape, np.float32), weights, bias)

    # Track every embedding that has been active, with its two Adam moments. All others are zero.
    tracked = np.empty(0, np.int64)
    state = np.zeros((3, 0, dimensions), np.float32)
    layer_state = [
        (param, np.zeros_like(param), np.zeros_like(param)) for param in (weights, bias)
    ]
    prior_logit = bias[1] - bias[0]
    errors = _sigmoid(prior_logit) - labels
    for start_epoch in range(1, epochs + 1, _SWEEP_EPOCHS):
        grad_norms = (
            np.abs(features.by_subword(errors))
            * scales
            * np.linalg.norm(np.diff(weights))
        )
        active = np.union1d(
            np.flatnonzero(grad_norms > sparsity),
            tracked[_rowwise_dot(state[0], state[0]) > 0],
        )
        newly_active = np.setdiff1d(active, tracked)
        state = np.insert(state, np.searchsorted(tracked, newly_active), 0, axis=1)
        tracked = np.union1d(tracked, newly_active)
        indices = np.searchsorted(tracked, active)
        active_features = features.of(active)
        active_scales = scales[active]
        active_state = state.take(indices, axis=1)
        vectors = active_state[0]
        for epoch in range(start_epoch, min(start_epoch + _SWEEP_EPOCHS, epochs + 1)):
            weight_diff = np.diff(weights)[:, 0]
            logits = np.einsum("sd,d->s", vectors, weight_diff) * active_scales
            errors = _sigmoid(active_features.by_text(logits) + np.diff(bias)) - labels
            subword_grads = active_features.by_subword(errors) * active_scales
            directions = vectors / (
                np.sqrt(_rowwise_dot(vectors, vectors))[:, None] + 1e-3
            )
            gradients = (
                (subword_grads[:, None] * weight_diff).astype(np.float32)
                + sparsity * directions,
                np.einsum("sd,s->d", vectors, subword_grads)[:, None] * [-1, 1]
                + sparsity * weights,
                errors.sum() * np.array([-1, 1]),
            )
            step_size = 0.05 * (1 - epoch / epochs) / (1 - 0.9**epoch)
            for (param, exp_avg, exp_avg_sq), gradient in zip(
                (active_state, *layer_state), gradients
            ):
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
                param -= (
                    step_size
                    * exp_avg
                    / np.sqrt(exp_avg_sq / (1 - 0.99**epoch) + 1e-12)
                )
            # Clip the bias so a text with no known subwords never scores above the class 1 prior.
            bias[1] = min(bias[1], bias[0] + prior_logit)
            below_penalty = (
                np.abs(subword_grads) * np.linalg.norm(weight_diff) <= sparsity
            )
            active_state[
                :2, below_penalty & (_rowwise_dot(vectors, directions) <= 0)
            ] = 0
        state[:, indices] = active_state
        del active_features
    del features
    embeddings = np.zeros(shape)
    embeddings[tracked] = state[0] * scales[tracked, None]
    return SubwordModel(subwords, embeddings, weights, bias)


def _compute_subword_shares(examples: TrainingExamples) -> tuple[np.ndarray, _Shares]:
    """Return the sorted buckets of all n-grams in the examples and their weights in each text."""
    labels, vocabulary, text, word, count = examples
    per_text = np.bincount(text, minlength=len(labels))
    lengths = _sum_by_run(count, per_text) + _NEUTRAL_WORDS
    weights = np.empty(len(word), np.float32)
    for _, entries in _chunk_runs(per_text):
        weights[entries] = count[entries] / lengths[text[entries]]
    subwords, postings, per_subword = _build_inverted_index(vocabulary)
    return subwords, _Shares(
        word, weights, per_text, postings, per_subword, len(vocabulary)
    )


def _build_inverted_index(
    vocabulary: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted non-empty buckets, the word id of each n-gram in them, and their sizes.

    Uses a counting sort: the first pass counts n-grams and the second writes each to its position.
    """
    sizes = np.zeros(1 << _BUCKET_BITS, np.int64)
    for _, buckets in _iter_ngram_buckets(vocabulary):
        np.add.at(sizes, buckets, 1)
    subwords = np.flatnonzero(sizes)
    write_offsets = lengths_to_offsets(sizes)
    sizes = sizes[subwords]
    postings = np.empty(write_offsets[-1], np.int32)
    for chunk in chunk_texts(vocabulary):
        ngrams = _iter_ngram_buckets(vocabulary[chunk])
        pairs = np.concatenate(
            [buckets << 32 | word_ids for word_ids, buckets in ngrams]
        )
        pairs.sort()
        run_offsets = find_run_offsets(pairs >> 32)
        buckets, counts = pairs[run_offsets[:-1]] >> 32, np.diff(run_offsets)
        postings[concat_ranges(write_offsets[buckets], counts)] = (
            pairs & 0xFFFFFFFF
        ) + chunk.start
        write_offsets[buckets] += counts
    return subwords.astype(np.uint64), postings, sizes


def _compute_evidence(examples: TrainingExamples, features: _Shares) -> np.ndarray:
    """Return the log ratio of each subword's rates in classes 1 and 0, minus two standard errors.

    Each word is counted once per text. The score is clipped at zero, then a small fraction of the
    standard error is added to keep it positive.
    """
    labels, vocabulary, _, word, count = examples
    char_counts = _gather_sum(
        pc.utf8_length(vocabulary).to_numpy() + 1.0, word, features.per_text, count
    )
    class_sizes = 1 + np.bincount(labels, char_counts, 2)
    occurrences = [
        features._replace(share=None).by_subword(labels == label) + 0.5
        for label in (0, 1)
    ]
    log_ratios = np.log(occurrences[1] / class_sizes[1]) - np.log(
        occurrences[0] / class_sizes[0]
    )
    std_errors = np.sqrt(1 / occurrences[0] + 1 / occurrences[1])
    return np.maximum(log_ratios - 2 * std_errors, 0) + _MIN_EVIDENCE * std_errors


def _iter_ngram_buckets(
    vocabulary: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word id and hash bucket of every n-gram occurrence, in chunks."""
    for chunk in chunk_texts(vocabulary):
        for word_ids, hashes in character_ngrams(
            vocabulary[chunk], SUBWORD_SIZES, str.isalnum
        ):
            yield word_ids + chunk.start, (hashes >> 64 - _BUCKET_BITS).view(np.int64)


def _build_bucket_lookup(known_buckets: np.ndarray) -> np.ndarray:
    """Map every bucket to its index in ``known_buckets``, or -1 if it is absent."""
    if known_buckets.max(initial=0) >> _BUCKET_BITS:
        raise ValueError(
            "This model lists n-gram hashes and not buckets. Train it anew."
        )
    lookup = np.full(1 << _BUCKET_BITS, -1, np.int32)
    lookup[known_buckets] = np.arange(len(known_buckets))
    return lookup


def _find_known_subwords(
    vocabulary: pa.Array, known_buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word id and bucket index of each n-gram that hashes into ``known_buckets``."""
    lookup = _build_bucket_lookup(known_buckets)
    pairs = [(np.empty(0, np.int64),) * 2]
    for word_ids, buckets in _iter_ngram_buckets(vocabulary):
        indices = lookup[buckets]
        pairs.append((word_ids[indices >= 0], indices[indices >= 0]))
    return tuple(map(np.concatenate, zip(*pairs)))


def _chunk_runs(lengths: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Yield run and entry slices of about ``_CHUNK_ENTRIES`` entries, without splitting a run."""
    offsets = lengths_to_offsets(lengths)
    for runs in slice_by_size(lengths, _CHUNK_ENTRIES):
        yield runs, slice(offsets[runs.start], offsets[runs.stop])


def _scatter_add(
    run_values: np.ndarray,
    word_ids: np.ndarray,
    lengths: np.ndarray,
    n_words: int,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """For each word, sum the values of the runs that contain it, with optional ``weights``."""
    sums = np.zeros(n_words, np.float32)
    for runs, entries in _chunk_runs(lengths):
        values = run_values[runs].astype(np.float32).repeat(lengths[runs])
        np.add.at(
            sums,
            word_ids[entries],
            values if weights is None else values * weights[entries],
        )
    return sums


def _gather_sum(
    word_values: np.ndarray,
    word_ids: np.ndarray,
    lengths: np.ndarray,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Sum ``word_values`` over each run of ``word_ids``, with optional ``weights``."""
    sums = np.zeros(len(lengths))
    for runs, entries in _chunk_runs(lengths):
        values = word_values.take(word_ids[entries])
        weighted = values if weights is None else values * weights[entries]
        sums[runs] = _sum_by_run(weighted, lengths[runs])
    return sums


def _sum_by_run(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(lengths))
    sums[lengths > 0] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][lengths > 0]
    )
    return sums


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("sd,sd->s", left, right)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the two-class softmax from the difference between the class logits."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
