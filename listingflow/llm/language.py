"""Identify the languages of potentially multilingual documents (Lui, Lau and Baldwin, 2014).

Each word is assumed to come from one language, with a likelihood given by its character n-grams.
Expectation-maximisation estimates the proportion of each language in a document. Languages are then
selected greedily by descending proportion if they improve the likelihood by more than a penalty.

Text without spaces between words, such as Chinese, Japanese and Thai, is split into word-sized
pieces, so the evidence for a language grows with the amount of text regardless of script.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets
from listingflow.llm.words import (
    CHUNK_BYTES,
    TokenizedTexts,
    character_ngrams,
    split_words,
    chunk_texts,
)
from listingflow.session import register_pickle_by_value, limit_arrow_batch_size

register_pickle_by_value(__name__)

UNDETERMINED = "und"
# N-grams are counted in 2**18 hash buckets, so a model takes one megabyte per language.
MAX_LANGUAGES = 256

_BUCKET_BITS = 18
_NGRAM_SIZES = range(1, 5)
# Weight of the cross-language mean added to each language's n-gram probabilities.
_SMOOTHING = 0.01
# Lower bound on a word's likelihood in any language, relative to its most likely language.
_WORD_FLOOR = 1e-4
# A whitespace-delimited token is split further if it is too long or uses an unspaced script.
_MAX_WORD_LENGTH = 30
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)
_PIECE_LENGTH = 6
_EM_ITERATIONS = 8
_RESULT_SCHEMA = "lang_pred string, score double, languages map<string,double>"


class LanguageModel(NamedTuple):
    """Sorted language names and the per-language log probability of each n-gram bucket."""

    languages: list[str]
    log_probabilities: np.ndarray


class _Evidence(NamedTuple):
    """Counts and per-language likelihoods of the distinct words in each text."""

    likelihoods: np.ndarray
    counts: np.ndarray
    per_text: np.ndarray

    def of(self, text_mask: np.ndarray) -> "_Evidence":
        word_mask = np.repeat(text_mask, self.per_text)
        return _Evidence(
            self.likelihoods[:, word_mask],
            self.counts[word_mask],
            self.per_text[text_mask],
        )

    def total(self, word_values: np.ndarray | int) -> np.ndarray:
        return np.add.reduceat(
            word_values * self.counts, lengths_to_offsets(self.per_text)[:-1], axis=-1
        )


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train a model from n-gram counts per ``lang``, ignoring rows where it is null.

    Duplicate rows each count. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    limit_arrow_batch_size(documents.sparkSession)
    labelled = documents.where("lang IS NOT NULL")
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages.")
    texts = labelled.select("lang", F.make_valid_utf8("text").alias("text"))
    partial_counts = texts.mapInArrow(
        _count_ngrams, "lang string, slot int, count bigint"
    )
    counts = partial_counts.groupBy("lang", "slot").agg(F.sum("count").alias("count"))
    counts_by_language = counts.groupBy("lang").agg(
        F.collect_list(F.struct("slot", "count")).alias("counts")
    )
    table = counts_by_language.toArrow().sort_by("lang")

    probs = np.zeros((len(table), 1 << _BUCKET_BITS), np.float32)
    for language_probs, entries in zip(probs, table["counts"]):
        buckets, bucket_counts = (
            field.to_numpy() for field in entries.values.flatten()
        )
        language_probs[buckets] = bucket_counts / bucket_counts.sum()
    probs += _SMOOTHING * probs.sum(axis=0) / max(len(probs), 1) + 1e-12
    return LanguageModel(table["lang"].to_pylist(), np.log(probs))


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty: float = 12
) -> DataFrame:
    """Add language predictions based only on the full ``text`` of each row.

    ``languages`` maps each selected language to its proportion of the words. ``lang_pred`` has the
    largest proportion, with ties broken by name. ``score`` is that proportion times the probability
    that no other single language fits the text better. Existing columns with these names are
    replaced. Each additional language must improve the log likelihood by more than ``penalty`` plus
    half the log word count.

    If the text is null or has no letters, or the model has no languages, the result is ``und``
    with a score of 0 and no languages.
    """
    limit_arrow_batch_size(documents.sparkSession)
    chunk_bytes = 4 * CHUNK_BYTES // max(len(model.languages), 4)

    def predict_batch(texts: pa.Array) -> pa.Array:
        predictions = [
            _predict_languages(texts[chunk], model, penalty)
            for chunk in chunk_texts(texts, chunk_bytes)
        ]
        return pa.concat_arrays(predictions)

    result = F.arrow_udf(predict_batch, _RESULT_SCHEMA)(F.make_valid_utf8("text"))
    new_columns = {name: result[name] for name in ("lang_pred", "score", "languages")}
    return documents.withColumns(new_columns)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words, breaking long or unspaced tokens into pieces without truncation."""
    words = split_words(texts)
    vocabulary = words.vocabulary
    too_long = pc.greater(pc.utf8_length(vocabulary), _MAX_WORD_LENGTH)
    needs_split = pc.or_(
        too_long, pc.match_substring_regex(vocabulary, _UNSPACED_SCRIPT_PATTERN)
    )
    if not needs_split.true_count:
        return words
    segmented = pc.replace_substring_regex(
        vocabulary.filter(needs_split), f".{{{_PIECE_LENGTH}}}", r"\0 "
    )
    pieces = split_words(pc.replace_with_mask(vocabulary, needs_split, segmented))
    piece_counts = pieces.per_text[words.codes]
    codes = pieces.codes[
        concat_ranges(lengths_to_offsets(pieces.per_text)[words.codes], piece_counts)
    ]
    return TokenizedTexts(
        pieces.vocabulary,
        codes,
        np.diff(lengths_to_offsets(piece_counts)[lengths_to_offsets(words.per_text)]),
    )


def _iter_ngram_buckets(
    vocabulary: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for codes, hashes in character_ngrams(vocabulary, _NGRAM_SIZES, str.isalpha):
        yield codes, (hashes >> 64 - _BUCKET_BITS).view(np.int64)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the n-grams in a partition, emitting at most one row per language and bucket."""
    counts_by_language = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS))
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = counts_by_language[language]
            for chunk in chunk_texts(texts):
                words = _tokenize(texts[chunk])
                word_counts = np.bincount(words.codes).astype(float)
                for codes, buckets in _iter_ngram_buckets(words.vocabulary):
                    counts += np.bincount(buckets, word_counts[codes], len(counts))
    for language, counts in counts_by_language.items():
        buckets = np.flatnonzero(counts).astype(np.int32)
        columns = [
            pa.repeat(language, len(buckets)),
            buckets,
            counts[buckets].astype(np.int64),
        ]
        yield pa.record_batch(columns, ["lang", "slot", "count"])


def _predict_languages(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> pa.StructArray:
    labels = pa.array([*model.languages, UNDETERMINED])
    proportions = np.zeros((len(texts), len(model.languages)))
    top_language = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    text_indices, evidence = _compute_word_evidence(texts, model)
    if len(text_indices) and model.languages:
        proportions[text_indices] = _select_languages(evidence, penalty).T
        top_language[text_indices] = proportions[text_indices].argmax(axis=1)
        monolingual_loglik = evidence.total(np.log(evidence.likelihoods)).astype(float)
        odds = np.exp(monolingual_loglik - monolingual_loglik.max(axis=0))
        confidence = odds[
            top_language[text_indices], np.arange(len(text_indices))
        ] / odds.sum(axis=0)
        scores[text_indices] = proportions[text_indices].max(axis=1) * confidence

    rows, language_indices = np.nonzero(proportions)
    offsets = pa.array(
        lengths_to_offsets(np.count_nonzero(proportions, axis=1)), pa.int32()
    )
    languages = pa.MapArray.from_arrays(
        offsets, labels.take(language_indices), proportions[rows, language_indices]
    )
    columns = [labels.take(top_language), pa.array(scores), languages]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "languages"])


def _compute_word_evidence(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, _Evidence]:
    """Return text indices and word evidence, skipping texts and words that contain no letters."""
    words = _tokenize(texts)
    loglik = np.zeros((len(model.languages), len(words.vocabulary)))
    has_letter = np.zeros(len(words.vocabulary), bool)
    for codes, buckets in _iter_ngram_buckets(words.vocabulary):
        has_letter[codes] = True
        for language_loglik, log_probs in zip(loglik, model.log_probabilities):
            language_loglik += np.bincount(
                codes, log_probs[buckets], len(language_loglik)
            )
    # N-grams of different sizes overlap, so average their log likelihoods instead of summing them.
    loglik = (loglik - loglik.max(axis=0, initial=-np.inf)) / len(_NGRAM_SIZES)
    likelihoods = (np.exp(loglik) + _WORD_FLOOR).astype(np.float32)

    text_indices, word_codes, counts = words.bags()
    text_indices, counts, word_codes = (
        values[has_letter[word_codes]] for values in (text_indices, counts, word_codes)
    )
    offsets = find_run_offsets(text_indices)
    evidence = _Evidence(
        likelihoods.take(word_codes, axis=1),
        counts.astype(np.float32),
        np.diff(offsets),
    )
    return text_indices[offsets[:-1]], evidence


def _select_languages(evidence: _Evidence, penalty: float) -> np.ndarray:
    """Select languages by penalised log likelihood and return proportions by language and text."""
    all_languages = np.ones((len(evidence.likelihoods), len(evidence.per_text)), bool)
    unconstrained_proportions, max_loglik = _fit_language_mixture(
        evidence, all_languages
    )
    ranks = np.argsort(
        np.argsort(-unconstrained_proportions, axis=0, kind="stable"), axis=0
    )
    proportions, loglik = _fit_language_mixture(evidence, ranks == 0, iterations=0)
    min_gain = penalty + 0.5 * np.log(evidence.total(1))
    for rank in range(1, len(ranks)):
        # The fit with all languages is an upper bound, so most texts are decided immediately.
        can_improve = max_loglik - loglik > min_gain
        if not can_improve.any():
            break
        trial_languages = ((proportions > 0) | (ranks == rank))[:, can_improve]
        trial_proportions, trial_loglik = _fit_language_mixture(
            evidence.of(can_improve), trial_languages
        )
        improved = trial_loglik - loglik[can_improve] > min_gain[can_improve]
        text_indices = np.flatnonzero(can_improve)[improved]
        proportions[:, text_indices], loglik[text_indices] = (
            trial_proportions[:, improved],
            trial_loglik[improved],
        )
    return proportions


def _fit_language_mixture(
    evidence: _Evidence, allowed_languages: np.ndarray, iterations: int = _EM_ITERATIONS
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each text's allowed languages and return the proportions and log likelihood."""
    proportions = (allowed_languages / allowed_languages.sum(axis=0)).astype(np.float32)
    joint = np.repeat(proportions, evidence.per_text, axis=1) * evidence.likelihoods
    for _ in range(iterations):
        joint /= joint.sum(axis=0)
        proportions = evidence.total(joint)
        proportions /= proportions.sum(axis=0)
        # Flush to zero: proportions this small never recover, and subnormal floats are slow.
        proportions[proportions < 1e-12] = 0
        joint = np.repeat(proportions, evidence.per_text, axis=1) * evidence.likelihoods
    return proportions, evidence.total(np.log(joint.sum(axis=0)))
