"""Language identification for documents that may mix several languages.

Each language is modelled as a distribution over the byte n-grams of its words, counted over all labelled documents. A
document is a mixture of languages. Expectation-maximisation (EM) estimates the mixture weights, and a language is
added only if it raises the likelihood by more than a penalty (after Lui, Lau and Baldwin, 2014). Likelihoods only
compare the trained languages with each other, so the model also records which scripts they use.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, when

from batchwell.llm.texts import (
    NON_ASCII,
    TEXT_BATCH_BYTES,
    TokenizedBatch,
    limit_arrow_batch_size,
    sizes_to_offsets,
    split_words,
    slice_texts_by_bytes,
    select_key_and_text,
    to_utf8_buffer,
)
from batchwell.scratch import materialize, release_materialized

UNDETERMINED = "und"
LANGUAGE_PENALTY = 3.0
MIN_SCORE = 0.3

_ALPHABET = ascii_lowercase.encode() + NON_ASCII
_MAX_NGRAM_LENGTH = 5
_BUCKET_BITS = 18
_MAX_MODEL_CELLS = 1 << 23
_BACKGROUND_SHARE = 0.001
_MAX_LANGUAGES_IN_MEMORY = 16
_TOLERANCE = 1e-3
# A character's UTF-8 lead byte is a proxy for its script. Latin spans several bytes; marks and symbols have no script.
_SCRIPTS, _NO_SCRIPT, _LATIN = 256, 0, 1
_SCRIPT_BY_BYTE = np.arange(_SCRIPTS, dtype=np.uint8)
_SCRIPT_BY_BYTE[:0xCC] = _LATIN
_SCRIPT_BY_BYTE[[0x20, *range(0x80, 0xC3), 0xCC, 0xCD, 0xE2, *range(0xEE, 0x100)]] = (
    _NO_SCRIPT
)
_MIN_SCRIPT_SHARE = 0.001
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_RESULT_TYPE = (
    "lang string, score double, shares array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and log probabilities of each n-gram hash bucket.

    ``foreign_scripts`` is a mask of the scripts that account for at most 0.1% of the letters in every language.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_grams: np.ndarray
    foreign_scripts: np.ndarray


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Train on the ``text`` of every row with a non-null ``lang``. Null texts and texts without letters are ignored.

    N-grams are hashed into buckets. The bucket count shrinks as the number of languages grows, which caps the model
    at about eight million parameters.
    """
    labelled_df = select_key_and_text(docs, "lang", "string").dropna()
    partial_counts_df = labelled_df.mapInArrow(
        _count_partition_ngrams, "lang string, bucket int, grams long, docs long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("lang", "bucket").agg(
            *(F.sum(n).alias(n) for n in ("grams", "docs"))
        )
    )
    language_rows = sorted(counts_df.groupBy("lang").agg(F.sum("docs")).collect())
    languages = [row[0] for row in language_rows]
    doc_counts = np.array([row[1] for row in language_rows], float)
    num_buckets = min(
        1 << _BUCKET_BITS, max(1, _MAX_MODEL_CELLS >> len(languages).bit_length())
    )
    model_bucket = when(col("bucket") >= 0, col("bucket") % num_buckets).otherwise(
        col("bucket")
    )
    bucket_counts = (
        counts_df.groupBy("lang", model_bucket.alias("bucket"))
        .agg(F.sum("grams").alias("grams"))
        .toArrow()
    )
    release_materialized(counts_df)

    count_matrix = np.zeros((len(languages), _SCRIPTS + num_buckets), np.float32)
    language_indices = pc.index_in(
        bucket_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    count_matrix[language_indices, _SCRIPTS + bucket_counts["bucket"].to_numpy()] = (
        bucket_counts["grams"].to_numpy()
    )
    letter_counts, ngram_counts = np.hsplit(count_matrix, [_SCRIPTS])
    # Smooth towards a shared background distribution so unseen n-grams do not favour the language with the least text.
    background = (ngram_counts.sum(axis=0) + 1) / (ngram_counts.sum() + num_buckets)
    smoothed = (1 - _BACKGROUND_SHARE) * ngram_counts / ngram_counts.sum(
        axis=1, keepdims=True
    ) + _BACKGROUND_SHARE * background
    return LanguageModel(
        languages,
        np.log(doc_counts / doc_counts.sum()),
        np.log(smoothed),
        _find_foreign_scripts(letter_counts),
    )


def detect_language(
    text: Column, model: LanguageModel, penalty: float = LANGUAGE_PENALTY
) -> Column:
    """Return a struct of the primary ``lang``, a ``score`` from 0 to 1, and the ``shares`` of all detected languages.

    The score is the primary language's share of the words, discounted by the probability that the correct language is
    outside the selected set, and by the fraction of letters in scripts that no trained language uses. Each additional
    language must raise the log likelihood by ``penalty`` times the log of the word count. Ties go to the language
    that sorts first. The result is ``und`` with score 0 and no shares if the text is null or has no letters, or if
    the model has no languages.
    """
    spark = SparkSession.active()
    limit_arrow_batch_size(spark)
    broadcast_model = spark.sparkContext.broadcast(vars(model))

    @arrow_udf(_RESULT_TYPE)
    def detect_language_udf(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        slices = slice_texts_by_bytes(
            texts, 4 * TEXT_BATCH_BYTES // max(8, len(local_model.languages))
        )
        return pa.concat_arrays(
            [
                _detect_language_batch(texts[batch_slice], local_model, penalty)
                for batch_slice in slices
            ]
        )

    return detect_language_udf(make_valid_utf8(text.cast("string")))


def is_confident_detection(detection: Column, min_score: float = MIN_SCORE) -> Column:
    """Return whether a :func:`detect_language` result identifies a language with a score of at least ``min_score``."""
    return (detection["lang"] != UNDETERMINED) & (detection["score"] >= min_score)


def fit_mixture_weights(
    likelihoods: np.ndarray, word_counts: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on a batch of documents and return their mixture weights and log likelihoods.

    ``likelihoods`` has a row per language and a column per word, ``word_counts`` holds each document's length, and
    ``language_mask`` marks its candidate languages. Convergence is checked per document, so results do not depend on
    the rest of the batch.
    """
    weights = (language_mask / language_mask.sum(axis=0)).astype(np.float32)
    log_likelihood = np.zeros(len(word_counts))
    active_docs = np.arange(len(word_counts))
    while len(active_docs):
        starts = sizes_to_offsets(word_counts)[:-1]
        joint = likelihoods * np.repeat(weights[:, active_docs], word_counts, axis=1)
        marginal = joint.sum(axis=0)
        joint /= marginal
        new_weights = np.add.reduceat(joint, starts, axis=1) / word_counts
        log_likelihood[active_docs] = np.add.reduceat(
            np.log(marginal), starts, dtype=float
        )
        unconverged = (
            np.abs(new_weights - weights[:, active_docs]).max(axis=0) > _TOLERANCE
        )
        weights[:, active_docs] = new_weights
        if not unconverged.all():
            likelihoods = likelihoods.compress(
                np.repeat(unconverged, word_counts), axis=1
            )
            active_docs = active_docs[unconverged]
            word_counts = word_counts[unconverged]
    return weights, log_likelihood


def select_languages(
    likelihoods: np.ndarray,
    word_counts: np.ndarray,
    initial_language: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Select each document's set of languages by penalised likelihood and return its mixture weights.

    The candidates are ``initial_language`` alone, then the top k languages of the unconstrained mixture for k = 2, 3
    and so on. That mixture's likelihood is an upper bound, so the search stops once the penalty exceeds the possible
    gain.
    """
    num_languages = len(likelihoods)
    best_weights = (np.arange(num_languages)[:, None] == initial_language).astype(
        np.float32
    )
    initial_likelihoods = likelihoods[
        np.repeat(initial_language, word_counts), np.arange(likelihoods.shape[1])
    ]
    best_score = np.add.reduceat(
        np.log(initial_likelihoods), sizes_to_offsets(word_counts)[:-1], dtype=float
    )
    unconstrained_weights, upper_bound = fit_mixture_weights(
        likelihoods, word_counts, np.ones_like(best_weights)
    )
    ranks = np.argsort(
        np.argsort(-unconstrained_weights, axis=0, kind="stable"), axis=0
    )
    for top_k in range(2, num_languages + 1):
        total_penalty = penalty * (top_k - 1) * np.log1p(word_counts)
        can_improve = upper_bound - total_penalty > best_score
        if not can_improve.any():
            break
        active_likelihoods = likelihoods.compress(
            np.repeat(can_improve, word_counts), axis=1
        )
        weights, score = fit_mixture_weights(
            active_likelihoods, word_counts[can_improve], ranks[:, can_improve] < top_k
        )
        score -= total_penalty[can_improve]
        best_weights[:, can_improve] = np.where(
            score > best_score[can_improve], weights, best_weights[:, can_improve]
        )
        best_score[can_improve] = np.maximum(score, best_score[can_improve])
    return best_weights


def _tokenize_words(texts: pa.Array) -> TokenizedBatch:
    """Split texts into lower-case words padded with a space at each end, dropping words that have no letters."""
    vocabulary, codes, offsets = split_words(texts, _ALPHABET)
    has_letter = pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )[codes]
    padded = pc.binary_join_element_wise("", pc.utf8_lower(vocabulary), "", " ")
    return TokenizedBatch(
        padded, codes[has_letter], sizes_to_offsets(has_letter)[offsets]
    )


def _grams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word indices and hash buckets of all byte n-grams, one pair of arrays per n-gram length."""
    data, offsets = to_utf8_buffer(vocabulary)
    byte_values = np.frombuffer(data, np.uint8)
    word_indices = np.repeat(
        np.arange(len(vocabulary), dtype=np.int32), np.diff(offsets)
    )
    hashes = np.ones(len(byte_values) + 1, np.uint32)
    for shift in range(min(_MAX_NGRAM_LENGTH, len(byte_values))):
        hashes = (hashes[:-1] + byte_values[shift:]) * _NGRAM_HASH_MULTIPLIER
        within_word = word_indices[shift:] == word_indices[: len(hashes)]
        yield word_indices[shift:][within_word], hashes[
            within_word
        ] >> 32 - _BUCKET_BITS


def _get_byte_scripts(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the script id of each byte in the vocabulary, and the byte offsets of the words."""
    data, offsets = to_utf8_buffer(vocabulary)
    return _SCRIPT_BY_BYTE[np.frombuffer(data, np.uint8)], offsets


def _find_foreign_scripts(letter_counts: np.ndarray) -> np.ndarray:
    """Return a mask of the scripts that no language uses, given letter counts by language and script."""
    is_script = np.arange(_SCRIPTS) != _NO_SCRIPT
    is_used = letter_counts > _MIN_SCRIPT_SHARE * letter_counts[:, is_script].sum(
        axis=1, keepdims=True
    )
    return is_script & ~is_used.any(axis=0)


def _count_letters(vocabulary: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return two rows of per-word counts: letters in a foreign script, and letters in any script."""
    scripts, offsets = _get_byte_scripts(vocabulary)
    masks = np.stack([model.foreign_scripts[scripts], scripts != _NO_SCRIPT])
    return np.add.reduceat(masks, offsets[:-1], axis=1, dtype=np.int32)


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language and bucket, flushing the least recently used language to bound memory."""
    counts_by_lang: dict[str, _LanguageCounts] = {}
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            counts_by_lang[lang] = counts_by_lang.pop(lang, None) or _LanguageCounts(
                lang
            )
            counts_by_lang[lang].add(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            if len(counts_by_lang) > _MAX_LANGUAGES_IN_MEMORY:
                yield counts_by_lang.pop(next(iter(counts_by_lang))).rows()
    yield from (counts.rows() for counts in counts_by_lang.values())


class _LanguageCounts:
    """Accumulates the document, per-script letter and n-gram counts of one language."""

    def __init__(self, lang: str):
        self._lang, self._docs = lang, 0
        self._letters = np.zeros(_SCRIPTS)
        self._grams = np.zeros(1 << _BUCKET_BITS)

    def add(self, texts: pa.Array) -> None:
        for batch_slice in slice_texts_by_bytes(texts, TEXT_BATCH_BYTES):
            words = _tokenize_words(texts[batch_slice])
            self._docs += np.count_nonzero(np.diff(words.bounds))
            word_frequencies = np.bincount(words.codes, minlength=len(words.vocabulary))
            scripts, offsets = _get_byte_scripts(words.vocabulary)
            self._letters += np.bincount(
                scripts, np.repeat(word_frequencies, np.diff(offsets)), _SCRIPTS
            )
            for word_indices, buckets in _grams(words.vocabulary):
                self._grams += np.bincount(
                    buckets, word_frequencies[word_indices], len(self._grams)
                )

    def rows(self) -> pa.RecordBatch:
        """Return a row per non-empty bucket. Scripts use negative buckets; the first row holds the document count."""
        all_counts = np.concatenate([self._letters, self._grams])
        nonzero = np.flatnonzero(all_counts).astype(np.int32)
        count_columns = {
            "grams": all_counts[nonzero].astype(np.int64),
            "docs": (np.arange(len(nonzero)) == 0) * self._docs,
        }
        return pa.record_batch(
            {
                "lang": pa.repeat(self._lang, len(nonzero)),
                "bucket": nonzero - _SCRIPTS,
                **count_columns,
            }
        )


def _compute_word_likelihoods(vocabulary: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return each word's likelihood under each language, relative to the word's most likely language."""
    log_probs = np.zeros((len(model.languages), len(vocabulary)))
    for word_indices, buckets in _grams(vocabulary):
        buckets = (buckets % model.log_grams.shape[1]).astype(np.intp)
        for word_log_probs, ngram_log_probs in zip(log_probs, model.log_grams):
            word_log_probs += np.bincount(
                word_indices, ngram_log_probs[buckets], len(vocabulary)
            )
    # Average over n-gram lengths, since they cover the same bytes. Clip so that no single word rules out a language.
    return np.exp(
        ((log_probs - log_probs.max(axis=0)) / _MAX_NGRAM_LENGTH).clip(min=-20)
    ).astype(np.float32)


def _detect_language_batch(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> pa.StructArray:
    words = _tokenize_words(texts)
    num_languages = len(model.languages)
    primary = np.full(len(texts), num_languages)
    scores = np.zeros(len(texts))
    shares = np.zeros((len(texts), num_languages))
    nonempty_docs = np.flatnonzero(np.diff(words.bounds))
    if num_languages and len(nonempty_docs):
        num_foreign, num_letters = letter_counts = _count_letters(
            words.vocabulary, model
        )
        # Give words in a foreign script a uniform likelihood, since their n-gram matches are only hash collisions.
        likelihoods = np.where(
            2 * num_foreign > num_letters,
            1,
            _compute_word_likelihoods(words.vocabulary, model),
        )
        likelihoods = likelihoods.take(words.codes, axis=1)
        num_foreign, num_letters = np.add.reduceat(
            letter_counts.take(words.codes, axis=1), words.bounds[nonempty_docs], axis=1
        )
        log_joint = (
            np.add.reduceat(np.log(likelihoods), words.bounds[nonempty_docs], axis=1)
            + model.log_priors[:, None]
        )
        weights = select_languages(
            likelihoods,
            np.diff(words.bounds)[nonempty_docs],
            log_joint.argmax(axis=0),
            penalty,
        )
        odds = np.exp(log_joint - log_joint.max(axis=0))
        confidence = (
            (odds * (weights > 0)).sum(axis=0)
            / odds.sum(axis=0)
            * (1 - num_foreign / num_letters.clip(min=1))
        )
        primary[nonempty_docs], scores[nonempty_docs], shares[nonempty_docs] = (
            weights.argmax(axis=0),
            weights.max(axis=0) * confidence,
            weights.T,
        )
    labels = pa.array([*model.languages, UNDETERMINED])
    entries = pa.StructArray.from_arrays(
        [labels.take(np.nonzero(shares)[1]), shares[shares > 0]], ["lang", "share"]
    )
    share_lists = pa.ListArray.from_arrays(
        sizes_to_offsets(np.count_nonzero(shares, axis=1)).astype(np.int32), entries
    )
    return pa.StructArray.from_arrays(
        [labels.take(primary), scores.clip(0, 1), share_lists],
        ["lang", "score", "shares"],
    )
