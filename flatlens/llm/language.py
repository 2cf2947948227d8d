"""Word-level language identification with a linear-chain conditional random field (CRF).

Emission scores come from a word's prefixes, suffixes, character n-grams and lexicon entries. Learned transitions score
language switches between adjacent words, and forward-backward computes each word's posterior. Labels are per document,
so code-switched training sequences are synthesized by concatenating spans from different documents.
"""

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flatlens.llm.arrays import (
    lookup_sorted,
    list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    struct_array,
)
from flatlens.llm.columns import BLOCK_BYTES, map_texts, with_struct_fields
from flatlens.llm.training import SEED, Adam, Examples, sample_examples
from flatlens.llm.words import SubwordHasher, tokenize_lowercase

UNDETERMINED = "und"
_FEATURE_HASH_BITS = 16
_AFFIX_LENGTHS = (3, 4)
_NGRAM_LENGTHS = (2, 3)
_LEXICON_SIZE = 2000
# Longer runs of letters are not natural language, and their n-grams would dominate a batch.
_MAX_TRAINING_WORD_LENGTH = 200
_TRAINING_STEPS = 150
_BATCH_SEQUENCES = 48
_SPANS_PER_SEQUENCE = 3
_MEAN_SPAN_WORDS = 12
_LEARNING_RATE = 0.1
# Clipping transition scores to this magnitude prevents messages from overflowing between rescalings.
_MAX_TRANSITION = 8.0
_RESCALE_EVERY = 16
_RESULT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<lang: string, first_word: long, n_words: long>>"


class LanguageModel(NamedTuple):
    """A sorted lexicon of word hashes for each language, and CRF weights with one column per language."""

    languages: list[str]
    lexicons: list[np.ndarray]
    weights: np.ndarray
    transitions: np.ndarray


def fit_language_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 2000,
    max_bytes: int = 8 << 20,
) -> LanguageModel:
    """Fit a model to ``labels`` (``doc_id``, language ``label``), sampling up to ``max_examples`` and ``max_bytes``."""
    return train(sample_examples(documents, labels, max_examples, max_bytes))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_spans``, ``lang_pred`` and ``score``, the expected fraction of words in the predicted language.

    Words are runs of letters, indexed from 0, and a span is a run of words with the same most likely language. Null
    texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages. Ties are
    broken by language name. Each row is classified independently, using only its full text.
    """
    block_bytes = BLOCK_BYTES // max(1, len(model.languages) // 4)
    return with_struct_fields(
        documents,
        map_texts(
            partial(_identify_block, model), _RESULT_SCHEMA, block_bytes=block_bytes
        ),
    )


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's posterior and its unnormalized forward and backward messages, which both include its emission.

    Words are reordered by position, longest sequence first, so that one matrix product advances all sequences.
    """
    lengths = np.diff(offsets)
    sequence_ids = offsets_to_segment_ids(offsets)
    step_offsets = sizes_to_offsets(len(lengths) - np.cumsum(np.bincount(lengths))[:-1])
    packed_idx = (
        step_offsets[np.arange(len(sequence_ids)) - offsets[sequence_ids]]
        + np.argsort(np.argsort(-lengths))[sequence_ids]
    )
    exp_emissions = np.empty_like(emissions)
    exp_transitions = np.exp(transitions)
    exp_emissions[packed_idx] = np.exp(
        np.maximum(emissions - emissions.max(1, keepdims=True), -100)
    )
    forward = exp_emissions.copy()
    backward = exp_emissions.copy()
    boundaries = step_offsets.tolist()
    forward_steps = [
        (prev_start, start, stop - start)
        for prev_start, (start, stop) in zip(boundaries, pairwise(boundaries[1:]))
    ]
    backward_steps = [
        (start, prev_start, count)
        for prev_start, start, count in reversed(forward_steps)
    ]
    for messages, matrix, steps in (
        (forward, exp_transitions, forward_steps),
        (backward, exp_transitions.T.copy(), backward_steps),
    ):
        for step, (source, target, count) in enumerate(steps):
            incoming = messages[source : source + count].dot(matrix)
            if step % _RESCALE_EVERY == 0:
                incoming /= incoming.sum(1, keepdims=True)
            messages[target : target + count] *= incoming
    posteriors = forward * backward / exp_emissions
    return (
        (posteriors / posteriors.sum(1, keepdims=True)).take(packed_idx, 0),
        forward.take(packed_idx, 0),
        backward.take(packed_idx, 0),
    )


def train(examples: Examples) -> LanguageModel:
    """Maximize the conditional likelihood of synthetic sequences, using AdaGrad for the sparse word features."""
    words = tokenize_lowercase(examples.texts, "L")
    has_valid_length = (
        pc.utf8_length(words.vocabulary).to_numpy() <= _MAX_TRAINING_WORD_LENGTH
    )[words.ids]
    words = words._replace(
        ids=words.ids[has_valid_length],
        offsets=sizes_to_offsets(has_valid_length)[words.offsets],
    )
    text_lengths = np.diff(words.offsets)
    nonempty_idx = np.flatnonzero(text_lengths)
    languages, text_labels = np.unique(
        examples.labels[nonempty_idx], return_inverse=True
    )
    word_labels = np.repeat(text_labels, text_lengths[nonempty_idx])
    word_hashes = SubwordHasher(words.vocabulary).whole()
    num_languages = len(languages)
    lexicons = []
    for language in range(num_languages):
        word_counts = np.bincount(words.ids[word_labels == language])
        lexicons.append(
            np.sort(
                word_hashes[
                    np.argsort(-word_counts, kind="stable")[
                        : min(_LEXICON_SIZE, (word_counts > 1).sum())
                    ]
                ]
            )
        )
    weights = np.zeros(
        (2**_FEATURE_HASH_BITS + num_languages, num_languages), np.float32
    )
    transitions = np.zeros((num_languages, num_languages))
    model = LanguageModel(languages.tolist(), lexicons, weights, transitions)

    rng = np.random.default_rng(SEED)
    squared_gradient_sums = np.ones_like(weights)
    optimizer = Adam([transitions])
    for _ in range(_TRAINING_STEPS if num_languages > 1 else 0):
        text_idx = rng.choice(nonempty_idx, _BATCH_SEQUENCES * _SPANS_PER_SEQUENCE)
        span_lengths = np.minimum(
            rng.geometric(1 / _MEAN_SPAN_WORDS, len(text_idx)), text_lengths[text_idx]
        )
        positions = concat_ranges(
            words.offsets[text_idx]
            + rng.integers(text_lengths[text_idx] - span_lengths + 1),
            span_lengths,
        )
        offsets = sizes_to_offsets(span_lengths)[::_SPANS_PER_SEQUENCE]
        one_hot_labels = np.eye(num_languages)[word_labels[positions]]
        word_idx, feature_idx = _extract_features(
            model, words.vocabulary.take(words.ids[positions])
        )
        posteriors, forward, backward = forward_backward(
            _sum_rows_by_group(weights, feature_idx, word_idx, len(positions)),
            transitions,
            offsets,
        )

        active_features, inverse_idx = np.unique(feature_idx, return_inverse=True)
        gradients = _sum_rows_by_group(
            posteriors - one_hot_labels, word_idx, inverse_idx, len(active_features)
        )
        squared_gradient_sums[active_features] += gradients**2
        weights[active_features] -= (
            _LEARNING_RATE * gradients / np.sqrt(squared_gradient_sums[active_features])
        )

        next_idx = np.setdiff1d(np.arange(len(positions)), offsets)
        exp_transitions = np.exp(transitions)
        scaled_forward = forward[next_idx - 1] / (
            forward[next_idx - 1] @ exp_transitions * backward[next_idx]
        ).sum(1, keepdims=True)
        optimizer.step(
            [
                exp_transitions * (scaled_forward.T @ backward[next_idx])
                - one_hot_labels[next_idx - 1].T @ one_hot_labels[next_idx]
            ],
            _LEARNING_RATE,
        )
        np.clip(transitions, -_MAX_TRANSITION, _MAX_TRANSITION, out=transitions)
    return model


def _extract_features(
    model: LanguageModel, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and weight row index of each active feature. The n-grams cover the shorter affixes."""
    hasher = SubwordHasher(vocabulary)
    all_word_idx = np.arange(len(vocabulary))
    affixes = [
        (all_word_idx, hash_affixes(length))
        for hash_affixes in (hasher.prefixes, hasher.suffixes)
        for length in _AFFIX_LENGTHS
    ]
    hashed_features = [*affixes, *map(hasher.ngrams, _NGRAM_LENGTHS)]
    features = [
        (word_idx, (hashes >> np.uint64(64 - _FEATURE_HASH_BITS)).view(np.int64))
        for word_idx, hashes in hashed_features
    ]
    word_hashes = hasher.whole()
    for feature_idx, lexicon in enumerate(model.lexicons, 2**_FEATURE_HASH_BITS):
        lexicon_hits = np.flatnonzero(lookup_sorted(lexicon, word_hashes) >= 0)
        features.append((lexicon_hits, np.full(len(lexicon_hits), feature_idx)))
    return tuple(map(np.concatenate, zip(*features)))


def _sum_rows_by_group(
    matrix: np.ndarray, row_idx: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum ``matrix[row_idx]`` by ``group_ids``, returning ``num_groups`` rows."""
    return np.column_stack(
        [
            np.bincount(group_ids, column.take(row_idx), num_groups)
            for column in matrix.T
        ]
    ).astype(float)


def _identify_block(model: LanguageModel, texts: pa.Array) -> pa.Array:
    words = tokenize_lowercase(texts, "L" if model.languages else "")
    text_lengths = np.diff(words.offsets)
    text_idx = offsets_to_segment_ids(words.offsets)
    posteriors = np.zeros((0, 1))
    if len(text_idx):
        word_idx, feature_idx = _extract_features(model, words.vocabulary)
        emissions = _sum_rows_by_group(
            model.weights, feature_idx, word_idx, len(words.vocabulary)
        ).take(words.ids, 0)
        posteriors, _, _ = forward_backward(emissions, model.transitions, words.offsets)
    language_fractions = (
        _sum_rows_by_group(posteriors, np.arange(len(text_idx)), text_idx, len(texts))
        / np.maximum(text_lengths, 1)[:, None]
    )
    language_names = pa.array([*model.languages, UNDETERMINED])
    word_predictions = posteriors.argmax(1)
    span_starts = np.flatnonzero(
        np.diff(text_idx * len(language_names) + word_predictions, prepend=-1)
    )
    spans = struct_array(
        lang=language_names.take(word_predictions[span_starts]),
        first_word=span_starts - words.offsets[text_idx[span_starts]],
        n_words=np.diff(span_starts, append=len(text_idx)),
    )
    return struct_array(
        lang_pred=language_names.take(
            np.where(
                text_lengths > 0,
                language_fractions.round(9).argmax(1),
                len(model.languages),
            )
        ),
        score=language_fractions.max(1).round(9),
        lang_spans=list_array(spans, np.searchsorted(span_starts, words.offsets)),
    )
