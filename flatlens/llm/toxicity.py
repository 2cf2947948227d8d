"""A toxicity classifier that deobfuscates text before scoring it.

Toxic content makes a text toxic regardless of what surrounds it. The score is therefore a logistic regression on the
*presence* of cues (deobfuscated words and subword n-grams), with non-negative weights so that benign padding cannot
mask toxic content.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flatlens.concurrency import run_concurrently
from flatlens.llm.arrays import (
    lookup_sorted,
    list_array,
    list_offsets,
    offsets_to_segment_ids,
    struct_array,
)
from flatlens.llm.columns import map_texts, iter_text_blocks, with_struct_fields
from flatlens.llm.deobfuscation import fit_character_model, restore_tokens
from flatlens.llm.training import SEED, Adam, Examples, sample_examples, sigmoid
from flatlens.llm.words import SubwordHasher, tokenize_lowercase, concat_lists_per_text

_NGRAM_LENGTHS = (5, 8)
_MAX_CUES = 4000
# A cue must be at least this many times as frequent in toxic texts as in clean ones, and pass a G-test at the 1% level.
_MIN_LIFT = 5
_MIN_G_STATISTIC = 6.6
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.3
# Fraction of cues dropped at each step, so that no cue depends on others that co-occur with it in long texts.
_DROPOUT = 0.3


class ToxicityModel(NamedTuple):
    """The character model for deobfuscation, the sorted cue hashes, and the logistic regression parameters."""

    characters: np.ndarray
    cues: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 3000,
    max_bytes: int = 12 << 20,
) -> ToxicityModel:
    """Fit the character model on all documents, and learn cues from ``labels``.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic, otherwise 0). Cues are learned from a sample limited by
    ``max_examples`` and ``max_bytes``. If there are no toxic examples, every text scores close to 0.
    """
    character_model, examples = run_concurrently(
        documents.sparkSession,
        lambda: fit_character_model(documents),
        lambda: sample_examples(documents, labels, max_examples, max_bytes),
    )
    return train(character_model, examples)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``n_cues``, the number of distinct cues it contains.

    Null and empty texts have no cues and get the lowest score. Each row is scored independently on its full text.
    """
    return with_struct_fields(
        documents, map_texts(partial(_score, model), "score double, n_cues long")
    )


def train(character_model: np.ndarray, examples: Examples) -> ToxicityModel:
    """Select the cues and fit their weights. Cues with a lower G statistic are regularized more strongly."""
    is_toxic = examples.labels == 1
    if not is_toxic.any():
        return ToxicityModel(
            character_model, np.zeros(0, np.uint64), np.zeros(0), -10.0
        )
    blocks = [
        _extract_features(character_model, examples.texts[block])
        for block in iter_text_blocks(examples.texts)
    ]
    feature_counts, features = map(np.concatenate, zip(*blocks))
    text_idx = np.repeat(np.arange(len(feature_counts), dtype=np.int32), feature_counts)
    cues, g_statistics = _select_cues(
        features[is_toxic[text_idx]],
        features[~is_toxic[text_idx]],
        is_toxic.sum(),
        (~is_toxic).sum(),
    )
    cue_idx = lookup_sorted(cues, features)
    text_idx = text_idx[cue_idx >= 0]
    cue_idx = cue_idx[cue_idx >= 0]

    weights = np.zeros(len(cues))
    bias = np.zeros(1)
    penalties = (_MIN_G_STATISTIC / g_statistics) ** 2
    optimizer = Adam([weights, bias])
    rng = np.random.default_rng(SEED)
    for step in range(_TRAINING_STEPS):
        keep_mask = rng.random(len(cue_idx)) >= _DROPOUT
        errors = examples.weights * (
            sigmoid(
                np.bincount(text_idx, weights[cue_idx] * keep_mask, len(is_toxic))
                + bias
            )
            - is_toxic
        )
        gradients = np.bincount(
            cue_idx, errors[text_idx] * keep_mask, len(cues)
        ) + penalties * (1 + weights)
        optimizer.step(
            [gradients, errors.sum(keepdims=True)],
            _LEARNING_RATE * (1 - step / _TRAINING_STEPS),
        )
        np.maximum(weights, 0, out=weights)
    return ToxicityModel(
        character_model, cues[weights > 0], weights[weights > 0], bias.item()
    )


def _extract_features(
    character_model: np.ndarray,
    texts: pa.Array,
    allowed_hashes: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct words and n-grams in each deobfuscated text, and their hashes.

    If ``allowed_hashes`` is given, only those features are included.
    """
    tokens = restore_tokens(character_model, texts)
    words = tokenize_lowercase(tokens.vocabulary, "LM")
    hasher = SubwordHasher(words.vocabulary)
    word_range = np.arange(len(words.vocabulary) + 1)
    feature_groups = [
        (word_range[:-1], hasher.whole()),
        *map(hasher.ngrams, _NGRAM_LENGTHS),
    ]
    word_idx, hashes = map(np.concatenate, zip(*feature_groups))
    feature_hashes, feature_idx = (
        np.unique(hashes, return_inverse=True)
        if allowed_hashes is None
        else (allowed_hashes, lookup_sorted(allowed_hashes, hashes))
    )
    word_idx = word_idx[feature_idx >= 0]
    feature_idx = feature_idx[feature_idx >= 0]
    order = np.argsort(word_idx, kind="stable")
    features_by_text = concat_lists_per_text(
        concat_lists_per_text(
            list_array(
                feature_idx[order], np.searchsorted(word_idx[order], word_range)
            ),
            words,
        ),
        tokens,
    )
    pairs = np.sort(
        offsets_to_segment_ids(list_offsets(features_by_text)) << 32
        | features_by_text.flatten().to_numpy()
    )
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return (
        np.bincount(pairs >> 32, minlength=len(texts)),
        feature_hashes[pairs & 0xFFFFFFFF],
    )


def _select_cues(
    toxic_features: np.ndarray, clean_features: np.ndarray, n_toxic: int, n_clean: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that best separate toxic from clean texts, sorted by hash, and their G statistics."""
    features, toxic_counts = np.unique(toxic_features, return_counts=True)
    clean_features = np.sort(clean_features)
    clean_counts = np.searchsorted(clean_features, features, "right") - np.searchsorted(
        clean_features, features
    )
    is_candidate = (toxic_counts > 1) & (
        toxic_counts * n_clean >= _MIN_LIFT * clean_counts * n_toxic
    )
    features = features[is_candidate]
    toxic_counts = toxic_counts[is_candidate]
    clean_counts = clean_counts[is_candidate]

    def log_likelihood(successes: np.ndarray, trials: int) -> np.ndarray:
        return sum(
            count * np.log(np.maximum(count, 1) / max(trials, 1))
            for count in (successes, trials - successes)
        )

    unpooled_log_likelihood = log_likelihood(toxic_counts, n_toxic) + log_likelihood(
        clean_counts, n_clean
    )
    g_statistics = 2 * (
        unpooled_log_likelihood
        - log_likelihood(toxic_counts + clean_counts, n_toxic + n_clean)
    )
    top_indexes = np.sort(
        np.argsort(-g_statistics, kind="stable")[
            : min(_MAX_CUES, (g_statistics >= _MIN_G_STATISTIC).sum())
        ]
    )
    return features[top_indexes], g_statistics[top_indexes]


def _score(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    cue_counts, cues = _extract_features(model.characters, texts, model.cues)
    logits = np.bincount(
        np.repeat(np.arange(len(texts)), cue_counts),
        model.weights[lookup_sorted(model.cues, cues)],
        len(texts),
    )
    return struct_array(score=sigmoid(logits + model.bias), n_cues=cue_counts)
