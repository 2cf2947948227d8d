"""Document quality classifier using multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages, and only the bag is labeled. Passages are encoded and attention-pooled, and the pooled
vector is scored. This lets the model learn from the labels that one bad passage can determine a long document's score.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flatlens.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    struct_array,
)
from flatlens.llm.columns import map_texts, iter_text_blocks, with_struct_fields
from flatlens.llm.training import SEED, Adam, Examples, sample_examples, sigmoid
from flatlens.llm.words import (
    dictionary_encode_words,
    split_on_whitespace,
    to_utf8_bytes,
    hash_words,
)

PASSAGE_WORDS = 64
_WORD_BUCKETS = 128
_WORD_LENGTHS = 16
_NUM_FEATURES = 256 + _WORD_BUCKETS + _WORD_LENGTHS + 2
_HIDDEN_DIM = 32
_ATTENTION_DIM = 16
_TRAINING_STEPS = 400
_BATCH_DOCUMENTS = 48
_BATCH_PASSAGES = 1024
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-5


class QualityModel(NamedTuple):
    """Weights of the passage encoder, the gated attention layer and the output layer."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Activations(NamedTuple):
    """Forward pass outputs. ``pooled`` and ``scores`` have one row per document; the rest have one per passage."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 3000,
    max_bytes: int = 16 << 20,
) -> QualityModel:
    """Train on a sample of labeled documents, limited by ``max_examples`` and ``max_bytes``.

    ``labels`` has the columns ``doc_id`` and ``label`` (1 for good, 0 for bad). If no documents are labeled, every text
    containing words scores 0.5.
    """
    return train(sample_examples(documents, labels, max_examples, max_bytes))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (the probability that the text is good), ``n_passages`` and ``key_passage``.

    ``key_passage`` is the zero-based index of the passage with the highest attention weight. Text that is null or has
    no words scores 0. Each row is scored independently, using only its full text.
    """
    return with_struct_fields(
        documents,
        map_texts(
            partial(_score_block, model),
            "score double, n_passages long, key_passage long",
        ),
    )


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split into one or more passages of nearly equal length. Features are the square roots of the relative
    frequencies of each byte, word hash bucket and word length, and of consecutive and overall word repeats.
    """
    spans = split_on_whitespace(texts)
    text_offsets = to_utf8_bytes(texts)[1]
    words = dictionary_encode_words(spans)
    text_ids = offsets_to_segment_ids(spans.offsets)
    n_words = np.diff(spans.offsets)
    bag_sizes = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    bag_offsets = sizes_to_offsets(bag_sizes)
    n_passages = bag_sizes.sum()
    passage_ids = (
        bag_offsets[text_ids]
        + (np.arange(len(text_ids)) - spans.offsets[text_ids])
        * bag_sizes[text_ids]
        // n_words[text_ids]
    )
    words_per_passage = np.bincount(passage_ids, minlength=n_passages)
    byte_offsets = np.append(spans.starts, len(spans.data))[
        sizes_to_offsets(words_per_passage)
    ]
    byte_offsets[bag_offsets] = text_offsets

    def compute_frequencies(
        bin_ids: np.ndarray, n_bins: int, passage_sizes: np.ndarray
    ) -> np.ndarray:
        flat_indices = (
            np.repeat(np.arange(n_passages) * n_bins, passage_sizes) + bin_ids
        )
        histogram = np.bincount(flat_indices, minlength=n_passages * n_bins).reshape(
            n_passages, n_bins
        )
        return np.divide(
            histogram, np.maximum(passage_sizes, 1)[:, None], dtype=np.float32
        )

    def compute_repeat_rate(keys: np.ndarray) -> np.ndarray:
        return compute_frequencies(
            np.diff(keys, prepend=-1) == 0, 2, words_per_passage
        )[:, 1:]

    buckets = (hash_words(words.vocabulary)[0] % np.uint64(_WORD_BUCKETS)).astype(
        np.uint8
    )
    passage_word_keys = passage_ids * len(words.vocabulary) + words.ids
    features = [
        compute_frequencies(spans.data, 256, np.diff(byte_offsets)),
        compute_frequencies(buckets[words.ids], _WORD_BUCKETS, words_per_passage),
        compute_frequencies(
            np.minimum(spans.stops - spans.starts, _WORD_LENGTHS) - 1,
            _WORD_LENGTHS,
            words_per_passage,
        ),
        compute_repeat_rate(passage_word_keys),
        compute_repeat_rate(np.sort(passage_word_keys)),
    ]
    return np.sqrt(np.hstack(features)), bag_sizes


def forward(
    model: QualityModel, features: np.ndarray, bag_sizes: np.ndarray
) -> Activations:
    """Run the forward pass. ``bag_sizes`` gives the number of passages in each document."""
    starts = sizes_to_offsets(bag_sizes)[:-1]
    encoded = np.tanh(features @ model.encoder + model.encoder_bias)
    content = np.tanh(encoded @ model.content)
    gate = sigmoid(encoded @ model.gate)
    logits = (content * gate) @ model.attention
    attention = np.exp(
        logits - np.repeat(np.maximum.reduceat(logits, starts), bag_sizes)
    )
    attention /= np.repeat(np.add.reduceat(attention, starts), bag_sizes)
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    return Activations(
        encoded,
        content,
        gate,
        attention,
        pooled,
        sigmoid(pooled @ model.output + model.output_bias),
    )


def compute_gradients(
    model: QualityModel,
    features: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> QualityModel:
    """Compute the gradients of the weighted bag-level cross-entropy loss by backpropagation."""
    encoded, content, gate, attention, pooled, scores = forward(
        model, features, bag_sizes
    )
    errors = sample_weights * (scores - labels)
    passage_errors = np.repeat(errors, bag_sizes) * attention
    grad_logits = passage_errors * (
        (encoded - np.repeat(pooled, bag_sizes, 0)) @ model.output
    )
    grad_product = np.outer(grad_logits, model.attention)
    grad_content = grad_product * gate * (1 - content**2)
    grad_gate = grad_product * content * gate * (1 - gate)
    grad_encoded = (
        np.outer(passage_errors, model.output)
        + grad_content @ model.content.T
        + grad_gate @ model.gate.T
    )
    grad_preactivation = grad_encoded * (1 - encoded**2)
    return QualityModel(
        encoder=features.T @ grad_preactivation,
        encoder_bias=grad_preactivation.sum(0),
        content=encoded.T @ grad_content,
        gate=encoded.T @ grad_gate,
        attention=grad_logits @ (content * gate),
        output=errors @ pooled,
        output_bias=errors.sum(keepdims=True),
    )


def train(examples: Examples) -> QualityModel:
    """Jointly train the encoder, attention and output layers on mini-batches of documents."""
    rng = np.random.default_rng(SEED)
    model = QualityModel(
        encoder=rng.normal(0, 0.1, (_NUM_FEATURES, _HIDDEN_DIM)),
        encoder_bias=np.zeros(_HIDDEN_DIM),
        content=rng.normal(0, 0.3, (_HIDDEN_DIM, _ATTENTION_DIM)),
        gate=rng.normal(0, 0.3, (_HIDDEN_DIM, _ATTENTION_DIM)),
        attention=rng.normal(0, 0.3, _ATTENTION_DIM),
        output=np.zeros(_HIDDEN_DIM),
        output_bias=np.zeros(1),
    )
    if not len(examples.texts):
        return model
    blocks = (
        extract_passage_features(examples.texts[block])
        for block in iter_text_blocks(examples.texts)
    )
    features, bag_sizes = map(
        np.concatenate,
        zip(*((rows.astype(np.float16), sizes) for rows, sizes in blocks)),
    )
    bag_offsets = sizes_to_offsets(bag_sizes)
    optimizer = Adam(model)
    # Very long documents are sampled less often and fill a batch sooner, keeping the cost per step roughly constant.
    sampling_weights = 1 / np.maximum(bag_sizes, _BATCH_PASSAGES / _BATCH_DOCUMENTS)
    for step in range(_TRAINING_STEPS):
        batch = rng.choice(
            len(bag_sizes),
            _BATCH_DOCUMENTS,
            p=sampling_weights / sampling_weights.sum(),
        )
        batch = batch[sizes_to_offsets(bag_sizes[batch])[:-1] < _BATCH_PASSAGES]
        batch_features = features[
            concat_ranges(bag_offsets[batch], bag_sizes[batch])
        ].astype(float)
        grads = compute_gradients(
            model,
            batch_features,
            bag_sizes[batch],
            examples.labels[batch],
            examples.weights[batch] / len(batch),
        )
        optimizer.step(
            [grad + _WEIGHT_DECAY * param for grad, param in zip(grads, model)],
            _LEARNING_RATE * (1 - step / _TRAINING_STEPS),
        )
    return model


def _score_block(model: QualityModel, texts: pa.Array) -> pa.Array:
    features, bag_sizes = extract_passage_features(texts)
    activations = forward(model, features, bag_sizes)
    bag_offsets = sizes_to_offsets(bag_sizes)
    attention_order = np.lexsort(
        (-activations.attention, offsets_to_segment_ids(bag_offsets))
    )
    # Round the scores because the low-order bits of a matrix product depend on the other rows in the batch.
    scores = np.where(
        features[bag_offsets[:-1], 256:].any(1), activations.scores.round(9), 0.0
    )
    return struct_array(
        score=scores,
        n_passages=bag_sizes,
        key_passage=attention_order[bag_offsets[:-1]] - bag_offsets[:-1],
    )
