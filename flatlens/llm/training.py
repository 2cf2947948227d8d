"""Shared training utilities for the classifiers: bounded sampling of labeled texts, and an optimizer."""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, octet_length, xxhash64

from flatlens.llm.columns import sanitized_text
from flatlens.operators.joins import Lookup
from flatlens.sources.scratch import scratch_scope, staged

SEED = 42


class Examples(NamedTuple):
    """Full texts and their labels. The ``weights`` have mean 1 and restore the class balance of all labeled rows."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> Examples:
    """Sample up to ``max_examples`` documents that have a ``label``, with at most ``max_bytes`` of text in total.

    The sample is roughly class-balanced and is selected by id hash, so it is deterministic across clusters. If it
    exceeds ``max_bytes``, the longest texts are dropped. Null ids and labels are ignored, and duplicates count once.
    """
    with scratch_scope(documents.sparkSession):
        valid_labels = (
            labels.select("doc_id", "label")
            .dropna()
            .join(documents.select("doc_id"), "doc_id", "semi")
            .distinct()
        )
        labels_with_counts = Lookup(
            valid_labels.groupBy("label").agg(count("*").alias("rows")), ["label"]
        ).attach(valid_labels)
        sort_key = (xxhash64("doc_id", lit(SEED)) / 2.0**64 + 0.5) * col("rows")
        sampled_labels = broadcast(
            labels_with_counts.orderBy(sort_key, "doc_id", "label").limit(max_examples)
        )
        texts = documents.select("doc_id", sanitized_text().alias("text")).join(
            sampled_labels, "doc_id"
        )
        texts = staged(
            texts.groupBy("doc_id", "label", "rows").agg(F.max("text").alias("text"))
        )
        byte_length = octet_length("text")
        sizes = sorted(texts.select(byte_length, "doc_id").collect())
        n_within_limit = np.searchsorted(
            np.cumsum([length for length, _ in sizes]), max_bytes, "right"
        )
        if n_within_limit < len(sizes):
            cutoff_length, cutoff_id = sizes[n_within_limit]
            texts = texts.filter(
                (byte_length < cutoff_length)
                | ((byte_length == cutoff_length) & (col("doc_id") < cutoff_id))
            )
        rows = sorted(texts.collect())
    distinct_rows = list({(row.text, row.label): row for row in rows}.values())
    sample_counts = Counter(row.label for row in distinct_rows)
    weights = np.array([row.rows / sample_counts[row.label] for row in distinct_rows])
    return Examples(
        pa.array([row.text for row in distinct_rows], pa.string()),
        np.array([row.label for row in distinct_rows]),
        weights * len(weights) / (weights.sum() or 1),
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """The Adam optimizer (Kingma and Ba). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one descent step of about ``learning_rate`` to each parameter."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._states, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
