import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from flatlens.llm import language, queries
from tests.llm.corpora import (
    collect_by_doc_id,
    make_corpus,
    labels,
    generate_text,
    stored,
)

# Syllables for three synthetic languages. Their training texts also share the word "ok".
SYLLABLES = {
    "aa": "ba ko mi tu ra".split(),
    "bb": "sch ei ung ra tz".split(),
    "cc": "да ни ко ль".split(),
}


def generate_language_text(lang, num_words, seed):
    return generate_text(num_words, seed, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    lang_labels = [*SYLLABLES] * 30
    texts = [
        f"{generate_language_text(lang, 10, i)} ok {generate_language_text(lang, 10, -i)}"
        for i, lang in enumerate(lang_labels)
    ]
    return language.fit_language_model(
        make_corpus(spark, [*texts, "123", "x"]),
        labels(spark, [*lang_labels, "dd", None]),
    )


def test_posteriors_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 2, 7, 8])
    emissions = rng.normal(size=(8, 3))
    transitions = rng.normal(size=(3, 3))
    expected = np.zeros((8, 3))
    for positions in map(np.arange, offsets, offsets[1:]):
        for path in map(list, product(range(3), repeat=len(positions))):
            transition_score = sum(transitions[a, b] for a, b in pairwise(path))
            expected[positions, path] += np.exp(
                emissions[positions, path].sum() + transition_score
            )
    posteriors, _, _ = language.forward_backward(emissions, transitions, offsets)
    assert np.allclose(posteriors, expected / expected.sum(1, keepdims=True))


def test_forward_backward_is_stable_on_long_sequences_with_extreme_scores():
    emissions = np.tile([[900.0, -900.0], [-900.0, 900.0]], (2000, 1))
    posteriors, _, _ = language.forward_backward(
        emissions, np.array([[8.0, -8], [-8, 8]]), np.array([0, 3990, 4000])
    )
    assert np.allclose(posteriors, emissions > 0)


def test_detects_language_switches_and_labels_shared_word_from_context(spark, model):
    text = f"{generate_language_text('aa', 5, 1)} ok {generate_language_text('aa', 4, 2)}, {generate_language_text('cc', 10, 3).upper()} OK {generate_language_text('cc', 19, 4)}!"
    prediction = language.identify_languages(
        make_corpus(spark, [f"{text} 42 {generate_language_text('bb', 10, 5)}"]), model
    ).first()
    assert [tuple(span) for span in prediction.lang_spans] == [
        ("aa", 0, 10),
        ("cc", 10, 30),
        ("bb", 40, 10),
    ]
    assert (prediction.lang_pred, prediction.score) == (
        "cc",
        pytest.approx(0.6, abs=0.02),
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_by_doc_id(
        language.identify_languages(
            make_corpus(spark, [None, "", "12 ?! 🏠 ́", "家"]), model
        )
    )
    assert [predictions[doc_id][2:] for doc_id in range(3)] == [("und", 0.0, [])] * 3
    assert predictions[3].lang_pred in model.languages == list(SYLLABLES)


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    predictions = collect_by_doc_id(queries.document_languages(spark, medium_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())
    labeled_predictions = [
        (predictions[row["doc_id"]], row["lang"])
        for row in stored(medium_dir, "documents")
    ]
    assert (
        np.mean(
            [row.lang_pred == lang for row, lang in labeled_predictions if row.held_out]
        )
        > 0.98
    )
