import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from flatlens.llm import deobfuscation, queries, toxicity
from tests.llm.corpora import (
    collect_by_doc_id,
    make_corpus,
    labels,
    generate_text,
    stored,
)

# Synthetic test data: mild insults and their deliberately obfuscated spellings.
INSULTS = ["idiot", "stupid", "loser", "worthless", "fool"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$TUP!D": "stupid",
    "l0s3r!": "loser!",
    "w0r7h1e55": "worthless",
    "stuuuupiiiid": "stupid",
    "foooooool": "fool",
    "i d i o t": "idiot",
    "l.o.s.e.r": "loser",
    "s t u p 1 d  f-o-o-l": "stupid fool",
    "s t u p i d l o s e r": "stupid loser",
}


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(15, n)} {INSULTS[n % 5] if n % 3 == 0 else 'friend'} {generate_text(15, -n)}"
        for n in range(600)
    ]
    return toxicity.fit_toxicity_model(
        make_corpus(spark, texts), labels(spark, [int(n % 3 == 0) for n in range(600)])
    )


def test_deobfuscate_restores_words_and_preserves_plain_text(spark, model):
    plain_cases = {
        text: text
        for text in [
            generate_text(200, "new"),
            "worthless fool, friend!",
            "2024 $15 1 2 3",
            "дом 家 🏠",
            "",
        ]
    }
    cases = OBFUSCATED_INSULTS | plain_cases | {None: ""}
    result = collect_by_doc_id(
        deobfuscation.deobfuscate(make_corpus(spark, list(cases)), model.characters)
    )
    assert [result[doc_id].restored for doc_id in range(len(cases))] == list(
        cases.values()
    )


def test_viterbi_finds_minimum_cost_path(model):
    lattice = deobfuscation.build_lattice(
        pa.array(["1d10t", "plain", "a.b.b.1", "f00l!", "s t u 7", "xx|", ""])
    )
    symbols = deobfuscation.code_points_to_symbols(lattice.readings)
    best_path = deobfuscation.viterbi(model.characters, lattice)

    def compute_path_cost(positions, candidates):
        total, context = 0.0, 0
        for pos, candidate in zip(positions, candidates):
            total += lattice.costs[pos, candidate]
            if lattice.readings[pos, candidate]:
                symbol = symbols[pos, candidate]
                total = total + model.characters[context, symbol]
                context = symbol and context % 64 * 64 + symbol
        return total

    for positions in map(range, lattice.offsets, lattice.offsets[1:]):
        paths = product(
            *(np.flatnonzero(np.isfinite(lattice.costs[pos])) for pos in positions)
        )
        assert compute_path_cost(positions, best_path[positions]) == pytest.approx(
            min(compute_path_cost(positions, path) for path in paths)
        )


def test_detects_insults_despite_obfuscation_and_padding(spark, model):
    toxic = [
        f"{generate_text(20, 1)} {text} {generate_text(20, 2)}"
        for text in OBFUSCATED_INSULTS
    ] + [f"{generate_text(50_000, 3)} l0ser"]
    clean = [None, "", generate_text(20, 4), generate_text(50_000, 3), "x1" * 20_000]
    result = collect_by_doc_id(
        toxicity.score_toxicity(make_corpus(spark, toxic + clean), model)
    )
    assert {
        doc_id
        for doc_id, row in result.items()
        if row.score >= queries.TOXICITY_THRESHOLD
    } == set(range(len(toxic)))


def test_predicts_held_out_labels(spark, large_dir):
    result = collect_by_doc_id(queries.toxicity_scores(spark, large_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in result.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in result.values()
    )
    labelled = [
        (result[row["doc_id"]], row["toxic"]) for row in stored(large_dir, "labels")
    ]
    y_pred, y_true = np.array(
        [(row.predicted, label) for row, label in labelled if row.held_out], bool
    ).T
    assert y_pred[y_true].mean() > 0.85 and y_pred[~y_true].mean() < 0.02
