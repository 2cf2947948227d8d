"""Test every operator and stage on nulls, empty and long texts, duplicate rows, conflicting columns and empty tables."""

import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from flatlens.frames import create_small_dataframe
from flatlens.llm import (
    language,
    licenses,
    line_dedup,
    pieces,
    quality,
    queries,
    simhash,
    substring_dedup,
    toxicity,
)
from flatlens.llm.decontamination import drop_contaminated
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, labels, generate_text

CONFLICTING_COLUMNS = """
    score label ids decoded n_words n_lines fingerprint root count start text_no digest anchors line first rows matches
    key_passage _salt a.b
""".split()


def make_classifier_operator(fit, predict, label_values):
    return lambda documents: predict(
        documents, fit(documents, labels(documents.sparkSession, label_values * 6))
    )


OPERATORS = {
    "decontamination": lambda documents: drop_contaminated(
        documents,
        create_small_dataframe(
            documents.sparkSession,
            [(1, generate_text(20, "item"))],
            "item_id long, text string",
        ),
    ),
    "quality": make_classifier_operator(
        quality.fit_quality_model, quality.score_quality, [0, 1, None]
    ),
    "lines": line_dedup.remove_shared_lines,
    "toxicity": make_classifier_operator(
        toxicity.fit_toxicity_model, toxicity.score_toxicity, [1, 0, None]
    ),
    "simhash": simhash.find_near_duplicate_groups,
    "passages": substring_dedup.remove_repeated_passages,
    "language": make_classifier_operator(
        language.fit_language_model, language.identify_languages, ["en", "de", None]
    ),
    "pieces": lambda documents: pieces.encode_and_decode(
        documents, queries.load_default_piece_model()
    ),
    "licenses": licenses.scan_licenses,
}


@pytest.fixture(scope="module")
def odd_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(400_000, 1).replace("ba ", "ba\n"),
        "z" * 100_000,
        *[generate_text(50, 2)] * 3,
    ]
    documents = make_corpus(spark, texts, [*range(len(texts) - 3), 99, 99, None])
    # Synthetic test data: a text containing invalid UTF-8 bytes.
    invalid_utf8_df = spark.sql("SELECT 50L AS doc_id, string(X'6120FFC3') AS text")
    extra_columns = {name: lit("theirs") for name in CONFLICTING_COLUMNS} | {
        "tags": create_map(lit(1), lit(2))
    }
    return documents.union(invalid_utf8_df).withColumns(extra_columns)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_edge_case_row(odd_documents, name):
    rows = OPERATORS[name](odd_documents).drop("text").collect()
    assert sorted(map(str, (row.doc_id for row in rows))) == sorted(
        map(str, [*range(11), 50, 99, 99, None])
    )
    assert all(row.asDict().get("a.b", "theirs") == "theirs" for row in rows)


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_operator_handles_empty_corpus(spark, name, texts):
    assert len(OPERATORS[name](make_corpus(spark, texts)).collect()) == len(texts)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_preserves_input_columns(spark, small_dir, odd_documents, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, odd_documents, small_dir)
    added_columns = (
        ["n_tokens", "lossless"] if stage is corpus_pipeline.tokenize else []
    )
    assert result_df.columns == odd_documents.columns + added_columns
    passthrough_columns = [
        column
        for column in CONFLICTING_COLUMNS
        if not (added_columns and column == "ids")
    ]
    assert {
        row[column]
        for row in result_df.drop("text").collect()
        for column in passthrough_columns
    } == {"theirs"}
    assert stage(spark, odd_documents.limit(0), small_dir).collect() == []
