import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flatlens.llm import definitions, queries
from flatlens.llm.licenses import evaluate_expression, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_by_doc_id,
    make_corpus,
    read_document_texts,
    write_documents,
)


def combine_expressions(parts):
    """Return an OR-of-ANDs expression, adding only outer parentheses, and its expected restriction score."""
    text = " OR ".join(" and ".join(text for text, _ in terms) for terms in parts)
    return f"({text})", min(max(score for _, score in terms) for terms in parts)


EXPRESSIONS = st.recursive(
    st.sampled_from(
        [
            ("CC0-1.0", 0.0),
            ("MIT", 0.1),
            ("GPL-2.0+ WITH Some-exception", 0.45),
            ("AGPL-3.0-only", 0.7),
        ]
    ),
    lambda children: st.lists(
        st.lists(children, min_size=1, max_size=3), min_size=1, max_size=3
    ).map(combine_expressions),
    max_leaves=12,
)


@settings(deadline=None, database=None)
@given(EXPRESSIONS)
def test_operators_follow_spdx_precedence(expression):
    text, expected_score = expression
    assert evaluate_expression(text).restriction == pytest.approx(expected_score)


@pytest.mark.parametrize(
    "text",
    ["", "MIT OR", "(MIT", "AND MIT", "()", "(MIT OR ISC) WITH x", "MIT WITH a WITH b"],
)
def test_rejects_malformed_expression(text):
    with pytest.raises(ValueError):
        evaluate_expression(text)


def test_deep_nesting_does_not_hit_recursion_limit():
    assert evaluate_expression("(" * 50_000 + "MIT" + ")" * 50_000).labels == {"mit"}


def test_base_notices_match_sql_reference(spark, medium_dir, tmp_path):
    texts = [
        "CC-BY cc by cc cc_by",
        "accc by, cc bye, écc by, cc\xa0by, cc by2",
        "ALL\nRIGHTS\t[reserved]general.public`license",
        "all rights all rights reserved",
    ]
    data_dir = write_documents(
        tmp_path, EDGE_CASE_TEXTS + texts + read_document_texts(medium_dir)
    )
    report = queries.license_report(spark, data_dir)
    assert_matches_sql(report, definitions.BASE_LICENSE_NOTICES, data_dir)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in report.collect()
    )


def test_labels_and_scores_spdx_tags_and_notices(spark):
    cases = {
        "é /* SPDX-License-Identifier: (GPL-2.0+ or MIT) */": (
            ["(GPL-2.0+ OR MIT)"],
            ["gpl", "mit"],
            0.1,
        ),
        "<!-- spdx-license-identifier: MIT AND LGPL-2.1 -->\nOR ISC": (
            ["MIT AND LGPL-2.1"],
            ["lgpl", "mit"],
            0.4,
        ),
        "(SPDX-License-Identifier: Apache-2.0). See the file.": (
            ["Apache-2.0"],
            ["apache"],
            0.1,
        ),
        "SPDX-License-Identifier: MIT OR": ([], ["unknown"], 0.8),
        "Licensed under CC BY-NC 4.0.": ([], ["cc-by", "cc-by-nc"], 0.8),
        "The GNU Lesser General Public License": ([], ["gpl", "lgpl"], 0.4),
        "MIT License. All rights reserved.": ([], ["mit", "reserved"], 1.0),
        "Das Haus mit Garten": ([], [], 0.0),
        None: ([], [], 0.0),
    }
    results = collect_by_doc_id(
        scan_licenses(make_corpus(spark, list(cases))).select(
            "doc_id", "expressions", "labels", "score"
        )
    )
    assert [results[doc_id][1:] for doc_id in range(len(cases))] == list(cases.values())
