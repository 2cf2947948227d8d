import random
from collections import Counter

import numpy as np
import pytest

from flatlens.llm import definitions, queries
from flatlens.llm.substring_dedup import (
    flag_seen_twice,
    difference_cover,
    remove_repeated_passages,
)
from tests.building import override_spark_conf
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_by_doc_id,
    make_corpus,
    generate_text,
    read_document_texts,
    write_documents,
)


@pytest.mark.parametrize(
    ("period", "size"), [(1, 1), (3, 2), (7, 3), (13, 4), (21, 5), (31, 6)]
)
def test_difference_cover_has_common_shift_for_any_two_offsets(period, size):
    cover = difference_cover(period)
    assert len(cover) == size
    for a in range(period):
        for b in range(period):
            assert any(
                (a + shift) % period in cover and (b + shift) % period in cover
                for shift in range(period)
            )


def test_query_matches_brute_force_window_comparison(spark, small_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "la " * 35,
        "da " * 36,
        *[generate_text(34, "short")] * 2,
        *[generate_text(35, "whole")] * 2,
    ]
    for shift in range(22):
        for size in (34, 35):
            passage = generate_text(size, f"{shift} {size}")
            texts += [
                f"{generate_text(shift, -size)} {passage}",
                passage.replace(" ", "\v \n", 3) + f" {generate_text(9, shift)}",
            ]
    data_dir = write_documents(tmp_path, texts + read_document_texts(small_dir))
    assert_matches_sql(
        queries.repeated_passage_removal(spark, data_dir),
        definitions.REPEATED_PASSAGE_REMOVAL,
        data_dir,
    )


@pytest.mark.parametrize(
    ("window", "letters"), [(3, "abcdefghijklmnopqrstuvwxyz"), (14, "ab")]
)
def test_removes_random_duplicates_with_custom_window_sizes(spark, window, letters):
    rng = random.Random(window)
    texts = [rng.choices(letters, k=rng.randint(0, 150)) for _ in range(40)]
    ngrams_by_doc = [
        [tuple(text[pos : pos + window]) for pos in range(len(text) - window + 1)]
        for text in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    result = collect_by_doc_id(
        remove_repeated_passages(
            make_corpus(spark, [" ".join(text) for text in texts]), window
        )
    )
    for doc_id, (text, ngrams) in enumerate(zip(texts, ngrams_by_doc)):
        removed = {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        assert result[doc_id].text.split() == [
            word for pos, word in enumerate(text) if pos not in removed
        ]
        assert {
            pos
            for start, size in result[doc_id].removed_spans
            for pos in range(start, start + size)
        } == removed
    assert 0 < sum(row.n_removed for row in result.values()) < sum(map(len, texts))


def test_handles_whitespace_edge_case_ids_and_skewed_passage(spark):
    shared = generate_text(60, 1)
    duplicated = generate_text(40, 2)
    unique = generate_text(40, 3)
    rows = [
        (None, f"Title\n\n{shared}\n  End."),
        (1, duplicated),
        (1, duplicated),
        (1, unique),
        (2, None),
    ]
    rows += [(doc_id, f"{shared} own{doc_id}") for doc_id in range(10, 1010)]
    ids, texts = zip(*rows)
    result_df = remove_repeated_passages(make_corpus(spark, texts, ids)).select(
        "doc_id", "text", "n_removed"
    )
    expected = [
        (None, "Title\n\nEnd.", 60),
        (1, "", 40),
        (1, "", 40),
        (1, unique, 0),
        (2, None, 0),
    ]
    assert_same_rows(
        result_df.collect(),
        expected + [(doc_id, f"own{doc_id}", 60) for doc_id in range(10, 1010)],
    )


def test_task_emits_each_anchor_hash_at_most_twice():
    rng = np.random.default_rng(0)
    emitted = np.zeros(0, np.uint64)
    counts = Counter()
    for size in (0, 1, 40, 0, 200, 3):
        hashes = rng.integers(60, size=size).astype(np.uint64) << np.uint64(58)
        flags, emitted = flag_seen_twice(hashes, emitted)
        for value, is_redundant in zip(hashes.tolist(), flags, strict=True):
            counts[value] += 1
            assert is_redundant == (counts[value] > 2)
        assert emitted.tolist() == [
            value for value in sorted(counts) for _ in range(min(counts[value], 2))
        ]


def test_detects_repeated_passages_across_arrow_batches(spark):
    texts = [
        f"{generate_text(50, doc_count)} own{i}"
        for doc_count in (1, 2, 3, 30)
        for i in range(doc_count)
    ]
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}
    ):
        result = collect_by_doc_id(remove_repeated_passages(make_corpus(spark, texts)))
    assert [result[i].n_removed for i in range(len(texts))] == [0] + [50] * 35
