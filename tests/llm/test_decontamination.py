import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flatlens.frames import create_small_dataframe
from flatlens.llm import queries
from flatlens.llm.arrays import mix64
from flatlens.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_shared_excerpts,
    find_contamination,
    trace_contamination,
)
from flatlens.llm.edit_distance import (
    END,
    find_closest_match,
    generate_random_walks,
    estimate_repetitions,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    stored,
    words,
    write_documents,
    write_table,
)

ITEM_SCHEMA = "item_id long, text string"
WHOLE_ITEM_MATCHING = MatchConfig(excerpt_words=None)


def reference_closest_match(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row[1:]), row[1:].index(min(row[1:]))


def apply_random_edits(tokens, num_edits, rng):
    tokens = list(tokens)
    for i in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(tokens)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        tokens[pos : pos + num_deleted] = [f"edit{i}"] * num_inserted
    return tokens


@settings(deadline=None, database=None, max_examples=300)
@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=80)] * 2)
def test_bit_parallel_edit_distance_matches_dp_reference(pattern, text):
    assert find_closest_match(pattern, text) == reference_closest_match(pattern, text)


def test_random_walks_resynchronize_after_insertion():
    sequences = [
        np.arange(200),
        np.insert(np.arange(199), 5, 999),
        np.arange(200) + 1000,
    ]
    symbols = np.concatenate(
        [np.append(mix64(sequence), END) for sequence in sequences]
    )
    embeddings = symbols[generate_random_walks(symbols, np.arange(3) * 201, 200, 99)]
    edited_distance, unrelated_distance = np.median(
        (embeddings[:, :, 1:] != embeddings[:, :, :1]).sum(0), axis=0
    )
    assert edited_distance < 20 and unrelated_distance > 380


def test_higher_recall_requires_more_repetitions():
    assert (
        1
        == estimate_repetitions(40, 0, 0.99)
        < estimate_repetitions(40, 6, 0.9)
        < estimate_repetitions(40, 6, 0.99)
    )


def test_meets_recall_target_at_max_edits_without_false_positives(spark):
    rng = random.Random(3)
    items = [words(size, f"item {size}") for size in (*range(7, 70, 3), 150)]
    texts, expected = [], {}
    for doc_id in range(440):
        item_id = doc_id % len(items)
        max_edits = len(items[item_id]) * 15 // 100
        passage = apply_random_edits(
            items[item_id], max_edits * (3 if doc_id % 5 == 0 else 1), rng
        )
        texts.append(
            words(rng.choice([0, 25]), doc_id)
            + passage
            + words(rng.choice([0, 25]), -doc_id - 999)
        )
        distance, last_word = reference_closest_match(items[item_id], texts[-1])
        if distance <= max_edits:
            expected[doc_id] = (
                doc_id,
                item_id,
                *[len(items[item_id])] * 2,
                distance,
                last_word,
            )
    benchmark = create_small_dataframe(
        spark, enumerate(map(" ".join, items)), ITEM_SCHEMA
    )
    documents = make_corpus(spark, list(map(" ".join, texts)))
    matches = set(
        map(
            tuple,
            find_contamination(documents, benchmark, WHOLE_ITEM_MATCHING).collect(),
        )
    )
    assert matches <= set(expected.values())
    assert len(matches) >= MatchConfig().recall * len(expected) > 300


def test_long_item_matches_with_substitutions_up_to_max_edits(spark):
    item = words(200, "long item")
    edit_positions = [
        range(0, 200, 10),
        range(3, 183, 6),
        range(30),
        range(170, 200),
        range(10, 196, 6),
        range(67, 200),
    ]
    # Synthetic quotations with 20, 30, 30, 30, 31 and 133 words replaced.
    texts = [
        " ".join("changed" if i in positions else word for i, word in enumerate(item))
        for positions in edit_positions
    ]
    documents = make_corpus(spark, texts)
    benchmark = create_small_dataframe(spark, [(7, " ".join(item))], ITEM_SCHEMA)
    matches = find_contamination(documents, benchmark).select(
        "doc_id", "matched_words", "edit_distance"
    )
    assert_same_rows(
        matches.collect(),
        [(0, 200, 20), (1, 200, 30), (2, 200, 30), (3, 200, 30), (5, 13, 0)],
    )
    assert_same_rows(drop_contaminated(documents, benchmark).collect(), [(4, texts[4])])


def test_long_items_meet_recall_target_at_max_edits(spark):
    rng = random.Random(4)
    items = [words(size, f"item {size}") for size in (86, 87, 161, 200, 500, 1203)]
    texts, expected = [], set()
    for doc_id in range(120):
        item = items[doc_id % len(items)]
        passage = apply_random_edits(item, len(item) * 15 // 100, rng)
        texts.append(
            words(rng.choice([0, 400]), doc_id)
            + passage
            + words(rng.choice([0, 400]), -doc_id - 999)
        )
        expected.add(
            (
                doc_id,
                doc_id % len(items),
                len(item),
                len(item),
                *find_closest_match(item, texts[-1]),
            )
        )
    benchmark = create_small_dataframe(
        spark, enumerate(map(" ".join, items)), ITEM_SCHEMA
    )
    documents = make_corpus(spark, list(map(" ".join, texts)))
    matches = set(
        map(
            tuple,
            find_contamination(documents, benchmark, WHOLE_ITEM_MATCHING).collect(),
        )
    )
    assert matches <= expected and len(matches) >= MatchConfig().recall * len(expected)


def test_handles_edge_case_items_across_shards(spark):
    item = generate_text(30, 1)
    other = generate_text(30, 2)
    rows = [
        (1, item),
        (1, item),
        (2, item.upper()),
        (None, other),
        (3, None),
        (4, " ?! "),
        (5, "Two, WORDS"),
    ]
    benchmark = create_small_dataframe(spark, rows, ITEM_SCHEMA)
    sharded_config = WHOLE_ITEM_MATCHING._replace(shard_bytes=400)
    mid = len(item) // 2
    clean = [
        (doc_id, text)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, item[:mid], item[mid:]])
        if doc_id != 4
    ]
    contaminated = [
        (4, "Two words"),
        (None, item.replace(" ", ",\n")),
        (0, f"{other} {other}"),
        (0, f"{other} {other}"),
    ]
    ids, texts = zip(*clean, *contaminated)
    documents = make_corpus(spark, texts, ids)
    matches = find_contamination(documents, benchmark, sharded_config).select(
        "doc_id", "item_id", "last_word"
    )
    assert_same_rows(
        matches.collect(),
        [(4, 5, 1), (None, 1, 29), (None, 2, 29), (0, None, 29), (0, None, 29)],
    )
    assert_same_rows(
        drop_contaminated(documents, benchmark, WHOLE_ITEM_MATCHING).collect(), clean
    )
    assert find_contamination(documents, benchmark.limit(0)).isEmpty()


def test_partial_quotation_matches_by_excerpt(spark):
    item = words(50, "item")
    quotations = [item, item[:20] + item[45:], item[37:], item[:12] + item[30:42]]
    documents = make_corpus(
        spark, [" ".join(["Quote:", *quotation]) for quotation in quotations]
    )
    matches = find_contamination(
        documents, create_small_dataframe(spark, [(7, " ".join(item))], ITEM_SCHEMA)
    )
    assert_same_rows(
        matches.collect(),
        [(0, 7, 50, 50, 0, 50), (1, 7, 50, 13, 0, 13), (2, 7, 50, 13, 0, 13)],
    )


@pytest.mark.parametrize("shard_bytes", [200_000, 1 << 30])
def test_shared_template_matches_only_one_item_per_document(spark, shard_bytes):
    template = generate_text(14, "template")
    benchmark = create_small_dataframe(
        spark,
        [
            (item_id, f"{template} {generate_text(30, item_id)}")
            for item_id in range(5, 1500)
        ],
        ITEM_SCHEMA,
    )
    documents = make_corpus(
        spark,
        [
            template,
            f"{template} {generate_text(30, 900)}",
            generate_text(15, 77),
            generate_text(44, "clean"),
        ],
    )
    matches = find_contamination(
        documents, benchmark, MatchConfig(shard_bytes=shard_bytes)
    )
    expected = [(0, 5, 13), (1, 5, 13), (1, 900, 44), (2, 77, 13)]
    assert_same_rows(
        matches.select("doc_id", "item_id", "matched_words").collect(), expected
    )


@pytest.mark.parametrize("shard_bytes", [700, 1 << 30])
def test_shared_excerpts_resolve_to_exactly_the_quoted_items(spark, shard_bytes):
    passage, other, unique, duplicate = (
        generate_text(20, seed) for seed in ("passage", "other", "own", "twin")
    )
    items = {
        1: f"{passage} {unique} {other}",
        2: f"{passage} why",
        3: f"how {other}",
        4: duplicate,
        None: duplicate,
    }
    benchmark = create_small_dataframe(spark, items.items(), ITEM_SCHEMA)
    config = MatchConfig(shard_bytes=shard_bytes)
    documents = make_corpus(
        spark, [passage, other, unique, duplicate, items[1], generate_text(20, "clean")]
    )
    matches = trace_contamination(documents, benchmark, config).collect()
    overlaps = find_shared_excerpts(benchmark, config).collect()
    links = {row[:2] for row in matches}
    links |= {
        (row.doc_id, overlap.item_id)
        for row in matches
        for overlap in overlaps
        if overlap.excerpt in row.shared_excerpts
    }
    assert links == {
        (0, 1),
        (0, 2),
        (1, 1),
        (1, 3),
        (2, 1),
        (3, 4),
        (3, None),
        (4, 1),
        (4, 2),
        (4, 3),
    }
    assert {overlap[1:] for overlap in overlaps} == {
        (1, 1),
        (1, 2),
        (1, 3),
        (4, 4),
        (4, None),
    }
    assert find_shared_excerpts(benchmark, WHOLE_ITEM_MATCHING).isEmpty()


def test_queries_link_quoted_passage_to_exactly_the_items_containing_it(
    spark, tmp_path
):
    passage = generate_text(15, "passage")
    other = generate_text(15, "other")
    items = [
        f"{passage} {generate_text(30, 0)} {other}",
        f"{generate_text(30, 1)} {passage}",
        *[f"{other} {generate_text(30, 2)}"] * 2,
    ]
    write_table(tmp_path, "benchmark", item_id=range(4), text=items)
    data_dir = write_documents(tmp_path, [passage, other, items[0]])
    matches = queries.benchmark_contamination(spark, data_dir)
    excerpts = matches.selectExpr(
        "doc_id", "explode(split(shared_excerpts, ',')) AS excerpt"
    )
    links = (
        excerpts.join(queries.benchmark_overlaps(spark, data_dir), "excerpt")
        .select("doc_id", "item_id")
        .distinct()
    )
    assert_same_rows(
        matches.select("doc_id", "item_id").collect(), [(0, 0), (1, 0), (2, 0)]
    )
    assert_same_rows(
        links.collect(),
        [(0, 0), (0, 1), (1, 0), (1, 2), (1, 3), (2, 0), (2, 1), (2, 2), (2, 3)],
    )


def test_query_finds_all_exact_matches_and_reports_correct_fuzzy_distances(
    spark, medium_dir
):
    def load_tokens(table, key):
        return {
            row[key]: re.findall(r"[^\W_]+", row["text"].lower())
            for row in stored(medium_dir, table)
        }

    texts = load_tokens("documents", "doc_id")
    items = load_tokens("benchmark", "item_id")
    padded_texts = {doc_id: f" {' '.join(text)} " for doc_id, text in texts.items()}
    exact_matches = {
        (doc_id, n)
        for n, item in items.items()
        for doc_id in texts
        if f" {' '.join(item)} " in padded_texts[doc_id]
    }
    distances = {
        row[:2]: row.edit_distance
        for row in queries.benchmark_contamination(spark, medium_dir).collect()
    }
    assert len(exact_matches) > 10 and exact_matches == {
        pair for pair, distance in distances.items() if distance == 0
    }
    for doc_id, item_id in distances.keys() - exact_matches:
        assert (
            distances[doc_id, item_id]
            == reference_closest_match(items[item_id], texts[doc_id])[0]
        )
