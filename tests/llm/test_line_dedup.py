import random
from itertools import combinations, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from flatlens.llm import queries
from flatlens.llm.line_dedup import patience_diff, remove_shared_lines
from tests.comparing import assert_same_rows
from tests.llm.corpora import collect_by_doc_id, make_corpus, stored


@settings(deadline=None, database=None)
@given(st.text("abcde", max_size=12), st.text("abcde", max_size=12))
def test_patience_diff_returns_maximal_common_subsequence(earlier, later):
    matches = patience_diff(earlier, later)
    assert all(earlier[a] == later[b] for a, b in matches)
    for (a, b), (next_a, next_b) in pairwise(
        [(-1, -1), *matches, (len(earlier), len(later))]
    ):
        assert a < next_a and b < next_b
        assert not set(earlier[a + 1 : next_a]) & set(later[b + 1 : next_b])
    assert patience_diff(later, later) == [(pos, pos) for pos in range(len(later))]


@settings(deadline=None, database=None)
@given(st.permutations(range(7)))
def test_patience_diff_finds_longest_common_subsequence_of_distinct_lines(later):
    lcs_length = max(
        size
        for size in range(8)
        for subseq in combinations(later, size)
        if list(subseq) == sorted(subseq)
    )
    assert len(patience_diff(range(7), later)) == lcs_length


def test_patience_diff_prefers_unique_lines():
    assert patience_diff("xxxU", "Uxxx") == [(3, 0)]


def test_removes_aligned_blocks_from_later_document(spark):
    cases = {
        "a\nb\nc\nd": "a\nb\nc\nd",
        "own\n\n  a\r\n\nb\nnew\nd\n\nend": "own\n\nnew\n\nend",
        "d\na\nb\nc": "d",
        "new\nc\nlast": "last",
        "twice\ntwice\n\n": "twice\ntwice\n\n",
        "\ntwice\ntwice\n": "",
        "\n \n": "\n \n",
    }
    result = collect_by_doc_id(remove_shared_lines(make_corpus(spark, list(cases))))
    assert [result[doc_id].text for doc_id in range(len(cases))] == list(cases.values())
    assert [result[doc_id][2:] for doc_id in (0, 1, 3)] == [
        (4, 0, 0),
        (9, 4, 1),
        (3, 2, 2),
    ]


def test_removes_block_when_older_document_has_different_line_order_or_fewer_repeats(
    spark,
):
    texts = ["x\ny", *["y\nx\nz"] * 3, "y\nx\nown", "r", *["r\n\nr"] * 2]
    result = collect_by_doc_id(remove_shared_lines(make_corpus(spark, texts)))
    assert [result[doc_id].text for doc_id in (2, 3, 4, 7)] == ["", "", "own", ""]
    assert [result[doc_id][2:] for doc_id in (2, 3, 4, 7)] == [
        (3, 3, 2),
        (3, 3, 2),
        (3, 2, 2),
        (3, 3, 2),
    ]


def test_line_removal_matches_brute_force_alignment(spark, either_plan):
    rng = random.Random(5)
    texts = [
        [f"{n % 12} {rng.randrange(9)}" for _ in range(rng.randint(1, 9))]
        for n in range(150)
    ]
    texts += rng.choices(texts, k=50)
    result = collect_by_doc_id(
        remove_shared_lines(make_corpus(spark, list(map("\n".join, texts))))
    )
    first_doc_by_line = {}
    for doc_id, lines in enumerate(texts):
        source_ids, removed = [
            first_doc_by_line.setdefault(line, doc_id) for line in lines
        ], set()
        for earlier_id, earlier in enumerate(texts[:doc_id]):
            masked_lines = [
                line if source_id == earlier_id else None
                for line, source_id in zip(lines, source_ids)
            ]
            removed.update(
                pos
                for _, pos in patience_diff(earlier, lines)
                + patience_diff(earlier, masked_lines)
            )
        assert result[doc_id].text == "\n".join(
            line for pos, line in enumerate(lines) if pos not in removed
        )
    assert {result[doc_id].text for doc_id in range(150, 200)} == {""}


def test_keeps_boilerplate_only_in_first_document(spark):
    texts = [
        f"Menu\nstory {n}\nFooter" if n % 2 else f"Footer\nstory {n}\nMenu"
        for n in range(300)
    ]
    result_df = remove_shared_lines(make_corpus(spark, texts), max_holders=10).select(
        "doc_id", "text", "n_partners"
    )
    assert_same_rows(
        result_df.collect(),
        [(0, texts[0], 0), *((n, f"story {n}", 0) for n in range(1, 300))],
    )


def test_null_ids_sort_last_and_duplicate_rows_get_same_result(spark):
    ids, texts = zip(
        (None, "a\nz"),
        (5, "a\nb"),
        (5, "a\nb"),
        (-3, "b"),
        (2**62, "a"),
        (8, None),
        (9, ""),
    )
    expected = [
        (None, "z"),
        (5, "a"),
        (5, "a"),
        (-3, "b"),
        (2**62, ""),
        (8, None),
        (9, ""),
    ]
    assert_same_rows(
        remove_shared_lines(make_corpus(spark, texts, ids))
        .select("doc_id", "text")
        .collect(),
        expected,
    )


def test_keeps_first_occurrences_and_removes_aligned_duplicates(spark, medium_dir):
    result = collect_by_doc_id(queries.shared_line_removal(spark, medium_dir))
    first_doc_by_line = {}
    aligned_count = 0
    texts = {row["doc_id"]: row["text"] for row in stored(medium_dir, "documents")}

    def get_lines_first_seen_in(source_id, text):
        return [
            line
            for line in map(str.strip, text.splitlines())
            if line and first_doc_by_line[line] == source_id
        ]

    for doc_id, text in sorted(texts.items()):
        for source_id in {
            first_doc_by_line.setdefault(line.strip(), doc_id)
            for line in text.splitlines()
        }:
            before, after = get_lines_first_seen_in(
                source_id, text
            ), get_lines_first_seen_in(source_id, result[doc_id].text)
            if source_id == doc_id:
                assert after == before
            elif before == [
                line
                for line in get_lines_first_seen_in(source_id, texts[source_id])
                if line in before
            ]:
                assert after == []
                aligned_count += len(before)
            else:
                assert len(after) < len(before)
    assert aligned_count > 1000
