"""Deduplicate blocks of lines across documents using patience diff, keeping the copy in the earliest document.

The first pass pairs each document with the earliest document containing each of its shared rare lines, and aligns each
pair on only the lines that produced it. This pass is linear in the number of lines and resolves nearly all of them.

For each unresolved line, the second pass pairs its document with every earlier document containing it, and aligns these
pairs on all their shared lines. Documents with the same outline (sequence of shared line hashes) align identically, so
only the earliest is paired this way, and the rest are treated as fully aligned with it.
"""

import hashlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    inline,
    isnull,
    size,
    struct,
    when,
)

from flatlens.frames import temp_column_name
from flatlens.llm.columns import document_key, map_texts, with_struct_fields
from flatlens.llm.words import as_bytes
from flatlens.sources.scratch import staged

_HASH_BYTES = 16
_LINES_SCHEMA = "array<struct<line: binary, places: array<int>>>"
_LINES_ARROW_TYPE = pa.list_(
    pa.struct({"line": pa.binary(), "places": pa.list_(pa.int32())})
)
_FIRST_PASS_SCHEMA = (
    "doomed array<int>, partners array<string>, outline binary, rare_lines array<binary>, left_lines array<binary>, "
    "left_places array<struct<position: int, place: int>>"
)
_FIRST_PASS_ARROW_TYPE = pa.struct(
    {
        "doomed": pa.list_(pa.int32()),
        "partners": pa.list_(pa.string()),
        "outline": pa.binary(),
        "rare_lines": pa.list_(pa.binary()),
        "left_lines": pa.list_(pa.binary()),
        "left_places": pa.list_(
            pa.struct({"position": pa.int32(), "place": pa.int32()})
        ),
    }
)
_RESULT_SCHEMA = "text string, n_lines long, n_removed_lines long, n_partners long"
_RESULT_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_lines": pa.int64(),
        "n_removed_lines": pa.int64(),
        "n_partners": pa.int64(),
    }
)


def remove_shared_lines(documents: DataFrame, max_holders: int = 1000) -> DataFrame:
    """Remove lines from ``text`` that align with an earlier document (one with a smaller id).

    Lines are split on line feeds, stripped of surrounding whitespace and compared by SHA-256. A line that appears in
    more than ``max_holders`` rows is boilerplate: it does not indicate which documents overlap, so it is removed from
    all but the earliest document without alignment. Blank lines never match, and are removed when the lines on both
    sides are. A rare line is kept only if it aligns with no earlier document, so an exact duplicate keeps no lines.

    Adds ``n_lines``, ``n_removed_lines`` and ``n_partners``, the number of earlier documents that removed lines aligned
    with. Every row is kept, even if its text becomes empty, and null text stays null. Rows with the same id and text
    are treated as one document and get the same result. Null ids sort last, and ties on id are broken by text digest.
    """
    key_col = temp_column_name()
    removal_col = temp_column_name()
    keyed_df = documents.withColumn(key_col, document_key())
    hashed_df = keyed_df.select(
        col(key_col).alias("document"),
        map_texts(_hash_lines, _LINES_SCHEMA).alias("lines"),
    )
    lines_df = staged(hashed_df.select("document", inline("lines")))

    first_occurrence = F.min(struct("document", "places")).alias("first")
    first_occurrences_df = lines_df.groupBy("line").agg(
        count("*").alias("holders"), first_occurrence
    )
    first_occurrences_df = first_occurrences_df.filter("holders > 1").select(
        "line",
        col("first.document").alias("partner"),
        when(col("holders") <= max_holders, col("first.places")).alias(
            "partner_places"
        ),
    )
    # Both join inputs are materialized, so Spark can split partitions skewed by lines that appear in most documents.
    shared_lines_df = lines_df.join(staged(first_occurrences_df), "line")
    partner = when(col("document") > col("partner"), F.hex("partner")).alias("partner")
    overlaps_df = shared_lines_df.groupBy("document").agg(
        collect_set(
            struct(F.hex("line").alias("line"), partner, "partner_places", "places")
        ).alias("lines")
    )
    first_pass_udf = arrow_udf(
        _align_with_first_occurrences, _FIRST_PASS_SCHEMA
    ).asNondeterministic()
    aligned_df = staged(
        with_struct_fields(overlaps_df, first_pass_udf("lines")).drop("lines")
    )

    both_passes_df = aligned_df.filter("size(doomed) > 0").join(
        staged(_find_second_pass_removals(aligned_df)), "document", "left"
    )
    to_remove = concat("doomed", coalesce("more_doomed", array()))
    n_partners = size(array_union("partners", coalesce("more_partners", array())))
    removals_df = both_passes_df.select(
        col("document").alias(key_col),
        struct(to_remove.alias("doomed"), n_partners.alias("n")).alias(removal_col),
    )
    joined_df = keyed_df.join(removals_df.hint("shuffle_hash"), key_col, "left")
    result = map_texts(
        _remove_lines,
        _RESULT_SCHEMA,
        col(removal_col)["doomed"],
        col(removal_col)["n"],
        isnull("text"),
    )
    return with_struct_fields(joined_df, result).drop(key_col, removal_col)


def _find_second_pass_removals(aligned_df: DataFrame) -> DataFrame:
    """Find each document's unresolved lines that align with an earlier document, and the earliest match for each."""
    canonical_df = aligned_df.filter("size(rare_lines) > 0").groupBy(
        "outline", "rare_lines"
    )
    canonical_df = staged(canonical_df.agg(F.min("document").alias("partner")))
    unresolved_df = aligned_df.filter("size(left_lines) > 0").select(
        "document", "outline", "left_lines", "left_places"
    )
    unresolved_df = staged(
        unresolved_df.join(canonical_df.select("outline", "partner"), "outline")
    )
    duplicates_df = unresolved_df.filter("document > partner").select(
        "document", "partner", explode("left_places.place")
    )

    unresolved_lines_df = unresolved_df.filter("document = partner").select(
        "document", explode("left_lines").alias("line")
    )
    partner_lines_df = canonical_df.select(
        "partner", explode("rare_lines").alias("line")
    )
    pairs_df = (
        unresolved_lines_df.join(partner_lines_df, "line")
        .filter("document > partner")
        .select("document", "partner")
        .distinct()
    )
    pairs_df = pairs_df.join(
        canonical_df.select("partner", col("outline").alias("partner_outline")),
        "partner",
    )
    pairs_df = pairs_df.join(
        unresolved_df.select("document", "outline", "left_places"), "document"
    )
    align_udf = arrow_udf(_align_outlines, "array<int>").asNondeterministic()
    matches_df = pairs_df.select(
        "document",
        "partner",
        explode(align_udf("partner_outline", "outline", "left_places")),
    )

    removals_df = matches_df.union(duplicates_df).toDF("document", "partner", "place")
    removals_df = removals_df.groupBy("document", "place").agg(
        F.hex(F.min("partner")).alias("partner")
    )
    return removals_df.groupBy("document").agg(
        collect_list("place").alias("more_doomed"),
        collect_set("partner").alias("more_partners"),
    )


def patience_diff(
    earlier: Sequence[Hashable], later: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the sorted index pairs of the lines aligned by patience diff.

    The longest increasing subsequence of lines that occur once on each side is matched first, and the gaps between
    them are aligned in the same way. In a gap with no such lines, repeated lines are paired in order of occurrence.
    """
    matches = []
    gaps = [(-1, -1, len(earlier), len(later))]
    while gaps:
        a_before, b_before, a_after, b_after = gaps.pop()
        a_positions, b_positions = _index_line_positions(
            earlier, a_before + 1, a_after
        ), _index_line_positions(later, b_before + 1, b_after)
        common = [
            (positions, b_positions[line])
            for line, positions in a_positions.items()
            if line in b_positions
        ]
        unique = [(a, b) for a, b in common if len(a) == len(b) == 1]
        anchors = _longest_increasing_subsequence(
            sorted(pair for a, b in unique or common for pair in zip(a, b))
        )
        if anchors:
            matches += anchors
            bounds = pairwise([(a_before, b_before), *anchors, (a_after, b_after)])
            gaps += [
                (a, b, next_a, next_b)
                for (a, b), (next_a, next_b) in bounds
                if min(next_a - a, next_b - b) > 1
            ]
    return sorted(matches)


def _index_line_positions(
    lines: Sequence[Hashable], start: int, stop: int
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for position in range(start, stop):
        positions[lines[position]].append(position)
    return positions


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting with back-pointers."""
    tops, piles = [], []
    for pair in pairs:
        pile = bisect_left(tops, pair[1])
        tops[pile : pile + 1] = [pair[1]]
        piles[pile : pile + 1] = [(pair, piles[pile - 1] if pile else None)]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _hash_lines(texts: pa.Array) -> pa.Array:
    def hash_text_lines(text: bytes) -> list[tuple[bytes, list[int]]]:
        lines = [line.strip() for line in text.split(b"\n")]
        positions = _index_line_positions(lines, 0, len(lines))
        return [
            (hashlib.sha256(line).digest()[:_HASH_BYTES], indices)
            for line, indices in positions.items()
            if line
        ]

    return pa.array(
        [hash_text_lines(text) for text in as_bytes(texts)], _LINES_ARROW_TYPE
    )


def _align_with_first_occurrences(overlaps: pa.Array) -> pa.Array:
    return pa.array(
        [_run_first_pass(shared_lines.as_py()) for shared_lines in overlaps],
        _FIRST_PASS_ARROW_TYPE,
    )


def _run_first_pass(shared_lines: list[dict]) -> dict:
    """Align a document's lines with their first occurrences, and return its removals, outline and unresolved lines.

    ``partner`` is null in the earliest document containing a line, and ``partner_places`` is null for boilerplate.
    """
    to_remove, unresolved, hashes, rare_hashes, lines_by_partner = (
        set(),
        set(),
        {},
        set(),
        defaultdict(lambda: ([], [])),
    )
    for line in shared_lines:
        digest = bytes.fromhex(line["line"])
        hashes.update(dict.fromkeys(line["places"], digest))
        if line["partner_places"] is not None:
            rare_hashes.add(digest)
        if line["partner"] is None:
            continue
        if digest in rare_hashes:
            partner_lines, document_lines = lines_by_partner[line["partner"]]
            partner_lines += [
                (line_index, digest) for line_index in line["partner_places"]
            ]
            document_lines += [(line_index, digest) for line_index in line["places"]]
            unresolved.update(line["places"])
        else:
            to_remove.update(line["places"])
    for partner_lines, document_lines in lines_by_partner.values():
        (_, earlier), (line_indices, later) = zip(*sorted(partner_lines)), zip(
            *sorted(document_lines)
        )
        to_remove.update(
            line_indices[index] for _, index in patience_diff(earlier, later)
        )
    unresolved, line_indices = unresolved - to_remove, sorted(hashes)
    return {
        "doomed": sorted(to_remove),
        "partners": sorted(lines_by_partner),
        "outline": b"".join(hashes[line_index] for line_index in line_indices),
        "rare_lines": sorted(rare_hashes),
        "left_lines": sorted({hashes[line_index] for line_index in unresolved}),
        "left_places": [
            (position, line_index)
            for position, line_index in enumerate(line_indices)
            if line_index in unresolved
        ],
    }


def _align_outlines(
    earlier: pa.Array, later: pa.Array, left_places: pa.Array
) -> pa.Array:
    """Align each pair of outlines and return the indices of the later document's unresolved lines that match."""

    def split_outline(outline: bytes) -> list[bytes]:
        return [
            outline[start : start + _HASH_BYTES]
            for start in range(0, len(outline), _HASH_BYTES)
        ]

    results = []
    for earlier_outline, later_outline, unresolved in zip(earlier, later, left_places):
        matched = {
            position
            for _, position in patience_diff(
                split_outline(earlier_outline.as_py()),
                split_outline(later_outline.as_py()),
            )
        }
        results.append(
            [
                line["place"]
                for line in unresolved.as_py()
                if line["position"] in matched
            ]
        )
    return pa.array(results, pa.list_(pa.int32()))


def _remove_lines(
    texts: pa.Array, places: pa.Array, n_partners: pa.Array, is_null: pa.Array
) -> pa.Array:
    results = []
    partner_counts = n_partners.fill_null(0).to_pylist()
    for text, line_indices, partner_count, text_is_null in zip(
        as_bytes(texts), places.to_pylist(), partner_counts, is_null.to_pylist()
    ):
        lines = text.split(b"\n") if text else []
        to_remove = set(line_indices or [])
        if to_remove:
            removed_or_boundary = to_remove | {-1, len(lines)}
            for above, below in pairwise(
                [-1, *(i for i, line in enumerate(lines) if line.strip()), len(lines)]
            ):
                if above in removed_or_boundary and below in removed_or_boundary:
                    to_remove.update(range(above + 1, below))
            text = b"\n".join(
                line for i, line in enumerate(lines) if i not in to_remove
            )
        results.append(
            (None if text_is_null else text, len(lines), len(to_remove), partner_count)
        )
    return pa.array(results, _RESULT_ARROW_TYPE)
