import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from flatlens.frames import create_small_dataframe
from flatlens.llm import queries, simhash
from flatlens.llm.components import connected_components
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    read_document_texts,
    write_documents,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def generate_clustered_fingerprints(seed, centres=6, size=60, max_bit_flips=5):
    rng = random.Random(seed)
    fingerprints = {
        centre
        ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, max_bit_flips))})
        for centre in [rng.getrandbits(64) for _ in range(centres)]
        for _ in range(size)
    }
    return sorted(fingerprints)


def test_groups_match_all_pairs_comparison(spark, small_dir, tmp_path):
    long_text = generate_text(3000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO\nwords ",
        "É",
        "é",
        *(f"{long_text} {generate_text(n, n)}" for n in range(0, 90, 9)),
    ]
    texts += read_document_texts(small_dir)
    fingerprints = [reference_simhash(text) for text in texts]
    components = find_connected_components(
        fingerprints, find_close_pairs(set(fingerprints), 3)
    )
    expected = [
        (n, f"{value:016x}", min(map(fingerprints.index, components[value])))
        for n, value in enumerate(fingerprints)
    ]
    assert max(map(len, components.values())) > 3
    assert_same_rows(
        queries.simhash_groups(spark, write_documents(tmp_path, texts)).collect(),
        expected,
    )


@pytest.mark.parametrize("budget", [0, 1, 3, 6])
def test_trie_join_finds_each_close_pair_once(monkeypatch, budget):
    monkeypatch.setattr(simhash, "_NODE_PAIRS_AT_ONCE", 500)
    tries = [
        generate_clustered_fingerprints(1),
        generate_clustered_fingerprints(1)[::2],
        [0, 1, 2**63, 2**64 - 1],
    ]
    leaves = np.array(sum(tries, []), np.uint64)
    batches = simhash.trie_self_join(
        leaves.view(np.int64), np.cumsum([0, *map(len, tries)]), budget
    )
    pairs = [
        pair
        for left, right in batches
        for pair in zip(leaves[left].tolist(), leaves[right].tolist())
    ]
    assert sorted(pairs) == sorted(
        pair for trie in tries for pair in find_close_pairs(trie, budget)
    )


def test_partitioning_oversized_tries_preserves_connectivity(spark):
    fingerprints = (
        np.array(generate_clustered_fingerprints(2, centres=2, size=200), np.uint64)
        .view(np.int64)
        .tolist()
    )
    fingerprints_df = create_small_dataframe(
        spark, zip(fingerprints * 2), "fingerprint long"
    )
    edges = simhash.find_spanning_edges(
        fingerprints_df, max_distance=3, max_leaves=40
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 3)
    )
    assert (
        simhash._partition_into_subtries(fingerprints_df.distinct(), 3, 40)
        .agg(F.max(F.size("leaves")))
        .first()[0]
        <= 40
    )


def test_sorted_chain_and_star_graph_each_form_one_component(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(5000, n) for n in range(1000, 3000)]
        + [(-1, -2)] * 2
    )
    result_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    )
    sizes_df = result_df.groupBy("root").agg(F.min("node"), count("*")).drop("root")
    assert_same_rows(sizes_df.collect(), [(0, 41), (1000, 2001), (-2, 2)])


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    first, second, third = (generate_text(400, seed) for seed in range(3))
    rows = [
        (7, first),
        (7, first),
        (None, first),
        (9, first.upper()),
        (None, second),
        (None, second),
    ]
    rows += [(7, third), (3, None), (-4, ""), *((n, third) for n in range(100, 600))]
    ids, texts = zip(*rows)
    deduplicated_df = simhash.drop_near_duplicates(make_corpus(spark, texts, ids))
    assert_same_rows(
        deduplicated_df.collect(), [(7, first), (None, second), (7, third), (-4, "")]
    )
