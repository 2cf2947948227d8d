import random

import numpy as np
import pyarrow as pa
import pytest

from flatlens.frames import create_small_dataframe
from flatlens.llm import definitions, queries
from flatlens.llm.top_k import nra_top_k, top_k_inner_products
from tests.comparing import assert_same_rows
from tests.llm.corpora import assert_matches_sql, stored, write_table

VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(query_vectors, vectors, k):
    for query_id, query in query_vectors:
        scores = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )


def test_query_matches_all_pairs_scoring(spark, medium_dir, tmp_path):
    rows = [
        (row["vec_id"], row["embedding"]) for row in stored(medium_dir, "embeddings")
    ]
    valid_vector = dict(rows)[50]
    invalid_vectors = [
        None,
        *(
            [value, *valid_vector[1:]]
            for value in (None, float("nan"), float("inf"), float("-inf"))
        ),
    ]
    rows += zip(
        range(1000, 2000, 25),
        [*invalid_vectors, *invalid_vectors, *[[0.0] * 64] * 2, *[valid_vector] * 9],
    )
    ids, vectors = zip(*rows)
    data_dir = write_table(
        tmp_path,
        "embeddings",
        vec_id=ids,
        embedding=pa.array(vectors, pa.list_(pa.float32())),
    )
    assert_matches_sql(
        queries.nearest_vectors(spark, data_dir),
        definitions.NEAREST_VECTORS,
        data_dir,
        "embeddings",
    )


@pytest.mark.parametrize(
    ("size", "k", "spread"),
    [(1, 1, 3), (2, 1, 1), (7, 7, 2), (201, 5, 1), (200, 5, 100)],
)
def test_nra_top_k_is_exact_with_ties(size, k, spread):
    rng = np.random.default_rng(size)
    query_vectors, vectors = (
        rng.integers(-spread, spread + 1, (count, 6)).astype(float)
        for count in (30, size)
    )
    expected = np.argsort(-query_vectors @ vectors.T, kind="stable")[:, :k]
    assert (nra_top_k(query_vectors, vectors, k)[0] == np.sort(expected)).all()


def test_nra_terminates_early_once_top_k_is_final():
    vectors = np.random.default_rng(0).integers(-10, 10, (1000, 8)).astype(float)
    vectors[[3, 500]] = 100
    top_indices, depths = nra_top_k(np.ones((1, 8)), vectors, 2)
    assert (top_indices.tolist(), depths.tolist()) == ([[3, 500]], [250])


def test_sharded_top_k_matches_brute_force_with_duplicate_vectors(spark):
    rng = random.Random(1)
    rows = [
        (n, [9, 9, 0] if n % 3 == 0 else [rng.randint(-9, 9) for _ in range(3)])
        for n in range(-30, 270)
    ]
    queries_df = create_small_dataframe(spark, rows[::7], VECTOR_SCHEMA)
    vectors_df = create_small_dataframe(spark, rows, VECTOR_SCHEMA)
    result_df = top_k_inner_products(
        queries_df, vectors_df, k=4, shard_rows=40, block_rows=15
    )
    assert_same_rows(result_df.collect(), brute_force_top_k(rows[::7], rows, 4))


def test_handles_edge_case_vectors_and_empty_tables(spark):
    valid_rows = [(1, [2**31 + 1, 1]), (2, [2**31 + 3]), (3, []), (4, [-1, 5, 7])]
    df = create_small_dataframe(
        spark,
        [*valid_rows, *valid_rows, (4, [-2]), (None, [1]), (5, None), (6, [1, None])],
        VECTOR_SCHEMA,
    )
    df = df.selectExpr("*", "'x' AS score", "'x' AS part", "'x' AS rank")
    assert_same_rows(
        top_k_inner_products(df, df).collect(),
        brute_force_top_k(valid_rows, valid_rows, 5),
    )
    assert top_k_inner_products(df, df.limit(0)).isEmpty()
    assert top_k_inner_products(df.limit(0), df).isEmpty()
