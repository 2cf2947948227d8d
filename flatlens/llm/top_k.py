"""Exact top-k search by integer inner product, using Fagin's no-random-access (NRA) aggregation.

Candidates are hash-partitioned by id into shards, and queries into blocks, so identical vectors cause no skew. Each
task searches one shard for one block, and the partial top ``k`` results are merged per query. Nothing is broadcast.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from flatlens.llm.arrays import list_offsets

_BOUNDS_PER_BATCH = 1 << 20
_INT64_INFO = np.iinfo(np.int64)


def quantize(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize ``embedding`` components to ``floor(scale * x)``, dropping vectors with null or non-finite values."""
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    quantized = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return vectors.filter(is_finite).withColumn("embedding", quantized)


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``embedding``. A query never matches its own id, and ties go to the
    smaller id. Rows with a null id, vector or component are ignored, and duplicate ids keep only the greatest vector.
    Shorter vectors are zero-padded. Scores are clamped to the range of a long.
    """
    (queries, n_blocks), (candidates, n_shards) = _assign_partitions(
        queries, block_rows
    ), _assign_partitions(candidates, shard_rows)

    def explode_partition_ids(n_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(n_partitions - 1)))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard.sort_by("vec_id"), k)

    replicated_queries = queries.withColumnRenamed("part", "block").withColumn(
        "shard", explode_partition_ids(n_shards)
    )
    replicated_candidates = candidates.withColumnRenamed("part", "shard").withColumn(
        "block", explode_partition_ids(n_blocks)
    )
    cogrouped = replicated_queries.groupBy("block", "shard").cogroup(
        replicated_candidates.groupBy("block", "shard")
    )
    shard_results = cogrouped.applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def nra_top_k(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` candidate indexes and its scan depth. Ties go to the smaller index.

    Each dimension is a sorted list. Query weights can be positive or negative, so the lists are scanned inward from
    both ends, in one scan shared by all queries. Unseen values lie between the two cursors, which gives a lower and an
    upper bound on every score. A query stops once no candidate outside its top ``k`` has an upper bound that reaches
    the k-th best lower bound.
    """
    n_candidates, n_dims = candidates.shape
    order = np.argsort(candidates, axis=0)
    sorted_lists = np.take_along_axis(candidates, order, 0)
    columns = np.arange(n_dims)
    seen_values = np.zeros_like(candidates)
    is_unseen = np.ones(candidates.shape, bool)
    # Scale the scores so that subtracting the candidate index breaks ties without otherwise changing the ranking.
    weights = queries * n_candidates
    tie_breaker = np.arange(n_candidates).astype(candidates.dtype)
    top_indexes = np.zeros((len(queries), k), np.int64)
    depths = np.zeros(len(queries), np.int64)
    pending = np.arange(len(queries))
    depth = 0
    midpoint = (n_candidates + 1) // 2
    while len(pending):
        step = max(1, (midpoint - depth) // 2)
        for scan_range in (
            slice(depth, depth + step),
            slice(n_candidates - depth - step, n_candidates - depth),
        ):
            (
                seen_values[order[scan_range], columns],
                is_unseen[order[scan_range], columns],
            ) = (sorted_lists[scan_range], False)
        depth += step
        min_values = np.where(is_unseen, sorted_lists[depth - 1], seen_values)
        max_values = np.where(
            is_unseen, sorted_lists[n_candidates - depth], seen_values
        )
        centers = (max_values + min_values).T
        widths = (max_values - min_values).T
        for batch in np.array_split(
            pending, math.ceil(len(pending) * n_candidates / _BOUNDS_PER_BATCH)
        ):
            estimate = weights[batch] @ centers - tie_breaker
            margin = abs(weights[batch]) @ widths
            lower = estimate - margin
            upper = estimate + margin
            lower.partition(n_candidates - k, axis=1)
            may_qualify = upper >= lower[:, n_candidates - k, None]
            is_resolved = np.count_nonzero(may_qualify, axis=1) == k
            top_indexes[batch[is_resolved]] = np.nonzero(may_qualify[is_resolved])[
                1
            ].reshape(-1, k)
            depths[batch[is_resolved]] = depth
        pending = pending[depths[pending] == 0]
    return top_indexes, depths


def _assign_partitions(
    vectors: DataFrame, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Hash the valid, deduplicated vectors into partitions of about ``rows_per_partition`` rows.

    Returns the vectors with a ``part`` column, and the number of partitions.
    """
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & forall("embedding", isnotnull)
    )
    n_partitions = max(1, math.ceil(valid_vectors.count() / rows_per_partition))
    deduplicated = valid_vectors.groupBy(
        col("vec_id").cast("long").alias("vec_id")
    ).agg(F.max("embedding").alias("embedding"))
    return (
        deduplicated.withColumn(
            "part", pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")
        ),
        n_partitions,
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not (len(block) and len(shard)):
        return pa.table(
            dict.fromkeys(["query_id", "vec_id", "score"], np.zeros(0, np.int64))
        )
    queries, candidates = _to_matrix(block["embedding"].combine_chunks()), _to_matrix(
        shard["embedding"].combine_chunks()
    )
    n_dims = min(queries.shape[1], candidates.shape[1])
    score_bound = abs(queries.astype(float)).sum(1).max() * abs(
        candidates.astype(float)
    ).max(initial=1)
    # Doubles multiply fastest and are exact for integers below 2**53. Fall back to Python integers beyond that.
    exact_dtype = float if 4 * len(candidates) * (score_bound + 1) < 2**53 else object
    queries, candidates = queries[:, :n_dims].astype(exact_dtype), candidates[
        :, :n_dims
    ].astype(exact_dtype)

    top_indexes, _ = nra_top_k(queries, candidates, min(k + 1, len(candidates)))
    scores = np.column_stack(
        [(queries * candidates[indexes]).sum(1) for indexes in top_indexes.T]
    )
    query_ids, vec_ids = np.broadcast_arrays(
        block["vec_id"].to_numpy()[:, None], shard["vec_id"].to_numpy()[top_indexes]
    )
    is_not_self = query_ids != vec_ids
    scores = np.clip(scores[is_not_self], _INT64_INFO.min, _INT64_INFO.max).astype(
        np.int64
    )
    return pa.table(
        {
            "query_id": query_ids[is_not_self],
            "vec_id": vec_ids[is_not_self],
            "score": scores,
        }
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    sizes = np.diff(list_offsets(vectors))
    matrix = np.zeros((len(sizes), sizes.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix
