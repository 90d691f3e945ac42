"""Exact top-k inner-product search with pivot-based pruning.

Every vector's distances to a set of pivots are precomputed. By the triangle inequality, the distance
between two vectors is at least the largest difference of their pivot distances (Micó, Oncina and
Vidal, 1994), and since 2 q.x = |q|² + |x|² - |q - x|², that gives an upper bound on their score. Each
query scans candidates in descending order of this bound and stops once none can enter its top k.

Query blocks are cross-joined with candidate blocks, so memory per task is bounded, and each block pair
emits at most k rows per query. Pruning efficiency depends on the data, but the result is always exact.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from nearcast.llm.batches import Ragged, to_ragged_array
from nearcast.operators.dedup import top_n_per_key
from nearcast.scratch import materialize

# Bounds are quantized to this many steps up to the largest squared distance. One extra step absorbs float error.
_BOUND_STEPS = 30_000
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return `vec_id` and `vector`, quantizing each component x of `embedding` to floor(scale * x).

    Rows with a null id, a null vector or a null or non-finite component are dropped. Duplicate ids
    are resolved by keeping the greatest vector. Other columns are ignored.
    """

    def is_finite(x: Column) -> Column:
        return F.abs(x) < float("inf")

    valid_rows = embeddings.select("vec_id", "embedding").where(
        F.isnotnull("vec_id") & F.forall("embedding", is_finite)
    )
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(vector).alias("vector")
    )


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    pivots: int = 16,
    pivot_sample: int = 2_048,
    candidate_block: int = 8_192,
    query_block: int = 16_384,
) -> DataFrame:
    """Return `query_id`, `rank` (1-based), `vec_id` and `score` for up to `k` top matches per query, excluding itself.

    `vectors` is the output of `quantize`, and the queries are the rows that satisfy `is_query`.
    Ties go to the smaller id. Shorter or empty vectors are zero-padded. The result is empty if there
    are no vectors or no queries. Pivots are selected from a sample of `pivot_sample` vectors. A vector
    whose squared norm overflows 64 bits raises an error.
    """
    vectors = materialize(
        vectors.select("vec_id", "vector", is_query.alias("is_query"))
    )
    num_vectors, num_queries, width = vectors.agg(
        F.count("*"), F.count_if("is_query"), F.max(F.size("vector"))
    ).first()
    width = width or 1
    sample = (
        vectors.orderBy(F.xxhash64("vec_id")).limit(pivot_sample).toArrow()["vector"]
    )
    add_distances = partial(
        _compute_pivot_distances,
        pivots=_select_pivots(_to_matrix(sample.combine_chunks(), width), pivots),
    )
    indexed = materialize(
        vectors.mapInArrow(
            add_distances, f"{vectors.schema.toDDL()}, distances array<double>"
        )
    )

    block_counts = {
        "candidates": math.ceil(num_vectors / candidate_block) or 1,
        "queries": math.ceil(num_queries / query_block) or 1,
    }
    # Block pairs are compute-heavy for their size in bytes, so set the partition count explicitly.
    num_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def group_by_block_pair(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(block_counts[block_col])).cast("int")
        other_blocks = F.explode(
            F.sequence(F.lit(0), F.lit(block_counts[other_block_col] - 1))
        )
        return (
            df.withColumn(block_col, block)
            .withColumn(other_block_col, other_blocks)
            .repartition(num_partitions, *block_counts)
            .groupBy(*block_counts)
        )

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _search_block(queries, candidates, k, width)

    queries = group_by_block_pair(
        materialize(indexed.where("is_query")), "queries", "candidates"
    )
    block_pairs = queries.cogroup(group_by_block_pair(indexed, "candidates", "queries"))
    matches = block_pairs.applyInArrow(search, "query_id long, vec_id long, score long")
    top_matches = top_n_per_key(
        matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


class PivotTable:
    """A block of vectors with their distances to the pivots, one row of `distances` per pivot."""

    def __init__(self, block: pa.Table, width: int):
        self.ids = block["vec_id"].to_numpy()
        distances = to_ragged_array(block["distances"].combine_chunks()).values.reshape(
            len(block), -1
        )
        self.distances = np.ascontiguousarray(distances.T, np.float32)
        self._farthest = distances.max()
        vectors = _to_matrix(block["vector"].combine_chunks(), width)
        max_sq_norm = distances[:, 0].max() ** 2
        # Float multiplication is much faster, and is exact when both squared norms fit in the mantissa.
        self.vectors = vectors.astype(
            np.float32
            if max_sq_norm < 2**23
            else np.float64 if max_sq_norm < 2**52 else np.int64
        )

    def best(
        self, query: np.ndarray, query_distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top `k` ids and scores, highest score first, and the number of vectors scored."""
        differences = self.distances - query_distances[:, None]
        min_distances = np.abs(differences, out=differences).max(axis=0)
        upper_bounds = (
            query_distances[0] ** 2 + self.distances[0] ** 2 - min_distances**2
        ) / 2
        # Round the bounds up to 16-bit integers so they can be sorted in linear time.
        step_size = (
            max(self._farthest, float(query_distances.max()), 1) ** 2 / _BOUND_STEPS
        )
        quantized_bounds = np.ceil(upper_bounds / np.float32(step_size) + 1).astype(
            np.int16
        )
        order = np.argsort(-quantized_bounds, kind="stable")

        score_dtype = (
            np.int64 if np.int64 in (query.dtype, self.vectors.dtype) else None
        )
        ids = self.ids[:0]
        scores = self.ids[:0]
        num_scored = 0
        while num_scored < len(order) and (
            len(ids) < k
            or int(quantized_bounds[order[num_scored]]) * step_size >= scores[-1]
        ):
            batch_indices = order[num_scored : 3 * (num_scored + k)]
            num_scored += len(batch_indices)
            batch_scores = np.matmul(
                self.vectors.take(batch_indices, axis=0),
                query,
                dtype=score_dtype,
                casting="unsafe",
            )
            qualifies = slice(None) if len(ids) < k else batch_scores >= scores[-1]
            ids = np.concatenate([ids, self.ids[batch_indices[qualifies]]])
            scores = np.concatenate([scores, batch_scores[qualifies].astype(np.int64)])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
        return ids, scores, num_scored


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, width: int
) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _MATCH_SCHEMA.empty_table()
    query_table = PivotTable(queries, width)
    candidate_table = PivotTable(candidates, width)
    matches = []
    for query_id, vector, distances in zip(
        query_table.ids, query_table.vectors, query_table.distances.T
    ):
        ids, scores, _ = candidate_table.best(vector, distances, k + 1)
        matches.append(
            np.column_stack([np.full(len(ids), query_id), ids, scores])[
                ids != query_id
            ][:k]
        )
    return pa.table(list(np.concatenate(matches).T), schema=_MATCH_SCHEMA)


def _compute_pivot_distances(
    batches: Iterable[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = _to_matrix(batch["vector"], pivots.shape[1]).astype(float)
        distances = np.column_stack(
            [np.linalg.norm(points - pivot, axis=1) for pivot in pivots]
        )
        if (distances[:, 0] ** 2 >= 2.0**63).any():
            raise OverflowError(
                "a vector is too long for 64-bit scores; use a smaller scale"
            )
        distance_rows = Ragged(
            distances.ravel(), np.arange(len(points) + 1) * len(pivots)
        )
        yield batch.append_column("distances", distance_rows.to_arrow())


def _select_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting at the origin so the first distance is the vector's norm."""
    points = sample.astype(float)
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(points, axis=1)
    while len(pivots) < max_pivots and min_distances.any():
        pivots.append(points[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - pivots[-1], axis=1)
        )
    return np.array(pivots)


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    components = to_ragged_array(vectors)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < components.lengths[:, None]] = components.values
    return matrix
