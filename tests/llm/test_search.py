"""Tests for pivot-based vector search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nearcast.llm.search import (
    PivotTable,
    _select_pivots,
    _compute_pivot_distances,
    quantize,
    top_inner_products,
)
from tests.helpers import make_df, collect_sorted
from tests.llm.samples import with_clashing_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def reference_top_k(rows, query_stride, k):
    vectors = {}
    for vec_id, embedding in rows:
        if None not in (vec_id, embedding) and all(
            x is not None and math.isfinite(x) for x in embedding
        ):
            vectors[vec_id] = max(
                vectors.get(vec_id, []), [math.floor(64 * x) for x in embedding]
            )
    result = []
    for query_id in sorted(i for i in vectors if i % query_stride == 0):
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vectors[i])), i)
            for i in vectors
            if i != query_id
        ]
        result += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], start=1)
        ]
    return result


def search(spark, rows, query_stride, k, **kwargs):
    vectors_df = quantize(
        with_clashing_columns(make_df(spark, rows, EMBEDDING_SCHEMA)), 64
    )
    return collect_sorted(
        top_inner_products(vectors_df, F.col("vec_id") % query_stride == 0, k, **kwargs)
    )


@pytest.mark.parametrize(("width", "spread"), [(2, 0.05), (3, 1e6), (24, 1)])
def test_results_match_brute_force_across_blocks(spark, scattered, width, spread):
    rng = np.random.default_rng(width)
    vectors = (
        rng.normal(size=(300, width)) * rng.lognormal(size=(300, 1)) * spread / 9
    ).tolist()
    vectors += [vectors[0]] * 150 + [
        [0.0] * width,
        [],
        [-1.0],
        None,
        [None] * width,
        [math.nan],
        [-math.inf],
    ]
    rows = [(i - 20, vector) for i, vector in enumerate(vectors)] + [
        (None, vectors[1]),
        (0, vectors[2]),
        (5, None),
    ]
    actual = search(
        spark,
        rows,
        5,
        4,
        pivots=5,
        pivot_sample=50,
        candidate_block=160,
        query_block=40,
    )
    assert actual == reference_top_k(rows, 5, 4)


def test_bounds_prune_most_candidates_in_low_dimensions():
    angles = np.random.default_rng(1).uniform(0, math.tau, 5000)
    vectors = (1000 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(
        np.int64
    )
    batch = pa.record_batch({"vec_id": range(5000), "vector": list(vectors)})
    table = PivotTable(
        pa.Table.from_batches(
            _compute_pivot_distances([batch], _select_pivots(vectors, 8))
        ),
        2,
    )
    _, scores, num_scored = table.best(vectors[0], table.distances[:, 0], 10)
    assert scores.tolist() == sorted(vectors @ vectors[0], reverse=True)[:10]
    assert num_scored < 250


@pytest.mark.parametrize("ids", [[], [0], [1, 2], [0, 1, 2]], ids=str)
def test_handles_fewer_than_k_candidates_and_empty_input(spark, ids):
    rows = [(i, [1.0, -i]) for i in ids]
    assert search(spark, rows, 20, 20) == reference_top_k(rows, 20, 20)
