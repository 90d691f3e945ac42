"""Test source mixing: exact targets, totals within tolerance, and unbiased, deterministic sampling."""

from collections import Counter
from fractions import Fraction
from math import ceil, floor
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nearcast.llm import queries
from nearcast.llm.mixing import _pivotal_sample, mix, plan_mix
from nearcast.llm.queries import cyclic_weight
from tests.helpers import collect_sorted
from tests.llm.samples import documents, with_clashing_columns


def reference_targets(source_sizes):
    weights = {
        name: i % 3 + 1
        for i, name in enumerate(
            sorted(source_sizes, key=lambda name: (name is None, name or ""))
        )
    }
    capped = {}
    while True:
        uncapped_weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        budget = sum(source_sizes.values()) - sum(capped.values())
        targets = {
            name: Fraction(budget * weight, sum(uncapped_weights.values()))
            for name, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                name: 3 * source_sizes[name]
                for name in uncapped_weights
                if targets[name] > 3 * source_sizes[name]
            }
        ):
            return targets | capped
        capped |= newly_capped


def assert_near_targets(plan, source_by_doc_id):
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in plan:
        source = source_by_doc_id[row.doc_id]
        source_sizes[source] += row.size
        sampled_sizes[source] += row.taken
        max_doc_sizes[source] = max(max_doc_sizes[source], row.size)
    targets = reference_targets(source_sizes)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2 + 1e-6
        for source in source_sizes
    )
    for row in plan:
        source = source_by_doc_id[row.doc_id]
        assert (row.source_size, row.target) == (
            source_sizes[source],
            pytest.approx(float(targets[source])),
        )
        assert row.taken == row.copies * row.size
        sampling_rate = targets[source] / source_sizes[source] if row.size else 0
        assert floor(sampling_rate) <= row.copies <= ceil(sampling_rate)


def test_deep_sampling_tree_meets_targets_regardless_of_partitioning(
    spark, as_if_large
):
    rng = Random(1)
    sources = ["hot"] * 30 + ["b", "B", "", "～", None] * 4 + ["😀", "rare"]
    rows = [
        (i, "w " * int(rng.lognormvariate(3, 1)), None, rng.choice(sources))
        for i in range(500)
    ]
    rows += [
        (500, None, None, "silent"),
        (501, "a\x1cb\x0bc\u00a0d", None, "tiny"),
        (502, "w " * 9_000, None, "hot"),
    ]
    plan = plan_mix(documents(spark, rows), cyclic_weight, fan_in=8).collect()
    assert_near_targets(plan, {row[0]: row[3] for row in rows})
    assert [row.size for row in sorted(plan)[500:]] == [0, 2, 9_000]
    repartitioned_plan = plan_mix(
        documents(spark, rows[::-1]).repartition(5), cyclic_weight, fan_in=8
    ).collect()
    assert sorted(repartitioned_plan) == sorted(plan)


def test_pivotal_sampling_preserves_total_and_inclusion_probabilities():
    trials = 20_000
    sizes = np.array([900, 300, 40, 40, 7, 1])
    probabilities = np.array([0.3, 0.9, 0.5, 0.1, 0.7, 0.2])
    columns = [
        [sizes] * trials,
        [sizes * probabilities] * trials,
        list(np.random.default_rng(1).random((trials, 6))),
    ]
    masses = np.array(_pivotal_sample(*map(pa.array, columns)).to_pylist())
    assert masses.sum(axis=1) == pytest.approx(sizes @ probabilities)
    assert ((masses > 0) & (masses < sizes)).sum(axis=1).max() == 1
    assert (masses / sizes).mean(axis=0) == pytest.approx(probabilities, abs=0.015)


def test_samples_large_documents_without_bias_and_meets_targets(spark):
    sizes = [1000] + [40] * 50
    rows = [
        (100 * source + i, "w " * size, None, str(source))
        for source in range(200)
        for i, size in enumerate(sizes)
    ]
    plan_df = plan_mix(
        documents(spark, rows), lambda source, position: F.lit(1), budget=0.4
    )
    assert set(
        collect_sorted(plan_df.groupBy("source").sum("taken").drop("source"))
    ) == {(1200,)}
    assert collect_sorted(plan_df.where("size = 1000"), "avg(copies)")[0][
        0
    ] == pytest.approx(0.4, abs=0.1)


def test_mix_upsamples_full_rows_and_skips_invalid_or_unweighted_rows(spark):
    rows = [(1, "a b", None, "wanted")] * 2 + [
        (None, "a", None, "wanted"),
        (2, None, "x", "wanted"),
    ]
    rows += [(3, "w " * 300_000, None, "unweighted"), (4, "c", None, None)]
    docs = with_clashing_columns(documents(spark, rows))
    mixed_df = mix(
        docs,
        lambda source, position: F.when(~source.eqNullSafe("unweighted"), 1),
        max_copies=2,
    )
    assert mixed_df.columns == docs.columns
    assert (
        collect_sorted(mixed_df, "doc_id", "text", "copy")
        == [(1, "a b", "extra")] * 2 + [(4, "c", "extra")] * 2
    )


def test_empty_input(spark):
    assert plan_mix(documents(spark, []), cyclic_weight).collect() == []


def test_source_mix_query_on_sample_data(spark, sample_dir):
    docs = collect_sorted(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text", "source"
    )
    plan = sorted(queries.source_mix(spark, sample_dir).collect())
    assert [row[:2] for row in plan] == [
        (doc_id, len(text.encode().split())) for doc_id, text, _ in docs
    ]
    assert_near_targets(plan, {doc_id: source for doc_id, _, source in docs})
