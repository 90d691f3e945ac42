"""Tests for the corpus pipeline: per stage on synthetic and edge-case rows, and end to end on the sample dataset."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from nearcast.files import list_names
from nearcast.llm import queries
from nearcast.scratch import materialize, get_scratch_root
from tests.compare import to_sorted_tuples, run_sql
from tests.helpers import collect_sorted
from tests.llm.samples import (
    documents,
    make_text,
    apply_word_edits,
    with_clashing_columns,
)


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    rng = Random(1)
    clean_rows = [
        (i, make_text(rng, 120), None, ["a", "b", None][i % 3]) for i in range(30)
    ]
    # The abusive text is synthetic test data.
    rows_to_drop = [
        (40, "you stupid worthless idiot"),
        (41, *clean_rows[0][1:]),
        (42, apply_word_edits(rng, clean_rows[1][1], 1)),
    ]
    edge_case_rows = [
        clean_rows[2],
        (None, "no id"),
        (50, None),
        (51, ""),
        (52, make_text(rng, 6_000), "xx", "c"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, clean_rows + rows_to_drop + edge_case_rows)
    )
    columns = docs_df.columns
    id_counts = [Counter(i for (i,) in collect_sorted(docs_df, "doc_id"))]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        assert docs_df.columns == columns
        id_counts.append(Counter(i for (i,) in collect_sorted(docs_df, "doc_id")))

    assert [
        sorted(before - after) for before, after in zip(id_counts, id_counts[1:4])
    ] == [[40], [0, 2, 50], [42]]
    assert (
        set(id_counts[4]) == set(id_counts[3]) - {None, 51} - ({52} - set(id_counts[4]))
        and max(id_counts[4].values()) == 3
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, sample_dir)
    assert (
        Counter(i for (i,) in collect_sorted(packed_df.where("piece = 0"), "doc_id"))
        == id_counts[4]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, sample_dir, name, stage):
    rows = [
        (None, None),
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
        (2, ""),
        (3, "long " * 100_000),
    ]
    expected = {
        "toxicity": [None, None, 1, 1, 2, 3],
        "exact_dedup": [None, 1, 2, 3],
        "near_dedup": [None, None, 1, 2, 3],
        "mixing": [1, 3],
        "packing": [None, None, 1, 1, 2] + [3] * 25,
    }
    result_df = stage(spark, with_clashing_columns(documents(spark, rows)), sample_dir)
    assert [i for (i,) in collect_sorted(result_df, "doc_id")] == expected[name]
    assert stage(spark, documents(spark, []), sample_dir).collect() == []


def test_full_pipeline_deduplicates_and_packs_efficiently(spark, sample_dir):
    initial_table_count = len(list_names(spark, get_scratch_root(spark)))
    packed_df = corpus_pipeline.run(spark, sample_dir)
    assert len(list_names(spark, get_scratch_root(spark))) == initial_table_count + 1
    doc_to_group = {
        doc_id: group
        for doc_id, _, group in to_sorted_tuples(
            run_sql(sample_dir, queries.NEAR_DUPLICATES_SQL)
        )
    }
    id_counts = Counter(
        i for (i,) in collect_sorted(packed_df.where("piece = 0"), "doc_id")
    )
    assert (
        len({doc_to_group[i] for i in id_counts})
        == len(id_counts)
        > len(doc_to_group) / 2
    )
    assert 1 < max(id_counts.values()) <= 3
    ((num_tokens, num_bytes, num_sequences),) = collect_sorted(
        packed_df, "sum(length)", "sum(length(ids))", "count(DISTINCT sequence_id)"
    )
    assert num_bytes == 4 * num_tokens > 0.99 * 4 * 4096 * num_sequences
