"""Test exact deduplication against a group-by-text reference."""

import hashlib
import re
from random import Random

import pytest
from pyspark.sql import functions as F

from nearcast.llm import exact_dedup
from nearcast.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.helpers import collect_sorted
from tests.llm.samples import documents, get_physical_plan, with_clashing_columns

LONG_TEXT = "long " * 200_000
# The accented letter appears in both Unicode forms (NFC and NFD), which count as distinct texts.
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "e\u0301",
    "\0",
    *["hot"] * 12,
    *map(str, range(20)),
]


def corpus():
    rng = Random(1)
    texts = [*rng.choices(TEXTS, k=120), LONG_TEXT, LONG_TEXT, f"{LONG_TEXT}."]
    return list(zip(rng.sample(range(-100, 900), len(texts)), texts))


def expected_marks(rows, select_id):
    ids_by_text = {
        text or "": [i for i, other in rows if (other or "") == (text or "")]
        for _, text in rows
    }
    return sorted(
        (i, select_id(ids := ids_by_text[text or ""]), len(ids), i == select_id(ids))
        for i, text in rows
    )


@pytest.mark.parametrize(
    ("keep", "best", "runs", "fan_in"),
    [("smallest", min, 11, 2), ("largest", max, 1, 8)],
)
def test_marked_duplicates_match_group_by_text(
    spark, as_if_large, keep, best, runs, fan_in
):
    rows = corpus()
    actual = collect_sorted(
        mark_exact_duplicates(documents(spark, rows).repartition(runs), keep, fan_in)
    )
    assert [row[:4] for row in actual] == expected_marks(rows, best)
    assert [row[4] for row in actual] == [
        hashlib.sha256((text or "").encode()).digest() for _, text in sorted(rows)
    ]


def test_merges_sorted_runs_in_logarithmic_passes(spark, monkeypatch):
    plans, materialize = [], exact_dedup.materialize
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    mark_exact_duplicates(documents(spark, corpus()).repartition(10), fan_in=3)
    assert (
        len(re.findall(r"Exchange hashpartitioning\(run#\w+, slice#", plans[-1])) == 3
    )
    assert "SortAggregate" in plans[-1] and not re.search(
        "HashAggregate|Python", plans[-1]
    )


def test_distinguishes_texts_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda text: F.lit(bytes(32)))
    monkeypatch.setattr(exact_dedup, "_checksum", lambda text: F.length(text) % 2)
    rows = corpus()
    assert [
        row[:4] for row in collect_sorted(mark_exact_duplicates(documents(spark, rows)))
    ] == expected_marks(rows, min)


@pytest.mark.parametrize(("keep", "of_b"), [("smallest", 2), ("largest", 3)])
def test_keeps_one_row_per_text_and_preserves_columns(spark, keep, of_b):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "b"),
        (2, "b"),
        (3, "b"),
        (3, "c"),
        (None, "d"),
        (None, "d"),
        (4, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    expected = [(None, "d"), (1, "a"), (of_b, "b"), (3, "c"), (4, None)]
    deduped_df = drop_exact_duplicates(docs, keep)
    assert deduped_df.columns == docs.columns
    assert collect_sorted(deduped_df, "doc_id", "text") == expected
    assert collect_sorted(
        mark_exact_duplicates(docs, keep).where("kept"), "doc_id"
    ) == [row[:1] for row in expected]


def test_empty_input(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []
