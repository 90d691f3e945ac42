"""Test language identification on held-out documents. The languages generated here are synthetic."""

from random import Random
from statistics import fmean
from zlib import crc32

import numpy as np
import pytest

from nearcast.llm import queries
from nearcast.llm.language import (
    BloomFilterConfig,
    fit_language_filters,
    identify_languages,
)
from tests.helpers import collect_sorted
from tests.llm.samples import documents, with_clashing_columns


def make_language_text(rng, language, num_words, syllables=12):
    inventory = Random(language).sample(
        [c + v for c in "bcdfghjklmnprstvzñßж" for v in "aeiouéя"], syllables
    )
    return " ".join(
        "".join(rng.choices(inventory, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def test_supports_more_than_eight_languages(spark, as_if_large):
    rng = Random(1)
    languages = [f"l{i:02d}" for i in range(19)]
    rows = [
        (i, make_language_text(rng, language, 60), language)
        for i, language in enumerate(languages * 8)
    ]
    filters = fit_language_filters(documents(spark, rows[38:]))
    predictions = collect_sorted(
        identify_languages(documents(spark, [row[:2] for row in rows[:38]]), filters)
    )
    assert [row[1] for row in predictions] == languages * 2
    assert all(0.3 < row[2] <= 1 for row in predictions)


def test_saturated_bloom_filter_false_positives_do_not_bias_predictions(spark):
    rng = Random(2)
    config = BloomFilterConfig(orders=(5,), slot_bits=15, probes=1)
    train_rows = [
        (1, make_language_text(rng, "rich", 25_000, syllables=60), "rich"),
        (2, make_language_text(rng, "poor", 300), "poor"),
    ]
    filters = fit_language_filters(documents(spark, train_rows), shape=config)
    assert filters.false_positives[1] == pytest.approx(
        np.mean(filters.planes.value[0] >> 1), rel=1e-3
    )
    assert filters.false_positives[1] > 0.8
    held_out_docs = documents(
        spark, [(i, make_language_text(rng, "poor", 400)) for i in range(10)]
    )
    assert set(
        collect_sorted(identify_languages(held_out_docs, filters), "lang_pred")
    ) == {("poor",)}


def test_chunking_long_texts_preserves_scores(spark, monkeypatch):
    rng = Random(3)
    docs = documents(
        spark,
        [
            (i, make_language_text(rng, f"l{i % 3}", i * i), f"l{i % 3}")
            for i in range(12)
        ],
    )
    filters = fit_language_filters(docs.where("doc_id < 7"))
    expected = collect_sorted(identify_languages(docs, filters))
    monkeypatch.setattr("nearcast.llm.language._PART_LETTERS", 13)
    assert collect_sorted(identify_languages(docs, filters)) == expected


def test_edge_cases_and_empty_input(spark):
    greek = "αβγ δεζ ηθι "
    latin = "abc def ghi "
    train_rows = [(1, greek, "el"), (1, greek, "el"), (2, latin, "la"), (3, None, "xx")]
    train_rows += [(4, greek, None), (None, "q", "q")]
    filters = fit_language_filters(with_clashing_columns(documents(spark, train_rows)))
    assert filters.languages == ["el", "la"]

    rows = [
        (None, "ABC"),
        (1, None),
        (2, ""),
        (3, "12 ½ 😀?"),
        (4, "漢𠀀"),
        (5, latin, "el"),
        (5, latin, "el"),
    ]
    rows.append((6, greek * 20_000 + latin * 30_000))
    predictions = collect_sorted(
        identify_languages(with_clashing_columns(documents(spark, rows)), filters)
    )
    assert [row[1] for row in predictions] == [
        "la",
        "und",
        "und",
        "und",
        "el",
        "la",
        "la",
        "la",
    ]
    assert [row[2] for row in predictions[1:5]] == [0] * 4
    assert identify_languages(documents(spark, []), filters).collect() == []
    empty_filters = fit_language_filters(documents(spark, []))
    assert set(
        collect_sorted(
            identify_languages(documents(spark, rows), empty_filters),
            "lang_pred",
            "score",
        )
    ) == {("und", 0)}


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_labels = dict(
        collect_sorted(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "lang"
        )
    )
    rows = queries.languages(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (i, crc32(str(i).encode()) % 3 == 1) for i in true_labels
    ]
    assert (
        fmean(row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out)
        > 0.97
    )
