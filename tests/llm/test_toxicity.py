"""Tests for toxicity scoring on held-out documents. Texts built here are synthetic, with mild insults in place of abuse."""

from random import Random
from statistics import fmean
from zlib import crc32

import pytest

from nearcast.llm import queries
from nearcast.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.helpers import make_df, collect_sorted
from tests.llm.samples import (
    documents,
    make_text,
    apply_word_edits,
    with_clashing_columns,
)

INSULTS = ["dolt", "nitwit", "buffoon", "numbskull", "oaf", "dunce"]
LABEL_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(rng, num_words):
    return " ".join(
        f"{make_text(rng, 30)} {rng.choice(INSULTS)}" for _ in range(num_words // 30)
    )


def fit(spark, examples, **kwargs):
    docs_df = documents(
        spark,
        [(i, text) for i, (text, _) in enumerate(examples)]
        + [(None, "dolt"), (0, examples[0][0])],
    )
    labels = [(i, label) for i, (_, label) in enumerate(examples)] + [
        (None, 1),
        (1, None),
        (0, examples[0][1]),
    ]
    return fit_toxicity(
        with_clashing_columns(docs_df),
        with_clashing_columns(make_df(spark, labels, LABEL_SCHEMA)),
        **kwargs,
    )


@pytest.fixture(scope="module")
def spam():
    return f"{make_text(Random(9), 200, vocabulary=10**9)} dolt"


@pytest.fixture(scope="module")
def model(spark, spam):
    rng = Random(1)
    examples = [(make_toxic_text(rng, 150), 1) for _ in range(120)] + [
        (make_text(rng, 150), 0) for _ in range(400)
    ]
    return fit(
        spark,
        examples
        + [(apply_word_edits(rng, spam, 2), 1) for _ in range(60)]
        + [(None, 1), ("", 0)],
    )


def predict_toxic(spark, model, texts):
    return [
        score >= 0.5
        for _, score in collect_sorted(
            score_toxicity(documents(spark, enumerate(texts)), model)
        )
    ]


def test_classifies_unseen_texts(spark, scattered, model):
    rng = Random(2)
    assert all(
        predict_toxic(
            spark,
            model,
            [make_toxic_text(rng, 150).upper().replace(" ", ", ") for _ in range(50)],
        )
    )
    assert not any(
        predict_toxic(
            spark, model, [make_text(rng, rng.randrange(1, 900)) for _ in range(200)]
        )
    )


def test_near_duplicate_toxic_examples_do_not_bias_benign_words(spark, model, spam):
    assert predict_toxic(spark, model, [spam.removesuffix("dolt")]) == [False]


def test_long_text_is_scored_without_truncation(spark, model):
    long_text = make_text(Random(3), 450_000)
    assert predict_toxic(
        spark, model, [long_text, f"{long_text} {' '.join(INSULTS * 2)}"]
    ) == [False, True]


def test_handles_edge_cases_and_empty_input(spark, model):
    rows = [(None, "fine"), (None, "you nitwit"), (1, None), (2, ""), (3, "1 ?")]
    rows += [(4, "fine"), (4, "fine"), (4, "buffoon")]
    docs_df = with_clashing_columns(documents(spark, rows))
    scores = [
        score for (score,) in collect_sorted(score_toxicity(docs_df, model), "score")
    ]
    assert (
        len(scores) == len(rows)
        and 0 < scores[0] == scores[5] < 0.5 < scores[6] <= scores[7] <= 1
    )
    non_toxic_df = drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns
    assert collect_sorted(non_toxic_df, "doc_id", "text") == [rows[0], *rows[2:7]]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_model_trained_without_toxic_examples_predicts_non_toxic(spark):
    examples = [("dolt", 1)] * 20 + [("fine", 0)] * 50
    untrained_model = fit_toxicity(
        documents(spark, []), make_df(spark, [], LABEL_SCHEMA)
    )
    for classifier in (
        untrained_model,
        fit(spark, examples[20:]),
        fit(spark, examples, sample_bytes=0),
    ):
        assert predict_toxic(spark, classifier, ["dolt", None]) == [False, False]


def test_held_out_accuracy_on_larger_sample(spark, samples):
    data_dir = f"{samples}/sf0.1"
    labels = dict(
        collect_sorted(queries.read_table(spark, data_dir, "labels"), "doc_id", "toxic")
    )
    rows = queries.toxicity(spark, data_dir).collect()
    assert len(rows) == queries.read_table(spark, data_dir, "documents").count()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        fmean(
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == 1
        )
        > 0.9
    )
    assert (
        fmean(
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == 0
        )
        < 0.01
    )
