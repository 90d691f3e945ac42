"""Test license scanning against a reference that runs every rule on every text and compares all detection pairs."""

import re
from random import Random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from nearcast.llm import queries
from nearcast.llm.license_rules import PLAIN_NAME_RULES, RULES
from nearcast.llm.licenses import WORD_PATTERN, scan_licenses
from tests.helpers import collect_sorted
from tests.llm.samples import (
    assert_one_native_projection,
    documents,
    with_clashing_columns,
)

PATTERNS = [re.compile(f"(?<![^ ])(?:{rule.pattern})(?![^ ])") for rule in RULES]


def tokenize(text):
    return re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def reference_detections(text):
    """Return (start, end, rule, suppressed) for every rule match, without the keyword prefilter."""
    normalized = " ".join(tokenize(text))
    detections = []
    unsuppressed = []
    for rule_id, pattern in enumerate(PATTERNS):
        for match in pattern.finditer(normalized):
            detections.append(
                (
                    normalized.count(" ", 0, match.start()),
                    normalized.count(" ", 0, match.end()) + 1,
                    rule_id,
                )
            )
    for start, end, rule_id in sorted(
        detections, key=lambda d: (-RULES[d[2]].priority, d[0], -d[1], d[2])
    ):
        if not any(
            (
                s < end and start < e
                if RULES[other_rule_id].priority > RULES[rule_id].priority
                else s <= start and end <= e
            )
            for s, e, other_rule_id in unsuppressed
        ):
            unsuppressed.append((start, end, rule_id))
    return sorted(
        (*detection, detection not in unsuppressed) for detection in detections
    )


def get_all_rule_phrases():
    phrases = []

    @settings(
        max_examples=4,
        derandomize=True,
        database=None,
        deadline=None,
        suppress_health_check=list(HealthCheck),
    )
    @given(
        st.tuples(
            *[
                st.from_regex(rule.pattern.replace("[^ ]+", "word"), fullmatch=True)
                for rule in RULES
            ]
        )
    )
    def collect_examples(examples):
        phrases.extend(enumerate(examples))

    collect_examples()
    return phrases


def scan_texts(spark, texts):
    return scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()


def test_all_rules_pass_prefilter_and_overlap_resolution_matches_brute_force(spark):
    rng, phrases = Random(1), get_all_rule_phrases()
    texts = [
        phrase.replace(" ", rng.choice([" ", "-", ".\n"])) for _, phrase in phrases
    ]
    texts += [
        " ".join(rng.choices([*texts, *["gnu", "license", "2.0", "é"] * 99], k=9))
        for _ in range(200)
    ]
    rows = scan_texts(spark, texts)
    for text, row in zip(texts, rows, strict=True):
        assert sorted(
            (d.start, d.end, d.rule, d.suppressed) for d in row.detections
        ) == reference_detections(text), text
    assert all(
        rule_id in [d.rule for d in row.detections]
        for (rule_id, _), row in zip(phrases, rows)
    )
    assert len(RULES) > 250


def test_prefers_most_specific_match(spark):
    cases = {
        "Licensed under CC BY-NC 4.0.": (["cc-by-nc-4.0"], 0.5),
        "the GNU Lesser General Public License": (["lgpl"], 0.25),
        "// SPDX-License-Identifier: GPL-2.0-or-later": (["gpl-2.0-or-later"], 0.75),
        "MIT License, or else the Apache License, Version 2.0": (
            ["apache-2.0", "mit"],
            0.5,
        ),
        "The Software shall be used for Good, not Evil.": (["json"], 1.0),
        "permit license; MİT license; mit licenſe; mit\u00a0license; Kaffee mit Milch": (
            [],
            0.0,
        ),
    }
    assert [(row.labels, row.score) for row in scan_texts(spark, cases)] == list(
        cases.values()
    )


def test_handles_long_texts_and_many_detections(spark):
    long_text_row, many_matches_row = scan_texts(
        spark, ["word " * 200_000 + "CC BY", "cc by sa " * 8_000]
    )
    assert (long_text_row.n_words, long_text_row.detections[0].start) == (
        200_002,
        200_000,
    )
    assert [d.start for d in many_matches_row.detections if not d.suppressed] == list(
        range(0, 24_000, 3)
    )


def test_edge_cases_and_empty_input(spark):
    rows = [(None, "cc by"), (1, None), (2, "?!"), (3, "cc by"), (3, "cc by")]
    actual = collect_sorted(
        scan_licenses(with_clashing_columns(documents(spark, rows))),
        "doc_id",
        "n_words",
        "score",
    )
    assert actual == [(None, 2, 0.25), (1, 0, 0), (2, 0, 0), (3, 2, 0.25), (3, 2, 0.25)]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_licenses_query_on_sample_data(spark, sample_dir):
    result_df = queries.licenses(spark, sample_dir)
    assert_one_native_projection(result_df)
    texts = dict(
        collect_sorted(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    rows = result_df.collect()
    assert len(rows) == len(texts) and any(row.n_base for row in rows)
    for row in rows:
        words, names = tokenize(texts[row.doc_id]), [
            (rule.label, rule.pattern.split()) for rule in PLAIN_NAME_RULES
        ]
        matches = [
            (i, label)
            for i in range(len(words))
            for label, name in names
            if words[i : i + len(name)] == name
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_bounds = min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (len(words), len(matches), *start_bounds, ",".join(labels))
        assert set(labels) <= set(row.labels.split(","))
