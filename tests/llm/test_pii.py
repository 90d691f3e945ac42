"""Tests for PII detection against reference regexes. All addresses and numbers are synthetic or public examples."""

import hashlib
import re
from random import Random

from nearcast.llm import queries
from nearcast.llm.pii import detect_pii
from tests.helpers import collect_sorted
from tests.llm.samples import (
    assert_one_native_projection,
    documents,
    with_clashing_columns,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    digits = extract_digits(text)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(PLAIN.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def collect_pii_spans(spark, texts):
    return [
        row.spans
        for row in detect_pii(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]


def test_base_pii_kinds_match_reference_on_random_text(spark):
    rng = Random(1)
    fragments = [
        *"a.@_-+ ()😀é\n٣",
        "x@y.z",
        "1.2.3.4",
        "256",
        "0255",
        "12",
        "4111111111111111",
        "+1 (555) 010-9999",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)
    ] + ["a@b.c_d@e.f"]
    for text, spans in zip(texts, collect_pii_spans(spark, texts), strict=True):
        assert [span[:3] for span in spans if span.kind in PLAIN] == reference_spans(
            text
        ), text
        assert all(text[span.start : span.end] == span.value for span in spans)


def test_checksums_validate_regex_matches(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 NOW": ["iban"],
        "pay to GB82 WEST 1234 5698 7654 33": [],
        "NO9386011117947": ["iban"],
        "4111-1111-1111-1111": ["card"],
        "4111-1111-1111-1112": [],
        "12345678Z": ["es_dni"],
        "12345678A": [],
        "routing 011000015": ["us_routing"],
        "routing 011000016": [],
        "INSEE 2 55 08 14 168 025 38, which passes Luhn too": ["card", "fr_nir"],
        "INSEE 2 55 08 14 168 025 37": [],
        "from 2001:db8::8a2e:370:7334.": ["ipv6"],
        "at 12:30:45 or a::b::c": [],
        "ssn 000-12-3456": [],
    }
    assert [
        [span.kind for span in spans] for spans in collect_pii_spans(spark, cases)
    ] == list(cases.values())


def test_context_words_adjust_scores_and_confirm_low_confidence_matches(spark):
    cases = {
        "10.0.0.1": [("ip", 0.6)],
        "Server 10.0.0.1": [("ip", 0.95)],
        "version 10.0.0.1": [("ip", 0.25)],
        "observer 10.0.0.1": [("ip", 0.6)],
        f"server{' ' * 50}10.0.0.1": [("ip", 0.6)],
        "078-05-1120": [],
        "078-05-1120 is my SSN": [("us_ssn", 0.75)],
        "(555) 010-9999": [],
        "TÉLÉPHONE: (555) 010-9999": [("local_phone", 0.65)],
        "call +1 (555) 010-9999": [("phone", 1.0)],
    }
    assert [
        [(span.kind, span.score) for span in spans]
        for spans in collect_pii_spans(spark, cases)
    ] == list(cases.values())


def test_handles_long_repetitive_text_and_many_spans(spark):
    prefixes = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 150_000,
        "a." * 150_000,
        "+1" + " " * 299_998,
    ]
    texts = [
        *[f"{prefix} x@y.z" for prefix in prefixes],
        "x@y" + ".z" * 100_000,
        "x@y.z " * 20_000,
    ]
    *prefixed_spans, long_domain_spans, repeated_spans = collect_pii_spans(spark, texts)
    assert [[span[:3] for span in spans] for spans in prefixed_spans] == [
        [("email", 300_001, 300_006)]
    ] * len(prefixes)
    assert [span[:3] for span in long_domain_spans] == [("email", 0, 200_003)]
    assert [span.start for span in repeated_spans] == list(range(0, 120_000, 6))


def test_handles_edge_cases_and_empty_input(spark):
    rows = [(None, "x@y.z"), (1, None), (2, ""), (3, "x@y.z"), (3, "x@y.z")]
    result_df = detect_pii(with_clashing_columns(documents(spark, rows)))
    assert collect_sorted(result_df, "doc_id", "size(spans)") == [
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 1),
    ]
    assert detect_pii(documents(spark, [])).collect() == []


def test_personal_data_query_matches_reference_on_sample(spark, sample_dir):
    result_df = queries.personal_data(spark, sample_dir)
    assert_one_native_projection(result_df)
    text_by_id = dict(
        collect_sorted(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    rows = result_df.collect()
    assert len(rows) == len(text_by_id) and any(row.spans for row in rows)
    for row in rows:
        spans = reference_spans(text_by_id[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PLAIN]
        assert row[1:7] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
