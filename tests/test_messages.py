"""Tests for parsing messages, epoch timestamps and text lines. The malformed messages are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from nearcast.functions.times import (
    MIN_EPOCH_SECONDS,
    MAX_EPOCH_SECONDS,
    epoch_to_timestamp,
)
from nearcast.operators.decode import enforce_schema, decode_json
from nearcast.plans.campaigns import END, START_COLUMN, filter_active
from nearcast.plans.topics import field_drift, lines_to_records, to_typed_table
from nearcast.schemas import CLIENT_PING_SCHEMA
from tests.helpers import make_df, collect_sorted

MESSAGE_SCHEMA = (
    StructType().add("text", "string").add("whole", "integer").add("real", "double")
)
MALFORMED_ROW = (None, None, None, "malformed")

DECODE_CASES = {
    b'{"text": "a", "whole": 1, "real": 2}': ("a", 1, 2.0, None),
    b' {"real":1e2,"other":{"text":"}"}}\n': (None, None, 100.0, None),
    b'{"text": 5, "Whole": 1}': ("5", None, None, None),
    b'{"text": "#\\u00e9\\"\\\\", "whole": null}': ('#é"\\', None, None, None),
    b'{"text": "a", "text": "b", "whole": "x", "whole": 2}': ("b", 2, None, None),
    b'{"whole": 2, "whole": "3"}': (None, None, None, "wrong_type"),
    b'{"text": "a", "whole": 2147483648, "real": 1}': ("a", None, 1.0, "wrong_type"),
    b'{"whole": 1.0, "real": 0.5}': (None, None, 0.5, "wrong_type"),
    b'{"real": "NaN", "whole": 1}': (None, 1, None, "wrong_type"),
    b'{"real": [1], "text": "a"}': ("a", None, None, "wrong_type"),
    b'{"text": "a", "whole": 1': MALFORMED_ROW,
    b'{"text": "a"} trailing': MALFORMED_ROW,
    b'{"text": "a"},{"text": "b"}': MALFORMED_ROW,
    b'{"text": "a"}]': MALFORMED_ROW,
    b'[{"text": "a"}]': MALFORMED_ROW,
    b"{'text': 'a'}": MALFORMED_ROW,
    b'{"real": NaN}': MALFORMED_ROW,
    b'{"text": "\xff"}': MALFORMED_ROW,
    b"null": MALFORMED_ROW,
    b" ": MALFORMED_ROW,
    b"": (None, None, None, "empty"),
    None: (None, None, None, "empty"),
}


def decode(spark, payloads):
    records_df = make_df(spark, enumerate(payloads), "place int, msg_value binary")
    decoded_df = decode_json(records_df, MESSAGE_SCHEMA, keep=["place"])
    return [
        row[1:]
        for row in collect_sorted(
            decoded_df, "place", *MESSAGE_SCHEMA.names, "decode_error"
        )
    ]


def test_decode_json_requires_single_object_and_nulls_only_mistyped_fields(spark):
    assert dict(zip(DECODE_CASES, decode(spark, DECODE_CASES))) == DECODE_CASES


SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(-(2**40), 2**40)
    | st.floats(-1e9, 1e9)
    | st.text()
)
VALUES = (
    SCALARS
    | st.lists(SCALARS, max_size=2)
    | st.dictionaries(st.sampled_from(MESSAGE_SCHEMA.names), SCALARS)
)
MESSAGES = st.fixed_dictionaries(
    {}, optional={"text": st.text(), "whole": VALUES, "real": VALUES, "extra": VALUES}
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(MESSAGES, min_size=25, max_size=25), st.booleans())
def test_decode_json_matches_python_reference(spark, messages, ensure_ascii):
    def get_expected_fields(message):
        int_value = message.get("whole")
        double_value = message.get("real")
        is_int32 = type(int_value) is int and -(2**31) <= int_value < 2**31
        return (
            message.get("text"),
            int_value if is_int32 else None,
            double_value if type(double_value) in (int, float) else None,
        )

    decoded_rows = decode(
        spark,
        [
            json.dumps(message, ensure_ascii=ensure_ascii).encode()
            for message in messages
        ],
    )
    assert [row[:3] for row in decoded_rows] == [
        get_expected_fields(message) for message in messages
    ]


def test_field_drift_reports_duplicate_field_once_with_last_type(spark):
    payload = (
        b'{"lat": 1, "lat": "1", "tags": [{}], "on": true, "text": "{", "gone": null}'
    )
    drift_df = field_drift(
        make_df(spark, [(payload, 0)], "msg_value binary, msg_timestamp timestamp"),
        CLIENT_PING_SCHEMA,
    )
    assert collect_sorted(drift_df, "field_name", "json_type", "declared") == [
        ("gone", "null", False),
        ("lat", "string", True),
        ("on", "boolean", False),
        ("tags", "array", False),
        ("text", "string", False),
    ]


def test_field_drift_skips_same_messages_as_decode_json(spark):
    invalid_values = [
        b"1.",
        b"01",
        b"1.5.5",
        b"1.5e",
        b"--1",
        b"12 3",
        b'"\\x"',
        b'"\\u12"',
        b'"\t"',
        b'"a""b"',
        b'"a\\"',
    ]
    valid_values = [b"-12.5e3", b"0", b'"\\u00e9\\\\"', b'["a:1,", "b\\":\\"c"]']
    payloads = [
        *DECODE_CASES,
        *[b'{"text": %s}' % value for value in invalid_values + valid_values],
    ]
    # Tag each message with a field named after its index so it can be identified in the report.
    tagged_payloads = [
        payload and payload.replace(b"{", b'{"%d": 1, ' % i, 1)
        for i, payload in enumerate(payloads)
    ]
    records_df = make_df(
        spark,
        [(payload, 0) for payload in tagged_payloads],
        "msg_value binary, msg_timestamp timestamp",
    )

    reported_indices = [
        int(name)
        for (name,) in collect_sorted(
            field_drift(records_df, MESSAGE_SCHEMA), "field_name"
        )
        if name.isdigit()
    ]
    errors = [row[-1] for row in decode(spark, tagged_payloads)]
    assert sorted(reported_indices) == [
        i for i, error in enumerate(errors) if error in (None, "wrong_type")
    ]


def test_envelope_column_is_prefixed_on_collision_with_payload_field(spark):
    records_df = make_df(
        spark, [(b'{"text": "inner"}', "outer")], "msg_value binary, text string"
    )
    assert collect_sorted(
        to_typed_table(records_df, MESSAGE_SCHEMA), "text", "record_text"
    ) == [("inner", "outer")]


@pytest.mark.parametrize(
    ("options", "micros"),
    [
        (
            {},
            {
                1.999: 10**6,
                -2.5: -2 * 10**6,
                -0.5: 0,
                1.7e12: None,
                1e300: None,
                float("inf"): None,
            },
        ),
        (
            {},
            {
                MIN_EPOCH_SECONDS - 0.5: MIN_EPOCH_SECONDS * 10**6,
                MIN_EPOCH_SECONDS - 1: None,
                MAX_EPOCH_SECONDS + 1: None,
            },
        ),
        (
            {"keep_fraction": True},
            {1_659_304_828.617: 1_659_304_828_617_000, -2.5: -2_500_000},
        ),
        ({"unit": "ms"}, {1_659_304_828_617: 1_659_304_828_000_000}),
    ],
)
def test_epoch_to_timestamp(spark, options, micros):
    epochs_df = make_df(spark, [(epoch,) for epoch in micros], "epoch double")
    assert (
        dict(
            collect_sorted(
                epochs_df.withColumn("time", epoch_to_timestamp("epoch", **options))
            )
        )
        == micros
    )


def test_filter_active_uses_exclusive_bounds(spark):
    periods_df = make_df(
        spark,
        [(9, 11), (10, 11), (9, 10), (None, 11), (9, None), (11, 9)],
        f"{START_COLUMN} long, {END} long",
    )
    assert collect_sorted(filter_active(periods_df, 10)) == [(9, 11)]


def test_lines_to_records_splits_on_first_colon(spark):
    lines_df = make_df(
        spark,
        enumerate(["k:a:b", "", "none", ":v", "k:"]),
        "line_no long, line_text string",
    )
    assert collect_sorted(lines_to_records(lines_df)) == [
        (0, "k", "a:b"),
        (2, None, "none"),
        (3, "", "v"),
        (4, "k", ""),
    ]


def test_enforce_schema_rejects_schema_violations(spark):
    schema = StructType().add("id", "long", nullable=False).add("note", "string")
    assert collect_sorted(
        enforce_schema(
            make_df(spark, [(None, 1, 2)], "note string, id long, other int"), schema
        )
    ) == [(1, None)]
    with pytest.raises(
        TypeError,
        match="id should be bigint but is int; note should be string but is missing",
    ):
        enforce_schema(make_df(spark, [(1,)], "id int"), schema)
    with pytest.raises(PySparkException, match="id must not be null"):
        enforce_schema(
            make_df(spark, [(None, "x")], "id long, note string"), schema
        ).collect()
