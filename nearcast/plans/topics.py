"""Payload-agnostic operations on topic records: typed views, text feeds and audits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearcast.functions.messages import (
    DECODE_ERROR,
    decode_utf8,
    infer_field_types,
    format_keyed_line,
    extract_line_key,
    extract_line_value,
    outline,
)
from nearcast.operators.decode import decode_json
from nearcast.schemas import RECORD_ID_COLUMNS, SEQUENCE_COLUMN


def to_typed_table(records: DataFrame, schema: StructType) -> DataFrame:
    """Return the decoded fields followed by the envelope columns, with the key and value as strings.

    Envelope columns whose names collide with a schema field are prefixed with `record_`.
    """

    def build_envelope_column(name: str) -> Column:
        column = decode_utf8(name) if name in ("msg_key", "msg_value") else F.col(name)
        return column.alias(f"record_{name}" if name in schema.names else name)

    return decode_json(
        records, schema, keep=[build_envelope_column(name) for name in records.columns]
    ).drop(DECODE_ERROR)


def lines_to_records(lines: DataFrame) -> DataFrame:
    """Split each non-empty `line_text` into key and value at the first colon, for publishing in `line_no` order."""
    line = F.col("line_text")
    return lines.where(line != "").select(
        F.col("line_no").alias(SEQUENCE_COLUMN),
        extract_line_key(line).alias("msg_key"),
        extract_line_value(line).alias("msg_value"),
    )


def records_to_lines(records: DataFrame) -> DataFrame:
    return records.select(
        *RECORD_ID_COLUMNS,
        format_keyed_line(decode_utf8("msg_key"), decode_utf8("msg_value")).alias(
            "line_text"
        ),
    )


def audit_offsets(records: DataFrame) -> DataFrame:
    """Report volume, offset gaps and duplicate records (same key and value) per topic partition."""
    # Shuffle only a digest of each value; the risk of a SHA-256 collision is negligible.
    distinct_counts = (
        records.select("msg_partition", "msg_key", F.unhex(F.sha2("msg_value", 256)))
        .distinct()
        .groupBy("msg_partition")
        .agg(F.count("*").alias("contents"))
    )
    return (
        _compute_offset_coverage(records)
        .join(distinct_counts, "msg_partition")
        .select(
            "msg_partition",
            "records",
            "first_offset",
            "last_offset",
            (F.col("last_offset") - F.col("first_offset") - F.col("offsets") + 1).alias(
                "missing_offsets"
            ),
            (F.col("runs") - 1).alias("gaps"),
            "null_keys",
            (F.col("records") - F.col("contents")).alias("resent"),
            "value_bytes",
        )
    )


def _compute_offset_coverage(records: DataFrame) -> DataFrame:
    """Count each partition's runs of consecutive offsets without sorting it.

    Offsets are packed into 64-bit bitmap words before the shuffle. A run starts at each set bit whose
    preceding bit is clear; for a word's lowest bit, the preceding bit is carried from the previous word.
    """
    bits, word_index = F.col("bits"), F.col("word")
    merge_functions = {
        "records": F.sum,
        "first_offset": F.min,
        "last_offset": F.max,
        "null_keys": F.sum,
        "value_bytes": F.sum,
    }
    aggregations = [merge(name).alias(name) for name, merge in merge_functions.items()]
    words = records.groupBy(
        "msg_partition", F.shiftright("msg_offset", 6).alias("word")
    ).agg(
        F.expr("bit_or(shiftleft(1L, int(msg_offset & 63)))").alias("bits"),
        F.count("*").alias("records"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_if(F.col("msg_key").isNull()).alias("null_keys"),
        F.sum(F.zeroifnull(F.octet_length("msg_value"))).alias("value_bytes"),
    )
    is_original_row = F.col("step") == 0
    words_with_carry = words.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.shiftrightunsigned(bits, 63)))
    ).select(
        "msg_partition",
        (word_index + F.col("step")).alias("word"),
        "step",
        *[
            F.when(is_original_row, F.col(name)).alias(name)
            for name in ("bits", *merge_functions)
        ],
    )
    run_starts = bits.bitwiseAND(
        F.bitwise_not(F.shiftleft(bits, 1).bitwiseOR(F.col("step")))
    )
    return (
        words_with_carry.groupBy("msg_partition", "word")
        .agg(F.max(bits).alias("bits"), F.max("step").alias("step"), *aggregations)
        .groupBy("msg_partition")
        .agg(
            F.sum(F.bit_count(bits)).alias("offsets"),
            F.sum(F.bit_count(run_starts)).alias("runs"),
            *aggregations,
        )
    )


def field_drift(records: DataFrame, declared: StructType) -> DataFrame:
    """Report schema drift: each observed top-level field and JSON type, and whether the schema declares the name.

    Messages are first aggregated by JSON structure (`outline`), so only distinct structures are parsed.
    """
    return (
        records.groupBy(outline("msg_value").alias("outline"))
        .agg(
            F.count("*").alias("records"),
            F.min("msg_timestamp").alias("first"),
            F.max("msg_timestamp").alias("last"),
        )
        .select(F.inline(infer_field_types("outline")), "records", "first", "last")
        .groupBy(
            "field_name",
            "json_type",
            F.col("field_name").isin(declared.names).alias("declared"),
        )
        .agg(
            F.sum("records").alias("records"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )
