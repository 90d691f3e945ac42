"""Decode topic records into typed columns and validate them against a table schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from nearcast.functions.messages import validate_message, parse_json_permissive


def decode_json(
    records: DataFrame, schema: StructType, keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Return one row per record: the fields of `schema`, `decode_error`, then the input columns in `keep`.

    Supports streaming input. The fields are expanded with a generator to block predicate pushdown;
    with a plain projection, every filter on a field would parse the message again.
    """
    return (
        records.withColumn("_parsed", parse_json_permissive("msg_value", schema))
        .withColumn("_message", validate_message("msg_value", "_parsed", schema))
        .select(F.inline(F.array("_message")), *keep)
    )


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema`, validating types immediately and nullability at execution time."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise TypeError("; ".join(mismatches))

    def null_checked_expr(field: StructField) -> str:
        name = f"`{field.name}`"
        return (
            name
            if field.nullable
            else f"coalesce({name}, raise_error('{field.name} must not be null')) AS {name}"
        )

    return df.selectExpr(*map(null_checked_expr, schema))
