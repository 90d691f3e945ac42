"""Strict JSON message parsing and helpers for the `key:value` line format.

`from_json` alone is too permissive: it ignores content after the first object, and for duplicate keys
it keeps the last value of the right type rather than the last value. Nearly all messages are flat
and well-formed, so they are parsed once; only the rest are reparsed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

DECODE_ERROR = "decode_error"

_CORRUPT_RECORD_COLUMN = "_unparsed"
_STRICT_JSON_OPTIONS = f"""map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '{_CORRUPT_RECORD_COLUMN}')"""
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "#"

# Only capture groups are retained. Malformed input matches at most the leading string and is left unchanged.
_JSON_FIELD_PATTERN = r"""(?sx)
    ( " (?: [^"\\]++ | \\. )*+ "?+ )
    (?: (:) \x20?+ (?: (") (?: [^"\\\x00-\x1f]++ | \\["\\/bfnrt] | \\u\p{XDigit}{4} )*+ (")
                     | -?+ ([1-9]) \d*+ (?: \.\d++ )?+ (?= [,}] ) ) )?+"""


def decode_utf8(raw_col: str) -> Column:
    """Decode bytes as UTF-8, substituting the replacement character for invalid sequences."""
    return F.expr(f"make_valid_utf8(string({raw_col}))")


def parse_json_permissive(raw_col: str, schema: StructType) -> Column:
    """Parse a message with `from_json`, adding a corrupt record field to flag parse errors."""
    fields_ddl = "".join(
        f"`{field.name}` {field.dataType.simpleString()}, " for field in schema
    )
    return F.expr(
        f"from_json(string({raw_col}), '{fields_ddl}{_CORRUPT_RECORD_COLUMN} string', {_STRICT_JSON_OPTIONS})"
    )


def validate_message(raw_col: str, parsed_col: str, schema: StructType) -> Column:
    """Validate a permissive parse, returning a struct of the string and numeric `schema` fields plus `decode_error`.

    If the raw value is not a single JSON object, the error is 'empty' or 'malformed' and all fields are null.
    If a numeric field has a type mismatch, the error is 'wrong_type' and only that field is null.
    """
    json_sql = f"string({raw_col})"
    field_exprs = {name: f"{parsed_col}.`{name}`" for name in schema.names}
    type_mismatches = {}
    for field in schema:
        if field.dataType != StringType():
            raw_value = f"try_element_at(filter(_fields, f -> f.key = '{_STRING_MARKER}{field.name}'), -1).value"
            type_mismatches[field.name] = (
                f"{raw_value} IS NOT NULL AND try_cast({raw_value} AS {field.dataType.simpleString()}) IS NULL"
            )
    validated_exprs = field_exprs | {
        name: f"if({mismatch}, NULL, {field_exprs[name]})"
        for name, mismatch in type_mismatches.items()
    }
    validated_struct = _message(
        validated_exprs,
        f"if({' OR '.join(['false', *type_mismatches.values()])}, 'wrong_type', NULL)",
    )
    error_struct = _message(
        dict.fromkeys(field_exprs, "NULL"),
        f"if({json_sql} != '', 'malformed', 'empty')",
    )
    return F.expr(f"""
        CASE WHEN {parsed_col}.{_CORRUPT_RECORD_COLUMN} IS NULL AND {_is_flat_object_sql(json_sql)} THEN {_message(field_exprs, "NULL")}
             WHEN {_is_json_object_sql(json_sql)} THEN {_bind_fields_sql(json_sql, validated_struct)}
             ELSE {error_struct} END""")


def parse_numeric_fields(
    raw_col: str, field_aliases: Mapping[str, Sequence[str]]
) -> Column:
    """Parse a struct of doubles from each field's first alias present; null unless the message is one JSON object.

    Accepts JSON numbers and strings that contain only a plain decimal.
    """

    def build_number_sql(aliases: Sequence[str]) -> str:
        candidates = [
            f"try_element_at(filter(_fields, f -> f.key = '{_STRING_MARKER}{alias}'), -1)"
            for alias in aliases
        ]
        unquoted = rf"regexp_replace(coalesce({', '.join(candidates)}).value, r'^{_STRING_MARKER}(?=-?\d++(\.\d++)?\z)', '')"
        return f"try_cast({unquoted} AS double)"

    json_sql = f"string({raw_col})"
    fields_sql = ", ".join(
        f"{build_number_sql(aliases)} AS `{name}`"
        for name, aliases in field_aliases.items()
    )
    return F.expr(
        f"CASE WHEN {_is_json_object_sql(json_sql)} THEN {_bind_fields_sql(json_sql, f'struct({fields_sql})')} END"
    )


def outline(raw_col: str) -> Column:
    """Normalize a message by emptying string values and truncating numbers to one digit; null for invalid UTF-8.

    The result has the same fields and types, and is valid JSON only if the original is. Millions of
    messages share the same normalized form.
    """
    return F.expr(
        f"regexp_replace(try_validate_utf8(string({raw_col})), r'{_JSON_FIELD_PATTERN}', '$1$2$3$4$5')"
    )


def infer_field_types(raw_col: str) -> Column:
    """Return a message's top-level (field_name, json_type) pairs, or null if it is not a single JSON object."""
    json_sql = f"string({raw_col})"
    field_types_sql = f"""transform(
        filter(_fields, (f, i) -> NOT array_contains(slice(_fields.key, i + 2, size(_fields)), f.key)),
        f -> struct(
            substr(f.key, 2) AS field_name,
            CASE WHEN f.value IS NULL THEN 'null'
                 WHEN startswith(f.value, '{_STRING_MARKER}') THEN 'string'
                 WHEN startswith(f.value, '{{') THEN 'object'
                 WHEN startswith(f.value, '[') THEN 'array'
                 WHEN f.value IN ('true', 'false') THEN 'boolean'
                 ELSE 'number' END AS json_type))"""
    return F.expr(
        f"CASE WHEN {_is_json_object_sql(json_sql)} THEN {_bind_fields_sql(json_sql, field_types_sql)} END"
    )


def extract_line_key(line: Column) -> Column:
    """Return the text before the first colon, or null if there is no colon."""
    return F.when(line.contains(":"), F.substring_index(line, ":", 1))


def extract_line_value(line: Column) -> Column:
    """Return the text after the first colon, or the whole line if there is no colon."""
    return F.substr(line, F.instr(line, ":") + 1)


def format_keyed_line(key: Column, value: Column) -> Column:
    """Format a `key:value` line, writing nulls as empty strings."""
    return F.concat(
        F.coalesce(key, F.lit("")), F.lit(":"), F.coalesce(value, F.lit(""))
    )


def _message(field_exprs: Mapping[str, str], error_sql: str) -> str:
    fields_sql = "".join(f"{expr} AS `{name}`, " for name, expr in field_exprs.items())
    return f"struct({fields_sql}{error_sql} AS {DECODE_ERROR})"


def _is_flat_object_sql(json_sql: str) -> str:
    """Build a predicate for valid UTF-8 that ends at its first closing brace, ruling out trailing content."""
    return f"octet_length(substring_index({json_sql}, '}}', 1)) = octet_length({json_sql}) - 1 AND is_valid_utf8({json_sql})"


def _is_json_object_sql(json_sql: str) -> str:
    """Build a predicate for exactly one JSON object, optionally surrounded by whitespace."""
    starts_with_object = f"from_json({json_sql}, '{_CORRUPT_RECORD_COLUMN} string', {_STRICT_JSON_OPTIONS}).{_CORRUPT_RECORD_COLUMN} IS NULL"
    # When wrapped in an array, trailing content causes a syntax error, adds an element, or hides the appended sentinel.
    is_single_value = f"json_array_length('[' || {json_sql} || ']') = 1 AND json_array_length('[' || {json_sql} || ',0]') = 2"
    return f"{starts_with_object} AND ({_is_flat_object_sql(json_sql)} OR is_valid_utf8({json_sql}) AND {is_single_value})"


def _bind_fields_sql(json_sql: str, expression: str) -> str:
    """Wrap `expression` with `_fields` bound to the object's ordered (key, value) strings, parsed only once.

    Every JSON string is prefixed with a marker to distinguish "5" from 5.
    """
    marked_json_sql = f"""regexp_replace({json_sql}, r'{_JSON_STRING_PATTERN}', '"{_STRING_MARKER}$1"')"""
    fields_sql = f"map_entries(from_json({marked_json_sql}, 'map<string,string>', {_STRICT_JSON_OPTIONS}))"
    return f"transform(array({fields_sql}), _fields -> {expression})[0]"
