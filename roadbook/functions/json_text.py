"""Strict JSON parsing and serialisation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    regexp_replace,
    size,
    substr,
    substring,
    substring_index,
    when,
)

from roadbook.functions.values import as_column, with_columns_evaluated_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}
ISO_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d{0,20}+)(?:\.\d{1,30}+)?"
_PLAIN_LOCATION_PATTERN = (
    rf'\A\{{"latitude":{_NUMBER_PATTERN},"longitude":{_NUMBER_PATTERN}\}}\z'
)
# Captures a string's content with its closing quote, plus the following delimiter unless the string is a key.
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)(?=\s*+([,\]}]?))'
_STRING_MARKERS = (",", "]", "}")


def with_json_object(
    df: DataFrame,
    output_col: str,
    text: Column | str,
    schema: str,
    marked: bool = False,
) -> DataFrame:
    """Parse ``text`` into ``output_col`` with a struct or map schema; null unless it is one complete JSON object.

    A field with a type mismatch becomes null without affecting other fields. A string field accepts any value,
    with non-strings serialised as compact JSON. To distinguish them with `json_string` and `json_kind`, set ``marked``:
    each actual string is then prefixed with the comma or bracket that follows it, which cannot start valid JSON.
    """
    df = with_columns_evaluated_once(df, {"_json": as_column(text)})
    text = col("_json")
    content = regexp_replace(text, _STRING_PATTERN, '"$2$1') if marked else text
    # The parser stops after the first value. Wrapping the input in an envelope forces it to consume all of it.
    envelope = concat(lit('{"values":['), content, lit('],"closed":true}'))
    parsed = from_json(
        envelope,
        f"values array<{schema}>, closed boolean, flawed string",
        _STRICT_JSON_OPTIONS,
    )
    df = with_columns_evaluated_once(df, {output_col: parsed})
    values, is_closed, corrupt_record = (
        col(output_col)[field] for field in ("values", "closed", "flawed")
    )
    # The parser tolerates syntax errors in a field like type mismatches, so revalidate the few records with either.
    is_well_formed = is_closed & (
        corrupt_record.isNull() | json_object_keys(corrupt_record).isNotNull()
    )
    # Reject input that escapes the envelope: a bracket that closes its array cannot also close an object.
    is_within_envelope = (
        ~text.contains("]")
        | json_object_keys(concat(lit('{"":'), text, lit("}"))).isNotNull()
    )
    is_single_object = is_well_formed & (size(values) == 1) & is_within_envelope
    return df.withColumn(output_col, when(is_single_object, get(values, 0))).drop(
        "_json"
    )


def json_string(field: Column) -> Column:
    """Return the value of a field parsed with ``marked=True`` if it is a JSON string, otherwise null."""
    return when(substring(field, 1, 1).isin(*_STRING_MARKERS), substr(field, lit(2)))


def json_kind(field: Column) -> Column:
    """Return a marked field's JSON type: string, integer, decimal, boolean, object, array or null (also if missing)."""
    first_char = substring(field, 1, 1)
    return (
        when(field.isNull(), "null")
        .when(first_char.isin(*_STRING_MARKERS), "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .when(field.rlike(r"\A-?\d++\z"), "integer")
        .otherwise("decimal")
    )


def is_plain_location(text: Column) -> Column:
    """Check for the canonical format used by nearly all stored locations, which can be read without a JSON parser."""
    return text.rlike(_PLAIN_LOCATION_PATTERN)


def flatten_location(df: DataFrame, column: str = "location_json") -> DataFrame:
    """Replace a JSON location column with ``latitude`` and ``longitude``; a no-op if the column is absent."""
    if column not in df.columns:
        return df
    text, is_plain = col(column), col("_is_plain")
    fast_path_values = {
        "latitude": substring_index(substring_index(text, ",", 1), ":", -1),
        "longitude": substring_index(substring_index(text, ":", -1), "}", 1),
    }
    flagged_df = df.withColumn("_is_plain", is_plain_location(text))
    parsed_df = with_json_object(
        flagged_df,
        "_parsed",
        when(~is_plain, text),
        "struct<latitude: double, longitude: double>",
    )
    coordinates = {
        axis: when(is_plain, raw_value.try_cast("double")).otherwise(
            col(f"_parsed.{axis}")
        )
        for axis, raw_value in fast_path_values.items()
    }
    return with_columns_evaluated_once(parsed_df.drop(*coordinates), coordinates).drop(
        column, "_is_plain", "_parsed"
    )
