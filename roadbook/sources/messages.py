"""Deserialize raw topic messages into typed records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, to_json, try_validate_utf8, when

from roadbook.functions.json_text import json_string, with_json_object
from roadbook.functions.times import parse_iso
from roadbook.functions.values import with_columns_evaluated_once
from roadbook.operators.sizing import repartition_for_parsing
from roadbook.records import WEATHER, Field, RecordType


def with_parsed_body(
    messages: DataFrame, schema: str, marked: bool = False
) -> DataFrame:
    """Parse the message value into ``body`` using `with_json_object`; null unless it is a UTF-8 JSON object."""
    return with_json_object(
        messages,
        "body",
        try_validate_utf8(col("msg_value").cast("string")),
        schema,
        marked,
    )


def with_json_fields(
    messages: DataFrame, field_types: Mapping[str, str], marked: bool = False
) -> tuple[DataFrame, dict[str, Column]]:
    """Parse the given top-level JSON keys into ``body`` and return the DataFrame with a key-to-column mapping.

    JSON keys are case-sensitive but Spark field names are not, so the struct fields are renamed by position.
    """
    named_fields = ", ".join(
        f"`{key}`: {data_type}" for key, data_type in field_types.items()
    )
    indexed_fields = ", ".join(
        f"member{index}: {data_type}"
        for index, data_type in enumerate(field_types.values())
    )
    parsed = with_parsed_body(messages, f"struct<{named_fields}>", marked)
    renamed = parsed.withColumn("body", col("body").cast(f"struct<{indexed_fields}>"))
    return renamed, {
        key: col(f"body.member{index}") for index, key in enumerate(field_types)
    }


def with_record_id(messages: DataFrame) -> DataFrame:
    """Add the payload's top-level ``id``, or null if it is not a JSON string. The message key is not trusted."""
    parsed = with_parsed_body(messages, "struct<id: string>", marked=True)
    return parsed.withColumn("id", json_string(col("body.id"))).drop("body")


def with_sender(messages: DataFrame) -> DataFrame:
    """Extract ``device_id`` and ``event_time`` from messages of any topic, using null when unavailable."""
    field_types = dict.fromkeys(("id", "deviceId", "deviceID", "timestamp"), "string")
    parsed, json_cols = with_json_fields(
        repartition_for_parsing(messages, "offset_no"), field_types, marked=True
    )
    string_cols = {key: json_string(column) for key, column in json_cols.items()}
    device_id = coalesce(string_cols["deviceId"], string_cols["deviceID"])
    sender_id = when(col("topic") == WEATHER.name, string_cols["id"]).otherwise(
        device_id
    )
    return parsed.withColumns(
        {"device_id": sender_id, "event_time": parse_iso(string_cols["timestamp"])}
    ).drop("body")


def decode(
    messages: DataFrame,
    record: RecordType,
    keep: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Decode each message into a typed row, with the message columns in ``keep`` first.

    No message is dropped: missing or mistyped fields are null, and a malformed payload yields all-null fields.
    String fields accept any value as JSON text. With ``strict``, they accept only JSON strings, and the location
    must be a JSON object.
    """

    def get_parse_type(field: Field) -> str:
        if strict and field.key == "location":
            return "struct<latitude: double, longitude: double>"
        return "string" if field.type == "timestamp" else field.type

    field_types = {
        key: get_parse_type(field)
        for field in record.fields
        for key in (field.key, *field.other_spellings)
    }
    parsed, json_cols = with_json_fields(messages, field_types, marked=strict)
    if strict:
        json_cols |= {
            key: json_string(json_cols[key])
            for key in field_types
            if field_types[key] == "string"
        }
        json_cols |= {
            key: to_json(json_cols[key]) for key in field_types if key == "location"
        }

    def decode_field(field: Field) -> Column:
        value = coalesce(
            *(json_cols[key] for key in (field.key, *field.other_spellings))
        )
        return parse_iso(value) if field.type == "timestamp" else value

    columns = {field.column: decode_field(field) for field in record.fields}
    return with_columns_evaluated_once(parsed.select(*keep, "body"), columns).select(
        *keep, *columns
    )
