"""Validate message payloads, quarantine invalid messages and detect schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    create_map,
    exists,
    explode,
    inline,
    length,
    lit,
    map_entries,
    map_keys,
    reverse,
    size,
    when,
)

from roadbook.functions.json_text import json_kind, json_string
from roadbook.functions.times import parse_iso
from roadbook.functions.values import all_not_null
from roadbook.jobs import job
from roadbook.operators.sizing import repartition_for_parsing
from roadbook.records import RECORD_TYPES, WEATHER
from roadbook.sinks.tables import materialize_table
from roadbook.sources.messages import with_parsed_body, with_json_fields
from roadbook.sources.tables import read_table
from roadbook.workspace import new_run_path

QUARANTINE = "quarantine"

_JSON_KINDS_BY_TYPE = {
    "double": ("integer", "decimal", "null"),
    "int": ("integer", "null"),
}
_NUMBER_TYPES = {
    field.key: field.type
    for record_type in RECORD_TYPES.values()
    for field in record_type.fields
    if field.type in _JSON_KINDS_BY_TYPE
}


def with_rejection_reason(messages: DataFrame) -> DataFrame:
    """Add ``reason``: the first validation rule that a message fails, or null if it is valid."""
    keys = ("id", "deviceId", "deviceID", "timestamp", *_NUMBER_TYPES)
    parsed, json_fields = with_json_fields(
        repartition_for_parsing(messages, "offset_no"),
        dict.fromkeys(keys, "string"),
        marked=True,
    )
    device_id = coalesce(
        json_string(json_fields["deviceId"]), json_string(json_fields["deviceID"])
    )

    def has_type_mismatch(number_type: str) -> Column:
        values = array(
            *(
                json_fields[key]
                for key, expected_type in _NUMBER_TYPES.items()
                if expected_type == number_type
            )
        )
        return exists(
            values,
            lambda value: ~json_kind(value).isin(*_JSON_KINDS_BY_TYPE[number_type]),
        )

    reason = (
        when(~col("topic").isin(*RECORD_TYPES), "unknown_topic")
        .when(col("msg_value").isNull() | (length("msg_value") == 0), "empty")
        .when(col("body").isNull(), "not_object")
        .when(json_string(json_fields["id"]).isNull(), "no_id")
        .when((col("topic") != WEATHER.name) & device_id.isNull(), "no_device")
        .when(parse_iso(col("time_text")).isNull(), "bad_time")
        .when(has_type_mismatch("double") | has_type_mismatch("int"), "bad_number")
    )
    with_time_text = parsed.withColumn(
        "time_text", json_string(json_fields["timestamp"])
    )
    return with_time_text.select(*messages.columns, reason.alias("reason"))


def validate_and_route_messages(messages: DataFrame, folder: str) -> DataFrame:
    """Write valid messages to ``route=<topic>`` and invalid ones to ``route=quarantine``; return the invalid ones.

    A single write covers both routes, so each message ends up in exactly one.
    """
    route = when(all_not_null("reason"), QUARANTINE).otherwise(col("topic"))
    routed = materialize_table(
        with_rejection_reason(messages).withColumn("route", route), folder, ["route"]
    )
    return routed.where(col("route") == QUARANTINE).drop("route")


def find_schema_drift(messages: DataFrame) -> DataFrame:
    """Summarise top-level keys by topic and JSON type. Schema keys that are never sent get ``json_kind`` ``absent``."""
    observed = (
        with_parsed_body(
            repartition_for_parsing(messages, "offset_no"),
            "map<string, string>",
            marked=True,
        )
        .select("topic", "appended_at", inline(_deduplicate_json_keys(col("body"))))
        .groupBy(
            "topic",
            col("key").alias("json_key"),
            json_kind(col("value")).alias("json_kind"),
        )
        .agg(
            count("*").alias("n_messages"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
    )
    schema_keys = create_map(
        *(
            lit(item)
            for record_type in RECORD_TYPES.values()
            for item in (record_type.name, [field.key for field in record_type.fields])
        )
    )
    expected = (
        messages.sparkSession.tvf.explode(schema_keys)
        .select(col("key").alias("topic"), explode("value").alias("json_key"))
        .withColumns({"json_kind": lit("absent"), "n_messages": lit(0)})
    )
    # Each key has one row per JSON type, so a window partition holds at most eight rows.
    key_window = Window.partitionBy("topic", "json_key")
    is_expected = col("json_kind") == "absent"
    return (
        observed.unionByName(expected, allowMissingColumns=True)
        .withColumns(
            {
                "in_schema": F.max(is_expected).over(key_window),
                "unsent": F.min(is_expected).over(key_window),
            }
        )
        .where(~is_expected | col("unsent"))
        .select(
            "topic",
            "json_key",
            "json_kind",
            "in_schema",
            "n_messages",
            "first_seen",
            "last_seen",
        )
    )


def _deduplicate_json_keys(json_map: Column) -> Column:
    """Return the entries of a parsed JSON object, keeping only the last occurrence of each key."""
    keys = map_keys(json_map)
    entries = map_entries(json_map)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return array_position(reverse(keys), entry["key"]) == size(keys) - index

    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )


@job
def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages with a rejection reason. Ingestion would otherwise silently store nulls."""
    rejected = validate_and_route_messages(
        read_table(spark, data_dir, "topic_messages"), new_run_path(spark, "validated")
    )
    return rejected.select("topic", "partition_no", "offset_no", "reason")


@job
def topic_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed keys and types with each topic's schema to find dropped, misspelt or missing fields."""
    return find_schema_drift(read_table(spark, data_dir, "topic_messages"))
