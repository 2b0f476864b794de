"""Test reading, validating and writing topic messages. All messages, including malformed ones, are synthetic."""

import json
import math

import pytest
from pyspark.sql.functions import col

from roadbook.plans.topics.delivery import topic_offset_gaps
from roadbook.plans.topics.publish import publish_records, vehicle_publish_messages
from roadbook.plans.topics.validation import (
    find_schema_drift,
    validate_and_route_messages,
    with_rejection_reason,
)
from roadbook.plans.weather.readings import ingest_readings
from roadbook.records import FAILURES, RECORD_TYPES, VEHICLE
from roadbook.sinks.messages import encode
from roadbook.sources.brokers import FolderBroker, KafkaBroker, normalise_kafka_columns
from roadbook.sources.messages import decode
from roadbook.sources.responses import parse_responses
from roadbook.sources.tables import read_table
from tests.helpers import (
    START_TIME,
    assert_same_rows,
    collect_dicts,
    group_rows,
    load_rows,
    make_table,
    collect_tuples,
)


def messages(spark, topic, values):
    rows = [
        {
            "topic": topic,
            "partition_no": 0,
            "offset_no": offset,
            "appended_at": START_TIME,
            "msg_value": value,
        }
        for offset, value in enumerate(values)
    ]
    return make_table(spark, "topic_messages", rows)


def drop_null_fields(row):
    return {column: value for column, value in row.items() if value is not None}


def test_invalid_fields_and_malformed_messages_decode_to_null(spark):
    expected = {
        b'{"location": {"longitude": -4.5, "latitude": 36.5}}': {
            "location_json": '{"longitude":-4.5,"latitude":36.5}'
        },
        b'{"id": "a", "deviceID": "wrong case", "extra": 1}': {"id": "a"},
        b'{"id": 5, "timestamp": "soon", "speed": "7", "year": 2024.5}': {"id": "5"},
        b'{"timestamp": "2024-05-06T12:00:00+02:00", "speed": 7}': {
            "event_time": START_TIME,
            "speed": 7.0,
        },
        b'{"id": "first", "id": "last"}': {"id": "last"},
        **dict.fromkeys(
            [
                b"not JSON",
                b"{}",
                b"",
                None,
                b'{"id": "a", "speed": 1',
                b'{"id": "\xe9"}',
            ],
            {},
        ),
    }
    decoded_df = decode(messages(spark, VEHICLE.name, expected), VEHICLE)
    assert [drop_null_fields(row) for row in collect_dicts(decoded_df)] == list(
        expected.values()
    )


def test_failure_records_accept_both_device_id_aliases(spark):
    values = [
        b'{"deviceID": "a"}',
        b'{"deviceId": null, "deviceID": "b"}',
        b'{"deviceId": "c", "deviceID": "d"}',
    ]
    decoded_df = decode(messages(spark, FAILURES.name, values), FAILURES)
    assert collect_tuples(decoded_df.select("device_id")) == [("a",), ("b",), ("c",)]


def test_rejection_reason_is_first_failed_rule(spark):
    valid_message = {
        "id": "a",
        "deviceID": "d",
        "timestamp": "2024-05-06T10:00:00",
        "speed": None,
        "year": 10**20,
    }
    cases = [
        ({}, None),
        ({"id": 1, "deviceID": None}, "no_id"),
        ({"deviceID": 7}, "no_device"),
        ({"timestamp": "2024-05-06", "speed": "1"}, "bad_time"),
        ({"humidity": 50.0}, "bad_number"),
        ({"latitude": [1]}, "bad_number"),
    ]
    values = [json.dumps(valid_message | overrides).encode() for overrides, _ in cases]
    reasons_df = with_rejection_reason(messages(spark, "gps_data", values)).select(
        "reason"
    )
    assert collect_tuples(reasons_df) == [(reason,) for _, reason in cases]


def test_every_message_is_stored_once_with_original_bytes(spark, sample_dir, tmp_path):
    messages_df = read_table(spark, sample_dir, "topic_messages")
    rejected_df = validate_and_route_messages(messages_df, str(tmp_path / "out"))
    accepted_df = spark.read.parquet(
        *(str(tmp_path / "out" / f"route={topic}") for topic in RECORD_TYPES)
    )
    assert_same_rows(accepted_df.unionByName(rejected_df).drop("reason"), messages_df)
    assert accepted_df.where("reason IS NOT NULL").isEmpty()


def test_schema_drift_uses_last_duplicate_key_and_ignores_nested_keys(spark):
    value = b'{"a": 1, "b": 1.0, "a": "x", "c": {"d": 1, "d": 2}, "e": 1e2, "f": [], "g": true, "h": null}'
    drift_df = find_schema_drift(messages(spark, "stray", [value])).where(
        "topic = 'stray'"
    )
    expected_types = [
        "string",
        "decimal",
        "object",
        "decimal",
        "array",
        "boolean",
        "null",
    ]
    assert_same_rows(
        drift_df.select("json_key", "json_kind"), zip("abcefgh", expected_types)
    )


@pytest.mark.parametrize("record", RECORD_TYPES.values(), ids=RECORD_TYPES)
def test_records_round_trip_through_publish_and_decode(
    spark, awkward_dir, tmp_path, record
):
    broker = FolderBroker(str(tmp_path))
    publish_records(read_table(spark, awkward_dir, record.name), record, broker)
    key_col = record.fields[0].column
    expected = [
        (
            row[key_col].encode(),
            *(
                None if isinstance(v, float) and not math.isfinite(v) else v
                for v in row.values()
            ),
        )
        for row in load_rows(awkward_dir, record.name)
        if row[key_col] is not None
    ]
    assert_same_rows(decode(broker.read(spark), record, keep=["msg_key"]), expected)


def test_vehicle_messages_have_nested_location_and_iso_timestamp(spark, sample_dir):
    rows_by_id = {row["id"]: row for row in load_rows(sample_dir, "vehicle_data")}
    for key, time_text, value in collect_tuples(
        vehicle_publish_messages(spark, sample_dir)
    ):
        row, payload = rows_by_id[key], json.loads(value)
        assert (
            time_text
            == payload["timestamp"]
            == (row["event_time"] and f"{row['event_time']:%Y-%m-%dT%H:%M:%S.%f}")
        )
        assert isinstance(payload["location"], dict) == (
            row["location_json"] or ""
        ).startswith("{")


def test_kafka_reads_from_earliest_offset_into_topic_messages_schema(spark):
    options = KafkaBroker("broker.invalid:9092").read_options(["a", "b"], n_tasks=64)
    assert (
        options.items()
        >= {
            "subscribe": "a,b",
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }.items()
    )
    assert options["minPartitions"] == "64"
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    assert (
        normalise_kafka_columns(make_table(spark, kafka_schema, [])).dtypes
        == make_table(spark, "topic_messages", []).dtypes
    )


def test_responses_without_valid_reading_are_reported_with_http_status(spark, tmp_path):
    valid_body = '{"list": [{"main": {"aqi": 9}}, "anything"]}'
    responses = [
        (200, valid_body),
        (203, valid_body),
        (None, None),
        (200, valid_body[:-1]),
        (200, '{"list": []}'),
        (200, '{"list": [{"main": {"aqi": "2"}}]}'),
        (200, '{"list": [{"main": {"aqi": 2.0}}]}'),
        (200, '{"list": {"main": {"aqi": 2}}}'),
    ]
    rows = [
        {
            "response_id": response_id,
            "service": "air",
            "http_status": status,
            "body_json": body,
        }
        for response_id, (status, body) in enumerate(responses)
    ]
    readings_df = ingest_readings(
        make_table(spark, "api_responses", rows), "air", str(tmp_path / "air")
    )
    assert collect_tuples(readings_df.select("response_id", "air_quality_index")) == [
        (0, 9)
    ]
    failed_df = spark.read.parquet(str(tmp_path / "air")).where(
        col("outcome") == "failed"
    )
    assert_same_rows(
        failed_df.select("http_status"), [(status,) for status, _ in responses[1:]]
    )


def test_response_parsing_ignores_duplicate_keys_in_unused_fields(spark):
    weather_body = '{"weather":[{"id":1,"id":2,"main":"Rain"}],"main":{"temp":3,"humidity":4},"wind":{"speed":5}}'
    bodies = {
        "air": '{"list":[{"main":{"aqi":2}},{"x":1,"x":2}]}',
        "weather": weather_body,
    }
    rows = [
        {"service": service, "http_status": 200, "body_json": body}
        for service, body in bodies.items()
    ]
    readings_df = parse_responses(make_table(spark, "api_responses", rows)).select(
        "air.*", "weather.*"
    )
    assert collect_tuples(readings_df) == [
        (2, None, None, None, None),
        (None, 3.0, "Rain", 5.0, 4),
    ]


def test_json_valid_only_when_wrapped_is_not_treated_as_object(spark):
    text = '{"id":"a","deviceId":"d","timestamp":"2024-06-03T10:00:00"}],"x":['
    messages_df = messages(spark, VEHICLE.name, [text.encode()])
    assert with_rejection_reason(messages_df).first().reason == "not_object"
    assert [
        drop_null_fields(row) for row in collect_dicts(decode(messages_df, VEHICLE))
    ] == [{}]
    encoded_df = encode(
        make_table(spark, VEHICLE.name, [{"id": "a", "location_json": text}]), VEHICLE
    )
    assert json.loads(encoded_df.first().msg_value)["location"] == text


def test_schema_drift_infers_numeric_type_from_literal_syntax(spark):
    value = b'{"a": %s, "b": 10000000000000000000.0, "c": -0, "d": 1e999, "e": "7"}' % (
        b"9" * 40
    )
    drift_df = find_schema_drift(messages(spark, "stray", [value])).where(
        "topic = 'stray'"
    )
    expected_types = ["integer", "decimal", "integer", "decimal", "string"]
    assert_same_rows(
        drift_df.select("json_key", "json_kind"), zip("abcde", expected_types)
    )


def test_published_messages_are_partitioned_by_key_with_contiguous_offsets(
    spark, tmp_path
):
    broker = FolderBroker.in_data_folder(str(tmp_path))
    for topic, start in [("a", 0), ("b", 100), ("a", 200)]:
        df = spark.range(start, start + 100, numPartitions=3)
        broker.publish(
            df.selectExpr("string(id % 9) AS msg_key", "string(id) AS msg_value"), topic
        )
    log = collect_dicts(broker.read(spark).where("topic = 'a'"))
    for partition in group_rows(log, "partition_no", "offset_no").values():
        assert [message["offset_no"] for message in partition] == list(
            range(len(partition))
        )
        assert partition == sorted(
            partition, key=lambda message: int(message["msg_value"])
        )
    assert (
        len(log) == 200
        and len({(message["msg_key"], message["partition_no"]) for message in log}) == 9
    )
    assert topic_offset_gaps(spark, str(tmp_path)).isEmpty()
