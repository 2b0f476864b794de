"""Message delivery audits: throughput, offset gaps, late records and high-volume senders."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, zeroifnull

from roadbook.functions.times import (
    HOUR,
    micros,
    micros_between,
    parse_iso,
    seconds_between,
    slot_start,
)
from roadbook.functions.values import all_not_null
from roadbook.jobs import job
from roadbook.operators.lookup import lookup_join
from roadbook.operators.scans import max_before, next_row
from roadbook.operators.series import Series
from roadbook.records import ALLOWED_LATENESS
from roadbook.sources.messages import with_json_fields, with_sender
from roadbook.sources.tables import read_table
from roadbook.workspace import materialize

_PARTITION_KEYS = ["topic", "partition_no"]


def measure_throughput(messages: DataFrame) -> DataFrame:
    """Count messages and bytes per topic and arrival hour, with the busiest partition's share of the messages."""
    return (
        messages.groupBy(
            *_PARTITION_KEYS, slot_start("appended_at", HOUR).alias("hour_start")
        )
        .agg(count("*").alias("n"), F.sum(octet_length("msg_value")).alias("size"))
        .groupBy("topic", "hour_start")
        .agg(
            F.sum("n").alias("n_messages"),
            zeroifnull(F.sum("size")).alias("n_bytes"),
            count("*").alias("n_partitions"),
            (F.max("n") / F.sum("n")).alias("busiest_share"),
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the offset ranges missing between consecutive messages in each partition."""
    offsets = Series.of(
        messages.select(*_PARTITION_KEYS, "offset_no", "appended_at"),
        _PARTITION_KEYS,
        ["offset_no"],
    )
    n_missing = col("after.offset_no") - col("offset_no") - 1
    return (
        offsets.scan(after=next_row("offset_no", "appended_at"))
        .rows.where(n_missing > 0)
        .select(
            *_PARTITION_KEYS,
            (col("offset_no") + 1).alias("first_missing"),
            (col("after.offset_no") - 1).alias("last_missing"),
            n_missing.alias("n_missing"),
            col("appended_at").alias("before_at"),
            col("after.appended_at").alias("after_at"),
        )
    )


def find_late_messages(
    messages: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return messages more than ``allowed_lateness`` behind the latest event time seen so far in their partition."""
    parsed, json_fields = with_json_fields(messages, {"timestamp": "string"})
    event_times = parsed.select(
        *_PARTITION_KEYS,
        "offset_no",
        parse_iso(json_fields["timestamp"]).alias("event_time"),
    )
    return (
        Series.of(event_times, _PARTITION_KEYS, ["offset_no"], costly=True)
        .scan(newest_before=max_before("event_time"))
        .rows.where(
            micros_between("event_time", "newest_before") > micros(allowed_lateness)
        )
        .withColumn("behind_s", seconds_between("event_time", "newest_before"))
    )


def find_top_senders(messages: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Return the senders that account for at least ``min_percent`` percent of a topic's messages.

    The counts are exact. Map-side aggregation already reduces a high-volume sender to one row per task, so an
    approximate sketch would save little.
    """
    counts = (
        with_sender(messages)
        .groupBy("topic", "device_id")
        .agg(count("*").alias("est_messages"))
    )
    counts = materialize(counts).where(all_not_null("device_id"))
    totals = counts.groupBy("topic").agg(F.sum("est_messages").alias("topic_total"))
    counts_with_totals = lookup_join(counts, totals, ["topic"], spread_by=["device_id"])
    return counts_with_totals.where(
        col("est_messages") * 100 >= col("topic_total") * min_percent
    )


@job
def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly throughput and partition skew per topic, for broker and ingestion capacity planning."""
    return measure_throughput(read_table(spark, data_dir, "topic_messages"))


@job
def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset ranges missing from each topic partition, which ingestion silently skips."""
    return find_offset_gaps(read_table(spark, data_dir, "topic_messages"))


@job
def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the messages that a stateful consumer with a two-minute watermark would drop."""
    return find_late_messages(read_table(spark, data_dir, "topic_messages"))


@job
def approx_busiest_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report device ids that send at least 1% of a topic's messages, such as the id shared by unconfigured units."""
    return find_top_senders(read_table(spark, data_dir, "topic_messages"))
