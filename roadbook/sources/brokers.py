"""Message brokers backed by Kafka or by an equivalent directory of Parquet files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, pmod, xxhash64

from roadbook.operators.numbering import with_row_index
from roadbook.session import parallelism
from roadbook.sources.tables import SCHEMAS, stream_parquet, table_path
from roadbook.workspace import exists

_LOG_SCHEMA = SCHEMAS["topic_messages"]


class Broker(Protocol):
    """A source and sink of keyed messages."""

    def subscribe(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Stream the topics from their earliest offsets, using the ``topic_messages`` schema."""

    def publish(self, messages: DataFrame, topic: str) -> None:
        """Append each row's ``msg_key`` and ``msg_value`` to a topic, encoded as UTF-8."""


@dataclass(frozen=True)
class KafkaBroker:
    """A broker backed by a Kafka cluster. Requires the ``spark-sql-kafka-0-10`` package."""

    bootstrap_servers: str
    max_offsets_per_trigger: int = 50_000_000
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self, topics: Sequence[str], n_tasks: int) -> dict[str, str]:
        """Return the Kafka source options.

        Hot partitions are split across tasks, and missing offsets do not fail the query.
        """
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": str(self.max_offsets_per_trigger),
            "minPartitions": str(n_tasks),
            **self.options,
        }

    def subscribe(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        options = self.read_options(topics, parallelism(spark))
        return normalise_kafka_columns(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame, topic: str) -> None:
        options = {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}
        _to_kafka_records(messages, topic).toDF("topic", "key", "value").write.format(
            "kafka"
        ).options(**options).save()


@dataclass(frozen=True)
class FolderBroker:
    """A broker that stores topics as Parquet files with the ``topic_messages`` schema.

    Messages are hash-partitioned by key, with contiguous offsets in each partition. Concurrent publishers to the
    same topic are not supported.
    """

    path: str
    n_partitions: int = 4

    @classmethod
    def in_data_folder(cls, data_dir: str) -> "FolderBroker":
        """Create a broker backed by the ``topic_messages`` table in ``data_dir``."""
        return cls(table_path(data_dir, "topic_messages"))

    def subscribe(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        return stream_parquet(spark, self.path, _LOG_SCHEMA).where(
            col("topic").isin(*topics)
        )

    def publish(self, messages: DataFrame, topic: str) -> None:
        records = _to_kafka_records(messages, topic).withColumn(
            "partition_no", pmod(xxhash64("msg_key"), self.n_partitions)
        )
        base_offset = lit(self._next_offsets(messages.sparkSession, topic))[
            col("partition_no")
        ]
        metadata = {
            "offset_no": base_offset + col("offset_no"),
            "appended_at": current_timestamp(),
        }
        with_row_index(records, "offset_no", ["partition_no"]).withColumns(
            metadata
        ).write.parquet(self.path, "append")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published messages as a batch DataFrame."""
        return spark.read.schema(_LOG_SCHEMA).parquet(self.path)

    def _next_offsets(self, spark: SparkSession, topic: str) -> list[int]:
        max_offsets = {}
        if exists(spark, self.path):
            messages = self.read(spark).where(
                (col("topic") == topic) & (col("partition_no") < self.n_partitions)
            )
            max_offsets = dict(
                messages.groupBy("partition_no").max("offset_no").collect()
            )
        return [
            max_offsets.get(partition, -1) + 1 for partition in range(self.n_partitions)
        ]


def normalise_kafka_columns(records: DataFrame) -> DataFrame:
    """Rename the Kafka source columns to match the ``topic_messages`` schema."""
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("offset_no"),
        col("timestamp").alias("appended_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def _to_kafka_records(messages: DataFrame, topic: str) -> DataFrame:
    return messages.select(
        lit(topic).alias("topic"),
        col("msg_key").cast("binary"),
        col("msg_value").cast("binary"),
    )
