"""Deliver the dashboard's JSON batches to an HTTP endpoint or a directory."""

import time
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from roadbook.functions.json_text import ISO_TIMESTAMP_OPTIONS
from roadbook.sinks.tables import (
    list_complete_versions,
    get_next_version,
    read_parquet_paths,
    write_version,
)

BATCH_SCHEMA = "batch_no bigint, n_records int, payload string"
OUTCOME_SCHEMA = "batch_no bigint, n_records int, delivered boolean, error string"


class Receiver(Protocol):
    """A sink for the batches produced by `roadbook.operators.batching.build_json_batches`."""

    def deliver(self, batches: DataFrame) -> DataFrame:
        """Return the delivery outcome of each batch.

        Evaluating the result may trigger the delivery, so write it exactly once.
        """


@dataclass(frozen=True)
class Pace:
    """An overall rate limit of ``batches_per_s``, split evenly across ``connections`` tasks."""

    batches_per_s: float = 1.0
    connections: int = 1

    def deal(self, batches: DataFrame) -> DataFrame:
        """Repartition the batches into one partition per connection."""
        return batches.repartition(self.connections)

    def turns(self) -> Iterator[None]:
        """Yield a permit each time the rate limit allows a request.

        Must run inside a Spark task. Start times are staggered by partition ID so that requests interleave.
        """
        time.sleep((TaskContext.get().partitionId() + 1) / self.batches_per_s)
        while True:
            next_permit_at = time.monotonic() + self.connections / self.batches_per_s
            yield
            time.sleep(max(next_permit_at - time.monotonic(), 0))


@dataclass(frozen=True)
class EndpointReceiver:
    """Sends each payload from the executors. A failed batch is retried and never aborts the other batches.

    The ``pace`` rate limit applies to every request, including retries. Delivery is at-least-once: a retried task
    resends its batches.
    """

    send: Callable[[str], None]
    pace: Pace = Pace()
    attempts: int = 3

    def deliver(self, batches: DataFrame) -> DataFrame:
        return self.pace.deal(batches).mapInArrow(self._send_all, OUTCOME_SCHEMA)

    def _send_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permits = self.pace.turns()
        for batch in batches:
            errors = pa.array(
                [
                    self._send_one(payload, permits)
                    for payload in batch["payload"].to_pylist()
                ],
                pa.string(),
            )
            outcome = batch.select(["batch_no", "n_records"]).append_column(
                "delivered", errors.is_null()
            )
            yield outcome.append_column("error", errors)

    def _send_one(self, payload: str, permits: Iterator[None]) -> str | None:
        """Send a payload with retries. Return None on success, otherwise the last error message."""
        last_error = "not attempted"
        for _ in islice(permits, self.attempts):
            try:
                self.send(payload)
                return None
            except Exception as error:
                last_error = f"{type(error).__name__}: {error}"
        return last_error


def make_http_sender(url: str, timeout_s: float = 30.0) -> Callable[[str], None]:
    """Return a sender for `EndpointReceiver` that POSTs JSON and raises on an HTTP error status."""

    def send(payload: str) -> None:
        request = urllib.request.Request(
            url, payload.encode(), {"Content-Type": "application/json"}
        )
        urllib.request.urlopen(request, timeout=timeout_s).close()

    return send


@dataclass(frozen=True)
class FolderReceiver:
    """Writes payloads to Parquet, one subdirectory per delivery, for a pull-based dashboard.

    Writes are not rate limited unless ``pace`` is set.
    """

    path: str
    pace: Pace | None = None

    def deliver(self, batches: DataFrame) -> DataFrame:
        spark = batches.sparkSession
        if self.pace:
            batches = self.pace.deal(batches).mapInArrow(
                self._one_by_one, batches.schema
            )
        version = get_next_version(spark, self.path)
        write_version(batches.write, self.path, version)
        delivered = read_parquet_paths(
            spark,
            BATCH_SCHEMA,
            [list_complete_versions(spark, self.path, version)[version]],
        )
        return delivered.select(
            "batch_no",
            "n_records",
            lit(True).alias("delivered"),
            lit(None).cast("string").alias("error"),
        )

    def records(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Parse all delivered payloads into one row per record, with its ``batch_no``."""
        batches = read_parquet_paths(
            spark, BATCH_SCHEMA, list(list_complete_versions(spark, self.path).values())
        )
        return batches.select(
            "batch_no",
            inline(from_json("payload", ArrayType(schema), ISO_TIMESTAMP_OPTIONS)),
        )

    def _one_by_one(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(index, 1)
            for batch in batches
            for index in range(batch.num_rows)
        )
        return (row for row, _ in zip(rows, self.pace.turns()))
