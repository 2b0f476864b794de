"""Utilities for defining, starting and awaiting streaming queries."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadbook.operators.sizing import is_below_skew_threshold, get_min_skew_threshold
from roadbook.sinks.tables import VersionedTable

_POLL_INTERVAL_S = 0.05
# Target rows per task in each committed range of an ordered backlog, as a multiple of the minimum skew threshold.
_RANGE_SIZE_MULTIPLIER = 50


@dataclass(frozen=True)
class LiveTable:
    """A table and the stream that maintains it. Any process can ``read`` it, whether or not the stream is running."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint with ``every`` as the trigger interval, or with ``availableNow`` if it is None."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        return self.writer.trigger(**trigger).start()

    def catch_up(self, every: str | None = None) -> DataFrame:
        """Process all available data, or run until stopped if the interval ``every`` is set, then return the table."""
        run_streams([self], every)
        return self.read()


def run_streams(tables: Iterable[LiveTable], every: str | None = None) -> None:
    """Run streams concurrently until all terminate. If one fails, stop the others and raise its error."""
    queries = []
    try:
        for table in tables:
            queries.append(table.start(every))
        running = queries
        while running:
            running = [
                query
                for query in running
                if not query.awaitTermination(_POLL_INTERVAL_S)
            ]
    finally:
        for query in queries:
            query.stop()


def append_to_table(df: DataFrame, path: str, checkpoint: str) -> LiveTable:
    """Append a stream to a Parquet directory with exactly-once semantics. Spark readers see only committed batches."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .options(path=path, checkpointLocation=checkpoint)
    )
    return LiveTable(
        writer, lambda: df.sparkSession.read.schema(df.schema.toDDL()).parquet(path)
    )


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` per micro-batch. Interrupted batches are retried with the same ID."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{folder}/checkpoint")


def for_each_batch_range(
    df: DataFrame,
    order: Column,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
) -> DataStreamWriter:
    """Variant of `for_each_batch` for order-dependent jobs, which must read their whole backlog in one micro-batch.

    A large batch is split into ranges of the integer ``order`` column, each passed to ``process_batch`` with its own
    ID. Boundaries are persisted first, so a retry uses the same ranges and does not rewrite those already committed.
    """
    spark = df.sparkSession
    boundary_table = VersionedTable(
        spark, f"{folder}/cuts", "batch_no bigint, cut bigint"
    )

    def process_ranges(batch_df: DataFrame, batch_id: int) -> None:
        boundaries = boundary_table.read().collect()
        if not is_below_skew_threshold(batch_df) and all(
            row.batch_no != batch_id for row in boundaries
        ):
            # The checkpoint pins this setting, so batches split the same way after a restart on a resized cluster.
            n_tasks = int(
                batch_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            if n_boundaries := batch_df.count() // (
                _RANGE_SIZE_MULTIPLIER * get_min_skew_threshold(spark) * n_tasks
            ):
                quantiles = percentile_approx(
                    order, [(n + 1) / (n_boundaries + 1) for n in range(n_boundaries)]
                )
                boundary_table.append(
                    batch_df.select(
                        lit(batch_id).alias("batch_no"), explode(quantiles).alias("cut")
                    )
                )
                boundaries = boundary_table.read().collect()
        range_id = batch_id + sum(row.batch_no < batch_id for row in boundaries)
        for boundary in sorted(
            row.cut for row in boundaries if row.batch_no == batch_id
        ):
            process_batch(batch_df.where(order <= boundary), range_id)
            batch_df = batch_df.where(order > boundary)
            range_id = range_id + 1
        process_batch(batch_df, range_id)

    return for_each_batch(df, process_ranges, folder)


def merge_into_table(
    df: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    folder: str,
    output_mode: str = "append",
) -> LiveTable:
    """Upsert a stream into a `VersionedTable`. Update-mode batches are already aggregated and are committed as is."""
    table = VersionedTable(
        df.sparkSession, f"{folder}/table", df.schema.toNullable().toDDL(), merge
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.commit(
            batch_id, batch_df if output_mode == "update" else merge(batch_df)
        ):
            # The table is ahead of the checkpoint, but the batch must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()

    return LiveTable(for_each_batch(df, upsert_batch, folder, output_mode), table.read)
