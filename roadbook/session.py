"""SparkSession setup for the CLI and tests.

These settings only tune performance. Job results are the same on any session, regardless of its time zone.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, this type has row-group statistics, enabling data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A long-running stream would otherwise accumulate checkpointed intermediate results from every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Deduplication state holds every record ID and does not fit in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "roadbook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the cluster configured by ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    cores: int, settings: Mapping[str, str] | None = None, memory: str = "4g"
) -> SparkSession:
    """Get or create a local session with one shuffle partition per core."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session(settings={**local_conf, **(settings or {})})


def parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
