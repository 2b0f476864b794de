"""Registry of live table factories. Each wires a table to its sources and persists it in a dedicated directory."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadbook.records import GPS, TABLES_WITH_ID
from roadbook.sources.brokers import Broker
from roadbook.sources.tables import read_table, stream_table
from roadbook.streaming.congestion import alert_on_congestion
from roadbook.streaming.devices import (
    alert_on_inactivity,
    track_zone_crossings,
    track_latest_positions,
)
from roadbook.streaming.forwarding import store_distinct_messages
from roadbook.streaming.incidents import (
    track_active_incidents,
    measure_speed_before_accidents,
)
from roadbook.streaming.rides import enrich_with_weather, emit_suspensions
from roadbook.streaming.runtime import LiveTable
from roadbook.streaming.uploads import keep_riding_log
from roadbook.streaming.windows import (
    maintain_camera_flow,
    maintain_speed_windows,
    maintain_training_sessions,
)


@dataclass(frozen=True)
class Sources:
    """Readers for the tables in a data directory and the topics on a broker."""

    spark: SparkSession
    data_dir: str
    broker: Broker

    def table(self, name: str) -> DataFrame:
        """Read a table's current contents as a batch DataFrame."""
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """Stream a table with no ordering guarantee."""
        return stream_table(self.spark, self.data_dir, name)

    def in_order(self, name: str) -> DataFrame:
        """Stream a table for an order-sensitive job, reading all pending files in one micro-batch."""
        return stream_table(self.spark, self.data_dir, name, keep_order=True)

    def topics(self, names: Sequence[str]) -> DataFrame:
        """Subscribe to topics and return a stream of raw messages."""
        return self.broker.subscribe(self.spark, names)


LIVE_TABLES: dict[str, Callable[[Sources, str], LiveTable]] = {
    "positions": lambda sources, folder: track_latest_positions(
        sources.stream("gps_data"), folder
    ),
    "crossings": lambda sources, folder: track_zone_crossings(
        sources.in_order("gps_data"), folder
    ),
    "silences": lambda sources, folder: alert_on_inactivity(
        sources.in_order("gps_data"), folder
    ),
    "suspensions": lambda sources, folder: emit_suspensions(
        sources.in_order("track_points"), folder
    ),
    "ride-weather": lambda sources, folder: enrich_with_weather(
        sources.in_order("track_points"), lambda: sources.table("api_responses"), folder
    ),
    "incident-board": lambda sources, folder: track_active_incidents(
        sources.stream("emergency_data"), folder
    ),
    "accident-speeds": lambda sources, folder: measure_speed_before_accidents(
        sources.stream("emergency_data"), sources.stream("gps_data"), folder
    ),
    "camera-flow": lambda sources, folder: maintain_camera_flow(
        sources.stream("traffic_data"), folder
    ),
    "training-sessions": lambda sources, folder: maintain_training_sessions(
        sources.stream("failures_data"), folder
    ),
    "riding-log": lambda sources, folder: keep_riding_log(
        sources.stream("gpx_files"), folder
    ),
    "speed-windows": lambda sources, folder: maintain_speed_windows(
        sources.topics([GPS.name]), folder
    ),
    "congestion": lambda sources, folder: alert_on_congestion(
        sources.topics([GPS.name]), sources.table(GPS.name), folder
    ),
    "distinct-messages": lambda sources, folder: store_distinct_messages(
        sources.topics(TABLES_WITH_ID), folder
    ),
}
