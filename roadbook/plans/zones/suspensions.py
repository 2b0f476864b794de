"""Find track points in the test zone and the suspensions they trigger."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from roadbook.functions.places import TEST_ZONE, Zone
from roadbook.functions.times import MINUTE
from roadbook.functions.values import all_not_null
from roadbook.jobs import job
from roadbook.operators.throttle import throttle
from roadbook.sources.tables import read_table

SUSPENSION_INTERVAL = 5 * MINUTE
POINT_COLUMNS = ("track_id", "point_no", "device_id", "point_time")


def filter_points_in_zone(points: DataFrame, zone: Zone = TEST_ZONE) -> DataFrame:
    """Return the points inside a zone, with their distance from its centre."""
    return points.where(zone.contains()).select(
        *POINT_COLUMNS, zone.distance_km().alias("distance_km")
    )


def find_suspension_candidates(points: DataFrame, zone: Zone) -> DataFrame:
    """Return the timestamped points inside a zone. Only these can trigger a suspension or reset the throttle."""
    return points.where(all_not_null("point_time") & zone.contains()).select(
        *POINT_COLUMNS
    )


def select_suspensions(
    points: DataFrame, zone: Zone = TEST_ZONE, interval: timedelta = SUSPENSION_INTERVAL
) -> DataFrame:
    """Return each device's first in-zone point, then each one at least ``interval`` after its previous suspension."""
    order_by = ["point_time", "track_id", "point_no"]
    return throttle(
        find_suspension_candidates(points, zone),
        ["device_id"],
        order_by,
        "point_time",
        interval,
        "suspension_no",
    )


@job
def geofence_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track points within one kilometre of the test zone's centre."""
    return filter_points_in_zone(read_table(spark, data_dir, "track_points"))


@job
def suspension_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's suspensions: points in the test zone, throttled to at least five minutes apart."""
    return select_suspensions(read_table(spark, data_dir, "track_points"))
