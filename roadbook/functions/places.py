"""Coordinate validation, grid cells and circular geofences for rows with ``latitude`` and ``longitude`` columns."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor

from roadbook.functions.geodesy import (
    POSITION_COLUMNS,
    Position,
    distance_m,
    distance_sql,
)

# Lower bound on the length of one degree of latitude.
_MIN_KM_PER_DEGREE = 110.5


def on_globe(point: Column | None = None) -> Column:
    """Check that latitude is in [-90, 90] and longitude is in [-180, 180], for the row or a ``point`` struct."""
    latitude, longitude = (
        col(axis) if point is None else point[axis] for axis in POSITION_COLUMNS
    )
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def has_gps_fix() -> Column:
    """Check that the coordinates are in range and not (0, 0), which a GPS receiver reports when it has no fix."""
    return on_globe() & ((col("latitude") != 0) | (col("longitude") != 0))


def grid_cell_columns(cells_per_degree: int) -> dict[str, Column]:
    """Return the grid cell indices ``cell_lat`` and ``cell_lon`` for a valid position."""
    return {
        "cell_lat": floor(col("latitude") * cells_per_degree).try_cast("int"),
        "cell_lon": floor(col("longitude") * cells_per_degree).try_cast("int"),
    }


@dataclass(frozen=True)
class Zone:
    """A circular geofence defined by a centre and a geodesic radius, including its boundary."""

    latitude: float
    longitude: float
    radius_km: float

    def distance_km(self, exact_outside: bool = False) -> Column:
        """Return the distance from the centre in km; approximate far outside the zone unless ``exact_outside`` is set."""
        return (
            distance_m(
                self._centre,
                POSITION_COLUMNS,
                math.inf if exact_outside else self.radius_km * 1000,
            )
            / 1000
        )

    def contains(self) -> Column:
        """Check whether the row is inside the zone. The bounding-box prefilter is pushed down to the Parquet scan."""
        return expr(self.contains_sql(POSITION_COLUMNS))

    def contains_sql(self, position: Position) -> str:
        """Return `contains` as a SQL string, so that ``position`` can also reference an array element."""
        distance_m_sql = distance_sql(self._centre, position, self.radius_km * 1000)
        return f"{self._bounding_box(position)} AND ({distance_m_sql}) / 1000 <= {float(self.radius_km)}D"

    @property
    def _centre(self) -> Position:
        return f"({float(self.latitude)}D)", f"({float(self.longitude)}D)"

    def _bounding_box(self, position: Position) -> str:
        delta_lat = self.radius_km / _MIN_KM_PER_DEGREE
        south = max(self.latitude - delta_lat, -90.0)
        north = min(self.latitude + delta_lat, 90.0)
        delta_lon = delta_lat / math.cos(math.radians(max(abs(south), abs(north))))
        west = self.longitude - delta_lon
        east = self.longitude + delta_lon
        if west <= -180 or east >= 180:
            west, east = -180.0, 180.0
        bounds = zip(position, (south, west), (north, east))
        return " AND ".join(
            f"{axis} >= {lower}D AND {axis} <= {upper}D"
            for axis, lower, upper in bounds
        )


# Geofence used for test-drive analysis.
TEST_ZONE = Zone(
    latitude=36.70828195217619, longitude=-4.465170324163806, radius_km=1.0
)
