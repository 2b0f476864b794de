"""A forward, constant-velocity Kalman filter over ``latitude`` and ``longitude``, in unprojected degrees."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, coalesce, lag, zip_with

from roadbook.operators.groups import epoch_micros
from roadbook.operators.series import Series
from roadbook.operators.slicing import SLICE_COL
from roadbook.workspace import materialize

# State vector: time, latitude and its velocity, longitude and its velocity, and three covariance entries.
_STATE_SIZE = 8
_BLOCK_ROWS = 64
_CONVERGENCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class KalmanFilter:
    """A Kalman filter and its noise model. The state resets after a gap longer than ``restart_after_s``."""

    position_variance: float = 25.0
    velocity_variance: float = 100.0
    process_noise: float = 4.0
    restart_after_s: float = 60.0

    def smooth(self, points: Series, keep: list[str]) -> DataFrame:
        """Return the ``keep`` columns, ``smooth_lat`` and ``smooth_lon`` for points with increasing ``point_time``."""
        points = points.select(*keep, "point_time", "latitude", "longitude")
        if points.is_sliced:
            points = _with_entry_states(points, self._entry_states(points.cut_keys()))

        def estimate_positions(table: pa.Table, bounds: np.ndarray) -> pa.Table:
            _, latitudes, _, longitudes, *_ = self._filter_parts(table, bounds)
            result = table.select(keep).append_column("smooth_lat", pa.array(latitudes))
            return result.append_column("smooth_lon", pa.array(longitudes))

        return points.map_parts(
            estimate_positions, keep, "smooth_lat double, smooth_lon double"
        )

    def _entry_states(self, points: Series) -> DataFrame:
        """Compute the initial filter state for each slice of a very long track.

        All slices run in parallel, each seeded with the preceding slice's final state from the previous iteration,
        until the states converge. The initial state's influence decays within a few points, so two iterations
        are usually enough.
        """
        partition_cols = list(points.part)

        def compute_final_states(table: pa.Table, bounds: np.ndarray) -> pa.Table:
            states = pa.array(
                self._filter_parts(table, bounds).T[bounds[1:] - 1].tolist(),
                pa.list_(pa.float64()),
            )
            return (
                table.select(partition_cols)
                .take(bounds[:-1])
                .append_column("state", states)
            )

        def propagate_states(series: Series) -> DataFrame:
            prev_slice_state = lag("state").over(
                Window.partitionBy(*series.by).orderBy(SLICE_COL)
            )
            final_states = series.map_parts(
                compute_final_states, partition_cols, "state array<double>"
            )
            return materialize(
                final_states.select(SLICE_COL, prev_slice_state.alias("_state"))
            )

        entry_states = propagate_states(points)
        while True:
            prev_states = entry_states
            entry_states = propagate_states(_with_entry_states(points, entry_states))
            max_delta = array_max(
                zip_with("_state", "_earlier", lambda new, old: F.abs(new - old))
            )
            if (
                entry_states.join(prev_states.toDF(SLICE_COL, "_earlier"), SLICE_COL)
                .where(max_delta > _CONVERGENCE_TOLERANCE)
                .isEmpty()
            ):
                return entry_states

    def _filter_parts(self, table: pa.Table, bounds: np.ndarray) -> np.ndarray:
        """Return the state after each row, vectorised over row blocks that propagate state the same way as slices."""
        n_rows, starts = table.num_rows, bounds[:-1]
        points = np.array(
            [epoch_micros(table["point_time"]), table["latitude"], table["longitude"]],
            dtype=float,
        )
        entry_states = (
            table["_state"].take(starts).to_pylist()
            if "_state" in table.column_names
            else [None] * len(starts)
        )
        # Each partition's initial state is stored after the per-row states.
        states = np.full((_STATE_SIZE, n_rows + len(starts)), np.nan)
        states[:, n_rows:] = np.transpose(
            [state or [np.nan] * _STATE_SIZE for state in entry_states]
        )
        prev_indices = np.arange(n_rows) - 1
        prev_indices[starts] = n_rows + np.arange(len(starts))

        block_ends = slice(_BLOCK_ROWS - 1, n_rows, _BLOCK_ROWS)
        while True:
            prev_end_states = states[:, block_ends].copy()
            for offset in range(min(_BLOCK_ROWS, n_rows)):
                rows = slice(offset, n_rows, _BLOCK_ROWS)
                states[:, rows] = self._step(
                    states[:, prev_indices[rows]], *points[:, rows]
                )
            if np.allclose(
                prev_end_states,
                states[:, block_ends],
                rtol=0,
                atol=_CONVERGENCE_TOLERANCE,
                equal_nan=True,
            ):
                return states[:, :n_rows]

    def _step(
        self,
        states: np.ndarray,
        time: np.ndarray,
        latitude: np.ndarray,
        longitude: np.ndarray,
    ) -> np.ndarray:
        """Run one predict/update step per state, resetting it if it is missing or the time gap is too long."""
        last_time, lat, lat_velocity, lon, lon_velocity, pp, pv, vv = states
        dt = (time - last_time) / 1e6
        noise = self.process_noise * dt
        pp = pp + dt * (2 * pv + dt * (vv + noise / 3))
        pv = pv + dt * (vv + noise / 2)
        vv = vv + noise
        lat = lat + dt * lat_velocity
        lon = lon + dt * lon_velocity

        position_gain = pp / (pp + self.position_variance)
        velocity_gain = pv / (pp + self.position_variance)
        lat_residual = latitude - lat
        lon_residual = longitude - lon
        updated = (
            time,
            lat + position_gain * lat_residual,
            lat_velocity + velocity_gain * lat_residual,
            lon + position_gain * lon_residual,
            lon_velocity + velocity_gain * lon_residual,
            pp * (1 - position_gain),
            pv * (1 - position_gain),
            vv - velocity_gain * pv,
        )
        zero = np.zeros(len(time))
        covariance = (
            zero + self.position_variance,
            zero,
            zero + self.velocity_variance,
        )
        return np.where(
            dt <= self.restart_after_s,
            updated,
            (time, latitude, zero, longitude, zero, *covariance),
        )


def _with_entry_states(points: Series, entry_states: DataFrame) -> Series:
    """Join each slice's initial state onto its rows.

    Missing states become empty arrays, because long runs of null arrays are slow in Arrow.
    """
    return points.with_carried(entry_states).with_columns(
        _state=coalesce("_state", array())
    )
