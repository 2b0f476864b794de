"""Naive row-by-row reference implementations of the library's algorithms, without Spark."""

import math
from datetime import UTC, datetime, timedelta
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np

A, FLATTENING = 6378137.0, 1 / 298.257223563
ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)


def integrate_geodesic(
    latitude: float, longitude: float, azimuth: float, distance_m: float
) -> tuple[float, float]:
    """Return a geodesic's endpoint by RK4 integration of a free particle's motion on the WGS84 ellipsoid."""
    phi, lam, alpha = np.radians([latitude, longitude, azimuth])
    up = np.array([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)])
    east = np.array([-np.sin(lam), np.cos(lam), 0])
    axis_scale = np.array([1, 1, 1 - ECCENTRICITY_SQUARED])
    position = (
        A / math.sqrt(1 - ECCENTRICITY_SQUARED * np.sin(phi) ** 2) * up * axis_scale
    )
    state = np.array(
        [position, np.sin(alpha) * east + np.cos(alpha) * np.cross(up, east)]
    )

    def derivative(current: np.ndarray) -> np.ndarray:
        normal = current[0] / axis_scale
        return np.array(
            [
                current[1],
                -normal * (current[1] @ (current[1] / axis_scale)) / (normal @ normal),
            ]
        )

    n_steps = math.ceil(distance_m / 20_000) + 1
    step = distance_m / n_steps
    for _ in range(n_steps):
        k1 = derivative(state)
        k2 = derivative(state + step / 2 * k1)
        k3 = derivative(state + step / 2 * k2)
        state = state + step / 6 * (
            k1 + 2 * k2 + 2 * k3 + derivative(state + step * k3)
        )
    x, y, z = state[0] / axis_scale
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))


def short_distance_m(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Approximate distance using the radii of curvature at the mean latitude. Accurate to a micrometre at 1 km."""
    mean_lat = math.radians((lat1 + lat2) / 2)
    w = 1 - ECCENTRICITY_SQUARED * math.sin(mean_lat) ** 2
    meridional_radius = A * (1 - ECCENTRICITY_SQUARED) / w**1.5
    parallel_radius = A / math.sqrt(w) * math.cos(mean_lat)
    return math.hypot(
        meridional_radius * math.radians(lat2 - lat1),
        parallel_radius * math.radians(lon2 - lon1),
    )


def throttle_points(points: list[dict], min_interval: timedelta) -> list[dict]:
    accepted = []
    for point in points:
        if (
            not accepted
            or point["point_time"] - accepted[-1]["point_time"] >= min_interval
        ):
            accepted.append(point)
    return accepted


def douglas_peucker(points: list[dict], tolerance_m: float) -> list[dict]:
    scale = math.cos(math.radians(points[0]["latitude"]))
    positions = [
        complex(111320 * point["longitude"] * scale, 111320 * point["latitude"])
        for point in points
    ]

    def distance_to_segment(position: complex, start: complex, end: complex) -> float:
        fraction = ((position - start) / (end - start)).real if end != start else 0
        return abs(position - start - min(max(fraction, 0), 1) * (end - start))

    retained_indices = {0, len(points) - 1}
    spans = [(0, len(points) - 1)]
    while spans:
        first, last = spans.pop()
        distances = {
            i: distance_to_segment(positions[i], positions[first], positions[last])
            for i in range(first + 1, last)
        }
        if distances and max(distances.values()) > tolerance_m:
            farthest = max(distances, key=distances.get)
            retained_indices.add(farthest)
            spans += [(first, farthest), (farthest, last)]
    return [points[i] for i in sorted(retained_indices)]


def kalman_filter(points: list[dict]) -> list[tuple[float, float]]:
    estimates, last_time = [], None
    for point in points:
        measurement = np.array([point["latitude"], point["longitude"]])
        dt = (
            (point["point_time"] - last_time).total_seconds() if last_time else math.inf
        )
        if dt > 60:
            state = np.array([measurement, [0, 0]])
            covariance = np.diag([25.0, 100.0])
        else:
            transition = np.array([[1, dt], [0, 1]])
            state = transition @ state
            covariance = transition @ covariance @ transition.T
            covariance += 4 * np.array([[dt**3 / 3, dt**2 / 2], [dt**2 / 2, dt]])
            gain = covariance[:, 0] / (covariance[0, 0] + 25)
            state = state + np.outer(gain, measurement - state[0])
            covariance = covariance - np.outer(gain, covariance[0])
        estimates.append(tuple(state[0].tolist()))
        last_time = point["point_time"]
    return estimates


def components(edges: list[tuple]) -> set[frozenset]:
    result = set()
    for edge in edges:
        overlapping = {component for component in result if component & set(edge)}
        result = result - overlapping | {frozenset(edge).union(*overlapping)}
    return result


def shortest_path_costs(sources: set, edges: dict[tuple, float]) -> dict:
    costs, changed = dict.fromkeys(sources, 0.0), True
    while changed:
        changed = False
        for (start, end), cost in edges.items():
            if costs.get(start, math.inf) + cost < costs.get(end, math.inf):
                costs[end], changed = costs[start] + cost, True
    return costs


def parse_gpx_points(document: str) -> list[dict] | None:
    """Return the track points of a GPX document, or None if the XML is malformed."""
    try:
        elements = minidom.parseString(document).getElementsByTagNameNS("*", "trkpt")
    except ExpatError:
        return None

    def get_text(element, namespace: str, name: str) -> str:
        matches = element.getElementsByTagNameNS(namespace, name)
        return (
            matches[0].firstChild.data.strip()
            if matches and matches[0].firstChild
            else ""
        )

    def parse_timestamp(value: str) -> datetime:
        parsed = datetime.fromisoformat(value)
        return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)

    def try_parse(convert, value: str):
        try:
            return convert(value)
        except ValueError:
            return None

    return [
        {
            "point_no": point_no,
            "point_time": try_parse(parse_timestamp, get_text(element, "*", "time")),
            "latitude": try_parse(float, element.getAttribute("lat")),
            "longitude": try_parse(float, element.getAttribute("lon")),
            "elevation": try_parse(float, get_text(element, "*", "ele")),
            "speed": try_parse(
                float, get_text(element, "http://recorder.example/1/0", "speed")
            ),
            "step_km": try_parse(
                float, get_text(element, "http://recorder.example/1/0", "length")
            ),
            "namespace": element.namespaceURI,
        }
        for point_no, element in enumerate(elements)
    ]
