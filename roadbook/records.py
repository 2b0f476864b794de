"""Schemas for the six telemetry record types, mapping JSON message keys to table columns."""

from dataclasses import dataclass
from datetime import timedelta

# Watermark delay: a record is late once it is this far behind the latest event time.
ALLOWED_LATENESS = timedelta(minutes=2)


@dataclass(frozen=True)
class Field:
    """Mapping between a table column and its JSON message key."""

    column: str
    key: str
    type: str = "string"
    other_spellings: tuple[str, ...] = ()


@dataclass(frozen=True)
class RecordType:
    """A telemetry record type. ``name`` is both its table name and its default topic name."""

    name: str
    fields: tuple[Field, ...]

    @property
    def schema(self) -> str:
        """The table schema as a DDL string. All columns are nullable."""
        return ", ".join(f"{field.column} {field.type}" for field in self.fields)


_ID_FIELD = Field("id", "id")
_DEVICE_ID_FIELD = Field("device_id", "deviceId")
_EVENT_TIME_FIELD = Field("event_time", "timestamp", "timestamp")
_LOCATION_FIELD = Field("location_json", "location")
_SPEED_FIELD = Field("speed", "speed", "double")
_DIRECTION_FIELD = Field("direction", "direction")
_INCIDENT_ID_FIELD = Field("incident_id", "incidentId")
_INCIDENT_TYPE_FIELD = Field("incident_type", "type")
_DESCRIPTION_FIELD = Field("description", "description")

VEHICLE = RecordType(
    "vehicle_data",
    (
        _ID_FIELD,
        _DEVICE_ID_FIELD,
        _EVENT_TIME_FIELD,
        _LOCATION_FIELD,
        _SPEED_FIELD,
        _DIRECTION_FIELD,
        Field("make", "make"),
        Field("model", "model"),
        Field("model_year", "year", "int"),
        Field("fuel_type", "fuelType"),
    ),
)

GPS = RecordType(
    "gps_data",
    (
        _ID_FIELD,
        _DEVICE_ID_FIELD,
        _EVENT_TIME_FIELD,
        _SPEED_FIELD,
        _DIRECTION_FIELD,
        Field("latitude", "latitude", "double"),
        Field("longitude", "longitude", "double"),
        Field("vehicle_type", "vehicleType"),
    ),
)

TRAFFIC = RecordType(
    "traffic_data",
    (
        _ID_FIELD,
        _DEVICE_ID_FIELD,
        Field("camera_id", "cameraId"),
        _LOCATION_FIELD,
        _EVENT_TIME_FIELD,
        Field("snapshot_b64", "snapshot"),
    ),
)

# Weather messages have no record ID: their "id" key holds the device ID.
WEATHER = RecordType(
    "weather_data",
    (
        Field("device_id", "id"),
        _EVENT_TIME_FIELD,
        Field("temperature", "temperature", "double"),
        Field("weather_condition", "weatherCondition"),
        Field("wind_speed", "windSpeed", "double"),
        Field("humidity", "humidity", "int"),
        Field("air_quality_index", "airQualityIndex", "int"),
    ),
)

EMERGENCY = RecordType(
    "emergency_data",
    (
        _ID_FIELD,
        _DEVICE_ID_FIELD,
        _INCIDENT_ID_FIELD,
        _INCIDENT_TYPE_FIELD,
        _EVENT_TIME_FIELD,
        _LOCATION_FIELD,
        Field("incident_status", "status"),
        _DESCRIPTION_FIELD,
    ),
)

FAILURES = RecordType(
    "failures_data",
    (
        _ID_FIELD,
        Field("device_id", "deviceId", other_spellings=("deviceID",)),
        _INCIDENT_ID_FIELD,
        _INCIDENT_TYPE_FIELD,
        _EVENT_TIME_FIELD,
        _LOCATION_FIELD,
        _DESCRIPTION_FIELD,
        Field("num_failures", "num_failures", "int"),
    ),
)

# Record types that every vehicle emits during a ride; failure records only come from test drives.
TELEMETRY_RECORD_TYPES = (VEHICLE, GPS, TRAFFIC, WEATHER, EMERGENCY)
RECORD_TYPES = {
    record_type.name: record_type for record_type in (*TELEMETRY_RECORD_TYPES, FAILURES)
}
# Tables with a record ID that can serve as the deduplication key.
TABLES_WITH_ID = tuple(
    name
    for name, record_type in RECORD_TYPES.items()
    if _ID_FIELD in record_type.fields
)
