"""UTC timestamp helpers. All arithmetic uses epoch microseconds, so it is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    regexp_replace,
    replace,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

from roadbook.functions.values import floor_div

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
# Records can arrive days late, but an apparent delay above this threshold indicates a clock reset.
CLOCK_RESET_THRESHOLD = 365 * DAY

_ISO_COMMON_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
_ISO_ZONE_PATTERN = r"(Z|[+-]\d\d(?::?\d\d)?)"
# Also matches the basic format (no separators), omitted seconds, and a comma as the decimal separator.
_ISO_GENERAL_PATTERN = (
    r"\A(?=\d{8}T\d{4}(?!:)|\d{4}-\d\d-\d\dT\d\d:\d\d(?!\d))"
    rf"(\d{{4}})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?{_ISO_ZONE_PATTERN}?\z"
)


def micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for ``withWatermark``."""
    return f"{duration.total_seconds():f} seconds"


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return micros_between(start, end) / 1e6


def shift_timestamp(time: Column | str, by: timedelta) -> Column:
    """Add the duration ``by`` to a timestamp."""
    return timestamp_micros(unix_micros(time) + micros(by))


def slot(time: Column | str, duration: timedelta) -> Column:
    """Return the index of the time bucket containing ``time``, counting buckets of ``duration`` from the epoch."""
    return floor_div(unix_micros(time), micros(duration))


def slot_start(time: Column | str, duration: timedelta) -> Column:
    """Truncate a timestamp to the start of its time bucket (see `slot`)."""
    return timestamp_micros(slot(time, duration) * micros(duration))


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(slot(time, DAY).cast("int"))


def week_start(time: Column | str) -> Column:
    """Return the Monday of the week containing a timestamp."""
    return trunc(utc_date(time), "week")


def hour_of_day(time: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(slot(time, HOUR), lit(24)).cast("int")


def time_parts(time: Column | str) -> dict[str, Column]:
    """Return the date, hour, minute and second columns of the dashboard's time hierarchy, in that order."""
    return {
        "date_text": utc_date(time).cast("string"),
        "hour_no": hour_of_day(time),
        "minute_no": pmod(slot(time, MINUTE), lit(60)).cast("int"),
        "second_no": pmod(slot(time, SECOND), lit(60)).cast("int"),
    }


def iso_text(time: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffff`` in UTC, without a time zone suffix."""
    date, *hms_parts = time_parts(time).values()
    microsecond = pmod(unix_micros(time), lit(micros(SECOND)))
    time_str = concat_ws(
        ":", *(lpad(part.cast("string"), 2, "0") for part in hms_parts)
    )
    return concat(
        date, lit("T"), time_str, lit("."), lpad(microsecond.cast("string"), 6, "0")
    )


def parse_iso(text: Column) -> Column:
    """Parse an ISO-8601 datetime string as a timestamp, assuming UTC if it has no offset. Return null if invalid.

    A plain cast would also accept ``2024`` or ``12:30``, and would use the session time zone.
    """
    normalised = replace(
        regexp_replace(text, _ISO_GENERAL_PATTERN, r"$1-$2-$3T$4:$5:$6.$7\0$8"),
        lit(":."),
        lit(":00."),
    )
    text_with_offset = (
        when(text.rlike(rf"{_ISO_COMMON_PATTERN}{_ISO_ZONE_PATTERN}\z"), text)
        .when(text.rlike(rf"{_ISO_COMMON_PATTERN}\z"), concat(text, lit("Z")))
        .when(
            text.rlike(_ISO_GENERAL_PATTERN),
            regexp_replace(normalised, r"\.\d+\z", "$0Z"),
        )
    )
    return text_with_offset.try_cast("timestamp")
