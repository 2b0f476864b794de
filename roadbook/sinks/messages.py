"""Serialize typed records as keyed JSON messages: the inverse of `roadbook.sources.messages.decode`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, struct, substr, to_json, when

from roadbook.functions.json_text import is_plain_location, with_json_object
from roadbook.functions.times import iso_text
from roadbook.functions.values import finite
from roadbook.records import Field, RecordType


def encode(records: DataFrame, record_type: RecordType) -> DataFrame:
    """Add ``msg_key`` (the message's ``id`` value) and ``msg_value`` (the record serialized as a JSON object).

    Timestamps are formatted in UTC with no zone suffix. A location is written as a nested object if it is a struct
    or a string containing a JSON object.
    """
    key = next(col(field.column) for field in record_type.fields if field.key == "id")
    value = _to_json_object(record_type.fields)
    if (
        all(field.key != "location" for field in record_type.fields)
        or ("location_json", "string") not in records.dtypes
    ):
        return records.withColumns({"msg_key": key, "msg_value": value})

    # Insert the stored location JSON verbatim to preserve its key order.
    other_fields_json = _to_json_object(
        [field for field in record_type.fields if field.key != "location"]
    )
    nested_json = concat(
        lit('{"location":'),
        "location_json",
        lit(","),
        substr(other_fields_json, lit(2)),
    )
    location_json = col("location_json")
    is_plain = col("_is_plain")
    flagged = records.withColumn("_is_plain", is_plain_location(location_json))
    parsed = with_json_object(
        flagged, "_location", when(~is_plain, location_json), "struct<latitude: string>"
    )
    value = when(is_plain | col("_location").isNotNull(), nested_json).otherwise(value)
    return parsed.withColumns({"msg_key": key, "msg_value": value}).drop(
        "_is_plain", "_location"
    )


def _to_json_object(fields: Sequence[Field]) -> Column:
    formatters = {"timestamp": iso_text, "double": finite}
    columns = (
        formatters.get(field.type, col)(field.column).alias(field.key)
        for field in fields
    )
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
