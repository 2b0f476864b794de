"""Parse stored responses from the weather and air quality APIs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, get_json_object, struct, when

from roadbook.functions.json_text import json_kind, json_string, with_json_object
from roadbook.functions.values import all_not_null, with_columns_evaluated_once
from roadbook.operators.sizing import repartition_for_parsing

READING_TYPES = {
    "weather": "temperature double, weather_condition string, wind_speed double, humidity int",
    "air": "air_quality_index int",
}
SERVICES = tuple(READING_TYPES)

# Only the first element of each array is used, so elements stay as raw JSON and the rest can be of any type.
_BODY_SCHEMA = """struct<
    main: struct<temp: double, humidity: int>, wind: struct<speed: double>,
    weather: array<string>, list: array<string>
>"""


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace ``body_json`` with one struct column per service: ``weather`` and ``air``.

    A struct is null unless the response comes from that service, has HTTP status 200 and contains every required
    field with the expected type.
    """
    successful_body = when(col("http_status") == 200, col("body_json"))
    repartitioned = repartition_for_parsing(responses, "response_id")
    parsed = with_json_object(
        repartitioned, "body", successful_body, _BODY_SCHEMA, marked=True
    )
    first_element_cols = {
        "condition": get_json_object(get("body.weather", 0), "$.main"),
        "index": get_json_object(get("body.list", 0), "$.main.aqi"),
    }
    fields = {
        "weather": {
            "temperature": col("body.main.temp"),
            "weather_condition": json_string(col("condition")),
            "wind_speed": col("body.wind.speed"),
            "humidity": col("body.main.humidity"),
        },
        "air": {
            "air_quality_index": when(
                json_kind(col("index")) == "integer", col("index").try_cast("int")
            )
        },
    }
    # Project the values as columns so each is evaluated once, however often it is referenced below.
    parsed = with_columns_evaluated_once(parsed, first_element_cols).withColumns(
        {**fields["weather"], **fields["air"]}
    )
    readings = (
        when(
            (col("service") == service) & all_not_null(*columns), struct(*columns)
        ).alias(service)
        for service, columns in fields.items()
    )
    return parsed.select(*responses.drop("body_json").columns, *readings)
