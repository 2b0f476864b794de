"""Read and parse GPX track files.

Spark's XML reader matches on prefix instead of namespace and returns partial results for truncated documents.
Element text is therefore extracted in a small Python step and then cast to typed columns in Spark.
"""

from collections.abc import Callable, Iterator, Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    element_at,
    lit,
    posexplode_outer,
    split,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_type

from roadbook.functions.times import parse_iso
from roadbook.functions.values import parse_number, all_not_null
from roadbook.operators.sizing import repartition_for_parsing

# XML namespaces for standard GPX files, the fleet's own files and its recorder extensions.
GPX_1_1_NAMESPACE = "http://www.topografix.com/GPX/1/1"
TRACK_NAMESPACE = "http://gpx.example/1/1"
RECORDER_NAMESPACE = "http://recorder.example/1/0"

POINT_FIELDS = ("point_time", "latitude", "longitude", "elevation", "speed", "step_km")
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Tags matched by local name, regardless of namespace.
_NAMESPACE_AGNOSTIC_TAGS = ("trkpt", "time", "ele", "extensions")


def read_gpx_folder(
    spark: SparkSession,
    path: str,
    device_id: str | None = None,
    as_stream: bool = False,
) -> DataFrame:
    """Recursively read the ``.gpx`` files under ``path``, using the ``gpx_files`` schema.

    ``device_id`` defaults to the name of each file's parent directory. ``gpx_xml`` stays binary so that each
    document's declared encoding is honoured.
    """
    reader = (
        (spark.readStream if as_stream else spark.read)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    files = reader.options(
        pathGlobFilter="*.[gG][pP][xX]", recursiveFileLookup=True
    ).load(path)
    path_parts = split("path", "/")
    return files.select(
        xxhash64("path").alias("file_id"),
        (element_at(path_parts, -2) if device_id is None else lit(device_id)).alias(
            "device_id"
        ),
        element_at(path_parts, -1).alias("file_name"),
        col("modificationTime").alias("uploaded_at"),
        col("content").alias("gpx_xml"),
    )


def read_point_texts(
    files: DataFrame,
    fields: Sequence[str] = POINT_FIELDS,
    extension_namespace: str = RECORDER_NAMESPACE,
) -> DataFrame:
    """Replace ``gpx_xml`` with ``points`` and ``error`` columns.

    ``points`` holds the requested fields of each track point as strings, in document order. For malformed XML,
    ``points`` is null and ``error`` holds the parse error.
    """
    speed_tag = f"{{{extension_namespace}}}speed"
    length_tag = f"{{{extension_namespace}}}length"
    extractors = {
        "point_time": lambda point: point.findtext("time"),
        "latitude": lambda point: point.get("lat"),
        "longitude": lambda point: point.get("lon"),
        "elevation": lambda point: point.findtext("ele"),
        "speed": lambda point: _get_extension_text(point, speed_tag),
        "step_km": lambda point: _get_extension_text(point, length_tag),
    }

    def extract_fields(root: ElementTree.Element) -> dict[str, list[str | None]]:
        points = _extract_track_points(root)
        return {
            field: [text and text.strip() for text in map(extractors[field], points)]
            for field in fields
        }

    points_schema = StructType(
        [StructField(field, ArrayType(StringType())) for field in fields]
    )
    parsed = _parse_documents(
        files, extract_fields, StructField("points", points_schema)
    )
    return parsed.withColumn(
        "points", arrays_zip(*(f"points.{field}" for field in fields))
    )


def cast_point_fields(
    point: Column, fields: Sequence[str] = POINT_FIELDS
) -> dict[str, Column]:
    """Cast point fields from `read_point_texts` to timestamps and numbers. Missing or invalid values become null."""
    return {
        field: (parse_iso if field == "point_time" else parse_number)(point[field])
        for field in fields
    }


def read_points(
    files: DataFrame, extension_namespace: str = RECORDER_NAMESPACE
) -> DataFrame:
    """Return one typed row per point, numbered from 0 within its file, plus one ``error`` row per malformed file."""
    return (
        read_point_texts(
            files.select("file_id", "device_id", "gpx_xml"),
            POINT_FIELDS,
            extension_namespace,
        )
        .select(
            "file_id",
            "device_id",
            "error",
            posexplode_outer("points").alias("point_no", "point"),
        )
        .where(all_not_null("point_no") | all_not_null("error"))
        .withColumns(cast_point_fields(col("point")))
        .select(
            "file_id",
            col("point_no").cast("bigint"),
            "device_id",
            *POINT_FIELDS,
            "error",
        )
    )


def read_tracks(
    files: DataFrame,
    fields: Sequence[str] = POINT_FIELDS,
    extension_namespace: str = RECORDER_NAMESPACE,
) -> DataFrame:
    """Return one row per file, with an ``error`` or an ordered ``points`` array of ``point_no`` and typed fields."""

    def cast_point(point: Column, index: Column) -> Column:
        columns = (
            column.alias(name)
            for name, column in cast_point_fields(point, fields).items()
        )
        return struct(index.cast("bigint").alias("point_no"), *columns)

    parsed = read_point_texts(
        files.select("file_id", "device_id", "gpx_xml"), fields, extension_namespace
    )
    return parsed.withColumn("points", transform("points", cast_point))


def count_track_points(files: DataFrame, namespace: str = TRACK_NAMESPACE) -> DataFrame:
    """Replace ``gpx_xml`` with ``n_points`` and ``error`` columns.

    A ``trkpt`` is counted only if it is nested in a ``trkseg`` within a ``trk``, all three in the given namespace.
    """
    track_tag = f"{{{namespace}}}trk"
    point_xpath = f".//{{{namespace}}}trkseg//{{{namespace}}}trkpt"

    def count_points(root: ElementTree.Element) -> int:
        return len(
            {
                point
                for track in root.iter(track_tag)
                for point in track.iterfind(point_xpath)
            }
        )

    return _parse_documents(files, count_points, StructField("n_points", LongType()))


def _extract_track_points(root: ElementTree.Element) -> list[ElementTree.Element]:
    """Return track points in document order, stripping namespaces in place from them and their standard children."""
    for tag in {element.tag for element in root.iter()}:
        if (local_name := tag.rpartition("}")[2]) in _NAMESPACE_AGNOSTIC_TAGS:
            for element in root.iter(tag):
                element.tag = local_name
    return list(root.iter("trkpt"))


def _get_extension_text(point: ElementTree.Element, tag: str) -> str | None:
    for extensions in point.findall("extensions"):
        if (text := extensions.findtext(tag)) is not None:
            return text
    return None


def _parse_documents(
    files: DataFrame,
    extract: Callable[[ElementTree.Element], object],
    result_field: StructField,
) -> DataFrame:
    """Replace ``gpx_xml`` with the result of ``extract`` for each well-formed document, plus an ``error`` column."""
    result_name = result_field.name
    result_type = to_arrow_type(result_field.dataType)

    def parse_document(document: str | bytes | None) -> tuple[pa.Array, str | None]:
        try:
            root = ElementTree.fromstring(document or "")
        except (ElementTree.ParseError, LookupError, ValueError) as error:
            return pa.nulls(1, result_type), str(error)
        return pa.array([extract(root)], result_type), None

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, errors = zip(
                *(parse_document(document.as_py()) for document in batch["gpx_xml"])
            )
            passthrough = batch.drop_columns("gpx_xml")
            yield pa.record_batch(
                [
                    *passthrough.columns,
                    pa.concat_arrays(results),
                    pa.array(errors, pa.string()),
                ],
                names=[*passthrough.column_names, result_name, "error"],
            )

    schema = StructType([*files.drop("gpx_xml").schema, result_field]).add(
        "error", StringType()
    )
    return repartition_for_parsing(files, "file_id").mapInArrow(parse_batches, schema)
