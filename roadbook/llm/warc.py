"""Write web pages to indexed WARC 1.1 archives and read them back by byte range.

Each record is a separate gzip member, so it can be read independently. Each write task tracks the file, offset,
length, URL and digest of its records; these rows form the Parquet table ``index`` next to the archives. Reads filter
the index, then fetch the byte ranges in sorted order, coalescing nearby ranges into one request.

Only files listed in the index belong to the archive, and each task attempt writes to unique file names, so executor
loss cannot corrupt it. The folder must be on a file system accessible to both Spark and PyArrow.
"""

import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, struct
from pyspark.sql.pandas.types import from_arrow_schema

from roadbook.llm.corpus import text_or_empty
from roadbook.operators.lookup import lookup_join
from roadbook.session import parallelism
from roadbook.workspace import materialize, qualify_path

# Constants from the WARC specification, and the URI characters that need no percent-encoding.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_URI_SAFE_CHARACTERS = "%:/?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS

_COMPRESSION_LEVEL = 4
_INDEX_ROWS_PER_BATCH = 10_000
_BYTES_PER_READ_TASK = 2**26

_PAGE_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "digest": pa.string(),
}
_INDEX_SCHEMA = pa.schema(
    {**_PAGE_FIELDS, "file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_RECORDS_SCHEMA = pa.schema(
    {**_PAGE_FIELDS, "refers_to": pa.int64(), "payload": pa.binary()}
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    file_bytes: int = 2**30,
) -> None:
    """Write one record for each row of ``pages`` (``page_id``, ``url``, ``html``) into a new archive folder.

    The payload is the UTF-8 encoded page, or empty for null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the smallest ``page_id`` gets a response record and the others get revisit records. Duplicate rows
    are all written, as identical records. A page without an id is never the target of a revisit, and a page without a
    URL is archived as ``about:blank``. Other columns are ignored.
    """
    payload = text_or_empty("html").cast("binary")
    page_key = struct(
        col("page_id").cast("bigint").alias("page_id"),
        sha2(payload, 256).alias("digest"),
    )
    keyed_pages = pages.select(page_key.alias("page"), "url", payload.alias("payload"))

    digests = materialize(
        keyed_pages.where(F.length("payload") >= min_revisit_bytes).select("page.*")
    )
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), count("*").alias("n")
    )
    duplicates = lookup_join(
        digests, originals.where("n > 1"), ["digest"], spread_by=["page_id"]
    )
    revisits = duplicates.where("page_id IS DISTINCT FROM refers_to")
    revisits = revisits.select(
        struct("page_id", "digest").alias("page"), "refers_to"
    ).distinct()

    uri = qualify_path(pages.sparkSession, folder)
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    records = lookup_join(keyed_pages, revisits, ["page"], "left").select(
        "page.*", "url", "refers_to", "payload"
    )
    write_partition = partial(_write_files, uri=uri, date=date, file_bytes=file_bytes)
    records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``page_id``, ``url``, ``record_type``, ``digest``, ``file``, ``offset`` and ``length``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(
    spark: SparkSession, folder: str, predicate: Column | str = "true"
) -> DataFrame:
    """Read the records whose index rows match ``predicate``, without scanning the rest of the archives.

    The columns are ``page_id``, ``url``, ``record_type``, ``digest``, ``refers_to`` and ``payload``. A revisit gets the
    payload of the response it refers to, even if that response does not match the predicate. A corrupt record or one
    that does not match its index entry fails the job.
    """
    index = read_index(spark, folder)
    location_cols = ["file", "offset", "length"]
    is_response = col("record_type") == "response"
    revisits = materialize(
        _fetch_records(index.where(predicate).where(~is_response), folder).drop(
            "payload"
        )
    )

    referenced = lookup_join(
        index.where(is_response),
        revisits.select("digest").distinct(),
        ["digest"],
        "semi",
    )
    originals = (
        referenced.groupBy("digest")
        .agg(F.min(struct(*location_cols)).alias("place"))
        .select("digest", "place.*")
    )
    resolved_revisits = lookup_join(
        revisits, originals, ["digest"], spread_by=["page_id"]
    )
    return _fetch_records(
        index.where(predicate)
        .where(is_response)
        .unionByName(resolved_revisits, allowMissingColumns=True),
        folder,
    )


def coalesce_ranges(
    entries: list[dict], max_gap: int = 2**16, max_bytes: int = 2**23
) -> Iterator[list[dict]]:
    """Coalesce one file's sorted index entries into range requests.

    A request spans gaps of up to ``max_gap`` bytes. Its gaps and entries total at most ``max_bytes``, unless it holds
    a single entry. Duplicate entries each count toward the limit, which also bounds the size of the decoded result.
    """
    request, size = [], 0
    for entry in entries:
        gap = (
            max(entry["offset"] - request[-1]["offset"] - request[-1]["length"], 0)
            if request
            else 0
        )
        if request and (gap > max_gap or size + gap + entry["length"] > max_bytes):
            yield request
            request, size, gap = [], 0, 0
        request.append(entry)
        size += gap + entry["length"]
    if request:
        yield request


def _fetch_records(entries: DataFrame, folder: str) -> DataFrame:
    """Fetch records, range partitioned by location. ``page_id`` spreads one response's many revisits across tasks."""
    spark = entries.sparkSession
    n_bytes = entries.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(parallelism(spark), n_bytes // _BYTES_PER_READ_TASK)
    partitioned = entries.repartitionByRange(
        n_partitions, "file", "offset", "page_id"
    ).sortWithinPartitions("file", "offset")
    return partitioned.mapInArrow(
        partial(_read_ranges, uri=qualify_path(spark, folder)),
        from_arrow_schema(_RECORDS_SCHEMA),
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(uri)
    pages = (page.as_py() for batch in batches for page in batch.to_struct_array())
    for first_page in pages:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        entries = []
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/{filename}.open") as archive:
            info_headers = {
                "WARC-Filename": filename,
                "Content-Type": "application/warc-fields",
            }
            archive.write(
                _encode_record(
                    "warcinfo",
                    uuid.uuid4(),
                    date,
                    info_headers,
                    b"format: WARC File Format 1.1\r\n",
                )
            )
            for page in chain([first_page], pages):
                record_type = "response" if page["refers_to"] is None else "revisit"
                offset, length = archive.tell(), archive.write(
                    _encode_page_record(page, record_type, date)
                )
                del page["payload"]
                entries.append(
                    {
                        **page,
                        "record_type": record_type,
                        "file": filename,
                        "offset": offset,
                        "length": length,
                    }
                )
                if len(entries) == _INDEX_ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)
                    entries = []
                if offset + length >= file_bytes:
                    break
        fs.move(f"{root}/{filename}.open", f"{root}/{filename}")
        yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)


def _read_ranges(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(uri)
    for batch in batches:
        for filename, entries in groupby(batch.to_pylist(), itemgetter("file")):
            with fs.open_input_file(f"{root}/{filename}") as archive:
                for request in coalesce_ranges(list(entries)):
                    start, records = request[0]["offset"], []
                    data = archive.read_at(
                        request[-1]["offset"] + request[-1]["length"] - start, start
                    )
                    for (offset, length), range_entries in groupby(
                        request, itemgetter("offset", "length")
                    ):
                        record = _parse_record(
                            data[offset - start : offset - start + length]
                        )
                        records.extend(
                            _build_result_row(entry, record) for entry in range_entries
                        )
                    yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)


def _build_result_row(entry: dict, record: dict) -> dict:
    """Build the output row for an index entry, or for a revisit resolved to its response record."""
    if record["digest"] != entry["digest"]:
        raise ValueError(
            f"{entry['file']} has another record at offset {entry['offset']} than the index says"
        )
    return (
        {**entry, **record}
        if entry.get("refers_to") is None
        else {**entry, "payload": record["payload"]}
    )


def _encode_page_record(page: dict, record_type: str, date: str) -> bytes:
    headers = {
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe=_URI_SAFE_CHARACTERS
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE,
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    block = http_header.encode() + _BLANK_LINE
    if record_type == "response":
        block += page["payload"]
    else:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = (
            f"<{_record_id(page['refers_to'], page['digest']).urn}>"
        )
        headers["Refers-To-Page-ID"] = page["refers_to"]
    return _encode_record(
        record_type, _record_id(page["page_id"], page["digest"]), date, headers, block
    )


def _encode_record(
    record_type: str, record_id: uuid.UUID, date: str, headers: dict, block: bytes
) -> bytes:
    required_headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": date,
    }
    headers = {**required_headers, **headers, "Content-Length": len(block)}
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        b"".join((warc_header.encode(), _BLANK_LINE, block, _BLANK_LINE)),
        _COMPRESSION_LEVEL,
        _GZIP_WBITS,
    )


def _parse_record(gzip_member: bytes) -> dict:
    warc_header, _, body = zlib.decompress(gzip_member, _GZIP_WBITS).partition(
        _BLANK_LINE
    )
    headers = dict(
        line.split(": ", 1) for line in warc_header.decode().split("\r\n")[1:]
    )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "record_type": headers["WARC-Type"],
        "digest": headers["WARC-Payload-Digest"].removeprefix("sha256:"),
        "refers_to": refers_to,
        "payload": body[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2],
    }


def _record_id(page_id: int | None, digest: str) -> uuid.UUID:
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id}:{digest}")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a folder's Hadoop URI to a PyArrow file system and the path of its ``archives`` directory."""
    scheme, _, path = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}/archives"
    )
