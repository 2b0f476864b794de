"""Call the weather and air quality APIs from the executors. Responses are returned raw, including failures."""

import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from http.client import HTTPException
from urllib.error import HTTPError

import pyarrow as pa
from pyspark.sql import DataFrame

ServiceResponse = tuple[int | None, str | None]


def http_get(url: str, timeout_s: float = 10.0) -> ServiceResponse:
    """Return ``(status, body)``. The body is None on an HTTP error; both are None on a timeout or connection error."""
    try:
        with urllib.request.urlopen(url, timeout=timeout_s) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class Services:
    """Per-service URL templates with ``{latitude}`` and ``{longitude}`` placeholders, and a concurrency limit."""

    urls: Mapping[str, str]
    connections: int = 4
    get: Callable[[str], ServiceResponse] = http_get

    def answer(self, requests: DataFrame) -> DataFrame:
        """Add ``http_status`` and ``body_json`` to request rows with a ``response_id``, ``service`` and coordinates.

        The HTTP requests are sent whenever the result is evaluated, so write it exactly once.
        """
        schema = (
            f"{requests.schema.toNullable().toDDL()}, http_status int, body_json string"
        )
        return requests.repartition(self.connections, "response_id").mapInArrow(
            self._call_all, schema
        )

    def _call_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            statuses, bodies = zip(
                *(
                    self.get(self.urls[row["service"]].format(**row))
                    for row in batch.to_pylist()
                )
            )
            with_status = batch.append_column(
                "http_status", pa.array(statuses, pa.int32())
            )
            yield with_status.append_column("body_json", pa.array(bodies, pa.string()))
