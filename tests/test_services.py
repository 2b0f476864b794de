"""Test weather service requests. URLs and responses are synthetic; no network calls are made."""

import io
from urllib.error import HTTPError

import pytest

from roadbook.plans.uploads.publish import publish_weather
from roadbook.plans.weather.calls import ingest_responses
from roadbook.sources.brokers import FolderBroker
from roadbook.sources.services import Services, http_get
from tests.helpers import assert_same_rows, at, make_table

WEATHER_BODY = '{"main": {"temp": 21.5, "humidity": 40}, "weather": [{"main": "Clear"}], "wind": {"speed": 3}}'
AIR_BODY = '{"list": [{"main": {"aqi": 2}}]}'
URLS = {
    service: f"https://{service}.invalid/{{latitude}}/{{longitude}}"
    for service in ("weather", "air")
}


def test_requests_are_throttled_and_deduplicated_and_outages_are_forward_filled(
    spark, tmp_path
):
    request_log = tmp_path / "called"

    def fake_get(url):
        with request_log.open("a") as file:
            file.write(url + "\n")
        return (
            (503, None)
            if "/12.0/" in url
            else (200, WEATHER_BODY if "weather" in url else AIR_BODY)
        )

    minutes = (0, 4, 8, 12, 16, 20, 24)
    points = "".join(
        f'<trkpt lat="{m}" lon="5"><time>2024-05-06T10:{m:02}:00Z</time></trkpt>'
        for m in minutes
    )
    uploads = [
        {"file_id": file_id, "device_id": "a", "gpx_xml": f"<gpx>{points}</gpx>"}
        for file_id in (1, 2)
    ]
    files = make_table(
        spark,
        "gpx_files",
        [*uploads, {"file_id": 3, "device_id": "b", "gpx_xml": "<gpx"}],
    )
    for _ in range(2):
        responses = ingest_responses(files, Services(URLS, get=fake_get), str(tmp_path))

    expected = [
        url.format(latitude=float(m), longitude=5.0)
        for url in URLS.values()
        for m in (0, 12, 24)
    ]
    assert sorted(request_log.read_text().split()) == sorted(expected)
    assert_same_rows(responses.groupBy("http_status").count(), [(200, 4), (503, 2)])
    messages = publish_weather(
        files, responses, FolderBroker(str(tmp_path / "topics")), str(tmp_path)
    )
    forward_filled = messages.select("event_time", "temperature", "air_quality_index")
    assert_same_rows(forward_filled, [(at(60 * m), 21.5, 2) for m in minutes] * 2)


@pytest.mark.parametrize(
    ("error", "expected"),
    [
        (None, (200, "é")),
        (HTTPError("", 429, "Too many", None, None), (429, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_returns_failures_instead_of_raising(monkeypatch, error, expected):
    class Response(io.BytesIO):
        status = 200

    def fake_urlopen(url, timeout):
        if error:
            raise error
        return Response("é".encode())

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert http_get("https://weather.invalid/") == expected
