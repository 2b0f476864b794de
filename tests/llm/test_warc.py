"""Round-trip tests for WARC archives. All pages and URLs are synthetic."""

import gzip
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from roadbook.llm.queries import archived_pages
from roadbook.llm.warc import coalesce_ranges, read_index, read_records, write_archives
from tests.helpers import START_TIME, assert_same_rows, collect_dicts, collect_tuples
from tests.llm.samples import prose, run_reference_query, table

SHARED, TOO_SHORT = "é" * 50, "x" * 99
PAGES = [
    (7, "https://a.invalid/", SHARED),
    (3, "https://b.invalid/line\r\nWARC-Type: forged", SHARED),
    (3, "https://b.invalid/line\r\nWARC-Type: forged", SHARED),
    (None, "https://c.invalid/ü", SHARED),
    (7, None, "WARC/1.1\r\n\r\nContent-Length: 0\r\n\r\n"),
    (10, "", TOO_SHORT),
    (11, "", TOO_SHORT),
    (12, "https://d.invalid/", None),
    (13, "https://d.invalid/", prose(1, 400_000)),
    *(
        (n, f"https://e.invalid/{n}", SHARED if n % 3 else prose(n, 90))
        for n in range(20, 120)
    ),
]


def expected_record(page_id, url, html):
    is_revisit = html == SHARED and page_id != 3
    return (
        page_id,
        url,
        "revisit" if is_revisit else "response",
        3 if is_revisit else None,
        (html or "").encode(),
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warc") / "100% of a crawl")
    write_archives(table(spark, "pages", PAGES), path, START_TIME, file_bytes=3000)
    return path


def test_sample_pages_match_reference_query(spark, sample_dir):
    actual = archived_pages(spark, sample_dir).toArrow()
    expected = run_reference_query(sample_dir, "archived_pages")
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def test_edge_case_pages_round_trip(spark, tmp_path, both_joins):
    write_archives(table(spark, "pages", PAGES), str(tmp_path), START_TIME)
    assert_same_rows(
        read_records(spark, str(tmp_path)).drop("digest"),
        [expected_record(*page) for page in PAGES],
    )


def test_each_index_entry_points_to_one_valid_warc_record(spark, folder):
    entries = collect_dicts(read_index(spark, folder))
    assert len(entries) == len(PAGES) and len({entry["file"] for entry in entries}) > 8
    for entry in entries:
        gzip_member = Path(folder, "archives", entry["file"]).read_bytes()[
            entry["offset"] :
        ][: entry["length"]]
        header, _, body = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
        version, *lines = header.decode("ascii").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, fields["WARC-Type"]) == ("WARC/1.1", entry["record_type"])
        assert fields["WARC-Date"] == "2024-05-06T10:00:00Z"
        assert body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        assert (SHARED.encode() in body) == (entry["page_id"] == 3)


def test_revisit_resolves_payload_from_filtered_out_response(spark, folder):
    records_df = read_records(spark, folder, "url = 'https://a.invalid/'").drop(
        "digest"
    )
    assert collect_tuples(records_df) == [expected_record(*PAGES[0])]


def test_detects_corruption_only_in_selected_ranges(spark, tmp_path):
    write_archives(
        table(spark, "pages", [(1, "u", "one"), (2, "v", "two")]).coalesce(1),
        str(tmp_path),
        START_TIME,
    )
    (archive,) = (tmp_path / "archives").iterdir()
    archive.write_bytes(archive.read_bytes()[:-12] + bytes(12))
    assert collect_tuples(
        read_records(spark, str(tmp_path), "page_id = 1").select("payload")
    ) == [(b"one",)]
    with pytest.raises(PySparkException, match="decompressing"):
        read_records(spark, str(tmp_path)).collect()


def test_coalesces_nearby_ranges_up_to_max_request_size():
    ranges = [(0, 10), (10, 10), (25, 5), (36, 4), (36, 4), (40, 100), (140, 1)]
    entries = [{"offset": offset, "length": length} for offset, length in ranges]
    requests = coalesce_ranges(entries, max_gap=5, max_bytes=50)
    assert [[entry["offset"] for entry in request] for request in requests] == [
        [0, 10, 25],
        [36, 36],
        [40],
        [140],
    ]


def test_handles_empty_input(spark, tmp_path):
    write_archives(table(spark, "pages", []), str(tmp_path), START_TIME)
    assert read_records(spark, str(tmp_path)).isEmpty()
