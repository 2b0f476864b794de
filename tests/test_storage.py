"""Test table versioning, compaction, merging, profiling and catalog registration."""

import math
from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from roadbook.operators.dedupe import latest_per_key
from roadbook.plans.storage import archive
from roadbook.plans.storage.compaction import compact_by_date, read_compacted
from roadbook.plans.storage.profile import profile_tables, stored_table_profile
from roadbook.plans.storage.registration import catalog_register_tables, register_tables
from roadbook.records import GPS, RECORD_TYPES, TELEMETRY_RECORD_TYPES
from roadbook.sinks.catalog import TemporaryCatalogWarning
from roadbook.sinks.tables import VersionedTable
from roadbook.sources.tables import read_table
from roadbook.workspace import move, new_run_path, get_shared_root
from tests.helpers import assert_same_rows, at, load_rows, make_table


def test_failed_or_duplicate_commit_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert table.commit(0, spark.range(2))
    with pytest.raises(PySparkException, match="lost"):
        table.commit(
            1,
            spark.range(8).select(
                when(col("id") == 7, raise_error("lost")).alias("id")
            ),
        )
    assert not table.commit(0, spark.range(9))
    assert_same_rows(table.read(), [(0,), (1,)])

    table.append(spark.range(5, 6))
    assert_same_rows(table.read(), [(0,), (1,), (5,)])
    assert_same_rows(table.read(before=1), [(0,), (1,)])


def test_upserts_are_compacted_by_level(spark, tmp_path):
    get_latest = partial(latest_per_key, keys=["id"], order=["version"])
    table = VersionedTable(
        spark,
        str(tmp_path),
        "id bigint, version int",
        get_latest,
        sorted_by="id",
        fold_every=2,
    )
    for version in range(7):
        table.commit(
            version, spark.range(version, 7).withColumn("version", lit(version))
        )

    assert_same_rows(table.read(), [(n, n) for n in range(7)])
    assert_same_rows(
        table.read(before=5, keys=spark.range(3, 6)), [(3, 3), (4, 4), (5, 4)]
    )
    assert_same_rows(table.read(keys=spark.range(5, 5000)), [(5, 5), (6, 6)])
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(active_dirs) == 3
    assert len(table.superseded()) == 7
    assert not {Path(path).name for path in table.superseded()} & active_dirs
    with pytest.raises(ValueError, match="lacks version 7"):
        table.commit(8, table.read())


def test_compacted_table_has_unique_ids_for_all_readers_after_reruns(spark, tmp_path):
    def make_gps_fixes(**day_by_id):
        rows = [
            {"id": id_, "event_time": None if day is None else at(86400 * day)}
            for id_, day in day_by_id.items()
        ]
        return make_table(spark, GPS.name, [*rows, {"event_time": at(0)}] * 9)

    table_dir = str(tmp_path / "compact")
    for _ in range(2):
        compact_by_date(make_gps_fixes(a=0, b=1, c=None), table_dir)
        register_tables(spark, "analysts", {"compact": table_dir})
    compact_by_date(
        make_gps_fixes(b=1, skipped=0, late=2),
        table_dir,
        dates=[date(2024, 5, 7), date(2024, 5, 8)],
    )
    compact_by_date(read_compacted(spark, table_dir, GPS), table_dir)
    with pytest.warns(TemporaryCatalogWarning):
        register_tables(spark, "analysts", {"compact": table_dir})

    expected = [
        ("a", date(2024, 5, 6)),
        ("b", date(2024, 5, 7)),
        ("c", None),
        ("late", date(2024, 5, 8)),
    ]
    for df in (
        read_compacted(spark, table_dir, GPS),
        spark.read.parquet(table_dir),
        spark.table("analysts.compact"),
    ):
        assert_same_rows(df.select("id", "event_date"), expected)
        assert len(df.inputFiles()) == 4


def test_archiving_recovers_from_failure_and_handles_late_rows_and_later_cutoff(
    spark, tmp_path, monkeypatch
):
    def append_and_archive(cutoff_day, *day_offsets):
        rows = [
            {"device_id": "a", "event_time": None if day is None else at(86400 * day)}
            for day in day_offsets
        ]
        make_table(spark, GPS.name, rows).write.parquet(
            str(tmp_path / "gps_data.parquet"), "append"
        )
        tiers = archive.archive_tables(
            spark,
            str(tmp_path),
            str(tmp_path),
            "tiers",
            date(2024, 5, cutoff_day),
            [GPS.name],
        )
        return tiers.select("tier", F.day("event_date"), "n_rows")

    def move_then_fail(*paths):
        move(*paths)
        raise OSError("stopped")

    with monkeypatch.context() as patched, pytest.raises(
        PySparkException, match="stopped"
    ):
        patched.setattr(archive, "move", move_then_fail)
        append_and_archive(7, 0, 0, 1, 2, None)
    assert_same_rows(
        append_and_archive(7),
        [("archive", 6, 2), ("live", 7, 1), ("live", 8, 1), ("live", None, 1)],
    )
    assert_same_rows(
        append_and_archive(8, 0),
        [("archive", 6, 3), ("archive", 7, 1), ("live", 8, 1), ("live", None, 1)],
    )
    assert [
        pq.read_table(tmp_path / tier / GPS.name).num_rows for tier in archive.TIERS
    ] == [2, 4]
    assert spark.sql("SHOW PARTITIONS tiers.gps_data_live").count() == 2


def test_profile_matches_reference_counts(spark, awkward_dir):
    expected = []
    for name, record in RECORD_TYPES.items():
        rows = [
            tuple("NaN" if v != v else v for v in row.values())
            for row in load_rows(awkward_dir, name)
        ]
        row_counts = (
            len(rows),
            sum(set(row) == {None} for row in rows),
            len(rows) - len(set(rows)),
        )
        for field, values in zip(record.fields, zip(*rows)):
            expected.append(
                (
                    name,
                    field.column,
                    *row_counts,
                    values.count(None),
                    len(set(values) - {None}),
                )
            )
    assert_same_rows(stored_table_profile(spark, awkward_dir), expected)


def test_profile_counts_only_equal_rows_as_duplicates(spark):
    long_id = "x" * 70
    duplicate_rows = [
        ("a", "b", 0.0),
        ("a", "b", -0.0),
        ("a", "b", math.nan),
        ("a", "b", -math.nan),
        (),
        (),
        (long_id,),
        (long_id,),
    ]
    distinct_rows = [
        ("a",),
        (None, "a"),
        ("a", ""),
        ("a", "-1"),
        ("a,1,b",),
        ("a,", "b"),
        ("a", ",b"),
        (f"{long_id} ",),
    ]
    schema = "id string, value string, speed double"
    df = make_table(
        spark,
        schema,
        [
            dict(zip(("id", "value", "speed"), row))
            for row in duplicate_rows + distinct_rows
        ],
    )
    # Synthetic test bytes that are not valid UTF-8.
    invalid_utf8_df = make_table(
        spark, "id binary", [{"id": b"\xfe"}, {"id": b"\xff"}]
    ).select(col("id").cast("string"))
    assert_same_rows(
        profile_tables(
            {
                "odd": df,
                "raw": invalid_utf8_df,
                "empty": make_table(spark, "year int", []),
            }
        ),
        [
            ("odd", "id", 16, 2, 4, 3, 5),
            ("odd", "value", 16, 2, 4, 7, 5),
            ("odd", "speed", 16, 2, 4, 12, 2),
            ("raw", "id", 2, 0, 0, 0, 2),
            ("empty", "year", 0, 0, 0, 0, 0),
        ],
    )


def test_table_registration_is_idempotent(spark, data_dir):
    expected = [
        (record.name, field.column, position, field.type, len(rows))
        for record, rows in (
            (record, load_rows(data_dir, record.name))
            for record in TELEMETRY_RECORD_TYPES
        )
        for position, field in enumerate(record.fields, 1)
    ]
    for _ in range(2):
        assert_same_rows(catalog_register_tables(spark, data_dir), expected)


def test_dropping_registered_table_preserves_data_files(spark, tmp_path):
    path = str(tmp_path / "rider's data")
    spark.range(3).write.parquet(path)
    register_tables(spark, "analysts", {"numbers": path})
    assert spark.sql("SELECT sum(id) FROM analysts.numbers").first()[0] == 3
    spark.sql("DROP TABLE analysts.numbers")
    assert spark.read.parquet(path).count() == 3


def test_reregistration_refreshes_files_and_rejects_different_location(spark, tmp_path):
    path = str(tmp_path / "100% of the rides")
    for n_rows in (3, 6):
        spark.range(3).write.mode("append").parquet(path)
        register_tables(spark, "analysts", {"rides": path})
        assert spark.table("analysts.rides").count() == n_rows
    with pytest.raises(ValueError, match="exists already"):
        register_tables(spark, "analysts", {"rides": str(tmp_path / "elsewhere")})


def test_run_path_uses_configured_checkpoint_dir(spark):
    assert new_run_path(spark, "job").startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
