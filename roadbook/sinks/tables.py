"""Parquet tables that stay readable if a job fails mid-write. This module never overwrites or deletes files."""

import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from roadbook.workspace import exists, glob_paths

# Maximum keys in an IN filter pushed down to Parquet, and maximum rows per page (the unit of data skipping).
_MAX_IN_FILTER_KEYS = 1000
_PAGE_ROWS = 1000


def materialize_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_date_partitioned_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer partitioned by ``event_date``.

    Rebalancing writes each small partition as one file and splits large partitions across tasks.
    """
    return df.hint("rebalance", "event_date").write.partitionBy("event_date")


def write_version(writer: DataFrameWriter, folder: str, version: int) -> None:
    """Write a numbered version. Each attempt uses a unique subdirectory, committed by its ``_SUCCESS`` marker."""
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(f"{folder}/{version:012d}-{uuid.uuid4().hex}")


def list_complete_versions(
    spark: SparkSession, folder: str, version: int | None = None
) -> dict[int, str]:
    """Map each committed version to its subdirectory, oldest first, optionally filtered to a single ``version``."""
    version_glob = "*" if version is None else f"{version:012d}"
    paths = (
        marker.removesuffix("/_SUCCESS")
        for marker in glob_paths(spark, folder, f"{version_glob}-*/_SUCCESS")
    )
    return {int(path.rpartition("/")[2].partition("-")[0]): path for path in paths}


def get_next_version(spark: SparkSession, folder: str) -> int:
    """Return the latest committed version plus one, or 0 if there is none."""
    return max(list_complete_versions(spark, folder), default=-1) + 1


def read_parquet_paths(
    spark: SparkSession, schema: str, paths: Sequence[str], **options: str
) -> DataFrame:
    """Read Parquet directories. With no paths, return a DataFrame that the optimizer knows is empty."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).options(**options).parquet(*paths)


def read_parquet_if_exists(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if it does not exist."""
    return read_parquet_paths(spark, schema, [path] if exists(spark, path) else [])


def build_key_pushdown_filter(keys: DataFrame, column: str) -> Column:
    """Build a Parquet pushdown predicate that matches every non-null key in ``column``, and possibly other values."""
    key_values = [
        key
        for (key,) in keys.select(column)
        .distinct()
        .limit(_MAX_IN_FILTER_KEYS + 1)
        .collect()
    ]
    if len(key_values) <= _MAX_IN_FILTER_KEYS:
        return col(column).isin(key_values)
    return col(column).between(*keys.agg(F.min(column), F.max(column)).first())


@dataclass(frozen=True)
class VersionedTable:
    """A table that commits change sets, such as micro-batches, exactly once as versions numbered from 0.

    Changes are appended by default, or upserted if ``merge`` is set. ``merge`` must reduce any subset of the table's
    rows to their current state, and must also accept its own output. Every ``fold_every`` directories at one level
    are compacted into one at the next, which keeps read and write amplification logarithmic. Files are sorted by the
    ``sorted_by`` column to enable data skipping on key lookups.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    sorted_by: str | None = None
    fold_every: int = 8

    def commit(self, version: int, changes: DataFrame) -> bool:
        """Commit a version, or return False if already committed. Columns not in the table schema are dropped."""
        n_versions = self._cover()[1]
        if version > n_versions:
            raise ValueError(
                f"{self.path} lacks version {n_versions}, so it cannot take version {version}"
            )
        if version == n_versions:
            self._write(changes, 0, version)
        level, n_runs = 0, version + 1
        while version >= n_versions - 1 and n_runs % self.fold_every == 0:
            if not self._find(level + 1, n_runs // self.fold_every - 1):
                paths = [
                    self._find(level, run_index)
                    for run_index in range(n_runs - self.fold_every, n_runs)
                ]
                self._write(
                    self._merged(self._scan(paths)),
                    level + 1,
                    n_runs // self.fold_every - 1,
                )
            level, n_runs = level + 1, n_runs // self.fold_every
        return version == n_versions

    def has(self, version: int) -> bool:
        """Return whether a version has been committed."""
        return version < self._cover()[1]

    def append(self, changes: DataFrame) -> None:
        """Commit the changes as the next version. Concurrent writers are not supported."""
        self.commit(self._cover()[1], changes)

    def read(
        self, before: float = math.inf, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding version ``before``, optionally filtered to ``keys``."""
        paths = self._cover(before)[0]
        df = self._scan(paths)
        if keys is not None and paths:
            prefiltered = (
                df.where(build_key_pushdown_filter(keys, self.sorted_by))
                if self.sorted_by
                else df
            )
            df = prefiltered.join(keys.distinct(), keys.columns, "left_semi").select(
                *df.columns
            )
        return self._merged(df)

    def read_changes(self, version: int) -> DataFrame:
        """Read the changes committed in a version, or return an empty DataFrame if it does not exist."""
        return self._scan([path] if (path := self._find(0, version)) else [])

    def superseded(self) -> list[str]:
        """List subdirectories a retention job can delete: those not needed for reads or to replay the last version."""
        markers = glob_paths(self.spark, self.path, "level-*/*/*/_SUCCESS")
        current_paths, n_versions = self._cover()
        retained_paths = {
            *current_paths,
            *self._cover(n_versions - 1)[0],
            *(self._find(0, n_versions - offset) for offset in (1, 2)),
        }
        return sorted(
            {marker.removesuffix("/_SUCCESS") for marker in markers} - retained_paths
        )

    def _cover(self, before: float = math.inf) -> tuple[list[str], int]:
        """Return the minimal set of subdirectories covering all versions below ``before``, and the version count."""
        paths, run_index = [], 0
        for level in reversed(range(len(glob_paths(self.spark, self.path, "level-*")))):
            run_index *= self.fold_every
            while (run_index + 1) * self.fold_every**level <= before and (
                path := self._find(level, run_index)
            ):
                paths.append(path)
                run_index += 1
        return paths, run_index

    def _find(self, level: int, run_index: int) -> str | None:
        return list_complete_versions(
            self.spark, self._folder(level, run_index), run_index
        ).get(run_index)

    def _folder(self, level: int, run_index: int) -> str:
        """Return a run's parent directory. Each compaction group has its own, which keeps file listings small."""
        return f"{self.path}/level-{level}/{run_index // self.fold_every}"

    def _write(self, df: DataFrame, level: int, run_index: int) -> None:
        df = df.to(StructType.fromDDL(self.schema))
        if self.sorted_by:
            df = (
                df.repartitionByRange(self.sorted_by) if level else df
            ).sortWithinPartitions(self.sorted_by)
        writer = df.write.option("parquet.page.row.count.limit", _PAGE_ROWS)
        write_version(writer, self._folder(level, run_index), run_index)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return read_parquet_paths(self.spark, self.schema, paths)

    def _merged(self, df: DataFrame) -> DataFrame:
        return self.merge(df).select(*df.columns) if self.merge else df
