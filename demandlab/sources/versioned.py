"""Versioned Parquet tables with atomic commits: each version is a folder with a commit marker.

A failed job leaves an uncommitted folder, which readers ignore and a rerun overwrites.
Committed versions are immutable. Each table supports one writer at a time.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from demandlab.errors import MissingInputError
from demandlab.functions.dates import SECONDS_PER_DAY
from demandlab.functions.sql import any_of, literal, to_named_columns, quote, struct_of
from demandlab.runtime import run_concurrently
from demandlab.sources import files
from demandlab.sources.parquet_files import write_with_metrics
from demandlab.sources.placement import (
    TASK_COLUMN,
    count_rows_by_period,
    find_skewed_slots,
    place,
)

_COMMIT_MARKER = "_COMMITTED"
_METADATA_FILE = "_version.json"

# Subfolder for the main table in a store that also has a quarantine table.
HISTORY_FOLDER = "history"


@dataclass(frozen=True)
class VersionedTable:
    """A table of numbered versions: snapshots, or incremental appends if ``grows`` is set."""

    spark: SparkSession
    path: str
    grows: bool = False

    @property
    def provisional(self) -> str:
        """Folder for an append-only table's provisional rows, which a later run overwrites."""
        return f"{self.path}/provisional"

    def folder(self, version: int) -> str:
        """Return a version's folder, which is a plain Parquet table."""
        return f"{self.path}/version-{version:010d}"

    def versions(self) -> list[int]:
        """List the committed versions, oldest first.

        Versions are written sequentially, so only the last one can be uncommitted.
        """
        folders = files.glob_paths(self.spark, self.path, "version-*")
        versions = sorted(int(folder.rpartition("-")[2]) for folder in folders)
        return (
            versions if versions and self.is_committed(versions[-1]) else versions[:-1]
        )

    def latest_version(self) -> int:
        """Return the latest committed version, or raise ``MissingInputError`` if there is none."""
        versions = self.versions()
        if not versions:
            raise MissingInputError(f"nothing has been committed to {self.path}")
        return versions[-1]

    def next_version(self) -> int:
        """Return the version number for the next commit, starting at 0."""
        return max(self.versions(), default=-1) + 1

    def is_committed(self, version: int) -> bool:
        """Return whether the version has a commit marker."""
        return files.exists(self.spark, f"{self.folder(version)}/{_COMMIT_MARKER}")

    def notes(self, version: int) -> dict[str, Any]:
        """Read the metadata of a committed version."""
        return files.read_json(self.spark, f"{self.folder(version)}/{_METADATA_FILE}")

    def commit(self, df: DataFrame, version: int) -> None:
        """Write and commit ``df`` as a new version."""
        if self.is_committed(version):
            raise FileExistsError(f"{self.folder(version)} is already committed")
        write_with_metrics(df, self.folder(version), {})
        self.mark(version, df.schema)

    def mark(self, version: int, schema: StructType, **metadata: Any) -> None:
        """Commit a version that is already written. Creating the empty marker is the atomic step.

        Optional metadata: ``current`` lists the (version, subfolder) pairs that hold the
        table's current rows, and ``winners`` gives the ``deduplicate_by_key`` arguments to
        apply on read.
        """
        folder = self.folder(version)
        metadata = {"schema": schema.jsonValue(), "grows": self.grows, **metadata}
        files.write_json(self.spark, f"{folder}/{_METADATA_FILE}", metadata)
        files.write_text(self.spark, f"{folder}/{_COMMIT_MARKER}", "")

    def read(self, versions: Iterable[int]) -> DataFrame:
        """Read one or more committed versions."""
        versions = list(versions)
        return self.read_folders(map(self.folder, versions), self.notes(versions[-1]))

    def read_folders(
        self, folders: Iterable[str], metadata: dict[str, Any]
    ) -> DataFrame:
        """Read ``folders`` recursively, using the schema in a version's ``metadata``."""
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        return reader.parquet(*folders, recursiveFileLookup=True)

    def read_latest(self) -> DataFrame:
        """Read the latest snapshot."""
        return self.read([self.latest_version()])

    def read_all(self) -> DataFrame:
        """Read all committed versions."""
        return self.read(self.versions() or [self.latest_version()])

    def live_folders(self) -> list[str]:
        """List the folders that hold the current rows. Only older versions reference the rest."""
        return self._current()[0]

    def read_current(self) -> DataFrame:
        """Read the current rows, deduplicating them if the version metadata specifies a rule."""
        folders, metadata = self._current()
        df = self.read_folders(folders, metadata)
        return (
            deduplicate_by_key(df, *metadata["winners"])
            if metadata.get("winners")
            else df
        )

    def _current(self) -> tuple[list[str], dict[str, Any]]:
        latest = self.latest_version()
        metadata = self.notes(latest)
        if metadata.get("grows"):
            has_provisional = files.exists(self.spark, f"{self.provisional}/_SUCCESS")
            return [
                *map(self.folder, self.versions()),
                *[self.provisional] * has_provisional,
            ], metadata
        parts = metadata.get("current", [(latest, "")])
        return [
            f"{self.folder(version)}/{subfolder}".rstrip("/")
            for version, subfolder in parts
        ], metadata


def find_versioned_table(spark: SparkSession, path: str) -> VersionedTable | None:
    """Return the versioned table at ``path`` or in its history subfolder, or None if absent."""
    folders = () if files.is_file(spark, path) else (path, f"{path}/{HISTORY_FOLDER}")
    table_paths = (
        folder
        for folder in folders
        if files.glob_paths(spark, folder, "version-[0-9]*")
    )
    return next((VersionedTable(spark, folder) for folder in table_paths), None)


# Periods wrap around at this count, so outlier dates cannot create unbounded partitions.
MAX_PERIODS = 1024


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, maintained by upserts.

    The table is partitioned into periods of ``period_days`` by ``day``, an expression over the
    key columns in epoch seconds. An upsert rewrites only the affected partitions, and each
    version's metadata maps every partition to the version that stores it. Two audit columns
    are added: created_in and updated_in, the versions that first and last wrote the key.
    """

    store: VersionedTable
    keys: Sequence[str]
    day: str = "date_timestamp"
    period_days: int = 30

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self.store.read_current()

    def live_folders(self) -> list[str]:
        """List the current partition folders. Only older versions reference the rest."""
        return self.store.live_folders()

    def upsert(
        self,
        updates_df: DataFrame,
        precedence: Sequence[str],
        alongside: Callable[[int], Any] = lambda version: None,
    ) -> int:
        """Merge ``updates_df`` into the table and return the new version.

        For each key, keep the existing or incoming row that ranks highest by the ``precedence``
        columns. List updated_in first to always prefer incoming rows. Rows with a null key
        column are dropped. ``alongside`` is a callback that concurrently writes the version's
        other outputs; the version is committed only after both writes succeed.
        """
        version = self.store.next_version()
        initial_metadata = {"period_days": self.period_days, "current": []}
        metadata = self.store.notes(version - 1) if version else initial_metadata
        partition_versions = {
            partition: data_version for data_version, partition in metadata["current"]
        }
        period_seconds = literal(metadata["period_days"] * SECONDS_PER_DAY)
        period_expr = (
            f"coalesce(pmod({self.day} div {period_seconds}, {MAX_PERIODS}), 0)"
        )

        def deduplicate(df: DataFrame, *partition_columns: str) -> DataFrame:
            return deduplicate_by_key(
                df,
                self.keys,
                precedence,
                partition_columns,
                created_in="min(created_in)",
            )

        valid_df = updates_df.where(f"NOT {_null_key_condition(self.keys)}")
        df = valid_df.selectExpr(
            "*", f"{version}L AS updated_in", f"{version}L AS created_in"
        )
        is_skewed, counts = find_skewed_slots(df, self.keys, period_expr)
        df = df.where(f"NOT {is_skewed}").unionByName(deduplicate(df.where(is_skewed)))
        if partition_versions:
            affected_partitions = partition_versions.keys() & {
                f"period={period_id}" for period_id in counts
            }
            affected_paths = [
                f"{self.store.folder(partition_versions[p])}/{p}"
                for p in sorted(affected_partitions)
            ]
            existing_df = self.store.read_folders(affected_paths, metadata)
            counts += count_rows_by_period(existing_df, period_expr)
            df = df.unionByName(existing_df)
        merged_df = deduplicate(
            place(df, self.keys, period_expr, counts), "period", TASK_COLUMN
        ).drop(TASK_COLUMN)

        spark = self.store.spark
        folder = self.store.folder(version)
        run_concurrently(
            spark,
            lambda: write_with_metrics(
                merged_df, folder, {}, ["period"], rebalance=False
            ),
            lambda: alongside(version),
        )
        written_paths = files.glob_paths(spark, folder, "period=*")
        partition_versions |= {
            path.rpartition("/")[2]: version for path in written_paths
        }
        current_parts = [
            (data_version, partition)
            for partition, data_version in partition_versions.items()
        ]
        schema = merged_df.drop("period").schema
        self.store.mark(
            version, schema, period_days=metadata["period_days"], current=current_parts
        )
        return version


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    partition_columns: Sequence[str] = (),
    **aggregates: str,
) -> DataFrame:
    """Return the highest-ranked row per key by ``precedence``, dropping keys that contain nulls.

    Columns named in ``aggregates`` are instead aggregated over all rows for the key.

    Uses an aggregation rather than a window, so hot keys are reduced before the shuffle.
    ``partition_columns`` must be functionally dependent on the key. Input already partitioned
    by a subset of them is not shuffled again, and each task's output is sorted by them.
    """
    value_columns = [
        name
        for name in df.columns
        if name not in (*partition_columns, *keys, *aggregates)
    ]
    top_row_expr = f"max_by({struct_of(value_columns)}, {struct_of(precedence)})"
    select_exprs = (
        f"winner.{quote(c)}" if c in value_columns else quote(c) for c in df.columns
    )
    # A row-level filter would be pushed down and evaluate derived keys twice.
    has_null_key = f"bool_or({_null_key_condition(keys)})"
    # Spark uses a sort-based aggregate here; a hash before the keys resolves most comparisons.
    return (
        df.groupBy(*partition_columns, xxhash64(*keys), *keys)
        .agg(
            *to_named_columns(winner=top_row_expr, lacks_key=has_null_key, **aggregates)
        )
        .where("NOT lacks_key")
        .selectExpr(*select_exprs)
    )


def _null_key_condition(keys: Sequence[str]) -> str:
    return any_of(f"{quote(name)} IS NULL" for name in keys)
