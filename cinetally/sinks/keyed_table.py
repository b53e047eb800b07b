"""Versioned Parquet tables, sorted by key, with atomic upserts and appends."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from cinetally import files
from cinetally.operators.sizes import fits_broadcast
from cinetally.sinks.tables import write_table
from cinetally.sources.literals import create_local_df

# Optional boolean tombstone column in an upsert: true deletes the row's key from the table.
REMOVED = "removed"

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_FOLDER_NAME_PATTERN = re.compile(
    rf"([0-9]+)-(?:{_SNAPSHOT}|{_CHANGES}(?:-from-([0-9]+))?)"
)

# Maximum number of lookup keys pushed down to the scan. With more, few pages could be skipped.
_MAX_PUSHDOWN_KEYS = 5_000


class _VersionedTable:
    """Base class that tracks which numbered Parquet folders make up each table version."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_after: int = 16,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.compact_after = compact_after

    def version(self) -> int | None:
        """Return the latest committed version, or None if the table has never been written."""
        active_folders = self._needed_folders()
        return _parse_version(active_folders[-1]) if active_folders else None

    def next_version(self) -> int:
        """Return the version number for the next write."""
        latest = self.version()
        return 0 if latest is None else latest + 1

    def obsolete_folders(self) -> list[str]:
        """Return the paths of folders that a retention job can safely delete.

        The previous version is retained because a replayed batch reads it.
        """
        previous_version = self.next_version() - 2
        retained = {*self._needed_folders(previous_version), *self._needed_folders()}
        older = (
            name
            for name in self._folder_names()
            if _parse_version(name) <= previous_version
        )
        return [files.join(self.folder, name) for name in older if name not in retained]

    def _folder_names(self) -> list[str]:
        return list(
            filter(
                _FOLDER_NAME_PATTERN.fullmatch,
                files.list_child_names(self.spark, self.folder),
            )
        )

    def _needed_folders(self, version: int | None = None) -> list[str]:
        """List the last committed snapshot and subsequent committed deltas, up to `version`."""
        active_folders = []
        for name in reversed(self._folder_names()):
            if version is not None and _parse_version(name) > version:
                continue
            if files.is_committed(self.spark, files.join(self.folder, name)):
                active_folders.insert(0, name)
                version = _parse_first_version(name) - 1
                if name.endswith(_SNAPSHOT):
                    break
        return active_folders

    def _first_to_merge(self, folder_names: list[str]) -> int | None:
        """Return the index of the first folder no larger than all later folders combined."""
        sizes = [
            files.size(self.spark, files.join(self.folder, name))
            for name in folder_names
        ]
        return next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), None
        )

    def _narrow(self, dfs: list[DataFrame], keys_df: DataFrame) -> list[DataFrame]:
        """Push down an IN filter on the leading key if `keys_df` has few distinct values for it."""
        leading_key = self.schema[self.keys[0]]
        can_push_down = leading_key.name in keys_df.columns and isinstance(
            leading_key.dataType, IntegralType
        )
        if can_push_down and not all(map(fits_broadcast, dfs)):
            values = (
                keys_df.select(leading_key.name).distinct().take(_MAX_PUSHDOWN_KEYS + 1)
            )
            if len(values) <= _MAX_PUSHDOWN_KEYS:
                in_list = ", ".join(str(value) for (value,) in values) or "NULL"
                dfs = [df.filter(f"{leading_key.name} IN ({in_list})") for df in dfs]
        return dfs


class KeyedTable(_VersionedTable):
    """A merge-on-read table of numbered Parquet folders, each a full snapshot or a delta.

    A version becomes visible only once Spark has committed its folder, and is immutable from then
    on. A job that fails midway therefore leaves the previous version readable, and replaying a
    batch with the same version number is a no-op. Keys must not be null, and concurrent writers
    are not supported.

    Folders are sorted by key, so a lookup of a few keys skips nearly all Parquet pages. An upsert
    writes only the changed rows. Beyond `compact_after` folders, the most recent are compacted; a
    folder is rewritten only together with at least as many bytes of newer deltas.
    """

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, or the latest version by default."""
        snapshot_df, *delta_dfs = self._steps(self._needed_folders(version))
        if not delta_dfs:
            return self._present(snapshot_df)
        changes_df = self._latest(delta_dfs)
        return self._present(
            snapshot_df.join(changes_df, self.keys, "left_anti").unionByName(changes_df)
        )

    def lookup(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows matching `keys_df`, whose columns are some or all of the key columns.

        Rows are filtered before versions are merged. When `keys_df` is small, only the pages
        containing its leading key values are read, and only matching rows are shuffled.
        """
        dfs = self._narrow(self._steps(self._needed_folders(version)), keys_df)
        return self._present(self._latest(dfs, keys_df))

    def replace(self, df: DataFrame, version: int) -> None:
        """Write `df` as a full snapshot at `version`. No-op if the table has reached `version`."""
        if version >= self.next_version():
            self._write(df.select(*self.schema.names), version, _SNAPSHOT)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert at most one row per key as `version`. No-op if the table has reached `version`."""
        if REMOVED not in df.columns:
            df = df.withColumn(REMOVED, F.lit(False))
        active_folders = self._needed_folders()
        if not active_folders:
            self.replace(df.filter(~F.col(REMOVED)), version)
        elif version > _parse_version(active_folders[-1]):
            self._write(df.select(*self.schema.names, REMOVED), version, _CHANGES)
            if len(active_folders) >= self.compact_after:
                self._compact(version)

    def add(self, increments_df: DataFrame, version: int) -> None:
        """Add `increments_df` to each key's previous values and upsert the sums as `version`."""
        value_cols = [name for name in self.schema.names if name not in self.keys]
        previous_df = self.lookup(increments_df.select(*self.keys), version - 1)
        previous_values_df = previous_df.select(
            *self.keys, F.struct(*value_cols).alias("held")
        )
        sums = {
            name: F.col(name) + F.coalesce(F.col("held")[name], F.lit(0))
            for name in value_cols
        }
        self.upsert(
            increments_df.join(previous_values_df, self.keys, "left").withColumns(sums),
            version,
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        write_table(
            df.orderBy(*self.keys),
            files.join(self.folder, _format_folder_name(version, kind)),
        )

    def _compact(self, version: int) -> None:
        folder_names = self._needed_folders()
        start_index = self._first_to_merge(folder_names)
        if start_index == 0:
            self._write(self.read(), version, _SNAPSHOT)
        elif start_index is not None:
            merged_df = self._latest(self._steps(folder_names[start_index:]))
            self._write(
                merged_df,
                version,
                f"{_CHANGES}-from-{_parse_first_version(folder_names[start_index])}",
            )

    def _steps(self, folder_names: list[str]) -> list[DataFrame]:
        """Return one DataFrame per folder, or a single empty DataFrame if there are no folders."""
        schema = StructType(list(self.schema)).add(REMOVED, "boolean")
        reader = self.spark.read.schema(schema)
        paths = [files.join(self.folder, name) for name in folder_names]
        return [reader.parquet(path) for path in paths] or [
            create_local_df(self.spark, schema)
        ]

    def _latest(
        self, dfs: list[DataFrame], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Deduplicate by key, keeping the row from the last DataFrame that contains the key."""
        changelog_df = reduce(
            DataFrame.union,
            (df.withColumn("step", F.lit(i)) for i, df in enumerate(dfs)),
        )
        if keys_df is not None:
            changelog_df = changelog_df.join(keys_df, keys_df.columns, "left_semi")
        if len(dfs) == 1:
            return changelog_df.drop("step")
        value_cols = [name for name in dfs[0].columns if name not in self.keys]
        return changelog_df.groupBy(*self.keys).agg(
            *(F.max_by(c, "step").alias(c) for c in value_cols)
        )

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter(~F.equal_null(REMOVED, F.lit(True))).select(*self.schema.names)


class AppendOnlyTable(_VersionedTable):
    """A table of immutable rows that allows duplicate keys.

    Commits, replays and compaction work as in `KeyedTable`. Each file is sorted by key
    independently, so appends need no shuffle, and reads have no versions to merge.
    """

    def read(self, version: int | None = None) -> DataFrame:
        """Read the rows appended up to `version`, or all rows by default."""
        return self._rows(self._needed_folders(version))

    def candidates(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return a superset of the rows whose leading key appears in `keys_df`.

        When `keys_df` has few distinct values of that key, only the pages containing them are read.
        """
        return self._narrow([self.read(version)], keys_df)[0]

    def append(self, df: DataFrame, version: int) -> DataFrame:
        """Append `df` as `version`, unless already reached, and return that version's stored rows."""
        active_folders = self._needed_folders()
        if not active_folders or version > _parse_version(active_folders[-1]):
            self._write(df.select(*self.schema.names), version, _CHANGES)
            if len(active_folders) >= self.compact_after:
                self._compact(version)
        return self._rows([_format_folder_name(version, _CHANGES)])

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        sorted_df = df.sortWithinPartitions(*self.keys) if self.keys else df
        write_table(
            sorted_df, files.join(self.folder, _format_folder_name(version, kind))
        )

    def _compact(self, version: int) -> None:
        folder_names = self._needed_folders()
        if (start_index := self._first_to_merge(folder_names)) is not None:
            kind = f"{_CHANGES}-from-{_parse_first_version(folder_names[start_index])}"
            self._write(self._rows(folder_names[start_index:]), version, kind)

    def _rows(self, folder_names: list[str]) -> DataFrame:
        paths = [files.join(self.folder, name) for name in folder_names]
        if not paths:
            return create_local_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


def _format_folder_name(version: int, kind: str) -> str:
    return f"{version:012d}-{kind}"


def _parse_version(folder_name: str) -> int:
    return int(folder_name.partition("-")[0])


def _parse_first_version(folder_name: str) -> int:
    last_version, first_version = _FOLDER_NAME_PATTERN.fullmatch(folder_name).groups()
    return int(first_version or last_version)
