"""A Parquet table with one row per key that supports upserts."""

from collections.abc import Sequence
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tiltyard.sinks.filesystem import entries, publish, stored_bytes
from tiltyard.sinks.key_ranges import (
    find_files_for_keys,
    build_manifest,
    write_range_partitioned,
)

COMPACTION_THRESHOLD = 16
TARGET_FILE_BYTES = 64 << 20
_VERSION_COLUMN = "_version"


def get_latest_records(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record per key, treating nulls as oldest. Each task deduplicates locally before the shuffle."""
    latest_first_window = Window.partitionBy(*key).orderBy(
        *map(F.desc_nulls_last, order_cols)
    )
    return (
        df.withColumn("_age", F.row_number().over(latest_first_window))
        .filter("_age = 1")
        .drop("_age")
    )


class _Version(NamedTuple):
    """A table version whose ``kind`` subdirectory covers versions ``since`` through ``number``."""

    number: int
    since: int
    kind: str

    @property
    def name(self) -> str:
        return f"{self.number:010d}-{self.since}-{self.kind}"


class KeyedTable:
    """A merge-on-read table whose versions store changed rows in range-partitioned files, with a key bounds manifest.

    Versions are immutable and committed atomically, so the table stays readable after an interrupted write and
    replaying a batch is idempotent. A batch writes only its own rows, and opens only the files whose ranges contain
    its keys. The driver tracks versions and never handles pruned files.

    A read merges at most ``compact_after`` versions. Beyond that, a new version also compacts the latest ones into a
    ``snapshot``. An older version is included only once the later changes have reached its own size, so a row is
    rewritten about once each time the table doubles.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType,
        file_bytes: int = TARGET_FILE_BYTES,
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self._spark = spark
        self._path = path
        self._key = list(key)
        self._schema = schema
        self._file_bytes = file_bytes
        self._compact_after = compact_after
        # Versions are immutable, so their sizes can be cached.
        self._bytes = cache(partial(stored_bytes, spark))
        # A table has one writer at a time, so the version listing can be cached after this instance's first write.
        self._known_versions: list[_Version] = []

    @classmethod
    def open(cls, spark: SparkSession, path: str, key: Sequence[str]) -> "KeyedTable":
        """Open an existing table, inferring the schema from its files."""
        if not (version_dirs := entries(spark, path)):
            raise FileNotFoundError(f"{path} holds no version of a keyed table")
        return cls(
            spark,
            path,
            key,
            spark.read.parquet(f"{path}/{version_dirs[-1]}/changes")
            .drop(_VERSION_COLUMN)
            .schema,
        )

    def next_version(self) -> int:
        """Return the next version number. Writes with a lower number are skipped as replays."""
        return max((version.number for version in self._versions()), default=-1) + 1

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows. If ``keys_df`` is given, filter to those keys and prune files by key range."""
        live_versions = self._live()
        paths_by_version = [[self._rows_of(version)] for version in live_versions]
        if keys_df is not None:
            keys_df = keys_df.select(
                *(F.col(name).cast(self._schema[name].dataType) for name in self._key)
            ).distinct()
            if sum(self._sizes(live_versions)) > self._file_bytes:
                paths_by_version = self._files_holding(live_versions, keys_df)
        return self._current(paths_by_version, keys_df).select(self._schema.names)

    def changes(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by the given version."""
        [name] = (
            candidate.name
            for candidate in self._versions()
            if candidate.number == version
        )
        return self._scan([f"{self._path}/{name}/changes"]).drop(_VERSION_COLUMN)

    def newer(self, df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
        """Return each key's latest record if it is new or newer than the existing row, which is added as ``stored``."""
        stored_df = self.read(df).select(*self._key, F.struct("*").alias("stored"))
        joined_df = get_latest_records(df, self._key, order_cols).join(
            stored_df, self._key, "left"
        )
        is_newer = F.struct(*order_cols) > F.struct(
            *[F.col("stored")[name].alias(name) for name in order_cols]
        )
        return joined_df.filter(F.col("stored").isNull() | is_newer)

    def upsert(self, version: int, df: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same key. Keys must be unique within ``df``."""
        live_versions = self._live()
        if len(live_versions) < self._compact_after:
            self._write(_Version(version, version, "changes"), df)
        else:
            sizes = self._sizes(live_versions)
            compact_from = next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), -1
            )
            self._write(
                _Version(version, live_versions[compact_from].since, "snapshot"),
                df,
                live_versions[compact_from:],
            )

    def replace(self, version: int, df: DataFrame) -> None:
        """Overwrite the table's contents with ``df``."""
        self._write(_Version(version, 0, "changes"), df)

    def _write(
        self,
        version: _Version,
        df: DataFrame,
        versions_to_compact: Sequence[_Version] = (),
    ) -> None:
        def write_version(staging_path: str) -> None:
            changes_df = df.select(
                *self._schema.names,
                F.lit(version.number).cast("bigint").alias(_VERSION_COLUMN),
            )
            write_range_partitioned(
                changes_df, self._key, f"{staging_path}/changes", self._file_bytes
            )
            if versions_to_compact:
                paths_by_version = [
                    [path]
                    for path in (
                        *map(self._rows_of, versions_to_compact),
                        f"{staging_path}/changes",
                    )
                ]
                write_range_partitioned(
                    self._current(paths_by_version),
                    self._key,
                    f"{staging_path}/snapshot",
                    self._file_bytes,
                )
            manifest_df = build_manifest(
                self._scan([f"{staging_path}/{version.kind}"]), self._key, version.name
            )
            manifest_df.write.parquet(f"{staging_path}/manifest")

        if version.number >= self.next_version():
            previous_versions = self._versions()
            publish(self._spark, f"{self._path}/{version.name}", write_version)
            self._known_versions = [*previous_versions, version]

    def _current(
        self, paths_by_version: list[list[str]], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Merge versions into the current rows. The oldest, which is the largest, is filtered but never deduplicated."""

        def scan_matching_rows(paths: list[str]) -> DataFrame:
            return (
                self._scan(paths)
                if keys_df is None
                else self._scan(paths).join(keys_df, self._key, "left_semi")
            )

        df = scan_matching_rows(paths_by_version[0] if paths_by_version else [])
        if change_paths := [path for paths in paths_by_version[1:] for path in paths]:
            changes_df = scan_matching_rows(change_paths)
            df = df.join(changes_df, self._key, "left_anti").unionByName(
                get_latest_records(changes_df, self._key, [_VERSION_COLUMN])
            )
        return df

    def _files_holding(
        self, live_versions: list[_Version], keys_df: DataFrame
    ) -> list[list[str]]:
        version_names = [version.name for version in live_versions]
        manifest_df = self._spark.read.parquet(
            *(f"{self._path}/{name}/manifest" for name in version_names)
        )
        matching_files = find_files_for_keys(
            manifest_df, version_names, keys_df
        ).collect()
        return [
            [
                f"{self._rows_of(version)}/{file}"
                for name, file in matching_files
                if name == version.name
            ]
            for version in live_versions
        ]

    def _live(self) -> list[_Version]:
        """Return the versions that make up the current table, oldest first."""
        live_versions = []
        for version in reversed(self._versions()):
            if not live_versions or version.number < live_versions[0].since:
                live_versions.insert(0, version)
        return live_versions

    def _versions(self) -> list[_Version]:
        if self._known_versions:
            return self._known_versions
        name_parts = (name.split("-") for name in entries(self._spark, self._path))
        return [
            _Version(int(number), int(since), kind)
            for number, since, kind in name_parts
        ]

    def _sizes(self, versions: list[_Version]) -> list[int]:
        return [self._bytes(self._rows_of(version)) for version in versions]

    def _rows_of(self, version: _Version) -> str:
        return f"{self._path}/{version.name}/{version.kind}"

    def _scan(self, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(
            StructType([*self._schema, StructField(_VERSION_COLUMN, LongType())])
        ).parquet(*paths)
