"""Atomic, idempotent upserts and deletes on plain Parquet."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rimcast.sources.folders import list_dir, is_write_complete
from rimcast.sources.frames import with_hash_join_hint, union_by_name, write_table

_CHANGES, _FULL = "changes", "full"
_BUCKET_COLUMN = "key_bucket"


class KeyedTable:
    """A merge-on-read table with one row per key, stored as versioned directories of changes.

    A merge writes only the changed rows and is committed once its write completes, so an
    interrupted merge leaves the table unchanged. After ``compact_after`` merges the table is
    compacted into a snapshot to keep reads fast. The caller is responsible for removing old
    versions.

    ``bucket`` is an expression that maps the key to a bounded set of integers. If given, snapshots
    are partitioned by it: key lookups scan only the matching buckets, and compaction rewrites only
    the buckets that have changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        compact_after: int = 20,
        bucket: Column | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self.compact_after = compact_after
        self.bucket = bucket
        self._schema: StructType | None = None

    def version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        active_dirs = self._live_folders()
        return _parse_version(active_dirs[-1]) if active_dirs else None

    def holds(self, version: int) -> bool:
        """Return whether ``version`` is at or below the latest committed version."""
        latest = self.version()
        return latest is not None and version <= latest

    def note(self) -> dict:
        """Return the metadata stored with the latest commit."""
        if not (active_dirs := self._live_folders()):
            raise FileNotFoundError(f"nothing is stored in {self.folder}")
        return self.spark.read.parquet(active_dirs[-1]).schema["_version"].metadata

    def merge(
        self,
        changes: DataFrame,
        version: int,
        delete: Column | None = None,
        note: dict | None = None,
    ) -> None:
        """Upsert ``changes`` (one row per key), deleting the keys for which ``delete`` is true.

        Versions must increase; merging an already committed version is a no-op. ``note`` is commit
        metadata, written atomically with the rows so that the two stay consistent.
        """
        active_dirs = self._live_folders()
        if active_dirs and version <= _parse_version(active_dirs[-1]):
            return
        version_col = (
            F.lit(version).cast("bigint").alias("_version", metadata=note or {})
        )
        is_deleted = F.lit(False) if delete is None else delete.eqNullSafe(True)
        df = changes.select("*", is_deleted.alias("_deleted"), version_col)
        self._schema = df.schema
        self._write(df, version, _CHANGES if active_dirs else _FULL)
        if active_dirs and len(active_dirs) >= self.compact_after:
            active_dirs = self._live_folders()
            changed_buckets = self._buckets_of(self._scan(*active_dirs[1:]))
            self._write(
                self._latest(active_dirs, changed_buckets).select("*", version_col),
                version,
                _FULL,
            )

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or those prior to version ``before``, for ``keys`` if given."""
        if not (active_dirs := self._live_folders(before)):
            raise FileNotFoundError(f"nothing is stored in {self.folder}")
        df = self._latest(active_dirs, self._buckets_of(keys), keys)
        return df.where(~F.col("_deleted")).drop("_deleted")

    def _latest(
        self,
        active_dirs: list[str],
        buckets: set[int] | None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest row for each key.

        Tombstones since the last snapshot are kept so that compaction still writes emptied buckets.
        """

        def filter_by_keys(df: DataFrame) -> DataFrame:
            if keys is None:
                return df
            return df.join(keys.select(*self.key).distinct(), self.key, "semi")

        df = filter_by_keys(
            self._copied(active_dirs[0], buckets).where(~F.col("_deleted"))
        )
        if active_dirs[1:]:
            changes = filter_by_keys(self._scan(*active_dirs[1:]))
            window = Window.partitionBy(*self.key).orderBy(F.desc("_version"))
            latest = changes.withColumn("_age", F.row_number().over(window)).where(
                "_age = 1"
            )
            changed_keys = (
                with_hash_join_hint(changes.select(*self.key))
                if keys is None
                else changes
            )
            df = df.join(changed_keys, self.key, "anti").unionByName(
                latest.drop("_age")
            )
        return df.drop("_version")

    def _copied(self, latest_snapshot: str, buckets: set[int] | None) -> DataFrame:
        """Read ``buckets`` (all if None), each from its last snapshot up to ``latest_snapshot``."""
        if self.bucket is None:
            return self._scan(latest_snapshot)
        scans = [self._scan(latest_snapshot).limit(0)]
        seen_buckets = set()
        for snapshot in self._finished(_parse_version(latest_snapshot) + 1, _FULL):
            entries = [name.partition("=") for name in list_dir(self.spark, snapshot)]
            unseen_buckets = {
                int(value) for column, _, value in entries if column == _BUCKET_COLUMN
            } - seen_buckets
            seen_buckets |= unseen_buckets
            if to_read := (
                unseen_buckets if buckets is None else unseen_buckets & buckets
            ):
                scans.append(
                    self._scan(snapshot).where(
                        F.col(_BUCKET_COLUMN).isin(sorted(to_read))
                    )
                )
            if buckets is not None and buckets <= seen_buckets:
                break
        return union_by_name(scans).drop(_BUCKET_COLUMN)

    def _buckets_of(self, keys: DataFrame | None) -> set[int] | None:
        if self.bucket is None or keys is None:
            return None
        return {row[0] for row in keys.select(self.bucket).distinct().collect()}

    def _scan(self, *paths: str) -> DataFrame:
        self._schema = (
            self._schema
            or self.spark.read.parquet(paths[0]).drop(_BUCKET_COLUMN).schema
        )
        return self.spark.read.schema(self._schema).parquet(*paths)

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        path = f"{self.folder}/{version:012d}-{kind}"
        # An empty partitioned write would produce no file to read the schema from.
        if self.bucket is None or kind == _CHANGES or df.isEmpty():
            write_table(df, path)
        else:
            bucketed = df.withColumn(_BUCKET_COLUMN, self.bucket).hint(
                "rebalance", _BUCKET_COLUMN
            )
            write_table(bucketed, path, partition_by=[_BUCKET_COLUMN])

    def _finished(self, before: int | None, *kinds: str) -> Iterator[str]:
        """Yield the committed directories of the given kinds, newest first."""
        for name in reversed(list_dir(self.spark, self.folder)):
            in_range = name.endswith(kinds) and (
                before is None or _parse_version(name) < before
            )
            if in_range and is_write_complete(
                self.spark, path := f"{self.folder}/{name}"
            ):
                yield path

    def _live_folders(self, before: int | None = None) -> list[str]:
        """Return the committed directories from the latest snapshot onward, oldest first."""
        active_dirs: list[str] = []
        for path in self._finished(before, _CHANGES, _FULL):
            active_dirs.insert(0, path)
            if path.endswith(_FULL):
                break
        return active_dirs


def _parse_version(path: str) -> int:
    return int(path.rpartition("/")[2].partition("-")[0])
