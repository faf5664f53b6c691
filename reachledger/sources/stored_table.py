"""A Parquet table updated through incremental commits, so that jobs can resume after an interruption."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, pmod, rank, xxhash64
from pyspark.sql.types import StructType

from reachledger.schemas import COUNT, prepend_columns
from reachledger.sources import filesystem
from reachledger.workspace import create_small_df

_WHOLE, _CHANGES = "whole", "changes"

# Part of the storage format: a table must be read with the same bucket count it was written with.
_NUM_BUCKETS = 16

_PUBLISHER = filesystem.DirectoryPublisher()


class _Commit(NamedTuple):
    number: int
    kind: str
    label: str

    @property
    def folder(self) -> str:
        return f"{self.number:010d}-{self.kind}-{self.label}"


@dataclass(frozen=True)
class StoredTable:
    """A merge-on-read table with one versioned Parquet directory per commit, holding a full snapshot or a delta.

    A directory is published only once it is complete, so readers never see a partial commit. A commit replayed
    after a restart is detected by its version (``step_number``). Concurrent writers are not supported.

    With ``keys``, writes are upserts: each key resolves to its rows from a single commit, the one with its greatest
    ``newest_by`` value (by default, the latest). Write cost scales with the delta; every ``consolidate_every``
    commits, deltas are compacted into a full snapshot to keep reads cheap. Without keys, the table is append-only.

    With ``bucket_by``, a subset of the keys, each commit is hash-partitioned on those columns so that
    ``read_matching`` scans only the buckets it needs.

    With ``expires``, commits are deleted at the second compaction after them, giving readers time to finish.
    Only commits written by this process expire; those from earlier runs are retained.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...] = ()
    newest_by: str = "step_number"
    consolidate_every: int = 32
    bucket_by: tuple[str, ...] = ()
    expires: bool = False

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or its state prior to version ``before``."""
        commits = self._needed(before)
        return self._current(self._scan(commits), len(commits)).drop("step_number")

    def read_matching(
        self, lookup_df: DataFrame, before: int | None = None
    ) -> DataFrame:
        """Like ``read``, but return only rows whose ``bucket_by`` values appear in ``lookup_df``."""
        commits = self._needed(before)
        keys_df = lookup_df.select(*self.bucket_by)
        if not commits:
            return self.read(before)
        buckets = [
            bucket for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
        ]
        matched_df = self._scan(commits, buckets).join(
            keys_df.distinct(), list(self.bucket_by), "left_semi"
        )
        return self._current(matched_df, len(commits)).select(*self.schema.names)

    def read_step(self, version: int) -> DataFrame:
        """Read the rows inserted or updated by a single commit."""
        df = self._scan(
            [commit for commit in self._steps() if commit.number == version]
        )
        return df.filter(col("step_number") == version).drop("step_number")

    def labels(self) -> list[str]:
        """Return the labels of all completed commits, oldest first."""
        return [commit.label for commit in self._steps()]

    def add(
        self, df: DataFrame, version: int | None = None, label: str = "added"
    ) -> bool:
        """Upsert ``df``, or append it if the table has no keys. Return False if ``version`` was already committed."""
        commits = self._steps()
        version = self._next_number(commits) if version is None else version
        if version < self._next_number(commits):
            return False
        active = self._needed()
        df = self._stamped(df, version)
        if self.keys and len(active) >= self.consolidate_every:
            compacted_df = self._current(
                df.unionByName(self._scan(active)), len(active) + 1
            )
            self._write(compacted_df, _Commit(version, _WHOLE, label))
            if self.expires:
                _PUBLISHER.discard(
                    self.spark,
                    (
                        f"{self.path}/{commit.folder}"
                        for commit in commits[: -len(active)]
                    ),
                )
        else:
            self._write(df, _Commit(version, _CHANGES, label))
        return True

    def _steps(self) -> list[_Commit]:
        parts = (
            name.split("-", 2) for name in filesystem.list_names(self.spark, self.path)
        )
        return [_Commit(int(version), kind, label) for version, kind, label in parts]

    @staticmethod
    def _next_number(commits: list[_Commit]) -> int:
        return commits[-1].number + 1 if commits else 0

    def _needed(self, before: int | None = None) -> list[_Commit]:
        """Return the active commits: the latest full snapshot, if any, and all subsequent deltas."""
        commits = [
            commit
            for commit in self._steps()
            if before is None or commit.number < before
        ]
        return commits[
            max(
                (
                    index
                    for index, commit in enumerate(commits)
                    if commit.kind == _WHOLE
                ),
                default=0,
            ) :
        ]

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.bucket_by), lit(_NUM_BUCKETS))

    def _scan(
        self, commits: list[_Commit], buckets: Collection[int] = range(_NUM_BUCKETS)
    ) -> DataFrame:
        schema = prepend_columns(self.schema, step_number=COUNT)
        paths = [f"{self.path}/{commit.folder}" for commit in commits]
        if len(buckets) < _NUM_BUCKETS:
            pruned_dirs = {
                f"bucket={bucket}"
                for bucket in range(_NUM_BUCKETS)
                if bucket not in buckets
            }
            entries = (
                (path, name)
                for path in paths
                for name in filesystem.list_names(self.spark, path)
            )
            paths = [
                f"{path}/{name}" for path, name in entries if name not in pruned_dirs
            ]
        if not paths:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _current(self, df: DataFrame, num_commits: int) -> DataFrame:
        if not self.keys or num_commits < 2:
            return df
        latest_first = Window.partitionBy(*self.keys).orderBy(
            desc(self.newest_by), desc("step_number")
        )
        return (
            df.withColumn("_rank", rank().over(latest_first))
            .filter("_rank = 1")
            .drop("_rank")
        )

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        return df.selectExpr(f"{version}L AS step_number", *self.schema.names)

    def _write(self, df: DataFrame, commit: _Commit) -> None:
        with _PUBLISHER.published_as(
            self.spark, self.path, commit.folder
        ) as staging_path:
            if self.bucket_by:
                bucketed_df = df.withColumn("bucket", self._bucket()).hint(
                    "rebalance", "bucket"
                )
                bucketed_df.write.partitionBy("bucket").parquet(staging_path)
            else:
                df.write.parquet(staging_path)
