"""Versioned Parquet tables with atomic commits.

Each commit is written to a new numbered folder and becomes visible once its marker file exists, so an
interrupted job leaves the table unchanged and readers get snapshot isolation. A table's current state
is its latest snapshot plus subsequent appends. This module never deletes data: folders older than the
latest snapshot are left to the storage system's retention policy.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislewise.operators.joins import bloom_anti_join, split_by_bloom_filter
from aislewise.operators.ranking import get_latest_per_key
from aislewise.runtime.filesystem import FileSystem
from aislewise.runtime.session import run_concurrently

COMMIT_MARKER = "_COMMITTED"
SNAPSHOT = "snapshot"
ADDITION = "addition"

# A commit that compacts and supersedes all appends since the latest snapshot.
COMPACTED = "folded"
# A late-arriving version that is excluded from the table's current state.
OUTDATED = "outdated"

# Number of live commits that triggers compaction.
MAX_LIVE_COMMITS = 128

# Rewrite a snapshot only once appends reach this fraction of its size, keeping write cost proportional to load size.
REWRITE_RATIO = 0.25


@dataclass(frozen=True)
class Commit:
    """A completed write, stored in a folder named ``<number>-<kind>-<attempt>``."""

    path: str
    number: int
    kind: str


class TableStore:
    """A group of tables, declared as ``name=schema``, that are committed together. Assumes a single writer job."""

    def __init__(self, spark: SparkSession, path: str, **schemas: str):
        self.spark = spark
        self.path = path
        self._schemas = {
            name: StructType.fromDDL(schema) for name, schema in schemas.items()
        }
        self._files = FileSystem(spark, path)
        self._facts: dict[str, str] = {}

    def commits(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        return list(self.newest_first())[::-1]

    def newest_first(self) -> Iterator[Commit]:
        for folder in self._files.glob_backwards(f"{self.path}/[0-9]*-*-*"):
            if folder in self._facts or self._files.exists(f"{folder}/{COMMIT_MARKER}"):
                number, kind, _ = folder.rpartition("/")[2].split("-")
                yield Commit(folder, int(number), kind)

    def live_commits(self) -> list[Commit]:
        """Return the commits that make up the current state, without opening folders before the latest snapshot."""
        live = []
        for commit in self.newest_first():
            if commit.kind == SNAPSHOT:
                return [commit, *live]
            if commit.kind != OUTDATED and not (live and live[0].kind == COMPACTED):
                live.insert(0, commit)
        return live

    def size(self, commits: Sequence[Commit]) -> int:
        return sum(self._files.size(commit.path) for commit in commits)

    def is_fragmented(self) -> bool:
        return len(self.live_commits()) >= MAX_LIVE_COMMITS

    def next_number(self) -> int:
        return 1 + next((commit.number for commit in self.newest_first()), 0)

    def facts(self, commit: Commit) -> dict[str, Any]:
        """Return the metadata, such as settings, recorded with a commit."""
        if commit.path not in self._facts:
            self._facts[commit.path] = self._files.read_text(
                f"{commit.path}/{COMMIT_MARKER}"
            )
        return json.loads(self._facts[commit.path])

    def newest_facts(self) -> dict[str, Any]:
        """Return the latest commit's metadata, or an empty dict if there are no commits."""
        return next(map(self.facts, self.newest_first()), {})

    def read(self, name: str, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read a table's current rows, or the rows written by the given commits."""
        commits = self.live_commits() if commits is None else commits
        if not commits:
            return self.spark.createDataFrame([], self._schemas[name]).limit(0)
        folders = [f"{commit.path}/{name}" for commit in commits]
        return self.spark.read.schema(self._schemas[name]).parquet(*folders)

    def replace(self, tables: Mapping[str, DataFrame], **metadata: Any) -> Commit:
        """Overwrite every table with its given rows."""
        return self.commit(self.next_number(), SNAPSHOT, tables, metadata)

    def append(self, tables: Mapping[str, DataFrame], **metadata: Any) -> Commit:
        """Append the given rows to each table."""
        return self.commit(self.next_number(), ADDITION, tables, metadata)

    def register(self, name: str, view: str, database: str | None = None) -> None:
        """Register a table's current state as a view in ``database``, or as a temporary view if none is given."""
        if database is None:
            self.read(name).createOrReplaceTempView(view)
            return
        scans = (
            f"SELECT * FROM parquet.`{commit.path}/{name}`"
            for commit in self.live_commits()
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW `{database}`.`{view}` AS {' UNION ALL '.join(scans)}"
        )

    def commit(
        self,
        number: int,
        kind: str,
        tables: Mapping[str, DataFrame],
        metadata: dict[str, Any],
    ) -> Commit:
        """Write a commit. Concurrent commits must be assigned their numbers in advance."""
        folder = f"{self.path}/{number:08d}-{kind}-{uuid.uuid4().hex[:8]}"
        writes = [
            partial(self._write, folder, name, tables[name]) for name in self._schemas
        ]
        run_concurrently(self.spark, writes)
        self._files.write_text(f"{folder}/{COMMIT_MARKER}", json.dumps(metadata))
        return Commit(folder, number, kind)

    def _write(self, folder: str, name: str, rows: DataFrame) -> None:
        cast_columns = (
            F.col(field.name).cast(field.dataType) for field in self._schemas[name]
        )
        rows.select(*cast_columns).write.parquet(f"{folder}/{name}")


class Table:
    """A single table that supports overwrite and append."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.store = TableStore(spark, path, rows=schema)

    def exists(self) -> bool:
        return any(self.store.newest_first())

    def read(self) -> DataFrame:
        return self.store.read("rows")

    def replace(self, rows: DataFrame) -> None:
        self.store.replace({"rows": rows})

    def append(self, rows: DataFrame) -> None:
        self.store.append({"rows": rows})
        if self.store.is_fragmented() and not self.compact():
            appended_df = self.store.read("rows", self._parts()[1])
            self.store.commit(
                self.store.next_number(), COMPACTED, {"rows": appended_df}, {}
            )

    def compact(self) -> bool:
        """Write a new snapshot if appends have reached ``REWRITE_RATIO``, and return whether one was written."""
        snapshot, appends = self._parts()
        should_rewrite = bool(appends) and self.store.size(
            appends
        ) >= REWRITE_RATIO * self.store.size(snapshot)
        if should_rewrite:
            self.replace(self.read())
        return should_rewrite

    def _parts(self) -> tuple[list[Commit], list[Commit]]:
        """Split the live commits into the snapshot, if any, and subsequent appends."""
        live = self.store.live_commits()
        return [c for c in live if c.kind == SNAPSHOT], [
            c for c in live if c.kind != SNAPSHOT
        ]

    def append_missing(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows whose keys are not already in the table, making the call idempotent."""
        self.append(bloom_anti_join(rows, self.read(), keys))


class KeyedTable(Table):
    """A merge-on-read table that keeps the row with the highest ``order`` values for each key.

    An upsert writes only its own rows; versions of a key are deduplicated on read, which shuffles
    little more than the upserted keys. Upserts are idempotent and may arrive in any order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        order: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self._key = key
        self._order = order

    def all_versions(self) -> DataFrame:
        """Return all rows, including superseded versions. Useful for checking which keys exist without a shuffle."""
        return self.store.read("rows")

    def read(self, condition: Column | str = "true") -> DataFrame:
        """Return the latest row per key, optionally filtering versions by ``condition`` before deduplicating."""
        snapshot, appends = self._parts()
        snapshot_df = self.store.read("rows", snapshot).filter(condition)
        if not appends:
            return snapshot_df
        upserts_df = self.store.read("rows", appends).filter(condition)
        candidates, unchanged = split_by_bloom_filter(
            snapshot_df, upserts_df, [self._key]
        )
        return unchanged.unionByName(
            get_latest_per_key(
                candidates.unionByName(upserts_df), [self._key], self._order
            )
        )

    def upsert(self, rows: DataFrame) -> None:
        self.append(rows)

    def reload(self, rows: DataFrame) -> None:
        """Deduplicate ``rows`` by key and overwrite the table; ``replace`` expects keys to be unique already."""
        self.replace(get_latest_per_key(rows, [self._key], self._order))


def write_table(rows: DataFrame, path: str, view: str | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows``, optionally register a temporary view, and read it back."""
    table = Table(rows.sparkSession, path, rows.schema.toNullable().toDDL())
    table.replace(rows)
    if view:
        table.store.register("rows", view)
    return table.read()


def read_output_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current state of a table written to ``path`` by :func:`write_table` or a plain :class:`Table`."""
    folders = [
        f"{commit.path}/rows" for commit in TableStore(spark, path).live_commits()
    ]
    if not folders:
        raise FileNotFoundError(f"no table has been written to {path}")
    return spark.read.parquet(*folders)
