"""Versioned Parquet tables that support atomic, idempotent updates in every micro-batch."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from curbflow.operators.combine import union_with_label, semi_join
from curbflow.operators.skew import estimate_size_bytes
from curbflow.storage import NO_SUCCESS_FILE_OPTIONS, Folder

MergeRule = Literal["latest", "greatest", "sum"]

# With the ``latest`` merge rule, these columns record a change's version and whether it deletes its key.
VERSION_COL = "table_version"
TOMBSTONE_COL = "table_is_removed"
# A part is compacted with all later parts once their total size is this many times its own.
_COMPACTION_RATIO = 7
# Lookups in tables over _LARGE_BYTES scan only the key columns first, and broadcast matches up to _FEW_KEYS_BYTES.
_LARGE_BYTES = 32 * 2**20
_FEW_KEYS_BYTES = 8 * 2**20


class Part(NamedTuple):
    """The data directory of a single write, with its size in bytes and writer-supplied metadata."""

    folder: str
    size: int
    notes: dict[str, Any]


@dataclass(frozen=True)
class Version:
    """The manifest of one table version, listing its parts oldest first."""

    number: int = -1
    schema: str | None = None
    parts: list[Part] = field(default_factory=list)

    @property
    def file(self) -> str:
        return f"versions/{self.number:012d}.json"

    @property
    def notes(self) -> dict[str, Any]:
        return self.parts[-1].notes if self.parts else {}

    @property
    def clock_ms(self) -> int | None:
        return self.notes.get("clock_ms")


class VersionedTable:
    """A Parquet table with atomic, idempotent overwrites and appends.

    Each write stores its rows in a new directory and then commits a manifest listing the active directories,
    so readers see either the old version or the new one. Writes are versioned, usually by micro-batch ID, and
    replaying one is a no-op. Only a single writer is supported.
    """

    def __init__(self, spark: SparkSession, path: str | os.PathLike[str]) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._written_here: set[str] = set()

    def latest(self) -> Version:
        return self._recent(1)[-1]

    def holds(self, version: int) -> bool:
        """Return whether ``version`` has already been committed."""
        self._folder.claim()
        return version <= self.latest().number

    def read(
        self, parts: Sequence[Part] | None = None, *, like: DataFrame | None = None
    ) -> DataFrame:
        """Read ``parts``, or all parts by default. An unwritten table is empty, with the schema of ``like``."""
        latest = self.latest()
        if latest.schema is None and like is None:
            raise FileNotFoundError(f"no table has been written at {self._folder.path}")
        schema = (
            like.schema
            if latest.schema is None
            else StructType.fromJson(json.loads(latest.schema))
        )
        paths = [
            self._folder / part.folder
            for part in (latest.parts if parts is None else parts)
        ]
        if not paths:
            null_columns = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            )
            return self._spark.range(0).select(*null_columns).limit(0)
        return self._spark.read.schema(schema).parquet(*paths)

    def replace(
        self, rows: DataFrame, version: int, keep: Sequence[Part] = (), **metadata: Any
    ) -> None:
        """Overwrite the table with ``rows``, retaining only the parts in ``keep``."""
        if self.holds(version):
            return
        previous = self.latest()
        part_dir = f"data/{version}-{uuid.uuid4().hex}"
        self._written_here.add(part_dir)
        rows.write.options(**NO_SUCCESS_FILE_OPTIONS).parquet(self._folder / part_dir)
        current = Version(
            version,
            rows.schema.json(),
            [*keep, Part(part_dir, self._folder.size(part_dir), metadata)],
        )
        self._folder.create(current.file, json.dumps(asdict(current)).encode())
        self._written_here.add(current.file)
        for stale_path in self._written_here - _get_referenced_paths(previous, current):
            self._folder.remove(stale_path)
            self._written_here.remove(stale_path)

    def outdated(self) -> list[str]:
        """List paths from earlier runs unreferenced by the last two versions. Writers delete only their own files."""
        recent = self._recent(2)
        names = [
            f"{subdir}/{name}"
            for subdir in ("data", "versions")
            for name in self._folder.names(subdir)
        ]
        older = (
            name
            for name in names
            if int(name.split("/")[1].replace(".", "-").split("-")[0])
            < recent[-1].number
        )
        return [
            self._folder / name
            for name in older
            if name not in _get_referenced_paths(*recent)
        ]

    def _recent(self, count: int) -> list[Version]:
        manifests = (
            json.loads(self._folder.read(f"versions/{name}"))
            for name in self._folder.names("versions")[-count:]
        )
        return [
            Version(**manifest | {"parts": [Part(*part) for part in manifest["parts"]]})
            for manifest in manifests
        ] or [Version()]


class KeyedTable:
    """A merge-on-read table. Each batch appends only its changes, so write cost scales with batch size.

    Changes with the same ``keys`` are merged according to ``rule``: ``latest`` keeps the rows of the latest write,
    while ``greatest`` and ``sum`` aggregate each non-key column. Small parts are compacted periodically,
    which keeps both the part count and write amplification logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | os.PathLike[str],
        keys: Sequence[str],
        rule: MergeRule = "latest",
    ) -> None:
        self._stored = VersionedTable(spark, path)
        self._keys = list(keys)
        self._rule = rule

    def latest(self) -> Version:
        return self._stored.latest()

    def holds(self, version: int) -> bool:
        return self._stored.holds(version)

    def changes(self, like: DataFrame | None = None) -> DataFrame:
        """Read all stored changes without merging them."""
        return self._stored.read(
            like=None if like is None else self._as_changes(like, None, 0)
        )

    def read(self, *, like: DataFrame | None = None) -> DataFrame:
        return self.resolve(self.changes(like))

    def matching(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        *,
        like: DataFrame | None = None,
        within: Column | None = None,
    ) -> DataFrame:
        """Return the current rows that match ``rows`` on ``keys``, a subset of the table's key columns.

        The ``within`` predicate prunes files and pages, by default using the range of a leading integer key.
        If it matches a change to a key, it must also match all later changes to that key.
        """
        changes_df = self.changes(like)
        leading_key = F.col(keys[0])
        if not self.latest().parts:
            return self.resolve(changes_df)
        if within is None and isinstance(rows.schema[keys[0]].dataType, IntegralType):
            within = (
                leading_key.between(
                    *rows.agg(F.min(leading_key), F.max(leading_key)).first()
                )
                | leading_key.isNull()
            )
        changes_df = changes_df if within is None else changes_df.filter(within)
        if sum(part.size for part in self.latest().parts) > _LARGE_BYTES:
            matched_keys_df = semi_join(changes_df.select(*keys), rows, keys).distinct()
            if estimate_size_bytes(matched_keys_df) <= _FEW_KEYS_BYTES:
                rows = F.broadcast(matched_keys_df)
        return self.resolve(semi_join(changes_df, rows, keys))

    def resolve(self, changes_df: DataFrame) -> DataFrame:
        """Merge changes into current rows. For each change, the input must include all later changes to its key."""
        merged_df = (
            self._fold(changes_df) if len(self.latest().parts) > 1 else changes_df
        )
        return (
            merged_df.filter(~F.col(TOMBSTONE_COL)).drop(VERSION_COL, TOMBSTONE_COL)
            if self._rule == "latest"
            else merged_df
        )

    def append(
        self,
        rows: DataFrame,
        version: int,
        *,
        removed: DataFrame | None = None,
        **metadata: Any,
    ) -> None:
        """Delete the keys in ``removed``, then merge in ``rows``. Deletes require the ``latest`` merge rule.

        With the other rules, ``rows`` must be unique by key.
        """
        parts = self.latest().parts
        sizes = [part.size for part in parts]
        num_retained = next(
            (
                i
                for i, size in enumerate(sizes)
                if _COMPACTION_RATIO * size <= sum(sizes[i + 1 :])
            ),
            len(parts),
        )
        changes_df = self._as_changes(rows, removed, version)
        if num_retained < len(parts):
            changes_df = self._fold(
                changes_df.unionByName(self._stored.read(parts[num_retained:]))
            )
        if not num_retained and self._rule == "latest":
            changes_df = changes_df.filter(~F.col(TOMBSTONE_COL))
        sorted_df = changes_df.sortWithinPartitions(self._keys[0])
        self._stored.replace(
            sorted_df,
            version,
            parts[:num_retained],
            keys=self._keys,
            rule=self._rule,
            **metadata,
        )

    def _as_changes(
        self, rows: DataFrame, removed: DataFrame | None, version: int
    ) -> DataFrame:
        if self._rule != "latest":
            return rows
        dfs_by_tombstone = (
            {False: rows} if removed is None else {False: rows, True: removed}
        )
        return union_with_label(TOMBSTONE_COL, dfs_by_tombstone).withColumn(
            VERSION_COL, F.lit(version).cast("long")
        )

    def _fold(self, changes_df: DataFrame) -> DataFrame:
        if self._rule == "latest":
            is_latest = F.col(VERSION_COL) == F.max(VERSION_COL).over(
                Window.partitionBy(*self._keys)
            )
            return changes_df.withColumn(
                VERSION_COL, F.when(is_latest, F.col(VERSION_COL))
            ).filter(F.isnotnull(VERSION_COL))
        agg_func = F.max if self._rule == "greatest" else F.sum
        agg_exprs = (
            agg_func(name).alias(name)
            for name in changes_df.columns
            if name not in self._keys
        )
        return (
            changes_df.groupBy(*self._keys).agg(*agg_exprs).select(*changes_df.columns)
        )


def read_table(spark: SparkSession, path: str | os.PathLike[str]) -> DataFrame:
    """Read the current rows of a versioned or keyed table."""
    table = VersionedTable(spark, path)
    metadata = table.latest().notes
    return (
        KeyedTable(spark, path, metadata["keys"], metadata["rule"]).read()
        if "keys" in metadata
        else table.read()
    )


def _get_referenced_paths(*versions: Version) -> set[str]:
    return {
        name
        for version in versions
        for name in (version.file, *(part.folder for part in version.parts))
    }
