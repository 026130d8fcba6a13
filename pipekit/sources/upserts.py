"""A keyed, merge-on-read Parquet table that supports upserts without a full rewrite each time."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pipekit.sources.commits import write_once
from pipekit.sources.storage import TempFolder, get_folder_size, list_visible_names
from pipekit.sources.tables import create_literal_df

MAX_PARTS = 16
RETAINED_VERSIONS = 100

_LEDGER_PATH = "_ledger/entries"


class _Part(NamedTuple):
    """A folder of merged changes from version ``first`` to ``last``; ``change_id`` identifies the last one."""

    last: int
    first: int
    change_id: str

    @classmethod
    def from_name(cls, name: str) -> Self:
        last, first, change_id = name.split("-", 2)
        return cls(int(last), int(first), change_id)

    @property
    def name(self) -> str:
        return f"{self.last:010d}-{self.first:010d}-{self.change_id}"


@dataclass(frozen=True)
class UpsertTable:
    """A table stored as a folder containing a base part and subsequent delta parts.

    Parts are merged on read. A part is only compacted once the newer parts add up to its size, so
    upsert cost scales with the size of the change rather than the table. Only one job may write at a
    time. Upserts never delete files; see ``superseded`` and ``tidy`` for cleanup.

    :param merge: reduces rows to one per key, preserving the columns. It is reapplied to its own
        output, so it must be associative, like a sum or last-write-wins.
    :param sort_by: columns to range-partition and sort each part by, enabling data skipping on key lookups.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str
    merge: Callable[[DataFrame], DataFrame]
    sort_by: Sequence[str] = ()
    _written: dict[_Part, TempFolder] = field(
        default_factory=dict, init=False, repr=False
    )

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current snapshot, with one row per key.

        :param key_filter: selects the rows for a subset of keys. Applied to the scan before merging.
        """
        parts = _get_active_parts(self._parts())
        df = (
            self._scan(parts)
            if parts
            else create_literal_df(self.spark, [], self.schema)
        )
        df = key_filter(df) if key_filter else df
        return self.merge(df) if len(parts) > 1 else df

    def ledger(self, schema: StructType | str) -> DataFrame:
        """Return the ledger entries of all upserts so far. Every upsert must have supplied a ledger."""
        return self._scan_ledgers(_get_active_parts(self._parts()), schema)

    def has_applied(self, change_id: str) -> bool:
        """Return whether a change with this ID has already been committed."""
        return any(part.change_id == change_id for part in self._parts())

    def upsert(
        self, df: DataFrame, change_id: str, ledger: DataFrame | None = None
    ) -> None:
        """Atomically merge ``df`` into the table. This is a no-op if ``change_id`` was already applied.

        :param ledger: lineage entries describing the change's inputs, committed atomically with it.
        """
        if "/" in change_id:
            raise ValueError(
                f"A change id becomes a folder name and cannot be {change_id!r}"
            )
        if self.has_applied(change_id):
            return
        parts = _get_active_parts(self._parts())
        version = first_version = parts[-1].last + 1 if parts else 0
        if parts_to_compact := self._due_for_merging(parts):
            df = self._scan(parts_to_compact).unionByName(df)
            first_version = parts_to_compact[0].first
        merged_df = self.merge(df)
        if self.sort_by:
            merged_df = merged_df.repartitionByRange(
                *self.sort_by
            ).sortWithinPartitions(*self.sort_by)

        def write_part(folder: str) -> None:
            merged_df.write.parquet(folder)
            if ledger is not None:
                self._scan_ledgers(parts_to_compact, ledger.schema).union(
                    ledger
                ).write.parquet(f"{folder}/{_LEDGER_PATH}")

        part = _Part(version, first_version, change_id)
        if written_folder := write_once(self.spark, self._path(part), write_part):
            self._written[part] = written_folder

    def superseded(self) -> list[str]:
        """Return the paths of parts replaced by compaction, which new reads no longer need.

        A retention job may empty these folders. Keep the folders themselves for as long as a change
        might be replayed, because their names record which changes were applied.
        """
        parts = self._parts()
        return sorted(map(self._path, set(parts) - set(_get_active_parts(parts))))

    def tidy(self, n_kept_versions: int = RETAINED_VERSIONS) -> None:
        """Delete parts written by this instance that none of the last ``n_kept_versions`` versions need.

        Their change IDs can no longer be deduplicated. This is safe for streams, which only replay the last change.
        """
        older_parts = self._parts()[:-n_kept_versions]
        for part in self._written.keys() & set(older_parts).difference(
            _get_active_parts(older_parts)
        ):
            self._written.pop(part).remove()

    def _due_for_merging(self, parts: list[_Part]) -> list[_Part]:
        """Select parts to compact: all once the deltas reach the base's size, else newer ones at ``MAX_PARTS``."""
        sizes = [get_folder_size(self.spark, self._path(part)) for part in parts]
        for index, size in enumerate(sizes if len(parts) >= MAX_PARTS else sizes[:1]):
            if size <= sum(sizes[index + 1 :]):
                return parts[index:]
        return []

    def _parts(self) -> list[_Part]:
        return [
            _Part.from_name(name)
            for name in list_visible_names(self.spark, self.folder)
        ]

    def _path(self, part: _Part) -> str:
        return f"{self.folder}/{part.name}"

    def _scan(self, parts: list[_Part]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*map(self._path, parts))

    def _scan_ledgers(self, parts: list[_Part], schema: StructType | str) -> DataFrame:
        folders = [f"{self._path(part)}/{_LEDGER_PATH}" for part in parts]
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if parts
            else create_literal_df(self.spark, [], schema)
        )


def _get_active_parts(parts: list[_Part]) -> list[_Part]:
    """Return the parts that have not been compacted into a later part, oldest first."""
    active_parts = []
    for part in parts:
        active_parts = [
            earlier for earlier in active_parts if earlier.last < part.first
        ] + [part]
    return active_parts
