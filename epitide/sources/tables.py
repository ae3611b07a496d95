"""Merge-on-read derived tables backed by immutable Parquet directories.

Each write goes to a new directory, which readers ignore until a commit marker references it, so an
interrupted write leaves the table unchanged. Updates write only deltas, which readers merge with
the latest snapshot until ``compact`` writes a new one. A table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, struct, when

from epitide import files

_WHOLE = "whole"
_ADDED = "added"
_REPLACED = "replaced"


class TableNotReady(RuntimeError):
    """Raised when a table does not exist or was written with a different partition layout."""


class _CommittedWrite(NamedTuple):
    """A committed write. These fields make up the file name of its commit marker."""

    number: str
    kind: str
    folder: str
    update_id: str


def _writes_since_last_overwrite(
    writes: list[_CommittedWrite],
) -> list[_CommittedWrite]:
    return writes[
        max((i for i, write in enumerate(writes) if write.kind == _WHOLE), default=0) :
    ]


@dataclass(frozen=True)
class Table:
    """A table that supports full overwrites, appends and replacing rows by key.

    Attributes:
        schema: DDL schema. Tables that are never updated may omit it to infer it from the files.
        partitions: Partition column names mapped to SQL expressions. These are derived rather
            than data columns, because partition paths cannot distinguish null from an empty
            string. Deltas are too small to partition and store these values as regular columns.
        sort_by: Columns to range-partition and sort files by, to enable data skipping.
        key: Grouping key columns, compared with null-safe equality.
        combine: Function that aggregates rows into one row per group of the given columns.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    partitions: Mapping[str, str] = field(default_factory=dict)
    sort_by: Sequence[str] = ()
    key: Sequence[str] = ()
    combine: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._writes())

    def update_ids(self) -> set[str]:
        """Return the update IDs of all appends, including those already compacted."""
        return {write.update_id for write in self._writes() if write.kind == _ADDED}

    def settings(self) -> dict:
        """Return the settings saved with the latest snapshot."""
        return json.loads(files.read_text(self.spark, self._marker(self._current()[0])))

    def read(
        self, prefix: Sequence[str] = (), partitions: Column | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered by leading partition values and a predicate."""
        active_writes = self._current()
        partition_filter = lit(True) if partitions is None else partitions
        df = self._read_whole(active_writes[0], prefix, partition_filter)
        updates = [write for write in active_writes if write.kind != _WHOLE]
        if not updates:
            return df

        for name, value in zip(self.partitions, prefix):
            partition_filter &= col(name) == value
        updates_df = self._read_updates(updates).filter(partition_filter)
        columns = df.columns
        df = df.withColumns({"_number": lit(0), "_clears": lit(False)})
        df = df.union(updates_df.select(*df.columns))
        has_replacements = any(write.kind == _REPLACED for write in updates)
        needs_combine = self.combine is not None and any(
            write.kind == _ADDED for write in updates
        )
        if has_replacements and needs_combine:
            # Combining already shuffles by key, so apply tombstones with a window to avoid a join.
            tombstone_version = when(col("_clears"), col("_number")).otherwise(0)
            min_live_version = F.max(tombstone_version).over(
                Window.partitionBy(*self.key)
            )
            df = df.withColumn("_since", min_live_version).filter(
                col("_number") >= col("_since")
            )
        elif has_replacements:
            tombstones_df = updates_df.filter("_clears").select(
                struct(*self.key).alias("_group"), col("_number").alias("_since")
            )
            keys_match = struct(*self.key) == col("_group")
            df = df.join(
                tombstones_df,
                keys_match & (col("_number") < col("_since")),
                "left_anti",
            )
        df = df.filter(~col("_clears"))
        if needs_combine:
            df = self.combine(df, self.key)
        return df.select(*columns)

    def empty(self) -> DataFrame:
        """Return an empty DataFrame. ``limit(0)`` lets the optimiser avoid launching tasks."""
        return self.spark.createDataFrame([], self.schema).limit(0)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that could contain ``rows``.

        The partition layout bounds the number of values collected to the driver.
        """
        partition_values = rows.agg(
            *(collect_set(expr(sql)) for sql in self.partitions.values())
        ).first()
        partition_filter = lit(True)
        for name, values in zip(self.partitions, partition_values):
            partition_filter &= col(name).isin(values)
        return self.read(partitions=partition_filter)

    def read_update(self, update_id: str) -> DataFrame:
        """Read the rows appended with the given ``update_id``."""
        matching_writes = [
            write for write in self._writes() if write.update_id == update_id
        ]
        return self._read_updates(matching_writes).drop(
            *self.partitions, "_number", "_clears"
        )

    def create_if_absent(self) -> None:
        if not self.exists():
            self._prepare()
            self._publish(_WHOLE, "empty")

    def replace(self, rows: DataFrame, **settings: object) -> DataFrame:
        """Overwrite the table and read it back."""
        self._prepare()
        rows = rows.withColumns(self._partition_values())
        if self.sort_by:
            sort_cols = [*self.partitions, *self.sort_by]
            rows = rows.repartitionByRange(*sort_cols)
            if self.combine is not None:
                # Combine here to reuse the shuffle and sort that the layout already requires.
                rows = self.combine(rows, sort_cols).select(*rows.columns)
            rows = rows.sortWithinPartitions(*sort_cols)
        elif self.partitions:
            rows = rows.hint("rebalance", *self.partitions)
        self._publish(_WHOLE, self._write(rows, self.partitions), settings=settings)
        return self.read()

    def append(self, rows: DataFrame, update_id: str | None = None) -> None:
        """Append rows idempotently per ``update_id``; ``combine`` merges them by key on read."""
        self._prepare()
        if update_id not in self.update_ids():
            self._update(_ADDED, rows.withColumn("_clears", lit(False)), update_id)

    def replace_groups(self, keys_df: DataFrame, rows: DataFrame) -> None:
        """Replace the existing rows whose key appears in ``keys_df`` with ``rows``."""
        self._current()
        if self.combine is not None:
            rows = self.combine(rows, self.key)
        tombstones_df = keys_df.select(*self.key, lit(True).alias("_clears"))
        rows = rows.withColumn("_clears", lit(False))
        self._update(
            _REPLACED, rows.unionByName(tombstones_df, allowMissingColumns=True)
        )

    def compact(self) -> None:
        """Merge any outstanding deltas into a new snapshot."""
        if self.exists() and self._current()[-1].kind != _WHOLE:
            self.replace(self.read(), **self.settings())

    def unused_folders(self) -> list[str]:
        """List directories of superseded versions and aborted writes, which can be deleted."""
        active_dirs = {
            write.folder for write in _writes_since_last_overwrite(self._writes())
        }
        names = files.list_dir(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("rows-") and name not in active_dirs
        ]

    def _update(self, kind: str, rows: DataFrame, update_id: str | None = None) -> None:
        rows = rows.withColumns(
            self._partition_values() | {"_number": lit(self._next_number())}
        )
        if sort_cols := self.sort_by or self.partitions:
            rows = rows.sortWithinPartitions(*sort_cols)
        self._publish(kind, self._write(rows), update_id)

    def _write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        output_dir = files.WorkFolder(self.spark, self.path, "rows")
        output_dir.fill(rows.write.partitionBy(*partition_by).parquet)
        return output_dir.name

    def _publish(
        self,
        kind: str,
        dir_name: str,
        update_id: str | None = None,
        settings: dict | None = None,
    ) -> None:
        write = _CommittedWrite(
            f"{self._next_number():09}", kind, dir_name, update_id or uuid.uuid4().hex
        )
        files.write_text(self.spark, self._marker(write), json.dumps(settings or {}))

    def _read_whole(
        self,
        base_write: _CommittedWrite,
        prefix: Sequence[str],
        partition_filter: Column,
    ) -> DataFrame:
        base_path = f"{self.path}/{base_write.folder}"
        partition_path = "/".join(
            [base_path, *map("{}={}".format, self.partitions, prefix)]
        )
        if base_write.kind != _WHOLE or not files.exists(self.spark, partition_path):
            return self.empty()
        reader = self.spark.read.option("basePath", base_path)
        if self.schema is not None:
            reader = reader.schema(self._stored_schema())
        return (
            reader.parquet(partition_path)
            .filter(partition_filter)
            .drop(*self.partitions)
        )

    def _read_updates(self, updates: Sequence[_CommittedWrite]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self._stored_schema()}, _number int, _clears boolean"
        )
        return reader.parquet(*(f"{self.path}/{write.folder}" for write in updates))

    def _stored_schema(self) -> str:
        return ", ".join([self.schema, *(f"{name} string" for name in self.partitions)])

    def _partition_values(self) -> dict[str, Column]:
        return {name: expr(sql) for name, sql in self.partitions.items()}

    def _marker(self, write: _CommittedWrite) -> str:
        return f"{self.path}/_writes/{'.'.join(write)}"

    def _writes(self) -> list[_CommittedWrite]:
        marker_names = files.list_dir(self.spark, f"{self.path}/_writes")
        return [
            _CommittedWrite(*name.split(".", 3))
            for name in marker_names
            if name[0].isdigit()
        ]

    def _next_number(self) -> int:
        return len(self._writes()) + 1

    def _current(self) -> list[_CommittedWrite]:
        writes = self._writes()
        if not writes or not self._has_layout():
            raise TableNotReady(
                f"{self.path} has not been built, or is laid out differently"
            )
        return _writes_since_last_overwrite(writes)

    def _has_layout(self) -> bool:
        stored_layout = files.read_text(self.spark, f"{self.path}/_layout.json")
        return stored_layout == json.dumps(self.partitions)

    def _prepare(self) -> None:
        if not files.exists(self.spark, f"{self.path}/_layout.json"):
            files.claim_output_dir(self.spark, self.path)
            files.write_text(
                self.spark, f"{self.path}/_layout.json", json.dumps(self.partitions)
            )
        elif not self._has_layout():
            raise TableNotReady(f"{self.path} is laid out differently")


class Collection(Table):
    """An append-only table of records with a unique ``key``."""

    def read(
        self, prefix: Sequence[str] = (), partitions: Column | None = None
    ) -> DataFrame:
        """Read the records, or return an empty DataFrame if nothing has been written."""
        if not self.exists():
            return self.empty()
        return super().read(prefix, partitions)

    def absent(self, records_df: DataFrame, among: Column | None = None) -> DataFrame:
        """Return the records whose key is not yet stored, aligned to the collection's schema.

        ``among`` is a predicate that any stored copy of the records must satisfy. It lets the
        key lookup skip most of a large collection.
        """
        existing_df = self.read()
        candidates_df = existing_df if among is None else existing_df.filter(among)
        new_df = records_df.join(
            candidates_df.select(*self.key), [*self.key], "left_anti"
        )
        return (
            existing_df.limit(0)
            .unionByName(new_df, allowMissingColumns=True)
            .select(*existing_df.columns)
        )

    def add(self, records_df: DataFrame, among: Column | None = None) -> None:
        """Append only records with new keys, so an interrupted load can be safely retried."""
        self.append(self.absent(records_df, among))
