"""A keyed table stored as plain partitioned Parquet: loads are appended, and snapshots are written on demand.

==================================  ===============================================================
``changes/<columns>/_load=<n>``     The rows of load n. Loads with the same schema form one dataset.
``snapshots/<n>-<tag>``             The full table as of load n. The first load is a snapshot.
==================================  ===============================================================

Reads merge the latest snapshot with subsequent changes (merge-on-read). A folder is visible only once Spark has written
its ``_SUCCESS`` marker, and nothing is overwritten or deleted, so a job that fails mid-write leaves the table unchanged.
Only one job at a time may load a table.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheetmill.functions import quoted
from sheetmill.operators.column_types import merge_schemas, cast_columns
from sheetmill.operators.upsert import (
    LOAD_COL,
    LOAD_ORDER,
    SUPPLIED_COL,
    VERSION_COL,
    UpsertMode,
    apply_changes,
    conform_to_schema,
    merge_latest_values,
    with_versions,
    drop_version_columns,
)
from sheetmill.runtime import escape_glob, resolve_hadoop_path, build_pushdown_filter


class _TableListing(NamedTuple):
    """The latest snapshot folder, the subsequent load folders grouped by dataset, and the last load number."""

    snapshot: str | None
    changes: dict[str, list[str]]
    last_load: int


class KeyedTable:
    """A table at ``path`` with primary key ``keys``, seeded from ``initial_df`` if given and otherwise empty.

    The ``looked_up_by`` columns get Bloom filters, which let a selective :meth:`lookup` skip nearly all rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        initial_df: DataFrame | None = None,
        looked_up_by: Sequence[str] = (),
    ):
        self.path = path
        self.keys = list(keys)
        self._spark = spark
        self._initial = initial_df
        self._write_options = {
            f"parquet.bloom.filter.enabled#{name}": True for name in looked_up_by
        }
        self._write_options["parquet.bloom.filter.adaptive.enabled"] = True
        self._write_options["mapreduce.fileoutputcommitter.marksuccessfuljobs"] = True
        self._schemas: dict[str, StructType] = {}

    def last_load(self) -> int:
        """Return the number of the last completed load, or 0 if there is none."""
        return self._contents().last_load

    def is_written(self) -> bool:
        """Return whether any load has completed."""
        return self._contents().snapshot is not None

    def is_readable(self) -> bool:
        """Return whether the table has a schema yet, from either initial rows or a load."""
        return self._initial is not None or self.is_written()

    def types(self) -> dict[str, str]:
        """Return a mapping of column names to data types, which is empty until the table is readable."""
        dtypes = merge_schemas(dict(df.dtypes) for df in self._parts(self._contents()))
        return {
            name: dtype
            for name, dtype in dtypes.items()
            if name != LOAD_COL and not name.startswith(VERSION_COL)
        }

    def read(self, include_versions: bool = False) -> DataFrame:
        """Read the current state of the table. Later loads do not affect the returned DataFrame.

        With ``include_versions``, keep the version columns, which identify each loaded value's source row by its
        position in load order.
        """
        base_df, *change_dfs = self._aligned_parts(self._contents())
        merged_df = apply_changes(base_df, change_dfs, self.keys)
        return merged_df if include_versions else drop_version_columns(merged_df)

    def lookup(self, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Merge and return only the rows matching ``lookup_df``. The ``on`` columns must be immutable per key."""
        dfs = self._aligned_parts(self._contents())
        keys_df = cast_columns(lookup_df.select(*map(quoted, on)), dict(dfs[0].dtypes))
        pushdown_filter = build_pushdown_filter(keys_df, on)
        dfs = [df.filter(pushdown_filter).join(keys_df, list(on), "semi") for df in dfs]
        return drop_version_columns(
            merge_latest_values(dfs, self.keys) if dfs[1:] else dfs[0]
        )

    def greatest(self, key_col: str) -> object:
        """Return the maximum value of a key column, or None. Scans only that column and skips the merge."""
        dfs = self._aligned_parts(self._contents())
        return (
            reduce(DataFrame.union, (df.select(key_col) for df in dfs))
            .agg(F.max(key_col))
            .first()[0]
        )

    def upsert(
        self,
        df: DataFrame,
        order: Sequence[str] = LOAD_ORDER,
        mode: UpsertMode = UpsertMode.OVERWRITE,
        evolve_schema: bool = False,
    ) -> None:
        """Upsert rows, resolving conflicts across all loads by ``order`` rather than by arrival order.

        By default, the rows are conformed to the table's schema. With ``evolve_schema``, the table instead gains any
        new columns and widens its types as needed. Existing rows are cast to the wider types on read.
        """
        if not evolve_schema and (dtypes := self.types()):
            df = conform_to_schema(
                df, dtypes, keep=[*order, *({SUPPLIED_COL} & set(df.columns))]
            )
        changes_df = with_versions(df, self.keys, order, mode)
        needs_initial_merge = self._initial is not None and not self.is_written()
        self.add(
            changes_df
            if needs_initial_merge
            else merge_latest_values([changes_df], self.keys)
        )

    def add(self, df: DataFrame) -> None:
        """Add rows that are already unique by key, such as findings, replacing existing rows with the same key."""
        listing = self._contents()
        if listing.snapshot is None:
            base_df, *change_dfs = _widen_to_common_types([*self._parts(listing), df])
            self._write_snapshot(apply_changes(base_df, change_dfs, self.keys), load=1)
        else:
            dataset = f"changes/{uuid.uuid5(uuid.NAMESPACE_OID, df.schema.simpleString()).hex}"
            # Include incomplete folders so that a failed load's number is not reused.
            load_number = (
                max(
                    [
                        listing.last_load,
                        *map(
                            _parse_load_number, self._folders(f"changes/*/{LOAD_COL}=*")
                        ),
                    ]
                )
                + 1
            )
            self._write(df, dataset, f"{dataset}/{LOAD_COL}={load_number}")

    def snapshot(self) -> str:
        """Return the path of a full snapshot for plain Parquet readers, writing one if needed.

        This compaction also speeds up reads and lookups after many loads: they start from the snapshot, which is
        range-partitioned by key. It is safe to run concurrently with a load.
        """
        listing = self._contents()
        if listing.changes or listing.snapshot is None:
            base_df, *change_dfs = self._aligned_parts(listing)
            key_cols = list(map(quoted, self.keys))
            snapshot_df = (
                apply_changes(base_df, change_dfs, self.keys)
                .repartitionByRange(*key_cols)
                .sortWithinPartitions(*key_cols)
            )
            self._write_snapshot(snapshot_df, listing.last_load)
        return f"{self.path}/{self._contents().snapshot}"

    def _contents(self) -> _TableListing:
        snapshot = next(
            filter(
                self._is_complete, sorted(self._folders("snapshots/*-*"), reverse=True)
            ),
            None,
        )
        snapshot_load = (
            int(snapshot.removeprefix("snapshots/").partition("-")[0])
            if snapshot
            else 0
        )
        change_folders = [
            folder
            for folder in self._folders(f"changes/*/{LOAD_COL}=*")
            if _parse_load_number(folder) > snapshot_load
        ]
        changes = defaultdict(list)
        last_load = snapshot_load
        for folder in filter(
            self._is_complete, sorted(change_folders, key=_parse_load_number)
        ):
            changes[folder.rpartition("/")[0]].append(folder)
            last_load = _parse_load_number(folder)
        return _TableListing(snapshot, changes, last_load)

    def _folders(self, pattern: str) -> list[str]:
        file_system, glob_path = resolve_hadoop_path(
            self._spark, f"{escape_glob(self.path)}/{pattern}"
        )
        paths = (
            status.getPath().toString().split("/")
            for status in file_system.globStatus(glob_path)
        )
        return ["/".join(path[-1 - pattern.count("/") :]) for path in paths]

    def _is_complete(self, folder: str) -> bool:
        file_system, marker_path = resolve_hadoop_path(
            self._spark, f"{self.path}/{folder}/_SUCCESS"
        )
        return file_system.exists(marker_path)

    def _parts(self, listing: _TableListing) -> list[DataFrame]:
        """Return the base DataFrame (snapshot or initial rows), followed by one DataFrame per change dataset."""
        if listing.snapshot is None:
            return [] if self._initial is None else [self._initial]
        datasets = {listing.snapshot: [listing.snapshot], **listing.changes}
        return [self._open(dataset, folders) for dataset, folders in datasets.items()]

    def _aligned_parts(self, listing: _TableListing) -> list[DataFrame]:
        if dfs := self._parts(listing):
            return _widen_to_common_types(dfs)
        raise FileNotFoundError(f"nothing has been loaded into {self.path}")

    def _open(self, dataset: str, folders: list[str]) -> DataFrame:
        reader = self._spark.read.option("basePath", f"{self.path}/{dataset}")
        if dataset in self._schemas:
            reader.schema(self._schemas[dataset])
        df = reader.parquet(
            *(escape_glob(f"{self.path}/{folder}") for folder in folders)
        )
        self._schemas[dataset] = df.schema
        return df

    def _write_snapshot(self, df: DataFrame, load: int) -> None:
        folder = f"snapshots/{load:010d}-{uuid.uuid4().hex[:8]}"
        self._write(df, folder, folder)

    def _write(self, df: DataFrame, dataset: str, folder: str) -> None:
        df.write.options(**self._write_options).parquet(f"{self.path}/{folder}")
        self._schemas[dataset] = df.schema


def _parse_load_number(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _widen_to_common_types(dfs: list[DataFrame]) -> list[DataFrame]:
    """Cast each non-version column to its widest type across all the DataFrames."""
    dtypes = merge_schemas(dict(df.dtypes) for df in dfs)
    target_dtypes = {
        name: dtype
        for name, dtype in dtypes.items()
        if not name.startswith(VERSION_COL)
    }
    return [cast_columns(df, target_dtypes) for df in dfs]
