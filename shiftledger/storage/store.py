"""Parquet tables with atomic multi-partition commits.

Spark's dynamic partition overwrite drops a partition before its replacement is in place, and
cannot commit several tables together with a progress marker. Jobs that must survive a restart therefore
stage new partitions alongside the old ones and then publish one small commit file that references the
current directory of every partition::

    <folder>/<table>/<write id>/part=2025-01/*.parquet
    <folder>/commits/0000000007.json

Small changes can be appended to a partition as a delta (an "amendment") instead of rewriting it. Uncommitted
data is never read. A run deletes only directories that it wrote itself; :meth:`TableStore.unused_folders`
lists those left by earlier runs. A store supports one writer at a time.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftledger.functions.dates import year_month
from shiftledger.operators.relational import null_safe_join, union_by_name
from shiftledger.schemas import WORK_DATE
from shiftledger.storage.files import Location

_PARTITION_COLUMN = "part"
_UNDATED_PARTITION = "undated"
_COMMIT_NO, _PRESENT = "_commit_no", "_present"
_DELTAS_PER_COMPACTION = 8
# Retain the files of this many recent commits so that in-flight readers can still find them.
_RETAINED_COMMITS = 3


def month_partition(date_col: Column | str = WORK_DATE) -> Column:
    """Return the month partition expression. Rows with a null date share one partition."""
    return F.coalesce(year_month(date_col), F.lit(_UNDATED_PARTITION))


def collect_month_partitions(df: DataFrame, date_col: str = WORK_DATE) -> list[str]:
    """Collect the distinct month partitions of ``df``. The result is small: at most one entry per month."""
    months = df.select(F.trunc(F.to_date(date_col), "month").alias(date_col)).distinct()
    return sorted(row[0] for row in months.select(month_partition(date_col)).collect())


@dataclass(frozen=True)
class StagedWrite:
    """Partitions that are written but not yet committed. If ``key`` is set, they are deltas."""

    table: str
    schema: StructType
    folders: dict[str, str]
    replaces: Collection[str]
    key: Sequence[str] = ()


def _apply_staged_write(entry: dict[str, Any], staged: StagedWrite) -> dict[str, Any]:
    """Return a table's commit file entry with a staged write applied. A delta can create a new partition."""
    folders = {
        name: path
        for name, path in entry.get("folders", {}).items()
        if name not in staged.replaces
    }
    deltas = {
        name: paths
        for name, paths in entry.get("amendments", {}).items()
        if name in folders
    }
    for name, path in staged.folders.items():
        if staged.key and name in folders:
            deltas[name] = [*deltas.get(name, ()), path]
        else:
            folders[name] = path
            deltas.pop(name, None)
    key = list(staged.key or entry.get("key", ()))
    return {
        "schema": staged.schema.jsonValue(),
        "key": key,
        "folders": folders,
        "amendments": deltas,
    }


class TableStore:
    """Stores the tables of one job, along with its progress metadata in ``notes``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        commits = [name for name in self._names_in("commits") if name.endswith(".json")]
        self.version = int(commits[-1].removesuffix(".json")) if commits else 0
        latest_commit = (
            json.loads(self._commit_file(self.version).read_text()) if commits else {}
        )
        self._tables: dict[str, dict[str, Any]] = latest_commit.get("tables", {})
        self.notes: dict[str, Any] = latest_commit.get("notes", {})
        self._own_writes: dict[str, Callable[[], object]] = {}
        self._recently_used: deque[set[str]] = deque(maxlen=_RETAINED_COMMITS)

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def partitions(self, table: str) -> dict[str, str]:
        """Return the current directory of each partition of a table."""
        return {
            name: f"{self.folder}/{path}"
            for name, path in self._tables[table]["folders"].items()
        }

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the committed rows of a table, optionally limited to the given partitions."""
        entry = self._tables[table]
        schema = StructType.fromJson(entry["schema"])
        deltas = entry.get("amendments", {})
        base_paths = {
            name: path
            for name, path in entry["folders"].items()
            if partitions is None or name in partitions
        }
        base_only_df = self._scan(
            schema, (path for name, path in base_paths.items() if name not in deltas)
        )
        delta_partitions = [name for name in base_paths if name in deltas]
        if not delta_partitions:
            return base_only_df
        key = entry["key"]
        delta_schema = (
            StructType(list(schema)).add(_COMMIT_NO, "integer").add(_PRESENT, "boolean")
        )
        delta_df = self._scan(
            delta_schema, (path for name in delta_partitions for path in deltas[name])
        )
        latest_df = delta_df.groupBy(*key).agg(F.max(_COMMIT_NO).alias(_COMMIT_NO))
        unchanged_df = null_safe_join(
            self._scan(schema, map(base_paths.get, delta_partitions)),
            latest_df.select(*key),
            key,
            "left_anti",
        )
        upserted_df = null_safe_join(
            delta_df.filter(_PRESENT), latest_df, latest_df.columns, "left_semi"
        )
        return union_by_name(
            [base_only_df, unchanged_df, upserted_df.drop(_COMMIT_NO, _PRESENT)]
        )

    def draft(
        self,
        table: str,
        df: DataFrame,
        partition: Column | str = "all",
        replaces: Collection[str] = (),
    ) -> StagedWrite:
        """Stage rows for a later :meth:`commit`, partitioned by a column or as a single named partition.

        The commit overwrites the partitions written here and drops any others listed in ``replaces``.
        """
        write_id, cleanup = Location(self.spark, f"{self.folder}/{table}").new_child(
            "write"
        )
        path = f"{table}/{write_id}"
        self._own_writes[path] = cleanup
        target = f"{self.folder}/{path}"
        if isinstance(partition, str):
            df.write.parquet(target)
            return StagedWrite(table, df.schema, {partition: path}, replaces)
        # Rebalancing coalesces small partitions into few files and splits large ones across tasks.
        df.withColumn(_PARTITION_COLUMN, partition).hint(
            "rebalance", _PARTITION_COLUMN
        ).write.partitionBy(_PARTITION_COLUMN).parquet(target)
        return StagedWrite(table, df.schema, self._partitions_in(path), replaces)

    def amend(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        partition: Column,
        withdrawn: DataFrame | None = None,
    ) -> StagedWrite:
        """Stage an upsert that replaces all stored rows with a matching ``key``, which must determine the partition.

        Keys that appear only in ``withdrawn`` are deleted. Only a delta is written; partitions are not rewritten.
        """
        changes = [
            df.withColumn(_PRESENT, F.lit(True)),
            *([] if withdrawn is None else [withdrawn.select(*key)]),
        ]
        delta_df = union_by_name(changes, fill_missing=True).withColumn(
            _COMMIT_NO, F.lit(self.version + 1)
        )
        schema = StructType.fromJson(self._tables[table]["schema"])
        return replace(
            self.draft(table, delta_df, partition), schema=schema, key=tuple(key)
        )

    def commit(self, *staged_writes: StagedWrite, **metadata: Any) -> None:
        """Atomically publish staged writes and progress metadata."""
        tables = dict(self._tables)
        for staged in staged_writes:
            tables[staged.table] = _apply_staged_write(
                tables.get(staged.table, {}), staged
            )
        metadata = self.notes | metadata
        self._commit_file(self.version + 1).create_text(
            json.dumps({"tables": tables, "notes": metadata}, indent=1)
        )
        self.version, self._tables, self.notes = self.version + 1, tables, metadata
        self._recently_used.append(
            {
                path.partition(f"/{_PARTITION_COLUMN}=")[0]
                for path in self._paths_in_use()
            }
        )

    def tidy(self) -> None:
        """Compact partitions with many deltas, and delete this run's writes that no recent commit references.

        Call this right after a commit, when no staged write is pending.
        """
        compactions = [
            self.draft(table, self.read(table, [name]), name)
            for table, entry in self._tables.items()
            for name, delta_paths in entry.get("amendments", {}).items()
            if len(delta_paths) >= _DELTAS_PER_COMPACTION
        ]
        if compactions:
            self.commit(*compactions)
        for path in set(self._own_writes).difference(*self._recently_used):
            self._own_writes.pop(path)()

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if table not in self:
            self.commit(StagedWrite(table, schema, {}, ()))

    def unused_folders(self) -> list[str]:
        """List data directories superseded by later commits or orphaned by an interrupted run.

        Delete them only while no job is running.
        """
        active_paths = self._paths_in_use()
        write_paths = {
            f"{table}/{write_id}"
            for table in self._tables
            for write_id in self._names_in(table)
        }
        unused: set[str] = set()
        for write_path in write_paths - active_paths:
            partition_paths = set(self._partitions_in(write_path).values())
            unused |= (
                partition_paths - active_paths
                if partition_paths & active_paths
                else {write_path}
            )
        return [f"{self.folder}/{path}" for path in sorted(unused)]

    def _paths_in_use(self) -> set[str]:
        base_paths = {
            path
            for entry in self._tables.values()
            for path in entry["folders"].values()
        }
        delta_paths = [
            paths
            for entry in self._tables.values()
            for paths in entry.get("amendments", {}).values()
        ]
        return base_paths.union(*delta_paths)

    def _scan(self, schema: StructType, paths: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*[f"{self.folder}/{path}" for path in paths])

    def _names_in(self, path: str) -> list[str]:
        return Location(self.spark, f"{self.folder}/{path}").child_names()

    def _partitions_in(self, path: str) -> dict[str, str]:
        prefix = f"{_PARTITION_COLUMN}="
        return {
            name.removeprefix(prefix): f"{path}/{name}"
            for name in self._names_in(path)
            if name.startswith(prefix)
        }

    def _commit_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.folder}/commits/{version:010d}.json")
