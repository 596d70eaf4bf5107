"""A versioned Parquet table stored as one directory per load.

Plain Parquet can't be overwritten while it is being read, and a failed overwrite loses data.
Each load therefore writes its changed partitions to a new ``load=<n>`` directory, then writes a
commit marker listing the current directories. Uncommitted loads are ignored, and earlier markers
keep previous snapshots readable. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from grantlake.arguments import resolve_utc_time
from grantlake.sources import files
from grantlake.sources.catalog import TableSpec

# Partition column values. For optional arguments, passing None selects all partitions.
Partitions = Collection[int | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Snapshot:
    """Table state after load ``number``. ``parts`` lists (load, partition) per current directory.

    ``seed`` is an existing Parquet table that provides the initial data. It is never modified or
    copied: partitions not listed in ``seed_replaced`` are still read from it.
    """

    columns: dict[str, str]
    partition_by: str | None
    seed: str | None = None
    seed_replaced: list[int | None] = field(default_factory=list)
    parts: list[tuple[int, int | None]] = field(default_factory=list)
    number: int = 0
    loaded_at: str | None = None
    label: str | None = None


class Table:
    """The table at ``path``: its snapshot when opened, plus loads written through this instance.

    ``spec`` and ``seed`` define the table until its first load; without a ``spec`` it must exist.
    ``on_commit`` is called with the table after each load is committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec | None,
        seed: str | None = None,
        on_commit: Callable[[Table], None] = lambda table: None,
    ):
        self.spark = spark
        self.path = path
        self._after_load = on_commit
        self.name = path.rpartition("/")[2]
        latest_snapshot = next(self.history(), None)
        if not (latest_snapshot or spec):
            raise FileNotFoundError(f"no table {self.name} at {path}")
        self.current = latest_snapshot or Snapshot(
            spec.columns, spec.partition_by, seed
        )
        self.spec = spec or TableSpec(
            self.current.columns, (), self.current.partition_by
        )

    @property
    def exists(self) -> bool:
        """Whether the table has been loaded or has a seed."""
        return self.current.number > 0 or self.current.seed is not None

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the given partitions."""
        df = self.read_snapshot(self.current)
        return df if partitions is None else df.filter(self.in_partitions(partitions))

    def read_snapshot(self, snapshot: Snapshot) -> DataFrame:
        """Read the rows of a snapshot, such as one returned by ``history``."""
        if snapshot.seed is None:
            return self._scan(snapshot)
        seed_df = self.spark.read.schema(TableSpec(snapshot.columns).schema).parquet(
            snapshot.seed
        )
        seed_df = seed_df.filter(
            f"NOT {self.partition_condition(snapshot.seed_replaced)}"
        )
        return self._scan(snapshot).union(seed_df) if snapshot.parts else seed_df

    def read_before(self, timestamp: datetime) -> DataFrame:
        """Read the latest snapshot before ``timestamp``, falling back to the initial state."""
        for snapshot in self.history() if self.current.number else [self.current]:
            loaded_at = snapshot.loaded_at
            if loaded_at is None or datetime.fromisoformat(
                loaded_at
            ) < resolve_utc_time(timestamp):
                return self.read_snapshot(snapshot)
        return self.read().limit(0)

    def history(self) -> Iterator[Snapshot]:
        """Yield committed snapshots, newest first, ending with the seed snapshot if any."""
        names = files.list_names(self.spark, f"{self.path}/_loaded")
        load_numbers = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        for load_number in sorted(load_numbers, reverse=True):
            yield Snapshot(
                **json.loads(files.read_text(self.spark, self._mark_path(load_number)))
            )

    def write(
        self,
        rows: DataFrame,
        run_time: datetime,
        replacing: Partitions | None = None,
        label: str | None = None,
    ) -> Snapshot:
        """Overwrite the given partitions with ``rows`` and return a snapshot of only those rows."""
        old_snapshot = next(self.history(), self.current)
        # Don't reuse the numbers of directories left behind by failed loads.
        used_numbers = self._values(self.path, "load")
        load_number = max([old_snapshot.number, *used_numbers]) + 1
        load_dir = f"{self.path}/load={load_number}"
        partition_by = self.spec.partition_by
        rows.selectExpr(*self.spec.columns).write.parquet(
            load_dir, partitionBy=partition_by, compression="zstd"
        )
        partition_values = (
            self._values(load_dir, partition_by) if partition_by else [None]
        )
        load_snapshot = Snapshot(
            self.spec.columns,
            partition_by,
            parts=[(load_number, value) for value in partition_values],
        )

        loaded_at = resolve_utc_time(run_time).isoformat()
        new_snapshot = replace(
            load_snapshot, number=load_number, loaded_at=loaded_at, label=label
        )
        if replacing is not None:
            new_snapshot = replace(
                new_snapshot,
                seed=old_snapshot.seed,
                seed_replaced=list(
                    dict.fromkeys([*old_snapshot.seed_replaced, *replacing])
                ),
                parts=[part for part in old_snapshot.parts if part[1] not in replacing]
                + load_snapshot.parts,
            )
        needs_seed_commit = old_snapshot.seed and not files.exists(
            self.spark, self._mark_path(0)
        )
        for snapshot in (
            [old_snapshot, new_snapshot] if needs_seed_commit else [new_snapshot]
        ):
            files.publish_text(
                self.spark,
                self._mark_path(snapshot.number),
                json.dumps(asdict(snapshot)),
            )
        self.current = new_snapshot
        self._after_load(self)
        return load_snapshot

    def append(
        self, rows: DataFrame, run_time: datetime, label: str | None = None
    ) -> DataFrame:
        """Append ``rows`` to the table and return them read back from storage."""
        return self.read_snapshot(self.write(rows, run_time, replacing=(), label=label))

    def last_loads(self) -> dict[int | None, int]:
        """Map each partition to the latest load that wrote to it, ignoring seed data."""
        return {partition: load_number for load_number, partition in self.current.parts}

    def reads_seed(self, partitions: Partitions | None = None) -> bool:
        """Return whether any of the given partitions are still read from the seed."""
        return self.current.seed is not None and (
            partitions is None or not set(partitions) <= set(self.current.seed_replaced)
        )

    def partitions_of(self, rows: DataFrame) -> list[int | None]:
        """Return the distinct partition values in ``rows``."""
        return [
            row[0] for row in rows.select(self.spec.partition_by).distinct().collect()
        ]

    def in_partitions(self, partitions: Partitions | None) -> Column:
        """Build a partition filter that never evaluates to null and allows partition pruning."""
        return expr(self.partition_condition(partitions))

    def partition_condition(self, partitions: Partitions | None) -> str:
        """Build the SQL for ``in_partitions``. An unpartitioned table has one partition, None."""
        column = self.spec.partition_by
        if not partitions or not column:
            return "true" if partitions is None or partitions else "false"
        values = ", ".join(f"{value:d}" for value in partitions if value is not None)
        in_predicate = (
            f"{column} IS NOT NULL AND {column} IN ({values})" if values else "false"
        )
        return (
            f"({column} IS NULL OR {in_predicate})"
            if None in partitions
            else f"({in_predicate})"
        )

    def folder_of(self, load_number: int, partition: int | None) -> str:
        """Return the directory of a partition within a load."""
        if not self.spec.partition_by:
            return f"{self.path}/load={load_number}"
        value = _NULL_PARTITION if partition is None else partition
        return f"{self.path}/load={load_number}/{self.spec.partition_by}={value}"

    def _scan(self, snapshot: Snapshot) -> DataFrame:
        columns = snapshot.columns
        if not snapshot.parts:
            null_columns = ", ".join(
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in columns.items()
            )
            return self.spark.sql(f"SELECT {null_columns} WHERE false")
        reader = self.spark.read.schema(TableSpec(columns).schema).option(
            "basePath", self.path
        )
        df = reader.parquet(*[self.folder_of(*part) for part in snapshot.parts])
        return df.selectExpr(*columns)

    def _values(self, directory: str, column: str) -> list[int | None]:
        pairs = [name.split("=") for name in files.list_names(self.spark, directory)]
        values = [pair[1] for pair in pairs if pair[0] == column]
        return [None if value == _NULL_PARTITION else int(value) for value in values]

    def _mark_path(self, load_number: int) -> str:
        return f"{self.path}/_loaded/{load_number}.json"
