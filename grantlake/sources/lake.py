"""Directory layout and table access for a data lake."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from grantlake.arguments import resolve_utc_time
from grantlake.session import new_work_dir
from grantlake.sources import files
from grantlake.sources.catalog import TABLES, TableSpec, table_path
from grantlake.sources.names import register_table
from grantlake.sources.table import Table


def is_lake(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a lake root rather than a directory of Parquet tables."""
    return files.exists(spark, f"{path}/tables") and not any(
        name.endswith(".parquet") for name in files.list_names(spark, path)
    )


@dataclass(frozen=True)
class Lake:
    """Landing files, tables, control files and streaming checkpoints under ``root``.

    ``seed`` is a read-only directory of existing ``<name>.parquet`` tables that provide the
    initial data. A table without a seed starts empty and is created on its first write.

    Each committed load registers its table in the Spark catalog, in databases prefixed with
    ``catalog_prefix``. Set the prefix to None to disable registration.
    """

    spark: SparkSession
    root: str
    seed: str | None = None
    catalog_prefix: str | None = ""

    def __post_init__(self) -> None:
        if self.seed is None:
            return
        if not files.exists(self.spark, self.seed):
            raise FileNotFoundError(f"no folder of tables at {self.seed}")
        if is_lake(self.spark, self.seed):
            raise ValueError(
                f"{self.seed} is a lake and can't seed another; run the job on it"
            )

    @classmethod
    def fresh(cls, spark: SparkSession, seed: str | None = None) -> Lake:
        """Create a scratch lake in the cluster's shared directory, without catalog registration."""
        return cls(spark, new_work_dir(spark), seed, catalog_prefix=None)

    def path(self, *segments: str) -> str:
        """Join path segments onto the lake root."""
        return "/".join([self.root.rstrip("/"), *segments])

    @property
    def landing(self) -> str:
        """The landing zone directory, which receives JSON Lines extracts."""
        return self.path("landing")

    def table(self, name: str, spec: TableSpec | None = None) -> Table:
        """Open a table. ``spec`` is only required to create one not defined in ``TABLES``."""
        path = self.path("tables", name)
        seed = self._seed_of(name)
        return Table(
            self.spark, path, spec or TABLES.get(name), seed, self._publish_name
        )

    def input_table(self, name: str) -> Table:
        """Open a job's input table, raising ``FileNotFoundError`` if it doesn't exist."""
        table = self.table(name)
        if not table.exists:
            raise FileNotFoundError(f"the lake at {self.root} has no table {name}")
        return table

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table, which must exist."""
        return self.input_table(name).read()

    def publish(
        self, name: str, df: DataFrame, run_time: datetime | None = None
    ) -> DataFrame:
        """Overwrite a derived table with ``df`` and return the rows read back from storage.

        The table is partitioned by ``fiscal_year`` if it has that column.
        """
        partition_by = "fiscal_year" if "fiscal_year" in df.columns else None
        spec = TableSpec(dict(df.dtypes), partition_by=partition_by)
        table = self.table(name, spec)
        return table.read_snapshot(table.write(df, resolve_utc_time(run_time)))

    def table_names(self) -> list[str]:
        """Return the sorted names of all written or seeded tables."""
        written_names = [
            name
            for name in files.list_names(self.spark, self.path("tables"))
            if files.exists(self.spark, self.path("tables", name, "_loaded"))
        ]
        return sorted({*written_names, *filter(self._seed_of, TABLES)})

    def publish_names(self) -> None:
        """Register all tables in a catalog that is missing their loads, e.g. in a new session."""
        for name in self.table_names():
            self._publish_name(self.table(name))

    def query_before(self, query: str, timestamp: datetime) -> DataFrame:
        """Run a time travel query; unqualified table names read snapshots before ``timestamp``."""
        isolated_lake = replace(self, spark=self.spark.newSession())
        for name in self.table_names():
            isolated_lake.table(name).read_before(timestamp).createOrReplaceTempView(
                name
            )
        return isolated_lake.spark.sql(query)

    def _publish_name(self, table: Table) -> None:
        if self.catalog_prefix is not None:
            register_table(table, self.catalog_prefix)

    def _seed_of(self, name: str) -> str | None:
        if self.seed is None or name not in TABLES:
            return None
        path = table_path(self.seed, name)
        return (
            files.qualify_path(self.spark, path)
            if files.exists(self.spark, path)
            else None
        )
