"""Register a release's tables in the Spark catalog, for SQL users and BI tools."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from ordermart.errors import ConfigurationError
from ordermart.model import to_ddl
from ordermart.sources.warehouse import Release


def quoted_name(*parts: str) -> str:
    """Return a backtick-quoted SQL identifier for a database or an object in it."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_tables(
    release: Release, database: str, table_names: Iterable[str]
) -> None:
    """Create the database and tables if they do not exist, and point the tables at the release.

    The tables are external, so the catalog never modifies their files. The catalog cannot swap
    several tables atomically, so partitioned tables, such as the fact table, are built under a
    temporary name and are unavailable while the others are repointed. If this is interrupted, a
    query on the fact table sees the old snapshot, the new one or an error. Tables must have no
    changes pending compaction.
    """
    warehouse = release.warehouse
    warehouse.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted_name(database)} LOCATION {_sql_literal(warehouse.root)}"
    )
    entries = [_Entry(release, database, name) for name in table_names]
    partitioned = [entry for entry in entries if entry.stored.partition_by]
    for entry in partitioned:
        entry.build_successor()
    for entry in partitioned:
        entry.withdraw()
    for entry in entries:
        if entry not in partitioned:
            entry.point_at_folder()
    for entry in partitioned:
        entry.promote_successor()


def _require_external(spark: SparkSession, table: str) -> None:
    """Raise if an existing table is not external, as dropping a managed table deletes its files."""
    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).tableType != "EXTERNAL"
    ):
        raise ConfigurationError(
            f"{table} exists and is no external table; name another database."
        )


class _Entry:
    """The catalog entry for one table of a release."""

    def __init__(self, release: Release, database: str, name: str):
        self.stored = release.tables[name]
        self._sql = release.warehouse.spark.sql
        self._table = quoted_name(database, name)
        self._successor = quoted_name(database, f"{name}__next")
        if self.stored.changes:
            raise ConfigurationError(
                f"{name} has changes waiting; run compact_warehouse first."
            )
        for table in (self._table, self._successor):
            _require_external(release.warehouse.spark, table)
        self._base = release.warehouse.location(name)
        if self.stored.folders and not self.stored.partition_by:
            self._location = release.folder_of(name)
        else:
            self._location = release.warehouse.folder.make_folder(f"{name}/empty")

    def point_at_folder(self) -> None:
        self._create(self._table)
        self._sql(
            f"ALTER TABLE {self._table} SET LOCATION {_sql_literal(self._location)}"
        )

    def build_successor(self) -> None:
        self._sql(f"DROP TABLE IF EXISTS {self._successor}")
        self._create(self._successor, f"PARTITIONED BY ({self.stored.partition_by})")
        if self.stored.folders:
            partition_specs = " ".join(
                f"{self._partition(folder)} LOCATION {_sql_literal(f'{self._base}/{folder}')}"
                for folder in self.stored.folders
            )
            self._sql(f"ALTER TABLE {self._successor} ADD {partition_specs}")

    def withdraw(self) -> None:
        self._sql(f"DROP TABLE IF EXISTS {self._table}")

    def promote_successor(self) -> None:
        self._sql(f"ALTER TABLE {self._successor} RENAME TO {self._table}")

    def _create(self, table: str, partition_clause: str = "") -> None:
        self._sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({to_ddl(self.stored.columns)})"
            f" USING parquet {partition_clause} LOCATION {_sql_literal(self._location)}"
        )

    def _partition(self, folder: str) -> str:
        return f"PARTITION ({self.stored.partition_by} = {_sql_literal(folder.rpartition('=')[2])})"
