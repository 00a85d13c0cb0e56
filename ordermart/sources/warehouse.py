"""A folder of Parquet tables with atomic multi-table commits.

Overwriting six tables in place lets readers see old fact rows against new dimension keys, and a
failure leaves a partial load. Instead, Spark writes every change to a new folder, and a *release*,
a small JSON manifest, lists each table's folders. Creating the manifest publishes the release::

    _releases/0000000002.json
    dim_customer/version=20170401T020000-1f0c9a7e/
    fact_sales/version=20170401T020130-83d2b6c1/order_year=2017/
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermart.concurrency import run_concurrently
from ordermart.errors import ConcurrentUpdateError, MissingTableError
from ordermart.model import to_ddl
from ordermart.sources.files import Folder
from ordermart.sources.scratch import new_folder

log = logging.getLogger(__name__)

RELEASES_DIR = "_releases"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partitions = Collection[int | None]


@dataclass(frozen=True)
class StoredTable:
    """A table's metadata in a manifest. ``folders`` are relative to the table's own folder.

    ``corrected_by`` is the merge key for pending corrections, if there are any.
    ``changes`` counts appends and corrections since the last compaction. ``notes`` holds
    job-defined metadata about the data and is cleared when the table is overwritten.
    """

    columns: dict[str, str]
    partition_by: str | None
    folders: list[str]
    sort_by: list[str] = field(default_factory=list)
    corrected_by: str | None = None
    changes: int = 0
    notes: dict[str, Any] = field(default_factory=dict)


def corrections_table_name(table: str) -> str:
    """Return the name of the pending corrections table for ``table``."""
    return f"{table}_pending"


def partition_value(folder: str) -> int | None:
    """Parse the integer partition value from a folder path, or ``None`` for the null partition."""
    value = folder.rpartition("=")[2]
    return None if value == NULL_PARTITION else int(value)


def empty_table(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    null_exprs = (f"cast(NULL AS {dtype}) AS {name}" for name, dtype in schema.items())
    return spark.range(0).selectExpr(*null_exprs).limit(0)


class Release(Mapping[str, DataFrame]):
    """An immutable snapshot of a warehouse, as a mapping from table names to DataFrames.

    ``rows_written`` holds the number of rows that the publishing job wrote to each table.
    """

    def __init__(self, warehouse: Warehouse, number: int, state: Mapping[str, Any]):
        self.warehouse = warehouse
        self.number = number
        self.tables = {
            name: StoredTable(**table) for name, table in state["tables"].items()
        }
        self.rows_written: dict[str, int] = dict(state.get("rows_written", {}))
        self.notes: dict[str, Any] = dict(state.get("notes", {}))

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def folder_of(self, name: str) -> str:
        """Return the Parquet folder of an unpartitioned table."""
        (folder,) = self.tables[name].folders
        return f"{self.warehouse.location(name)}/{folder}"

    def read(self, name: str, partitions: Partitions | None = None) -> DataFrame:
        """Read a table, or only the given partitions without listing files in the others."""
        base_df = self.read_uncorrected(name, partitions)
        table = self.tables[name]
        if table.corrected_by is None:
            return base_df
        pending_df = self[corrections_table_name(name)]
        unchanged_df = base_df.join(pending_df, table.corrected_by, "left_anti").select(
            *table.columns
        )
        if partitions is not None:
            column = F.col(table.partition_by)
            is_selected = F.coalesce(
                column.isin(list(set(partitions) - {None})), F.lit(False)
            )
            pending_df = pending_df.filter(
                is_selected | (column.isNull() & F.lit(None in partitions))
            )
        return unchanged_df.unionByName(pending_df)

    def read_uncorrected(
        self, name: str, partitions: Partitions | None = None
    ) -> DataFrame:
        """Like ``read``, but without merging pending corrections."""
        if name not in self.tables:
            raise MissingTableError(name, self.warehouse.root)
        table = self.tables[name]
        spark = self.warehouse.spark
        base_path = self.warehouse.location(name)
        paths = [
            f"{base_path}/{folder}"
            for folder in table.folders
            if partitions is None or partition_value(folder) in partitions
        ]
        if not paths:
            return empty_table(spark, table.columns)
        reader = spark.read.schema(to_ddl(table.columns))
        if table.partition_by is None:
            return reader.parquet(*paths)
        return reader.option("basePath", base_path).parquet(*paths).drop("version")


class Draft(Release):
    """An uncommitted release. Its changes are invisible to other readers until ``publish``.

    Different tables may be written concurrently from multiple threads.
    """

    def declare(
        self, name: str, schema: Mapping[str, str], partition_by: str | None = None
    ) -> None:
        """Create an empty table if it does not exist. Any partition column must come last."""
        self.tables.setdefault(name, StoredTable(dict(schema), partition_by, []))

    def forget(self, name: str) -> None:
        """Drop a table from this release without deleting its files."""
        self.tables.pop(name, None)
        self.tables.pop(corrections_table_name(name), None)

    def amend(self, name: str, **fields: Any) -> None:
        """Update a table's metadata in this release."""
        self.tables[name] = replace(self.tables[name], **fields)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> int:
        """Overwrite a table and return the number of rows written."""
        self.tables[name] = self._store(name, df, partition_by, sort_by)
        self.forget(corrections_table_name(name))
        return self.rows_written[name]

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        write_tasks = (partial(self.write, name, df) for name, df in tables.items())
        run_concurrently(self.warehouse.spark, *write_tasks)

    def replace_partitions(
        self, name: str, df: DataFrame, partitions: Partitions
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving other files untouched."""
        if partitions:
            existing = self.tables[name].folders
            retained = [
                folder
                for folder in existing
                if partition_value(folder) not in partitions
            ]
            self.amend(name, folders=retained + self._store_more(name, df))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a partitioned table as new files."""
        table = self.tables[name]
        if new_folders := self._store_more(name, df):
            self.amend(
                name, folders=table.folders + new_folders, changes=table.changes + 1
            )

    def correct(self, name: str, df: DataFrame, key: str) -> None:
        """Record merge-on-read updates by ``key``, without rewriting the base table's files."""
        table = self.tables[name]
        pending_name = corrections_table_name(name)
        if pending_name in self:
            df = df.unionByName(self[pending_name].join(df, key, "left_anti"))
        self.write(pending_name, df.select(*table.columns).hint("rebalance"))
        self.amend(name, corrected_by=key, changes=table.changes + 1)

    def save(self, run_id: str) -> None:
        """Checkpoint the draft so that this run can resume from it after a restart."""
        path = f"{_saved_drafts_path(self.number, run_id)}/{_unique_name()}.json"
        self.warehouse.folder.create_text(path, self._to_json())

    def publish(self) -> Release:
        """Commit the draft, making all of its changes visible atomically."""
        manifest = self._to_json()
        if not self.warehouse.folder.create_text(_release_file(self.number), manifest):
            raise ConcurrentUpdateError(
                f"Another job has published release {self.number} of {self.warehouse.root}."
            )
        log.info("published release %d of %s", self.number, self.warehouse.root)
        return Release(self.warehouse, self.number, json.loads(manifest))

    def _store_more(self, name: str, df: DataFrame) -> list[str]:
        table = self.tables[name]
        return self._store(
            name, df.select(*table.columns), table.partition_by, table.sort_by
        ).folders

    def _store(
        self, name: str, df: DataFrame, partition_by: str | None, sort_by: Sequence[str]
    ) -> StoredTable:
        version = f"version={_unique_name()}"
        partition_cols = [partition_by] if partition_by else []
        observation = Observation()
        df = df.observe(observation, F.count("*").alias("rows"))
        if sort_by:
            df = df.sortWithinPartitions(*partition_cols, *sort_by)
        path = f"{self.warehouse.location(name)}/{version}"
        df.write.parquet(
            path, partitionBy=partition_cols, compression=self.warehouse.compression
        )
        self.rows_written[name] = observation.get["rows"]
        log.info("%s: %d rows written", name, self.rows_written[name])

        schema = dict(df.dtypes)
        if partition_by is None:
            return StoredTable(schema, None, [version])
        schema[partition_by] = schema.pop(partition_by)
        partitions = self.warehouse.folder.names(f"{name}/{version}/{partition_by}=*")
        folders = [f"{version}/{partition}" for partition in partitions]
        return StoredTable(schema, partition_by, folders, list(sort_by))

    def _to_json(self) -> str:
        tables = {name: asdict(table) for name, table in self.tables.items()}
        state = {
            "tables": tables,
            "rows_written": self.rows_written,
            "notes": self.notes,
        }
        return json.dumps(state, indent=1)


class Warehouse:
    """Versioned tables under ``root``, which defaults to a new path in the cluster's shared folder.

    Supports one writer at a time and any number of concurrent readers. ``compression`` is the
    Parquet codec for new files and defaults to the session's codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        compression: str | None = None,
    ):
        self.spark = spark
        self.compression = compression
        self.folder = Folder(spark, root or new_folder(spark, "warehouse"))
        self.root = self.folder.path

    def location(self, table: str) -> str:
        return f"{self.root}/{table}"

    def current(self) -> Release:
        """Return the latest release, or the empty release 0 if nothing has been published."""
        return self.release(self._latest_number())

    def release(self, number: int) -> Release:
        """Return a release by number. It remains readable until its folders are deleted."""
        return Release(self, number, self._state(number))

    def draft(self, run_id: str | None = None) -> Draft:
        """Start a draft from the current release, or resume the one saved by ``run_id``.

        A saved draft is ignored if another release has been published since.
        """
        number = self._latest_number()
        if run_id is not None:
            drafts_path = _saved_drafts_path(number + 1, run_id)
            if draft_file := self.folder.last_name(f"{drafts_path}/*.json"):
                state = json.loads(self.folder.read_text(f"{drafts_path}/{draft_file}"))
                return Draft(self, number + 1, state)
        return Draft(self, number + 1, {"tables": self._state(number)["tables"]})

    @contextmanager
    def update(self) -> Iterator[Draft]:
        """Yield a draft and publish it if the ``with`` block exits without an exception."""
        draft = self.draft()
        yield draft
        draft.publish()

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one table in a new release and return the published table."""
        with self.update() as draft:
            draft.write(name, df)
        return draft[name]

    def _latest_number(self) -> int:
        name = self.folder.last_name(f"{RELEASES_DIR}/*.json")
        return int(name.removesuffix(".json")) if name else 0

    def _state(self, number: int) -> dict[str, Any]:
        if number == 0:
            return {"tables": {}}
        return json.loads(self.folder.read_text(_release_file(number)))


def _unique_name() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"


def _release_file(number: int) -> str:
    return f"{RELEASES_DIR}/{number:010d}.json"


def _saved_drafts_path(number: int, run_id: str) -> str:
    return f"_drafts/{number:010d}-{run_id.encode().hex()}"
