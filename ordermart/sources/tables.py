"""Open a job's input tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from ordermart.errors import MissingColumnsError, MissingTableError
from ordermart.model import EXPORT, SCHEMAS, to_ddl
from ordermart.sources.files import Folder
from ordermart.sources.warehouse import RELEASES_DIR, Warehouse

Tables = Mapping[str, DataFrame]
Source = str | Tables


class ParquetTables(Mapping[str, DataFrame]):
    """The model's tables in a plain folder, each a file or folder named ``<table>.parquet``.

    Tables are read with their declared schemas.
    """

    def __init__(self, spark: SparkSession, folder: Folder):
        self._spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in SCHEMAS and self._folder.has(f"{name}.parquet")

    def __iter__(self) -> Iterator[str]:
        return (name for name in SCHEMAS if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def _open(self, name: str) -> DataFrame:
        if name not in self:
            raise MissingTableError(name, self._folder.path)
        path = f"{self._folder.path}/{name}.parquet"
        if name == EXPORT:
            # A declared column missing from the files reads as null, which would reject every line.
            require_columns(self._spark.read.parquet(path), SCHEMAS[name], path)
        return self._spark.read.schema(to_ddl(SCHEMAS[name])).parquet(path)


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Raise ``MissingColumnsError`` listing any required columns missing from the DataFrame."""
    if missing := [name for name in columns if name not in df.columns]:
        raise MissingColumnsError(
            f"{source_name} lacks the columns {', '.join(missing)}."
        )


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open the tables in ``source``: a Parquet folder, a warehouse, or a mapping of DataFrames.

    A warehouse is pinned to its current release, so a job reads a consistent snapshot throughout.
    """
    if isinstance(source, Mapping):
        return source
    folder = Folder(spark, source)
    if folder.has(RELEASES_DIR):
        return Warehouse(spark, folder.path).current()
    return ParquetTables(spark, folder)


def open_stream(
    spark: SparkSession, source: Source, name: str, files_per_batch: int
) -> DataFrame:
    """Open a table as a file stream with its declared schema.

    If ``source`` is a mapping, its DataFrame is returned unchanged, so it can be any stream.
    """
    if isinstance(source, Mapping):
        return source[name]
    reader = spark.readStream.schema(to_ddl(SCHEMAS[name]))
    # The file source rejects a single-file path, but accepts a glob matching a file or a folder.
    pattern = f"{Folder(spark, source).path}/{{{name}.parquet}}"
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
