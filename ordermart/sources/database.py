"""JDBC access to an external relational database.

Executors read and write rows in parallel. The driver's own connection is used only to run SQL
statements.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from typing import Any
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from ordermart.errors import ConfigurationError, IntegrityError
from ordermart.session import is_single_process
from ordermart.sources.files import Folder
from ordermart.sources.scratch import new_folder

log = logging.getLogger(__name__)

URL_SETTING = "spark.ordermart.jdbc.url"
LOGIN_SETTINGS = {
    "user": "spark.ordermart.jdbc.user",
    "password": "spark.ordermart.jdbc.password",
}

MAX_CONNECTIONS = 8
_ROWS_PER_BATCH = 10_000
_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL column types."""

    text: str
    generated_key: str = "BIGINT GENERATED ALWAYS AS IDENTITY"


# Keyed by the subprotocol of the JDBC URL.
DIALECTS = {
    "derby": Dialect("VARCHAR(32672)"),
    "postgresql": Dialect("TEXT"),
    "sqlserver": Dialect("NVARCHAR(MAX)", "BIGINT IDENTITY"),
}


class Database:
    """A JDBC client for ``url`` that uses at most ``connections`` connections per table."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = MAX_CONNECTIONS,
    ):
        db_type = url.removeprefix("jdbc:").partition(":")[0]
        if db_type not in DIALECTS:
            raise ConfigurationError(
                f"Databases of kind {db_type!r} are not among {list(DIALECTS)}."
            )
        self.spark = spark
        self.dialect = DIALECTS[db_type]
        self._url = url
        self._properties = dict(properties or {})
        self._connections = connections

    def execute(self, statements: Iterable[str]) -> None:
        """Run the statements in one transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def has_table(self, table: str) -> bool:
        with self._connect() as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            return metadata.getTables(None, connection.getSchema(), name, None).next()

    def count(self, table: str) -> int:
        with self._connect() as connection:
            result = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {table}"
            )
            result.next()
            return result.getLong(1)

    def fill(self, table: str, df: DataFrame) -> int:
        """Insert each row into an empty table exactly once and return the row count.

        A task that fails just after committing is retried and inserts duplicates. A row count check
        detects this, and the table is then cleared and reloaded.
        """
        expected = df.count()
        writer = df.write.options(
            numPartitions=self._connections, batchsize=_ROWS_PER_BATCH
        )
        for _ in range(_MAX_ATTEMPTS):
            writer.jdbc(self._url, table, "append", self._properties)
            if (actual := self.count(table)) == expected:
                return actual
            log.warning("%s holds %d rows instead of %d", table, actual, expected)
            self.execute([f"DELETE FROM {table}"])
        raise IntegrityError(
            f"{table} did not receive each of its {expected} rows once."
        )

    def read(self, table: str, key: str, max_key: int) -> DataFrame:
        """Read a table in parallel, partitioned by ranges of its numeric key."""
        partition_args = key, 0, max_key + 1, min(self._connections, max_key + 1)
        df = self.spark.read.jdbc(
            self._url, table, *partition_args, properties=self._properties
        )
        return df.toDF(*(name.lower() for name in df.columns))

    @contextmanager
    def _connect(self) -> Iterator[Any]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            yield connection
        finally:
            connection.close()


@contextmanager
def open_database(
    spark: SparkSession, url: str | None = None, connections: int = MAX_CONNECTIONS
) -> Iterator[Database]:
    """Open the database at ``url``, falling back to ``spark.ordermart.jdbc.url``.

    If neither is set, a local session gets an embedded database in a new folder, using the Derby
    library bundled with Spark. Only this process can open it, so a cluster always needs a URL.
    """
    url = url or spark.conf.get(URL_SETTING, None)
    if url:
        credentials = {
            name: spark.conf.get(key, None) for name, key in LOGIN_SETTINGS.items()
        }
        properties = {name: value for name, value in credentials.items() if value}
        yield Database(spark, url, properties, connections)
        return
    if not is_single_process(spark):
        raise ConfigurationError(
            f"Set {URL_SETTING} to a database that all executors can reach."
        )
    folder = urlparse(
        Folder(spark, new_folder(spark, "database")).make_folder("derby")
    ).path
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", f"{folder}/derby.log"
    )
    log.info("no database is named, so a trial one is made in %s", folder)
    try:
        yield Database(
            spark, f"jdbc:derby:{folder}/mart;create=true", connections=connections
        )
    finally:
        # Derby signals a successful shutdown by raising an exception.
        with suppress(Py4JJavaError):
            Database(spark, f"jdbc:derby:{folder}/mart;shutdown=true").execute([])
