"""Tests for JDBC loads, using an embedded Derby database in the Spark JVM."""

from __future__ import annotations

import pytest
from ordermart.errors import ConfigurationError
from ordermart.model import SCHEMAS, STAR_TABLES
from ordermart.sources.database import Database, open_database
from tests.comparing import collect_rows


@pytest.fixture
def derby(spark):
    with open_database(spark) as database:
        yield database


def read_star_tables(database: Database) -> dict:
    return {
        name: database.read(name, next(iter(SCHEMAS[name])), 3) for name in STAR_TABLES
    }


def test_load_deduplicates_rows_from_retried_tasks(spark, derby):
    derby.execute(
        ["CREATE TABLE numbers (id BIGINT)", "INSERT INTO numbers VALUES 0, 1"]
    )
    assert derby.fill("numbers", spark.range(3)) == 3
    assert collect_rows(derby.read("numbers", "id", 2)) == [(0,), (1,), (2,)]


def test_rejects_unsupported_jdbc_dialect(spark):
    with pytest.raises(ConfigurationError, match="madeup"):
        Database(spark, "jdbc:madeup:mart")
