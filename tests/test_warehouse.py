"""Test that warehouse updates are atomic and jobs delete only their own scratch files."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from ordermart import jobs
from ordermart.concurrency import run_concurrently
from ordermart.errors import ConcurrentUpdateError, ConfigurationError
from ordermart.operators.reshape import sum_by
from ordermart.sources import upserts
from ordermart.sources.catalog import register_tables
from ordermart.sources.retention import list_superseded_paths
from ordermart.sources.scratch import Scratch, shared_folder
from ordermart.sources.tables import open_tables
from ordermart.sources.upserts import upsert
from ordermart.sources.warehouse import Warehouse
from tests.comparing import get_input_files, collect_rows


def make_years_df(spark, *years: int | None):
    return spark.createDataFrame(enumerate(years), "id bigint, year int")


def test_tables_are_published_atomically(spark, warehouse):
    with warehouse.update() as draft:
        draft.write_all({"a": spark.range(2), "b": spark.range(3)})
        assert list(warehouse.current()) == []
    assert warehouse.current().rows_written == {"a": 2, "b": 3}
    assert open_tables(spark, warehouse.root)["b"].count() == 3


def test_failed_update_leaves_tables_unchanged(spark, warehouse):
    warehouse.replace("a", spark.range(2))
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('made to fail')) AS id"
    )
    with pytest.raises(Exception, match="made to fail"), warehouse.update() as draft:
        draft.write("a", spark.range(5))
        draft.write("b", failing_df)
    assert {name: df.count() for name, df in warehouse.current().items()} == {"a": 2}


def test_readers_have_snapshot_isolation(spark, warehouse):
    warehouse.replace("a", spark.range(2))
    snapshot = open_tables(spark, warehouse.root)
    warehouse.replace("a", spark.range(5))
    assert (snapshot["a"].count(), warehouse.current()["a"].count()) == (2, 5)


def test_concurrent_update_is_rejected(spark, warehouse):
    stale_draft = warehouse.draft()
    stale_draft.write("a", spark.range(1))
    warehouse.replace("a", spark.range(2))
    with pytest.raises(ConcurrentUpdateError):
        stale_draft.publish()
    assert warehouse.current()["a"].count() == 2


def test_saved_draft_is_scoped_to_run_and_invalidated_by_next_release(spark, warehouse):
    draft = warehouse.draft("night/1")
    draft.write("a", spark.range(1))
    draft.save("night/1")
    assert "a" in warehouse.draft("night/1")
    assert "a" not in warehouse.draft("night/2")
    warehouse.replace("b", spark.range(1))
    assert "a" not in warehouse.draft("night/1")


def test_replace_partitions_does_not_rewrite_other_partitions(spark, warehouse):
    with warehouse.update() as first:
        first.write(
            "a", make_years_df(spark, 2015, 2016, 2017, None), partition_by="year"
        )
    with warehouse.update() as second:
        second.replace_partitions("a", make_years_df(spark, None, None), [2017, None])
    assert collect_rows(second["a"], "year") == [(None,), (None,), (2015,), (2016,)]
    assert get_input_files(second.read("a", [2015, 2016])) == get_input_files(
        first.read("a", [2015, 2016])
    )

    assert list_superseded_paths(warehouse, keep_releases=2) == []
    superseded = [
        Path(path).name for path in list_superseded_paths(warehouse, keep_releases=1)
    ]
    assert superseded == [
        "0000000001.json",
        "year=2017",
        "year=__HIVE_DEFAULT_PARTITION__",
    ]


def test_upserts_do_not_rewrite_files_until_compaction(
    spark, warehouse, scratch, monkeypatch
):
    def upsert_rows(*rows):
        updates = spark.createDataFrame(rows, "id bigint, n bigint")
        with warehouse.update() as draft:
            return upsert(
                draft, "a", updates, "id", lambda df: sum_by(df, ["id"]), scratch
            )

    untouched_id = 5 << 22
    monkeypatch.setattr(upserts, "CHANGES_PER_FOLD", 4)
    upsert_rows((1, 1), (2, 1), (2, 1), (untouched_id, 1))
    untouched_files = get_input_files(warehouse.current().read("a", [5]))
    initial_files = get_input_files(warehouse.current()["a"])
    change = upsert_rows((2, 10), (3, 10))
    assert (collect_rows(change.before), collect_rows(change.after)) == (
        [(2, 2)],
        [(2, 12), (3, 10)],
    )
    assert collect_rows(warehouse.current()["a"], "id", "n") == [
        (1, 1),
        (2, 12),
        (3, 10),
        (untouched_id, 1),
    ]
    assert initial_files < get_input_files(warehouse.current()["a"])

    upsert_rows((1, 5))
    compacted = warehouse.current()
    assert collect_rows(compacted["a"], "id", "n") == [
        (1, 6),
        (2, 12),
        (3, 10),
        (untouched_id, 1),
    ]
    assert list(compacted) == ["a"] and len(compacted.tables["a"].folders) == 2
    assert get_input_files(compacted.read("a", [5])) == untouched_files


def test_warehouse_path_supports_spaces_and_quotes(spark, tmp_path, database):
    warehouse = Warehouse(spark, str(tmp_path / "Ann's mart"))
    warehouse.replace("a", spark.range(3))
    register_tables(warehouse.current(), database, ["a"])
    assert spark.table(f"{database}.a").count() == 3


def test_register_tables_does_not_overwrite_managed_table(spark, warehouse, database):
    spark.sql(f"CREATE DATABASE {database}")
    make_years_df(spark, 2016).write.saveAsTable(f"{database}.a", partitionBy="year")
    with warehouse.update() as draft:
        draft.write("a", make_years_df(spark, 2015), partition_by="year")
    with pytest.raises(ConfigurationError, match="no external table"):
        register_tables(draft, database, ["a"])
    assert collect_rows(spark.table(f"{database}.a")) == [(0, 2016)]


def test_scratch_uses_shared_folder_and_deletes_only_its_own_files(spark):
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    initial_paths = set(shared_dir.iterdir())
    with Scratch(spark) as scratch:
        assert all(
            shared_dir in path.parents
            for path in get_input_files(scratch.keep(spark.range(3)))
        )
    assert set(shared_dir.iterdir()) == initial_paths


def test_job_leaves_only_its_result_in_shared_folder(spark, awkward):
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    initial_paths = set(shared_dir.iterdir())
    result = jobs.diff_export_against_warehouse(spark, awkward)
    assert set(shared_dir.iterdir()) - initial_paths == {
        path.parent for path in get_input_files(result)
    }


def make_mock_cluster_session(conf: dict[str, str]):
    """Return a mock SparkSession for a YARN cluster."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    configured_session = make_mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///checkpoints/"}
    )
    assert shared_folder(configured_session) == "hdfs:///checkpoints"
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        shared_folder(make_mock_cluster_session({}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(1).count) == [2, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
