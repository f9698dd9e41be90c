from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyard import Database, Field, Model, TableSpec, open_tables
from tallyard.schema import KEY, SALES
from tallyard.sources import database as database_module
from tallyard.sources.scratch import allocate_scratch_folder
from tallyard.sources.tables import create_views
from tests.support import make_df, collect_sorted


def test_written_rows_are_invisible_until_committed(spark, target):
    database = Database(spark, target).publish({"a": make_df(spark, n=[1])})
    uncommitted_files = database.write("a", make_df(spark, n=[2]))
    assert collect_sorted(Database(spark, target)["a"]) == [(1,)]
    database.commit({"a": uncommitted_files}, {"note": 5})
    reopened = open_tables(spark, target)
    assert (collect_sorted(reopened["a"]), reopened.notes) == ([(2,)], {"note": 5})


def test_failed_write_leaves_all_tables_unchanged(spark, target):
    database = Database(spark, target).publish(
        {"a": make_df(spark, n=[1]), "b": make_df(spark, n=[1])}
    )
    failing_df = spark.range(1).select(F.raise_error("lost").cast("bigint").alias("n"))
    with pytest.raises(PySparkException):
        database.publish({"a": make_df(spark, n=[2]), "b": failing_df})
    assert [collect_sorted(df) for df in Database(spark, target).values()] == [
        [(1,)],
        [(1,)],
    ]


def test_stale_writer_cannot_overwrite_concurrent_commit(spark, target):
    first_writer = Database(spark, target)
    second_writer = Database(spark, target)
    first_writer.commit({}, {"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.commit({}, {"by": "second"})
    assert Database(spark, target).notes == {"by": "first"}


def test_latest_version_loads_without_older_manifests_and_ignores_drafts(spark, target):
    database = Database(spark, target)
    for version in range(1, 12):
        database.commit({}, {"version": version})
        assert Database(spark, target).notes == {"version": version}
    manifest_dir = Path(target) / "manifests" / "published"
    (manifest_dir / "0000000001.json").unlink()
    (manifest_dir / "0000000012.json.abc.draft").write_text('{"tables"')
    assert Database(spark, target).notes == {"version": 11}


def test_replaced_folders_are_listed_as_unused_but_not_deleted(spark, target):
    database = Database(spark, target).publish(
        {"a": make_df(spark, n=[1]), "b": make_df(spark, n=[1])}
    )
    stale_paths = [
        path for table in database.files.values() for path in database.paths(table)
    ]
    (Path(target) / "mine.txt").write_text("kept")
    database.publish(
        {"a": make_df(spark, n=[2], year=[2024])}, {"a": "year"}, drop_others=True
    )
    assert list(Database(spark, target)) == ["a"]
    assert database.unused_folders() == stale_paths
    assert all(Path(path).exists() for path in [*stale_paths, f"{target}/mine.txt"])


def test_partitions_are_overwritten_individually_and_allow_null_values(spark, target):
    database = Database(spark, target)
    initial_files = database.write(
        "t", make_df(spark, year=[2023, 2024, None], n=[1, 2, 3]), "year"
    )
    new_files = database.write("t", make_df(spark, year=[2024], n=[4]), "year")
    assert collect_sorted(database.read(initial_files.only([None]))) == [(None, 3)]
    assert collect_sorted(
        database.read(initial_files.without([None, 2024]) + new_files)
    ) == [(2023, 1), (2024, 4)]
    database.commit({"t": initial_files.without([2024]) + new_files})
    assert database.unused_folders() == database.paths(initial_files.only([2024]))


def test_small_appends_are_compacted(spark, target, monkeypatch):
    monkeypatch.setattr(database_module, "MAX_SMALL_FOLDERS", 3)
    database = Database(spark, target)
    for n in range(5):
        database.commit({"t": database.append("t", make_df(spark, n=[n]))})
    assert len(database.files["t"].folders) == 2
    assert collect_sorted(database["t"]) == [(n,) for n in range(5)]


def test_upsert_results_are_consistent_before_and_after_compaction(
    spark, target, monkeypatch
):
    def upsert(ids: list[int], ages: list[int]) -> list[tuple]:
        database = Database(spark, target)
        database.commit(
            {"t": database.upsert("t", make_df(spark, id=ids, age=ages), "id", ["age"])}
        )
        return collect_sorted(Database(spark, target)["t"])

    base_snapshot = Database(spark, target).publish(
        {"t": make_df(spark, id=[1, 2, 3], age=[5, 5, None])}
    )
    assert upsert([1, 2, 4], [6, 4, 1]) == [(1, 6), (2, 5), (3, None), (4, 1)]
    assert upsert([1, 3], [2, 0]) == [(1, 6), (2, 5), (3, 0), (4, 1)]
    assert (
        Database(spark, target).files["t"].folders == base_snapshot.files["t"].folders
    )
    assert base_snapshot.unused_folders() == []

    monkeypatch.setattr(database_module, "SMALL_BYTES", 0)
    assert upsert([4], [2]) == [(1, 6), (2, 5), (3, 0), (4, 2)]
    assert Database(spark, target).files["t"].recent == {}


def test_tables_can_be_queried_as_views(spark, target):
    Database(spark, target).publish({"numbers": make_df(spark, n=[1, 2])})
    create_views(spark, target)
    assert spark.sql("SELECT sum(n) FROM numbers").first()[0] == 3


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert allocate_scratch_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="other", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        allocate_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "x")


def test_model_levels_are_in_topological_order():
    levels = [[spec.name for spec in level] for level in SALES.levels()]
    assert levels == [
        ["office", "category"],
        ["employee", "product"],
        ["client"],
        ["sales_order", "payment"],
        ["order_line"],
    ]


def test_model_rejects_foreign_key_to_undeclared_table():
    with pytest.raises(ValueError, match="undeclared shelf"):
        Model(
            TableSpec(
                "book", (Field("id", KEY), Field("shelf_id", KEY, parent="shelf"))
            )
        )
