"""Tests for versioned folders, stages, catalog tables and keyed table upserts."""

import hashlib
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from claimloom.sources.keyed_table import KeyedTable
from claimloom.sources.stage import Stage
from claimloom.sources.storage import (
    Folder,
    VersionedFolder,
    resolve_output_folder,
    get_shared_folder,
)
from claimloom.sources.warehouse import Warehouse
from tests.support import assert_rows, settings, collect_tuples

FILE_SCHEMA = "file_name string, text string"


def test_output_folder_defaults_to_unique_path_under_checkpoint_dir(spark, tmp_path):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    first, second = (resolve_output_folder(spark, None, "job").path for _ in range(2))
    assert first != second
    assert first.startswith(
        Folder(spark, checkpoint_dir or spark.sparkContext.getCheckpointDir()).path
    )
    assert resolve_output_folder(spark, str(tmp_path), "job").path == f"file:{tmp_path}"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_creates_checkpoint_dir_once_when_unset():
    dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert Path(get_shared_folder(session)).is_dir()
    assert dirs == [None, get_shared_folder(session)]


def test_failed_publish_keeps_previous_version_current(folder):
    versions = VersionedFolder(folder)
    with versions.publish() as first:
        first.touch("content")
    with pytest.raises(RuntimeError), versions.publish() as failed:
        failed.touch("half")
        raise RuntimeError("stopped")
    assert versions.current().path == first.path
    with versions.publish() as third:
        third.touch("content")
    assert (versions.current().path, versions.superseded()) == (
        third.path,
        [first.path],
    )


def test_stage_replace_writes_exact_bytes(spark, tmp_path):
    files = {"1.csv": "a\r\nb", "2.csv": "", "3.csv": "a\r\nb", "é + 100%.txt": "﻿𝔘\n"}
    root = Folder(spark, str(tmp_path / "with blank"))
    Stage.replace(root, spark.createDataFrame([("old.csv", "x")], FILE_SCHEMA))
    Stage.replace(root, spark.createDataFrame(list(files.items()), FILE_SCHEMA))
    expected = [
        (name, len(text.encode()), hashlib.md5(text.encode()).hexdigest())
        for name, text in files.items()
    ]
    assert_rows(Stage.current(root).inventory(), expected)


def test_stage_add_keeps_existing_files_and_supports_subfolders(spark, folder):
    stage = Stage(folder)
    stage.add(
        spark.createDataFrame(
            [("1.csv", "first"), ("members/2.csv", "inner")], FILE_SCHEMA
        )
    )
    stage.add(spark.createDataFrame([("1.csv", "second")], FILE_SCHEMA))
    assert_rows(stage.texts(), [("1.csv", "first")])
    assert_rows((stage / "members").texts(), [("2.csv", "inner")])


def test_small_files_are_packed_into_few_partitions(spark, folder):
    stage = Stage(folder)
    stage.add(
        spark.range(1000).selectExpr("id || '.txt' AS file_name", "'text' AS text")
    )
    partition_ids = collect_tuples(stage.texts().select(spark_partition_id()))
    assert (
        len(partition_ids) == 1000
        and len(set(partition_ids)) <= spark.sparkContext.defaultParallelism
    )


def test_task_retries_do_not_lose_or_duplicate_files(spark, folder):
    def fail_on_first_attempt(batches):
        for i, batch in enumerate(batches):
            if i == 5 and TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield batch

    files_df = spark.range(0, 200, numPartitions=2).selectExpr(
        "id || '.txt' AS file_name", "string(id) AS text"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        stage = Stage.replace(
            folder, files_df.mapInArrow(fail_on_first_attempt, files_df.schema)
        )
    assert_rows(stage.texts(), collect_tuples(files_df))


def test_stage_rejects_path_traversal(spark, folder):
    with pytest.raises(PythonException, match="cannot be the name"):
        Stage(folder).add(spark.createDataFrame([("../escape.csv", "x")], FILE_SCHEMA))


def test_large_file_split_across_partitions_preserves_line_numbers(spark, folder):
    lines = [f"line {n}\rstill" if n % 7 else "" for n in range(1, 3000)]
    stage = Stage(folder)
    stage.add(
        spark.createDataFrame(
            [("large.txt", "\r\n".join(lines)), ("small.txt", "\none\n")], FILE_SCHEMA
        )
    )
    expected = [("large.txt", n, line) for n, line in enumerate(lines, start=1) if line]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        assert_rows(
            stage.lines(whole_file_bytes=100), [*expected, ("small.txt", 2, "one")]
        )


@pytest.mark.parametrize("whole_file_bytes", [1, 1000])
def test_byte_order_mark_is_preserved_in_whole_file_and_split_reads(
    spark, folder, whole_file_bytes
):
    files = [
        ("a.txt", "\ufeffone\r\n\ufefftwo"),
        ("b.txt", "\ufeff\nthree"),
        ("c.txt", "four"),
    ]
    expected = [
        (name, n, line)
        for name, text in files
        for n, line in enumerate(text.splitlines(), start=1)
    ]
    assert_rows(
        Stage.replace(folder, spark.createDataFrame(files, FILE_SCHEMA)).lines(
            whole_file_bytes
        ),
        expected,
    )


def test_replace_table_points_catalog_to_new_data(spark, folder):
    warehouse = Warehouse(folder, "test_replace")
    assert warehouse.replace_table("numbers", spark.range(5)).count() == 5
    assert warehouse.replace_table("numbers", spark.range(4)).count() == 4
    warehouse.replace_table(
        "numbers", spark.range(3).selectExpr("id", "nullif(id % 2, 0) AS odd"), ["odd"]
    )
    assert_rows(spark.table("test_replace.numbers"), [(0, None), (1, 1), (2, None)])


def test_replace_table_rejects_managed_table(spark, folder):
    warehouse = Warehouse(folder, "test_managed")
    spark.range(2).write.saveAsTable("test_managed.precious")
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.replace_table("precious", spark.range(1))
    assert spark.table("test_managed.precious").count() == 2


def test_warehouse_rejects_invalid_sql_identifier(folder):
    with pytest.raises(ValueError, match="plain SQL name"):
        Warehouse(folder, "two words")


def test_keyed_table_merge_keeps_highest_version_per_key(spark, folder):
    schema = StructType.fromDDL("id string, value string, version int")
    table = KeyedTable(folder, schema, ["id"], ["version"])
    table.create(
        spark.createDataFrame(
            [("a", "old", None)] * 2 + [("b", "kept", None)] * 2, schema
        )
    )
    base_files = sorted(
        Path(table.versions.current().path.removeprefix("file:")).glob("base/*")
    )
    for changes in (
        [("a", None, 2), ("c", "new", 1)],
        [("a", "stale", 1)],
        [("c", "new", 1)],
    ):
        table.merge(spark.createDataFrame(changes, schema))
    expected = [
        ("a", None, 2),
        ("b", "kept", None),
        ("b", "kept", None),
        ("c", "new", 1),
    ]
    assert_rows(table.read(), expected)
    assert all(path.exists() for path in base_files)

    table.compact()
    table.merge(spark.createDataFrame([("a", "stale", 1)], schema))
    assert sorted(collect_tuples(table.read()), key=str) == sorted(expected, key=str)
