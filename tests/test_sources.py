"""Tests for table stores, scratch directories, declared schemas and connectors."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, floor, lit, raise_error

from siloscope.session import run_concurrently, overriding
from siloscope.sources import connectors
from siloscope.sources.files import HadoopFileSystem
from siloscope.sources.schemas import column_types
from siloscope.sources.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
)
from siloscope.sources.store import (
    GRACE_SECONDS_SETTING,
    TableStore,
    append,
    replace,
    replace_partitions,
)
from siloscope.sources.tables import SchemaMismatchError, InputTables
from tests.support import (
    START,
    make_arrow_table,
    collect_as_dicts,
    make_dataframe,
    make_log_record,
    values,
)


def make_partitioned_range(spark, *bounds):
    return spark.range(*bounds).coalesce(1).withColumn("part", floor(col("id") / 10))


def test_replaces_only_specified_partitions(spark, store):
    store.commit(replace("numbers", make_partitioned_range(spark, -10, 20), "part"))
    original_folders = set(store.folders("numbers"))
    store.commit(
        replace_partitions(
            "numbers", make_partitioned_range(spark, 5, 7), "part", {0, 1}
        )
    )
    assert values(store.read("numbers"), "id") == [*range(-10, 0), 5, 6]
    assert values(store.read("numbers", {0}), "id", "part") == [(5, 0), (6, 0)]
    assert len(original_folders & set(store.folders("numbers"))) == 1
    assert store.unused_folders() == sorted(
        f"{store.root}/{folder}"
        for folder in original_folders - set(store.folders("numbers"))
    )
    assert all(Path(folder).exists() for folder in store.unused_folders())


def test_writer_deletes_only_its_own_replaced_folders(spark, store):
    store.commit(replace("numbers", make_partitioned_range(spark, 5), "part"))
    original_folders = store.folders("numbers")
    second_writer = TableStore(spark, store.root)
    with overriding(spark, {GRACE_SECONDS_SETTING: "0"}):
        second_writer.commit(
            replace("numbers", make_partitioned_range(spark, 20), "part")
        )
        second_writer.commit(
            replace_partitions("numbers", make_partitioned_range(spark, 0), "part", {0})
        )
    assert values(second_writer.read("numbers"), "id") == list(range(10, 20))
    assert second_writer.unused_folders() == [
        f"{store.root}/{folder}" for folder in original_folders
    ]


def test_empty_table_preserves_schema(spark, store):
    store.commit(replace("numbers", make_partitioned_range(spark, 0), "part"))
    assert store.read("numbers").dtypes == [("id", "bigint"), ("part", "bigint")]
    assert store.read("numbers").isEmpty()


def test_failed_write_leaves_tables_and_progress_unchanged(spark, store):
    store.commit(
        replace("first", make_partitioned_range(spark, 1)), progress={"cursor": 1}
    )
    failing_df = make_partitioned_range(spark, 1).withColumn(
        "id", raise_error("lost").cast("bigint")
    )
    with pytest.raises(PySparkException):
        store.commit(
            replace("first", make_partitioned_range(spark, 5)),
            replace("second", failing_df),
            progress={"cursor": 2},
        )
    reopened = TableStore(spark, store.root)
    assert (reopened.tables, reopened.progress, reopened.read("first").count()) == (
        ["first"],
        {"cursor": 1},
        1,
    )


def test_failed_verification_aborts_commit(spark, store):
    def verify(staged_tables):
        raise ValueError(f"saw {staged_tables['numbers'].count()}")

    with pytest.raises(ValueError, match="saw 3"):
        store.commit(
            replace("numbers", make_partitioned_range(spark, 3)), verify=verify
        )
    assert TableStore(spark, store.root).version == 0


def test_concurrent_writer_cannot_overwrite_commit(spark, store):
    concurrent_writer = TableStore(spark, store.root)
    store.commit(progress={"writer": "first"})
    with pytest.raises(FileExistsError):
        concurrent_writer.commit(progress={"writer": "second"})
    assert TableStore(spark, store.root).progress == {"writer": "first"}


def test_compaction_merges_folders_and_preserves_rows(spark, store):
    for bounds in [(0, 15), (15, 20)]:
        store.commit(
            append("divided", make_partitioned_range(spark, *bounds), "part"),
            append("whole", make_partitioned_range(spark, *bounds)),
        )
    unchanged_folder = store.folders("divided")[0]
    store.compact()
    assert [len(store.folders(table)) for table in store.tables] == [2, 1]
    assert unchanged_folder in store.folders("divided")
    assert all(
        values(store.read(table), "id") == list(range(20)) for table in store.tables
    )


def test_input_tables_can_read_from_upstream_store(spark, tables, store):
    store.commit(
        replace(
            "devices",
            make_dataframe(spark, "devices", [{"device_id": "a"}]).withColumn(
                "extra", lit(1)
            ),
        )
    )
    devices_df = InputTables(spark, tables.folder, {"devices": store.root})["devices"]
    assert (devices_df.columns, devices_df.count()) == (
        list(column_types("devices")),
        1,
    )


def test_rejects_table_with_schema_mismatch(tables):
    silos = (
        make_arrow_table("silos", [])
        .drop_columns("grain")
        .append_column("colour", pyarrow.array([], "string"))
    )
    pyarrow.parquet.write_table(silos, f"{tables.folder}/silos.parquet")
    with pytest.raises(
        SchemaMismatchError,
        match="grain is absent, expected string; colour is string, expected absent",
    ):
        tables.checked("silos")


def test_materialize_writes_to_checkpoint_dir(spark):
    first_file, *_ = materialize(spark.range(3)).inputFiles()
    assert get_checkpoint_dir(spark).removeprefix("file:") in first_file


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped_folder = scratch_folder(spark)
    with scratch_scope():
        scoped_folders = run_concurrently(spark, scratch_folder, [spark, spark])
    fs = HadoopFileSystem(spark, unscoped_folder)
    assert [
        fs.exists(folder)
        for folder in (unscoped_folder, *scoped_folders, scratch_folder(spark))
    ] == [True, False, False, True]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_checkpoint_dir_never_falls_back_to_local_filesystem(master):
    def make_fake_session(default_fs, **conf):
        java_context = SimpleNamespace(
            hadoopConfiguration=lambda: {"fs.defaultFS": default_fs}
        )
        spark_context = SimpleNamespace(
            master=master, getCheckpointDir=lambda: None, _jsc=java_context
        )
        return SimpleNamespace(sparkContext=spark_context, conf=conf)

    assert (
        get_checkpoint_dir(
            make_fake_session("file:///", **{CHECKPOINT_DIR_SETTING: "hdfs:/shared"})
        )
        == "hdfs:/shared"
    )
    assert (
        get_checkpoint_dir(make_fake_session("hdfs://names:8020"))
        == "hdfs://names:8020/tmp"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(make_fake_session("file:///"))


def test_log_records_round_trip_through_kafka_schema(spark):
    log_df = make_dataframe(
        spark,
        "envelope_log",
        [{**make_log_record(4, "{}", partition=2), "record_key": b"a"}],
    )
    kafka_metadata = {
        "topic": lit("envelopes"),
        "partition": lit(2),
        "offset": lit(4),
        "timestamp": lit(START),
    }
    assert collect_as_dicts(
        connectors.from_kafka_records(
            connectors.to_kafka_records(log_df).withColumns(kafka_metadata)
        )
    ) == collect_as_dicts(log_df)


def test_database_rows_are_conformed_to_declared_schema(spark):
    source_df = spark.sql(
        "SELECT now() AS issued_at, 1 AS command_id, 'a' AS device_id, 'ping' AS command, 0 AS extra"
    )
    assert connectors.conform_to_schema(source_df, "commands").dtypes == list(
        column_types("commands").items()
    )
