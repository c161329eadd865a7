"""Tests for stored tables and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import rand

from dockscore import StoredTable
from dockscore.operators.ranges import build_key_range_filter
from dockscore.sources.scratch import ScratchSpace, materialize, get_shared_folder
from tests.compare import get_final_plan
from tests.interruptions import stopped_before_publishing


def ids(df):
    return sorted(row.id for row in df.collect())


def test_uncommitted_write_is_not_visible(spark, tmp_path):
    table_path = str(tmp_path / "numbers")
    with stopped_before_publishing("numbers"):
        StoredTable(spark, table_path).replace(spark.range(9))
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, table_path).read()

    StoredTable(spark, table_path).replace(spark.range(2))
    with stopped_before_publishing("numbers", version=2):
        StoredTable(spark, table_path).upsert(spark.range(5, 7), spark.range(1))
    assert ids(StoredTable(spark, table_path).read()) == [0, 1]


def test_readers_have_snapshot_isolation(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    snapshot_df = table.replace(spark.range(2))
    assert ids(table.replace(spark.range(5, 6))) == [5]
    assert ids(snapshot_df) == [0, 1]


def test_upsert_writes_only_new_rows_and_deleted_keys(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "a folder with 100% blanks"))
    table.replace(spark.range(4000).repartition(16))
    existing_files = set(tmp_path.rglob("*.parquet"))
    table.upsert(
        spark.range(3990, 4010),
        stale=spark.range(0, 4000, 40).union(spark.range(3990, 4000)),
    )
    assert ids(table.read()) == [i for i in range(4010) if i % 40 or i == 4000]
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(tmp_path.rglob("*.parquet")) - existing_files
        )
        == 20 + 110
    )


def test_repeated_upserts_leave_few_data_dirs_and_compaction_leaves_one(
    spark, tmp_path
):
    def get_active_dirs():
        return {
            file.split("/")[-2]
            for file in StoredTable(spark, str(tmp_path)).read().inputFiles()
        }

    table = StoredTable(spark, str(tmp_path), order_by="id")
    expected = set(range(100))
    table.replace(spark.range(100))
    for i in range(18):
        added, removed = range(i * 7, i * 7 + 2), range(i * 5, i * 7 + 2)
        table.upsert(
            *[
                spark.range(id_range.start, id_range.stop, 1, 1)
                for id_range in (added, removed)
            ]
        )
        expected = expected - set(removed) | set(added)
    assert (
        ids(table.read()),
        len(get_active_dirs()),
        StoredTable(spark, str(tmp_path)).version,
    ) == (sorted(expected), 5, 19)
    superseded_dirs = {Path(path).name for path in table.compact()}
    assert (
        ids(table.read()) == sorted(expected)
        and len(get_active_dirs()) == 1
        and len(superseded_dirs - get_active_dirs()) == 21
    )


def test_fold_aggregates_rows_when_writes_are_merged(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), fold=lambda df: df.agg(F.sum("id").alias("id"))
    )
    for i in range(9):
        table.append(spark.range(i, i + 1, 1, 1))
    assert ids(table.read()) == [8, 28]


@pytest.mark.parametrize("key", ["id", "concat('PMS', 1000000 + id)"])
def test_outlier_key_does_not_widen_lookup_range(spark, tmp_path, key):
    table = StoredTable(spark, str(tmp_path), order_by="key")
    df = table.replace(
        spark.range(200_000).selectExpr("id", f"IF(id = 5, NULL, {key}) AS key")
    )
    lookup_keys_df = materialize(
        df.filter("id IN (5, 17) OR (id > 197000 AND id % 2 = 0)").select("key")
    )
    assert ids(table.look_up(lookup_keys_df)) == [5, 17, *range(197_002, 200_000, 2)]
    assert table.read(build_key_range_filter(lookup_keys_df, "key")).count() < 3010
    assert "PushedFilters: [Or(" in get_final_plan(table.look_up(lookup_keys_df))


def test_upsert_handles_null_keys_and_partitions(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), "part string, id int")

    table = StoredTable(spark, str(tmp_path), partition_by="part")
    table.replace(
        make_df((None, 1), ("a b:%", 2), ("a b:%", 3), ("007", 4)).coalesce(1)
    )
    table.upsert(make_df(("007", 5)), stale=make_df((None, 1), ("a b:%", 2)))
    assert sorted(table.read().collect()) == [("007", 4), ("007", 5), ("a b:%", 3)]


def test_second_concurrent_writer_fails(spark, tmp_path):
    first_writer = StoredTable(spark, str(tmp_path))
    second_writer = StoredTable(spark, str(tmp_path))
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(3))
    assert ids(StoredTable(spark, str(tmp_path)).read()) == [0]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3).withColumn("draw", rand()))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_release_deletes_only_its_own_older_tables(spark):
    unrelated_df = materialize(spark.range(1))
    scratch = ScratchSpace(spark)
    older_df = scratch.keep(spark.range(2))
    newer_df = scratch.keep(spark.range(3))
    scratch.release(keep_last=1)
    assert not Path(older_df.inputFiles()[0].removeprefix("file://")).exists()
    assert (ids(unrelated_df), ids(newer_df)) == ([0], [0, 1, 2])


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
