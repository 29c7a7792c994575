"""Tests for temporary storage, publications and stored tables, including partial failures."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from tests.support import collect_sorted_tuples
from tillscore.storage import stored_table
from tillscore.storage.publication import Dataset, Publication, publish
from tillscore.storage.stored_table import StoredTable
from tillscore.storage.versions import VersionedFolder
from tillscore.storage.workspace import materialise, get_shared_folder

MONDAY = date(2024, 3, 4)


def inject_failure(df):
    return df.withColumn("id", raise_error("lost executor").cast("long"))


def test_materialise_writes_to_configured_checkpoint_dir(spark):
    files = materialise(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    out_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        Publication(spark, out_dir)
    publish(
        spark, out_dir, {"a": Dataset(spark.range(1)), "b": Dataset(spark.range(1))}
    )
    updated_df = spark.range(5)
    with pytest.raises(Exception, match="lost executor"):
        publish(
            spark,
            out_dir,
            {"a": Dataset(updated_df), "b": Dataset(inject_failure(updated_df))},
        )
    assert Publication(spark, out_dir).read("a").count() == 1
    assert publish(spark, out_dir, {"a": Dataset(spark.range(2))}).names == ["a"]


def test_append_is_idempotent_per_batch_even_after_failure(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    with pytest.raises(Exception, match="lost executor"):
        table.append(inject_failure(spark.range(2)), "first")
    for batch_id in ("first", "second", "first"):
        table.append(spark.range(2), batch_id)
    assert collect_sorted_tuples(table.read()) == [(0,), (0,), (1,), (1,)]


def test_only_unreferenced_versions_are_superseded(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    folder = VersionedFolder(spark, str(tmp_path))
    for _ in range(2):
        table.append(spark.range(2))
    assert folder.superseded() == []
    table.replace(spark.range(1))
    assert folder.superseded() == [f"{tmp_path}/version=2", f"{tmp_path}/version=1"]


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    schema = "week date, total bigint"
    table = StoredTable(spark, str(tmp_path), schema, partition_by="week")

    def merge_totals(existing_df, updates_df):
        return (
            existing_df.union(updates_df)
            .groupBy("week")
            .agg(F.sum("total").alias("total"))
        )

    table.merge(spark.createDataFrame([(MONDAY, 1), (None, 2)], schema), merge_totals)
    unaffected_files = table.read([MONDAY]).inputFiles()
    table.merge(spark.createDataFrame([(None, 3)], schema), merge_totals)
    assert collect_sorted_tuples(table.read()) == [(None, 5), (MONDAY, 1)]
    assert table.read([MONDAY]).inputFiles() == unaffected_files


def test_partition_listing_matches_partition_values_in_data(spark, tmp_path):
    schema = "week date, total bigint"
    table = StoredTable(spark, str(tmp_path), schema, partition_by="week")
    assert table.partitions() == set()
    table.append(spark.createDataFrame([(MONDAY, 1), (None, 2)], schema))
    assert (
        table.partitions()
        == set(table.partitions_of(table.read()))
        == {"2024-03-04", None}
    )


@pytest.mark.parametrize("partition_by, folders", [(None, 2), ("late", 3)])
def test_repeated_appends_are_compacted_without_data_loss(
    spark, tmp_path, monkeypatch, partition_by, folders
):
    monkeypatch.setattr(stored_table, "_FOLDERS_PER_TIER", 2)
    table = StoredTable(spark, str(tmp_path), "id bigint, late boolean", partition_by)
    for i in range(6):
        batch_df = spark.range(i, i + 1).withColumn("late", lit(i == 2))
        assert collect_sorted_tuples(table.append(batch_df, str(i)), "id") == [(i,)]
    table.append(batch_df, "5")
    assert collect_sorted_tuples(table.read()) == [(i, i == 2) for i in range(6)]
    assert len(table.folders()) == folders
    assert table.batches() == list("012345")
