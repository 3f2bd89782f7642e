"""Tests for failure recovery and data retention in tables, result files and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aislewise.runtime.scratch import materialize, scratch_scope, get_checkpoint_folder
from aislewise.runtime.session import run_concurrently
from aislewise.sources import tables
from aislewise.sources.exports import ResultFiles
from aislewise.sources.tables import KeyedTable, TableStore
from tests.support import assert_same_rows, read_output_lines


def get_storage_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def inject_failure(df):
    return df.filter(F.raise_error("lost").isNull())


def test_failed_commit_leaves_all_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), left="id BIGINT", right="id BIGINT")
    store.replace({"left": spark.range(1), "right": spark.range(1)}, note="first")
    snapshot_df = store.read("left")
    with pytest.raises(PySparkException, match="lost"):
        store.replace({"left": spark.range(5), "right": inject_failure(spark.range(5))})
    assert (store.read("left").count(), store.newest_facts()) == (1, {"note": "first"})

    store.replace({"left": spark.range(3), "right": spark.range(3)})
    assert (store.read("left").count(), snapshot_df.count()) == (3, 1)


def test_upserts_are_idempotent_and_order_independent_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LIVE_COMMITS", 3)
    schema = "key STRING, version INT, value STRING"
    table = KeyedTable(spark, str(tmp_path), schema, "key", ["version"])
    newer_rows = [("a", 2, "new"), ("b", 1, None)]
    older_rows = [("a", 1, "old"), ("b", None, "undated")]
    for batch in (newer_rows, [("c", 1, "alone")], newer_rows, older_rows):
        table.upsert(spark.createDataFrame(batch, schema))
    assert [commit.kind for commit in table.store.live_commits()] == [
        "snapshot",
        "addition",
    ]
    assert_same_rows(table.read(), [*newer_rows, ("c", 1, "alone")])


def test_small_upserts_do_not_rewrite_unchanged_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LIVE_COMMITS", 3)
    table = KeyedTable(
        spark, str(tmp_path), "id BIGINT, version INT", "id", ["version"]
    )
    table.replace(spark.range(50_000).withColumn("version", F.lit(0)))
    for version in (1, 2, 3):
        table.upsert(
            spark.range(version, version + 2, numPartitions=1).withColumn(
                "version", F.lit(version)
            )
        )
        assert not table.compact()
    assert [(commit.number, commit.kind) for commit in table.store.live_commits()] == [
        (1, "snapshot"),
        (6, "folded"),
    ]
    assert_same_rows(
        table.read().groupBy("version").count(), [(0, 49_996), (1, 1), (2, 1), (3, 2)]
    )


def test_result_file_is_replaced_atomically(spark, tmp_path):
    result_files = ResultFiles(spark, str(tmp_path))
    recommendations_df = spark.createDataFrame(
        [(1, ["b", "d"]), (2, [])], "user_id BIGINT, products ARRAY<STRING>"
    )
    result_files.write_recommendations(recommendations_df)
    with pytest.raises(PySparkException, match="lost"):
        result_files.write_recommendations(inject_failure(recommendations_df))
    assert sorted(read_output_lines(tmp_path / "recommendations")) == ["1,b,d", "2,"]

    result_files.write_recommendations(recommendations_df.filter("user_id = 2"))
    assert read_output_lines(tmp_path / "recommendations") == ["2,"]
    [superseded_dir] = (tmp_path / "_superseded").iterdir()
    assert len(read_output_lines(superseded_dir)) == 2


def test_previous_pair_exports_are_retained(spark, tmp_path):
    result_files = ResultFiles(spark, str(tmp_path))
    for product_b in ("b", 'say "é"'):
        result_files.write_pairs(
            spark.createDataFrame(
                [("a", product_b)], "product_a STRING, product_b STRING"
            )
        )
    exports = sorted(tmp_path.glob("similars-en-" + "[0-9]" * 14))
    assert [read_output_lines(export) for export in exports] == [["a,b"], ['a,say "é"']]


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    unscoped_dir = get_storage_folder(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_dirs = run_concurrently(
            spark, [lambda: get_storage_folder(materialize(spark.range(3)))] * 2
        )
        assert all(path.exists() for path in scoped_dirs)
    assert not any(path.exists() for path in scoped_dirs)
    assert unscoped_dir.exists()
    assert unscoped_dir.is_relative_to(urlparse(get_checkpoint_folder(spark)).path)


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
