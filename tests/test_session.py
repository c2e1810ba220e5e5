"""Tests for the shared checkpoint directory and the Spark session helpers."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfwatch import session
from shelfwatch.session import CHECKPOINT_DIR_CONFIG_KEY, session_settings
from shelfwatch.sources.storage import StoragePath
from tests.building import read_tree


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONFIG_KEY):
        session.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_scratch_deletes_only_its_own_files(spark):
    outer_df = session.checkpoint_table(spark.range(3))
    with session.temporary_scratch(spark, "test") as scratch_dir:
        (inner_df,) = session.run_concurrently(
            spark, lambda: session.checkpoint_table(spark.range(1))
        )
        assert all(Path(scratch_dir).name in file for file in inner_df.inputFiles())
    assert scratch_dir.startswith(session.get_checkpoint_dir(spark))
    assert not StoragePath(spark, scratch_dir).exists()
    assert outer_df.count() == 3


def test_temporary_table_cleanup_preserves_derived_checkpoint(spark):
    with session.temporary_table(spark.range(3)) as temp_df:
        temp_files = temp_df.inputFiles()
        derived_df = session.checkpoint_table(temp_df.filter("id > 0"))
    assert temp_files and not any(
        StoragePath(spark, file).exists() for file in temp_files
    )
    assert derived_df.count() == 2


def test_session_settings_are_restored_after_error(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.openCostInBytes": "1",
    }
    original_settings = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), session_settings(spark, overrides):
        raise ZeroDivisionError
    assert spark.conf.getAll == original_settings


def test_derived_sessions_reuse_codegen_cache(spark):
    metrics = getattr(spark._jvm, "org.apache.spark.metrics.source.CodegenMetrics")

    def run_and_count_compilations():
        df = session.with_settings(
            spark.range(3), {"spark.sql.shuffle.partitions": "2"}
        )
        assert df.select(F.sum(F.col("id") * 7)).first() == (21,)
        return metrics.METRIC_COMPILATION_TIME().getCount()

    assert run_and_count_compilations() == run_and_count_compilations()


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


@pytest.mark.parametrize("renames_over_a_file", [True, False])
def test_replace_text_overwrites_file_without_leaving_temp_files(
    spark, tmp_path, renames_over_a_file
):
    pointer = StoragePath(spark, str(tmp_path / "pointer"))
    if not renames_over_a_file:
        # Simulate HDFS, where a plain rename fails if the destination file exists.
        local_fs = pointer._files.getRawFileSystem()
        delegated_methods = {
            name: getattr(local_fs, name) for name in ("create", "getUri", "getConf")
        }
        stub_fs = SimpleNamespace(rename=lambda *paths: False, **delegated_methods)
        pointer._files = SimpleNamespace(
            getRawFileSystem=lambda: stub_fs, **delegated_methods
        )
    for text in ("first", "ጤና"):
        pointer.replace_text(text)
        assert read_tree(tmp_path) == {"pointer": text.encode()}
