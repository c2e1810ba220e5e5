"""Test driver and task resource usage on large directory trees. File contents are synthetic."""

import os
import threading
import tracemalloc
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa

from shelfwatch import session
from shelfwatch.sources import dataset, file_tree
from tests.building import read_tree, write_dataset, write_tree


def test_tasks_delete_extracted_files_without_following_symlinks(
    spark, tmp_path, monkeypatch
):
    original_hadoop_path = session.hadoop_path
    files_left_for_driver = {}

    def hadoop_path_with_delete_spy(spark, folder):
        path, fs = original_hadoop_path(spark, folder)

        def delete(*args):
            files_left_for_driver[folder] = read_tree(folder)
            fs.delete(*args)

        return path, SimpleNamespace(mkdirs=fs.mkdirs, delete=delete)

    monkeypatch.setattr(session, "hadoop_path", hadoop_path_with_delete_spy)
    monkeypatch.setattr(file_tree, "ENTRIES_PER_TASK", 3)
    files = {
        f"{folder}{n}.jpg": b"x" * n for folder in ("", "a/", "b/_c/") for n in range(7)
    }
    rows = [{"image_path": path, "content": content} for path, content in files.items()]
    dataset_dir = write_dataset(tmp_path / "given", {"image_files": rows * 2})
    external_dir = write_tree(tmp_path / "outside", {"kept.jpg": b"x"})
    with dataset.extract_temp_photos(spark, dataset_dir) as root:
        assert read_tree(root) == files
        Path(root, "link").symlink_to(external_dir)
    assert files_left_for_driver[root] == {} and not Path(root).exists()
    assert read_tree(external_dir) == {"kept.jpg": b"x"}


def test_partial_file_from_failed_task_is_rewritten(tmp_path):
    root = write_tree(tmp_path, {"a/begun": b"ha"})
    batch = pa.record_batch(
        {"file_path": ["a/begun", "a/new"], "content": [b"half", b"new"]}
    )
    list(file_tree._store(f"file:{root}", False, True, [batch]))
    assert read_tree(root) == {"a/begun": b"half", "a/new": b"new"}


def test_small_files_are_read_in_order_with_one_task_per_core(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    files_df = spark.range(3000 * cores).selectExpr(
        "id % 7 || '/' || id file_path", "9L size_bytes"
    )
    contents_df = file_tree.read_files(files_df, str(tmp_path), missing_ok=True)
    rows = contents_df.selectExpr("spark_partition_id() task", "file_path").collect()
    assert len(rows) == 3000 * cores and rows == sorted(rows)
    assert len({row.task for row in rows}) == cores


def test_task_deletes_files_concurrently(tmp_path, monkeypatch):
    root = write_tree(tmp_path / "root", {f"a/{i}": b"x" for i in range(32)})
    original_unlink = os.unlink
    barrier = threading.Barrier(2, timeout=10)

    def blocking_unlink(path):
        barrier.wait()
        original_unlink(path)

    with monkeypatch.context() as patch:
        patch.setattr(os, "unlink", blocking_unlink)
        remaining = list(
            file_tree._delete_temp_entries(
                root, 1000, [pa.record_batch({"file_path": [""]})]
            )
        )
    assert remaining == [] and not Path(root).exists()


def test_read_batch_size_is_bounded(tmp_path):
    files = {f"day/{i}.json": bytes([i]) * (256 << 10) for i in range(40)}
    listing_batch = pa.record_batch(
        {"file_path": list(files), "size_bytes": [256 << 10] * 40}
    )
    batches = list(
        file_tree._read(f"file:{write_tree(tmp_path, files)}", False, [listing_batch])
    )
    assert max(batch.nbytes for batch in batches) < 4 << 20
    assert pa.Table.from_batches(batches)["content"].to_pylist() == list(files.values())


def test_extraction_batch_size_is_bounded(spark, tmp_path, monkeypatch):
    original_store = file_tree._store
    file_count = 32 * spark.sparkContext.defaultParallelism

    def check_batch_size(batch):
        if batch.nbytes > 4 << 20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def store_with_size_check(*args):
        return original_store(*args[:-1], map(check_batch_size, args[-1]))

    monkeypatch.setattr(file_tree, "_store", store_with_size_check)
    rows = [
        {"file_path": f"day/{n}.json", "content": " " * (256 << 10)}
        for n in range(file_count)
    ]
    with dataset.extract_temp_lake(
        spark, write_dataset(tmp_path, {"lake_files": rows})
    ) as root:
        assert [file.stat().st_size for file in Path(root).glob("day/*")] == [
            256 << 10
        ] * file_count


def test_files_are_written_without_copying_the_batch(tmp_path):
    files = {f"day/{i}.json": bytes([i]) * (256 << 10) for i in range(40)}
    batch = pa.record_batch({"file_path": list(files), "content": list(files.values())})
    tracemalloc.start()
    try:
        list(file_tree._store(f"file:{tmp_path}", False, False, [batch]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < batch.nbytes / 10 and read_tree(tmp_path) == files
