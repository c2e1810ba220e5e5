"""Distributed listing, reading and writing of directory trees with many small files.

Spark's built-in file sources index every file in a single process, and skip empty files and names
starting with '_' or '.'. A lake or photo store has too many files to index that way, and its
reports must count the skipped files. Here a tree is a DataFrame with one row per file, keyed by
``file_path`` relative to the root. Tasks only do I/O; content is parsed with Spark expressions.
"""

import math
import os
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwatch.session import (
    checkpoint_table,
    temporary_folder,
    temporary_scratch,
    with_settings,
)
from shelfwatch.sources.storage import StoragePath

ENTRIES_PER_TASK = 50_000
# Cost of opening a folder, expressed as the number of entries that could be listed in that time.
FOLDER_COST_ENTRIES = 50
BYTES_PER_TASK = 128 << 20
# Maximum file content per Python worker batch, unless a single file exceeds it.
BYTES_PER_BATCH = 2 << 20
# Task startup costs about as much as opening a few thousand files on a mounted disk.
FILES_PER_TASK = 20_000
REQUESTS_PER_TASK = 16

_ENTRY_SCHEMA = (
    "file_path STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ, is_folder BOOLEAN"
)
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
        "is_folder": pa.bool_(),
    }
)
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# File systems where a partially written file would be visible to readers.
_IN_PLACE_FILESYSTEMS = ("local", "hdfs")

Batches = Iterator[pa.RecordBatch]


class _Entry(NamedTuple):
    path: str
    size: int | None
    modified_microseconds: int | None
    is_folder: bool


def list_files(
    spark: SparkSession, root: str, max_depth: float = math.inf
) -> DataFrame:
    """List the ``file_path``, ``size_bytes`` and ``modified_at`` of the files under ``root``.

    ``max_depth`` limits the number of folder levels. The result is empty if the root is missing.
    """
    root_folder_df = spark.range(1, numPartitions=1).select(F.lit("").alias("folder"))
    return list_folders(root_folder_df, root, max_depth)


def list_folders(
    folders: DataFrame, root: str, max_depth: float = math.inf
) -> DataFrame:
    """Like :func:`list_files`, but limited to the folders in the single column of ``folders``.

    Each task recurses until its entry budget is spent and returns the unvisited folders, which the
    next pass redistributes across the cluster. The listing is computed eagerly and checkpointed.
    """
    spark = folders.sparkSession
    root_path = StoragePath(spark, root)
    walk = partial(_walk, root_path.qualified(), max_depth, ENTRIES_PER_TASK)
    if not root_path.exists():
        return folders.mapInArrow(walk, _ENTRY_SCHEMA).drop("is_folder").limit(0)
    listings = []
    while True:
        entries = checkpoint_table(folders.mapInArrow(walk, _ENTRY_SCHEMA))
        listings.append(entries.filter(~F.col("is_folder")).drop("is_folder"))
        folders = entries.filter("is_folder").select("file_path")
        if folders.isEmpty():
            return reduce(DataFrame.unionByName, listings)
        folders = folders.repartition(
            4 * spark.sparkContext.defaultParallelism, "file_path"
        )


def num_tasks_for_size(spark: SparkSession, size_bytes: int) -> int:
    """Return the number of tasks needed to process ``size_bytes``, at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(size_bytes / BYTES_PER_TASK)
    )


def _num_tasks_for_files(spark: SparkSession, files: int, size_bytes: int) -> int:
    """Return the task count for the files, rounded up to a multiple of the cores so none idles."""
    cores = spark.sparkContext.defaultParallelism
    return cores * math.ceil(
        max(num_tasks_for_size(spark, size_bytes), files / FILES_PER_TASK) / cores
    )


def read_files(files: DataFrame, root: str, missing_ok: bool = False) -> DataFrame:
    """Add each listed file's bytes as ``content``.

    Files are partitioned evenly regardless of folder, and each task reads them in path order. With
    ``missing_ok``, a missing file gets null content.
    """
    spark = files.sparkSession
    num_files, size_bytes = files.agg(F.count("*"), F.sum("size_bytes")).first()
    schema = files.withColumn("content", F.lit(None).cast("binary")).schema
    read = partial(_read, StoragePath(spark, root).qualified(), missing_ok)
    partitioned = files.repartition(
        _num_tasks_for_files(spark, num_files, size_bytes or 0), "file_path"
    )
    return partitioned.sortWithinPartitions("file_path").mapInArrow(read, schema)


def write_files(files: DataFrame, root: str) -> int:
    """Write each row's ``content`` to its ``file_path`` and return the number of rows."""
    return store_files(files.select("file_path", "content"), root).count()


def store_files(files: DataFrame, root: str, described: bool = False) -> DataFrame:
    """Return ``files`` without ``content``, lazily writing each file as its row is evaluated.

    Each write is atomic, so a retried task just rewrites the same files. With ``described``,
    ``size_bytes`` and ``modified_at`` are added as a listing would report them.
    """
    return _store_files(files, root, described, unseen=False)


@contextmanager
def temporary_tree(files: DataFrame, size_bytes: int) -> Iterator[str]:
    """Yield a temporary folder with each row's ``content`` written to its ``file_path``.

    Tasks write the files and delete them on exit. Rows are range-partitioned and sorted by path to
    reduce contention between tasks on the same folder. ``size_bytes`` is the estimated total size.
    """
    spark = files.sparkSession
    files = files.select("file_path", "content")
    num_tasks = _num_tasks_for_files(spark, files.count(), size_bytes)
    sorted_files = files.repartitionByRange(
        num_tasks, "file_path"
    ).sortWithinPartitions("file_path")
    batch_limit = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BYTES_PER_BATCH)}
    sorted_files = with_settings(sorted_files, batch_limit)
    with temporary_folder(spark, "unpacked") as root:
        try:
            _store_files(sorted_files, root, described=False, unseen=True).count()
            yield root
        finally:
            scheme, _, base = StoragePath(spark, root).qualified().partition(":")
            # Other stores support bulk deletes, but a mounted file system needs one call per file.
            if scheme == "file":
                _traverse_tree(
                    spark, partial(_delete_temp_entries, base, ENTRIES_PER_TASK)
                )


def _traverse_tree(spark: SparkSession, work: Callable[[Batches], Batches]) -> None:
    """Apply ``work`` to the root, then in parallel to the paths it returns, until none remain."""
    paths = spark.range(1, numPartitions=1).select(F.lit("").alias("file_path"))
    with temporary_scratch(spark, "passes"):
        while not (
            pending := checkpoint_table(paths.mapInArrow(work, "file_path STRING"))
        ).isEmpty():
            paths = pending.repartition(
                4 * spark.sparkContext.defaultParallelism, "file_path"
            )


def _store_files(
    files: DataFrame, root: str, described: bool, unseen: bool
) -> DataFrame:
    """Write files lazily. ``unseen`` means no concurrent readers, so new files need no staging."""
    spark = files.sparkSession
    files = files.withColumn("content", F.col("content").cast("binary"))
    write = partial(_store, StoragePath(spark, root).qualified(), described, unseen)
    metadata_fields = StructType.fromDDL(_ENTRY_SCHEMA)[1:3] if described else []
    return files.mapInArrow(
        write, StructType([*files.drop("content").schema, *metadata_fields])
    )


def _open_root(root: str) -> tuple[arrow_fs.FileSystem, str]:
    scheme, _, path = root.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    return arrow_fs.FileSystem.from_uri(f"{scheme}:{quote(path, safe='/:@')}")


def _map_requests(
    fs: arrow_fs.FileSystem, request_fn: Callable, *iterables: Iterable
) -> list:
    """Map ``request_fn`` over ``iterables``, using threads on remote stores to hide latency."""
    if fs.type_name == "local":
        return list(map(request_fn, *iterables))
    with ThreadPoolExecutor(REQUESTS_PER_TASK) as pool:
        return list(pool.map(request_fn, *iterables))


def _iter_entries(fs: arrow_fs.FileSystem, folder: str) -> Iterator[_Entry]:
    """Yield a folder's files and subfolders. Local listings are streamed, as they can be huge."""
    if fs.type_name != "local":
        for info in fs.get_file_info(
            arrow_fs.FileSelector(folder, allow_not_found=True)
        ):
            yield _Entry(
                info.base_name,
                info.size,
                (info.mtime_ns or 0) // 1000,
                not info.is_file,
            )
    elif os.path.exists(folder):
        with os.scandir(folder) as entries:
            for entry in entries:
                # A concurrent writer may rename its staging file before the stat call.
                with suppress(FileNotFoundError):
                    stat = entry.stat()
                    yield _Entry(
                        entry.name,
                        stat.st_size,
                        stat.st_mtime_ns // 1000,
                        entry.is_dir(),
                    )


def _walk(root: str, max_depth: float, budget: int, batches: Batches) -> Batches:
    fs, base = _open_root(root)
    pending_folders: list[str] = []

    def list_folder(folder: str) -> Batches:
        nonlocal budget
        budget -= FOLDER_COST_ENTRIES
        entries = _iter_entries(fs, posixpath.join(base, folder))
        while page := list(islice(entries, ENTRIES_PER_TASK)):
            budget -= len(page)
            files = []
            for entry in page:
                path = posixpath.join(folder, entry.path)
                if not entry.is_folder:
                    files.append(entry._replace(path=path))
                elif path.count("/") < max_depth:
                    pending_folders.append(path)
            yield _to_entry_batch(files)

    for batch in batches:
        for folder in batch.column(0).to_pylist():
            yield from list_folder(folder)
    while pending_folders and budget > 0:
        yield from list_folder(pending_folders.pop())
    yield _to_entry_batch(
        [_Entry(folder, None, None, True) for folder in pending_folders]
    )


def _delete_temp_entries(base: str, share: int, batches: Batches) -> Batches:
    """Recursively delete the contents of a :func:`temporary_tree` without following symlinks.

    Yields the paths deferred to the next pass: folders reached after the task has spent its budget
    of ``share`` entries, and any entries beyond the first ``share`` in a folder.
    """
    budget = share

    def delete_files(paths: list[str]) -> None:
        for path in paths:
            with suppress(FileNotFoundError):
                os.unlink(f"{base}/{path}")

    def delete_files_concurrently(paths: list[str]) -> None:
        """Delete files in threads, since unlinking an already flushed file blocks on disk I/O."""
        num_threads = min(REQUESTS_PER_TASK, math.ceil(len(paths) / REQUESTS_PER_TASK))
        list(
            pool.map(
                delete_files,
                (paths[offset::num_threads] for offset in range(num_threads)),
            )
        )

    def delete_folder(folder: str) -> Iterator[str]:
        nonlocal budget
        files, folders = [], []
        # Another task attempt may have already deleted the folder.
        with suppress(FileNotFoundError), os.scandir(f"{base}/{folder}") as entries:
            for entry in islice(entries, share):
                target_list = folders if entry.is_dir(follow_symlinks=False) else files
                target_list.append(posixpath.join(folder, entry.name))
            yield from (posixpath.join(folder, entry.name) for entry in entries)
        budget -= len(files) + len(folders) * FOLDER_COST_ENTRIES
        delete_files_concurrently(files)
        for path in folders:
            yield from delete_folder(path) if budget > 0 else [path]
        # A folder that other tasks have not emptied yet is left for the final cleanup.
        with suppress(OSError):
            os.rmdir(f"{base}/{folder}")

    def delete_paths(paths: list[str]) -> Iterator[str]:
        files = []
        for path in paths:
            if os.path.isdir(f"{base}/{path}") and not os.path.islink(f"{base}/{path}"):
                yield from delete_folder(path)
            else:
                files.append(path)
        delete_files_concurrently(files)

    with ThreadPoolExecutor(REQUESTS_PER_TASK) as pool:
        pending = (
            path
            for batch in batches
            for path in delete_paths(batch.column(0).to_pylist())
        )
        while page := list(islice(pending, share)):
            yield pa.record_batch([pa.array(page, pa.string())], ["file_path"])


def _to_entry_batch(rows: list[_Entry]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.array(rows, pa.struct(_ENTRY_ARROW_SCHEMA))
    )


def _split_batch_by_size(batch: pa.RecordBatch) -> Batches:
    start = chunk_bytes = 0
    for index, size in enumerate(batch.column("size_bytes").to_pylist()):
        if chunk_bytes and chunk_bytes + size > BYTES_PER_BATCH:
            yield batch.slice(start, index - start)
            start, chunk_bytes = index, 0
        chunk_bytes += size
    yield batch.slice(start)


def _read(root: str, missing_ok: bool, batches: Batches) -> Batches:
    fs, base = _open_root(root)

    def read_file(path: str) -> bytes | None:
        try:
            with fs.open_input_file(f"{base}/{path}") as stream:
                return stream.read()
        except FileNotFoundError:
            if missing_ok:
                return None
            raise

    for batch in batches:
        for chunk in _split_batch_by_size(batch):
            contents = _map_requests(fs, read_file, chunk["file_path"].to_pylist())
            yield chunk.append_column("content", pa.array(contents, pa.binary()))


def _store(root: str, described: bool, unseen: bool, batches: Batches) -> Batches:
    fs, base = _open_root(root)
    needs_staging = fs.type_name in _IN_PLACE_FILESYSTEMS

    def write_file(path: str, content: pa.Buffer) -> None:
        target = f"{base}/{path}"
        if unseen and fs.type_name == "local":
            # If another task attempt already created the file, replace it via a staging file.
            with suppress(FileExistsError), open(target, "xb") as stream:
                stream.write(content)
                return
        write_path = (
            f"{posixpath.dirname(target)}/.{uuid.uuid4().hex}.draft"
            if needs_staging
            else target
        )
        with fs.open_output_stream(write_path, compression=None) as stream:
            stream.write(content)
        if needs_staging:
            fs.move(write_path, target)

    for batch in batches:
        buffers = (content.as_buffer() for content in batch["content"])
        contents = dict(zip(batch["file_path"].to_pylist(), buffers))
        for folder in {posixpath.dirname(path) for path in contents}:
            if ".." in folder.split("/"):
                raise ValueError(f"folder {folder!r} lies outside {root}")
            if needs_staging:
                fs.create_dir(f"{base}/{folder}")
        _map_requests(fs, write_file, contents, contents.values())
        written = batch.drop_columns("content")
        yield _with_file_metadata(fs, base, written) if described else written


def _with_file_metadata(
    fs: arrow_fs.FileSystem, base: str, files: pa.RecordBatch
) -> pa.RecordBatch:
    paths = [f"{base}/{path}" for path in files["file_path"].to_pylist()]
    file_infos = _map_requests(fs, fs.get_file_info, paths)
    metadata = _to_entry_batch(
        [_Entry("", info.size, info.mtime_ns // 1000, False) for info in file_infos]
    )
    for name in ("size_bytes", "modified_at"):
        files = files.append_column(name, metadata[name])
    return files
