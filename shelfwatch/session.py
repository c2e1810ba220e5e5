"""Spark session setup, checkpointing and shared scratch storage for intermediate results."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# An isolated session gets its own class loader on each executor, so it recompiles the generated
# code for every stage, even if other sessions have already run the same stages.
_ARTIFACT_ISOLATION_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}

SESSION_SETTINGS = {
    **_ARTIFACT_ISOLATION_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default, partition discovery launches one listing task per day partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # A run compiles hundreds of stages, and a stream repeats the same ones in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# In local mode, launching a Spark job for partition discovery brings no benefit.
LOCAL_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"}

_scratch_parent_dir: ContextVar[str | None] = ContextVar("scratch_parent", default=None)
_settings_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with adaptive query execution and skew join handling enabled."""
    builder = SparkSession.builder.appName("shelfwatch")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in LOCAL_SETTINGS.items() if is_local(spark) else ():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``Path`` and ``FileSystem`` for a path, which PySpark does not expose."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path, jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory configured in ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint directory. Only a local session may leave both
    unset; it then gets a temporary directory that is deleted when Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfwatch-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    parent_dir = _scratch_parent_dir.get() or f"{get_checkpoint_dir(spark)}/shelfwatch"
    return f"{parent_dir}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a scratch directory and delete it when the context exits."""
    temp_dir = new_scratch_path(spark, purpose)
    path, fs = hadoop_path(spark, temp_dir)
    fs.mkdirs(path)
    try:
        yield temp_dir
    finally:
        fs.delete(path, True)


@contextmanager
def temporary_scratch(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Place scratch paths created in this context under one directory that is deleted on exit."""
    with temporary_folder(spark, purpose) as temp_dir:
        token = _scratch_parent_dir.set(temp_dir)
        try:
            yield temp_dir
        finally:
            _scratch_parent_dir.reset(token)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the data survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_table(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Like :func:`checkpoint`, but as Parquet, for column pruning and accurate join statistics."""
    return _store(rows, new_scratch_path(rows.sparkSession, "rows"), compression)


@contextmanager
def temporary_table(
    rows: DataFrame, compression: str | None = None
) -> Iterator[DataFrame]:
    """Like :func:`checkpoint_table`, but deleted on exit. Other scratch data is left in place."""
    with temporary_folder(rows.sparkSession, "draft") as temp_dir:
        yield _store(rows, f"{temp_dir}/rows", compression)


def materialize_and_cleanup(
    spark: SparkSession, purpose: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch data."""
    output_dir = new_scratch_path(spark, purpose)
    with temporary_scratch(spark, f"{purpose}-steps"):
        return _store(compute(), output_dir)


def _store(
    rows: DataFrame, output_dir: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(output_dir, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of ``spark`` plus ``settings`` that apply only to it."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {
        **spark.conf.getAll,
        **_ARTIFACT_ISOLATION_SETTINGS,
        **settings,
    }.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def with_settings(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind ``rows`` to a new session with ``settings`` applied (see :func:`clone_session`)."""
    spark = rows.sparkSession
    view_name = f"handed_over_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        global_temp_db = spark.conf.get("spark.sql.globalTempDatabase")
        return clone_session(spark, settings).table(f"{global_temp_db}.{view_name}")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings. A lock serializes these contexts across threads."""
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all steps, then returns their results or raises the first error.
    """
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        with_local_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(with_local_properties(copy_context().run), step)
            for step in steps
        ]
    return [future.result() for future in futures]
