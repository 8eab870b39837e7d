"""Session helpers: sensible defaults and the shared folder for durable intermediate state."""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Whether Spark removes a query's shuffle files when the query ends, not when it collects garbage.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders of intermediate tables that this process has written and not yet removed.
_written: set[str] = set()
_folder_of: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(master: str = "local[*]", app_name: str = "flowlens",
                  shuffle_partitions: int = 8, extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """A session with adaptive execution, skew-join splitting and UTC time.

    On a cluster, pass the master through spark-submit instead and size
    ``spark.sql.shuffle.partitions`` to the data (about 128-256 MB per shuffle partition).
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for durable state and lineage cuts.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).  On a cluster
    a job that needs durable state fails loudly when neither is set, rather than falling back
    to a machine-local folder; only a ``local`` master gets a fresh temporary folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own temporary folder is shared by every task.
        import tempfile
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers of a local session.

    Zips the package once per session into a new temporary folder and registers it with
    ``addPyFile``.  On a cluster the package is shipped with ``spark-submit --py-files``
    instead, so nothing is done there.
    """
    import os
    import tempfile
    import zipfile

    if getattr(spark, "_flowlens_shipped", False):
        return
    if not spark.sparkContext.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="flowlens-pkg-")
    archive = os.path.join(folder, "flowlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark._flowlens_shipped = True


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the checkpoint root and read it back.

    Used where one job reuses an expensive intermediate: it is computed once, later stages
    start from the stored table rather than from the lineage, and a lost executor costs a
    re-read, not a recomputation.  ``discard`` and ``intermediates`` remove such tables.
    """
    path = run_folder(spark, name)
    _written.add(path)
    df.write.mode("overwrite").parquet(path)
    table = spark.read.parquet(path)
    _folder_of[table] = path
    return table


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as tasks open it, and the path within it."""
    if path.startswith("file:"):  # such names may hold blanks, which no URI may
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))


def new_run_id() -> str:
    """A name for one run's folder; names sort by time."""
    return f"{time.strftime('%Y%m%d%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def switch_to(folder: str, name: str) -> None:
    """Let the small file ``current`` in ``folder`` name what readers should use from now on."""
    system, root = file_system(folder)
    partial = f"{root}/current.{uuid.uuid4().hex}"
    with system.open_output_stream(partial) as file:
        file.write(name.encode())
    system.move(partial, f"{root}/current")


def current(folder: str) -> str | None:
    """What ``switch_to`` named last; None if nothing yet."""
    system, root = file_system(folder)
    if system.get_file_info(f"{root}/current").type == fs.FileType.NotFound:
        return None
    with system.open_input_stream(f"{root}/current") as file:
        return file.read().decode()


def qualified(spark: SparkSession, folder: str) -> str:
    """A folder's full name with its file system, as Spark reports the paths of files in it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(path).toString()


def _remove(spark: SparkSession, path: str) -> None:
    if path in _written:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        _written.discard(path)


def discard(*tables: DataFrame) -> None:
    """Remove tables written by ``stored`` that nothing will read any more."""
    for table in tables:
        if table in _folder_of:
            _remove(table.sparkSession, _folder_of.pop(table))


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Remove every table that ``stored`` writes inside this block, once the block ends.

    The shuffle files of each query in the block are removed as soon as the query ends.  Write the job's result inside the block: what is evaluated later can't read them any more.  The
    block is given a function that keeps the stored table passed to it, and returns it.
    """
    before = set(_written)
    kept: set[str] = set()

    def keep(table: DataFrame) -> DataFrame:
        kept.add(_folder_of[table])
        return table

    cleanup = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield keep
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, cleanup)
        for path in _written - before - kept:
            _remove(spark, path)
