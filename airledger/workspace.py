"""Shared storage for intermediate results, and Hadoop file system utilities."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FREE_CHECKPOINTS = "spark.cleaner.referenceTracking.cleanCheckpoints"

type Save = Callable[[DataFrame], DataFrame]

# (file system, path) pairs for this process's checkpoints: those created outside any scope, and in the current one.
_persistent_checkpoints: list[tuple[JavaObject, JavaObject]] = []
_scoped_checkpoints = ContextVar("own_checkpoints", default=_persistent_checkpoints)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="airledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """An unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder in shared storage, and delete only that folder on exit."""
    folder = qualify_path(spark, new_folder(spark, purpose))
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Save]:
    """Yield a function that writes a DataFrame to a shared table and reads it back. The tables are deleted on exit.

    A table survives executor loss and gives the planner accurate size statistics. Upstream shuffle files are
    cleaned up as soon as it is written, so a multi-step job only needs enough disk space for its largest step.
    """
    with scratch_folder(spark, purpose) as folder:

        def save(rows: DataFrame) -> DataFrame:
            path = f"{folder}/{uuid.uuid4().hex}"
            with session_option(rows.sparkSession, _FREE_SHUFFLES, "true"):
                rows.write.parquet(path)
            return rows.sparkSession.read.schema(rows.schema).parquet(path)

        yield save


@contextmanager
def session_option(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark option, restoring its previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and store the result in a reliable checkpoint that survives executor loss.

    The checkpoint is deleted when Spark finds that no plan references it, or at the latest when
    the process or the enclosing :func:`short_lived_checkpoints` block exits.
    """
    spark = rows.sparkSession
    get_shared_folder(spark)
    spark.sparkContext._conf.setIfMissing(_FREE_CHECKPOINTS, "true")
    checkpointed_df = rows.checkpoint()
    _scoped_checkpoints.get().append(
        resolve_hadoop_path(
            spark, checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
    )
    return checkpointed_df


def materialize_concurrently(
    first: DataFrame, second: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """:func:`materialize` two independent DataFrames concurrently, so each uses task slots the other leaves idle."""
    get_shared_folder(first.sparkSession)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            copy_context().run,
            inheritable_thread_target(first.sparkSession)(materialize),
            first,
        )
        checkpointed_df = materialize(second)
        return future.result(), checkpointed_df


@contextmanager
def short_lived_checkpoints() -> Iterator[None]:
    """Delete the checkpoints created in this block on exit. Use for steps that write all their results to tables."""
    checkpoints = []
    token = _scoped_checkpoints.set(checkpoints)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        _remove_checkpoints(checkpoints)


def _remove_checkpoints(made: list[tuple[JavaObject, JavaObject]]) -> None:
    """Delete checkpoints on a best-effort basis, so cleanup errors neither fail a job nor mask its original error."""
    with suppress(Py4JError, ConnectionError):
        for file_system, hadoop_path in made:
            file_system.delete(hadoop_path, True)


atexit.register(_remove_checkpoints, _persistent_checkpoints)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file at ``path``, or of all files under it."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, so it resolves identically in every process."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    if not paths:
        return []
    # Fetch all paths from the JVM as a single string, "{a,b}", to avoid two Py4J calls per name.
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
    return sorted(f",{listing}".split(f",{paths[0].getParent()}/")[1:])
