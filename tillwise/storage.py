"""File system utilities for storage shared by all cluster nodes.

Paths are resolved through the Hadoop FileSystem API, exactly as in Spark's readers and writers.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from threading import Lock
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tillwise.session import session_setting

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps the path of each working table in the innermost `workspace` to its Spark session.
_working_tables: ContextVar[dict[str, SparkSession]] = ContextVar("working_tables")
_move_lock = Lock()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with its scheme and host so that it resolves identically on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_arrow_path(spark: SparkSession, folder: str) -> tuple[FileSystem, str]:
    """Resolve a folder to an Arrow file system and path that Python tasks can read and write."""
    uri = qualify_path(spark, folder).replace("s3a://", "s3://", 1)
    return FileSystem.from_uri(quote(uri, safe="/:@"))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def path_exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_single_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder to an unused path. No-op if another caller has already made the same move."""
    (file_system, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    with _move_lock:
        if file_system.exists(source_path) and not file_system.exists(target_path):
            file_system.mkdirs(target_path.getParent())
            file_system.rename(source_path, target_path)
        if file_system.exists(source_path) or not file_system.exists(target_path):
            raise OSError(f"cannot move {source} to {target}")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-"))
    return context.getCheckpointDir()


def generate_unique_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the shared folder."""
    return f"{shared_folder(spark)}/tillwise-{label}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder under the shared folder, deleted when the application exits."""
    path = generate_unique_path(spark, label)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a unique path for a trial run that does not specify one."""
    if output_dir is None:
        return generate_unique_path(spark, "output")
    if not str(output_dir).strip():
        raise ValueError("output_dir must not be empty")
    return str(output_dir)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a working table in the shared folder and read it back.

    This truncates the lineage and survives executor loss, so upstream shuffle files are cleaned
    up immediately. It also gives the planner the table's actual size, which determines whether a
    later join can broadcast it. The table is written to a unique path and deleted when its
    ``workspace`` or the application exits. It is read back with ``spark``, which defaults to the
    session of ``df``.
    """
    spark = spark or df.sparkSession
    path = generate_unique_path(spark, "work")
    with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
        df.write.parquet(path, compression="zstd")
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    _working_tables.get({})[path] = spark
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each write in this block as soon as it completes."""
    with session_setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        yield


@contextmanager
def workspace() -> Iterator[Callable[..., None]]:
    """Track the working tables created in this block and delete them on exit.

    Yields a function ``keep_only(*results)`` that immediately deletes every tracked table not
    referenced by the results, which is useful at the end of a loop iteration. Tables retained by
    the last call outlive the block and are transferred to the enclosing workspace.
    """
    created_tables: dict[str, SparkSession] = {}
    retained_paths: set[str] = set()

    def delete_unreferenced() -> None:
        for path in created_tables.keys() - retained_paths:
            file_system, hadoop_path = _resolve_hadoop_path(
                created_tables.pop(path), path
            )
            file_system.cancelDeleteOnExit(hadoop_path)
            file_system.delete(hadoop_path, True)

    def keep_only(*results: DataFrame) -> None:
        sources = (
            " ".join(_describe_sources(result) for result in results)
            if created_tables
            else ""
        )
        retained_paths.clear()
        retained_paths.update(
            path for path in created_tables if path.rpartition("/")[2] in sources
        )
        delete_unreferenced()

    token = _working_tables.set(created_tables)
    try:
        yield keep_only
    finally:
        _working_tables.reset(token)
        delete_unreferenced()
        _working_tables.get({}).update(created_tables)


def tidy[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job to delete the working tables that its result does not reference."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with workspace() as keep_only:
            result = job(*args, **kwargs)
            keep_only(result)
            return result

    return wrapper


def _describe_sources(df: DataFrame) -> str:
    """Return a string listing every source path read by ``df`` or its subqueries."""

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    def describe_leaf(leaf) -> str:
        relation = leaf.relation() if leaf.nodeName() == "LogicalRelation" else leaf
        is_file_source = relation.getClass().getSimpleName() == "HadoopFsRelation"
        return (
            relation.location().rootPaths() if is_file_source else relation
        ).toString()

    analyzed_plan = df._jdf.queryExecution().analyzed()
    plans = [analyzed_plan, *to_list(analyzed_plan.subqueriesAll())]
    return " ".join(
        describe_leaf(leaf) for plan in plans for leaf in to_list(plan.collectLeaves())
    )
