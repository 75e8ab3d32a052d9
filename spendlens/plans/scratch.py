"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from spendlens.sources import filesystem

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"

Arguments = ParamSpec("Arguments")

_lock = threading.Lock()
_materialized_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_dirs_to_clean: ContextVar[list[str] | None] = ContextVar(
    "folders_to_tidy", default=None
)


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the session's scratch directory, which must be accessible to all executors.

    It may be left unset only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SCRATCH_DIR_SETTING, None)
    with _lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = configured_dir or _get_local_temp_dir(sc.master)
            sc.setCheckpointDir(checkpoint_dir)
    return configured_dir or sc.getCheckpointDir()


def _get_local_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {SCRATCH_DIR_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="spendlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the scratch directory."""
    return _register_for_cleanup(
        f"{get_scratch_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )


def _register_for_cleanup(directory: str) -> str:
    if (created_dirs := _dirs_to_clean.get()) is not None:
        created_dirs.append(directory)
    return directory


def _delete_dir(spark: SparkSession, directory: str) -> None:
    fs, path = filesystem.resolve(spark, directory)
    fs.delete(path, True)


@contextmanager
def tidied(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories and checkpoints created within this block.

    DataFrames are evaluated lazily and read from those directories, so consume them inside the block.
    """
    created_dirs: list[str] = []
    token = _dirs_to_clean.set(created_dirs)
    try:
        yield
    finally:
        _dirs_to_clean.reset(token)
        for directory in created_dirs:
            _delete_dir(spark, directory)


def self_tidying(
    build: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a function to delete any scratch directories it created that its result does not depend on."""

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        created_dirs: list[str] = []
        token = _dirs_to_clean.set(created_dirs)
        try:
            result = build(*args, **kwargs)
            sources = " ".join(_source_paths(result)) if created_dirs else ""
            for directory in [
                directory
                for directory in created_dirs
                if directory.rpartition("/")[2] not in sources
            ]:
                _delete_dir(result.sparkSession, directory)
                created_dirs.remove(directory)
            return result
        finally:
            _dirs_to_clean.reset(token)
            for directory in created_dirs:
                _register_for_cleanup(directory)

    return wrapper


def _source_paths(df: DataFrame) -> Iterator[str]:
    """Yield the file source and checkpoint paths that ``df`` reads from."""
    as_java = df.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    plan = df._jdf.queryExecution().analyzed()
    for subplan in [plan, *as_java(plan.subqueriesAll()).toArray()]:
        for leaf in as_java(subplan.collectLeaves()).toArray():
            node_name = leaf.nodeName()
            if node_name == "LogicalRDD":
                yield leaf.rdd().getCheckpointFile().toString()
            elif (
                node_name == "LogicalRelation"
                and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
            ):
                yield leaf.relation().location().rootPaths().mkString(" ")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, avoiding recomputation and giving the planner their true size."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _materialized_dirs[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by :func:`materialize`. Other DataFrames are ignored."""
    for table in tables:
        if (directory := _materialized_dirs.pop(table, None)) is not None:
            _delete_dir(table.sparkSession, directory)


def replace_materialized(old_table: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as the new version of a table, then release ``old_table``."""
    new_table = materialize(rows)
    release(old_table)
    return new_table


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint, preserving partitioning and ordering."""
    get_scratch_dir(rows.sparkSession)
    checkpointed = rows.checkpoint()
    _register_for_cleanup(
        checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return checkpointed
