"""Scratch space for intermediate tables, in the shared folder named by `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from orderstar.session import is_local, setting
from orderstar.sources.files import resolve

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to a scratch table and read it back, using the `spark` session if given.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, deleted when the enclosing `scratch_scope` or the application ends."""
    if scope_dir := _scope_folder.get():
        return f"{scope_dir}/{prefix}-{uuid4().hex}"
    return application_path(spark, prefix)


def application_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, deleted when the application ends."""
    app_dir = _create_application_folder(spark.sparkContext, _get_shared_folder(spark))
    return f"{app_dir}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit."""
    scope_dir = scratch_path(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, path = resolve(spark.sparkContext, scope_dir)
        file_system.delete(path, True)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each query's shuffle files when it finishes instead of waiting for garbage collection.

    Use this for steps that each `materialize` their result, since their shuffles are never reused.
    """
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def _get_shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


@cache
def _create_application_folder(context: SparkContext, shared_folder: str) -> str:
    """Create a subdirectory that is unique to this application and deleted on exit."""
    app_dir = f"{shared_folder}/orderstar-{uuid4().hex}"
    file_system, path = resolve(context, app_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return app_dir
