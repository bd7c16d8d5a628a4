"""Spark sessions tuned for this library's jobs.

These settings do not affect results, so applications can use their own session instead.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_FAST_PLANNING_CONF = {
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The stages of one star schema load roughly fill the default cache, and streaming reruns them.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_LOCAL_MODE_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "8",
}


def get_spark_submit_session() -> SparkSession:
    """Get or create a session whose master and resources are configured by `spark-submit`."""
    active_session = SparkSession.getActiveSession()
    return (
        active_session
        or SparkSession.builder.config(map=_FAST_PLANNING_CONF).getOrCreate()
    )


def get_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session without the web UI. `settings` override the defaults."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("orderstar")
    return builder.config(
        map={**_FAST_PLANNING_CONF, **_LOCAL_MODE_CONF, **(settings or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
