"""Streaming source for the order feed."""

from pyspark.sql import DataFrame, SparkSession

from orderstar.schema import FEED_SCHEMA


def read_feed(
    spark: SparkSession, path: str, max_batch_bytes: int = 16 * 2**30
) -> DataFrame:
    """Stream messages from the Parquet files that arrive under `path`, a directory or glob pattern.

    A backlog is processed in micro-batches of about `max_batch_bytes`, with at least one file each.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(path)
