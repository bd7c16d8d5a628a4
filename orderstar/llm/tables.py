"""Readers for the corpus tables in a dataset directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read manual labels for a subset of documents: `doc_id`, `quality` (0/1) and `toxic` (0/1)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings: `vec_id` and `embedding`, an array of floats."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations, one row per turn: `conv_id`, `turn`, `role` and `text`."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def assign_fold(num_folds: int) -> Column:
    """Assign a fold by hashing `doc_id`, so assignments are stable across tables and runs."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
