"""Read column statistics from Parquet footers without scanning the data."""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderstar.session import setting

# Spark's error message for a row group without statistics, e.g. when a column is all null in it.
_NO_STATISTICS = "No min/max found"


def get_column_max_values(
    spark: SparkSession, table: str, columns: Sequence[str]
) -> Row:
    """Return the maximum of each of the integer `columns` of a catalog table, or null if none.

    Footer statistics always match the data, whereas a stored high-water mark can be stale after
    an interrupted write. Falls back to scanning the columns if any footer lacks statistics.
    """
    max_exprs = [F.max(column).alias(column) for column in columns]
    try:
        # Aggregate pushdown requires the V2 file source, which catalog tables never use.
        with (
            setting(spark, "spark.sql.sources.useV1SourceList", ""),
            setting(spark, "spark.sql.parquet.aggregatePushdown", "true"),
        ):
            return _read_table_files(spark, table).agg(*max_exprs).first()
    except (Py4JJavaError, PySparkException) as error:
        if _NO_STATISTICS not in str(error):
            raise
        spark.catalog.refreshTable(table)
        return spark.table(table).agg(*max_exprs).first()


def _read_table_files(spark: SparkSession, table: str) -> DataFrame:
    details = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": table}
    ).collect()
    location = {row.col_name: row.data_type for row in details}["Location"]
    return spark.read.schema(spark.table(table).schema).parquet(location)
