"""Canonicalization of labels that differ only in case or trailing spaces.

Within a column, values are grouped by their normalized form (`family`). The canonical spelling is
the group's most frequent value after trimming trailing spaces, with ties broken by ascending code
point order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.aggregates import weighted_mode
from orderstar.functions.text import folded
from orderstar.operators.joins import Lookup, join_lookups, join_null_safe
from orderstar.schema import TEXT_COLUMNS
from orderstar.sources.scratch import materialize


def select_canonical_spellings(
    counts: DataFrame, spelling_column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Select the `canonical` spelling of each normalized value (`family`), weighted by `row_count`.

    Nulls form their own group.
    """
    trimmed_counts = counts.groupBy(
        *group_by, F.rtrim(spelling_column).alias("trimmed")
    ).agg(F.sum("row_count").alias("uses"))
    return trimmed_counts.groupBy(*group_by, F.lower("trimmed").alias("family")).agg(
        weighted_mode("trimmed", "uses").alias("canonical")
    )


def build_spelling_map(
    df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Map each normalized value (`spelling`) to its `canonical` spelling, per `column_name`."""
    canonical = select_canonical_spellings(
        _count_spellings(df, columns), "spelling", ["column_name"]
    )
    return canonical.withColumnRenamed("family", "spelling")


def find_spelling_variants(
    df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Return (`column_name`, `spelling`, `canonical`, `row_count`) for each non-canonical value."""
    counts = _count_spellings(df, columns).filter("spelling IS NOT NULL")
    variants = counts.withColumn("family", folded("spelling"))
    canonical = select_canonical_spellings(counts, "spelling", ["column_name"])
    return (
        join_null_safe(variants, canonical, ["column_name", "family"])
        .filter("spelling != canonical")
        .select("column_name", "spelling", "canonical", "row_count")
    )


def apply_spelling_map(
    df: DataFrame, spelling_map: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Replace values listed for their column in the materialized map with their `canonical`."""

    def build_lookup(column: str) -> Lookup:
        mapping = spelling_map.filter(F.col("column_name") == column).select(
            "spelling", "canonical"
        )
        return Lookup(
            mapping.toDF(column, f"_canonical_{column}"),
            [column],
            derived_from=spelling_map,
        )

    joined = join_lookups(df, *map(build_lookup, columns), how="left")
    canonical_exprs = {
        column: F.coalesce(f"_canonical_{column}", column) for column in columns
    }
    return joined.withColumns(canonical_exprs).select(*df.columns)


def canonicalize_text(
    df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Convert `columns` to canonical spellings so they can be compared with plain equality."""
    return apply_spelling_map(
        df, materialize(find_spelling_variants(df, columns)), columns
    )


def _count_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted = df.unpivot([], list(columns), "column_name", "spelling")
    return unpivoted.groupBy("column_name", "spelling").agg(
        F.count("*").alias("row_count")
    )
