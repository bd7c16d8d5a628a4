"""Convert between flat orders and fact rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.rules import has_null_key, measures_in_range, cast_measures
from orderstar.functions.text import normalize_text
from orderstar.operators.joins import (
    JoinType,
    Lookup,
    join_lookups,
    prefilter_by_batch_keys,
)
from orderstar.operators.numbering import add_sequential_ids
from orderstar.schema import (
    CATEGORY,
    DATE,
    DIMENSIONS,
    DISH,
    FACT_COLUMNS,
    LOCATION,
    ORDER_COLUMNS,
    RESTAURANT,
    TEXT_COLUMNS,
    Dimension,
)
from orderstar.star.model import Star

# All fact columns except the primary key.
FACT_CONTENT_COLUMNS = FACT_COLUMNS[1:]

# Only the last two may need a shuffle. By then, rows carry ids instead of text for the others.
_DIMENSIONS_BY_SIZE = (DATE, CATEGORY, LOCATION, RESTAURANT, DISH)


def build_facts(orders: DataFrame, dimensions: Star) -> DataFrame:
    """Build one fact per distinct order that `lookup_fact_keys` would keep, with ids from 1.

    Deduplication runs after the surrogate key lookup, which greatly reduces the shuffle size, and
    before rounding the measures, which could make distinct orders look like duplicates.
    If the dimensions include order counts, `orders` is scanned once regardless of their size.
    """
    deduplicated = (
        _with_member_ids(orders, dimensions).select(*FACT_CONTENT_COLUMNS).distinct()
    )
    return add_sequential_ids(deduplicated.withColumns(cast_measures()), "order_id")


def lookup_fact_keys(orders: DataFrame, star: Star) -> DataFrame:
    """Replace the natural keys of `orders` with the star's surrogate keys and round the measures.

    Labels are matched after normalization, using the smallest id if several members match. Orders
    with a null or unmatched key or an overflowing measure are dropped. Extra columns, such as an
    id, are passed through.
    """
    passthrough_columns = [
        column for column in orders.columns if column not in ORDER_COLUMNS
    ]
    with_ids = _with_member_ids(orders, star)
    return with_ids.withColumns(cast_measures()).select(
        *passthrough_columns, *FACT_CONTENT_COLUMNS
    )


def remap_facts_to_canonical_ids(star: Star) -> DataFrame:
    """Remap foreign keys from duplicate members to the ids that `lookup_fact_keys` would assign."""

    def build_remap_lookup(dimension: Dimension) -> Lookup:
        id_column = dimension.id_column
        canonical_column = f"first_{dimension.id_column}"
        members = star.folded_keys(dimension)
        id_lookup = _build_canonical_id_lookup(members, dimension, canonical_column)
        duplicates = join_lookups(members, id_lookup).filter(
            f"{id_column} != {canonical_column}"
        )
        return Lookup(
            duplicates.select(id_column, canonical_column),
            [id_column],
            derived_from=members,
        )

    canonical_ids = {
        dimension.id_column: F.coalesce(
            f"first_{dimension.id_column}", dimension.id_column
        )
        for dimension in DIMENSIONS
    }
    joined = join_lookups(star.facts, *map(build_remap_lookup, DIMENSIONS), how="left")
    return joined.withColumns(canonical_ids).select(*FACT_COLUMNS)


def flat_orders(star: Star) -> DataFrame:
    """Denormalize the facts by left-joining dates and labels. Null or unmatched keys give nulls."""
    lookups = (
        Lookup(star.natural_keys(dimension), [dimension.id_column])
        for dimension in reversed(_DIMENSIONS_BY_SIZE)
    )
    return join_lookups(star.facts, *lookups, how="left").select(
        "order_id", *ORDER_COLUMNS
    )


def join_dimension_labels(
    star: Star, *labels: str, how: JoinType = "inner"
) -> DataFrame:
    """Join the dimension columns `labels` to the facts. Only a left join keeps unmatched facts."""
    lookups = (
        Lookup(members, [key]) for key, members in star.label_tables(labels).items()
    )
    return join_lookups(star.facts, *lookups, how=how)


def _with_member_ids(orders: DataFrame, star: Star) -> DataFrame:
    # fillna only marks the columns non-nullable, so Spark does not renormalize for null checks.
    orders = normalize_text(
        orders.filter(measures_in_range() & ~has_null_key())
    ).fillna("", TEXT_COLUMNS)

    def build_id_lookup(dimension: Dimension) -> Lookup:
        members = prefilter_by_batch_keys(
            star.folded_keys(dimension), orders, dimension.natural_key
        )
        id_lookup = _build_canonical_id_lookup(members, dimension, dimension.id_column)
        return id_lookup._replace(key_counts=star.key_counts(dimension))

    return join_lookups(orders, *map(build_id_lookup, _DIMENSIONS_BY_SIZE))


def _build_canonical_id_lookup(
    members: DataFrame, dimension: Dimension, alias: str
) -> Lookup:
    """Build a lookup from each natural key in `members` to its smallest id, named `alias`."""
    min_ids = members.groupBy(*dimension.natural_key).agg(
        F.min(dimension.id_column).alias(alias)
    )
    return Lookup(min_ids, dimension.natural_key)
