"""Aggregate facts by dimension labels."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.operators.joins import fits_broadcast
from orderstar.schema import FACT_COLUMNS, REVENUE_TYPE
from orderstar.sources.scratch import materialize
from orderstar.star.model import Star


class AdditiveMeasure(NamedTuple):
    """SQL expressions that compute a measure of `column` from detail or pre-aggregated facts."""

    column: str | None
    from_facts: str
    from_summary: str


ADDITIVE_MEASURES = {
    "total_orders": AdditiveMeasure(None, "count(*)", "coalesce(sum(total_orders), 0)"),
    "total_revenue": AdditiveMeasure(
        "price_inr", "sum(price_inr)", f"cast(sum(total_revenue) AS {REVENUE_TYPE})"
    ),
    "priced_orders": AdditiveMeasure(
        "price_inr", "count(price_inr)", "sum(priced_orders)"
    ),
    "rating_sum": AdditiveMeasure("rating", "sum(rating)", "sum(rating_sum)"),
    "rated_orders": AdditiveMeasure("rating", "count(rating)", "sum(rated_orders)"),
}


def aggregate_by(star: Star, labels: Sequence[str], **measures: Column) -> DataFrame:
    """Group the facts by `labels` and compute `measures` for each group.

    A label is a fact or dimension column; null values form their own group. Facts with no match
    in a joined dimension are dropped. Measures must be additive (counts or sums).

    Small dimensions use a broadcast join. Large ones are joined after pre-aggregating the facts
    by id, which avoids both shuffling the fact table and skew from hot keys.
    """
    facts, large_dimensions = star.facts, {}
    group_keys = [label for label in labels if label in FACT_COLUMNS]
    for id_column, members in star.label_tables(labels).items():
        if fits_broadcast(members):
            facts = facts.join(F.broadcast(members), id_column)
            group_keys += [label for label in members.columns if label != id_column]
        else:
            large_dimensions[id_column] = members

    totals = facts.groupBy(*dict.fromkeys([*group_keys, *large_dimensions])).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    if not large_dimensions:
        return totals.select(*labels, *measures)
    dtypes = dict(totals.dtypes)
    for id_column, members in large_dimensions.items():
        totals = totals.join(members, id_column)
    return totals.groupBy(*labels).agg(
        *(F.sum(name).cast(dtypes[name]).alias(name) for name in measures)
    )


def sum_measures_by(star: Star, labels: Sequence[str], *names: str) -> DataFrame:
    """Aggregate the named `ADDITIVE_MEASURES` by `labels`. The facts may be pre-aggregated."""
    is_preaggregated = "total_orders" in star.facts.columns

    def build_expr(measure: AdditiveMeasure) -> Column:
        return F.expr(measure.from_summary if is_preaggregated else measure.from_facts)

    return aggregate_by(
        star, labels, **{name: build_expr(ADDITIVE_MEASURES[name]) for name in names}
    )


def preaggregate_facts(
    star: Star, keys: Sequence[str], sum_columns: Sequence[str]
) -> Star:
    """Return a star with facts pre-aggregated by `keys` into counts and sums of `sum_columns`.

    `sum_measures_by` calls that need only these columns can then avoid scanning the fact table.
    """
    names = (
        name
        for name, measure in ADDITIVE_MEASURES.items()
        if measure.column in (None, *sum_columns)
    )
    return star.with_tables(
        fact_orders=materialize(sum_measures_by(star, keys, *names))
    )


def count_orders_by(star: Star, *labels: str) -> DataFrame:
    """Return `total_orders` grouped by `labels`."""
    return sum_measures_by(star, labels, "total_orders")


def sum_revenue_by(star: Star, *labels: str) -> DataFrame:
    """Return `total_revenue` grouped by `labels`; null for groups where no order has a price."""
    return sum_measures_by(star, labels, "total_revenue")
