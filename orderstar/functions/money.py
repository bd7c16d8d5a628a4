"""Formatting and banding of rupee amounts."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# The inclusive bounds of the three middle price ranges of the standard report.
STANDARD_RANGES = ((100, 199), (200, 299), (300, 399))


def format_amount(amount: Column, unit: str) -> Column:
    """Format an amount as a string such as "1,234.50 INR", preserving nulls.

    The amount is rounded half-up first, because `format_number` alone rounds half to even.
    """
    return F.concat(F.format_number(F.round(amount, 2), 2), F.lit(f" {unit}"))


def standard_price_range(price: Column) -> Column:
    """Return the price range label used in the standard report.

    "500+" is a catch-all: it also covers 399.01 to 499.99, fractional prices between two ranges
    and null prices. `price_band` has no such gaps.
    """
    label = F.when(price < 100, "Under 100")
    for low, high in STANDARD_RANGES:
        label = label.when(price.between(low, high), f"{low} - {high}")
    return label.otherwise("500+")


def price_band_names(edges: Sequence[int]) -> list[str]:
    """Return the `price_band` labels in ascending price order."""
    if not edges or any(low >= high for low, high in pairwise(edges)):
        raise ValueError(f"edges must be one or more ascending prices, not {edges!r}")
    return [f"under_{edges[0]}", *(f"from_{edge}" for edge in edges)]


def price_band(price: Column, edges: Sequence[int]) -> Column:
    """Bucket prices into contiguous half-open bands [edge, next edge), preserving nulls."""
    *lower_bands, top_band = price_band_names(edges)
    label = F.when(price >= edges[-1], top_band)
    for edge, band in zip(edges, lower_bands):
        label = label.when(price < edge, band)
    return label
