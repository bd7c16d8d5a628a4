"""Text normalization expressions. Label comparisons ignore only case and trailing spaces."""

import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.schema import TEXT_COLUMNS

# Maps each accented letter in the Latin Unicode blocks to its NFD base letter.
_UNACCENTED_LETTERS = {
    letter: decomposed[0]
    for letter in map(chr, [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)])
    if (decomposed := unicodedata.normalize("NFD", letter)) != letter
}


def folded(text: Column | str) -> Column:
    """Normalize `text` for comparison by lowercasing and trimming trailing spaces (U+0020)."""
    return F.lower(F.rtrim(text))


def normalize_text(df: DataFrame, columns: Iterable[str] = TEXT_COLUMNS) -> DataFrame:
    """Lowercase each of `columns` and trim its trailing spaces."""
    return df.withColumns({column: folded(column) for column in columns})


def normalized_columns(columns: Iterable[str]) -> list[Column]:
    """Return the given order columns with text normalized and column names preserved."""
    return [
        folded(name).alias(name) if name in TEXT_COLUMNS else F.col(name)
        for name in columns
    ]


def is_blank(text: Column | str) -> Column:
    """Return true if `text` is empty or only spaces; false for null, tabs and no-break spaces."""
    return F.rtrim(text).eqNullSafe("")


def without_accents(text: Column | str) -> Column:
    """Strip accents from Latin letters, handling precomposed characters and combining marks."""
    plain = F.translate(
        text, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    return F.regexp_replace(plain, r"\p{InCombiningDiacriticalMarks}", "")


def words(text: Column | str) -> Column:
    """Tokenize `text` into an array of alphanumeric words in any Unicode script."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}][\p{L}\p{N}\p{M}]*"), 0)
