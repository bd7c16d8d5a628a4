"""Extract candidate PII spans and their features using only native Spark expressions.

Every pattern runs in linear time and constant stack space on any input.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderstar.llm.arrays import let, running_sum

CONTEXT_CHARS = 40


class PatternRecognizer(NamedTuple):
    """A regex `pattern` with a cheaper prefilter, `needs`, that must match whenever `pattern` does.

    `cues` are context words that often precede real PII of this kind.
    """

    pattern: str
    needs: str = "[0-9]"
    cues: str = ""


# Formats treated as PII regardless of context, provided they satisfy `passes_check`.
HIGH_CONFIDENCE_RECOGNIZERS = {
    "email": PatternRecognizer(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    "ip": PatternRecognizer(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": PatternRecognizer(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": PatternRecognizer(r"\+[0-9][\x20().0-9-]+[0-9]", r"\+"),
}

# Ambiguous formats with frequent false positives. They are tuned for recall; matches may overlap.
CANDIDATE_RECOGNIZERS = {
    "mailbox": PatternRecognizer(
        r"(?i)(?<![\w.+-])[\w.+-]{1,64}+(?: ?[\[(]at[\])] ?| at | @ |@)[\w-]{1,63}+"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[a-z]{2,24}+){1,4}+",
        needs=r"@|[\[(](?i:at)[\])]|\b(?i:dot)\b",
        cues="e-?mail|mail|write|contact|reach",
    ),
    "telephone": PatternRecognizer(
        r"(?<![\w+])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)[0-9]{3,5}[ .-]?[0-9]{3,5}(?!\w)",
        cues="phone|tel|telephone|call|mobile|cell|fax|whatsapp|contact|reach",
    ),
    "payment": PatternRecognizer(
        r"\b(?:[0-9]{13,19}|[0-9]{4}(?:[ ./-][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})\b",
        cues="card|visa|mastercard|amex|credit|debit|account",
    ),
    "host": PatternRecognizer(
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?!\w)",
        needs=":",
        cues="ip|ipv6|mac|address|client|host|device",
    ),
    "identity": PatternRecognizer(
        r"\b(?:[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}|[A-Z]{1,2}[0-9]{6,9})\b",
        cues="ssn|social security|passport|tax id|national id|driving licence",
    ),
    "iban": PatternRecognizer(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        cues="iban|bank|account|transfer",
    ),
    "secret": PatternRecognizer(
        r"(?<![\w-])(?=[A-Za-z_-]{0,199}+[0-9])(?=[0-9_-]{0,199}+[A-Za-z])[\w-]{20,200}+(?![\w-])",
        cues="token|key|secret|password|passwd|bearer|auth",
    ),
    "birthday": PatternRecognizer(
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        cues="born|birth|birthday|dob",
    ),
}

# Context words that often precede non-PII numbers and codes.
NON_PII_CUES = (
    "order|invoice|isbn|sku|serial|version|build|commit|sha|checksum|ticket|total|dated"
)
# Units that follow a quantity.
UNITS = "bytes|kg|km|ms|usd|eur|items|views"


def find_matches(text: Column, recognizers: Mapping[str, PatternRecognizer]) -> Column:
    """Return each recognizer's leftmost non-overlapping matches.

    Each match is a struct of `kind`, `start` and `end` in code points, `value`, and the context
    `before` and `after` it. Matches are ordered by recognizer, then by position in the text.
    """

    def extract_matches(
        kind: str, recognizer: PatternRecognizer, prefilter_hits: Column
    ) -> Column:
        values = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0).alias("found")
        gaps = F.split(text, recognizer.pattern).alias("gaps")
        has_match = prefilter_hits[prefilters.index(recognizer.needs)] & text.rlike(
            recognizer.pattern
        )
        return F.when(has_match, F.struct(F.lit(kind).alias("kind"), values, gaps))

    def locate_matches(result: Column) -> Column:
        def build_match(value: Column, index: Column, ends: Column) -> Column:
            return F.struct(
                result.kind.alias("kind"),
                (ends[index + 1] - F.length(value)).alias("start"),
                ends[index + 1].alias("end"),
                value.alias("value"),
                F.right(result.gaps[index], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(result.gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = F.transform(
            result.found, lambda value, i: F.length(result.gaps[i]) + F.length(value)
        )
        return let(
            running_sum(segment_lengths),
            lambda ends: F.transform(
                result.found, lambda value, index: build_match(value, index, ends)
            ),
        )

    prefilters = sorted({recognizer.needs for recognizer in recognizers.values()})
    results_by_kind = let(
        F.array(*(text.rlike(prefilter) for prefilter in prefilters)),
        lambda prefilter_hits: F.array(
            *(extract_matches(*item, prefilter_hits) for item in recognizers.items())
        ),
    )
    return F.flatten(
        F.transform(
            F.filter(results_by_kind, lambda result: result.isNotNull()), locate_matches
        )
    )


def passes_check(match: Column) -> Column:
    """Validate a high-confidence match by octet range, Luhn checksum or digit count, per kind."""
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    digits = _extract_digits(match.value)
    return (
        F.when(match.kind == "ip", match.value.rlike(rf"^(?>{octet}\.){{3}}{octet}$"))
        .when(
            match.kind == "card", F.length(digits).between(13, 19) & passes_luhn(digits)
        )
        .when(match.kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string passes the Luhn checksum used by payment cards."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    weighted_digits = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return (
        F.aggregate(weighted_digits, F.lit(0), lambda total, value: total + value) % 10
        == 0
    )


def features(match: Column) -> Column:
    """Return a numeric array of format and context features for a `CANDIDATE_RECOGNIZERS` match."""
    value = match.value
    digits = _extract_digits(match.value)

    def is_preceded_by(cues: str) -> Column:
        return match.before.rlike(
            rf"(?i)(?<![a-z])(?:{cues})(?![a-z])\W*+(?:\w++\W*+){{0,3}}$"
        )

    def count_occurrences(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    has_kind_cue = F.coalesce(
        *(
            F.when(match.kind == kind, is_preceded_by(rec.cues))
            for kind, rec in CANDIDATE_RECOGNIZERS.items()
        )
    )
    feature_cols = (
        *(match.kind == kind for kind in CANDIDATE_RECOGNIZERS),
        F.length(value),
        F.length(digits),
        *map(
            count_occurrences,
            ("[A-Z]", "[g-zG-Z]", " ", "-", r"\.", ":", "_", r"[\[(]"),
        ),
        F.length(digits).between(13, 19) & digits.rlike("^[3-6]") & passes_luhn(digits),
        value.rlike(r"(?i)\bdot\b"),
        has_kind_cue,
        is_preceded_by(NON_PII_CUES),
        match.before.rlike(r"[=:]\s*[\"']?$"),
        match.before.rlike(r"(?:[/#$]|\w[.,-])$")
        | match.after.rlike(r"^(?:/|[.,-]\w)"),
        match.after.rlike(rf"(?i)^ ?(?:{UNITS})\b"),
    )
    return F.array(*(feature.cast("double") for feature in feature_cols))


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")
