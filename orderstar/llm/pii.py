"""Detect and redact PII by scoring candidate spans with gradient-boosted trees.

Valid matches of high-confidence formats are always accepted. For ambiguous formats, recognizers
produce possibly overlapping candidates, which are scored on format and context. Scores are
calibrated into probabilities and compared with a per-kind threshold. The trees are compiled into a
single SQL expression, so detection runs row by row in the JVM without a shuffle.

Null text is treated as empty, and each input row produces one output row.
"""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.llm.arrays import let, running_max
from orderstar.llm.pii_candidates import (
    HIGH_CONFIDENCE_RECOGNIZERS,
    CANDIDATE_RECOGNIZERS,
    features,
    find_matches,
    passes_check,
)
from orderstar.sources.scratch import materialize

KINDS = (*HIGH_CONFIDENCE_RECOGNIZERS, *CANDIDATE_RECOGNIZERS)
# Minimum probability for redacting a candidate; lower for kinds where a leak is more harmful.
THRESHOLDS = dict.fromkeys(CANDIDATE_RECOGNIZERS, 0.85) | {
    "payment": 0.7,
    "identity": 0.7,
    "secret": 0.7,
}

_SPLIT = re.compile(r"If \(feature (\d+) <= (\S+)\)")


class SpanModel(NamedTuple):
    """SQL expression for a candidate's calibrated probability, given its feature array `x`."""

    probability_sql: str


def fit_span_model(
    examples: DataFrame,
    sample_size: int = 20_000,
    num_trees: int = 20,
    max_depth: int = 5,
) -> SpanModel:
    """Train on rows of `text` labelled with all their PII `spans`, an array of (`start`, `end`).

    Up to `sample_size` candidates are sampled by hash. A candidate is positive if a labelled span
    covers at least 80% of it. The trees are trained on 75% of the sample, and the rest is used for
    Platt scaling (Platt, 1999). Use `pii_examples.generate_synthetic_examples` if no labelled data
    is available.
    """
    match = F.col("match")

    def covers_match(span: Column) -> Column:
        overlap = F.least(span.end, match.end) - F.greatest(span.start, match.start)
        return overlap >= 0.8 * (match.end - match.start)

    candidates = examples.select(
        "spans",
        F.explode_outer(find_matches(F.col("text"), CANDIDATE_RECOGNIZERS)).alias(
            "match"
        ),
    ).filter(match.isNotNull())
    label = F.coalesce(F.exists("spans", covers_match), F.lit(False)).cast("double")
    labelled = candidates.select(
        "match", label.alias("label"), F.xxhash64("match").alias("lot")
    )
    labelled = labelled.orderBy("lot").limit(sample_size)
    sample = materialize(
        labelled.select(features(match).alias("x"), "label", "lot")
    ).coalesce(1)
    is_calibration = F.col("lot") % 4 == 0
    if sample.select(is_calibration, "label").distinct().count() < 4:
        raise ValueError(
            "the examples need more candidates, both personal and harmless"
        )

    gbt = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.5,
        minInstancesPerNode=5,
        seed=0,
    )
    gbt_model = gbt.fit(
        sample.filter(~is_calibration).withColumn("features", array_to_vector("x"))
    )
    margin_sql = " + ".join(
        f"{weight!r}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for weight, tree in zip(gbt_model.treeWeights, gbt_model.trees)
    )
    margin_vector = array_to_vector(F.array(F.expr(margin_sql)))
    calibration_set = sample.filter(is_calibration).withColumn(
        "features", margin_vector
    )
    platt = LogisticRegression(regParam=1e-3, maxIter=20).fit(calibration_set)
    log_odds_sql = (
        f"{platt.intercept!r}D + {float(platt.coefficients[0])!r}D * ({margin_sql})"
    )
    return SpanModel(f"1 / (1 + exp(-({log_odds_sql})))")


def find_personal_data(
    docs: DataFrame, model: SpanModel, thresholds: Mapping[str, float] = THRESHOLDS
) -> DataFrame:
    """Add or replace `spans`, an array of (`kind`, `start`, `end`, `probability`) sorted by `start`.

    Offsets are in code points of `text`, and `end` is exclusive. High-confidence spans are always
    kept, with probability 1. A candidate is kept if it meets its kind's threshold and is not nested
    in another span. Among candidates with identical offsets, the most probable is kept. Candidate
    kinds without a threshold are excluded.
    """
    text = F.coalesce("text", F.lit(""))
    threshold_map = F.create_map(
        *(F.lit(item) for kind in KINDS for item in (kind, thresholds.get(kind)))
    )

    def to_sortable_span(match: Column, probability: Column) -> Column:
        return F.struct(
            match.start.alias("start"),
            (-match.end).alias("shortness"),
            (~match.kind.isin(*HIGH_CONFIDENCE_RECOGNIZERS)).alias("is_candidate"),
            (-probability).alias("doubt"),
            match.kind.alias("kind"),
        )

    # Reuse `spans` for intermediate results to avoid overwriting any other column of `docs`.
    featurized = F.transform(
        find_matches(text, CANDIDATE_RECOGNIZERS),
        lambda m: m.withField("x", features(m)),
    )
    probabilities = F.expr(f"transform(spans.x, x -> {model.probability_sql})")
    scored = F.zip_with("spans", probabilities, to_sortable_span)
    accepted = F.filter(
        scored, lambda s: -s.doubt >= F.element_at(threshold_map, s.kind)
    )
    validated = F.filter(find_matches(text, HIGH_CONFIDENCE_RECOGNIZERS), passes_check)
    high_confidence = F.transform(
        validated, lambda match: to_sortable_span(match, F.lit(1.0))
    )
    ordered = F.sort_array(F.concat(high_confidence, accepted))
    return docs.withColumn("spans", featurized).withColumn(
        "spans", let(ordered, _drop_nested_spans)
    )


def redact(
    docs: DataFrame, model: SpanModel, thresholds: Mapping[str, float] = THRESHOLDS
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder. Null text, text without PII and all other
    columns are left unchanged.
    """
    detected = find_personal_data(
        docs.select("text", F.struct("*").alias("row")), model, thresholds
    )
    redacted = let(F.col("spans"), lambda spans: _replace_spans(F.col("text"), spans))
    return detected.select(
        [
            (redacted if name == "text" else F.col("row")[name]).alias(name)
            for name in docs.columns
        ]
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert a Spark regression tree's debug string lines into a nested SQL `if` expression."""
    line = next(lines).strip()
    if not (split := _SPLIT.fullmatch(line)):
        return f"{float(line.removeprefix('Predict:'))!r}D"
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"if(x[{split[1]}] <= {split[2]}D, {left_sql}, {_tree_to_sql(lines)})"


def _drop_nested_spans(ordered: Column) -> Column:
    """Drop candidates that are fully contained in an earlier span of the sorted array."""
    filtered_spans = let(
        running_max(F.transform(ordered, lambda span: -span.shortness)),
        lambda max_ends: F.filter(
            ordered, lambda s, i: ~s.is_candidate | (-s.shortness > max_ends[i])
        ),
    )
    return F.transform(
        filtered_spans,
        lambda span: F.struct(
            span.kind.alias("kind"),
            span.start.alias("start"),
            (-span.shortness).alias("end"),
            (-span.doubt).alias("probability"),
        ),
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    # Slice a character array, because each substring call would rescan the text from the start.
    def build_redacted_text(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(span: Column, index: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            is_disjoint = span.start >= max_ends[index]
            return F.when(
                is_disjoint,
                F.concat(slice_text(max_ends[index], span.start), placeholder),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    redacted = let(
        F.split(text, ""),
        lambda chars: let(
            running_max(spans.end),
            lambda max_ends: build_redacted_text(chars, max_ends),
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
