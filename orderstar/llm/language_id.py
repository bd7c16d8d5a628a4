"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's sample. The phrase
count times the logarithm of the sample length estimates the text's cross entropy. The predicted
language is the one with the lowest estimate.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.llm.suffix_automaton import PADDING, SuffixAutomaton
from orderstar.llm.tasks import as_bytes, sizes_to_offsets, map_texts, text_udf
from orderstar.llm.words import plain_letters
from orderstar.operators.partitioning import repartition_by_hash
from orderstar.sources.scratch import materialize

UNDETERMINED = "und"
# Texts are split into lanes of this size for vectorized parsing. Phrases cannot span lanes.
LANE_BYTES = 256

_LETTER = r"\p{L}"
_PASSAGE_CHARS = 256


class LanguageProfile(NamedTuple):
    """A language's name, the suffix automaton of its sample, and its cost per phrase in bits."""

    name: str
    automaton: SuffixAutomaton
    phrase_bits: float


def fit_languages(
    labeled_docs: DataFrame, sample_passages: int = 256, max_languages: int = 256
) -> list[LanguageProfile]:
    """Fit a profile for each `lang`, ignoring rows with a null `lang` or no letters in `text`.

    Each language uses at most `sample_passages` distinct 256-character passages, sampled by hash
    from any position in at most that many documents. The scan is prefiltered to about twice that
    many documents per language, so a dominant language does not cause skew. Each automaton takes
    about 1 MB by default. Raises `ValueError` if there are more than `max_languages` languages.
    """
    valid_docs = labeled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    )
    valid_docs = valid_docs.select("lang", "doc_id", "text")
    doc_hash = F.xxhash64("doc_id", "text")
    lang_counts = valid_docs.groupBy("lang").agg(
        F.approx_count_distinct(doc_hash).alias("count")
    )
    lang_counts = materialize(lang_counts.limit(max_languages + 1))
    if lang_counts.count() > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    is_candidate = F.pmod(doc_hash, F.col("count")) < 2 * sample_passages
    candidates = (
        valid_docs.join(F.broadcast(lang_counts), "lang")
        .filter(is_candidate)
        .drop("count")
    )
    sampled_docs = _draw(candidates.distinct(), sample_passages)
    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
    passages = sampled_docs.select("lang", F.explode(chunks).alias("text")).distinct()
    passages = _draw(passages.filter(F.col("text").rlike(_LETTER)), sample_passages)
    sample_text = F.array_join(F.array_sort(F.collect_list("text")), " ")
    samples = repartition_by_hash(
        passages.groupBy("lang").agg(sample_text.alias("text")), "lang"
    )

    schema = "lang string, symbol binary, target binary, size long"
    automaton_rows = map_texts(samples, _build_automata, schema).collect()
    return [
        LanguageProfile(
            name,
            SuffixAutomaton(
                np.frombuffer(symbol, np.uint8), np.frombuffer(target, np.int32)
            ),
            # A phrase costs at least as much as one literal byte, even for a very short sample.
            math.log2(size + 256),
        )
        for name, symbol, target, size in sorted(automaton_rows)
    ]


def identify_language(docs: DataFrame, languages: list[LanguageProfile]) -> DataFrame:
    """Add or replace `lang_pred` and `score`, computed from the full `text` without a shuffle.

    The score is the predicted language's softmax probability over the normalized phrase counts.
    Ties are broken by language name. Texts that are null or have no letters get `und` with score
    0, as do all texts if `languages` is empty.
    """
    languages_bc = docs.sparkSession.sparkContext.broadcast(languages)
    predict_udf = text_udf(
        lambda texts: _predict_languages(texts, languages_bc.value),
        "lang string, score double",
    )
    predictions = docs.withColumn("lang_pred", predict_udf("text"))
    return predictions.withColumns(
        {"lang_pred": F.col("lang_pred.lang"), "score": F.col("lang_pred.score")}
    )


def count_phrases(texts: pa.Array, automata: list[SuffixAutomaton]) -> np.ndarray:
    """Return a matrix of phrase counts with one row per automaton and one column per text."""
    data, offsets = as_bytes(texts)
    sizes = np.diff(offsets)
    lane_counts = np.maximum(-(-sizes // LANE_BYTES), 1)
    padding = lane_counts * LANE_BYTES - sizes
    text_mask = np.repeat(
        [True, False] * len(sizes), np.column_stack([sizes, padding]).ravel()
    )
    padded = np.full(len(text_mask), PADDING, np.uint8)
    padded[text_mask] = data
    lanes = np.ascontiguousarray(padded.reshape(-1, LANE_BYTES).T)
    phrases_per_lane = np.array(
        [automaton.count_phrases(lanes) for automaton in automata], np.int64
    )
    return (
        np.add.reduceat(phrases_per_lane, sizes_to_offsets(lane_counts)[:-1], axis=1)
        - padding
    )


def _draw(df: DataFrame, sample_size: int) -> DataFrame:
    window = Window.partitionBy("lang").orderBy(F.xxhash64(*df.columns))
    return df.withColumn("draw", F.row_number().over(window)).filter(
        F.col("draw") <= sample_size
    )


def _build_automata(batch: pa.RecordBatch, texts: pa.Array):
    samples = [sample.encode() for sample in plain_letters(texts).to_pylist()]
    automata = [SuffixAutomaton.of(sample) for sample in samples]
    return {
        "lang": batch["lang"],
        "symbol": [automaton.symbol.tobytes() for automaton in automata],
        "target": [automaton.target.tobytes() for automaton in automata],
        "size": [len(sample) for sample in samples],
    }


def _predict_languages(texts: pa.Array, languages: list[LanguageProfile]) -> pa.Array:
    predictions = pa.repeat(UNDETERMINED, len(texts))
    scores = pa.repeat(0.0, len(texts))
    if languages:
        labels, automata, phrase_bits = zip(*languages)
        phrase_counts = count_phrases(plain_letters(texts), automata)
        costs = phrase_counts * np.array(phrase_bits)[:, None] / max(phrase_bits)
        confidence = 1 / np.exp(costs.min(axis=0) - costs).sum(axis=0)
        has_letter = pc.match_substring_regex(texts, _LETTER)
        predictions = pc.if_else(
            has_letter, pa.array(labels).take(costs.argmin(axis=0)), predictions
        )
        scores = pc.if_else(has_letter, confidence, scores)
    return pa.StructArray.from_arrays([predictions, scores], ["lang", "score"])
