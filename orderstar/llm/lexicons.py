"""Mine words and stems that are predictive of a document class, and count them in texts.

A term is either a lowercase word or a stem, which is a prefix of a longer word followed by `*`.
Stems generalize to word forms that do not appear in the labeled data.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.tasks import map_texts
from orderstar.llm.words import EncodedWords, plain_letters, split_words

STEM_LENGTHS = range(3, 8)
STEM_MARKER = "*"
# Minimum log-likelihood ratio against the base rate. Stems match by chance far more often.
MIN_WORD_SCORE = 6.0
MIN_STEM_SCORE = 12.0


class TermCounts(NamedTuple):
    """Sparse document-term matrix in coordinate (COO) format.

    Term `terms[i]` occurs `counts[i]` times in text `texts[i]`. `lengths` holds the word count of
    each text.
    """

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    def total(self, term_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of term counts for each text."""
        return np.bincount(
            self.texts, self.counts * term_weights[self.terms], len(self.lengths)
        )


def count_terms(texts: pa.Array, terms: Sequence[str]) -> TermCounts:
    """Count the distinct `terms` in each text. A word matches itself and its longest listed stem."""
    words = _split_normalized_words(texts)
    vocab = words.vocabulary
    lexicon = pa.array(terms, words.vocabulary.type)

    def lookup_stem_ids(length: int) -> pa.Array:
        stem = pc.utf8_replace_slice(vocab, length, 2**31 - 1, STEM_MARKER)
        return pc.if_else(
            pc.greater(pc.utf8_length(vocab), length), pc.index_in(stem, lexicon), None
        )

    term_ids = pc.index_in(vocab, lexicon), pc.coalesce(
        *map(lookup_stem_ids, reversed(STEM_LENGTHS))
    )
    return _build_term_counts(
        words, np.array([ids.fill_null(-1) for ids in term_ids], np.int64), len(terms)
    )


def mine_lexicon(labeled_docs: DataFrame, max_terms: int) -> list[str]:
    """Return up to `max_terms` terms in `text` that predict a high `label` (0 to 1), best first.

    Each word is counted once per text, so repeated lines do not inflate its score. A term's
    precision must be at least halfway between the base rate and 1. Returns an empty list if the
    input has only one class.
    """

    def count_words_by_class(batch: pa.RecordBatch, texts: pa.Array):
        words = _split_normalized_words(texts)
        vocab_size = len(words.vocabulary)
        matches = _build_term_counts(words, np.arange(vocab_size)[None], vocab_size)
        labels = batch["label"].to_numpy()[matches.texts]
        return {
            "word": words.vocabulary,
            "yes": np.bincount(matches.terms, labels, vocab_size),
            "no": np.bincount(matches.terms, 1 - labels, vocab_size),
        }

    sum_exprs = [F.sum(col_name).alias(col_name) for col_name in ("yes", "no")]
    batch_counts = map_texts(
        labeled_docs.select("text", "label"),
        count_words_by_class,
        "word string, yes double, no double",
    )
    word_counts = batch_counts.filter("word != ''").groupBy("word").agg(*sum_exprs)
    stems = (
        F.when(
            F.length("word") > length,
            F.concat(F.left("word", F.lit(length)), F.lit(STEM_MARKER)),
        )
        for length in STEM_LENGTHS
    )
    term_expr = F.explode(F.array_compact(F.array("word", *stems)))
    term_counts = (
        word_counts.withColumn("term", term_expr).groupBy("term").agg(*sum_exprs)
    )

    # Round so that floating-point summation order cannot change the ranking.
    pos, neg = (F.round(col_name, 3) + 1e-9 for col_name in ("yes", "no"))
    precision = pos / (pos + neg)
    base_rate = word_counts.agg(
        F.round((F.sum("yes") + 1) / (F.sum("yes") + F.sum("no") + 2), 12)
    ).scalar()
    score = pos * F.log(precision / base_rate) + neg * F.log(
        neg / (pos + neg) / (1 - base_rate)
    )
    min_score = F.when(F.col("term").endswith(STEM_MARKER), MIN_STEM_SCORE).otherwise(
        MIN_WORD_SCORE
    )
    candidates = term_counts.withColumn("evidence", score).filter(
        precision >= (1 + base_rate) / 2
    )
    ranked = candidates.filter(F.col("evidence") >= min_score).orderBy(
        F.desc("evidence"), F.desc("term")
    )
    return _drop_nested_stems([row.term for row in ranked.take(max_terms)])


def _drop_nested_stems(terms: list[str]) -> list[str]:
    """Drop each stem that is a prefix or an extension of a previously selected stem."""
    selected_terms, seen_stems = [], []
    for term in terms:
        if term.endswith(STEM_MARKER):
            stem = term.removesuffix(STEM_MARKER)
            if any(
                stem.startswith(other) or other.startswith(stem) for other in seen_stems
            ):
                continue
            seen_stems.append(stem)
        selected_terms.append(term)
    return selected_terms


def _split_normalized_words(texts: pa.Array) -> EncodedWords:
    words = split_words(plain_letters(texts))
    normalized_vocab = pc.replace_substring_regex(
        words.vocabulary, r"[^\p{L}\p{M}]+", ""
    )
    return words._replace(vocabulary=normalized_vocab)


def _build_term_counts(
    words: EncodedWords, term_ids: np.ndarray, num_terms: int
) -> TermCounts:
    """Count terms per text. Each row of `term_ids` maps vocabulary words to a term id or -1."""
    positions = np.flatnonzero((term_ids >= 0).any(axis=0)[words.codes])
    text_ids = np.searchsorted(words.bounds, positions, side="right") - 1
    terms = term_ids[:, words.codes[positions]]
    pairs, counts = np.unique(
        (text_ids * num_terms + terms)[terms >= 0], return_counts=True
    )
    return TermCounts(
        *np.divmod(pairs, max(num_terms, 1)), counts, np.diff(words.bounds)
    )
