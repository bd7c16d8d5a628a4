"""Toxicity scoring with weak supervision.

1. Labeling functions vote on documents, using built-in English word lists and patterns as well as
   lexicons in any language mined from the available manual labels.
2. A generative label model learns each labeling function's accuracy, and the correlations between
   them, from the votes on the whole corpus.
3. A linear classifier is trained on the posterior labels of a sample. It also learns terms that no
   labeling function covers, and it is the only model used to score the corpus.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.llm.label_model import LabelModel, fit_label_model, logistic
from orderstar.llm.lexicons import STEM_MARKER, count_terms, mine_lexicon
from orderstar.llm.tasks import sizes_to_offsets, map_texts, text_udf
from orderstar.sources.scratch import materialize

THRESHOLD = 0.5

# Common abusive English words, keyed by labeling function.
WORD_LISTS = {
    "insults": "idiot idiots moron morons imbecile cretin loser losers jerk fool clown dumbass",
    "contempt": "stupid dumb pathetic worthless disgusting vile scum trash filth vermin",
    "profanity": "fuck fucking shit bullshit bitch bastard asshole dickhead cunt wanker",
}
# Regexes for abusive English phrases and writing styles, keyed by labeling function.
PATTERNS = {
    "personal_attack": r"(?i)you(?:'re| are)(?: such)?(?: an?)? (?:idiot|moron|loser|stupid|joke)",
    "hostility": r"(?i)shut up|go to hell|i hate you|nobody likes you|kill your?self|kill you",
    "masked_profanity": r"(?i)f[*#@]ck|f\*\*k|sh[*!1]t|b[*!1]tch|a[*$]{2}hole",
    "shouting": r"(?:[A-Z]{3,} ){3}[A-Z]+!",
}
# Mined words and mined stems are each split round-robin across this many labeling functions.
NUM_MINED_LABELING_FUNCTIONS = 5


class LabelingFunctions:
    """A set of labeling functions, each of which either labels a text toxic or abstains."""

    def __init__(self, mined_terms: list[str]):
        stems = [term for term in mined_terms if term.endswith(STEM_MARKER)]
        words = [term for term in mined_terms if not term.endswith(STEM_MARKER)]
        lexicons = {name: word_list.split() for name, word_list in WORD_LISTS.items()}
        for i in range(NUM_MINED_LABELING_FUNCTIONS):
            lexicons[f"mined_words_{i}"] = words[i::NUM_MINED_LABELING_FUNCTIONS]
            lexicons[f"mined_stems_{i}"] = stems[i::NUM_MINED_LABELING_FUNCTIONS]
        self.terms = sorted(set().union(*lexicons.values()))
        self.names = [*lexicons, "dense_words", "dense_stems", *PATTERNS]
        self._members = [np.isin(self.terms, lexicon) for lexicon in lexicons.values()]

    def ballots(self, texts: pa.Array) -> np.ndarray:
        """Return a bitmask per text, where bit `i` is the vote of labeling function `names[i]`."""
        hits = count_terms(texts, self.terms)
        is_stem = np.char.endswith(self.terms, STEM_MARKER)
        density_threshold = np.maximum(2, hits.lengths / 200)
        votes = [
            *(hits.total(term_mask) > 0 for term_mask in self._members),
            *(
                hits.total(term_mask) >= density_threshold
                for term_mask in (~is_stem, is_stem)
            ),
            *(
                np.asarray(pc.match_substring_regex(texts, regex))
                for regex in PATTERNS.values()
            ),
        ]
        return (1 << np.arange(len(votes))) @ np.array(votes)

    def votes(self, bitmasks: np.ndarray) -> np.ndarray:
        """Unpack `bitmasks` into a 0/1 vote matrix with one column per labeling function."""
        return (bitmasks[:, None] >> np.arange(len(self.names))) & 1


class ToxicityModel(NamedTuple):
    """The classifier's `terms` and `weights`, plus its weak supervision sources for inspection."""

    terms: list[str]
    weights: np.ndarray
    voters: LabelingFunctions
    label_model: LabelModel


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    lexicon_size: int = 2_000,
) -> ToxicityModel:
    """Fit a toxicity model on the `text` of all `docs` and any `labels` (`doc_id`, `toxic`).

    The lexicons and the classifier are fitted on at most `sample_size` labeled documents and as
    many others, sampled by hash; votes are counted over every document. Duplicate texts count
    once. Null labels are ignored, and conflicting labels resolve to toxic. Without any training
    signal, every text scores low.
    """
    gold = labels.filter("toxic IS NOT NULL").groupBy("doc_id")
    gold = gold.agg(F.max(F.col("toxic").cast("double")).alias("label"))
    corpus = docs.select("doc_id", "text").join(
        _sample_ids(gold, sample_size), "doc_id", "left"
    )
    ids = _sample_ids(
        docs.select("doc_id", F.lit(True).alias("drawn")).distinct(), sample_size
    )
    sampled_docs = corpus.join(ids, "doc_id", "left").filter(
        "drawn OR label IS NOT NULL"
    )
    deduplicated = sampled_docs.groupBy("doc_id", "label").agg(
        F.min("text").alias("text")
    )
    sample = materialize(
        deduplicated.groupBy("text").agg(F.max("label").alias("label"))
    )

    lfs = LabelingFunctions(
        mine_lexicon(sample.filter("label IS NOT NULL"), lexicon_size)
    )
    label_model = _train_label_model(corpus, lfs)
    posterior_udf = text_udf(
        lambda texts: pa.array(label_model.posterior(lfs.votes(lfs.ballots(texts)))),
        "double",
    )
    training = materialize(
        sample.withColumn("label", F.coalesce("label", posterior_udf("text")))
    )
    terms = sorted({*mine_lexicon(training, lexicon_size), *lfs.terms})
    return ToxicityModel(terms, _fit_classifier(training, terms), lfs, label_model)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that the full text is toxic. Null is scored as an empty string."""
    terms, weights = model.terms, model.weights

    def score(texts: pa.Array) -> pa.Array:
        rows, columns, values = _extract_features(texts, terms)
        return pa.array(
            logistic(np.bincount(rows, values * weights[columns], len(texts)))
        )

    return text_udf(score, "double")(text)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter `docs` to the rows whose `text` scores below `threshold`."""
    return docs.filter(toxicity_score("text", model) < threshold)


def _sample_ids(ids: DataFrame, size: int) -> DataFrame:
    """Sample up to `size` rows by hash. The limit and narrow rows make it safe to broadcast."""
    return F.broadcast(materialize(ids.orderBy(F.xxhash64("doc_id")).limit(size)))


def _train_label_model(corpus: DataFrame, lfs: LabelingFunctions) -> LabelModel:
    """Fit the label model on distinct text counts per vote pattern and label.

    Only those counts are collected, so the number of labeling functions bounds the result size.
    """
    vote_udf = text_udf(lambda texts: pa.array(lfs.ballots(texts)), "long")
    df = corpus.select(
        vote_udf("text").alias("ballot"), "label", F.xxhash64("text").alias("text")
    )
    vote_counts = df.groupBy("ballot", "label").agg(
        F.count_distinct("text").alias("texts")
    )
    table = vote_counts.toArrow().sort_by(
        [("ballot", "ascending"), ("label", "ascending")]
    )
    bitmasks, labels, counts = (column.to_numpy() for column in table.columns)
    return fit_label_model(lfs.votes(bitmasks), counts, labels)


def _extract_features(
    texts: pa.Array, terms: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse feature matrix in COO format (rows, columns, values), sorted by row.

    There is one column per term, followed by features pooled over all words and all stems, and an
    intercept. Pooling lets a term contribute even if it was too rare in training to learn its own
    weight.
    """
    hits = count_terms(texts, terms)
    is_stem = np.char.endswith(terms, STEM_MARKER)
    totals = np.column_stack([hits.total(~is_stem), hits.total(is_stem)])
    per_thousand = 1000 * totals / (hits.lengths[:, None] + 100)
    pooled = np.column_stack(
        [np.log1p(totals), np.sqrt(per_thousand), np.ones(len(texts))]
    )
    rows, columns = np.nonzero(pooled)
    coo_arrays = (
        np.concatenate([hits.texts, rows]),
        np.concatenate([hits.terms, columns + len(terms)]),
        np.concatenate([np.log1p(hits.counts), pooled[rows, columns]]),
    )
    order = np.argsort(coo_arrays[0], kind="stable")
    return tuple(array[order] for array in coo_arrays)


def _fit_classifier(
    training: DataFrame, terms: list[str], l2_penalty: float = 1.0
) -> np.ndarray:
    """Fit L2-regularized logistic regression on soft labels with full-batch AdaGrad."""

    def featurize(batch: pa.RecordBatch, texts: pa.Array):
        rows, columns, values = _extract_features(texts, terms)
        offsets = sizes_to_offsets(np.bincount(rows))
        return {
            "label": batch["label"],
            "columns": pa.LargeListArray.from_arrays(offsets, columns),
            "values": pa.LargeListArray.from_arrays(offsets, values),
        }

    schema = "label double, columns array<int>, values array<double>"
    table = map_texts(training, featurize, schema).toArrow()
    labels = table["label"].to_numpy()
    rows = pc.list_parent_indices(table["columns"]).to_numpy()
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )

    # Regularize towards a prior whose intercept (the last weight) predicts every text non-toxic.
    prior = np.append(np.zeros(len(terms) + 4), -3.0)
    weights = prior.copy()
    squared_gradient_sum = np.full(len(prior), 1e-6)
    for _ in range(500):
        errors = (
            logistic(np.bincount(rows, values * weights[columns], len(labels))) - labels
        )
        gradient = np.bincount(columns, values * errors[rows], len(weights))
        gradient = gradient + l2_penalty * (weights - prior)
        squared_gradient_sum += gradient**2
        weights -= gradient / np.sqrt(squared_gradient_sum)
    return weights
