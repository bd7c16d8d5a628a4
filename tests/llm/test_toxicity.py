"""Test weakly supervised toxicity classification. The insults here are synthetic test data."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderstar.llm import queries, tables
from orderstar.llm.label_model import fit_label_model
from orderstar.llm.toxicity import drop_toxic, fit_toxicity, toxicity_score
from tests.builders import make_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_long_text,
    random_words,
    read_table,
)


def test_label_model_learns_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(1)
    true_labels = rng.random(50_000) < 0.2
    accuracies = [0.95, 0.9, 0.85, 0.9, 0.8]
    votes = [
        true_labels ^ (rng.random(len(true_labels)) > accuracy)
        for accuracy in accuracies
    ]
    votes = np.column_stack([*votes, votes[4], votes[4]]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))

    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx([*accuracies, 0.8, 0.8], abs=0.02)
    assert sum(model.parents[lf_index] in (4, 5, 6) for lf_index in (4, 5, 6)) == 2
    majority_vote_correct = (votes.sum(axis=1) > 3) == true_labels
    assert (
        (model.posterior(votes) > 0.5) == true_labels
    ).mean() > majority_vote_correct.mean() + 0.03


def test_classifies_held_out_documents_without_label_leakage(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table(sample_dir, "labels")
    }
    rows = collect_sorted_rows(queries.toxicity_scores(spark, sample_dir))
    assert len(rows) == len(read_table(sample_dir, "documents"))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    held_out_results = [
        (true_labels[row[0]], row[3])
        for row in rows
        if row[1] and row[0] in true_labels
    ]
    assert (
        np.mean([predicted for toxic, predicted in held_out_results if toxic]) >= 0.75
    )
    assert (
        np.mean([predicted for toxic, predicted in held_out_results if not toxic])
        <= 0.02
    )

    flipped_label = F.when(tables.assign_fold(5) == 0, 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    masked_columns = dict.fromkeys(["lang", "source"], F.lit("?"))
    docs_df = tables.documents(spark, sample_dir).withColumns(masked_columns)
    labels_df = tables.labels(spark, sample_dir).withColumn("toxic", flipped_label)
    model = queries.train_toxicity_model(docs_df, labels_df)
    rescored_rows = collect_sorted_rows(
        docs_df.select("doc_id", toxicity_score("text", model))
    )
    assert [row[1] for row in rescored_rows] == pytest.approx(
        [row[2] for row in rows], abs=1e-6
    )


def test_learns_new_terms_from_labeling_functions_alone(spark):
    rng = random.Random(2)
    vocabulary = random_words(rng, 200)

    def make_text(*extra_words: str) -> str:
        return " ".join([*rng.choices(vocabulary, k=60), *extra_words])

    toxic_texts = [
        make_text(rng.choice(["idiot", "loser"]), "“SCUM”,", "zorblat")
        for _ in range(60)
    ]
    clean_texts = [
        *(make_text() for _ in range(400)),
        *EDGE_CASE_TEXTS,
        make_long_text(),
    ]
    rows = [*enumerate(clean_texts + toxic_texts), *[(None, clean_texts[0])] * 300]
    model = fit_toxicity(
        documents(spark, rows), make_dataframe(spark, LABEL_SCHEMA, [(1, 1, None)]), 300
    )
    assert "zorblat" in model.terms

    text_with_toxic_suffix = (
        make_long_text(3000) + " you stupid, worthless idiot, zorblat" * 12
    )
    docs_df = documents(spark, [*rows, (-1, text_with_toxic_suffix)])
    filtered_df = drop_toxic(docs_df, model)
    assert collect_sorted_rows(filtered_df) == [
        row for row in collect_sorted_rows(docs_df) if row[1] in clean_texts
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (1, None), (2, "")]])
def test_model_trained_on_empty_corpus_drops_no_documents(spark, rows):
    labels_df = make_dataframe(
        spark, LABEL_SCHEMA, [(1, 0, 0), (None, 0, 1), (7, 0, 1)]
    )
    model = fit_toxicity(documents(spark, rows), labels_df)
    assert drop_toxic(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), model
    ).count() == len(EDGE_CASE_TEXTS)
