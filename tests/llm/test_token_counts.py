from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderstar.llm.token_counts import TokenTotals, count_tokens, compute_token_deltas
from orderstar.llm.tokenizing import Vocabulary
from tests.comparison import sort_rows, collect_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_long_text


@pytest.fixture
def totals(spark, tmp_path):
    return TokenTotals(spark, str(tmp_path / "totals"))


@pytest.fixture
def counted(spark, vocabulary):
    return lambda *rows: count_tokens(documents(spark, rows), vocabulary)


def test_totals_reflect_inserts_updates_and_deletes(
    totals, counted, vocabulary, plain_ids
):
    def recompute_totals(rows) -> list[tuple]:
        sums = defaultdict(lambda: np.zeros(3, int))
        for _, text, lang, source in rows:
            sums[source, lang, vocabulary.version] += (
                1,
                len(plain_ids(text)),
                len(text or ""),
            )
        return sort_rows((*key, *values.tolist()) for key, values in sums.items())

    langs = ["en", None]
    sources = ["web", "web", None]
    edge_cases = [
        (k, text, langs[k % 2], sources[k % 3])
        for k, text in enumerate(EDGE_CASE_TEXTS)
    ]
    original = (20, "A draft", None, "news")
    updated = (20, make_long_text(), "de", "news")
    duplicate = (None, "Said twice.", "en", "forum")
    assert totals.read().count() == 0
    totals.commit(
        "first/100%",
        compute_token_deltas(
            inserted=counted(*edge_cases, original, duplicate, duplicate)
        ),
    )
    totals.commit("nothing", compute_token_deltas(inserted=counted()))
    deltas_df = compute_token_deltas(
        deleted=counted(duplicate), revised=(counted(original), counted(updated))
    )
    totals.commit("edit*", deltas_df)

    assert totals.batches() == ["first/100%", "nothing", "edit*"]
    assert collect_sorted_rows(totals.read()) == recompute_totals(
        [*edge_cases, updated, duplicate]
    )
    assert collect_sorted_rows(totals.read(as_of="first/100%")) == recompute_totals(
        [*edge_cases, original, duplicate, duplicate]
    )


def test_batch_commits_exactly_once_after_failure_and_replay(
    spark, totals, counted, tmp_path
):
    deltas_df = compute_token_deltas(inserted=counted((1, "Hello world")))
    failing_df = deltas_df.withColumn(
        "n_docs", F.raise_error(F.lit("lost executor")).cast("long")
    )
    with pytest.raises(Exception, match="lost executor"):
        totals.commit("monday", failing_df)
    assert totals.batches() == []
    assert totals.commit("monday", deltas_df)
    assert not TokenTotals(spark, str(tmp_path / "totals")).commit("monday", deltas_df)
    assert collect_rows(totals.read().select("n_docs", "n_tokens")) == [(1, 2)]


def test_rejects_deletion_of_uncounted_document(totals, counted):
    totals.commit("load", compute_token_deltas(inserted=counted((1, "Hello world"))))
    with pytest.raises(ValueError, match="never counted"):
        totals.commit("wrong", compute_token_deltas(deleted=counted((1, "Hello"))))
    assert totals.batches() == ["load"]


def test_totals_are_tracked_per_tokenizer(spark, totals, counted, plain_ids):
    text = "Tokenizers   DISAGREE, often."
    other_tokenizer = "word_bpe_49k.json"
    other_counts_df = count_tokens(
        documents(spark, [(1, text)]), Vocabulary(spark, other_tokenizer)
    )
    totals.commit(
        "both", compute_token_deltas(inserted=counted((1, text)).union(other_counts_df))
    )
    token_counts = [
        row[1]
        for row in collect_sorted_rows(
            totals.read().select("tokenizer_version", "n_tokens")
        )
    ]
    assert token_counts == [len(plain_ids(text)), len(plain_ids(text, other_tokenizer))]
