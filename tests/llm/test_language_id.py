import zlib

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderstar.llm import queries
from orderstar.llm.language_id import (
    LANE_BYTES,
    count_phrases,
    fit_languages,
    identify_language,
)
from orderstar.llm.suffix_automaton import SuffixAutomaton
from tests.comparison import collect_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_table, write_corpus

ENGLISH = "the weather is fine today and the children are playing in the garden with their friends "
GERMAN = "das wetter ist heute schön und die kinder spielen mit ihren freunden im großen garten "


def count_greedy_phrases(text: bytes, sample: bytes) -> int:
    phrase_count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


@given(
    st.text("abé ", max_size=60),
    st.lists(st.text("abcé ", max_size=400), min_size=1, max_size=4),
)
def test_phrase_counts_match_reference_greedy_parse(sample, texts):
    def get_expected_count(text: bytes) -> int:
        chunks = (
            text[start : start + LANE_BYTES]
            for start in range(0, len(text), LANE_BYTES)
        )
        return sum(count_greedy_phrases(chunk, sample.encode()) for chunk in chunks)

    texts = [*texts, texts[0] * 30]
    actual = count_phrases(pa.array(texts), [SuffixAutomaton.of(sample.encode())])
    assert actual[0].tolist() == [get_expected_count(text.encode()) for text in texts]


def test_held_out_accuracy(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table(sample_dir, "documents")
    }
    rows = collect_rows(queries.document_languages(spark, sample_dir))
    assert sorted(row[:2] for row in rows) == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id in sorted(true_labels)
    ]
    is_correct = [
        lang == true_labels[doc_id] for doc_id, held_out, lang, _ in rows if held_out
    ]
    assert sum(is_correct) / len(is_correct) >= 0.98
    assert all(0 <= score <= 1 for *_, score in rows)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def get_label(doc_id: int) -> str:
        return "secret" if zlib.crc32(str(doc_id).encode()) % 4 == 2 else "en"

    rows = [
        (k, ENGLISH if get_label(k) == "en" else GERMAN, get_label(k))
        for k in range(20)
    ]
    predictions_df = queries.document_languages(spark, write_corpus(tmp_path, rows))
    assert {row[2] for row in collect_rows(predictions_df)} == {"en"}


def test_handles_edge_cases_ties_and_long_mixed_language_text(spark):
    labelled_rows = [(1, ENGLISH, "en")] * 50 + [
        (2, GERMAN, "de"),
        (3, GERMAN, "de-too"),
    ]
    languages = fit_languages(
        documents(spark, [*labelled_rows, (4, "!!", "xx"), (None, "Hej", None)])
    )
    assert [language.name for language in languages] == ["de", "de-too", "en"]

    texts = [
        ENGLISH * 500 + GERMAN * 5000,
        "THE CHILDREN!",
        "THE CHILDREN!",
        *EDGE_CASE_TEXTS,
    ]
    predictions_df = identify_language(documents(spark, enumerate(texts)), languages)
    predictions = [
        row[1:]
        for row in collect_sorted_rows(
            predictions_df.select("doc_id", "lang_pred", "score")
        )
    ]
    assert predictions[0] == ("de", 0.5)
    assert predictions[1] == predictions[2] and predictions[1][0] == "en"
    is_undetermined = [prediction == ("und", 0) for prediction in predictions[3:]]
    assert is_undetermined == [
        not any(map(str.isalpha, text or "")) for text in EDGE_CASE_TEXTS
    ]


def test_handles_empty_input_and_rejects_too_many_languages(spark):
    empty_model = fit_languages(documents(spark, []))
    assert identify_language(documents(spark, []), empty_model).count() == 0
    assert (
        identify_language(documents(spark, [(1, "Hi")]), empty_model).first().lang_pred
        == "und"
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_languages(
            documents(spark, [(k, "Hi", str(k)) for k in range(3)]), max_languages=2
        )
