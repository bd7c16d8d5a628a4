import random

import pytest
from pyspark.sql import functions as F

from orderstar.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    remove_paragraphs,
    add_paragraphs,
)
from tests.builders import make_dataframe
from tests.comparison import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_long_text, random_words


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    long_text = make_long_text()
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\n\na\n",
        "a\nb",
        "a\nb\na",
        "ab",
        "a\n" * 256,
        "b\n" * 256,
    ]
    texts += [long_text, "\n".join(reversed(long_text.split("\n"))), long_text + "!"]
    rows = collect_rows(
        documents(spark, enumerate(texts)).select("text", fingerprint("text"))
    )
    pairs = {
        (tuple(sorted(filter(None, (text or "").split("\n")))), digest)
        for text, digest in rows
    }
    assert len(pairs) == len(dict(pairs)) == len({digest for _, digest in pairs})
    assert set(dict(pairs)[()]) == {"0"}


def test_incremental_updates_match_full_recomputation(spark):
    texts = [*EDGE_CASE_TEXTS, "a\nb\na", make_long_text(50_000)]
    pairs_df = make_dataframe(
        spark, "old string, added string", zip(texts, texts[3:] + texts[:3])
    )
    original = fingerprint("old")
    combined = fingerprint(F.concat_ws("\n", "added", "old"))
    checks_df = pairs_df.select(
        (add_paragraphs(original, "added") == combined).alias("inserted"),
        (remove_paragraphs(combined, "added") == original).alias("deleted"),
        (add_paragraphs(F.lit(None).cast("string"), "old") == original).alias(
            "from_nothing"
        ),
    )
    assert set(collect_rows(checks_df)) == {(True, True, True)}


def test_similarity_approximates_paragraph_overlap(spark):
    lines = random_words(random.Random(1), 200)
    base_text = "\n".join(lines[:100])
    approx_cases = [
        (base_text, "\n".join(lines[k : k + 100]), 1 - k / 100) for k in (10, 50, 100)
    ]
    exact_cases = [("a\nb", "b\na", 1), (None, "", 1), ("", "a", 0)]
    pairs_df = make_dataframe(
        spark, "a string, b string, expected double", approx_cases + exact_cases
    )
    actual = [
        row[0]
        for row in collect_rows(
            pairs_df.select(fingerprint_similarity(fingerprint("a"), fingerprint("b")))
        )
    ]
    assert actual[:3] == pytest.approx([case[2] for case in approx_cases], abs=0.15)
    assert actual[3:] == [case[2] for case in exact_cases]


def test_handles_empty_input(spark):
    assert collect_rows(documents(spark, []).select(fingerprint("text"))) == []
