"""Test the batch helpers against pure Python reference implementations."""

import re
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderstar.llm import tasks
from orderstar.llm.arrays import running_max, running_sum
from orderstar.llm.hashing import permute
from orderstar.llm.shingles import shingle_sets
from orderstar.llm.words import WORD, plain_letters, split_words
from orderstar.session import setting
from tests.comparison import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS

TEXT_FRAGMENTS = [
    *"aZé9.,'s !&|<-\n\t\x0b\x1c\x85\xa0   　Жр東🌶",
    "<|endoftext|>",
    "'ll",
]
texts_strategy = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=1
)


def make_sliced_array(texts: list[str]) -> pa.Array:
    """Return an Arrow array with a nonzero offset, since real batches are often sliced."""
    return pa.array(["skipped", *texts], pa.large_string())[1:]


@given(texts_strategy)
def test_split_words_matches_regex(texts):
    words = split_words(make_sliced_array(texts))
    decoded = words.vocabulary.take(words.codes).to_pylist()
    assert [decoded[start:end] for start, end in pairwise(words.bounds)] == [
        re.findall(WORD, t) for t in texts
    ]


@given(texts_strategy)
def test_plain_letters_lowercases_and_collapses_ascii_non_letters(texts):
    expected = [
        re.sub(r"[^a-z\x80-\U0010ffff]+", " ", t.lower()).lstrip(" ") for t in texts
    ]
    assert plain_letters(make_sliced_array(texts)).to_pylist() == expected


@settings(max_examples=500, deadline=None)
@given(texts=texts_strategy)
def test_per_word_tokenization_matches_full_text_tokenization(
    vocabulary, plain_ids, texts
):
    ids, offsets = vocabulary.encode(make_sliced_array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(plain_ids, texts)
    )


@given(st.integers(1, 3000), st.integers(0, 99))
def test_permute_returns_each_index_exactly_once(size, seed):
    permuted = permute(np.arange(size), size, [seed])
    assert sorted(permuted) == list(range(size))
    assert size < 50 or (permuted != np.arange(size)).mean() > 0.8


def test_slices_cover_batch_and_have_bounded_size(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 10)
    texts = ["abc", None, "x" * 25, "", "defg", "hij", "klmnop"]
    slices = [
        text_slice.to_pylist()
        for _, text_slice in tasks._iter_text_slices(pa.array(texts))
    ]
    assert sum(slices, []) == [text or "" for text in texts]
    assert all(len("".join(text_slice[1:])) < 10 for text_slice in slices)


def test_map_texts_limits_batch_bytes_for_long_texts(spark):
    def measure_batch(batch: pa.RecordBatch, texts: pa.Array):
        return {"texts": [len(texts)], "held": [batch.get_total_buffer_size()]}

    docs_df = spark.range(200, numPartitions=1).select(
        F.repeat(F.lit("word "), 20_000).alias("text")
    )
    stats_df = tasks.map_texts(docs_df, measure_batch, "texts long, held long")
    text_count, max_batch_bytes = stats_df.agg(F.sum("texts"), F.max("held")).first()
    assert text_count == 200 and max_batch_bytes < 8 * 2**20


def test_text_udf_preserves_configured_batch_limit(spark):
    with setting(spark, tasks.BATCH_BYTES_SETTING, "1m"):
        tasks.text_udf(plain_letters, "string")
        assert spark.conf.get(tasks.BATCH_BYTES_SETTING) == "1m"
    spark.conf.unset(tasks.BATCH_BYTES_SETTING)


def test_results_are_independent_of_slice_boundaries(monkeypatch, vocabulary):
    def process_slices() -> list[tuple]:
        results = []
        for _, text_slice in tasks._iter_text_slices(pa.array(EDGE_CASE_TEXTS * 5)):
            ids, offsets = vocabulary.encode(text_slice)
            tokens = (ids[start:end].tolist() for start, end in pairwise(offsets))
            results += zip(
                map(list, shingle_sets(text_slice, 2)),
                plain_letters(text_slice).to_pylist(),
                tokens,
            )
        return results

    single_slice_results = process_slices()
    monkeypatch.setattr(tasks, "SLICE_BYTES", 100)
    assert process_slices() == single_slice_results


def test_running_sum_and_max_across_block_boundaries(spark):
    arrays = [
        [],
        [4],
        *([k * 7 % 23 for k in range(size)] for size in (128, 129, 1000)),
    ]
    df = spark.createDataFrame(
        pa.table({"values": pa.array(arrays, pa.list_(pa.int32()))})
    )
    result_df = df.select(
        running_sum(F.col("values")).alias("a"), running_max(F.col("values"))
    )
    assert collect_rows(result_df) == [
        ([*accumulate(values, initial=0)], [*accumulate(values, max, initial=0)])
        for values in arrays
    ]
