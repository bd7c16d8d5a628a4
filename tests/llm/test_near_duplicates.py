import random
import re
import string
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderstar.llm import linking, queries
from orderstar.llm.hashing import mix64
from orderstar.llm.linking import SimilarityConfig
from orderstar.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from orderstar.llm.shingles import Banding, bitmap_word_count, parity_bitmap
from tests.builders import make_dataframe
from tests.comparison import sort_rows, collect_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_long_text,
    random_words,
    read_table,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_near_duplicates(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in dict(rows).items():
        words = re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP)
        )
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in shingles}
    posting_lists = set(map(tuple, inverted_index.values()))
    for a, b in {pair for ids in posting_lists for pair in combinations(ids, 2)}:
        if b not in groups[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return sort_rows(
        (k, len(shingles[k]), min(groups[k]), k == min(groups[k])) for k, _ in rows
    )


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for word in random_words(rng, num_edits):
        words[rng.randrange(len(words))] = word
    return words


@pytest.fixture(scope="module")
def hard_corpus():
    """Return rows that are difficult to deduplicate.

    Includes a cluster near the similarity threshold, a transitive chain of edits, many exact
    duplicates, documents sharing a passage, and edge-case texts.
    """
    rng = random.Random(4)
    base = random_words(rng, 120)
    passage = random_words(rng, 60)
    boundary_words = random_words(rng, 53)
    texts = [apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(150)]
    texts += [passage + random_words(rng, rng.randint(5, 40)) for _ in range(80)]
    texts += [boundary_words, boundary_words[:43], boundary_words[11:]]
    chain = [random_words(rng, 50)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [" ".join(words) for words in texts + chain]
    texts += ["One flood of copies, over and over"] * 150
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD ",
        "É a",
        "é a",
        make_long_text(),
        make_long_text() + " and more",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    return rows + rows[:9]


def test_sample_dataset_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")]
    assert collect_sorted_rows(
        queries.near_duplicate_documents(spark, sample_dir)
    ) == brute_force_near_duplicates(rows, 4)


def test_hard_cases_match_brute_force_with_small_tiles(
    spark, hard_corpus, monkeypatch, as_if_large
):
    monkeypatch.setattr(linking, "FIRST_TILE", 600)
    monkeypatch.setattr(linking, "TILE", 9000)
    groups_df = find_near_duplicate_groups(
        documents(spark, hard_corpus), SimilarityConfig(shingle_words=4)
    )
    assert collect_sorted_rows(groups_df) == brute_force_near_duplicates(hard_corpus, 4)


def test_deduplication_keeps_one_complete_row_per_group(
    spark, hard_corpus, monkeypatch
):
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 10)
    docs_df = documents(spark, [*hard_corpus, (None, "A text without an id")])
    retained_ids = {
        row[0] for row in brute_force_near_duplicates(hard_corpus, 5) if row[-1]
    } | {None}
    expected = sort_rows(
        {row for row in collect_rows(docs_df) if row[0] in retained_ids}
    )
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == expected


def test_large_cluster_is_connected_with_few_edges_per_document(spark, monkeypatch):
    rng = random.Random(6)
    edge_counts = []
    original_components = linking._components
    monkeypatch.setattr(
        linking,
        "_components",
        lambda edges_df: edge_counts.append(edges_df.count())
        or original_components(edges_df),
    )
    base = random_words(rng, 200)
    docs_df = documents(
        spark, [(k, " ".join(apply_random_edits(rng, base, 1))) for k in range(1500)]
    )
    assert set(
        collect_rows(find_near_duplicate_groups(docs_df).select("component_id"))
    ) == {(0,)}
    assert max(edge_counts) <= 4 * 1500


@pytest.mark.parametrize("links_per_task", [0, linking.LINKS_PER_TASK])
def test_connected_components_merge_across_batches(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(linking, "LINKS_PER_TASK", links_per_task)
    nodes = random.Random(8).sample(range(-50, 50), 60)
    chain = nodes[:20]
    star = nodes[20:58]
    pair = nodes[58:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        *[tuple(pair)] * 9,
    ]
    edges_df = make_dataframe(spark, "a bigint, b bigint", edges).repartition(6)
    expected = sort_rows(
        (node, min(group)) for group in (chain, star, pair) for node in group
    )
    assert collect_sorted_rows(linking._components(edges_df)) == expected


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_half_key_collision_rate_matches_theoretical_probability():
    banding = Banding()
    shingles = mix64(np.arange(50_000, dtype=np.uint64)).reshape(-1, 100)
    collisions = banding.half_keys(list(shingles[:, :90])) == banding.half_keys(
        list(shingles[:, 10:])
    )
    assert collisions.mean() == pytest.approx(0.8**banding.rows, abs=0.02)
    assert collisions.sum(axis=1).min() >= 2
    assert (
        banding.miss_probability(0.8) < 1e-5 and banding.miss_probability(0.85) < 4e-8
    )


@given(*[st.sets(st.integers(0, 400), min_size=1, max_size=300)] * 2)
def test_bitmap_hamming_distance_never_exceeds_symmetric_difference(first, second):
    word_count = bitmap_word_count(min(len(first), len(second)))
    a, b = (
        parity_bitmap(mix64(np.array([*s], np.uint64)), word_count)
        for s in (first, second)
    )
    assert np.bitwise_count(a ^ b).sum() <= len(first ^ second)
