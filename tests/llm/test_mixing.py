import random
import re
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from orderstar.llm import mixing, queries
from tests.comparison import collect_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_long_text, read_table


@pytest.fixture(scope="module")
def corpus():
    """Return rows from dominant, small, null and zero-word sources, plus edge cases and duplicates."""
    rng = random.Random(2)
    sources = ["web"] * 12 + ["Books"] * 3 + [None]
    rows = [
        (k, "w " * rng.randint(1, 60), "en", rng.choice(sources))
        for k in range(100, 500)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (20, make_long_text(3000)),
        (21, "", "en", "émpty"),
        (None, "no id"),
    ]
    return rows + rows[:5]


def test_excess_from_capped_sources_is_redistributed_by_weight():
    sizes = {"a": 1000, "b": 10, "c": 100, "d": 500, "unweighted": 0, None: 0}
    targets = mixing.compute_capped_targets(
        sizes, {"a": 1, "b": 2, "c": 1, "d": 3, None: 3}, max_epochs=3
    )
    assert targets == {"a": 320, "b": 30, "c": 300, "d": 960, "unweighted": 0, None: 0}
    assert mixing.compute_capped_targets({"a": 5}, {"a": 1}, budget=100) == {"a": 15}


def test_every_source_meets_its_target(spark, sample_dir):
    docs_by_id = {row["doc_id"]: row for row in read_table(sample_dir, "documents")}
    rows = queries.mixed_sources(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs_by_id)
    sizes, sampled_counts = Counter(), Counter()
    for row in rows:
        assert row.size == len(
            re.findall(r"[^\x20\x09-\x0D]+", docs_by_id[row.doc_id]["text"])
        )
        assert 0 <= row.taken <= 3 * row.size
        sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    assert all(
        (sizes[r.source], sampled_counts[r.source]) == (r.source_size, round(r.target))
        for r in rows
    )
    assert sampled_counts["src0"] * 3 == pytest.approx(sampled_counts["src10"], abs=3)
    assert sampled_counts.total() == pytest.approx(sizes.total(), abs=len(sizes))


def test_slots_hold_full_blocks_and_tokens_are_unique_per_epoch(spark, corpus):
    doc_sizes_df = mixing.measure(documents(spark, corpus))
    sizes = mixing.source_sizes(doc_sizes_df)
    assert list(sizes) == ["Books", "web", "émpty", None]
    targets = {
        "Books": 2.5 * sizes["Books"],
        "web": 4000.4,
        "émpty": 10,
        None: 3 * sizes[None],
    }
    mix = mixing.mix_sources(doc_sizes_df, targets, block_length=16, shard_blocks=100)
    segments = mix.segments.collect()

    slots, token_counts = defaultdict(list), Counter()
    for segment in segments:
        slots[segment.shard, segment.slot].append(segment)
        positions = range(segment.start, segment.start + segment.length)
        token_counts.update(
            (segment.source, segment.epoch, segment.row, position)
            for position in positions
        )
    assert set(token_counts.values()) == {1}
    assert Counter(token[:2] for token in token_counts) == {
        **{
            ("Books", 0): sizes["Books"],
            ("Books", 1): sizes["Books"],
            ("web", 0): 4000,
        },
        ("Books", 2): round(targets["Books"]) - 2 * sizes["Books"],
        **{(None, epoch): sizes[None] for epoch in range(3)},
    }

    assert sorted(slots) == [divmod(k, 100) for k in range(len(slots))]
    block_length_counts = Counter()
    for slot_segments in slots.values():
        offsets, lengths = zip(
            *sorted((segment.offset, segment.length) for segment in slot_segments)
        )
        assert list(offsets) == [*accumulate(lengths, initial=0)][:-1]
        block_length_counts[sum(lengths)] += 1
    assert max(block_length_counts) == 16 and block_length_counts[16] >= len(slots) - 7

    web_block_counts = Counter(
        shard
        for (shard, _), slot_segments in slots.items()
        if slot_segments[0].source == "web"
    )
    full_shard_counts = [web_block_counts[shard] for shard in range(len(slots) // 100)]
    assert len(set(full_shard_counts)) > 1
    assert full_shard_counts == pytest.approx(
        [100 * 250 / len(slots)] * len(full_shard_counts), abs=16
    )


def test_mix_is_independent_of_row_order_and_partitioning(spark, corpus):
    def collect_sampled_counts(docs_df):
        return collect_sorted_rows(
            mixing.count_sampled_tokens(queries.build_weighted_mix(docs_df))
        )

    assert collect_sampled_counts(documents(spark, corpus)) == collect_sampled_counts(
        documents(spark, corpus[::-1]).repartition(7)
    )


def test_whole_document_sampling_approximates_targets(spark, corpus):
    docs_df = documents(spark, corpus).filter("doc_id IS DISTINCT FROM 20")
    doc_sizes_df = mixing.measure(docs_df)
    targets = {
        "web": 4000,
        "Books": 4000,
        None: 3 * mixing.source_sizes(doc_sizes_df)[None],
    }
    mix = mixing.mix_sources(doc_sizes_df, targets, block_length=256)
    sampled_rows = collect_rows(mixing.select_whole_documents(docs_df, mix))
    assert set(sampled_rows) <= set(collect_rows(docs_df))
    word_counts = Counter()
    for _, text, _, source, *_ in sampled_rows:
        word_counts[source] += len(text.split())
    assert word_counts == pytest.approx(targets, rel=0.05)


def test_handles_empty_input_and_null_text(spark):
    for rows in ([], [(1, None)]):
        counts_df = mixing.count_sampled_tokens(
            queries.build_weighted_mix(documents(spark, rows))
        )
        assert collect_rows(counts_df.select("target", "taken")) == [(0, 0)] * len(rows)
