import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderstar.llm import queries
from orderstar.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    best_fit,
    tokenize_and_split,
    pack_pieces,
)
from tests.comparison import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_long_text, read_table


def assert_valid_packing(capacity: SequenceCapacity, placements) -> int:
    """Check (sequence, offset, length) rows for gaps and overflow, and return the sequence count."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in placements:
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert list(offsets) == [*accumulate(lengths, initial=0)][:-1]
        usage = sum(lengths), len(lengths), sum(length**2 for length in lengths)
        assert all(amount <= limit for amount, limit in zip(usage, capacity.limits))
    return len(sequences)


@given(
    st.lists(st.integers(1, 50), max_size=80),
    st.sampled_from(["residual_norm", "dot_product"]),
)
def test_best_fit_respects_all_capacity_limits(lengths, heuristic):
    capacity = SequenceCapacity(
        tokens=100, documents=4, attention=2500, weights=(1, 1, 1)
    )
    assert_valid_packing(
        capacity, zip(*best_fit(np.array(lengths, int), capacity, heuristic), lengths)
    )


def test_heuristic_and_weights_determine_sequence_assignment():
    def get_last_piece_sequence(heuristic: str, weights: tuple) -> int:
        capacity = SequenceCapacity(tokens=100, documents=4, weights=weights)
        return best_fit(np.array([80, 25, 25, 25, 10]), capacity, heuristic)[0][-1]

    assert get_last_piece_sequence("residual_norm", (1, 0, 0)) == 0
    assert get_last_piece_sequence("residual_norm", (1, 1, 0)) == 1
    assert get_last_piece_sequence("dot_product", (1, 0, 0)) == 1
    with pytest.raises(ValueError, match="no sequence holds"):
        best_fit(np.array([11]), SequenceCapacity(attention=100), "dot_product")


def test_packs_entire_corpus_with_near_optimal_sequence_count(
    spark, sample_dir, plain_ids
):
    tokens_by_doc = {
        r["doc_id"]: [*plain_ids(r["text"]), 0]
        for r in read_table(sample_dir, "documents")
    }
    expected = []
    for doc_id, token_ids in tokens_by_doc.items():
        for piece_index, end in enumerate(range(len(token_ids), 0, -2048)[::-1]):
            piece = np.array(token_ids[max(end - 2048, 0) : end], "<u4")
            expected.append(
                (doc_id, piece_index, end - len(piece), len(piece), zlib.crc32(piece))
            )

    rows = collect_rows(queries.packed_documents(spark, sample_dir))
    assert sorted(row[:5] for row in rows) == sorted(expected)
    sequence_count = assert_valid_packing(
        SequenceCapacity(), [(row[5], row[6], row[3]) for row in rows]
    )
    assert sequence_count <= 1.01 * math.ceil(
        sum(map(len, tokens_by_doc.values())) / 2048
    )


def test_edge_case_and_duplicate_rows_round_trip(spark, vocabulary, plain_ids):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, make_long_text(5000)]),
        (None, "no id"),
        *[(99, "")] * 300,
    ]
    capacity = SequenceCapacity(tokens=64, documents=8, attention=40**2)
    pieces_df = tokenize_and_split(
        documents(spark, rows), vocabulary, capacity, end_id=7
    )
    packed_df = pack_pieces(pieces_df, capacity, pool_size=100).cache()
    sequence_rows = collect_rows(assemble_sequences(packed_df))
    sequences = {row[0]: np.frombuffer(row[1], "<u4") for row in sequence_rows}

    restored_tokens = defaultdict(list)
    placements = collect_rows(
        packed_df.orderBy("piece").select("doc_id", "sequence_id", "offset", "length")
    )
    for doc_id, sequence_id, offset, length in placements:
        restored_tokens[doc_id] += sequences[sequence_id][
            offset : offset + length
        ].tolist()
    assert restored_tokens == {
        k: [*plain_ids(text), 7] * n for (k, text), n in Counter(rows).items()
    }
    assert_valid_packing(capacity, [row[1:] for row in placements])


def test_handles_empty_input(spark):
    assert queries.build_packing_manifest(documents(spark, [])).count() == 0
