"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents, and attention cost, which is the sum of
the squared piece lengths when attention is masked at piece boundaries. Pieces are placed longest
first, each into the open sequence that fits best across all three dimensions (Panigrahy et al.,
"Heuristics for Vector Bin Packing", 2011).

    pieces = tokenize_and_split(docs, vocabulary)
    sequences = assemble_sequences(pack_pieces(pieces))
"""

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.tasks import sizes_to_offsets, from_bytes, map_texts, ship_library
from orderstar.llm.tokenizing import ID_TYPE, Vocabulary
from orderstar.operators.numbering import add_sequential_ids
from orderstar.operators.partitioning import repartition_by_hash

PackingRule = Literal["residual_norm", "dot_product"]


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for one sequence. `attention` defaults to the cost of a full-length piece.

    `weights` sets the relative importance of unused token, document and attention capacity when
    choosing a sequence. Tokens have the highest weight because unused tokens become padding.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    def __post_init__(self):
        if min(self.limits) < 1:
            raise ValueError("every capacity must be at least 1")

    @property
    def limits(self) -> tuple[int, int, int]:
        attention = self.tokens**2 if self.attention is None else self.attention
        return self.tokens, self.documents, attention

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.limits[2]))


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: SequenceCapacity = SequenceCapacity(),
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split documents too long for one sequence.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` as little-endian 32-bit integers. Only a document's first piece can be shorter than the
    maximum length. Null or empty text yields one piece containing `end_id`. Each row is treated as
    a separate document, regardless of its `doc_id`.
    """
    max_length = capacity.longest_piece

    def split_batch(batch: pa.RecordBatch, texts: pa.Array):
        ids, offsets = vocabulary.encode(texts)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // max_length)
        doc_idx = np.repeat(np.arange(len(texts)), piece_counts)
        piece_idx = np.arange(len(doc_idx)) - sizes_to_offsets(piece_counts)[doc_idx]
        end = (
            doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * max_length
        )
        length = np.minimum(end, max_length)
        token_bytes = np.insert(ids, offsets[1:], end_id).view(np.uint8)
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx,
            "start": end - length,
            "length": length,
            "ids": from_bytes(
                token_bytes,
                sizes_to_offsets(length) * ID_TYPE.itemsize,
                pa.large_binary(),
            ),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(docs.select("doc_id", "text"), split_batch, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    rule: PackingRule = "residual_norm",
    pool_size: int = 4096,
) -> DataFrame:
    """Pack pieces by `length`, adding each one's `sequence_id` and `offset` in that sequence.

    Pieces are assigned round-robin to pools of at most `pool_size`, so pools have similar length
    distributions regardless of ordering or repetition in the corpus. Packing pools independently
    costs at most one partially filled sequence per pool. Sequence IDs are unique but not contiguous.
    """
    ship_library(pieces.sparkSession.sparkContext)
    numbered = add_sequential_ids(
        pieces.drop("sequence_id", "offset", "_pool"), "sequence_id"
    )
    num_pools = max(1, math.ceil(numbered.count() / pool_size))
    pooled = numbered.withColumn("_pool", F.col("sequence_id") % num_pools)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), ("sequence_id", "ascending")])
        assignments, offsets = best_fit(pool["length"].to_numpy(), capacity, rule)
        pool = pool.set_column(0, "sequence_id", pool["sequence_id"].take(assignments))
        return pool.append_column("offset", pa.array(offsets))

    schema = pooled.withColumn("offset", F.lit(None).cast("long")).schema
    packed = (
        repartition_by_hash(pooled, "_pool")
        .groupBy("_pool")
        .applyInArrow(pack_pool, schema)
    )
    return packed.select(*numbered.columns[1:], "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity, rule: PackingRule
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return each piece's assigned sequence and token offset.

    A sequence is identified by the index of its first piece. Among sequences with enough capacity
    in every dimension, `residual_norm` minimizes the weighted norm of the capacity left after
    placement, and `dot_product` maximizes the weighted dot product of the remaining capacity and
    the piece's demand. Ties go to the earliest sequence.
    """
    if lengths.max(initial=0) > capacity.longest_piece:
        raise ValueError(f"no sequence holds a piece of {lengths.max()} tokens")
    limits = np.array(capacity.limits, float)
    weights = np.array(capacity.weights) / limits**2
    cost_fn = {
        "residual_norm": lambda available, demand: weights
        @ np.square(available - demand[:, None]),
        "dot_product": lambda available, demand: -(weights * demand) @ available,
    }[rule]

    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    first_pieces: list[int] = []
    assignments, offsets = np.empty((2, len(lengths)), np.int64)
    demands = np.column_stack([lengths, np.ones(len(lengths)), lengths**2])
    for i, demand in enumerate(demands):
        feasible = np.flatnonzero(
            (remaining[:, : len(first_pieces)] >= demand[:, None]).all(axis=0)
        )
        if len(feasible):
            seq_idx = feasible[cost_fn(remaining[:, feasible], demand).argmin()]
        else:
            seq_idx = len(first_pieces)
            first_pieces.append(i)
        assignments[i], offsets[i] = (
            first_pieces[seq_idx],
            capacity.tokens - remaining[0, seq_idx],
        )
        remaining[:, seq_idx] -= demand
    return assignments, offsets
