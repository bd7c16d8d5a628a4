"""Mix sources to target weights in fixed-length blocks.

1. Each source's documents are concatenated in a seeded order and split into blocks.
2. Each output shard samples its slot count per source from a multinomial weighted by the sources'
   remaining quotas, so the full mix meets every token target exactly.
3. A source's n-th slot is mapped to a block by a pseudorandom permutation, reseeded each epoch.
4. Slots and blocks are joined on block index.

Only ids and sizes are shuffled, and never by source alone, so a dominant source causes no skew.
"""

import math
from collections.abc import Iterator, Mapping
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.llm.hashing import permute
from orderstar.llm.tasks import sizes_to_offsets, map_partitions
from orderstar.llm.words import WORD
from orderstar.operators.numbering import with_running_total
from orderstar.operators.partitioning import get_shuffle_partitions
from orderstar.sources.scratch import materialize

# Limit the number of sources because one row per source is collected and broadcast.
MAX_SOURCES = 100_000

Source = str | None


class Mix(NamedTuple):
    """Sampling plan for a data mix.

    `documents` has one row per input row: `row` (the row number), `doc_id`, `source`, `size`,
    `source_size` and `target`. `segments` defines what the trainer reads: each segment places
    `length` tokens of a document (`row`, `doc_id`), beginning at token `start`, at `offset` within
    `slot` of `shard`.
    """

    documents: DataFrame
    segments: DataFrame


def measure(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize `doc_id`, `source` and `size` (default: word count of `text`; 0 if null)."""
    size = F.regexp_count("text", F.lit(WORD)) if size is None else size
    size = F.coalesce(size, F.lit(0)).cast("long")
    return materialize(
        docs.select("doc_id", F.col("source").cast("string"), size.alias("size"))
    )


def source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    """Return the total size per source in code point order. Null is a source and sorts last."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    return dict(sorted(totals, key=lambda row: (row.source is None, row.source)))


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float | None = None,
    max_epochs: float = 3,
) -> dict[Source, float]:
    """Allocate `budget` (default: the corpus size) by weight. Sources without a weight get 0.

    Each target is capped at `max_epochs` times its source's size. The excess is redistributed by
    weight among the sources still below their cap, if any.
    """
    remaining_budget = sum(sizes.values()) if budget is None else budget
    weighted_sources = [source for source in sizes if weights.get(source, 0) > 0]
    remaining_weight = math.fsum(weights[source] for source in weighted_sources)
    targets = dict.fromkeys(sizes, 0.0)
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / weights[source]
    ):
        allocation = (
            remaining_budget * weights[source] / max(remaining_weight, weights[source])
        )
        targets[source] = float(min(allocation, max_epochs * sizes[source]))
        remaining_budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def mix_sources(
    doc_sizes: DataFrame,
    targets: Mapping[Source, float],
    block_length: int = 1024,
    shard_blocks: int = 16_384,
    seed: int = 0,
) -> Mix:
    """Sample each source's target, rounded to whole tokens, from the output of `measure`.

    A source is read in full before any of it repeats. Its final block and last slot may be partial.
    Each row is a separate document regardless of its id, and rows of size 0 are never sampled. The
    result is deterministic for given rows and `seed`, regardless of row order or partitioning.
    """
    spark = doc_sizes.sparkSession
    sizes = source_sizes(doc_sizes)
    sources = spark.createDataFrame(_build_source_table(sizes, targets))
    ranked_docs = with_running_total(
        doc_sizes.join(
            F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
        ).drop("name"),
        "size",
        ["source_number", F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "size"],
    ).withColumnRenamed("rank", "row")

    quotas = [
        round(targets.get(source, 0)) if size else 0 for source, size in sizes.items()
    ]
    schedule = _BlockSchedule(
        list(sizes.values()), quotas, block_length, shard_blocks, seed
    )
    num_partitions = max(1, min(schedule.shards, get_shuffle_partitions(doc_sizes)))
    slots = map_partitions(
        spark.range(schedule.shards, numPartitions=num_partitions),
        lambda batches: schedule.slots(
            {n for batch in batches for n in batch["id"].to_pylist()}
        ),
        "shard long, slot long, source_number int, epoch long, block long, slot_length long",
    )
    # Prevent a broadcast join: Spark's size estimate ignores that each shard expands to many slots.
    segments = (
        _split_into_block_segments(ranked_docs, block_length)
        .join(slots.hint("merge"), ["source_number", "block"])
        .withColumn("length", F.least("length", F.col("slot_length") - F.col("offset")))
        .filter("length > 0")
        .select(
            "shard",
            "slot",
            "offset",
            "source",
            "epoch",
            "row",
            "doc_id",
            "start",
            "length",
        )
    )
    return Mix(
        ranked_docs.select("row", "doc_id", "source", "size", "source_size", "target"),
        segments,
    )


def count_sampled_tokens(mix: Mix) -> DataFrame:
    """Return `mix.documents` with each document's sampled token count, `taken`, including repeats."""
    token_counts = mix.segments.groupBy("row").agg(F.sum("length").alias("taken"))
    return (
        mix.documents.join(token_counts, "row", "left").fillna({"taken": 0}).drop("row")
    )


def select_whole_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Approximate the mix with whole rows of `docs`, for downstream steps that do their own packing.

    A document is emitted each time its middle token is sampled, which meets the targets on average.
    Rows that share a `doc_id` each use the rounded mean of their repeat counts.
    """
    midpoint_offset = F.floor(F.col("size") / 2) - F.col("start")
    contains_midpoint = (midpoint_offset >= 0) & (midpoint_offset < F.col("length"))
    row_copies = (
        mix.documents.join(mix.segments.select("row", "start", "length"), "row", "left")
        .groupBy("row", "doc_id")
        .agg(F.count_if(contains_midpoint).alias("copies"))
    )
    doc_copies = row_copies.groupBy("doc_id").agg(
        F.round(F.avg("copies")).cast("int").alias("copies")
    )
    # There is one count per document, so never broadcast them. A hash join avoids sorting the texts.
    docs_with_copies = docs.select(F.struct("*").alias("doc")).join(
        doc_copies.hint("shuffle_hash"), F.col("doc.doc_id").eqNullSafe(F.col("doc_id"))
    )
    return docs_with_copies.select(F.inline(F.array_repeat("doc", "copies")))


def _build_source_table(
    sizes: Mapping[Source, int], targets: Mapping[Source, float]
) -> pa.Table:
    """Build the source lookup table.

    Uses Arrow because Spark would start a second set of Python workers to read a list of rows.
    """
    totals = np.array(list(sizes.values()), np.int64)
    columns = {
        "name": pa.array(list(sizes), pa.string()),
        "source_number": np.arange(len(sizes), dtype=np.int32),
        "source_size": totals,
        "source_start": sizes_to_offsets(totals)[:-1],
        "target": np.array([targets.get(source, 0) for source in sizes], float),
    }
    return pa.table(columns)


def _split_into_block_segments(ranked_docs: DataFrame, block_length: int) -> DataFrame:
    """Split each document into one row per source block that it overlaps."""
    end = F.col("running_total") - F.col("source_start")
    spans = ranked_docs.filter("size > 0").withColumns(
        {"begin": end - F.col("size"), "end": end}
    )
    blocks = F.expr(f"sequence(begin DIV {block_length}, (end - 1) DIV {block_length})")
    block_start = F.col("block") * block_length
    segment_start = F.greatest("begin", block_start)
    return spans.withColumn("block", F.explode(blocks)).select(
        "source_number",
        "block",
        "source",
        "row",
        "doc_id",
        (segment_start - block_start).alias("offset"),
        (segment_start - F.col("begin")).alias("start"),
        (F.least("end", block_start + block_length) - segment_start).alias("length"),
    )


class _BlockSchedule:
    """Deterministic assignment of blocks to slots. Any task can compute any shard from the seed."""

    def __init__(self, sizes, quotas, block_length: int, shard_blocks: int, seed: int):
        self._sizes = np.maximum(np.array(sizes, np.int64), 1)
        self._quotas = np.array(quotas, np.int64)
        self._block_length = block_length
        self._shard_blocks = shard_blocks
        self._seed = seed
        self._blocks = -(-self._sizes // block_length)
        epochs, remainder = np.divmod(self._quotas, self._sizes)
        self._slots = epochs * self._blocks + -(-remainder // block_length)
        self.shards = -(-int(self._slots.sum()) // shard_blocks)

    def slots(self, shards: set[int]) -> Iterator[dict[str, np.ndarray]]:
        for shard, (prior_counts, counts) in zip(
            range(max(shards, default=-1) + 1), self._draws()
        ):
            if shard not in shards:
                continue
            slot_order = np.random.default_rng([self._seed, shard, 1]).permutation(
                counts.sum()
            )
            offsets = sizes_to_offsets(counts)
            for source in np.flatnonzero(counts).tolist():
                yield {
                    "shard": np.full(counts[source], shard),
                    "slot": slot_order[offsets[source] : offsets[source + 1]],
                    **self._blocks_at(
                        source, prior_counts[source] + np.arange(counts[source])
                    ),
                }

    def _draws(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each shard, yield the slot counts per source in all prior shards and in this one."""
        remaining = self._slots.copy()
        for shard in count():
            rng = np.random.default_rng([self._seed, shard])
            prior_counts = self._slots - remaining
            counts = np.zeros_like(remaining)
            while open_slots := min(self._shard_blocks - counts.sum(), remaining.sum()):
                sampled = np.minimum(
                    rng.multinomial(open_slots, remaining / remaining.sum()), remaining
                )
                counts += sampled
                remaining -= sampled
            yield prior_counts, counts

    def _blocks_at(
        self, source: int, slot_indices: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Map a source's `slot_indices` to blocks. A partial final block is last in each epoch."""
        size = self._sizes[source]
        full_blocks = int(self._sizes[source] // self._block_length)
        epochs, positions = np.divmod(slot_indices, self._blocks[source])
        blocks = positions.copy()
        for epoch in np.unique(epochs).tolist():
            permute_mask = (epochs == epoch) & (positions < full_blocks)
            blocks[permute_mask] = permute(
                positions[permute_mask], full_blocks, [self._seed, source, epoch]
            )
        remaining_tokens = (
            np.minimum(size, self._quotas[source] - epochs * size)
            - positions * self._block_length
        )
        return {
            "source_number": np.full(len(slot_indices), source),
            "epoch": epochs,
            "block": blocks,
            "slot_length": np.minimum(remaining_tokens, self._block_length),
        }
