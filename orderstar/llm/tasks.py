"""Run NumPy code on a Spark task's Arrow batches, a few megabytes of text at a time."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderstar.sources.files import write_bytes
from orderstar.sources.scratch import application_path

# Intermediate arrays are about 10x the size of their text. A text over this size gets its own slice.
SLICE_BYTES = 2 * 2**20
# Each batch is held off-heap twice, by the JVM and by the Python worker. Spark closes a batch just
# after it exceeds this size, so leave headroom for it to fit in an 8 MB buffer.
BATCH_BYTES = 7 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition's batches through `func`, which yields columns matching `schema`."""
    ship_library(rows.sparkSession.sparkContext)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches):
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(dict(columns)).select(
                arrow_schema.names
            ).cast(arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_texts(
    rows: DataFrame, func: Callable[[pa.RecordBatch, pa.Array], Columns], schema: str
) -> DataFrame:
    """Apply `func` to slices of `rows` and their `text`, with nulls replaced by empty strings."""

    def process_partition(batches):
        for batch in batches:
            for start, texts in _iter_text_slices(batch["text"]):
                yield func(batch.slice(start, len(texts)), texts)

    _set_default_batch_limit(rows.sparkSession)
    return map_partitions(rows, process_partition, schema)


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF returning one value per text. `func` receives nulls as empty strings."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for _, text_slice in _iter_text_slices(texts)]
        )

    _set_default_batch_limit(SparkSession.active())
    return make_arrow_udf(run, return_type)


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a vectorized UDF from a function that operates on Arrow arrays."""
    ship_library(SparkSession.active().sparkContext)
    return F.arrow_udf(func, return_type)


def as_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of string or binary `values` and the offsets delimiting them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Build a large string or binary array from `data` and `offsets` without copying `data`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment `sizes` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


@cache
def ship_library(context: SparkContext) -> None:
    """Zip this package and ship it to the executors, unless it was deployed as an archive."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = application_path(SparkSession.active(), package_dir.name) + ".zip"
    write_bytes(context, path, archive.getvalue())
    context.addPyFile(path)


def _set_default_batch_limit(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES` unless already configured. Does not affect results."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def _iter_text_slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=-1))
    for start, end in pairwise([*starts.tolist(), len(texts)]):
        # Copy the slice: Arrow's `ascii_lower` corrupts a cast slice with a nonzero buffer offset.
        yield start, pa.concat_arrays([texts[start:end]]).cast(
            pa.large_string()
        ).fill_null("")
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()
