"""Vectorized text processing within a task, using flat NumPy arrays over Arrow buffers.

A list of lists is stored as its flattened values plus `offsets`: list `i` is
`values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchyard.llm.columns import quoted_col
from matchyard.runtime import shuffle_partitions

# Process text in slices of this size, since intermediate arrays are tens of times larger.
SLICE_BYTES = 1 << 20

# Shards beyond this limit share tasks, unless the session configures more shuffle partitions.
MAX_TASKS = 1 << 16

WHITE_SPACE = b" \t\n\v\f\r"

_LOW_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


def map_texts(
    docs: DataFrame,
    compute_fn: Callable[[pa.Array], Sequence[pa.Array]],
    fields_ddl: str,
    keep: Sequence[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the `fields_ddl` columns by applying `compute_fn` to slices of `text`, without a shuffle.

    The input columns in `keep` (all by default) pass through, unless a new column has the same name.
    """
    added_schema = StructType.fromDDL(fields_ddl)
    column_names = docs.columns if keep is None else keep
    passthrough_schema = docs.select(
        *(
            quoted_col(name)
            for name in column_names
            if name.lower() not in added_schema.names
        )
    ).schema
    output_schema = StructType([*passthrough_schema, *added_schema])

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            texts, *passthrough_arrays = batch.columns
            yield pa.record_batch(
                [*passthrough_arrays, *compute_fn(texts)], names=output_schema.names
            )

    passthrough_cols = [
        quoted_col(name).alias(f"kept_{i}")
        for i, name in enumerate(passthrough_schema.names)
    ]
    return docs.select(
        F.make_valid_utf8("text").alias("text"), *passthrough_cols
    ).mapInArrow(append_columns, output_schema)


def plan_shards_and_tasks(
    spark: SparkSession, total_bytes: int, shard_bytes: int
) -> tuple[int, int]:
    """Return the shard and task counts for an average shard size of at most `shard_bytes`."""
    num_partitions = shuffle_partitions(spark)
    num_shards = max(num_partitions, ceil(total_bytes / shard_bytes))
    return num_shards, max(num_partitions, min(num_shards, MAX_TASKS))


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `size` bytes of `text` each."""
    for batch in filter(len, batches):
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(find_run_offsets(np.cumsum(lengths) // size)):
            yield batch.slice(start, end - start)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    return np.flatnonzero(_find_run_boundaries(values))


def get_list_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each value's parent list index and its position in that list."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices],
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def hash_tokens(
    data: np.ndarray, offsets: np.ndarray, byte_classes: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every token, and each text's offset into those hashes.

    `byte_classes` maps each byte value to a class. A token is a run of bytes of the same class;
    class 0 marks delimiters.
    """
    classes = translate(data, byte_classes)
    is_boundary = _find_run_boundaries(classes)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(classes[boundaries[:-1]])
    starts = boundaries[token_runs]
    return _hash_spans(
        data, starts, boundaries[token_runs + 1] - starts
    ), np.searchsorted(starts, offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    data, offsets = to_byte_buffer(strings)
    return _hash_spans(data, offsets[:-1], np.diff(offsets))


def hash_pairs(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each hash with the corresponding integer in `values` into a new 64-bit hash."""
    return _splitmix64(_splitmix64(hashes) + values.astype(np.uint64))


def pack(values: np.ndarray) -> bytes:
    """Compress integers to reduce shuffle size, using zigzag encoding, byte planes and zstd."""
    values = values.astype("<i8").ravel()
    zigzag = (values << 1) ^ (values >> 63)
    byte_planes = zigzag.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(4) + pa.compress(byte_planes, "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    count = int.from_bytes(packed[:4])
    byte_planes = np.frombuffer(pa.decompress(packed[4:], 8 * count, "zstd"), np.uint8)
    zigzag = np.frombuffer(byte_planes.reshape(8, count).T.tobytes(), "<u8")
    return (zigzag >> 1).astype(np.int64) ^ -(zigzag & 1).astype(np.int64)


def _find_run_boundaries(values: np.ndarray) -> np.ndarray:
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return is_boundary


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans in 8-byte chunks, so that most words need a single step."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunk(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunk = uint64_windows[start] & _LOW_BYTES[np.minimum(remaining, 8)]
        return _splitmix64(_splitmix64(chunk) + remaining.view(np.uint64))

    hashes = hash_chunk(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    parent_indices, chunk_indices = get_list_positions((lengths[long_spans] - 1) // 8)
    span_indices = long_spans[parent_indices]
    chunk_offsets = 8 * (chunk_indices + 1)
    np.add.at(
        hashes,
        span_indices,
        hash_chunk(
            starts[span_indices] + chunk_offsets, lengths[span_indices] - chunk_offsets
        ),
    )
    return hashes


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
