"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000).

Every word has a fixed, sparse, random index vector. Its word vector is the sum of its neighbours'
index vectors over all occurrences, so words in similar contexts get similar vectors. Words are
hashed into a fixed number of buckets, which bounds the table size for any vocabulary. A run of
punctuation counts as a word, and case is preserved: both are strong signals of text quality.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from matchyard.llm.batches import (
    WHITE_SPACE,
    to_byte_buffer,
    pack,
    slice_batches,
    hash_tokens,
    unpack,
)

NUM_HASH_BUCKETS = 1 << 16
DIMENSIONS = 64

# Per-task partial sums are split into blocks and merged within groups of tasks, then globally.
_NUM_BLOCKS = 64
_TASKS_PER_GROUP = 512
_WORDS_PER_BATCH = 4096

_BYTE_CLASSES = bytes(
    0 if byte in WHITE_SPACE else 1 + (chr(byte) in string.punctuation)
    for byte in range(256)
)


def learn_vectors(
    docs: DataFrame,
    slots: int = NUM_HASH_BUCKETS,
    dimensions: int = DIMENSIONS,
    seed: int = 0,
) -> np.ndarray:
    """Learn a unit vector per hash bucket from all words in `text`. Empty buckets get zeros.

    The sums are integers, so the result does not depend on how the input is partitioned.
    """
    # An index vector has one +1 and one -1, at separate positions for left and right neighbours.
    index_positions = np.random.default_rng(seed).integers(
        dimensions, size=(2, 2, slots), dtype=np.int16
    )

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(slots * dimensions, np.int64)
        for batch in slice_batches(batches):
            word_ids, offsets = _hash_to_buckets(batch["text"], slots)
            right_indices = np.delete(np.arange(len(word_ids) + 1), offsets)
            bigrams = word_ids[right_indices - 1], word_ids[right_indices]
            for (word, neighbour), (positive, negative) in zip(
                (bigrams, bigrams[::-1]), index_positions
            ):
                np.add.at(sums, word * dimensions + positive[neighbour], 1)
                np.add.at(sums, word * dimensions + negative[neighbour], -1)
        task_group = TaskContext.get().partitionId() // _TASKS_PER_GROUP
        for block_id, block_sums in enumerate(np.array_split(sums, _NUM_BLOCKS)):
            if block_sums.any():
                yield pa.record_batch(
                    {
                        "block": [block_id],
                        "cohort": [task_group],
                        "sums": [pack(block_sums)],
                    }
                )

    def merge_sums(partial_sums: pa.Table) -> pa.Table:
        total = sum(unpack(packed.as_py()) for packed in partial_sums["sums"])
        return (
            partial_sums.slice(0, 1)
            .drop_columns("sums")
            .append_column("sums", [[pack(total)]])
        )

    schema = "block bigint, cohort bigint, sums binary"
    partial_sums = docs.select("text").mapInArrow(compute_partial_sums, schema)
    group_sums = partial_sums.groupBy("block", "cohort").applyInArrow(
        merge_sums, schema
    )
    vectors = np.zeros((slots, dimensions), np.float32)
    blocks = np.array_split(vectors.reshape(-1), _NUM_BLOCKS)
    for block_id, _, sums in (
        group_sums.groupBy("block").applyInArrow(merge_sums, schema).collect()
    ):
        blocks[block_id][:] = unpack(sums)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool the word vectors of each text into one feature row.

    The features are the mean, standard deviation, mean adjacent-word similarity and log word count.
    """
    word_ids, offsets = _hash_to_buckets(texts, len(vectors))
    sums, squares = np.zeros((2, len(texts), vectors.shape[1]))
    similarity = np.zeros((len(texts), 1))
    for row, (text_start, text_end) in enumerate(pairwise(offsets.tolist())):
        for start in range(text_start, text_end, _WORDS_PER_BATCH):
            with_next = vectors.take(
                word_ids[start : min(start + _WORDS_PER_BATCH + 1, text_end)], axis=0
            )
            batch = with_next[:_WORDS_PER_BATCH]
            sums[row] += np.einsum("ij->j", batch)
            squares[row] += np.einsum("ij,ij->j", batch, batch)
            similarity[row] += np.einsum("ij,ij", with_next[:-1], with_next[1:])
    counts = np.diff(offsets)[:, None]
    means, squares, similarity = (
        total / np.maximum(counts, 1) for total in (sums, squares, similarity)
    )
    stddevs = np.sqrt(np.maximum(squares - means**2, 0))
    return np.hstack([means, stddevs, similarity, np.log1p(counts)]).astype(np.float32)


def pooled_dimension(vectors: np.ndarray) -> int:
    return 2 * vectors.shape[1] + 2


def _hash_to_buckets(texts: pa.Array, slots: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = hash_tokens(*to_byte_buffer(texts), _BYTE_CLASSES)
    return (hashes % np.uint64(slots)).view(np.int64), offsets
