"""Rank each document's word shingles by corpus-wide frequency, rarest first.

One row per shingle would shuffle many times the size of the text. Instead, documents are
hash-partitioned into fixed-size shards and shingles are counted in hash slots, with each reducer
(`counter`) owning a range of slots. Each shard, as the requester (`asker`), sends each reducer one
packed list of slots and local counts, and receives the global totals. A shingle that appears in
every document therefore costs one entry per shard.

With millions of shards and reducers, those lists would shrink to single slots. Each requester
therefore contacts at most `FAN_OUT` reducers, which merge their requests and forward them to the
next round over narrower slot ranges, as in a butterfly network. One round handles 32 GB of text and
two rounds handle 128 TB.

Hash collisions can overestimate a shingle's frequency. This does not affect correctness: the order
only has to be globally consistent, and a total of 1 still guarantees that a shingle is unique.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from fractions import Fraction
from hashlib import blake2b
from itertools import count, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchyard.llm import batches
from matchyard.llm.batches import lengths_to_offsets, pack, unpack
from matchyard.llm.columns import document_key

SHARD_BYTES = 8 << 20
FAN_OUT = 4096

# At roughly six bytes per shingle, this gives a slot collision rate of about 2%.
_SLOTS_PER_BYTE = 8
_ROW_BYTES = 100
_WORD_BYTES = bytes(byte not in batches.WHITE_SPACE for byte in range(256))
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_QUESTIONS = "asker int, counter int, gaps binary, counts binary"
_ANSWERS = "asker int, counter int, totals binary"


@dataclass(frozen=True)
class _CountingRound:
    """One round of count requests, with `stride` reducers per slot range (one in the last round)."""

    fan_out: int
    stride: int
    slots_per_counter: int

    @classmethod
    def first(cls, num_shards: int, slots: int) -> _CountingRound:
        num_rounds = next(n for n in count(1) if FAN_OUT**n >= num_shards)
        fan_out = next(n for n in count(1) if n**num_rounds >= num_shards)
        return cls(
            fan_out, fan_out ** (num_rounds - 1), ceil(slots / fan_out**num_rounds)
        )

    @property
    def slots(self) -> int:
        """The size of the slot range covered by one requester."""
        return self.fan_out * self.stride * self.slots_per_counter

    def following(self) -> _CountingRound:
        return replace(self, stride=self.stride // self.fan_out)

    def questions(
        self, asker: pa.Scalar, slots: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Build one request per reducer: sorted `slots` delta-encoded as `gaps`, plus `counts`."""
        range_ids = slots // (self.stride * self.slots_per_counter)
        offsets = batches.find_run_offsets(range_ids)
        spans = [slice(*span) for span in pairwise(offsets)]
        reducer_ids = (
            range_ids[offsets[:-1]] * self.stride + asker.as_py() % self.stride
        )
        deltas = [pack(np.diff(slots[span], prepend=0)) for span in spans]
        columns = {
            "asker": pa.repeat(asker, len(spans)),
            "counter": reducer_ids.astype(np.int32),
            "gaps": pa.array(deltas, pa.binary()),
            "counts": pa.array([pack(counts[span]) for span in spans], pa.binary()),
        }
        return pa.table(columns)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each ASCII-lowercased text."""
    word_hashes, offsets = batches.hash_tokens(
        *batches.to_byte_buffer(pc.ascii_lower(texts)), _WORD_BYTES
    )
    # Zero-pad each text so that one with fewer than `shingle_size` words still yields a shingle.
    pad_width = shingle_size - 1
    padded = np.insert(word_hashes, np.repeat(offsets[1:], pad_width), 0)
    hashes = np.zeros(len(padded) - pad_width, np.uint64)
    for i in range(shingle_size):
        hashes = hashes * _MULTIPLIER + padded[i : i + len(hashes)]

    word_counts = np.diff(offsets)
    starts = offsets[:-1] + pad_width * np.arange(len(word_counts))
    ends = starts + np.maximum(word_counts - pad_width, word_counts > 0)
    sorted_hashes = (np.sort(hashes[start:end]) for start, end in zip(starts, ends))
    return [
        doc_hashes[batches.find_run_offsets(doc_hashes)[:-1]]
        for doc_hashes in sorted_hashes
    ]


def rank_shingles_by_frequency(
    docs: DataFrame,
    shingle_size: int,
    min_shared_ratio: Fraction,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the `key`, shingle set `size` and ranked shingles per row of `docs(doc_id, text)`.

    Three columns are null unless at least `min_shared_ratio` of the set occurs in other documents:
    `shingles` (the shared shingles, rarest first), `digest` (a hash of the full set) and
    `typicality` (highest for the original among edited copies). Each task needs roughly 20 times
    `shard_bytes` of memory.
    """
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES
    total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 1
    num_shards, num_tasks = batches.plan_shards_and_tasks(
        docs.sparkSession, total_bytes, shard_bytes
    )
    first_round = _CountingRound.first(num_shards, _SLOTS_PER_BYTE * total_bytes)

    def build_sets_and_slots(shard: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
        slices = batches.slice_batches(shard.to_batches())
        shingle_sets = [
            hashes
            for batch in slices
            for hashes in build_shingle_sets(batch["text"], shingle_size)
        ]
        return shingle_sets, (
            np.concatenate(shingle_sets) % np.uint64(first_round.slots)
        ).view(np.int64)

    def build_requests(shard: pa.Table) -> pa.Table:
        slots, counts = np.unique(build_sets_and_slots(shard)[1], return_counts=True)
        return first_round.questions(shard["shard"][0], slots, counts)

    def rank_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
        shingle_sets, slots = build_sets_and_slots(shard)
        frequencies = _concat_in_slot_order(responses)[
            np.unique(slots, return_inverse=True)[1]
        ]
        return _rank_shingle_sets(
            shingle_sets, frequencies, min_shared_ratio
        ).add_column(0, "key", shard["key"])

    keyed_docs = docs.select(document_key().alias("key"), "text")
    shard_id = F.pmod(F.xxhash64("key"), F.lit(num_shards)).cast("int")
    by_shard = keyed_docs.withColumn("shard", shard_id).repartitionById(
        num_tasks, "shard"
    )
    responses = _resolve_count_requests(
        by_shard.groupBy("shard").applyInArrow(build_requests, _QUESTIONS),
        first_round,
        num_tasks,
    )
    fields_ddl = "size bigint, shingles array<bigint>, digest binary, typicality double"
    schema = StructType([keyed_docs.schema["key"], *StructType.fromDDL(fields_ddl)])
    return (
        by_shard.groupBy("shard")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(rank_shard, schema)
    )


def _resolve_count_requests(
    requests: DataFrame, current_round: _CountingRound, num_tasks: int
) -> DataFrame:
    """Return each request's slot `totals` across all shards, partitioned by requester."""

    def build_responses(group: pa.Table) -> pa.Table:
        return _build_count_responses(group, None)

    def forward_requests(group: pa.Table) -> pa.Table:
        slots, counts, _ = _merge_count_requests(group)
        return current_round.following().questions(group["counter"][0], slots, counts)

    by_reducer = requests.repartitionById(num_tasks, "counter").groupBy("counter")
    if current_round.stride == 1:
        responses = by_reducer.applyInArrow(build_responses, _ANSWERS)
    else:
        downstream_requests = by_reducer.applyInArrow(forward_requests, _QUESTIONS)
        downstream_responses = _resolve_count_requests(
            downstream_requests, current_round.following(), num_tasks
        )
        responses = by_reducer.cogroup(
            downstream_responses.groupBy("asker")
        ).applyInArrow(_build_count_responses, _ANSWERS)
    return responses.repartitionById(num_tasks, "asker")


def _merge_count_requests(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Merge one reducer's requests into distinct slots, summed counts and per-request indices."""
    requested_slots = [
        np.cumsum(unpack(deltas)) for deltas in requests["gaps"].to_pylist()
    ]
    counts = np.concatenate([*map(unpack, requests["counts"].to_pylist())])
    slots, indices = np.unique(np.concatenate(requested_slots), return_inverse=True)
    indices_by_request = np.split(
        indices, lengths_to_offsets([*map(len, requested_slots)])[1:-1]
    )
    return slots, np.bincount(indices, counts), indices_by_request


def _build_count_responses(
    requests: pa.Table, downstream_responses: pa.Table | None
) -> pa.Table:
    """Build one reducer's responses from `downstream_responses`, or from its own counts if None."""
    _, counts, indices_by_request = _merge_count_requests(requests)
    totals = (
        counts
        if downstream_responses is None
        else _concat_in_slot_order(downstream_responses)
    )
    packed = [pack(totals[indices]) for indices in indices_by_request]
    return requests.select(["asker", "counter"]).append_column(
        "totals", pa.array(packed)
    )


def _concat_in_slot_order(responses: pa.Table) -> np.ndarray:
    packed = responses.sort_by("counter")["totals"].to_pylist()
    return np.concatenate([np.empty(0, np.int64), *map(unpack, packed)])


def _rank_shingle_sets(
    shingle_sets: list[np.ndarray], frequencies: np.ndarray, min_shared_ratio: Fraction
) -> pa.Table:
    sizes = np.array([len(hashes) for hashes in shingle_sets], np.int64)
    offsets = lengths_to_offsets(sizes)
    num_shared = np.diff(lengths_to_offsets(frequencies > 1)[offsets])
    is_candidate = (num_shared > 0) & (
        num_shared * min_shared_ratio.denominator >= sizes * min_shared_ratio.numerator
    )
    shingles, digests, typicality = ([None] * len(shingle_sets) for _ in range(3))
    for row in np.flatnonzero(is_candidate):
        row_freqs = frequencies[offsets[row] : offsets[row + 1]]
        shingles[row] = shingle_sets[row][
            np.argsort(row_freqs, stable=True)[-num_shared[row] :]
        ].view(np.int64)
        digests[row] = blake2b(shingle_sets[row].tobytes(), digest_size=16).digest()
        typicality[row] = np.log(row_freqs).sum() / np.sqrt(len(row_freqs))
    columns = {
        "size": sizes,
        "shingles": pa.array(shingles, pa.list_(pa.int64())),
        "digest": pa.array(digests, pa.binary()),
        "typicality": pa.array(typicality, pa.float64()),
    }
    return pa.table(columns)
