"""Tests that the NumPy helpers match their pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from matchyard.llm import batches
from tests.llm.corpus import split_words

property_settings = settings(deadline=None, database=None, max_examples=200)
WORD_BYTES = bytes(byte not in batches.WHITE_SPACE for byte in range(256))


@property_settings
@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_pack_unpack_round_trips_int64(numbers):
    assert batches.unpack(batches.pack(np.array(numbers, np.int64))).tolist() == numbers


@property_settings
@given(st.lists(st.none() | st.text("aaaaaaab\x00é \n", max_size=60), min_size=1))
def test_token_hashes_match_iff_tokens_match(texts):
    sliced = pa.array(["skipped", *texts], pa.string()).slice(1)
    hashes, offsets = batches.hash_tokens(*batches.to_byte_buffer(sliced), WORD_BYTES)
    words = [word for text in texts for word in split_words(text)]
    assert np.diff(offsets).tolist() == [len(split_words(text)) for text in texts]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_slice_batches_preserves_rows_and_order():
    texts = ["a" * 7, None, "b" * 100, "", "c" * 4, "d" * 4]
    slices = list(batches.slice_batches([pa.record_batch({"text": texts})], size=10))
    assert len(slices) > 1
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts
