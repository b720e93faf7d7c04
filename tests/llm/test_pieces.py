"""Test encoding and decoding against the SentencePiece library."""

import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from matchyard.llm import pieces, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    clashes_survive,
    documents,
    read_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def codec():
    return pieces.SentencePieceCodec(queries.piece_model_path())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=queries.piece_model_path())


def assert_codec_matches_library(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    expected = [library.encode(text or "") for text in texts]
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        library.decode(sequence) for sequence in expected
    ]


def test_edge_case_texts_and_merge_ties_match_library(codec, library):
    runs = [
        unit * count + "x"
        for unit in (" ", "a", "=", "ab", "\r", "▁ ")
        for count in range(70)
    ]
    assert_codec_matches_library(
        codec, library, [*EDGE_CASE_TEXTS, *runs, "<s> <unk> <0x41>"]
    )


def test_words_around_long_word_threshold_match_library(codec, library):
    rng = random.Random(5)
    threshold = pieces.LONG_WORD_THRESHOLD
    lengths = [*range(threshold - 3, threshold + 3), 20_000]
    words = ["".join(rng.choices("etaoinshr", k=length)) for length in lengths]
    assert_codec_matches_library(
        codec, library, words + [" " * length for length in lengths]
    )


def test_random_piece_concatenations_match_library(codec, library):
    rng = random.Random(6)
    ids = [rng.choices(range(library.vocab_size()), k=20) for _ in range(3000)]
    assert_codec_matches_library(
        codec,
        library,
        ["".join(map(library.id_to_piece, sequence)) for sequence in ids],
    )


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.none() | st.text()))
def test_arbitrary_unicode_matches_library(codec, library, texts):
    assert_codec_matches_library(codec, library, texts)


def test_decodes_noncanonical_sequences_and_rejects_out_of_range_ids(codec, library):
    rng = random.Random(7)
    id_pool = [*range(259), *[0, 259, 264, 28705] * 30]
    ids = [[1, *rng.choices(id_pool, k=rng.randrange(6)), 2] for _ in range(2000)]
    assert codec.decode(pa.array(ids)).to_pylist() == [
        library.decode(sequence) for sequence in ids
    ]
    with pytest.raises(ValueError, match="ids must lie"):
        codec.decode(pa.array([[library.vocab_size()]]))


def test_rejects_non_bpe_model(tmp_path):
    unigram_spec = bytes([2 << 3 | 2, 2, 3 << 3, 1])
    (tmp_path / "model").write_bytes(
        Path(queries.piece_model_path()).read_bytes() + unigram_spec
    )
    with pytest.raises(ValueError, match="is not BPE"):
        pieces.SentencePieceCodec(tmp_path / "model")


def test_spark_round_trip_preserves_text_and_passthrough_columns(spark):
    texts = ["Grüße  aus 東京\n", "", None] * 2
    model_path = queries.piece_model_path()
    encoded = pieces.encode(
        with_conflicting_columns(documents(spark, texts)).selectExpr("*", "1 ids"),
        model_path,
    )
    rows = encoded.withColumn("decoded", pieces.decode("ids", model_path)).collect()
    assert [(row.text, row.decoded) for row in rows] == [
        (text, text or "") for text in texts
    ]
    assert all(map(clashes_survive, rows))
    assert pieces.encode(documents(spark, []), model_path).collect() == []


def test_sample_documents_match_library(spark, sample_dir, library):
    def build_expected_row(doc):
        ids = library.encode(doc["text"])
        hash_inputs = ",".join(map(str, ids)), library.decode(ids)
        return (
            doc["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in hash_inputs),
        )

    rows = queries.sentencepiece_round_trip(spark, sample_dir).collect()
    assert sorted(rows) == sorted(map(build_expected_row, read_rows(sample_dir)))
