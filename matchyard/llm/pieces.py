"""SentencePiece BPE encoding and decoding, vectorised over all words in a batch.

The distinct words in a batch are concatenated into one symbol array. Each merge step finds every
word's best-ranked pair with a segmented minimum, merges its leftmost occurrence in all words at
once, and compacts the array, until no mergeable pair remains. Token ids match those of the
SentencePiece library.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchyard.llm.batches import (
    from_byte_buffer,
    to_byte_buffer,
    to_list_array,
    map_texts,
    lengths_to_offsets,
)
from matchyard.llm.piece_model import SPACE_MARK, PieceType, read_model

# Larger than the default slice size, because words repeated within a slice are merged only once.
SLICE_BYTES = 2 << 20

# The vectorised path merges one pair per word per step, so its cost is quadratic in word length.
# Words with more symbols than this use a heap-based path that produces identical merges.
LONG_WORD_THRESHOLD = 256

_SPACE = ord(" ")
_NONE = -1


def encode(
    docs: DataFrame, model_path: str | Path, keep: Sequence[str] | None = None
) -> DataFrame:
    """Tokenise the full `text` into an `ids` column, without BOS or EOS tokens.

    Null or empty text yields no ids. Rows are encoded independently, so duplicates are preserved
    and empty input gives empty output. The `keep` columns (default: all) are retained, except for
    an existing `ids` column. The model is loaded on the driver and shipped to the executors.
    """
    codec = SentencePieceCodec(model_path)
    return map_texts(
        docs, lambda texts: [codec.encode(texts)], "ids array<int>", keep, SLICE_BYTES
    )


def decode(ids: Column | str, model_path: str | Path) -> Column:
    """Decode token id arrays to text. Null gives an empty string; out-of-range ids are an error."""
    codec = SentencePieceCodec(model_path)

    @F.arrow_udf("string")
    def decoded(batch: pa.Array) -> pa.Array:
        return codec.decode(batch)

    return decoded(ids)


def encode_and_decode(
    docs: DataFrame, model_path: str | Path, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add `ids` as in `encode`, plus the round-tripped `decoded` text, in a single pass."""
    codec = SentencePieceCodec(model_path)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return map_texts(
        docs, round_trip, "ids array<int>, decoded string", keep, SLICE_BYTES
    )


class SentencePieceCodec:
    """An encoder and decoder that stores the model as lookup arrays. A symbol is a piece id."""

    def __init__(self, model_path: str | Path):
        model = read_model(model_path)
        self.size = len(model.texts)
        self.dummy_prefix = model.dummy_prefix
        piece_types = np.array(model.kinds)
        vocab = {
            model.texts[piece_id]: piece_id
            for piece_id in np.flatnonzero(piece_types == PieceType.NORMAL).tolist()
        }

        char_to_id = {
            ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1
        }
        self.of_character = np.full(max(char_to_id) + 2, _NONE, np.int32)
        self.of_character[list(char_to_id)] = list(char_to_id.values())
        byte_pieces = sorted(
            np.flatnonzero(piece_types == PieceType.BYTE), key=model.texts.__getitem__
        )
        self.of_byte = np.array(byte_pieces, np.int32)

        merges = [
            (vocab[text[:split]], vocab[text[split:]], piece_id)
            for text, piece_id in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        ]
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self.pairs = pd.Index(left * self.size + right)
        self.merged = merged.astype(np.int32)
        ranks = np.unique(-np.array(model.scores), return_inverse=True)[1]
        # Append a sentinel so that pair index -1 (no mergeable pair) gets the worst rank.
        self.ranks = np.append(ranks[merged], self.size).astype(np.int32)
        self.never_merges = ~np.isin(np.arange(self.size), [left, right])

        surfaces = np.array([text.encode() for text in model.texts], object)
        prefix = b" " if self.dummy_prefix else b""
        first_token_surfaces = np.array(
            [text.removeprefix(prefix) for text in surfaces], object
        )
        for table in (surfaces, first_token_surfaces):
            table[self.of_byte] = np.array(
                [bytes([byte]) for byte in range(256)], object
            )
            table[piece_types == PieceType.UNKNOWN] = model.unknown_surface
        self.surfaces = pa.array([*surfaces, *first_token_surfaces], pa.large_binary())
        self.is_visible = piece_types != PieceType.CONTROL

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, text_offsets = self._words(texts)
        dict_encoded = words.dictionary_encode()
        symbols, offsets = self._symbols(dict_encoded.dictionary)
        merged = self._merge(symbols, offsets)
        is_token = merged != _NONE
        encoded = to_list_array(
            merged[is_token], lengths_to_offsets(is_token)[offsets]
        ).take(dict_encoded.indices)
        return to_list_array(encoded.values, encoded.offsets.to_numpy()[text_offsets])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode ids, dropping control tokens and replacing each invalid UTF-8 byte with U+FFFD."""
        ids = id_lists.flatten().fill_null(_NONE).to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < self.size:
            raise ValueError(f"ids must lie between 0 and {self.size - 1}")
        is_visible = self.is_visible[ids]
        offsets = lengths_to_offsets(is_visible)[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        ids = ids[is_visible]
        ids[offsets[:-1][np.diff(offsets) > 0]] += self.size
        data, surface_offsets = to_byte_buffer(self.surfaces.take(ids))
        texts = from_byte_buffer(data, surface_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array([re.sub(r"[\udc80-\udcff]", "�", text) for text in escaped])

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words, keeping leading spaces. Return the words and per-text offsets."""
        data, offsets = to_byte_buffer(pc.replace_substring(texts, SPACE_MARK, " "))
        needs_prefix = (np.diff(offsets) > 0) & self.dummy_prefix
        data = np.insert(data, offsets[:-1][needs_prefix], _SPACE)
        offsets = offsets + lengths_to_offsets(needs_prefix)
        is_space = data == _SPACE
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return from_byte_buffer(data, word_offsets), np.searchsorted(
            word_offsets, offsets
        )

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Map characters to symbols, using byte fallback for out-of-vocabulary characters."""
        data, offsets = to_byte_buffer(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
        is_lead_byte = data & 0xC0 != 0x80
        char_symbols = self.of_character.take(code_points, mode="clip")[
            np.cumsum(is_lead_byte) - 1
        ]
        is_unknown = char_symbols == _NONE
        keep_mask = is_lead_byte | is_unknown
        symbols = np.where(is_unknown, self.of_byte[data], char_symbols)
        return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _merge(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply BPE merges, storing each piece at its first symbol's index and `_NONE` elsewhere."""
        # Treat unmergeable symbols as word boundaries to break up text written without spaces.
        is_unmergeable = self.never_merges[symbols]
        is_boundary = np.append(is_unmergeable, True) | np.append(True, is_unmergeable)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        lengths = np.diff(word_offsets)

        result = symbols.copy()
        for word_idx in np.flatnonzero(lengths > LONG_WORD_THRESHOLD):
            span = slice(word_offsets[word_idx], word_offsets[word_idx + 1])
            result[span] = self._merge_by_heap(symbols[span].tolist())
        in_short_word = np.repeat(lengths <= LONG_WORD_THRESHOLD, lengths)
        result[in_short_word] = self._merge_together(
            symbols[in_short_word], lengths[lengths <= LONG_WORD_THRESHOLD]
        )
        return result

    def _merge_together(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        result = symbols.copy()
        positions = np.arange(len(symbols))
        while len(symbols):
            offsets = lengths_to_offsets(lengths)
            pair_indices = self.pairs.get_indexer(
                symbols * np.int64(self.size) + np.roll(symbols, -1)
            )
            pair_indices[offsets[1:] - 1] = _NONE
            # Pack the index into the low bits so each word's minimum is its leftmost best pair.
            packed_ranks = self.ranks[pair_indices].astype(np.int64) << 32 | np.arange(
                len(symbols)
            )
            best = np.minimum.reduceat(packed_ranks, offsets[:-1])
            can_merge = best >> 32 < self.ranks[_NONE]
            left = best[can_merge] & 0xFFFFFFFF

            symbols[left] = result[positions[left]] = self.merged[pair_indices[left]]
            result[positions[left + 1]] = _NONE
            active = np.repeat(can_merge, lengths)
            active[left + 1] = False
            symbols = symbols[active]
            positions = positions[active]
            lengths = lengths[can_merge] - 1
        return result

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        end = len(symbols)
        prev_idx = list(range(-1, end))
        next_idx = list(range(1, end + 1))
        heap: list[tuple[int, ...]] = []

        def push_candidate(left: int) -> None:
            if left >= 0 and next_idx[left] < end:
                key = symbols[left] * self.size + symbols[next_idx[left]]
                if key in self.pairs:
                    pair_idx = self.pairs.get_loc(key)
                    heapq.heappush(
                        heap, (int(self.ranks[pair_idx]), left, key, pair_idx)
                    )

        for left in range(end):
            push_candidate(left)
        while heap:
            _, left, key, pair_idx = heapq.heappop(heap)
            right = next_idx[left]
            if right < end and (symbols[left], symbols[right]) == divmod(
                key, self.size
            ):
                symbols[left], symbols[right] = int(self.merged[pair_idx]), _NONE
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return symbols
