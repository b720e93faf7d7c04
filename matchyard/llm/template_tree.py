"""Log template mining with a parse tree, based on Drain (He, Zhu, Zheng and Lyu, 2017).

Obviously variable tokens (numbers, addresses) are masked. A fixed-depth tree then routes each line
to a leaf by its token count and leading tokens. Within a leaf, each line keeps the tokens that the
most other lines have at the same position, and the rest become wildcards. Lines with the same
template therefore share their leading tokens and a minimum fraction of the remaining tokens.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchyard.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    hash_pairs,
    get_list_positions,
    hash_strings,
)

WILDCARD = "<*>"


class ParsedLines(NamedTuple):
    tokens: pa.Array
    """The masked tokens of all lines, flattened into one array."""
    lengths: np.ndarray
    """The token count of each line."""
    leaves: np.ndarray
    """A hash of each line's path through the tree."""
    fields: np.ndarray
    """A hash of each token's leaf, position and value."""


class LineProfiles(NamedTuple):
    """Per-line features used to find and compare similar lines within a leaf."""

    masked: pa.Array
    """The masked tokens joined by spaces, or null if the line has no probes."""
    leeway: np.ndarray
    """The maximum number of positions at which a similar line may differ."""
    support: np.ndarray
    """The total support of the line's fields."""
    probes: pa.Array
    """The `leeway + 1` rarest fields, minus any unique to the line. Similar lines share a probe."""


@dataclass(frozen=True)
class TemplateTree:
    leading_tokens: int = 2
    similarity: float = 0.5
    """The minimum fraction of non-leading tokens that a template must keep and that similar lines
    must have in common."""
    variable: str = r"[0-9@]|://"
    """Tokens containing this RE2 pattern are masked, unless that would mask the entire line."""

    def __post_init__(self) -> None:
        if self.leading_tokens < 0 or not 0 < self.similarity <= 1:
            raise ValueError(
                f"need a similarity in (0, 1] and no negative depth, not {self}"
            )

    def parse(self, lines: pa.Array) -> ParsedLines:
        """Mask variable tokens and route each line to its leaf. Lines must not be blank."""
        token_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(lines))
        tokens = token_lists.flatten()
        lengths = token_lists.value_lengths().to_numpy()
        starts, (line_indices, positions) = lengths_to_offsets(lengths)[
            :-1
        ], get_list_positions(lengths)

        dict_encoded = tokens.dictionary_encode()
        matches_pattern = pc.match_substring_regex(
            dict_encoded.dictionary, self.variable
        )
        is_variable = matches_pattern.take(dict_encoded.indices).to_numpy(
            zero_copy_only=False
        )
        all_variable = np.logical_and.reduceat(is_variable, starts)
        tokens = pc.if_else(is_variable & ~all_variable[line_indices], WILDCARD, tokens)

        positional_hashes = hash_pairs(hash_strings(tokens), positions)
        prefix_hashes = np.add.reduceat(
            positional_hashes * (positions < self.leading_tokens), starts
        )
        leaves = hash_pairs(prefix_hashes, lengths)
        fields = hash_pairs(leaves[line_indices], positional_hashes)
        return ParsedLines(
            tokens, lengths, leaves.view(np.int64), fields.view(np.int64)
        )

    def templates(self, parsed: ParsedLines, support: np.ndarray) -> pa.Array:
        """Build each line's template. `support` counts the distinct lines with each token's field.

        Tokens tied at the support cutoff are all kept, so a line that matches other lines at too
        few positions becomes its own template.
        """
        lengths = parsed.lengths
        offsets = lengths_to_offsets(parsed.lengths)
        sort_keys = _compute_token_sort_keys(lengths, support)
        cutoffs = np.sort(sort_keys)[offsets[:-1] + self._dispensable(lengths)]
        tokens = pc.if_else(
            sort_keys < np.repeat(cutoffs, lengths), WILDCARD, parsed.tokens
        )
        return _join_tokens(tokens, offsets)

    def profiles(self, parsed: ParsedLines, support: np.ndarray) -> LineProfiles:
        """Build each line's profile, breaking support ties by position for a consistent order."""
        lengths = parsed.lengths
        offsets = lengths_to_offsets(parsed.lengths)
        max_mismatches, (line_indices, positions) = self._dispensable(
            lengths
        ), get_list_positions(lengths)
        rarest_indices = np.argsort(
            _compute_token_sort_keys(lengths, support), kind="stable"
        )[positions <= max_mismatches[line_indices]]
        probe_indices = rarest_indices[support[rarest_indices] > 1]
        probe_counts = np.bincount(line_indices[probe_indices], minlength=len(lengths))
        return LineProfiles(
            pc.if_else(probe_counts > 0, _join_tokens(parsed.tokens, offsets), None),
            max_mismatches,
            np.add.reduceat(support, offsets[:-1]),
            to_list_array(
                parsed.fields[probe_indices], lengths_to_offsets(probe_counts)
            ),
        )

    def _dispensable(self, lengths: np.ndarray) -> np.ndarray:
        suffix_lengths = np.maximum(lengths - self.leading_tokens, 0)
        return suffix_lengths - np.ceil(suffix_lengths * self.similarity).astype(
            np.int64
        )


def _compute_token_sort_keys(lengths: np.ndarray, support: np.ndarray) -> np.ndarray:
    """Offset support into a disjoint range per line, so one sort orders every line's tokens."""
    return np.repeat(np.arange(len(lengths)) * (support.max() + 1), lengths) + support


def _join_tokens(tokens: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(to_list_array(tokens, offsets), pa.scalar(" ", tokens.type))
