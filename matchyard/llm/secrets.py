"""Secret detection using one deterministic finite automaton (DFA) for all rules.

A single reverse pass over the bytes marks every position where a match starts. Each rule's own DFA
then scans forwards from those positions only, to find where the match ends. Adding rules therefore
grows the transition table without slowing down the reverse pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchyard.llm.automaton import SEPARATOR, compile_patterns
from matchyard.llm.batches import to_byte_buffer, to_list_array, map_texts


@dataclass(frozen=True)
class SecretRule:
    """A rule that reports a `secret` pattern directly after a `context` pattern. Both are greedy.

    A rule's matches are leftmost and non-overlapping. A match whose secret is shorter than
    `min_length` characters is dropped but still consumes its input. With `whole_match`, the
    reported span includes the context, which does not count towards `min_length`.
    """

    kind: str
    secret: str
    min_length: int = 1
    context: str = ""
    whole_match: bool = False


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        6,
        context=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Published key and token formats, and credentials in HTTP headers and URLs.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", 30),
    SecretRule("github", r"gh[opsru]_[A-Za-z0-9]+", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("stripe", r"[rs]k_(live|test)_[A-Za-z0-9]+", 24),
    SecretRule("google", r"AIza[\w-]+", 39),
    SecretRule("bearer", r"[\w.~+/=-]+", 20, context=r"(?i:authorization: *bearer) +"),
    SecretRule("url_login", r"[\w.%-]+:[\w.%!$*+~-]+@", context=r"://"),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of every match in the full `text`.

    Offsets are zero-based code point positions, end exclusive. Matches are sorted by start, then by
    rule. Null or empty text has no matches. Rows are scanned independently, so duplicates are
    preserved and empty input gives empty output. The `keep` columns (default: all) are retained,
    except for an existing `secrets` column.
    """
    scanner = SecretScanner(rules)
    schema = "secrets array<struct<kind: string, start: bigint, end: bigint>>"
    return map_texts(docs, lambda texts: [scanner.scan(texts)], schema, keep)


def redact(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each `secrets` span in `text` with `mask`, merging overlaps. Nulls are preserved."""

    def make_state(parts: Column, offset: Column) -> Column:
        return F.struct(parts.alias("pieces"), offset.alias("done"))

    def mask_span(acc: Column, secret: Column) -> Column:
        gap = secret["start"] - acc["done"]
        part = F.concat(F.substring(text, acc["done"] + 1, gap), F.lit(mask))
        appended = F.array_append(acc["pieces"], part)
        parts = F.when(gap < 0, acc["pieces"]).otherwise(appended)
        return make_state(parts, F.greatest(acc["done"], secret["end"]))

    def finish(acc: Column) -> Column:
        return F.concat(
            F.array_join(acc["pieces"], ""), F.substr(text, acc["done"] + 1)
        )

    initial_state = make_state(F.array().cast("array<string>"), F.lit(0).cast("bigint"))
    return F.aggregate(secrets, initial_state, mask_span, finish)


class SecretScanner:
    """A scanner that compiles secret rules to DFAs and applies them to batches of text."""

    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = rules
        full_patterns = [f"(?:{rule.context})(?:{rule.secret})" for rule in rules]
        self.combined = compile_patterns(full_patterns, anywhere=True, backwards=True)
        self.contexts = [compile_patterns([rule.context]) for rule in rules]
        self.secrets = [compile_patterns([rule.secret]) for rule in rules]
        if not rules or any(dfa.accepts[0].any() for dfa in self.secrets):
            raise ValueError(
                "there must be a rule, and no secret may match the empty text"
            )

    def scan(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(texts)
        data = np.insert(data, offsets[1:], SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        matches = np.array(sorted(self._matches(data)), np.int64).reshape(-1, 4)
        starts, rule_indices, secret_starts, ends = matches.T
        text_indices = np.searchsorted(offsets, starts, "right") - 1

        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
        text_starts, starts, secret_starts, ends = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (offsets[text_indices], starts, secret_starts, ends)
        )
        kinds = pa.array([rule.kind for rule in self.rules]).take(rule_indices)
        spans = pa.StructArray.from_arrays(
            [kinds, starts - text_starts, ends - text_starts], ["kind", "start", "end"]
        )
        min_lengths = np.array([rule.min_length for rule in self.rules])
        meets_min_length = ends - secret_starts >= min_lengths[rule_indices]
        list_offsets = np.searchsorted(
            text_indices[meets_min_length], np.arange(len(offsets))
        )
        return to_list_array(spans.filter(meets_min_length), list_offsets)

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield (span start, rule index, secret start, secret end) per match, using byte offsets."""
        states = self.combined.states(data[::-1])[::-1]
        match_starts = np.flatnonzero(self.combined.accepts.any(axis=1).take(states))
        content = data.tobytes()
        for rule_idx, is_rule_match in enumerate(
            self.combined.accepts[states[match_starts]].T
        ):
            end = 0
            for pos in match_starts[is_rule_match].tolist():
                if pos >= end:
                    start, end = self._extent(rule_idx, content, pos)
                    yield (
                        pos if self.rules[rule_idx].whole_match else start
                    ), rule_idx, start, end

    def _extent(self, rule_idx: int, content: bytes, pos: int) -> tuple[int, int]:
        starts = reversed(self.contexts[rule_idx].match_ends(content, pos))
        candidates = (
            (start, self.secrets[rule_idx].match_ends(content, start))
            for start in starts
        )
        return next((start, ends[-1]) for start, ends in candidates if ends)
