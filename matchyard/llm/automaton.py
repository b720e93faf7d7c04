"""Compile regexes into one minimal deterministic finite automaton (DFA) over UTF-8 bytes.

Patterns use Python's bytes regex syntax. Anchors, lookarounds, lazy quantifiers and backreferences
are not supported, because a plain DFA has no equivalent for them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from re import _compiler, _parser
from typing import Any, NamedTuple

import numpy as np

from matchyard.llm.batches import translate

# This byte never occurs in UTF-8 and no pattern matches it, so it can safely delimit texts.
SEPARATOR = 0xFF

MAX_STATES = 100_000
LANE_BYTES = 512


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0. Bytes that no pattern distinguishes share an equivalence class."""

    byte_classes: bytes
    transitions: np.ndarray
    """The next state, indexed by state and byte class."""
    accepts: np.ndarray
    """Whether a state is accepting, indexed by state and pattern."""
    dead: int
    """The dead state, from which no match is possible, or -1 if there is none."""

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that are scanned speculatively in lockstep, each from the
        start state. Each lane is then rescanned from its actual initial state until the two scans
        converge, which usually takes a byte or two.
        """
        padding = np.full(-len(data) % LANE_BYTES, SEPARATOR, np.uint8)
        classes = translate(np.concatenate([data, padding]), self.byte_classes)
        classes_by_step = np.ascontiguousarray(classes.reshape(-1, LANE_BYTES).T)
        num_classes = self.transitions.shape[1]
        table = self.transitions.ravel()
        speculative_states = np.empty(classes_by_step.shape, table.dtype)
        lane_states = np.zeros(classes_by_step.shape[1], table.dtype)
        for step, step_classes in enumerate(classes_by_step):
            lane_states = speculative_states[step] = table.take(
                lane_states * num_classes + step_classes
            )

        states = np.ascontiguousarray(speculative_states.T).ravel()[: len(data)]
        states_view = memoryview(states)
        classes_view = memoryview(classes)
        table_view = memoryview(table)
        for lane_start in range(LANE_BYTES, len(data), LANE_BYTES):
            for pos in range(lane_start, min(lane_start + LANE_BYTES, len(data))):
                actual_state = table_view[
                    states_view[pos - 1] * num_classes + classes_view[pos]
                ]
                if actual_state == states_view[pos]:
                    break
                states_view[pos] = actual_state
        return states

    def match_ends(self, data: bytes, start: int) -> list[int]:
        """Return the end offsets of all matches that begin at `start`, shortest first."""
        table_view = memoryview(self.transitions)
        accepting = self.accepts.any(axis=1).tolist()
        state, ends = 0, [start] if accepting[0] else []
        for pos in range(start, len(data)):
            state = table_view[state, self.byte_classes[data[pos]]]
            if state == self.dead:
                break
            if accepting[state]:
                ends.append(pos + 1)
        return ends


def compile_patterns(
    patterns: Sequence[str], anywhere: bool = False, backwards: bool = False
) -> Automaton:
    """Compile all patterns into one DFA using subset construction and minimisation.

    With `anywhere`, matching is unanchored and may begin at any input byte. With `backwards`, the
    DFA expects reversed input and therefore accepts at the start of a match.
    """
    nfa = _GlushkovAutomaton(backwards)
    trees = [_parser.parse(pattern.encode()) for pattern in patterns]
    fragments = [
        nfa.chain([_START_FRAGMENT, nfa.of(tree, tree.state.flags)]) for tree in trees
    ]

    position_masks = [
        sum(
            1 << position
            for position, byte_set in enumerate(nfa.reads)
            if byte in byte_set
        )
        for byte in range(256)
    ]
    class_ids = {
        mask: class_id for class_id, mask in enumerate(dict.fromkeys(position_masks))
    }
    restart_mask = _START_FRAGMENT.last if anywhere else 0
    subsets = [_START_FRAGMENT.last]
    state_ids = {_START_FRAGMENT.last: 0}
    transitions = []
    for subset in subsets:
        reachable = reduce(
            or_, (nfa.follow[position] for position in _iter_set_bits(subset)), 0
        )
        targets = [reachable & mask | restart_mask for mask in class_ids]
        for target in targets:
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"over {MAX_STATES} states are needed; use fewer counted repeats"
            )

    accepts = [
        [bool(subset & fragment.last) for fragment in fragments] for subset in subsets
    ]
    byte_classes = bytes(class_ids[mask] for mask in position_masks)
    return _minimise_dfa(byte_classes, np.array(transitions), np.array(accepts, bool))


def _minimise_dfa(
    byte_classes: bytes, transitions: np.ndarray, accepts: np.ndarray
) -> Automaton:
    """Minimise a DFA with Moore's algorithm: refine blocks until their states are equivalent."""
    blocks = _factorize_rows(accepts)
    while (
        refined := _factorize_rows(np.column_stack([blocks, blocks[transitions]]))
    ).max() > blocks.max():
        blocks = refined
    _, representatives = np.unique(blocks, return_index=True)
    transitions = blocks[transitions[representatives]]
    accepts = accepts[representatives]
    is_dead = (transitions == np.arange(len(representatives))[:, None]).all(
        axis=1
    ) & ~accepts.any(axis=1)
    return Automaton(
        byte_classes,
        transitions,
        accepts,
        int(is_dead.argmax()) if is_dead.any() else -1,
    )


def _factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Encode each distinct row as an integer, in order of first appearance."""
    codes: dict[bytes, int] = {}
    return np.array(
        [codes.setdefault(row.tobytes(), len(codes)) for row in rows], np.int32
    )


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (highest_bit := mask.bit_length() - 1)
        mask ^= 1 << highest_bit


class _Fragment(NamedTuple):
    """A subpattern, represented by bit masks of its first and last positions."""

    first: int
    last: int
    optional: bool


_START_FRAGMENT = _Fragment(1, 1, False)


class _GlushkovAutomaton:
    """A Glushkov NFA, with one state for each pattern position that consumes a byte."""

    def __init__(self, backwards: bool):
        self.direction = -1 if backwards else 1
        self.reads: list[bytes] = [b""]
        self.follow: list[int] = [0]

    def of(self, tree: Any, flags: int) -> _Fragment:
        return self.chain(
            self._item(*node, flags) for node in list(tree)[:: self.direction]
        )

    def chain(self, fragments: Iterable[_Fragment]) -> _Fragment:
        first, last, optional = 0, 0, True
        for fragment in fragments:
            self._link(last, fragment.first)
            first |= fragment.first if optional else 0
            last = fragment.last | (last if fragment.optional else 0)
            optional &= fragment.optional
        return _Fragment(first, last, optional)

    def _link(self, source_mask: int, target_mask: int) -> None:
        for position in _iter_set_bits(source_mask):
            self.follow[position] |= target_mask

    def _item(self, opcode: Any, operand: Any, flags: int) -> _Fragment:
        match opcode.name:
            case "LITERAL" | "NOT_LITERAL" | "IN" | "ANY":
                subpattern = _parser.SubPattern(_parser.State(), [(opcode, operand)])
                matched_bytes = _compiler.compile(subpattern, flags).findall(
                    bytes(range(SEPARATOR))
                )
                self.reads.append(b"".join(matched_bytes))
                self.follow.append(0)
                position_mask = 1 << len(self.reads) - 1
                return _Fragment(position_mask, position_mask, False)
            case "SUBPATTERN":
                _, added_flags, removed_flags, tree = operand
                return self.of(tree, (flags | added_flags) & ~removed_flags)
            case "BRANCH":
                branches = [self.of(tree, flags) for tree in operand[1]]
                return _Fragment(*(reduce(or_, values) for values in zip(*branches)))
            case "MAX_REPEAT":
                min_repeats, max_repeats, tree = operand
                is_unbounded = max_repeats == _parser.MAXREPEAT
                copies = [
                    self.of(tree, flags)
                    for _ in range(max(min_repeats, 1) if is_unbounded else max_repeats)
                ]
                if is_unbounded:
                    self._link(copies[-1].last, copies[-1].first)
                optional_copies = [
                    copy._replace(optional=True) for copy in copies[min_repeats:]
                ]
                return self.chain(copies[:min_repeats] + optional_copies)
        raise ValueError(f"an automaton cannot match {opcode.name.lower()}")
