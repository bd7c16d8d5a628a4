"""A suffix automaton over UTF-8 bytes, stored in NumPy arrays to vectorize matching across texts."""

from typing import NamedTuple

import numpy as np

# Sentinel bytes that never occur in valid UTF-8.
PADDING = 0xFF
_NO_SYMBOL = 0xFE


class SuffixAutomaton(NamedTuple):
    """An automaton that accepts the substrings of a text (Blumer et al., 1985).

    A state is an offset into both arrays. If `symbol[state + b] == b`, it has a transition on byte
    `b` to `target[state + b]`. State 0 has no transitions, and state 1 is the initial state.
    """

    symbol: np.ndarray
    target: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> "SuffixAutomaton":
        transitions = _build_transitions(text)
        offsets = _assign_state_offsets(transitions)
        symbol = np.full(max(offsets) + 256, _NO_SYMBOL, np.uint8)
        target = np.zeros(len(symbol), np.int32)
        for offset, state_transitions in zip(offsets, transitions):
            for byte, next_state in state_transitions.items():
                symbol[offset + byte], target[offset + byte] = byte, offsets[next_state]
        return cls(symbol, target)

    def count_phrases(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Count the greedy longest-match phrases in each column; an unknown byte counts as one."""
        root_targets = np.where(
            self.symbol[1:257] == np.arange(256), self.target[1:257], 0
        )
        state = np.zeros(byte_matrix.shape[1], np.intp)
        match_counts = np.zeros(byte_matrix.shape[1], np.int32)
        for byte_row in byte_matrix:
            byte_idx = byte_row.astype(np.intp)
            slot = state + byte_idx
            has_transition = self.symbol.take(slot) == byte_row
            restart_state = root_targets.take(byte_idx)
            state = restart_state + has_transition * (
                self.target.take(slot) - restart_state
            )
            match_counts += has_transition
        return len(byte_matrix) - match_counts


def _build_transitions(text: bytes) -> list[dict[int, int]]:
    """Build each state's transitions using the online construction algorithm."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, length, last = [-1], [0], 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        next_state = transitions[state][byte]
        if length[next_state] == length[state] + 1:
            suffix_link[last] = next_state
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[next_state]))
        suffix_link.append(suffix_link[next_state])
        length.append(length[state] + 1)
        suffix_link[next_state] = suffix_link[last] = clone
        while state >= 0 and transitions[state].get(byte) == next_state:
            transitions[state][byte] = clone
            state = suffix_link[state]
    return transitions


def _assign_state_offsets(transitions: list[dict[int, int]]) -> list[int]:
    """Assign each state a unique offset such that no two transitions share a slot."""
    offsets, used_slots, offset = [], set(), 0
    for state_transitions in transitions:
        offset += 1
        while not used_slots.isdisjoint([offset + byte for byte in state_transitions]):
            offset += 1
        used_slots.update([offset + byte for byte in state_transitions])
        offsets.append(offset)
    return offsets
