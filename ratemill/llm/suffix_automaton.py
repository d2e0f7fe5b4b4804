"""Suffix automaton construction and vectorized parsing of many texts at once.

A text's automaton accepts exactly its substrings (Blumer et al., 1985). The transition table is
packed into one array with the rows of all states interleaved: a state is the offset of its row,
and the entry at `state + byte` holds `256 * next state + byte` if that transition exists.
"""

import numpy as np

from ratemill.llm.ragged import lengths_to_bounds, parent_indices

# Texts are split into fixed-size segments so that long and short texts can be parsed in lockstep.
SEGMENT_BYTES = 256


def build_automaton(text: bytes) -> np.ndarray:
    """Build the packed suffix automaton of `text`, which must not contain null bytes.

    The start state is 0, and the last row is empty.
    """
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return _pack_transitions(transitions)


def _pack_transitions(transitions: list[dict[int, int]]) -> np.ndarray:
    """Pack each state's row at the next collision-free offset, densest rows first."""
    offsets = [0] * len(transitions)
    offset = 0
    occupied = 0
    for state in sorted(
        range(len(transitions)), key=lambda s: (-len(transitions[s]), s > 0)
    ):
        row = sum(1 << byte for byte in transitions[state])
        while occupied & row:
            offset, occupied = offset + 1, occupied >> 1
        offsets[state] = offset
        offset = offset + 1
        occupied = (occupied | row) >> 1
    table = np.zeros(offset + 256, np.int64)
    for row_offset, row in zip(offsets, transitions):
        for byte, target in row.items():
            table[row_offset + byte] = 256 * offsets[target] + byte
    return table


def count_phrases(texts: list[bytes], automata: list[np.ndarray]) -> np.ndarray:
    """Count the phrases in a greedy longest-match parse of each text against each automaton.

    A new phrase starts at each mismatching byte and at the first byte of each segment. A byte
    outside the automaton's alphabet counts as its own phrase.
    """
    n_segments = [-(-len(text) // SEGMENT_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(n * SEGMENT_BYTES, b"\0") for text, n in zip(texts, n_segments)
    )
    steps = np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT_BYTES).T.copy()
    valid_mask = steps != 0
    text_ids = parent_indices(lengths_to_bounds(n_segments))
    phrase_counts = np.zeros((len(texts), len(automata)))
    for column, table in enumerate(automata):
        dead_transition = 256 * (len(table) - 256)
        start_row = np.where(
            table[:256] & 255 == np.arange(256), table[:256], dead_transition
        )
        phrase_starts = np.ones(steps.shape, bool)
        states = start_row.take(steps[0]) >> 8
        for step, mismatch in zip(steps[1:], phrase_starts[1:]):
            entries = table.take(states + step)
            np.not_equal(entries.astype(np.uint8), step, out=mismatch)
            states = (entries + mismatch * (start_row.take(step) - entries)) >> 8
        per_segment = (phrase_starts & valid_mask).sum(axis=0, dtype=np.uint16)
        phrase_counts[:, column] = np.bincount(text_ids, per_segment, len(texts))
    return phrase_counts
