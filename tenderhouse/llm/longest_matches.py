"""Find the longest pattern starting at each byte of a chunk with an Aho-Corasick automaton."""

import numpy as np

from tenderhouse.llm.arrays import PairCache

NO_MATCH = -1
# Chunks are split into lanes of this many bytes, and the scan is vectorized across lanes.
LANE_BYTES = 128


class LongestMatchAutomaton:
    """Aho-Corasick automaton that scans right to left, so its states are pattern suffixes."""

    def __init__(self, ids: dict[bytes, int]):
        suffixes = {pattern[start:] for pattern in ids for start in range(len(pattern))}
        states, matches = {b"": 0}, [NO_MATCH]
        self._children, self._failure = {}, [0]
        for state, suffix in enumerate(sorted(suffixes, key=len), 1):
            parent, byte = states[suffix[1:]], suffix[0]
            failure = self._move(self._failure[parent], byte) if parent else 0
            states[suffix] = self._children[parent << 8 | byte] = state
            self._failure.append(failure)
            matches.append(ids.get(suffix, matches[failure]))
        self._matches = np.array(matches, np.int32)
        self._overlap = max(map(len, ids)) - 1
        self._moves = PairCache(self._move, 256, slot_bits=20)

    def _move(self, state: int, byte: int) -> int:
        while state and state << 8 | byte not in self._children:
            state = self._failure[state]
        return self._children.get(state << 8 | byte, 0)

    def __call__(self, data: np.ndarray) -> np.ndarray:
        """Return the longest match id per byte. Lanes overlap to catch matches across boundaries."""
        width = LANE_BYTES + self._overlap
        # Byte 255 never occurs in UTF-8, so no match can extend into the padding.
        padded = np.pad(data, (0, width), constant_values=255)
        lanes = np.lib.stride_tricks.sliding_window_view(padded, width)[
            ::LANE_BYTES
        ].T.copy()
        states = np.zeros(lanes.shape[1], np.int64)
        match_ids = np.empty((LANE_BYTES, len(states)), np.int32)
        for offset in reversed(range(width)):
            states = self._moves(states, lanes[offset])
            if offset < LANE_BYTES:
                match_ids[offset] = self._matches[states]
        return match_ids.T.ravel()[: len(data)]
