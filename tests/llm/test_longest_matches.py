"""Tests for the longest-match automaton and its transition cache against brute-force results."""

from random import Random

import numpy as np
import pytest

from tenderhouse.llm.arrays import PairCache
from tenderhouse.llm.longest_matches import LANE_BYTES, NO_MATCH, LongestMatchAutomaton


@pytest.mark.parametrize("size", [0, 1, LANE_BYTES - 1, LANE_BYTES, 5 * LANE_BYTES + 3])
def test_finds_longest_match_at_every_offset_across_lane_boundaries(size):
    rng = Random(size)
    patterns = {bytes(rng.choices(b"ab", k=rng.randint(2, 9))) for _ in range(80)}
    pattern_ids = {
        pattern: id_
        for id_, pattern in enumerate(sorted(patterns, key=len, reverse=True))
    }
    text = bytes(rng.choices(b"aaabbbc", k=size))
    expected = [
        next(
            (
                id_
                for pattern, id_ in pattern_ids.items()
                if text.startswith(pattern, offset)
            ),
            NO_MATCH,
        )
        for offset in range(size)
    ]
    assert (
        LongestMatchAutomaton(pattern_ids)(np.frombuffer(text, np.uint8)).tolist()
        == expected
    )


def test_undersized_cache_returns_correct_results():
    cache = PairCache(lambda first, second: 7 * (first + 1) + second, 50, slot_bits=3)
    rng = np.random.default_rng(0)
    for _ in range(3):
        first, second = rng.integers(-1, 40, 1000), rng.integers(0, 50, 1000)
        assert (cache(first, second) == 7 * (first + 1) + second).all()
