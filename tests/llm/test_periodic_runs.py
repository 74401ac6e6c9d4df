"""Periodic runs against a plain search over all lags."""

import random
import time

import pytest

from tidepool.llm.periodic_runs import find_runs


def plain_runs(words):
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - lag:
            start = i
            while i < len(words) - lag and words[i] == words[i + lag]:
                i += 1
            if i + lag - start >= max(12, 2 * lag):
                found.setdefault((start, i + lag), lag)
            i += 1
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda x: (x[0], x[2]))


def periodic(pick, letters):
    """Pieces of random letters, some repeated, some repeated within a repeat."""
    out = []
    for _ in range(pick.randrange(1, 5)):
        unit = [pick.choice(letters) for _ in range(pick.choice((1, 2, 3, 5, 9, 17, 40, 90)))]
        if pick.random() < 0.3:
            unit = (unit * 5)[:pick.randrange(1, 120)]
        out += (unit * 12)[:int(len(unit) * pick.choice((1, 1.9, 2, 2.5, 4, 9)))]
    return out


@pytest.mark.parametrize("letters", ["a", "ab", "abc", "abcdefghij", range(1000)])
def test_equals_all_lags(letters):
    pick = random.Random(str(letters))
    for _ in range(150):
        words = periodic(pick, letters)
        assert find_runs(words) == plain_runs(words), words


def test_halves_of_opposite_phase_and_fibonacci_words():
    a, b = "a", "ab"
    while len(b) < 600:
        a, b = b, b + a
    for words in ("ab" * 90 + "ba" * 90, b, "a" * 200 + "b" + "a" * 200, "xy" + "abc" * 200 + "z" + "abc" * 100):
        assert find_runs(list(words)) == plain_runs(words)


def test_very_long_texts():
    began = time.time()
    assert find_runs(["echo"] * 1_000_000) == [(0, 1_000_000, 1)]
    unit = [str(i) for i in range(70_000)]
    assert find_runs(["intro", "words"] + unit * 4 + ["end"]) == [(2, 280_000, 70_000)]
    assert time.time() - began < 60
