"""Signatures of the similarity join: similar sets share one, unrelated sets hardly ever do."""

import numpy as np
import pytest

from tablegate.llm.shingle_join import signatures


def random_set(rng, size):
    return np.unique(rng.integers(0, 1 << 64, size, np.uint64))


@pytest.mark.parametrize("percent", [80, 90])
def test_sets_at_the_threshold_always_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    for size in [*range(1, 60), 200, 999] * 4:
        whole = random_set(rng, size)
        # The most n-grams that may differ: some are missing from the one set, the others from the other.
        differ = size * (100 - percent) // 100
        gone, at = rng.permutation(size)[:differ], rng.integers(0, differ + 1)
        a, b = np.delete(whole, gone[:at]), np.delete(whole, gone[at:])
        assert np.array_equal(a, b) or len(np.intersect1d(signatures(a, percent), signatures(b, percent)))


def test_unrelated_sets_hardly_ever_share_a_signature():
    rng = np.random.default_rng(5)
    found = np.concatenate([np.unique(signatures(random_set(rng, int(n)), 80)) for n in rng.integers(100, 125, 1000)])
    assert len(found) - len(np.unique(found)) < 100
