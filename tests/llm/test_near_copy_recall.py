"""How surely short near copies become candidates."""

import numpy as np

from pulsepost.llm.near_copies import band_codes


def test_short_pairs_at_the_least_similarity_share_a_band():
    # Made-up texts of 8 and 7 words: four shingles, and the first three of them.
    rng = np.random.default_rng(3)
    missed = 0
    for _ in range(10):
        four = rng.integers(1, 2**63, (2000, 4), dtype=np.uint64)
        whole = band_codes(four.ravel(), np.arange(0, 8001, 4))
        part = band_codes(four[:, :3].ravel(), np.arange(0, 6001, 3))
        missed += int((whole != part).all(axis=1).sum())
    # Neighbouring slots as bands miss some 14 of these 20,000 pairs.
    assert missed <= 2
