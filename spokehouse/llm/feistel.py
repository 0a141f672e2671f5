"""A keyed permutation of ``range(size)`` with no lookup table, so any task can permute any index."""

from hashlib import sha512

import numpy as np


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the output function of the SplitMix64 generator."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def permute_indexes(indexes: np.ndarray, size: int, key: str) -> np.ndarray:
    """Return the position of each index in the permutation determined by ``key``.

    Uses an eight-round balanced Feistel network over the smallest even bit width that covers
    ``range(size)``. Out-of-range values are permuted again until they are in range (cycle walking),
    which takes fewer than four iterations on average.
    """
    if len(indexes) and not 0 <= indexes.min() <= indexes.max() < size:
        raise ValueError(f"indexes must lie in range({size})")
    half_bits = np.uint64(max(((size - 1).bit_length() + 1) // 2, 1))
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    subkeys = np.frombuffer(sha512(key.encode()).digest(), "<u8")
    positions = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        left = positions[pending] >> half_bits
        right = positions[pending] & mask
        for subkey in subkeys:
            left, right = right, left ^ (_splitmix64(right ^ subkey) & mask)
        positions[pending] = (left << half_bits) | right
        pending = pending[positions[pending] >= size]
    return positions.astype(np.int64)
