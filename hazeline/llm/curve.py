"""Compute Hilbert curve sort keys that tend to cluster similar documents."""

from __future__ import annotations

import numpy as np

BUCKETS = 509
DIMENSIONS = 6
BITS = 7


def curve_keys(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a key of ``DIMENSIONS * BITS`` bits for each document in an array of token ids.

    Each document's tokens are counted in hash buckets. Taking the square root of the relative
    frequencies gives a unit vector and downweights common tokens. A fixed random projection then
    reduces the vector to a few dimensions.
    """
    lengths = np.diff(offsets)
    flat_indices = (
        np.repeat(np.arange(len(lengths)) * BUCKETS, lengths) + token_ids % BUCKETS
    )
    counts = np.bincount(flat_indices, minlength=len(lengths) * BUCKETS).reshape(
        -1, BUCKETS
    )
    vectors = np.sqrt(counts / np.maximum(lengths, 1)[:, None])
    projection = np.random.RandomState(0).standard_normal((BUCKETS, DIMENSIONS))
    # The coordinates are roughly normal, so this sigmoid makes them roughly uniform on (0, 1).
    uniform_coords = 1 / (
        1 + np.exp(-1.7 * np.einsum("db,bk->dk", vectors, projection))
    )
    return hilbert_keys(
        np.minimum(uniform_coords * 2**BITS, 2**BITS - 1).astype(np.int64), BITS
    )


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates (Skilling, 2004)."""
    axes = points.T.copy()
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    # Interleaving the bits of the axes now gives the Gray code of the key.
    keys = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys
