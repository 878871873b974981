"""A minimal perfect hash of SHA-256 digests (Limasset, Rizk, Chikhi and Peterlongo, SEA 2017).

Each level is a bitmap with twice as many bits as there are remaining keys. A key that hashes to a
bit without a collision sets it; colliding keys move to the next level. A key's slot is the rank of
its bit among all set bits, so n keys map to slots 0 to n - 1 using just over three bits per key.
"""

from collections.abc import Sequence

import numpy as np

from causebridge.llm.batches import splitmix64


def digests_to_keys(digests: bytes | np.ndarray) -> np.ndarray:
    """View concatenated digests as an array with one row of four 64-bit words per digest."""
    return np.frombuffer(digests, "<u8").reshape(-1, 4)


def build_levels(keys: np.ndarray) -> list[bytes]:
    """Build the level bitmaps for ``keys``, which must be distinct."""
    levels: list[bytes] = []
    while len(keys):
        n_bits = 8 * (len(keys) // 4 + 1)
        bit_indices = _bits(keys, len(levels), n_bits)
        is_unique = np.bincount(bit_indices, minlength=n_bits) == 1
        levels.append(np.packbits(is_unique).tobytes())
        keys = keys[~is_unique[bit_indices]]
    return levels


def lookup_slots(levels: Sequence[bytes], keys: np.ndarray) -> np.ndarray:
    """Return each key's slot. A key outside the original key set maps to another key's slot."""
    slots = np.zeros(len(keys), np.int64)
    pending = np.arange(len(keys))
    rank_offset = 0
    for level, bitmap in enumerate(levels):
        is_set = np.unpackbits(np.frombuffer(bitmap, np.uint8)).astype(bool)
        ranks = rank_offset + np.cumsum(is_set)
        bit_indices = _bits(keys[pending], level, len(is_set))
        found = is_set[bit_indices]
        slots[pending[found]] = ranks[bit_indices[found]] - 1
        pending, rank_offset = pending[~found], ranks[-1]
    return slots


def _bits(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    hashes = np.full(len(keys), level + 1, np.uint64)
    for word in keys.T:
        hashes = splitmix64(splitmix64(hashes) ^ word)
    return (hashes % np.uint64(n_bits)).astype(np.int64)
