"""SuperMinHash signatures (Ertl, 2017), and the LSH band keys and sketches derived from them."""

from __future__ import annotations

import math

import numpy as np

from sendscope.llm.arrays import hash_to_range, splitmix64, run_indices

UNSET = np.iinfo(np.uint64).max

# Pairs get a full comparison if their sketch distance is at most this many standard deviations
# above the mean.
SKETCH_MARGIN = 5.5


def superminhash(elements: np.ndarray, counts: np.ndarray, slots: int) -> np.ndarray:
    """Compute a signature of `slots` values per set, from the sets' concatenated element hashes.

    Each element seeds its own Fisher-Yates permutation of the slots. Its candidate value for the
    slot of rank j is j plus a random fraction, stored as the upper and lower halves of an integer.
    Because an element uses each rank only once, slots are negatively correlated and estimates have
    lower variance than with MinHash. All elements are processed one rank at a time. A set stops
    early once all its slots are filled, since later ranks only produce larger values. The slots of
    an empty set stay `UNSET`.

    The first rank needs no stored permutation and fills every large set. Permutations, which cost
    `slots` bytes per element, are therefore stored only for small sets, regardless of text length.
    """
    signatures = np.full((len(counts), slots), UNSET)
    set_idx, active_sets = run_indices(counts), np.flatnonzero(counts)

    def update_slots(rank: int, slot: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Apply one rank's values, and return a mask of the active sets that still have unset slots."""
        values = (draws & 0xFFFFFFFF) | np.uint64(rank << 32)
        np.minimum.at(signatures.ravel(), set_idx * slots + slot, values)
        return signatures[active_sets].max(axis=1) == UNSET

    salts = splitmix64(np.arange(slots))
    draws = splitmix64(elements ^ salts[0])
    unfilled = update_slots(0, hash_to_range(draws, slots), draws)
    is_active = np.repeat(unfilled, counts[active_sets])
    elements, set_idx, active_sets = (
        elements[is_active],
        set_idx[is_active],
        active_sets[unfilled],
    )

    permutations = np.tile(
        np.arange(slots, dtype=np.min_scalar_type(slots)), len(elements)
    )
    perm_offsets = np.arange(len(elements)) * slots
    permutations[perm_offsets + hash_to_range(draws[is_active], slots)] = 0
    for rank in range(1, slots):
        if not len(active_sets):
            break
        draws = splitmix64(elements ^ salts[rank])
        rank_idx = perm_offsets + rank
        swap_idx = rank_idx + hash_to_range(draws, slots - rank)
        unfilled = update_slots(rank, permutations[swap_idx], draws)
        permutations[swap_idx] = permutations[rank_idx]
        if not unfilled.all():
            is_active = np.repeat(unfilled, counts[active_sets])
            elements, perm_offsets, set_idx = (
                elements[is_active],
                perm_offsets[is_active],
                set_idx[is_active],
            )
            active_sets = active_sets[unfilled]
    return signatures


def compute_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Compute a 64-bit key for each band of each signature, salted so keys differ across bands."""
    salted_hashes = splitmix64(signatures ^ splitmix64(np.arange(signatures.shape[1])))
    return salted_hashes.reshape(len(signatures), bands, -1).sum(axis=2).view(np.int64)


def compute_sketches(signatures: np.ndarray) -> np.ndarray:
    """Pack the two lowest bits of each slot into two bit planes, padded to whole 64-bit words."""
    low_bytes = np.pad(
        signatures.astype(np.uint8), ((0, 0), (0, -signatures.shape[1] % 64))
    )
    return np.packbits(np.hstack([low_bytes & 1, low_bytes & 2]), axis=1).view(
        np.uint64
    )


def sketch_distances(
    sketches: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the slots that differ between rows `left` and `right` of `sketches`."""
    distances = np.zeros(len(left), np.uint32)
    for plane0, plane1 in zip(*np.split(sketches.T, 2), strict=True):
        distances += np.bitwise_count(
            (plane0[left] ^ plane0[right]) | (plane1[left] ^ plane1[right])
        )
    return distances


def max_sketch_distance(similarity: float, slots: int) -> float:
    """Return the sketch distance that sets of this similarity exceed with probability below 1e-6."""
    p_mismatch = (1 - similarity) * 3 / 4
    return (
        slots * p_mismatch
        + SKETCH_MARGIN * math.sqrt(slots * p_mismatch * (1 - p_mismatch))
        + 2
    )
