"""Minimal perfect hashing using "hash and displace" (Belazzougui, Botelho and Dietzfelbinger, 2009).

``n`` distinct 64-bit fingerprints are assigned to buckets with an average size of two. Each bucket has a *pilot*: a
seed that maps all its fingerprints to free slots or, for a singleton bucket, an encoding of the slot itself. Every slot
from 0 to ``n - 1`` is used exactly once, and the pilots take 16 bits per key.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from kinrec.llm.arrays import mix

KEYS_PER_BUCKET = 2


def compute_fingerprints(keys) -> np.ndarray:
    """Return collision-free fingerprints of 64-bit keys."""
    return mix(np.asarray(keys, np.int64).view(np.uint64))


def bucket_count(n_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for a table of ``n_keys`` keys."""
    return n_keys // KEYS_PER_BUCKET + 1


def compute_buckets(fingerprints: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the bucket index of each fingerprint."""
    return (fingerprints % bucket_count(n_keys)).astype(np.int64)


def compute_slots(
    fingerprints: np.ndarray, pilots: np.ndarray, n_keys: int
) -> np.ndarray:
    """Return each fingerprint's slot, given its pilot. A fingerprint not in the table maps to another key's slot."""
    displaced = (mix(fingerprints ^ mix(pilots.astype(np.uint64))) % n_keys).astype(
        np.int64
    )
    return np.where(pilots < 0, ~pilots, displaced)


def find_pilots(fingerprints: np.ndarray) -> np.ndarray:
    """Find the pilots for distinct fingerprints. The result does not depend on input order.

    The largest buckets are placed first, while most slots are still free.
    """
    n_keys = len(fingerprints)
    fingerprints = np.sort(fingerprints)
    if np.any(fingerprints[1:] == fingerprints[:-1]):
        raise ValueError("a perfect hash needs distinct keys")
    buckets = compute_buckets(fingerprints, n_keys)
    order = np.argsort(buckets, kind="stable")
    fingerprints = fingerprints[order]
    buckets = buckets[order]
    sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    pilots = np.zeros(len(sizes), "<i4")
    occupied = np.zeros(n_keys, bool)

    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        bucket_keys = fingerprints[sizes[buckets] == size].reshape(-1, size)
        for pilot in count():
            if not len(pending):
                break
            slots = compute_slots(bucket_keys, np.array([pilot]), n_keys)
            can_place = ~occupied[slots].any(axis=1)
            # If keys collide on a free slot, the first gets it. A bucket is placed only if all its keys get a slot.
            has_slot = np.zeros(slots[can_place].shape, bool)
            has_slot.flat[np.unique(slots[can_place], return_index=True)[1]] = True
            can_place[can_place] = has_slot.all(axis=1)
            pilots[pending[can_place]], occupied[slots[can_place]] = pilot, True
            pending = pending[~can_place]
            bucket_keys = bucket_keys[~can_place]
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
