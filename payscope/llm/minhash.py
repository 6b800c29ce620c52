"""SuperMinHash signatures of word-shingle sets.

Every element visits all slots of the signature in an order of its own; the
rank at which it reaches a slot, plus a fraction, is its value there, and the
slot keeps the least value. Ranks of one element at two slots never agree,
which lowers the variance of the estimate below that of independent hashes.
Once every slot holds a value of the current rank or less, later ranks cannot
change it: long sets stop after one or two rounds.

The order is ``(start + rank * stride) mod SLOTS`` with SLOTS prime. Over all
starts and strides each pair of slots gets each pair of different ranks
equally often, so the variance is that of random permutations, at no storage.
"""

from __future__ import annotations

import numpy as np

from payscope.llm.words import mix

BANDS, ROWS = 40, 6  # sets of similarity 0.8 share a band with probability 0.999995
SLOTS = 241  # the least prime that is not below BANDS * ROWS

_UNSET = np.uint64(2**64 - 1)


def signature(elements: np.ndarray) -> np.ndarray:
    """The least value per slot over a set of 64-bit hashes."""
    values = np.full(SLOTS, _UNSET)
    if not len(elements):
        return values
    start = mix(elements + np.uint64(1)) % np.uint64(SLOTS)
    stride = mix(elements + np.uint64(2)) % np.uint64(SLOTS - 1) + np.uint64(1)
    slot = start.astype(np.int64)
    stride = stride.astype(np.int64)
    for rank in range(SLOTS):
        fraction = mix(elements * np.uint64(2 * rank + 3)) >> np.uint64(32)
        np.minimum.at(values, slot, np.uint64(rank << 32) | fraction)
        if values.max() < (rank + 1) << 32:
            break
        slot += stride
        slot[slot >= SLOTS] -= SLOTS
    return values


def band_hashes(values: np.ndarray) -> np.ndarray:
    """One hash per band of the signature; equal hashes mean equal rows of the same band."""
    rows = values[: BANDS * ROWS].reshape(BANDS, ROWS)
    hashes = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in rows.T:
        hashes = mix(hashes ^ column)
    return hashes.view(np.int64)
