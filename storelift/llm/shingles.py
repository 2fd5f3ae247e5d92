"""Sets of word shingles of whole texts, and their one-permutation MinHash signatures."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from storelift.llm.words import hash_words, mix

# Row numbers take the 10 bits that the hashes leave.
SLICE_ROWS = 1000
HASH_BITS = 54
EMPTY = np.uint64(2**64 - 1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted 54-bit hashes, and where each text's begin.

    A shingle is ``size`` words with A-Z in lower case. A text of fewer words has
    one shingle, all its words; a text without words has none. At most
    ``SLICE_ROWS`` texts at once.
    """
    _, _, _, words, first = hash_words(texts, lower=True)
    counts = np.diff(first)
    shingles = np.zeros(len(words), dtype=np.uint64)
    for i in range(size):
        # Words past the end of a text count as nothing, which only matters for short texts.
        following = words[i:] if i == 0 else np.concatenate([words[i:], np.zeros(i, dtype=np.uint64)])[:len(words)]
        if i:
            left = np.repeat(first[1:], counts) - np.arange(len(words))
            following = np.where(left > i, following, np.uint64(0))
        shingles = mix(shingles + following + np.uint64(i + 1))
    place = np.arange(len(words)) - np.repeat(first[:-1], counts)
    whole = place <= np.repeat(np.maximum(counts - size, 0), counts)
    rows = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    keys = np.sort((rows[whole] << np.uint64(HASH_BITS)) | (shingles[whole] >> np.uint64(64 - HASH_BITS)))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    begins = np.searchsorted(keys, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(HASH_BITS))
    return keys & np.uint64((1 << HASH_BITS) - 1), begins


def signatures(shingles: np.ndarray, begins: np.ndarray, bins: int) -> np.ndarray:
    """One-permutation MinHash: the least hash of each of ``bins`` equal ranges, for each text.

    An empty bin copies a full one, chosen by a hash of its own number and the
    number of tries, so that equal sets fill alike and near sets fill nearly alike
    (optimal densification). Texts without shingles keep empty bins.
    """
    rows = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    bin_of = ((shingles >> np.uint64(22)) * np.uint64(bins) >> np.uint64(HASH_BITS - 22)).astype(np.int64)
    slot = rows * bins + bin_of
    # Hashes are sorted, so the first of a bin is its least.
    least = np.flatnonzero(np.diff(slot, prepend=-1))
    found = np.full((len(begins) - 1) * bins, EMPTY)
    found[slot[least]] = shingles[least]
    found = found.reshape(-1, bins)
    filled = found.copy()
    row, empty = np.nonzero((found == EMPTY) & (np.diff(begins) > 0)[:, None])
    attempt = 1
    while len(row):
        donor = (mix(empty.astype(np.uint64) * np.uint64(1_000_003) + np.uint64(attempt)) % np.uint64(bins)).astype(np.int64)
        value = found[row, donor]
        full = value != EMPTY
        filled[row[full], empty[full]] = value[full]
        row, empty = row[~full], empty[~full]
        attempt += 1
    return filled


def band_hashes(signature: np.ndarray, bands: int) -> np.ndarray:
    """One hash for each band of a signature's neighbouring bins; the band's number is part of it."""
    rows = signature.shape[1] // bands
    parts = signature.reshape(len(signature), bands, rows)
    hashed = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(rows):
        hashed = mix(hashed + parts[:, :, i])
    return hashed
