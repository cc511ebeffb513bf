"""Hashes of words and of runs of consecutive words."""

from __future__ import annotations

import numpy as np
import xxhash


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word between ASCII white space, with A-Z lowered and nothing else."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words; of all words together where there are fewer."""
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    hashes = words[:count]
    for at in range(1, size):
        hashes = mixed(hashes) + words[at : at + count]
    return mixed(hashes)
