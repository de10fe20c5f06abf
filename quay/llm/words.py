"""Words of a text as arrays of 64-bit hashes, the common ground of the shingle and window operators.

Hashes are SipHash with pandas' fixed key: equal on every executor and in every run.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

MIX = np.uint64(0x9E3779B97F4A7C15)


def space_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case; none for null."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """One uint64 per word."""
    if not words:
        return np.zeros(0, np.uint64)
    box = np.empty(len(words), object)
    box[:] = words
    return pd.util.hash_array(box, categorize=False)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (the finisher of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ordered_hash(parts: list[np.ndarray]) -> np.ndarray:
    """Hash aligned columns of word hashes, first to last, into one uint64 per row."""
    out = parts[0] + np.uint64(len(parts))
    for part in parts[1:]:
        out = out * MIX + part
    return scramble(out)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run, an empty one none."""
    n = len(hashes)
    if not n:
        return hashes
    size = min(size, n)
    runs = np.sort(ordered_hash([hashes[i:n - size + 1 + i] for i in range(size)]))
    return runs[np.append(True, runs[1:] != runs[:-1])]
