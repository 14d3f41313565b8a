"""Words and rolling hashes of texts, as NumPy arrays.

A word is a run of characters other than space and the controls U+0009 to U+000D; on
UTF-8 bytes that is exactly what ``bytes.split()`` separates.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: The same words for Spark's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def word_hashes(text: bytes | None) -> np.ndarray:
    words = (text or b"").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    z = values ^ (values >> np.uint64(30))
    z = z * np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z = z * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``width`` words, modulo 2**64, in one pass.

    With prefix sums S of h[t] * B**-t, the hash of the run from i is
    (S[i + width] - S[i]) * B**i.
    """
    n = len(hashes)
    if n < width:
        return np.empty(0, np.uint64)
    powers = np.full(n, BASE_INVERSE)
    powers[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.cumprod(powers))])
    forward = np.full(n - width + 1, BASE)
    forward[0] = 1
    return mixed((sums[width:] - sums[:-width]) * np.cumprod(forward))
