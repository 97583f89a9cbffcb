"""Word shingles of whole texts as sets of 64-bit hashes, computed for many texts at once.

ASCII capitals count as small letters. Words and shingles are compared by hash; two different
ones share a hash about once in 10^19 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed in one go; a longer text is taken alone.
CHUNK = 1 << 20
RANDOM = np.random.default_rng(20)
LETTERS = RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
LETTERS[65:91] = LETTERS[97:123]
SPACES = np.zeros(256, dtype=bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True
LETTERS[SPACES] = 0
BASE = np.uint64(0x9E3779B97F4A7C15)
PLACES = RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole hash."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the texts laid end to end, and the number of words in each text."""
    inside = ~SPACES[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    opens = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[opens] = inside[opens]
    starts = np.flatnonzero(first)
    counts = np.diff(np.searchsorted(starts, bounds))
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    spans = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    powers = np.cumprod(np.full(spans.max(), BASE, dtype=np.uint64))
    return mix(np.add.reduceat(LETTERS[data[starts[0] :]] * powers[place], starts - starts[0])), counts


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of ``size`` words, sorted; null texts have none.

    A text with fewer words has one shingle, the whole sequence.
    """
    texts = texts.cast(pa.large_binary())
    lengths = np.nan_to_num(pa.compute.binary_length(texts).to_numpy(zero_copy_only=False).astype(float)).astype(np.int64)
    ends = np.cumsum(lengths)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] - lengths[at] + CHUNK, side="right")))
        data = np.frombuffer(b"".join(x for x in texts.slice(at, to - at).to_pylist() if x), dtype=np.uint8)
        words, counts = word_hashes(data, np.concatenate([[0], np.cumsum(lengths[at:to])]))
        full = np.zeros(max(len(words) - size + 1, 0), np.uint64)
        for j in range(size):
            full += words[j : len(words) - size + 1 + j] * PLACES[j] if len(full) else 0
        full = mix(full)
        start = 0
        for n in counts:
            if n >= size:
                own = np.sort(full[start : start + n - size + 1])
                yield own[np.append(True, own[1:] != own[:-1])]
            elif n:
                yield mix(np.array([(words[start : start + n] * PLACES[:n]).sum() + np.uint64(n)]))
            else:
                yield np.zeros(0, np.uint64)
            start += n
        at = to
