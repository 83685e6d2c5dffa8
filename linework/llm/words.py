"""Word splitting and word hashing over whole blocks of documents with numpy.

A word is a run of characters other than space and U+0009 to U+000D. Texts of a block are laid
end to end in one byte array, so the cost per word is a few array operations rather than a
Python call. Hashes are 64 bits wide; callers that must not confuse two sequences at any scale
take two hashes with different seeds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 2 << 20


@dataclass
class Block:
    """Words of some consecutive texts: byte ranges in ``data``, and each text's range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def words_of(self, i: int) -> tuple[int, int]:
        return int(self.first[i]), int(self.first[i + 1])


def text_blocks(texts: Iterable[str | None], block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Split texts into runs of about ``block_bytes``; a longer text is a run of its own.

    Yields the index of each run's first text and the UTF-8 bytes of its texts; null is empty.
    """
    begin, size, run = 0, 0, []
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if run and size + len(data) > block_bytes:
            yield begin, run
            begin, size, run = i, 0, []
        run.append(data)
        size += len(data) + 1
    if run:
        yield begin, run


def split_words(texts: list[bytes], lower: bool = False) -> Block:
    """Find the words of every text; ``lower`` turns A-Z into a-z first and leaves other letters."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    if not gap[0]:
        edge = np.concatenate(([0], edge))
    starts, ends = edge[0::2], edge[1::2]
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    return Block(data, starts, ends, np.searchsorted(starts, offsets))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def hash_words(block: Block, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    rng = np.random.default_rng(seed)
    letter = rng.integers(0, 1 << 64, 256, np.uint64)
    base = int(rng.integers(0, 1 << 62)) * 4 + 5
    inverse = pow(base, -1, 1 << 64)
    n = len(block.data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(letter[block.data] * _powers(base, n), out=total[1:])
    return _mix((total[block.ends] - total[block.starts]) * _powers(inverse, n + 1)[block.starts])


def hash_windows(words: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive word hashes; windows may cross texts.

    Works by doubling: a run of 2k words is hashed from its two halves.
    """
    if len(words) < width:
        return np.zeros(0, np.uint64)
    base = int(np.random.default_rng(seed + 1).integers(0, 1 << 62)) * 4 + 5
    out, have, part, size = None, 0, words, 1
    while True:
        shift = np.uint64(pow(base, size, 1 << 64))
        if width & size:
            n = len(words) - have - size + 1
            out = part[:n] if out is None else out[:n] * shift + part[have : have + n]
            have += size
        if have == width:
            return _mix(out)
        part = part[:-size] * shift + part[size:]
        size *= 2
