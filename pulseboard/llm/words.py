"""64-bit hashes of the words of many texts at once.

A word is a maximal run of bytes other than the space and \\t \\n \\v \\f \\r. Texts are
hashed in blocks of about a megabyte with a polynomial over the bytes: prefix sums give
the hash of any word as one subtraction and one multiplication, so there is no Python
work per word. Two different words share a hash with a probability of about 2**-60.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np

BLOCK_BYTES = 1 << 20
SPACES = b" \t\n\x0b\x0c\r"

_is_space = np.zeros(256, dtype=bool)
_is_space[list(SPACES)] = True
_byte_codes = np.random.default_rng(20240607).integers(0, 2**64, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}
_next_space = re.compile(rb"[ \t-\r]")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse modulo 2**64, at least `n` of each."""
    if len(_powers["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("up", _STEP), ("down", pow(_STEP, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def _hash_block(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of the words of one block."""
    codes = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = ~_is_space[codes]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    up, down = _powers_to(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_byte_codes[codes] * up[:len(codes)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * down[starts])


def _pieces(text: bytes) -> Iterable[bytes]:
    """A long text cut behind words into pieces of about a block."""
    start = 0
    while start < len(text):
        space = _next_space.search(text, min(len(text), start + BLOCK_BYTES))
        end = space.end() if space else len(text)
        yield text[start:end]
        start = end


def word_hashes(texts: Iterable[bytes | None]) -> list[np.ndarray]:
    """The word hashes of each text, in order; none for a null text."""
    out: list[np.ndarray] = []
    held: list[bytes] = []
    size = 0

    def flush() -> None:
        if held:
            starts, hashes = _hash_block(b"\n".join(held))
            bounds = np.cumsum([len(t) + 1 for t in held[:-1]])
            out.extend(np.split(hashes, np.searchsorted(starts, bounds)))
            held.clear()

    for text in texts:
        text = text or b""
        if size + len(text) > BLOCK_BYTES:
            flush()
            size = 0
        if len(text) > BLOCK_BYTES:
            out.append(np.concatenate([_hash_block(p)[1] for p in _pieces(text)]))
        else:
            held.append(text)
            size += len(text) + 1
    flush()
    return out


def windows(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of `n` consecutive words (none if there are fewer words)."""
    if len(words) < n:
        return words[:0]
    h = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        h = h * np.uint64(_STEP) + words[i:len(words) - n + 1 + i]
    return mix(h)
