"""Words of texts as UTF-8 bytes, cut and hashed without a Python loop over characters."""

from __future__ import annotations

import numpy as np

_RNG = np.random.Generator(np.random.PCG64(20240229))
#: One random odd number per byte value, and the odd base of the rolling hash.
BYTE_VALUES = _RNG.integers(0, 2**64, 256, np.uint64) | np.uint64(1)
BASE = int(_RNG.integers(0, 2**64, dtype=np.uint64)) | 1


def byte_map(is_separator) -> bytes:
    """Translation table: A-Z to lower case, separators to spaces."""
    return bytes(32 if is_separator(b) else b + 32 if 65 <= b <= 90 else b for b in range(256))


#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = byte_map(lambda b: b < 128 and not chr(b).isalnum())
#: Words are runs of anything but spaces and the control characters 9 to 13.
VISIBLE = byte_map(lambda b: b == 32 or 9 <= b <= 13)


def words_of(text: bytes, table: bytes) -> list[bytes]:
    return text.translate(table).split()


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.ones(max(n, 1), np.uint64)
    have, step = 1, base
    while have < n:
        more = min(have, n - have)
        out[have:have + more] = out[:more] * np.uint64(step)
        have += more
        step = step * step % 2**64
    return out


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit (splitmix64's finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[bytes], size: int, table: bytes = VISIBLE, bytes_at_once: int = 4_000_000) -> list[np.ndarray]:
    """The distinct hashes of each text's shingles of ``size`` words, in order.

    A text of fewer words has one shingle, its whole word sequence; one without
    words has none.
    """
    out, part, held = [], [], 0
    for text in texts:
        part.append(words_of(text, table))
        held += len(text)
        if held >= bytes_at_once:
            out += _hash_shingles(part, size)
            part, held = [], 0
    return out + _hash_shingles(part, size)


def _hash_shingles(docs: list[list[bytes]], size: int) -> list[np.ndarray]:
    data = np.frombuffer(b" ".join(w for words in docs for w in words) + b" ", np.uint8)
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    # Prefix sums of a polynomial: any stretch's hash is a difference, moved to power 0.
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=total[1:])
    back = powers(pow(BASE, -1, 2**64), len(data))
    out, at = [], 0
    for words in docs:
        n = max(1, len(words) - size + 1) if words else 0
        first = starts[at:at + n]
        last = ends[at + min(size, len(words)) - 1:][:n]
        out.append(np.unique(scramble((total[last] - total[first]) * back[first])))
        at += len(words)
    return out
