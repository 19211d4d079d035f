"""SHA-256 with a state that can be stored, resumed and computed for many messages at once.

``hashlib`` hides its state. Here it is an array of eight 32-bit words for each
message, so a hash can be kept half-way in a table and continued later. Digests
travel as their 64 hexadecimal characters, which are exactly one block.

Arrays hold one message per column: a state has shape (8, n), a block (16, n).
"""

from __future__ import annotations

import numpy as np


def _primes(count: int) -> list[int]:
    found: list[int] = []
    number = 2
    while len(found) < count:
        if all(number % p for p in found):
            found.append(number)
        number += 1
    return found


def _root_bits(number: int, power: int) -> int:
    """The first 32 fractional bits of the square or cube root of ``number``."""
    low, high = 0, number << 32
    while low < high:
        middle = (low + high + 1) // 2
        if middle ** power <= number << 32 * power:
            low = middle
        else:
            high = middle - 1
    return low & 0xFFFFFFFF


#: The state before the first block.
START = np.array([[_root_bits(p, 2)] for p in _primes(8)], np.uint32)
_ROUND = [np.uint32(_root_bits(p, 3)) for p in _primes(64)]
_HEX = np.array([int.from_bytes(f"{k:02x}".encode(), "little") for k in range(256)], np.uint16)


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x >> np.uint32(bits)) | (x << np.uint32(32 - bits))


def update(state: np.ndarray, block: np.ndarray) -> np.ndarray:
    """The state after one more block."""
    words = list(block)
    for k in range(16, 64):
        a, b = words[k - 15], words[k - 2]
        words.append(words[k - 16] + words[k - 7] + (_turn(a, 7) ^ _turn(a, 18) ^ (a >> np.uint32(3)))
                     + (_turn(b, 17) ^ _turn(b, 19) ^ (b >> np.uint32(10))))
    a, b, c, d, e, f, g, h = state
    for word, constant in zip(words, _ROUND):
        first = h + (_turn(e, 6) ^ _turn(e, 11) ^ _turn(e, 25)) + (g ^ (e & (f ^ g))) + constant + word
        second = (_turn(a, 2) ^ _turn(a, 13) ^ _turn(a, 22)) + ((a & b) | (c & (a | b)))
        a, b, c, d, e, f, g, h = first + second, a, b, c, d + first, e, f, g
    return state + np.stack(np.broadcast_arrays(a, b, c, d, e, f, g, h))


def finish(state: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The digests (8, n), each after as many whole blocks as ``blocks`` says."""
    end = np.zeros((16, len(blocks)), np.uint32)
    end[0] = 1 << 31
    end[15] = blocks * 512
    return update(state, end)


def as_block(digest: np.ndarray) -> np.ndarray:
    """The hexadecimal characters of digests, as blocks (16, n) for a next hash."""
    raw = np.ascontiguousarray(digest.T).astype(">u4").view(np.uint8)
    return np.ascontiguousarray(_HEX[raw].view(np.uint8).view(">u4").astype(np.uint32).T)


def from_text(digests: list[str]) -> np.ndarray:
    """Digests given as text."""
    raw = np.frombuffer(bytes.fromhex("".join(digests)), ">u4")
    return np.ascontiguousarray(raw.reshape(-1, 8).astype(np.uint32).T)


def to_text(digests: np.ndarray) -> list[str]:
    joined = np.ascontiguousarray(digests.T).astype(">u4").tobytes().hex()
    return [joined[k:k + 64] for k in range(0, len(joined), 64)]
