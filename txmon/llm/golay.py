"""The perfect binary Golay code (23 bits, 4,096 codewords, distance 7).

Every 23-bit word lies within three bits of exactly one codeword. Decoding a
word and its 23 one-bit neighbours gives one key (word near a codeword) or six
(word three bits away); two words that differ in up to two bits always share a
key, and a word always holds the decoded key of any word one bit away.
"""

from __future__ import annotations

import itertools

import numpy as np

BITS = 23
CHECK_BITS = 11
GENERATOR = 0b101011100011


def _remainder(word: int) -> int:
    for shift in range(BITS - 1, CHECK_BITS - 1, -1):
        if word >> shift & 1:
            word ^= GENERATOR << (shift - CHECK_BITS)
    return word


#: Remainder that each single bit leaves; the remainder of a word is their XOR.
BIT_REMAINDERS = np.array([_remainder(1 << i) for i in range(BITS)], np.int64)


def _corrections() -> np.ndarray:
    """For each remainder, the error of at most three bits that leaves it."""
    out = np.zeros(1 << CHECK_BITS, np.int64)
    for weight in (1, 2, 3):
        for at in itertools.combinations(range(BITS), weight):
            out[np.bitwise_xor.reduce(BIT_REMAINDERS[list(at)])] = sum(1 << i for i in at)
    return out


CORRECTIONS = _corrections()


def remainders(words: np.ndarray) -> np.ndarray:
    out = np.zeros(len(words), np.int64)
    for i, r in enumerate(BIT_REMAINDERS):
        out ^= (words >> i & 1) * r
    return out


def decode(words: np.ndarray) -> np.ndarray:
    """Index (0 to 4,095) of the codeword nearest to each 23-bit word."""
    return (words ^ CORRECTIONS[remainders(words)]) >> CHECK_BITS


def nearby(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word the sorted indices of the codewords nearest to it and to
    its one-bit neighbours (24 columns), and a mask of the first of each."""
    flips = np.concatenate([[0], 1 << np.arange(BITS)])
    changed = remainders(words)[:, None] ^ np.concatenate([[0], BIT_REMAINDERS])[None, :]
    keys = np.sort((words[:, None] ^ flips ^ CORRECTIONS[changed]) >> CHECK_BITS, axis=1)
    first = np.ones(keys.shape, bool)
    first[:, 1:] = keys[:, 1:] != keys[:, :-1]
    return keys, first
