"""Vectorized XXH64 for large batches of short strings, where a Python call per string costs more than the hashing."""

from itertools import pairwise

import numpy as np
from xxhash import xxh64_intdigest

# The five XXH64 prime constants.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
_LONG_BYTES = 128
_MIN_VECTORIZED_STRINGS = 256


def xxh64(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Hash each ``[start, end)`` byte range of ``data``. Short strings of equal length are hashed as one batch."""
    padded = data.tobytes() + bytes(8)
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = np.minimum(ends - starts, _LONG_BYTES).astype(np.uint8)
    order = np.argsort(lengths, kind="stable")
    hashes = np.empty(len(starts), np.uint64)
    for length, (low, high) in enumerate(pairwise([0, *np.bincount(lengths).cumsum()])):
        indices = order[low:high]
        if length < _LONG_BYTES and len(indices) >= _MIN_VECTORIZED_STRINGS:
            hashes[indices] = _hash_fixed_length(lanes, starts[indices], length, seed)
        else:
            byte_ranges = zip(starts[indices].tolist(), ends[indices].tolist())
            hashes[indices] = np.fromiter(
                (
                    xxh64_intdigest(padded[start:end], seed)
                    for start, end in byte_ranges
                ),
                np.uint64,
            )
    return hashes


def _hash_fixed_length(
    lanes: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    """Hash strings of equal ``length``. ``lanes`` holds the 64-bit word at every byte offset of the data."""
    hashes = np.full(len(starts), (seed + _P5) % 2**64, np.uint64)
    if length >= 32:
        states = [(seed + offset) % 2**64 for offset in (_P1 + _P2, _P2, 0, -_P1)]
        for lane in range(length // 32 * 4):
            states[lane % 4] = _xxh64_round(states[lane % 4], lanes[8 * lane :][starts])
        hashes = sum(map(_rotate_left, states, (1, 7, 12, 18)))
        for state in states:
            hashes = (hashes ^ _xxh64_round(0, state)) * _P1 + _P4
    hashes += length
    for pos in range(length // 32 * 32, length - 7, 8):
        hashes = (
            _rotate_left(hashes ^ _xxh64_round(0, lanes[pos:][starts]), 27) * _P1 + _P4
        )
    if length % 8 >= 4:
        hashes = (
            _rotate_left(
                hashes ^ (lanes[length // 8 * 8 :][starts] & 0xFFFFFFFF) * _P1, 23
            )
            * _P2
            + _P3
        )
    for pos in range(length // 4 * 4, length):
        hashes = _rotate_left(hashes ^ (lanes[pos:][starts] & 0xFF) * _P5, 11) * _P1
    hashes = (hashes ^ hashes >> 33) * _P2
    hashes = (hashes ^ hashes >> 29) * _P3
    return hashes ^ hashes >> 32


def _xxh64_round(state: np.ndarray | int, lane: np.ndarray) -> np.ndarray:
    return _rotate_left(state + lane * _P2, 31) * _P1


def _rotate_left(values: np.ndarray, n_bits: int) -> np.ndarray:
    return values << n_bits | values >> (64 - n_bits)
