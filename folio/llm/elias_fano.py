"""Elias-Fano coding of rising integers, searched many at a time with numpy."""

from __future__ import annotations

import json
from collections.abc import Mapping

import numpy as np


def pack(arrays: Mapping[str, np.ndarray]) -> bytes:
    """Lay arrays out one after another, so that :func:`unpack` needs no copy."""
    head, parts, offset = {}, [], 0
    for name, array in arrays.items():
        data = np.ascontiguousarray(array).tobytes()
        head[name] = (array.dtype.str, len(array), offset)
        parts.append(data + b"\0" * (-len(data) % 8))
        offset += len(parts[-1])
    text = json.dumps(head).encode()
    text += b" " * (-len(text) % 8)
    return b"".join([np.array([len(text)], "<u8").tobytes(), text, *parts])


def unpack(buffer: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays in a buffer of bytes, as views of it."""
    start = 8 + int(buffer[:8].view("<u8")[0])
    head = json.loads(buffer[8:start].tobytes())
    return {name: np.ndarray((length,), kind, buffer=buffer, offset=start + offset)
            for name, (kind, length, offset) in head.items()}


# One in every byte of a word, the highest bit of every byte, and the place of each one in each byte.
_ONES, _TOPS = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
_IN_BYTE = np.argsort(1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"), axis=1,
                      kind="stable").astype(np.uint8).ravel()


def _select_in_word(words: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The place of the one with the given rank (from 0) in each 64-bit word."""
    rank = rank.astype(np.uint64)
    counts = words - (words >> np.uint64(1) & np.uint64(0x5555555555555555))
    counts = (counts & np.uint64(0x3333333333333333)) + (counts >> np.uint64(2) & np.uint64(0x3333333333333333))
    # In each byte, the ones up to its end; then the bytes that end at or before the wanted one.
    upto = (counts + (counts >> np.uint64(4)) & np.uint64(0x0F0F0F0F0F0F0F0F)) * _ONES
    shift = (((rank * _ONES | _TOPS) - upto & _TOPS) >> np.uint64(7)) * _ONES >> np.uint64(56) << np.uint64(3)
    rank -= upto << np.uint64(8) >> shift & np.uint64(255)
    return (shift + _IN_BYTE[(words >> shift & np.uint64(255)) << np.uint64(3) | rank]).astype(np.int64)


def encode(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
    """Code non-decreasing unsigned integers in about 2 + log2(largest / count) bits each.

    The low bits stand packed side by side; the high bits are written in unary,
    as a one for each value after a zero for each step up.
    """
    values = np.asarray(values, np.uint64)
    n = len(values)
    low_bits = min(56, max(0, (int(values[-1]) // n).bit_length() - 1)) if n else 0
    high = (values >> np.uint64(low_bits)).astype(np.int64)
    bits = np.zeros(-(-(int(high[-1]) + n + 1 if n else 1) // 64) * 64, np.uint8)
    bits[high + np.arange(n)] = 1
    words = np.packbits(bits, bitorder="little").view("<u8")
    packed = []
    for start in range(0, n if low_bits else 0, 1 << 16):
        part = values[start:start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        packed.append(np.packbits(np.unpackbits(part, axis=1)[:, 64 - low_bits:]))
    return {f"{name}.size": np.array([n, low_bits], "<i8"), f"{name}.high": words,
            f"{name}.low": np.concatenate([*packed, np.zeros(8, np.uint8)])}


def quantise(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
    """Code positive numbers in a byte each, as the nearest of at most 256 levels.

    Up to 256 different numbers stay as they are. Otherwise half of the levels
    lie as densely as the numbers do, and half at equal ratios over their range.
    """
    step = len(values) // 65536 + 1
    levels = np.unique(values[::step])
    if step > 1 or len(levels) > 256:
        levels = np.unique(np.concatenate([np.quantile(values[::step], np.linspace(0, 1, 128), method="nearest"),
                                           np.geomspace(values.min(), values.max(), 128)]))
    return {f"{name}.levels": levels,
            f"{name}.codes": np.searchsorted(np.sqrt(levels[1:] * levels[:-1]), values).astype(np.uint8)}


def quantised(arrays: Mapping[str, np.ndarray], name: str, places: np.ndarray) -> np.ndarray:
    """The numbers at some places, as coded by :func:`quantise`."""
    return arrays[f"{name}.levels"][arrays[f"{name}.codes"][places]]


class EliasFano:
    """A sequence made by :func:`encode`, read in place."""

    def __init__(self, arrays: Mapping[str, np.ndarray], name: str):
        self.n, self.low_bits = map(int, arrays[f"{name}.size"])
        self.high = arrays[f"{name}.high"]
        low = arrays[f"{name}.low"]
        self.low = np.ndarray((len(low) - 7,), ">u8", buffer=low, strides=(1,))
        ones = np.cumsum(np.bitwise_count(self.high), dtype=np.int64)
        self.ones_before = np.concatenate(([0], ones[:-1]))
        self.zeros_before = 64 * np.arange(len(ones)) - self.ones_before
        self.zeros = 64 * len(ones) - int(ones[-1])

    def _low(self, places: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(places), np.uint64)
        bit = places * self.low_bits
        shift = (64 - self.low_bits - (bit & 7)).astype(np.uint64)
        return self.low[bit >> 3].astype(np.uint64) >> shift & np.uint64((1 << self.low_bits) - 1)

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        """The values at some places."""
        word = np.searchsorted(self.ones_before, places, "right") - 1
        spot = 64 * word + _select_in_word(self.high[word], places - self.ones_before[word])
        return (spot - places).astype(np.uint64) << np.uint64(self.low_bits) | self._low(places)

    def _below(self, high: np.ndarray) -> np.ndarray:
        """How many values have smaller high bits."""
        rank = np.clip(high - 1, 0, self.zeros - 1)
        word = np.searchsorted(self.zeros_before, rank, "right") - 1
        spot = 64 * word + _select_in_word(~self.high[word], rank - self.zeros_before[word])
        return np.where(high > self.zeros, self.n, np.where(high > 0, spot - rank, 0))

    def successor(self, values: np.ndarray) -> np.ndarray:
        """The place of the first value that is not smaller than each of ``values``; the length if none is."""
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        start, stop = self._below(high), self._below(high + 1)
        low = values & np.uint64((1 << self.low_bits) - 1)
        left = np.flatnonzero(start < stop)
        while len(left):
            middle = (start[left] + stop[left]) // 2
            less = self._low(middle) < low[left]
            start[left] = np.where(less, middle + 1, start[left])
            stop[left] = np.where(less, stop[left], middle)
            left = left[start[left] < stop[left]]
        return start
