"""Vectorised hashing of words and byte windows over Arrow text columns.

Texts arrive in executors as Arrow string columns, whose characters lie in
one contiguous UTF-8 buffer. The helpers here find all words of a block of
texts at once and hash them with numpy, so no Python code runs per word.

A span's hash is a polynomial over per-byte random values modulo 2**64, taken
from prefix sums, so equal spans hash equally wherever they start. All random
values come from fixed seeds and agree on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20  # texts are hashed in blocks of about this size; a longer text is one block
_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True


def random_words(seed: int, n: int) -> np.ndarray:
    """``n`` odd random 64-bit numbers, the same on every machine."""
    return np.random.default_rng(seed).integers(1 << 62, (1 << 64) - 1, n, np.uint64) | np.uint64(1)


_BYTE_VALUES = random_words(1, 256)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values; different seeds give independent hashes."""
    with np.errstate(over="ignore"):
        x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x1234567) & (2**64 - 1))
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class TaskCache(dict):
    """Values kept for the length of a task; it travels to executors empty."""

    def __reduce__(self):
        return TaskCache, ()


_POWERS = TaskCache()


def _power_table(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(out, out=out)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial's base and of its inverse, at least ``n`` of each."""
    if len(_POWERS.get("base", ())) < n:
        size = 1 << max(16, (n - 1).bit_length())
        _POWERS["base"] = _power_table(_BASE, size)
        _POWERS["inverse"] = _power_table(_BASE_INVERSE, size)
    return _POWERS["base"], _POWERS["inverse"]


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Prefix sums whose differences hash every span of ``values`` (see :func:`span_hashes`)."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    with np.errstate(over="ignore"):
        np.cumsum(values * powers(len(values) + 1)[0][:len(values)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``[start, end)``."""
    with np.errstate(over="ignore"):
        return mix((prefix[end] - prefix[start]) * powers(len(prefix))[1][start])


def byte_prefix(data: np.ndarray, fold: bool = False) -> np.ndarray:
    """Prefix hashes of bytes; ``fold`` hashes A-Z as a-z."""
    return prefix_hashes((_FOLDED_VALUES if fold else _BYTE_VALUES)[data])


@dataclass(frozen=True)
class Texts:
    """A block of texts: their rows in the batch, one byte buffer and each text's bounds in it."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray  # one more than there are texts

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Cut an Arrow string or binary column into blocks; a null text is empty."""
    column = column.fill_null("" if pa.types.is_string(column.type)
                              or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        last = min(max(last, row + 1), len(column))
        yield Texts(row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row])
        row = last


@dataclass(frozen=True)
class Words:
    """The words of a block: bounds in its bytes, hashes, and each text's range of words."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def words(texts: Texts, fold: bool = False) -> Words:
    """All words ``[^\\x20\\x09-\\x0D]+`` of a block; ``fold`` lower-cases A-Z."""
    white = np.ones(len(texts.data) + 1, dtype=bool)
    white[:-1] = WHITE[texts.data]
    starts = ~white
    starts[1:] &= white[:-1]
    ends = ~white[:-1] & white[1:]
    inner = texts.bounds[(texts.bounds > 0) & (texts.bounds < len(texts.data))]
    starts[inner] = ~white[inner]  # a word never runs on into the next text
    ends[inner - 1] = ~white[inner - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = span_hashes(byte_prefix(texts.data, fold), start, end)
    return Words(start, end, hashes, np.searchsorted(start, texts.bounds))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` for ``counts[i]`` values each, one after the other."""
    total = int(counts.sum())
    shift = np.repeat(starts - (np.cumsum(counts) - counts), counts)
    return np.arange(total, dtype=np.int64) + shift


def list_column(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from flat values and each row's count."""
    offsets = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow binary column from bytes and the bounds of its values."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())])
