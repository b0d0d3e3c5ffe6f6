"""Numpy kernels over the raw UTF-8 bytes of an Arrow string column.

Every function works on a block of documents whose texts lie one after the
other in a byte array; ``offsets[i]:offsets[i + 1]`` is document i.  Hashes are
polynomial (Rabin-Karp) hashes modulo 2**64, so the hash of any stretch is a
difference of prefix sums, followed by a mixing step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 17
WORD_SPACES = b" \t\n\x0b\x0c\r"

_rng = np.random.Generator(np.random.PCG64(20240131))
_BYTE_VALUE = _rng.integers(1, 2**64 - 1, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C17  # odd, and 3 modulo 4
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(WORD_SPACES)] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0..n-1 modulo 2**64, kept for the usual block size."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, BLOCK_BYTES + 1)
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if size <= 4 * BLOCK_BYTES:
            _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the word; one-to-one."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums of value[i] * BASE**i; ``stretch`` reads hashes off them."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=out[1:])
    return out


def stretch(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """Unmixed hash of each stretch start..end, whatever its place."""
    return (sums[end] - sums[start]) * _power(_INVERSE, len(sums))[start]


def every_stretch(sums: np.ndarray, length: int) -> np.ndarray:
    """Hash of each stretch of ``length`` values, at every place."""
    n = len(sums) - length
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    return mix((sums[length:] - sums[:n]) * _power(_INVERSE, n))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of whole documents: first row, last row + 1, bytes, offsets.

    A document longer than a block is a block of its own.  NULL counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return
    raw = texts.buffers()
    offsets = np.frombuffer(raw[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(raw[2], dtype=np.uint8) if raw[2] is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        lo, hi = offsets[first], offsets[last]
        yield first, last, data[lo:hi], offsets[first:last + 1] - lo
        first = last


def words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and where each document's words begin in that list."""
    space = breaks[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    edge[1:-1] |= space[:-1]
    starts = np.flatnonzero(~space & edge[:-1])
    edge[:] = False
    edge[offsets] = True
    edge[1:-1] |= space[1:]
    ends = np.flatnonzero(~space & edge[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix(stretch(prefix_sums(_BYTE_VALUE[data]), starts, ends))


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUE[data]


def places(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all stretches of ``length`` that stay inside one document, and the document of each.

    ``bounds`` gives where each document begins, and the end of the last.
    """
    count = np.maximum(np.diff(bounds) - length + 1, 0)
    doc = np.repeat(np.arange(len(count)), count)
    ahead = np.concatenate(([0], np.cumsum(count)))[:-1]
    return np.arange(len(doc)) - ahead[doc] + bounds[:-1][doc], doc


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` neighbours, in time that does not depend on the width."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    full = -(-len(values) // width) * width
    padded = np.full(full, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])
