"""Documents of an Arrow batch as one byte array, and hashes of words and byte strings in it.

The operators that work inside tasks share these helpers. A batch of texts is one
``uint8`` array plus row offsets, so hashing every word or every substring of a fixed
length is a handful of NumPy passes instead of a Python loop over words.

Hashes are polynomials over a random 64-bit value per byte, modulo 2**64, with a final
mixing step. They depend on content alone, so every executor computes the same value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 2_000_000

_rng = np.random.default_rng(20_240_607)
BYTE_VALUES = _rng.integers(1, 2**64 - 1, 256, dtype=np.uint64)
#: The same values with A-Z mapped to a-z, so hashing folds ASCII case.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

#: Bytes of letters: ASCII letters and everything outside ASCII.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse modulo 2**64 for i < n, grown on demand and kept."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, CHUNK_BYTES + 1)
        _powers = np.full(size, BASE, dtype=np.uint64)
        _inverses = np.full(size, pow(BASE, -1, 2**64), dtype=np.uint64)
        _powers[0] = _inverses[0] = 1
        np.multiply.accumulate(_powers, out=_powers)
        np.multiply.accumulate(_inverses, out=_inverses)
    return _powers, _inverses


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the polynomial value over all 64 bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def prefix_sums(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Running polynomial sums; ``string_hashes`` reads any substring's hash from them."""
    powers, _ = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * powers[: len(data)], out=sums[1:])
    return sums


def string_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of data[start:end] for each pair of positions."""
    _, inverses = _power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def word_bounds(data: np.ndarray, offsets: np.ndarray, alphabet: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and each row's first word index.

    A word is a run of bytes of ``alphabet``, by default ``[^\\x20\\x09-\\x0D]+``.
    The last array has one entry more than there are rows, like ``offsets``.
    """
    inside = alphabet[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before[: len(data)] | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def text_chunks(
    batch: pa.RecordBatch, column: str = "text", chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows of about ``chunk_bytes`` text (one row at least).

    Yields the rows, their texts' UTF-8 bytes in one array and the row offsets in it.
    A null text counts as empty.
    """
    texts = batch.column(batch.schema.get_field_index(column))
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, where, content = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(where, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield batch.slice(row, end - row), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each row's runs of ``size`` words.

    A row with fewer words has its whole sequence as one shingle; without words, none.
    """
    steps = np.array([pow(BASE, 2 * j + 3, 2**64) for j in range(size)], dtype=np.uint64)
    n = max(len(words) - size + 1, 0)
    runs = np.zeros(n, dtype=np.uint64)
    for j, step in enumerate(steps):
        runs += words[j : j + n] * step
    runs = mix(runs)
    out = []
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        if last - first >= size:
            out.append(np.unique(runs[first : last - size + 1]))
        elif last > first:
            whole = (words[first:last] * steps[: last - first]).sum(keepdims=True)
            out.append(mix(whole ^ np.uint64(last - first)))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out
