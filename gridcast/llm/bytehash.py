"""Hashes of words and byte windows, computed for a whole batch of texts at once.

Everything here is polynomial hashing modulo 2**64 over the UTF-8 bytes of many texts laid end to
end, so a task costs a few array passes per byte and no Python call per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Odd multipliers of the polynomials over bytes and over words; any odd value has an inverse modulo 2**64.
BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_BASE = np.uint64(0xC2B2AE3D27D4EB4F)

# Texts are hashed in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

# Values that are hashed at once; what begins among them is hashed to its end.
PIECE = 1 << 18

# Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = b" \t\n\x0b\x0c\r"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SEPARATORS)] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**0 .. base**(n-1)`` and their inverses, modulo 2**64."""
    held = _POWERS.get(int(base))
    if held is None or len(held[0]) < n:
        size = max(PIECE, 1 << (n - 1).bit_length())
        inverse = np.uint64(pow(int(base), -1, 1 << 64))
        held = tuple(
            np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]))
            for b in (base, inverse)
        )
        _POWERS[int(base)] = held
    return held[0][:n], held[1][:n]


def window_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair; equal runs hash alike wherever they stand.

    ``starts`` must ascend, so that long inputs are hashed piece by piece.
    """
    found = np.empty(len(starts), np.uint64)
    cuts = np.searchsorted(starts, np.arange(0, len(values) + PIECE, PIECE)) if len(values) > PIECE else [0, len(starts)]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if a == b:
            continue
        first, last = int(starts[a]), int(ends[a:b].max())
        up, down = powers(base, last - first + 1)
        total = np.zeros(last - first + 1, np.uint64)
        np.cumsum((values[first:last].astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
        found[a:b] = (total[ends[a:b] - first] - total[starts[a:b] - first]) * down[starts[a:b] - first]
    return found


def give_back_memory() -> None:
    """Return freed memory to the system: Spark's Python workers outlive a task and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``task`` for ``mapInArrow``, giving its memory back when it ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        give_back_memory()

    return run


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``max_bytes``.

    Yields ``(first row, end row, bytes, offsets)``; row ``i`` of the run is
    ``bytes[offsets[i]:offsets[i + 1]]``.  Null texts are empty.
    """
    if column.type not in (pa.large_string(), pa.large_binary()):
        column = column.cast(pa.large_binary() if pa.types.is_binary(column.type) else pa.large_string())
    if column.null_count:
        column = column.fill_null(b"" if column.type == pa.large_binary() else "")
    n = len(column)
    if not n:
        return
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1)
        end = min(end, n)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a run of texts, with A-Z in lower case.

    Returns ``(hashes, starts, ends, bounds)``: one 64-bit hash and byte span a word, and for text
    ``i`` the words ``bounds[i]:bounds[i + 1]``.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_IS_SPACE[data]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(inside[:-1] & ~inside[1:])
    cuts = offsets[1:-1][np.diff(offsets[1:]) > 0]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a text ends in a word and the next begins with one
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    hashes = mix(window_hashes(_LOWER[data], starts, ends, BYTE_BASE))
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    values = np.sort(values)
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    return values[fresh]


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``width``-word shingles of each text, sorted, and their bounds.

    A text with fewer words is one shingle; a text without words has none.
    """
    hashes, _, _, bounds = words(data, offsets)
    n_words = np.diff(bounds)
    n = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    text = np.repeat(np.arange(len(n)), n)
    starts = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + bounds[text]
    ends = np.minimum(starts + width, bounds[text + 1])
    found = mix(window_hashes(hashes, starts, ends, WORD_BASE))
    limits = np.concatenate([[0], np.cumsum(n)])
    parts = [distinct(found[a:b]) for a, b in zip(limits[:-1], limits[1:], strict=True)]
    return np.concatenate([np.empty(0, np.uint64), *parts]), np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])
