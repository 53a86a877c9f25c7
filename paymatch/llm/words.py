"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A column of texts arrives from Spark as one Arrow buffer. Word borders and
word hashes are computed over that buffer with array operations, a few
megabytes at a time, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled together up to this many bytes; a longer text alone.
BLOCK_BYTES = 2 << 20
#: Bytes whose words are hashed at a time; hashing takes some fifty times the memory of the text.
HASHED_BYTES = 1 << 20


def byte_set(codes: bytes) -> np.ndarray:
    """A 256-entry table that is true for the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[list(codes)] = True
    return table


#: Space and the control characters tab to carriage return.
BLANKS = byte_set(b" \t\n\x0b\x0c\r")
#: Everything but ASCII letters and the bytes of other scripts.
NOT_LETTERS = byte_set(bytes(i for i in range(128) if not chr(i).isalpha()))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < count:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            table = np.full(count, base, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class TextBlock:
    """Texts ``first`` to ``last`` (exclusive) of a column; ``offsets`` are byte positions."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a text column into blocks of whole texts; a null text is empty."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextBlock(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last
    # Workers live on between tasks; what Arrow keeps in reserve would add up beside the JVM.
    pa.default_memory_pool().release_unused()


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of bytes or of other hashes; entry ``i`` covers the first ``i``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data) + 1)[0][:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span, the same wherever the span stands."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each word of a text; ``starts`` and ``ends`` are sorted."""
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + HASHED_BYTES, side="right")))
        sums = prefix_hashes(data[begin:ends[last - 1]])
        hashes[first:last] = span_hashes(sums, starts[first:last] - begin, ends[first:last] - begin)
        first = last
    return hashes


@dataclass
class Words:
    """Words of a block: byte borders, hashes, and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def words_of(block: TextBlock, separators: np.ndarray = BLANKS, lower: bool = True) -> Words:
    """All maximal runs of bytes that are no separators; words never cross texts."""
    data = LOWER[block.data] if lower else block.data
    inside = ~separators[data]
    begins, stops = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    begins[:-1], stops[1:] = inside, inside
    begins[1:-1] &= ~inside[:-1]
    stops[1:-1] &= ~inside[1:]
    edges = block.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    joined = edges[inside[edges] & inside[edges - 1]]
    begins[joined] = stops[joined] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(starts, ends, word_hashes(data, starts, ends), np.searchsorted(starts, block.offsets))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring words, by its first word."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * _BASE + hashes[i:i + count]
    return mix(total)
