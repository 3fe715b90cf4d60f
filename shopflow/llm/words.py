"""Words of many texts at once, as numpy arrays of 64-bit hashes.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``, or of letters
(and digits) only, with A-Z lower-cased. Hashing works on the UTF-8 bytes of an Arrow column, so a task
spends a few nanoseconds on each byte and never builds a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text hashed at once. Working memory is some forty times this.
CHUNK_BYTES = 1 << 19

# Bytes that words may consist of: all but white space, letters only, or letters
# and digits. Bytes of characters beyond ASCII count as letters.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
LETTERS_AND_DIGITS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)[_LOWER]

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD1342543DE82EF95)


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


_power_tables = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _power_tables
    if len(_power_tables[0]) >= n:
        return _power_tables
    tables = (_powers(_BASE, max(n, CHUNK_BYTES)), _powers(_BASE_INVERSE, max(n, CHUNK_BYTES)))
    if n <= 2 * CHUNK_BYTES:  # those of one very long text aren't kept
        _power_tables = tables
    return tables


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of consecutive texts. ``text`` is the index of the text that
    each word is in, ``first`` has each text's first word and one more entry."""

    hashes: np.ndarray
    text: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1


def text_chunks(column: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of whole texts of about ``chunk_bytes``: the index of the first
    text, the byte offsets of the texts and their bytes. Nulls are empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + chunk_bytes, "right")) - 1)
        yield at, offsets[at:end + 1] - offsets[at], data[offsets[at]:offsets[end]]
        at = end


def hash_words(offsets: np.ndarray, data: np.ndarray, of: np.ndarray = NOT_SPACE) -> Words:
    """The words of the texts that lie at ``offsets`` in ``data``: runs of the
    bytes that ``of`` allows."""
    n = len(data)
    inside = of[data]
    first_byte = np.zeros(n + 1, dtype=bool)
    first_byte[offsets] = True
    before = np.empty(n, dtype=bool)
    before[:1] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (first_byte[:n] | ~before))
    after = np.zeros(n, dtype=bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (first_byte[1:] | ~after)) + 1
    power, inverse = _power_table(n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * power[:n], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverse[starts])
    first = np.searchsorted(starts, offsets)
    return Words(hashes, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), first, starts, ends, data)


def hash_runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` consecutive words in a text, and the
    index of the text of each. A text of fewer words gives one hash of all."""
    n = len(words.hashes)
    total = np.zeros(max(0, n - length + 1), dtype=np.uint64)
    for k in range(length):
        total = total * _STEP + words.hashes[k:k + len(total)]
    whole = words.text[:len(total)] == words.text[length - 1:length - 1 + len(total)]
    runs, text = total[whole], words.text[:len(total)][whole]
    sizes = np.diff(words.first)
    short = np.flatnonzero((sizes > 0) & (sizes < length))
    if len(short):
        rest = np.zeros(len(short), dtype=np.uint64)
        for k in range(length - 1):
            has = sizes[short] > k
            rest[has] = rest[has] * _STEP + words.hashes[words.first[short[has]] + k]
        runs = np.concatenate([runs, rest + sizes[short].astype(np.uint64)])
        text = np.concatenate([text, short])
        order = np.argsort(text, kind="stable")
        runs, text = runs[order], text[order]
    return mix(runs), text


def run_sets(words: Words, length: int) -> Iterator[np.ndarray]:
    """For each text, its distinct hashes of ``length`` consecutive words in
    rising order; empty for a text without words."""
    runs, text = hash_runs(words, length)
    bounds = np.searchsorted(text, np.arange(len(words) + 1))
    for start, end in zip(bounds[:-1], bounds[1:]):
        own = np.sort(runs[start:end])
        if len(own) > 1:
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        yield own
