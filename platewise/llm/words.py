"""Splitting whole columns of texts into words, and hashing words and word runs, with NumPy.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. All of these are single bytes in UTF-8 that occur in no other character, so
words are found on the bytes of an Arrow string column without decoding it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The pattern of a word, for regular expressions of Spark and of Python.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
# Rows are worked on in slices of about so many bytes of text, so that the arrays a slice
# needs stay small; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 20

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_LONG_WORD = 512


@dataclass
class Words:
    """The words of some texts: byte positions in ``data``, and the row each word is in."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each row."""
        return np.bincount(self.rows, minlength=len(self.offsets) - 1)

    def row_ends(self) -> np.ndarray:
        """For each word, the index just past the last word of its row."""
        return np.cumsum(self.counts)[self.rows]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive rows with about ``size`` bytes of text each."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    first, total = 0, 0
    for i, n in enumerate(lengths):
        if i > first and total + n > size:
            yield first, i
            first, total = i, 0
        total += int(n)
    if first < len(lengths):
        yield first, len(lengths)


def split_words(texts: pa.Array) -> Words:
    """Find every word of every text."""
    data, offsets = text_bytes(texts)
    inside = _IS_WORD[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    before[offsets[:-1]] = False  # a word never runs from one row into the next
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    rows = np.searchsorted(offsets, starts, side="right") - 1
    return Words(data, offsets, starts, ends, rows)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two runs put together, from the hashes of the runs."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, eight bytes at a time."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(words.data) + 1, "<u8", padded, strides=(1,))
    length = words.ends - words.starts
    out = join_hashes(length.astype(np.uint64), eight[words.starts] & _KEEP[np.minimum(length, 8)])
    more = np.flatnonzero((length > 8) & (length <= _LONG_WORD))
    done = 8
    while len(more):
        part = eight[words.starts[more] + done] & _KEEP[np.minimum(length[more] - done, 8)]
        out[more] = join_hashes(out[more], part)
        done += 8
        more = more[length[more] > done]
    for i in np.flatnonzero(length > _LONG_WORD):
        digest = hashlib.blake2b(words.data[words.starts[i]:words.ends[i]], digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


def shifted(values: np.ndarray, by: int) -> np.ndarray:
    """``values`` moved ``by`` places to the front, filled up with zeros."""
    out = np.zeros_like(values)
    if by < len(values):
        out[:len(values) - by] = values[by:]
    return out


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """For each position, the hash of the run of ``length`` words that starts there.

    Built from runs of doubled length. Runs that would pass the end of their row have to be
    masked by the caller.
    """
    out, have, power, size = None, 0, hashes, 1
    while True:
        if length & size:
            out = power if out is None else join_hashes(out, shifted(power, have))
            have += size
        size *= 2
        if size > length:
            return out
        power = join_hashes(power, shifted(power, size // 2))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values from each position on (zeros past the end)."""
    size, power = 1, values
    while size * 2 <= width:
        power = np.minimum(power, shifted(power, size))
        size *= 2
    return np.minimum(power, shifted(power, width - size)) if width > size else power
