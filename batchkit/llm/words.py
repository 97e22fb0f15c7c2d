"""Texts of an Arrow column as sequences of 64-bit word hashes.

Text operators compare words, not strings: a word's hash takes eight bytes,
and numpy can slice, sort and compare whole batches of them. ASCII letters are
lower-cased first unless asked otherwise; every other byte of the UTF-8 text
counts as it stands.

A word's hash is a polynomial over its bytes modulo 2^64, finished by a mixing
step. It depends on the word alone, so it is the same in every task, session
and machine, and two different words share one with a probability of about
2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_WINDOW = 1 << 17

_EVERY_BYTE = np.arange(256)
_LOWERED = np.where((_EVERY_BYTE >= 65) & (_EVERY_BYTE <= 90), _EVERY_BYTE + 32, _EVERY_BYTE)

#: Bytes that belong to a word when words are separated by blanks.
UNSPACED = ~((_EVERY_BYTE == 32) | ((_EVERY_BYTE >= 9) & (_EVERY_BYTE <= 13)))
#: Bytes that belong to a word of digits, letters and characters outside ASCII.
ALPHANUMERIC = (((_LOWERED >= 97) & (_LOWERED <= 122)) | ((_EVERY_BYTE >= 48) & (_EVERY_BYTE <= 57))
                | (_EVERY_BYTE >= 128))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range, one to one."""
    values = np.asarray(values, np.uint64)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(base: int) -> np.ndarray:
    out = np.full(_WINDOW + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE)
_INVERSES = _powers(pow(_BASE, -1, 1 << 64))
_BYTE_VALUES = mix(_EVERY_BYTE.astype(np.uint64) + np.uint64(1))
_LOWERED_VALUES = _BYTE_VALUES[_LOWERED]


@dataclass(frozen=True)
class Words:
    """Words of consecutive texts: text i has ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray | None = None  #: where each word begins in the bytes of all texts

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.offsets)

    @property
    def texts(self) -> np.ndarray:
        """For every word, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts together and where each begins; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def hash_words(texts: pa.Array, word_bytes: np.ndarray = UNSPACED, *, lower: bool = True) -> Words:
    """Hash every word of every text; runs of ``word_bytes`` are words."""
    data, offsets = text_bytes(texts)
    values = _LOWERED_VALUES if lower else _BYTE_VALUES
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    open_length = 0  # bytes so far of a word that goes on in the next window
    for at in range(0, len(data), _WINDOW):
        window = data[at:at + _WINDOW]
        size = len(window)
        inside = np.zeros(size + 2, bool)
        inside[1:-1] = word_bytes[window]
        begins = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, at + size, "right")] - at
        cut = np.zeros(size + 1, bool)
        cut[begins] = True
        first = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
        last = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[window] * _POWERS[:size], out=sums[1:])
        found = (sums[last] - sums[first]) * _INVERSES[first]
        if open_length and len(first) and first[0] == 0 and not cut[0]:
            shift = pow(_BASE, open_length, 1 << 64)
            hashes[-1][-1] = (int(hashes[-1][-1]) + shift * int(found[0])) & _MASK
            open_length = open_length + int(last[0]) if last[0] == size else 0
            first, found, last = first[1:], found[1:], last[1:]
        else:
            open_length = 0
        if len(last) and last[-1] == size:
            open_length = int(last[-1] - first[-1])
        if len(found):
            hashes.append(found)
            starts.append(first + at)
    begun = np.concatenate(starts)
    return Words(mix(np.concatenate(hashes)), np.searchsorted(begun, offsets), begun)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           max_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, or one longer row.

    Batches are counted in rows and rows differ in length by orders of
    magnitude; operators that keep several arrays per word work on these
    slices to bound the memory of a task.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield batch.slice(at, to - at)
            at = to


def runs_of(offsets: np.ndarray, length: int) -> np.ndarray:
    """Positions where ``length`` consecutive words of one text begin."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(offsets[:-1], counts) + within
