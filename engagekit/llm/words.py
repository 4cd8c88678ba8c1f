"""Words of many texts at once, as numpy arrays of 64-bit hashes.

A word is a run of bytes other than ASCII white space; A-Z count as a-z.
Texts arrive as one Arrow column, so a batch is hashed in a few vector
operations instead of a Python loop over words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_PLACES = mix(np.arange(1, 17, dtype=np.uint64)) | np.uint64(1)
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and each text's start (and the last one's end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def free_unused_memory() -> None:
    """Return freed memory to the machine: Python workers live on and share it with the next stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def text_slices(batch: pa.RecordBatch, column: str, most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about ``most`` bytes; one long text may be more."""
    _, ends = text_bytes(batch[column])
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(ends, ends[at] + most, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end
    free_unused_memory()


def span_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of each span of bytes, eight bytes at a time for all spans together."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    # Every byte position read as the little-endian number of its next eight bytes.
    eights = np.lib.stride_tricks.as_strided(padded[:8].view("<u8"), shape=(len(data) + 1,), strides=(1,))
    with np.errstate(over="ignore"):
        hashes = mix((eights[starts] & _FIRST_BYTES[np.minimum(lengths, 8)]) + lengths.astype(np.uint64) * _PLACES[0])
        longer = np.flatnonzero(lengths > 8)
        at = 8
        while len(longer):
            part = eights[starts[longer] + at] & _FIRST_BYTES[np.minimum(lengths[longer] - at, 8)]
            hashes[longer] = mix(hashes[longer] * _PLACES[1] + part)
            at += 8
            longer = longer[lengths[longer] > at]
    return hashes


def word_spans(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes, each word's start and length, and where each text's words start (n + 1 entries)."""
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return data, none, none, np.zeros(len(offsets), dtype=np.int64)
    solid = (data != 32) & (data - np.uint8(9) > 4)
    # A word starts where a solid byte follows white space or a text's start, and ends likewise.
    filled = offsets[:-1][offsets[:-1] < offsets[1:]]
    after_space, before_space = np.ones(len(data), dtype=bool), np.ones(len(data), dtype=bool)
    np.logical_not(solid[:-1], out=after_space[1:])
    np.logical_not(solid[1:], out=before_space[:-1])
    after_space[filled] = True
    before_space[filled[1:] - 1] = True
    starts = np.flatnonzero(solid & after_space)
    lengths = np.flatnonzero(solid & before_space) + 1 - starts
    return data, starts, lengths, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of every text, and where each text's words start (n + 1 entries)."""
    data, starts, lengths, words_from = word_spans(texts)
    lowered = data | ((data - np.uint8(65) < 26).view(np.uint8) << np.uint8(5))
    return span_hashes(lowered, starts, lengths), words_from


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in rising order."""
    values = np.sort(values)
    keep = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words in text order; fewer words make one run of them all."""
    width = min(size, len(words))
    n = len(words) - width + 1 if width else 0
    out = np.full(n, width, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for k in range(width):
            out += words[k:k + n] * _PLACES[k]
        return mix(out)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of all runs of ``size`` words, in rising order; no words make none."""
    return sorted_distinct(runs(words, size))
