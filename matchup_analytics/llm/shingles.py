"""Hashed word shingles of whole texts, straight from Arrow's text buffers.

Words end at separators (blanks, unless told otherwise) and A-Z count as a-z.  All
steps run over arrays of many documents at once, in spans of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPAN = 1 << 20  # bytes hashed at a time
# Bytes that separate words: blanks only, or everything in ASCII but letters and digits.
BLANKS = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
SIGNS = np.isin(np.arange(256), [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_random = np.random.default_rng(20_240_229)
_BASE = np.uint64(_random.integers(1 << 62, 1 << 63, dtype=np.uint64) | np.uint64(1))
_PLACES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_span(data: np.ndarray, borders: np.ndarray,
               separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the words in ``data``; a word also ends at a border."""
    blank = separators[data]
    first = ~blank
    first[1:] &= blank[:-1]
    first[borders] = ~blank[borders]
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    small = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(
        np.concatenate(([0], starts, [len(data)]))))
    powers = np.cumprod(np.full(int(place.max()) + 2, _BASE), dtype=np.uint64)
    terms = np.where(blank, np.uint64(0), (small.astype(np.uint64) + np.uint64(1)) * powers[place])
    return starts, mix(np.add.reduceat(terms, starts))


def word_hashes(texts: pa.Array, separators: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and each text's number of words."""
    return word_places(texts, separators)[:2]


def word_places(texts: pa.Array, separators: np.ndarray = BLANKS) -> tuple[np.ndarray, ...]:
    """``word_hashes``, the bytes of the text buffer where words start, and the texts' borders."""
    none = np.empty(0, np.int64)
    if len(texts) == 0:
        return np.empty(0, np.uint64), none, none, none
    wide = pa.types.is_large_string(texts.type)
    _, offsets, values = texts.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[
        texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values else np.empty(0, np.uint8)
    starts, hashes, at = [], [], int(ends[0])
    while at < ends[-1]:
        stop = min(at + SPAN, int(ends[-1]))
        while stop < ends[-1] and not separators[data[stop]]:
            stop += 1  # a span ends where a word does
        inside = ends[np.searchsorted(ends, at):np.searchsorted(ends, stop)] - at
        s, h = _hash_span(data[at:stop], inside, separators)
        starts.append(s + at)
        hashes.append(h)
        at = stop
    if not starts:
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64), none, ends
    places = np.concatenate(starts)
    return np.concatenate(hashes), np.diff(np.searchsorted(places, ends)), places, ends


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``size`` words, as sorted 64-bit hashes.

    A text with fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    words, counts = word_hashes(texts)
    whole = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size if len(whole) else 0):
        whole += words[i:len(words) - size + 1 + i] * _PLACES[i]
    whole = mix(whole + np.uint64(size))
    sets, at = [], 0
    for n in counts.tolist():
        if n >= size:
            found = np.sort(whole[at:at + n - size + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        elif n:
            one = (words[at:at + n] * _PLACES[:n]).sum(dtype=np.uint64) + np.uint64(n)
            sets.append(mix(np.array([one], np.uint64)))
        else:
            sets.append(np.empty(0, np.uint64))
        at += n
    return sets
