"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Several text operators need the words of whole corpora but never the words as
Python strings. ``split_words`` finds the words of a batch of texts with a few
array operations and gives each a 64-bit hash; ``slices`` cuts an Arrow batch so
that these arrays stay small whatever the texts' lengths (a single text is never
cut: memory grows with the longest text, about 60 bytes for each of its bytes).

Separators are ASCII, so words can be found in the bytes without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Words of everything but white space, A-Z lower-cased.
SPACED = "spaced"
#: Words of ASCII letters, digits and all non-ASCII characters, A-Z lower-cased.
ALPHANUMERIC = "alphanumeric"

SLICE_BYTES = 1 << 20

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def _lowered() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def _word_bytes(kind: str) -> np.ndarray:
    code = np.arange(256)
    if kind == SPACED:
        return ~((code == 32) | ((code >= 9) & (code <= 13)))
    return (code >= 128) | np.char.isalnum([chr(c) if c < 128 else " " for c in code])


_LOWER = _lowered()
_IN_WORD = {kind: _word_bytes(kind) for kind in (SPACED, ALPHANUMERIC)}


@dataclass
class Words:
    """Words in text order. ``start`` and ``end`` are byte positions in ``data``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    #: Words of text i are those from first[i] up to first[i + 1].
    first: np.ndarray
    #: Byte position in ``data`` where each text begins (and the last one ends).
    begin: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Each word's start and end in its text, in characters."""
        upto = np.concatenate([[0], np.cumsum((self.data & 0xC0) != 0x80)])
        base = np.repeat(upto[self.begin[:-1]], np.diff(self.first))
        return upto[self.start] - base, upto[self.end] - base


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _grown(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = {base: _grown(base, 2 * SLICE_BYTES) for base in (_ODD, _INVERSE)}


def _powers(base: int, n: int) -> np.ndarray:
    return _POWERS[base][:n] if n <= len(_POWERS[base]) else _grown(base, n)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in one array, and where each begins (with the end of the last)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or not offsets[-1] - offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, kind: str = SPACED, lower: bool = True) -> Words:
    """The words of each text; a null text has none. With ``lower``, A-Z counts as a-z."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[kind][data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] |= inside[1:-1][cuts]
    ends[cuts - 1] |= inside[1:-1][cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    # Polynomial hashes of all words come from one running sum over the bytes.
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[_LOWER[data] if lower else data] * _powers(_ODD, len(data)), out=total[1:])
    hashes = mix((total[end] - total[start]) * _powers(_INVERSE, len(data) + 1)[start])
    return Words(data, start, end, hashes, np.searchsorted(start, offsets), offsets)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and each run's text number.

    A text of fewer words, but not none, has one run: all of its words.
    """
    text, n = words.text, np.diff(words.first)
    runs = np.zeros(max(0, len(words.hash) - size + 1), np.uint64)
    for k in range(size):
        runs = mix(runs + words.hash[k:k + len(runs)] + np.uint64(k + 1))
    whole = text[:len(runs)] == text[size - 1:] if len(runs) else np.zeros(0, bool)
    short = np.flatnonzero((n > 0) & (n < size))
    own = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        more = n[short] > k
        own[more] = mix(own[more] + words.hash[words.first[short[more]] + k] + np.uint64(k + 1))
    return (np.concatenate([runs[whole], own]),
            np.concatenate([text[:len(runs)][whole], short]))


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part's texts hold about ``size`` bytes, or are one text."""
    _, offsets = text_bytes(batch.column(text))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to
