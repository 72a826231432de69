"""Word hashes and word shingles of a batch of texts, computed on the batch's bytes.

Words are the runs of bytes other than space and \\t..\\r; A-Z counts as a-z. All functions
take an Arrow string array, so one numpy pass covers thousands of texts, and work on slices
of bounded size, so memory doesn't grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15 | 1)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
_LETTER = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_LETTER[65:91] = _LETTER[97:123]
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _grow_powers(size: int) -> None:
    global _powers, _inverses
    if len(_powers) < size:
        inverse = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
        _powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, _MULTIPLIER)]))
        _inverses = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, inverse)]))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, its slice's bytes, offsets) for consecutive rows of about SLICE_BYTES; NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and where each text's words begin in that array (one more than texts)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_BLANK[data]
    begins = inside[1:] & ~inside[:-1]
    begins[offsets[:-1]] |= inside[1:][offsets[:-1]]
    ends = inside[:-1] & ~inside[1:]
    ends[offsets[1:]] |= inside[:-1][offsets[1:]]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    _grow_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * _powers[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[begins]) * _inverses[begins] + (ends - begins).astype(np.uint64))
    return hashes, np.searchsorted(begins, offsets)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words in the hashes of one text's words."""
    _grow_powers(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(mixed(words.astype(np.uint64)) * _powers[: len(words)], out=sums[1:])
    many = max(len(words) - length + 1, 0)
    return mixed((sums[length : length + many] - sums[:many]) * _inverses[:many])


def ordered_shingles(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text its shingles' hashes in text order.

    A text with fewer words has one shingle, the whole sequence; a text without words has none.
    """
    for _, data, offsets in text_slices(texts):
        hashes, starts = word_hashes(data, offsets)
        total = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
        for k in range(words):
            total = total * _STEP + hashes[k : k + len(total)]
        total = mixed(total)
        for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            if end - begin >= words:
                yield total[begin : end - words + 1]
            elif end > begin:
                short = end - begin
                for value in hashes[begin:end].tolist():
                    short = (short * int(_STEP) + value) & 0xFFFFFFFFFFFFFFFF
                yield mixed(np.array([short], np.uint64) ^ _STEP)
            else:
                yield np.zeros(0, np.uint64)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles' hashes, ascending."""
    return map(np.unique, ordered_shingles(texts, words))
