"""Words of whole texts as 64-bit codes, computed for a column of texts at a time.

A word's code is a polynomial over its bytes, so equal words have equal codes in
every task and every run; different words share a code with a chance near 2**-64.
UTF-8 keeps ASCII separators apart from letters, so words are found on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text that are worked on at once: memory stays bounded for any table.
BATCH_BYTES = 1 << 21
# Words are coded in smaller blocks, as that takes some 60 bytes for each byte of text.
BLOCK_BYTES = 1 << 19

_STEP = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _table(is_separator) -> np.ndarray:
    """Per byte: 0 for separators, else the lower-cased byte plus one."""
    lowered = [b + 32 if 65 <= b <= 90 else b for b in range(256)]
    return np.array([0 if is_separator(b) else lowered[b] + 1 for b in range(256)], np.uint64)


# Words between white space, punctuation included: [^\x20\x09-\x0D]+
SPACED = _table(lambda b: b == 0x20 or 0x09 <= b <= 0x0D)
# Letters and digits, every byte beyond ASCII counting as a letter.
ALPHANUMERIC = _table(lambda b: b < 0x80 and not chr(b).isalnum())


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread codes evenly over 64 bits."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def _power_tables(size: int) -> list[np.ndarray]:
    if len(_powers[0]) < size:
        for k, step in enumerate((_STEP, pow(_STEP, -1, 2**64))):
            steps = np.full(size, step, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def _block_end(data: np.ndarray, offsets: np.ndarray, at: int, table: np.ndarray) -> int:
    """End of the block that starts at `at`: a separator or the end of a text."""
    end = int(offsets[-1])
    stop = at + BLOCK_BYTES
    if stop >= end:
        return end
    text_end = int(offsets[np.searchsorted(offsets, stop)])
    while stop < text_end:
        gaps = np.flatnonzero(table[data[stop:min(stop + 4096, text_end)]] == 0)
        if len(gaps):
            return stop + int(gaps[0])
        stop = min(stop + 4096, text_end)
    return stop


def word_codes(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words, and per text where its words begin and end among them.

    A null text has no words. Text i owns codes[bounds[i]:bounds[i + 1]].
    """
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    codes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at = int(offsets[0])
    while at < offsets[-1]:
        stop = _block_end(data, offsets, at, table)
        values = table[data[at:stop]]
        inside = values != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        text_starts = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, stop)] - at
        first[text_starts] = inside[text_starts]
        begins = np.flatnonzero(first)
        if len(begins):
            power, inverse = _power_tables(len(values))
            values *= power[:len(values)]
            codes.append(mixed(np.add.reduceat(values, begins) * inverse[begins]))
            places.append(begins + at)
        at = stop
    return np.concatenate(codes), np.searchsorted(np.concatenate(places), offsets)


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most `limit` bytes of text, or one row."""
    for batch in batches:
        sizes = batch.column(text).cast(pa.large_string())
        if not len(sizes):
            continue
        ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset:sizes.offset + len(sizes) + 1]
        at = 0
        while at < len(sizes):
            stop = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, side="right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop
