"""Vectorized tokenization and 64-bit word hashing for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from erario.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    from_binary,
    mix64,
    concat_ranges,
)

# Byte classes. Bytes of non-ASCII characters are classified as letters.
_GAP, _LETTER, _SYMBOL = 0, 1, 2
_BYTE_CLASSES = bytes(
    (
        _GAP
        if char.isspace()
        else _LETTER if char.isalnum() or not char.isascii() else _SYMBOL
    )
    for char in (bytes([code]) for code in range(256))
)
_WHITESPACE_BYTE_CLASSES = _BYTE_CLASSES.replace(bytes([_SYMBOL]), bytes([_LETTER]))
_ALPHANUMERIC_BYTE_CLASSES = _BYTE_CLASSES.replace(bytes([_SYMBOL]), bytes([_GAP]))

# Non-ASCII spaces and punctuation in UTF-8: first byte, range of the second byte, and length.
# Covers U+0080 to U+00BF, U+2000 to U+207F and U+3000 to U+303F.
_MULTIBYTE_PUNCTUATION = (
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0x81, 3),
    (0xE3, 0x80, 0x80, 3),
)

_PREFIX_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash all bytes of each span, regardless of its length."""
    windows = sliding_uint64(data)
    hashes = mix64(windows[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_chunks)
    offsets = 8 * concat_ranges(1, extra_chunks)
    chunks = (
        windows[starts[span_ids] + offsets]
        & _PREFIX_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    np.add.at(
        hashes,
        span_ids,
        mix64(mix64(chunks) + offsets.astype(np.uint64) * GOLDEN_GAMMA),
    )
    return hashes + lengths.astype(np.uint64) * GOLDEN_GAMMA


class WordSpans(NamedTuple):
    """Byte spans of the words in ``data``, with ``bounds`` delimiting each text's words."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)


def _classify_bytes(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data.tobytes().translate(lookup_table)), np.uint8)


def _find_word_spans(
    data: np.ndarray, bounds: np.ndarray, byte_classes: np.ndarray
) -> WordSpans:
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[bounds] = True
    is_word_byte = byte_classes != _GAP
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
    return WordSpans(data, starts, ends - starts, np.searchsorted(starts, bounds))


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace."""
    data, bounds = from_binary(texts)
    return _find_word_spans(
        data, bounds, _classify_bytes(data, _WHITESPACE_BYTE_CLASSES)
    )


def split_words_and_symbols(texts: pa.Array) -> WordSpans:
    """Split texts into alphanumeric runs and ASCII symbol runs, without normalization."""
    data, bounds = from_binary(texts)
    return _find_word_spans(data, bounds, _classify_bytes(data, _BYTE_CLASSES))


def split_normalized_words(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase alphanumeric runs. The texts must be valid UTF-8."""
    data, bounds = from_binary(pc.utf8_lower(texts))
    byte_classes = _classify_bytes(data, _ALPHANUMERIC_BYTE_CLASSES)
    for lead_byte, low, high, length in _MULTIBYTE_PUNCTUATION:
        positions = np.flatnonzero(data == lead_byte)
        positions = positions[
            (low <= data[positions + 1]) & (data[positions + 1] <= high)
        ]
        byte_classes[positions[:, None] + np.arange(length)] = _GAP
    return _find_word_spans(data, bounds, byte_classes)


def sliding_hashes(hashes: np.ndarray, size: int, step: int = 1) -> np.ndarray:
    """Combine each sliding window of ``size`` hashes spaced ``step`` apart, ignoring row bounds."""
    num_windows = max(len(hashes) - (size - 1) * step, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(step, size * step, step):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + num_windows]
    return combined


def hash_ngrams(
    hashes: np.ndarray, bounds: np.ndarray, size: int, *, short_as_one: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's n-gram hashes in order, along with their row bounds.

    Rows with fewer than ``size`` words produce no n-grams. With ``short_as_one``, non-empty short
    rows are padded to produce a single n-gram instead.
    """
    lengths = np.diff(bounds)
    if short_as_one:
        padding = np.where(lengths > 0, np.maximum(size - lengths, 0), 0)
        hashes = np.insert(hashes, np.repeat(bounds[1:], padding), 0)
        lengths = lengths + padding
        bounds = lengths_to_bounds(lengths)
    counts = np.maximum(lengths - size + 1, 0)
    return mix64(
        sliding_hashes(hashes, size)[concat_ranges(bounds[:-1], counts)]
    ), lengths_to_bounds(counts)
