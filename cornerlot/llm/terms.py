"""Hashed term frequency features over the words and word shapes of each text."""

import numpy as np
import pyarrow as pa

from cornerlot.llm.batches import byte_view, word_bounds

# Words hash into the first slots and word shapes into the rest.
WORD_SLOTS, SHAPE_SLOTS = 2048, 1024
TERM_SLOTS = WORD_SLOTS + SHAPE_SLOTS

# Odd constant for multiplicative hashing, which spreads values over all 64 bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return ``TERM_SLOTS`` uint8 weights per text, each 255 times the square root of the relative term frequency.

    Each word produces two terms: the ASCII-lowercased word and its shape. The shape encodes the character
    classes of the word and the previous word, and whether it repeats that word or starts a line.
    """
    data, offsets = byte_view(texts)
    starts, ends, word_offsets = word_bounds(data, offsets)
    if not len(starts):
        return np.zeros((len(texts), TERM_SLOTS), np.uint8)
    hashes = _word_hashes(data, starts, ends)
    char_classes = np.bitwise_or.reduceat(
        _build_char_class_table()[data], starts
    ).astype(np.uint64)
    context = (
        np.roll(char_classes, 1) << 2
        | (hashes == np.roll(hashes, 1)).astype(np.uint64) << 1
        | (data[starts - 1] == 10)
    )
    context[word_offsets[word_offsets < len(starts)]] = 1

    word_counts = np.diff(word_offsets)
    row_offsets = np.repeat(np.arange(len(texts)) * TERM_SLOTS, word_counts)
    shapes = context << 8 | char_classes
    indices = np.concatenate(
        [
            row_offsets + _hash_to_slot(hashes, WORD_SLOTS),
            row_offsets + WORD_SLOTS + _hash_to_slot(shapes, SHAPE_SLOTS),
        ]
    )
    term_counts = np.bincount(indices, minlength=len(texts) * TERM_SLOTS)
    nonzero = np.flatnonzero(term_counts)
    weights = np.zeros(len(term_counts), np.uint8)
    weights[nonzero] = np.ceil(
        255 * np.sqrt(term_counts[nonzero] / word_counts[nonzero // TERM_SLOTS])
    )
    return weights.reshape(len(texts), TERM_SLOTS)


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word by mixing its 8-byte chunks with their index in the word and summing the results."""
    lowered = data.tobytes().lower() + bytes(8)
    uint64_view = np.ndarray(len(data), "<u8", lowered, strides=1)
    chunk_counts = (ends - starts + 7) // 8
    first_chunks = np.cumsum(chunk_counts) - chunk_counts
    chunk_indices = np.arange(chunk_counts.sum()) - np.repeat(
        first_chunks, chunk_counts
    )
    byte_offsets = np.repeat(starts, chunk_counts) + 8 * chunk_indices
    excess_bits = 8 * np.maximum(
        byte_offsets + 8 - np.repeat(ends, chunk_counts), 0
    ).astype(np.uint64)
    mixed = (
        (uint64_view[byte_offsets] << excess_bits >> excess_bits)
        + chunk_indices.astype(np.uint64)
    ) * _HASH_MULTIPLIER
    return np.add.reduceat(mixed ^ mixed >> 29, first_chunks)


def _hash_to_slot(values: np.ndarray, num_slots: int) -> np.ndarray:
    return ((values * _HASH_MULTIPLIER >> 32) * num_slots >> 32).astype(np.int64)


def _build_char_class_table() -> np.ndarray:
    """Map each byte to a class bit: lowercase or non-ASCII, uppercase, digit, full stop, other punctuation, symbol."""
    char_classes = np.full(256, 32, np.uint8)
    char_classes[128:] = char_classes[ord("a") : ord("z") + 1] = 1
    char_classes[ord("A") : ord("Z") + 1] = 2
    char_classes[ord("0") : ord("9") + 1] = 4
    char_classes[ord(".")] = 8
    char_classes[list(b",;:?'\"()-")] = 16
    char_classes[list(b" \t\n\v\f\r")] = 0
    return char_classes
