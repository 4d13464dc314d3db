"""Cached tokenisation that encodes each distinct word once instead of at every occurrence."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cornerlot.llm.batches import byte_view

# Pre-tokenisation pattern: byte-level BPE encodes each match separately (Radford et al., 2019).
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_LISTS = pa.list_(pa.int32())


class WordCache:
    """Encodes texts word by word, caching up to ``max_bytes`` of words and their token ids.

    Texts are split before a space followed by a visible ASCII character, and after an ASCII letter
    followed by an ASCII non-letter. ``SPLIT_PATTERN`` always splits at these boundaries too, so
    encoding the words separately gives the same ids as encoding the whole text.
    """

    def __init__(
        self, encode: Callable[[str], Sequence[int]], max_bytes: int = 16 << 20
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], TOKEN_LISTS)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. ``texts`` must be valid UTF-8 and contain no NULLs."""
        data, offsets = byte_view(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_letter = (data | 32) - np.uint8(ord("a")) < 26
        is_boundary[:-2] = (data[:-1] == 32) & (data[1:] - np.uint8(33) < 94)
        is_boundary[offsets - 1] = False
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        )
        ids = self._look_up(words)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(bounds, offsets)), ids.values
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_new(self._words[num_cached:])]
        )
        token_ids = self._ids.take(dict_encoded.indices[num_cached:])
        # Frequent words tend to appear early, so evict the most recently added entries.
        while self._words.nbytes + self._ids.nbytes > self._max_bytes and len(
            self._words
        ):
            new_size = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:new_size], self._ids[:new_size]
        return token_ids

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        """Encode uncached words, processing them in sorted order for cache locality in the encoder's tables."""
        order = pc.sort_indices(words).to_numpy()
        encoded = list(
            map(self._encode, words.take(order).to_numpy(zero_copy_only=False))
        )
        return pa.array(encoded, TOKEN_LISTS).take(np.argsort(order))
