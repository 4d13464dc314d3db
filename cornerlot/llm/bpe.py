"""Byte-level BPE encoding and decoding of text columns, without a shuffle."""

import re
from base64 import b64decode
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cornerlot.llm.batches import byte_view, cache_per_worker, with_batch_columns
from cornerlot.llm.frames import text_or_empty
from cornerlot.llm.transducer import MergeTransducer
from cornerlot.llm.utf8 import Utf8Stream
from cornerlot.llm.words import SPLIT_PATTERN, TOKEN_LISTS, WordCache

_IDS = "token_ids ARRAY<INT>"
_DECODED = "decoded STRING"

# Number of tokens passed to the streaming decoder per call.
_TOKENS_PER_FEED = 512

# Hex code points of the letters, then the numbers, assigned after Unicode 16. The regex package
# recognises them, whereas tiktoken treats them as unassigned during pre-tokenisation.
_AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
    11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6
"""
_UNASSIGNED = "\uffff"


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokeniser defined by merge ranks, which are also token ids, and a pre-tokenisation pattern.

    Rows are processed independently. There are no special tokens, so input text cannot inject one.
    The pattern's letter and number classes follow Unicode 16.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if regex.compile(self.pattern).groups:
            raise ValueError("the split pattern must not have capturing groups")

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a vocabulary from a local file with one base64-encoded token and its rank per line."""
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {b64decode(entry[0]): int(entry[1]) for entry in entries if entry}, pattern
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Encode ``text`` into a ``token_ids`` column. NULL yields no tokens, and invalid UTF-8 becomes U+FFFD."""
        get_encoder = cache_per_worker(
            df.sparkSession, _Encoder, self.ranks, self.pattern
        )
        return with_batch_columns(
            df,
            F.make_valid_utf8(text_or_empty()),
            lambda texts: {"token_ids": get_encoder()(texts)},
            _IDS,
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into ``decoded``. A NULL array counts as empty; NULL or unknown ids become U+FFFD."""
        get_decoder = cache_per_worker(df.sparkSession, _Decoder, self.ranks)
        ids = F.coalesce(F.col("token_ids"), F.array()).cast("array<bigint>")
        return with_batch_columns(
            df, ids, lambda id_lists: {"decoded": get_decoder()(id_lists)}, _DECODED
        )

    def round_trip(self, df: DataFrame) -> DataFrame:
        """Compute ``decode(encode(df))`` in one Python worker per task, to audit a vocabulary against a corpus."""
        get_encoder = cache_per_worker(
            df.sparkSession, _Encoder, self.ranks, self.pattern
        )
        get_decoder = cache_per_worker(df.sparkSession, _Decoder, self.ranks)

        def encode_and_decode(texts: pa.Array) -> dict[str, pa.Array]:
            ids = get_encoder()(texts)
            return {"token_ids": ids, "decoded": get_decoder()(ids)}

        return with_batch_columns(
            df,
            F.make_valid_utf8(text_or_empty()),
            encode_and_decode,
            f"{_IDS}, {_DECODED}",
        )


class _Encoder:
    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        self._transducer = MergeTransducer(ranks)
        self._pieces = regex.compile(pattern)
        ranges = (
            "-".join(chr(int(bound, 16)) for bound in span.split("-"))
            for span in _AFTER_UNICODE_16.split()
        )
        self._too_new = re.compile(f"[{''.join(ranges)}]")
        self._cache = WordCache(self._encode) if pattern == SPLIT_PATTERN else None

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._cache:
            return self._cache.encode(texts)
        return pa.array([self._encode(text) for text in texts.to_pylist()], TOKEN_LISTS)

    def _encode(self, text: str) -> list[int]:
        ids = []
        for piece in self._split(text):
            ids += self._transducer.encode(piece.encode())
        return ids

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not self._too_new.search(text):
            return self._pieces.findall(text)
        return [
            text[slice(*match.span())]
            for match in self._pieces.finditer(self._too_new.sub(_UNASSIGNED, text))
        ]


class _Decoder:
    def __init__(self, ranks: Mapping[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        self._unknown = max(tokens) + 1
        self._tokens = pa.array(
            [tokens.get(n, "\ufffd".encode()) for n in range(self._unknown + 1)],
            pa.large_binary(),
        )

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        data, starts = byte_view(
            self._tokens.take(
                np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
            )
        )
        offsets = id_lists.offsets.to_numpy()
        stream = Utf8Stream()
        texts = []
        for row_start, row_end in pairwise((offsets - offsets[0]).tolist()):
            chunks = pairwise(
                [*starts[row_start:row_end:_TOKENS_PER_FEED].tolist(), starts[row_end]]
            )
            texts.append(
                "".join(
                    [stream.feed(data[start:end].tobytes()) for start, end in chunks]
                )
                + stream.close()
            )
        return pa.array(texts, pa.string())
