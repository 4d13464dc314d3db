"""Tokenization and sentence boundary detection based on a ``tokenizers`` JSON definition."""

import json

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from cornerlot.llm.words import SPLIT_PATTERN, TOKEN_LISTS, WordCache

# Sentence terminators: _STOPS must be followed by whitespace, while _HARD_STOPS always end a sentence.
_STOPS = (".", "!", "?", '."', '!"', '?"')
_HARD_STOPS = ("\n", "。", "！", "？")

# Words up to this length and below this code point are classified identically by every Unicode version in use.
_PLAIN_WORD_CHARS, _PLAIN_BELOW = 256, "\u0500"


class SentenceTokenizer:
    """Encodes texts without special tokens, treating special token strings in the input as ordinary text.

    Given ``ranks`` from ``equivalent_ranks``, it caches each distinct word's ids and encodes eligible
    words with tiktoken, which produces the same ids many times faster.
    """

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int] | None):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._cache = WordCache(self._encode_word) if ranks else None
        if ranks:
            self._merger = tiktoken.Encoding(
                "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )
        token_texts = [
            self._tokenizer.decode([token_id])
            for token_id in range(max(self._tokenizer.get_vocab().values()) + 1)
        ]
        self._stops = np.array([text.endswith(_STOPS) for text in token_texts])
        self._hard_stops = np.array(
            [text.endswith(_HARD_STOPS) for text in token_texts]
        )
        has_leading_space = np.array([text[:1].isspace() for text in token_texts])
        self._may_open = (
            has_leading_space if has_leading_space.any() else ~has_leading_space
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must be valid UTF-8 and contain no NULLs."""
        if self._cache:
            return self._cache.encode(texts)
        return pa.array(
            [self._encode_text(text) for text in texts.to_pylist()], TOKEN_LISTS
        )

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the tokens that end a sentence or line."""
        is_end = self._hard_stops[ids]
        is_end[:-1] |= self._stops[ids[:-1]] & self._may_open[ids[1:]]
        return is_end

    def _encode_word(self, word: str) -> list[int]:
        if len(word) <= _PLAIN_WORD_CHARS and (
            word.isascii() or max(word) < _PLAIN_BELOW
        ):
            return self._merger.encode_ordinary(word)
        return self._encode_text(word)

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def equivalent_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Convert the vocabulary to merge ranks, or return None if they are not guaranteed to produce the same ids.

    The guarantee holds for standard byte-level BPE where merges are ordered by token id and every token
    encodes to itself. Any two parts that concatenate to a token are then always its listed merge.
    """
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_standard_bpe = (
        model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not config.get("normalizer")
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and all(token["special"] for token in config.get("added_tokens", ()))
    )
    if not is_standard_bpe:
        return None
    vocabulary = model["vocab"]
    char_to_byte = _byte_alphabet()
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [vocabulary[token] for token in merged_tokens]
    tokenize = Tokenizer.from_str(tokenizer_json).model.tokenize
    is_ordered = ids == sorted(set(ids))
    if (
        char_to_byte.keys() - vocabulary.keys()
        or not is_ordered
        or any(len(tokenize(token)) > 1 for token in merged_tokens)
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocabulary[token]
        for token in (*char_to_byte, *merged_tokens)
    }


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Visible bytes keep their code point; the rest count up from U+0100."""
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != 32]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }
