"""Encode text with the ``tokenizers`` library into little-endian 32-bit token ids."""

from __future__ import annotations

import re
import struct
from collections.abc import Sequence

from tokenizers import Tokenizer

ID_BYTES = 4

_MOST_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 48
_LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_LATIN_LETTERS = "".join(_LATIN_WORD.findall("".join(map(chr, range(256)))))
# If _WordCache matches the tokenizer on this text, word-by-word encoding is assumed always safe.
_PROBE_TEXT = f" The  fox,\tIt's 1234 naïve., ΟΔΟΣ e\u0301…\r\n(a.b)\x0b日本語!\x0c {_LATIN_LETTERS}. \n\n"


def pack_token_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian uint32 values, the encoder's output format."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TokenEncoder:
    """Encodes text using a tokenizer's JSON ``definition``, without adding special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = None
        if (
            self._tokenizer.normalizer is not None
            and self._tokenizer.pre_tokenizer is not None
        ):
            cache = _WordCache(self._tokenizer)
            probe_text = _PROBE_TEXT.encode()
            self._words = (
                cache
                if cache.encode(probe_text) == _encode(self._tokenizer, probe_text)
                else None
            )

    def encode(self, text: bytes) -> bytes:
        """Return the packed token ids of the full UTF-8 text."""
        return (
            _encode(self._tokenizer, text)
            if self._words is None
            else self._words.encode(text)
        )


class _WordCache(dict):
    """Cache of token ids per word, which avoids most of the cost of tokenizing a corpus.

    Requires a tokenizer that drops whitespace and splits letters from punctuation. Words of Latin
    letters are normalised per character, so they can be passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._split = tokenizer.model.tokenize
        self._spelling = {}
        for letter in _LATIN_LETTERS:
            normalized = tokenizer.normalizer.normalize_str(letter)
            pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            self._spelling[ord(letter)] = "".join(
                pre_token for pre_token, _ in pre_tokens
            )

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        stripped = word.rstrip(b".,")
        if not _LATIN_WORD.fullmatch(decoded := stripped.decode(errors="replace")):
            ids = _encode(self._tokenizer, word)
        elif stripped == word:
            ids = pack_token_ids(
                [token.id for token in self._split(decoded.translate(self._spelling))]
            )
        else:
            ids = self[stripped] + self[word[len(stripped) :]]
        if len(self) >= _MOST_CACHED_WORDS:
            # Frequent words tend to be cached first, so evict the newest entries.
            for _ in range(_MOST_CACHED_WORDS // 8):
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    return pack_token_ids(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )
