"""Extract feature ids for the quality classifier's two document views: content and metadata."""

from __future__ import annotations

import bisect
import string
import zlib
from array import array
from collections import Counter
from collections.abc import Iterable, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa

from hectoscope.llm.arrays import list_array, iter_utf8_bytes

VIEWS = ("content", "metadata")

# A shared prefix acts as a stem for related words that may each be too rare to learn. It becomes a
# feature once it covers this fraction of the text's distinct words.
_STEM_BYTES, _STEM_SHARE = (4, 6), 0.008

_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()
_PUNCTUATION = string.punctuation.encode()
_NORMALIZATION_TABLE = bytes.maketrans(
    _UPPER + _PUNCTUATION, _LOWER + b" " * len(_PUNCTUATION)
)
_BYTE_CLASSES = {
    "capitals": _UPPER,
    "digits": string.digits.encode(),
    "stops": b".,",
    "symbols": _PUNCTUATION.translate(None, b".,"),
    "spaces": string.whitespace.encode(),
}
_CLASS_MATRIX = np.float64(
    [
        [byte in class_bytes for byte in range(256)]
        for class_bytes in _BYTE_CLASSES.values()
    ]
)


class _ThermometerEncoder:
    """Emits one feature per threshold reached, so a linear model can fit nonlinear effects."""

    def __init__(self, name: str, steps: Iterable[float]):
        self._steps = list(map(float, steps))
        self._ids = [
            zlib.crc32(f"{name} {i}".encode()) for i in range(len(self._steps))
        ]

    def __call__(self, value: float) -> list[int]:
        return self._ids[: bisect.bisect_right(self._steps, value)]


_CLASS_RATIO_ENCODERS = [
    _ThermometerEncoder(name, np.geomspace(0.005, 0.6, 14)) for name in _BYTE_CLASSES
]
_LEXICAL_DIVERSITY_ENCODER = _ThermometerEncoder("variety", np.linspace(0.05, 0.95, 19))
_VOCABULARY_GROWTH_ENCODER = _ThermometerEncoder(
    "vocabulary growth", np.linspace(0.5, 0.98, 25)
)
_WORD_LENGTH_ENCODER = _ThermometerEncoder("word length", np.geomspace(3, 16, 20))
_BYTE_COUNT_ENCODER = _ThermometerEncoder("bytes", np.geomspace(16, 2**17, 14))
_LINE_COUNT_ENCODER = _ThermometerEncoder("lines", np.geomspace(2, 2**9, 9))
_LINE_BYTES_ENCODER = _ThermometerEncoder("line bytes", np.geomspace(8, 2**13, 21))
_COMPRESSION_RATIO_ENCODER = _ThermometerEncoder(
    "compressed share", np.linspace(0.05, 0.95, 19)
)


def extract_view_features(texts: pa.Array, metadata: pa.Array) -> dict[str, pa.Array]:
    """Extract both views' feature ids from each document's text and list of metadata values."""
    feature_ids = {view: array("I") for view in VIEWS}
    feature_counts = {view: [] for view in VIEWS}
    codec = pa.Codec("lz4")
    for text, field_values in zip(iter_utf8_bytes(texts), metadata.to_pylist()):
        for view, features in zip(
            VIEWS,
            (_extract_content_features(text), _metadata(text, field_values, codec)),
        ):
            feature_ids[view].extend(features)
            feature_counts[view].append(len(features))
    return {
        view: list_array(
            feature_counts[view], np.frombuffer(feature_ids[view], np.int32)
        )
        for view in VIEWS
    }


def _extract_content_features(text: bytes) -> list[int]:
    """Extract features for words, stems, lexical statistics and character class ratios."""
    words = text.translate(_NORMALIZATION_TABLE).split()
    distinct_words = dict.fromkeys(words)
    n_words = max(len(words), 1)
    features = list(map(zlib.crc32, distinct_words))
    min_stem_count = max(2, _STEM_SHARE * len(distinct_words))
    for length in _STEM_BYTES:
        stem_counts = Counter(map(itemgetter(slice(length)), distinct_words))
        features += [
            zlib.crc32(stem, length)
            for stem, n in stem_counts.items()
            if n >= min_stem_count
        ]
    features += _LEXICAL_DIVERSITY_ENCODER(
        len(distinct_words) / n_words
    ) + _WORD_LENGTH_ENCODER(len(text) / n_words)
    features += _VOCABULARY_GROWTH_ENCODER(
        np.log1p(len(distinct_words)) / np.log1p(n_words)
    )
    class_counts = _CLASS_MATRIX @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    for encoder, ratio in zip(
        _CLASS_RATIO_ENCODERS, (class_counts / max(len(text), 1)).tolist()
    ):
        features += encoder(ratio)
    return features


def _metadata(
    text: bytes, field_values: Sequence[str | None], codec: pa.Codec
) -> list[int]:
    """Extract features for metadata fields, byte size, line statistics and compression ratio."""
    features = [
        zlib.crc32(f"field {i} {value!r}".encode())
        for i, value in enumerate(field_values)
    ]
    n_lines = text.count(b"\n") + 1
    features += (
        _BYTE_COUNT_ENCODER(len(text))
        + _LINE_COUNT_ENCODER(n_lines)
        + _LINE_BYTES_ENCODER(len(text) / n_lines)
    )
    return features + _COMPRESSION_RATIO_ENCODER(
        codec.compress(text).size / max(len(text), 1)
    )
