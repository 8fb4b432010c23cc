"""A covering code for fingerprints, built as a direct sum of binary Golay codes.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4096 Golay codewords, so
``blocks`` copies cover the low ``23 * blocks`` bits of a fingerprint with radius ``3 * blocks``.
"""

from __future__ import annotations

import numpy as np

from hectoscope.llm.arrays import expand_ranges

# Length, check bits, covering radius and generator polynomial of the perfect binary Golay code.
BLOCK_BITS = 23
CHECK_BITS = 11
BLOCK_RADIUS = 3
GENERATOR = 0b110001110101


class CoveringCode:
    """Finds the codewords (anchors) within the covering radius plus ``distance`` of a word.

    A word's nearest anchor is at most the covering radius away. By the triangle inequality, it is
    also an anchor of every word within ``distance`` of that word.
    """

    def __init__(self, blocks: int, distance: int):
        if blocks not in (1, 2, 3) or distance < 0:
            raise ValueError(
                "64 bits take 1 to 3 blocks, and the distance cannot be negative"
            )
        self.blocks = blocks
        self.reach = blocks * BLOCK_RADIUS + distance

        # Syndrome decoding table: XORing a block with an error pattern of the same syndrome gives
        # a codeword. Each syndrome's patterns are sorted by ascending Hamming weight.
        words = np.arange(2**BLOCK_BITS, dtype=np.int32)
        error_patterns = words[np.bitwise_count(words) <= self.reach]
        sort_keys = _compute_syndromes(error_patterns) * (
            self.reach + 1
        ) + np.bitwise_count(error_patterns)
        counts = np.bincount(sort_keys, minlength=2**CHECK_BITS * (self.reach + 1))
        self._flips = error_patterns[np.argsort(sort_keys, kind="stable")]
        self._up_to_weight = counts.reshape(2**CHECK_BITS, -1).cumsum(axis=1)
        self._first = self._up_to_weight[:, -1].cumsum() - self._up_to_weight[:, -1]

    def anchors(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, anchor and is-nearest flag for every anchor within ``reach``."""
        unsigned = words.astype(np.uint64)
        shifts = range(0, self.blocks * BLOCK_BITS, BLOCK_BITS)
        blocks = np.stack([(unsigned >> n) % 2**BLOCK_BITS for n in shifts]).astype(
            np.int32
        )
        syndromes = _compute_syndromes(blocks)
        min_weights = np.bitwise_count(self._flips[self._first[syndromes]]).astype(
            np.int64
        )

        word_idx = np.arange(len(words))
        anchor = np.zeros(len(words), np.int64)
        slack = max_slack = self.reach - min_weights.sum(axis=0)
        for block, syndrome, min_weight in zip(blocks, syndromes, min_weights):
            max_weight = slack + min_weight[word_idx]
            counts = self._up_to_weight[syndrome[word_idx], max_weight]
            parent, error_idx = expand_ranges(self._first[syndrome[word_idx]], counts)
            word_idx = word_idx[parent]
            error = self._flips[error_idx]
            slack = max_weight[parent] - np.bitwise_count(error)
            anchor = (
                anchor[parent] << BLOCK_BITS - CHECK_BITS
                | (block[word_idx] ^ error) >> CHECK_BITS
            )
        return word_idx, anchor, slack == max_slack[word_idx]


def _compute_syndromes(blocks: np.ndarray) -> np.ndarray:
    """Return each block's syndrome: its polynomial remainder modulo the generator."""
    for shift in reversed(range(BLOCK_BITS - CHECK_BITS)):
        blocks = blocks ^ (blocks >> shift + CHECK_BITS & 1) * (GENERATOR << shift)
    return blocks
