"""Tokenize documents into sets of hashed word shingles and derive overlap bounds from a Jaccard threshold."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

SetSizes = int | np.ndarray


@dataclass(frozen=True)
class Similarity:
    """Two documents match if their `shingle_words`-word shingle sets have a Jaccard similarity >= `percent`%."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be from 1 to 100 percent"
            )

    def tokens(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles.

        Only A-Z is lowercased, and words are split on ASCII whitespace. A text with fewer than `shingle_words` words
        produces one shingle, and a text with no words produces none.
        """
        words = text.lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        width = min(self.shingle_words, len(words))
        shingles = hashes[: len(words) - width + 1]
        for offset in range(1, width):
            shingles = (
                shingles * _HASH_MULTIPLIER + hashes[offset : offset + len(shingles)]
            )
        return sorted_unique(shingles.view(np.int64))

    def links(
        self, overlap: SetSizes, size: SetSizes, other_size: SetSizes
    ) -> np.ndarray:
        """Return whether sets of these sizes with `overlap` tokens in common meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def least_overlap(self, size: SetSizes) -> SetSizes:
        """Return the minimum overlap that a set of this size needs to match any other set."""
        return -(-self.percent * size // 100)

    def least_overlap_with_larger(self, size: SetSizes) -> SetSizes:
        """Return the minimum overlap that a set of this size needs to match a set at least as large."""
        return -(-2 * self.percent * size // (100 + self.percent))


def sorted_unique(tokens: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values, like `np.unique` but much faster for random integers."""
    sorted_tokens = np.sort(tokens)
    return np.concatenate(
        [sorted_tokens[:1], sorted_tokens[1:][sorted_tokens[1:] != sorted_tokens[:-1]]]
    )


def min_hashes(tokens: np.ndarray, n_hashes: int) -> list[int]:
    """Return `n_hashes` MinHash values. Two sets agree on each with probability equal to their Jaccard similarity."""
    permuted, signature = tokens.view(np.uint64), []
    for _ in range(n_hashes):
        permuted = (permuted ^ (permuted >> np.uint64(32))) * _HASH_MULTIPLIER
        signature.append(int(permuted.view(np.int64).min()))
    return signature


def families(texts: Sequence[bytes]) -> Iterator[tuple[list[int]]]:
    """Yield one MinHash per text (none if it has no words), a key shared by its exact and most near duplicates."""
    for tokens in map(Similarity().tokens, texts):
        yield (min_hashes(tokens, 1) if len(tokens) else [],)
