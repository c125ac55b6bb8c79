"""Hashing the words of a batch of texts with NumPy, inside a task."""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are hashed in runs of about this size, so that the working arrays stay in the cache.
TEXT_BATCH_BYTES = 2**18

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """A byte table that lower-cases A to Z and turns separators into spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
PUNCTUATION_TRANSLATION = _build_translation_table(
    string.whitespace + string.punctuation
)


class WordHashes(NamedTuple):
    """One hash per word; those of text i run from ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def chains(self, length: int, step: int = 1) -> np.ndarray:
        """For each word, a hash of ``length`` words from it on, or of as many as its text has."""
        left = np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.hashes)
        )
        chained = self.hashes.copy()
        for ahead in range(step, length * step, step):
            chained *= _HASH_MULTIPLIER
            chained[:-ahead] += self.hashes[ahead:] * (left[:-ahead] > ahead)
        return mix64(chained)


def batch_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    """The texts in order as UTF-8, a few at a time. Null is empty; no text is ever cut."""
    run, size = [], 0
    for text in texts:
        run.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
        size += len(run[-1])
        if size >= TEXT_BATCH_BYTES:
            yield run
            run, size = [], 0
    if run:
        yield run


def hash_words(
    texts: Sequence[bytes], folding: bytes, stem_bytes: int | None = None
) -> WordHashes:
    """Translate the texts' bytes by ``folding``, cut them at spaces and hash each word.

    With ``stem_bytes``, words that begin alike for so many bytes get the same hash.
    """
    data = (b" " + b" ".join(texts) + b" " * 8).translate(folding)
    inside = np.frombuffer(data, np.uint8) != ord(" ")
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts = edges[::2]
    lengths = (edges[1::2] - edges[::2]).clip(max=stem_bytes)
    eight_bytes_at = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def part_hashes(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        part = eight_bytes_at[at] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
        return mix64(part + left.astype(np.uint64) * _HASH_MULTIPLIER)

    hashes = part_hashes(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    n_more = (lengths[long] - 1) // 8
    first = np.cumsum(n_more) - n_more
    word = np.repeat(long, n_more)
    skipped = 8 * (np.arange(len(word)) - np.repeat(first, n_more) + 1)
    more = part_hashes(starts[word] + skipped, lengths[word] - skipped)
    hashes[long] += np.add.reduceat(more, first)
    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return WordHashes(hashes, np.searchsorted(starts, text_starts))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def run_starts(ordered: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    differs = np.ones(len(ordered), bool)
    differs[1:] = ordered[1:] != ordered[:-1]
    return differs


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(values)
    return ordered[run_starts(ordered)]
