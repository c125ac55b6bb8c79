"""Spot signatures: document fingerprints that ignore boilerplate such as menus and banners.

Articles and auxiliary verbs are frequent in prose and rare in boilerplate. Each signature combines
one of these anchor words with a short chain of the content words that follow it. (Theobald et al.,
"SpotSigs: Robust and Efficient Near Duplicate Detection in Large Web Collections", 2008.)
"""

import math
from bisect import bisect_right
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from demandlab.llm.set_index import Postings, exact_threshold
from demandlab.llm.set_join import cluster_similar_documents
from demandlab.llm.words import (
    PUNCTUATION_TRANSLATION,
    WordHashes,
    sorted_unique,
    hash_words,
    mix64,
    batch_texts,
)

# Articles and auxiliary verbs of English, German, French and Spanish, one language per line.
ANCHORS = """
    a an the am is are was were be been has have had do does did can could will would
    der die das den dem des ein eine einen einem einer ist sind war waren hat haben wird werden
    le la les un une du est sont était ont
    el los las una unos unas es son era fue han
"""

# Other stop words in these languages, skipped when building chains.
STOP_WORDS = """
    and as at but by for from in it not of on or that this to with
    als auch auf aus bei für im mit nach nicht sich und von zu
    au avec ce dans de en et il ne par pas pour que qui sur
    al como con del lo no para por se su y
"""


@dataclass(frozen=True)
class SpotSignatures:
    """A ``SetScheme`` using chains of ``chain_length`` content words with a stride of ``distance``.

    A segment with no anchored signature falls back to one chain per word, provided it has at least
    ``long_stretch`` words or more than half of the text's words. Shorter segments are treated as
    boilerplate. Two texts match if their signatures' Jaccard similarity is at least ``similarity``.
    """

    chain_length: int = 2
    distance: int = 1
    similarity: float = 0.8
    anchors: str = ANCHORS
    fillers: str = STOP_WORDS
    long_stretch: int = 50

    def __post_init__(self):
        if min(self.chain_length, self.distance) < 1:
            raise ValueError("chain length and distance must be at least 1")

    def fingerprint(self, text: Column | str) -> Column:
        """Encode a text's distinct signatures as binary, in ascending order, eight bytes each.

        Identical texts have identical fingerprints. ASCII case and punctuation are ignored.
        Text that is null or contains no words produces an empty fingerprint.
        """

        @arrow_udf("binary")
        def spot_signatures(texts: pa.Array) -> pa.Array:
            sets = (
                tokens
                for batch in batch_texts(texts)
                for tokens in self.token_sets(batch)
            )
            return pa.array(
                [tokens.astype(">u8").tobytes() for tokens in sets], pa.binary()
            )

        return spot_signatures(text)

    def match(self, docs: DataFrame) -> DataFrame:
        """Cluster documents, returning ``doc_id``, ``n_signatures`` and ``group_id`` for each.

        ``group_id`` is the smallest id in the document's connected component of matches.
        Text that is null or contains no words never matches. Duplicate rows are preserved.
        """
        return cluster_similar_documents(docs, self).selectExpr(
            "key.doc_id", "size AS n_signatures", "leader.doc_id AS group_id"
        )

    @cached_property
    def threshold(self) -> Fraction:
        """The similarity threshold as an exact fraction."""
        return exact_threshold(self.similarity)

    def token_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct signatures of each text."""
        words = hash_words(texts, PUNCTUATION_TRANSLATION)
        is_anchor = np.isin(words.hashes, _word_hashes(self.anchors))
        is_content = ~is_anchor & ~np.isin(words.hashes, _word_hashes(self.fillers))
        n_content_before = np.append(0, np.cumsum(is_content))
        content_words = WordHashes(
            words.hashes[is_content], n_content_before[words.offsets]
        )

        anchor_idx = np.flatnonzero(is_anchor)
        chain_starts = n_content_before[anchor_idx] + self.distance - 1
        has_chain = chain_starts < content_words.offsets[words.text_of[anchor_idx] + 1]
        anchor_idx = anchor_idx[has_chain]
        chain_starts = chain_starts[has_chain]
        chains = content_words.chains(self.chain_length, self.distance)
        signatures = mix64(words.hashes[anchor_idx] + chains[chain_starts])

        fallback_idx, fallback_chains = self._stretch_chains(words, anchor_idx)
        anchored = np.split(signatures, anchor_idx.searchsorted(words.offsets))[1:-1]
        unanchored = np.split(
            fallback_chains, fallback_idx.searchsorted(words.offsets)
        )[1:-1]
        return [
            sorted_unique(np.concatenate(pair))
            for pair in zip(anchored, unanchored, strict=True)
        ]

    def _stretch_chains(
        self, words: WordHashes, anchor_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and chain of each word in a long unanchored segment.

        Chains never cross segment boundaries.
        """
        boundaries = sorted_unique(
            np.concatenate([words.offsets, anchor_idx, anchor_idx + 1])
        )
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        text_lengths = np.diff(words.offsets)[
            words.offsets.searchsorted(starts, "right") - 1
        ]
        is_long = (lengths >= self.long_stretch) | (2 * lengths > text_lengths)
        is_long[starts.searchsorted(anchor_idx)] = False
        word_idx = np.flatnonzero(np.repeat(is_long, lengths))
        segments = WordHashes(
            words.hashes[word_idx], np.append(0, np.cumsum(lengths[is_long]))
        )
        return word_idx, segments.chains(self.chain_length + 1)

    def index_keys(self, tokens: np.ndarray, counts: np.ndarray, size: int) -> Postings:
        """Index the rarest signatures in every length partition that could hold a shorter match.

        Prefix filtering truncates the list once too few signatures remain to reach the threshold.
        """
        min_match_size = math.ceil(self.threshold * size)
        overlaps = np.arange(len(tokens), min_match_size - 1, -1)
        low, high = (
            bisect_right(self._partition_starts, n) for n in (min_match_size, size)
        )
        keys = [
            mix64(tokens[: len(overlaps)]) + partition
            for partition in range(low, high + 1)
        ]
        return Postings(np.concatenate(keys), np.tile(overlaps, len(keys)))

    @cached_property
    def _partition_starts(self) -> list[int]:
        """Set-size boundaries, spaced so matching sets fall in the same or adjacent partitions."""
        starts = [1]
        while starts[-1] < 2**31:
            starts.append(
                math.ceil(starts[-1] / min(self.threshold, Fraction(99, 100)))
            )
        return starts


def jaccard_similarity(
    left: Column | str, right: Column | str, threshold: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below ``threshold``.

    A length filter skips pairs that cannot reach the threshold. Null is treated as an empty
    fingerprint, which matches only another empty fingerprint.
    """

    def score(left_bytes: bytes, right_bytes: bytes) -> float:
        if left_bytes == right_bytes:
            return 1.0
        min_size, max_size = sorted((len(left_bytes) // 8, len(right_bytes) // 8))
        if min_size / max_size < threshold:
            return 0.0
        union_size = len(
            sorted_unique(np.frombuffer(left_bytes + right_bytes, np.uint64))
        )
        similarity = (min_size + max_size - union_size) / union_size
        return similarity if similarity >= threshold else 0.0

    @arrow_udf("double")
    def pruned_jaccard(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch, right_batch, strict=True)
        return pa.array(
            [score(a.as_py() or b"", b.as_py() or b"") for a, b in pairs], "double"
        )

    return pruned_jaccard(left, right)


def _word_hashes(words: str) -> np.ndarray:
    return hash_words([words.encode()], PUNCTUATION_TRANSLATION).hashes
