"""Exact Jaccard similarity join on word shingles, using prefix filtering on token combinations.

Shingles are sorted by ascending frequency. If a match may lack up to ``slack`` of a set's
shingles, it must share one of the first ``slack + 1``. This filter is not selective when those
shingles are frequent, so shingles are grouped into frequency classes and class k is indexed by
combinations of k shingles. A candidate that shares no such combination with n shingles of a class
lacks at least n - k + 1 of them. The prefix is extended until these guaranteed mismatches exceed
the slack. (Wang et al., "Local Similarity Search for Unstructured Text", 2016.)
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
from pyspark.sql import DataFrame

from demandlab.llm.frames import filter_by_decisions
from demandlab.llm.set_index import Postings, exact_threshold
from demandlab.llm.set_join import (
    SimilarityJoinResult,
    cluster_similar_documents,
    find_similar_pairs,
)
from demandlab.llm.words import WHITESPACE_TRANSLATION, sorted_unique, hash_words, mix64

# Maximum set frequencies for indexing shingles singly and in pairs; the rest use triples.
CLASS_LIMITS = (16, 1024)


@dataclass(frozen=True)
class CombinationPrefixScheme:
    """A ``SetScheme`` for shingles of ``width`` words."""

    width: int
    threshold: Fraction
    class_limits: tuple[int, ...] = CLASS_LIMITS

    def __post_init__(self):
        if self.width < 1:
            raise ValueError("a shingle needs at least one word")

    def token_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's shingle set. A non-blank text under ``width`` words is one shingle."""
        words = hash_words(texts, WHITESPACE_TRANSLATION)
        shingles = words.chains(self.width)
        return [
            sorted_unique(
                shingles[start : max(end - self.width + 1, min(start + 1, end))]
            )
            for start, end in pairwise(words.offsets.tolist())
        ]

    def index_keys(
        self, shared_tokens: np.ndarray, frequencies: np.ndarray, size: int
    ) -> Postings:
        """Return postings for the single shingles and combinations in the set's extended prefix."""
        min_match_size = math.ceil(self.threshold * size)
        # Shingles unique to this set sort first. They are guaranteed mismatches and need no key.
        overlaps = range(len(shared_tokens), min_match_size - 1, -1)
        tokens = mix64(shared_tokens)
        arities = 1 + np.searchsorted(self.class_limits, frequencies)
        n_single = min(len(overlaps), np.count_nonzero(arities == 1))
        postings = list(zip(tokens[:n_single].tolist(), overlaps))
        if len(overlaps) > n_single:
            frequent_tokens = list(
                zip(tokens[n_single:].tolist(), arities[n_single:].tolist())
            )
            # Pairs match on the smaller set's partitioning, so index each power-of-two size bucket.
            size_buckets = range(min_match_size.bit_length(), size.bit_length() + 1)
            for n_partitions in {
                self._part_count(2 ** (bucket - 1)) for bucket in size_buckets
            }:
                postings.extend(
                    _prefix_combinations(
                        frequent_tokens, n_partitions, overlaps[n_single:]
                    )
                )
        max_overlaps = dict(sorted(postings))
        return Postings(
            np.fromiter(max_overlaps, np.uint64),
            np.fromiter(max_overlaps.values(), np.int64),
        )

    def _part_count(self, size: int) -> int:
        """Return the number of partitions per class for sets of at least ``size`` shingles.

        Combining only within a partition keeps the key count proportional to the set size. Each
        partition of class k costs k - 1 extra shingles, so small sets get few partitions and the
        smallest get none.
        """
        min_overlap = math.ceil(self.threshold * size)
        overhead = max(1, sum(range(len(self.class_limits) + 1)))
        return min((size - min_overlap) // 2 + 1, (min_overlap - 1) // overhead)


def _prefix_combinations(
    frequent_tokens: list[tuple[int, int]], n_partitions: int, overlaps: range
) -> Iterator[tuple[int, int]]:
    """Yield postings, extending the prefix until guaranteed mismatches exclude all ``overlaps``."""
    partitions = defaultdict(list)
    for token, arity in frequent_tokens:
        arity = arity if n_partitions else 1
        seen_tokens = partitions[arity, token % max(n_partitions, 1)]
        for other_tokens in combinations(seen_tokens, arity - 1):
            yield (token + sum(other_tokens)) % 2**64, overlaps[0]
        seen_tokens.append(token)
        if len(seen_tokens) >= arity and not (overlaps := overlaps[1:]):
            return


def find_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    Texts are tokenised on ASCII whitespace, with A to Z lower-cased. Two documents are connected
    when the Jaccard similarity of their 64-bit shingle hashes is at least ``similarity``.
    ``component_id`` is the smallest id in the document's connected component, and is null only if
    all of its ids are null. Null and blank texts have no shingles and match nothing. Duplicate
    rows are preserved.
    """
    clusters = cluster_similar_documents(
        docs, CombinationPrefixScheme(width, exact_threshold(similarity))
    )
    return clusters.selectExpr(
        "key.doc_id", "size AS n_shingles", "leader.doc_id AS component_id"
    )


def find_near_duplicate_pairs(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> SimilarityJoinResult:
    """Return the near-duplicate pairs with their similarities and the match count per row.

    Ties and edge cases are handled as in ``find_near_duplicates``. The cost scales with the number
    of matching pairs of distinct texts, so prefer that function when only clusters are needed.
    """
    return find_similar_pairs(
        docs, CombinationPrefixScheme(width, exact_threshold(similarity))
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each component of ``find_near_duplicates``.

    Documents with no words are retained, but rows with the same id and text are deduplicated.
    """
    clusters = cluster_similar_documents(
        docs, CombinationPrefixScheme(width, exact_threshold(similarity))
    )
    return filter_by_decisions(docs, clusters.selectExpr("key", "key = leader AS kept"))
