"""Compute token document frequencies and index each text by its rarest tokens.

Texts are hash-partitioned into batches of bounded size. Each batch pre-aggregates its token
counts and shuffles them in packed form to the shards that own the tokens. Each shard returns
the global counts of tokens that occur more than once. A token that appears in every text
therefore costs only one entry per batch.

Tokens are counted by a code made of their shard and their low 32 bits. The shard count scales
with the corpus, so codes rarely collide, and a collision can only add candidates.
"""

import hashlib
import math
from fractions import Fraction
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from demandlab.llm.frames import DOC_KEY, choose_group_count
from demandlab.llm.words import run_starts, batch_texts

BATCH_BYTES = 8 * 2**20
SHARD_TOKENS = 1_000_000

_COUNTS_SCHEMA = "batch bigint, shard bigint, cells binary, counts binary"
_INDEX_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "text": pa.binary(),
        "size": pa.int64(),
        "typicality": pa.float64(),
        "index_keys": pa.list_(pa.int64()),
        "overlaps": pa.list_(pa.int64()),
    }
)


class Postings(NamedTuple):
    """A set's index keys, each with an upper bound on the overlap if it is the first shared key."""

    keys: np.ndarray
    overlaps: np.ndarray


class SetScheme(Protocol):
    """Strategy for converting texts to sets of 64-bit tokens and deriving their index keys."""

    @property
    def threshold(self) -> Fraction:
        """The minimum Jaccard similarity for two sets to match."""

    def token_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's distinct tokens in ascending order."""

    def index_keys(
        self, shared_tokens: np.ndarray, counts: np.ndarray, size: int
    ) -> Postings:
        """Return index keys such that any two matching sets share at least one.

        ``shared_tokens`` are the set's tokens that also occur in other sets, rarest first,
        ``counts`` are their document frequencies, and ``size`` is the set's total token count.
        """


def exact_threshold(similarity: float) -> Fraction:
    """Convert a decimal similarity to a fraction so that comparisons at the threshold are exact."""
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    return Fraction(similarity).limit_denominator(10**6)


def set_digest(tokens: np.ndarray) -> bytes:
    """Return a 128-bit digest of a sorted token set."""
    return hashlib.sha256(tokens).digest()[:16]


def index_texts(
    docs: DataFrame,
    selected_keys: DataFrame,
    scheme: SetScheme,
    n_bytes: int,
    n_tokens: int,
) -> DataFrame:
    """Compute index keys for texts with enough shared tokens to possibly reach the threshold.

    Only documents in ``selected_keys`` are considered. They must have distinct token sets, with
    ``n_tokens`` tokens and ``n_bytes`` bytes of text in total. ``typicality`` is the mean
    document frequency of a text's tokens, counting unshared tokens as 0.
    """
    n_batches = choose_group_count(docs, n_bytes, BATCH_BYTES)
    n_shards = choose_group_count(docs, n_tokens, SHARD_TOKENS)

    def encode_tokens(tokens: np.ndarray) -> np.ndarray:
        return ((tokens >> 32) * n_shards >> 32 << 32) | (tokens & 0xFFFFFFFF)

    def count_batch_tokens(batch: pa.Table) -> pa.Table:
        codes = [
            encode_tokens(np.concatenate(scheme.token_sets(chunk)))
            for chunk in batch_texts(batch["text"])
        ]
        codes, counts = np.unique(np.concatenate(codes), return_counts=True)
        return _packed(np.full(len(codes), batch["batch"][0].as_py()), codes, counts)

    def index_batch(batch: pa.Table, global_counts: pa.Table) -> pa.Table:
        _, shared_codes, counts = _unpack_counts(global_counts.sort_by("shard"))
        rows = []
        for chunk in batch_texts(batch["text"]) if len(shared_codes) else ():
            for text, tokens in zip(chunk, scheme.token_sets(chunk), strict=True):
                codes = encode_tokens(tokens)
                idx = shared_codes.searchsorted(codes)
                idx = idx[shared_codes.take(idx, mode="clip") == codes]
                if len(idx) >= math.ceil(scheme.threshold * len(tokens)):
                    idx = idx[np.lexsort((idx, counts[idx]))]
                    keys, overlaps = scheme.index_keys(
                        shared_codes[idx], counts[idx], len(tokens)
                    )
                    mean_frequency = counts[idx].sum() / len(tokens)
                    text_fields = set_digest(tokens), text, len(tokens), mean_frequency
                    rows.append((*text_fields, keys.view(np.int64), overlaps))
        return pa.Table.from_struct_array(pa.array(rows, pa.struct(_INDEX_SCHEMA)))

    batches = _assign_batches(docs, selected_keys, n_batches)
    partial_counts = batches.groupBy("batch").applyInArrow(
        count_batch_tokens, _COUNTS_SCHEMA
    )
    global_counts = partial_counts.groupBy("shard").applyInArrow(
        _count_shared_tokens, _COUNTS_SCHEMA
    )
    cogrouped = batches.groupBy("batch").cogroup(global_counts.groupBy("batch"))
    return cogrouped.applyInArrow(index_batch, from_arrow_schema(_INDEX_SCHEMA))


def _assign_batches(
    docs: DataFrame, selected_keys: DataFrame, n_batches: int
) -> DataFrame:
    """Return one ``text`` and its ``batch`` for each key in ``selected_keys``.

    The keys are unioned and partitioned with the texts, so one shuffle also acts as a semi join.
    """
    text_rows = docs.selectExpr(f"{DOC_KEY} AS key", "text", "false AS is_request")
    request_rows = selected_keys.selectExpr("key", "NULL AS text", "true AS is_request")
    follows_request = (
        "lag(is_request) OVER (PARTITION BY batch, key ORDER BY is_request DESC)"
    )
    return (
        text_rows.unionByName(request_rows)
        .selectExpr("*", f"pmod(xxhash64(key), {n_batches}) AS batch")
        .repartition("batch")
        .selectExpr("batch", "text", f"{follows_request} AS is_wanted")
        .where("is_wanted")
        .drop("is_wanted")
    )


def _count_shared_tokens(shard: pa.Table) -> pa.Table:
    """For each batch, return the global counts of its tokens that occur more than once overall."""
    batch_ids, codes, counts = _unpack_counts(shard)
    token_idx = np.unique(codes, return_inverse=True)[1]
    global_counts = np.bincount(token_idx, counts)[token_idx]
    is_shared = global_counts > 1
    return _packed(batch_ids[is_shared], codes[is_shared], global_counts[is_shared])


def _packed(batch_ids: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Pack consecutive entries with the same batch and shard into one row."""
    shard_ids = (codes >> 32).astype(np.int64)
    starts = np.flatnonzero(run_starts(batch_ids) | run_starts(shard_ids))
    offsets = pa.py_buffer(4 * np.append(starts, len(codes)).astype(np.int32))

    def to_binary_array(values: np.ndarray) -> pa.Array:
        data = pa.py_buffer(values.astype("<u4"))
        return pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, data])

    return pa.table(
        {
            "batch": batch_ids[starts],
            "shard": shard_ids[starts],
            "cells": to_binary_array(codes),
            "counts": to_binary_array(np.minimum(counts, 2**32 - 1)),
        }
    )


def _unpack_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    packed_codes = table["cells"].to_pylist()
    counts = table["counts"].to_pylist()
    sizes = np.array([len(blob) // 4 for blob in packed_codes], np.int64)
    shard_ids = np.repeat(table["shard"].to_numpy().astype(np.uint64), sizes)
    codes = shard_ids << 32 | np.frombuffer(b"".join(packed_codes), "<u4")
    return (
        np.repeat(table["batch"].to_numpy(), sizes),
        codes,
        np.frombuffer(b"".join(counts), "<u4"),
    )
