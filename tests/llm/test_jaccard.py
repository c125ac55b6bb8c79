"""Tests for the shingle similarity join against a brute-force pairwise comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandlab.llm import queries, queries_sql, set_index, set_join
from demandlab.llm.components import find_connected_components
from demandlab.llm.fingerprints import SpotSignatures
from demandlab.llm.jaccard import (
    CombinationPrefixScheme,
    drop_near_duplicates,
    find_near_duplicates,
    find_near_duplicate_pairs,
)
from demandlab.sources.tables import create_local_dataframe
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpus import (
    replace_random_words,
    components,
    create_documents_df,
    is_similar,
    generate_words,
    collect_sorted_rows,
    get_shingles,
    add_conflicting_columns,
)


def expected_clusters(
    texts: list[str | None], width: int, threshold: Fraction
) -> list[tuple]:
    shingle_sets = {
        doc_id: get_shingles(text, width) for doc_id, text in enumerate(texts)
    }
    return [
        (key, len(shingle_sets[key]), root_id)
        for key, root_id in components(shingle_sets, threshold).items()
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.SHINGLE_COMPONENTS)
    assert_same_rows(queries.shingle_components(spark, sample_dir), expected)


@given(
    st.lists(st.text("aAbé\0 \t\x0b\xa0", max_size=60), min_size=1), st.integers(1, 5)
)
@settings(deadline=None)
def test_hashing_preserves_shingle_overlap(texts, width):
    scheme = CombinationPrefixScheme(width, Fraction(4, 5))
    hashed = [
        set(tokens.tolist())
        for tokens in scheme.token_sets([t.encode() for t in texts])
    ]
    unhashed = [get_shingles(text, width) for text in texts]
    for tokens, shingles in zip(hashed, unhashed, strict=True):
        assert [len(tokens & other) for other in hashed] == [
            len(shingles & other) for other in unhashed
        ]


@pytest.mark.parametrize(
    "scheme",
    [
        CombinationPrefixScheme(1, Fraction(17, 20), class_limits=(2, 4)),
        CombinationPrefixScheme(1, Fraction(1, 2), class_limits=(1, 1)),
        CombinationPrefixScheme(1, Fraction(4, 5), class_limits=(1, 3, 5)),
        SpotSignatures(similarity=0.7),
    ],
    ids=["mixed classes", "only triples", "four classes", "length partitions"],
)
@given(size=st.integers(1, 140), draw=st.randoms(use_true_random=True))
@settings(deadline=None, max_examples=300)
def test_similar_sets_share_index_key_after_overlap_filter(scheme, size, draw):
    base_tokens = [draw.getrandbits(50) for _ in range(size)]
    min_size = max(1, int(size * scheme.threshold))
    token_sets = [
        set(base_tokens),
        *(
            set(draw.sample(base_tokens, draw.randint(min_size, size)))
            for _ in range(6)
        ),
    ]
    counts = Counter(token for tokens in token_sets for token in tokens)

    def get_index_keys(tokens: set[int], overlap: int) -> set[int]:
        shared_tokens = sorted(
            (counts[token], token) for token in tokens if counts[token] > 1
        )
        frequencies, hashes = np.array(shared_tokens, np.uint64).T
        postings = scheme.index_keys(hashes, frequencies, len(tokens))
        return set(postings.keys[postings.overlaps >= overlap].tolist())

    for left, right in combinations(token_sets, 2):
        overlap = len(left & right)
        assert not is_similar(left, right, scheme.threshold) or get_index_keys(
            left, overlap
        ) & get_index_keys(right, overlap)


def test_single_shared_frequent_shingle_yields_no_candidate_pair():
    scheme = CombinationPrefixScheme(1, Fraction(4, 5))
    left, right = (
        np.array([0, *range(start, start + 99)], np.uint64) for start in (100, 200)
    )
    for frequency, is_candidate in [(2, True), (100, False), (5000, False)]:
        keys = (
            scheme.index_keys(tokens, np.full(100, frequency), 100).keys
            for tokens in (left, right)
        )
        assert bool(len(np.intersect1d(*keys))) == is_candidate


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_clusters_spanning_many_blocks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(set_join, "BLOCK_TEXTS", 4)
    monkeypatch.setattr(set_index, "BATCH_BYTES", 9_000)
    monkeypatch.setattr(set_index, "SHARD_TOKENS", 1_500)
    star_words = generate_words(1, 120)
    sparse_words = generate_words(2, 120)
    chain_words = generate_words(3, 300)
    texts = [" ".join(star_words)] * 30 + [
        replace_random_words(star_words, seed, 1 + seed % 4) for seed in range(60)
    ]
    texts += [
        replace_random_words(sparse_words, seed, 1 + seed % 3) for seed in range(60)
    ]
    # Add near-duplicate pairs that fall just below the threshold against many other texts.
    texts += [
        replace_random_words(sparse_words, seed, 2) + suffix
        for seed in range(100, 115)
        for suffix in ("", " twin")
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 7)]
    clusters_df = find_near_duplicates(
        create_documents_df(spark, enumerate(texts)), width=4, similarity=0.85
    )
    assert collect_sorted_rows(clusters_df) == expected_clusters(
        texts, 4, Fraction(17, 20)
    )


def test_pairs_of_distinct_texts_are_listed_once_and_counted(spark, monkeypatch):
    monkeypatch.setattr(set_join, "BLOCK_TEXTS", 4)
    star_words = generate_words(1, 150)
    boundary_words = generate_words(2, 24)
    texts = [replace_random_words(star_words, seed, seed % 4) for seed in range(40)]
    texts += [" ".join(boundary_words[:n]) for n in (24, 20, 20, 16)] + [
        None,
        "",
        "alone",
    ]
    shingle_sets = [get_shingles(text, 5) for text in texts]
    similar_pairs = [
        (left_id, right_id, len(a & b), len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if is_similar(a, b, Fraction(4, 5))
    ]
    canonical_ids = [
        shingle_sets.index(tokens) if tokens else doc_id
        for doc_id, tokens in enumerate(shingle_sets)
    ]
    matches = find_near_duplicate_pairs(
        add_conflicting_columns(create_documents_df(spark, enumerate(texts)))
    )
    actual_pairs = collect_sorted_rows(
        matches.pairs, "first.doc_id", "second.doc_id", "n_common", "similarity"
    )
    assert actual_pairs == [
        pair for pair in similar_pairs if set(pair[:2]) <= set(canonical_ids)
    ]
    assert collect_sorted_rows(matches.members, "key.doc_id", "first.doc_id") == list(
        enumerate(canonical_ids)
    )
    expected_counts = [
        sum(doc_id in pair[:2] for pair in similar_pairs)
        for doc_id in range(len(texts))
    ]
    assert collect_sorted_rows(matches.counts(), "key.doc_id", "n_links") == list(
        enumerate(expected_counts)
    )


def test_duplicate_rows_match_unless_text_is_empty(spark):
    rows = [(None, "a b"), (None, "a b"), (1, "A b"), (2, ""), (2, "")]
    matches = find_near_duplicate_pairs(create_documents_df(spark, rows))
    expected = [(None, 2), (None, 2), (1, 2), (2, 0), (2, 0)]
    assert collect_sorted_rows(matches.counts(), "key.doc_id", "n_links") == expected
    assert (
        collect_sorted_rows(matches.pairs)
        == collect_sorted_rows(
            find_near_duplicate_pairs(create_documents_df(spark, [])).counts()
        )
        == []
    )


def test_clustering_handles_exact_threshold_and_short_empty_and_long_texts(spark):
    words = generate_words(4, 24)
    long_doc_words = generate_words(5, 300_000)
    texts = [" ".join(words[:n]) for n in (24, 20, 16)]
    texts += [None, "", " \n", "", "one", "ONE\t", "one two", "É", "é"]
    texts += [
        " ".join(long_doc_words),
        replace_random_words(long_doc_words, 0, 1000),
        " ".join(long_doc_words[:200_000] + generate_words(6, 100_000)),
    ]
    actual = collect_sorted_rows(
        find_near_duplicates(create_documents_df(spark, enumerate(texts)))
    )
    assert actual == expected_clusters(texts, 5, Fraction(4, 5))
    assert [root_id for *_, root_id in actual] == [
        0,
        0,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        9,
        10,
        11,
        12,
        12,
        14,
    ]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text_a, text_b, text_c = (" ".join(generate_words(seed, 50)) for seed in range(3))
    rows = [
        (None, text_a),
        (7, text_a + " more"),
        (9, text_a),
        (3, text_b),
        (3, text_b),
    ]
    rows += [(3, "other"), (None, text_c), (5, None), (5, None), (6, "")]
    docs = add_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [
        (None, text_c),
        (3, "other"),
        (3, text_b),
        (5, None),
        (6, ""),
        (7, text_a + " more"),
    ]
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        add_conflicting_columns(create_documents_df(spark, expected))
    )


def test_empty_input_has_no_components(spark):
    assert (
        collect_sorted_rows(find_near_duplicates(create_documents_df(spark, []))) == []
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 140)),
        (300, 300),
    ]
    roots_df = find_connected_components(
        create_local_dataframe(spark, edges, "node bigint, other bigint")
    ).frame
    expected = [(node, 0) for node in range(1, 60)] + [
        (n, 100) for n in (*range(101, 140), 200)
    ]
    assert collect_sorted_rows(roots_df, "node", "root") == expected
