"""Tests for spot signatures against a pure Python reference that uses unhashed words."""

import re
import string
from fractions import Fraction
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandlab.llm import queries
from demandlab.llm.fingerprints import (
    ANCHORS,
    STOP_WORDS,
    SpotSignatures,
    jaccard_similarity,
)
from demandlab.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    components,
    create_documents_df,
    generate_words,
    collect_sorted_rows,
    read_input_rows,
    add_conflicting_columns,
)

ANCHOR_WORDS = set(ANCHORS.encode().split())
COMMON_WORDS = ANCHOR_WORDS | set(STOP_WORDS.encode().split())

SAMPLE_TEXT = "The ferry left a quiet harbour, and the crew was glad of an early start to the season."


def signatures(text: str | None, length: int = 2, distance: int = 1) -> set[tuple]:
    words = (
        re.sub(f"[{re.escape(string.punctuation)}]", " ", text or "")
        .encode()
        .lower()
        .split()
    )
    signature_set = set()
    content_words = []
    anchor_positions = []
    for i, word in reversed(list(enumerate(words))):
        if word not in COMMON_WORDS:
            content_words = [word, *content_words[: length * distance]]
        elif word in ANCHOR_WORDS and (
            chain := content_words[distance - 1 :: distance][:length]
        ):
            signature_set.add(("spot", word, *chain))
            anchor_positions.append(i)
    for next_anchor, prev_anchor in pairwise([len(words), *anchor_positions, -1]):
        segment = words[prev_anchor + 1 : next_anchor]
        if len(segment) >= 50 or 2 * len(segment) > len(words):
            signature_set |= {
                tuple(segment[i : i + length + 1]) for i in range(len(segment))
            }
    return signature_set


def compute_similarities(
    spark, pairs: list[tuple], at_least: float = 0.0
) -> list[float]:
    scheme = SpotSignatures()
    pairs_df = create_local_dataframe(spark, pairs, "one string, other string")
    similarity_col = jaccard_similarity(
        scheme.fingerprint("one"), scheme.fingerprint("other"), at_least
    )
    return [row[0] for row in pairs_df.select(similarity_col).collect()]


@given(
    st.lists(
        st.lists(st.sampled_from("The a is of and, fox dog. ran".split())), min_size=1
    ),
    st.integers(1, 3),
    st.integers(1, 3),
)
@settings(deadline=None)
def test_hashing_preserves_signature_overlap(sentences, length, distance):
    texts = [" ".join(words) for words in sentences]
    hashed = SpotSignatures(length, distance).token_sets(
        [text.encode() for text in texts]
    )
    hashed = [set(tokens.tolist()) for tokens in hashed]
    unhashed = [signatures(text, length, distance) for text in texts]
    for tokens, chains in zip(hashed, unhashed, strict=True):
        assert [len(tokens & other) for other in hashed] == [
            len(chains & other) for other in unhashed
        ]


def test_fingerprint_ignores_boilerplate_case_and_punctuation(spark):
    page_text = f"Home | News | Login\n{SAMPLE_TEXT.upper().replace(',', ';')}"
    assert compute_similarities(
        spark, [(SAMPLE_TEXT, page_text), (SAMPLE_TEXT, "A fox is in the garden shed.")]
    ) == [1, 0]


def test_similarity_handles_empty_anchorless_and_long_texts(spark):
    long_text = " the ".join(generate_words(1, 100_000))
    pairs = [
        (None, ""),
        ("", "?!"),
        (None, SAMPLE_TEXT),
        ("red green", "red green"),
        ("red", "blue"),
    ]
    *short_scores, long_score = compute_similarities(
        spark, [*pairs, (long_text, f"{long_text} {SAMPLE_TEXT}")]
    )
    assert short_scores == [1, 1, 0, 1, 0] and 0.999 < long_score < 1
    assert compute_similarities(spark, []) == []


def test_appending_one_anchor_preserves_fallback_shingles(spark):
    left, right = (" ".join(generate_words(seed, 200)) for seed in (1, 2))
    suffix = " the small print"
    pairs = [
        (left, left + suffix),
        (left + suffix, right + suffix),
        ("w x y z", "w x y z" + suffix),
    ]
    assert compute_similarities(spark, pairs) == pytest.approx(
        [200 / 201, 1 / 401, 4 / 5]
    )


def test_long_anchorless_segment_adds_shingles_to_spot_signatures():
    texts = [
        " ".join([*generate_words(1, n_words), *[SAMPLE_TEXT] * 9]).encode()
        for n_words in (0, 49, 50)
    ]
    baseline, below_threshold, at_threshold = (
        set(tokens) for tokens in SpotSignatures().token_sets(texts)
    )
    assert (
        baseline == below_threshold < at_threshold
        and len(at_threshold - baseline) == 50
    )


def test_pruning_only_zeroes_similarities_below_threshold(spark):
    pairs = [(SAMPLE_TEXT, SAMPLE_TEXT[:end]) for end in (20, 50, 75, 90)]
    signature_pairs = [map(signatures, pair) for pair in pairs]
    expected = [
        len(left & right) / len(left | right) for left, right in signature_pairs
    ]
    assert compute_similarities(spark, pairs) == pytest.approx(expected)
    assert compute_similarities(spark, pairs, at_least=expected[2]) == [
        0,
        0,
        expected[2],
        1,
    ]


def test_groups_match_brute_force(spark, tiny_dir):
    signatures_by_id = {
        row["doc_id"]: signatures(row["text"])
        for row in read_input_rows(tiny_dir, "documents")
    }
    groups = components(signatures_by_id, Fraction(4, 5))
    assert len(set(groups.values())) < len(groups)
    expected = [
        (doc_id, len(signatures_by_id[doc_id]), groups[doc_id])
        for doc_id in sorted(signatures_by_id)
    ]
    assert (
        collect_sorted_rows(queries.spot_signature_groups(spark, tiny_dir)) == expected
    )


def test_match_handles_nulls_duplicates_and_empty_text(spark):
    rows = [
        (None, SAMPLE_TEXT),
        (2, SAMPLE_TEXT),
        (2, SAMPLE_TEXT),
        (3, None),
        (4, "", None),
    ]
    groups_df = SpotSignatures().match(
        add_conflicting_columns(create_documents_df(spark, rows))
    )
    assert collect_sorted_rows(groups_df, "doc_id", "group_id") == [
        (None, 2),
        (2, 2),
        (2, 2),
        (3, 3),
        (4, 4),
    ]
