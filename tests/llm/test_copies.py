"""Test block-based exact deduplication against grouping by the full text."""

from collections import defaultdict
from itertools import product

import pytest

from demandlab.llm import copies, queries, queries_sql
from demandlab.llm.copies import drop_exact_duplicates, find_exact_duplicates
from demandlab.llm.frames import explode_byte_blocks
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpus import (
    create_documents_df,
    collect_sorted_rows,
    add_conflicting_columns,
)


def expected_duplicate_groups(texts: list[str | None]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text or ""].append(doc_id)
    return sorted(
        (n, ids[-1], len(ids), n == ids[-1]) for ids in groups.values() for n in ids
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.EXACT_COPIES)
    assert_same_rows(queries.exact_copies(spark, sample_dir), expected)


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_distinct_texts_sharing_hot_blocks_are_not_merged(spark, monkeypatch):
    monkeypatch.setattr(copies, "HOT_OCCURRENCES", 20)
    texts = [
        "".join(letters) for n in range(7) for letters in product("aé", repeat=n)
    ] * 2
    texts += ["aaaaaaa"] * 100 + [None, "rare", "rare", "aarare"]
    actual = find_exact_duplicates(
        create_documents_df(spark, enumerate(texts), partitions=7), block_bytes=2
    )
    assert collect_sorted_rows(actual) == expected_duplicate_groups(texts)


def test_long_texts_differing_by_one_byte_are_not_duplicates(spark):
    text = "0123456789" * 100_000
    texts = [
        text,
        text,
        text[:-1] + "x",
        text + " ",
        "x" + text[1:],
        text[:-1],
        text.upper(),
    ]
    actual = find_exact_duplicates(
        create_documents_df(spark, enumerate(texts)), block_bytes=2**16
    )
    assert collect_sorted_rows(actual) == expected_duplicate_groups(texts)


def test_splits_large_text_into_blocks_in_linear_time(spark):
    large_df = (
        spark.range(1).selectExpr("binary(repeat(id, 60000000)) AS data").repartition(2)
    )
    blocks = large_df.selectExpr(explode_byte_blocks("data", 1000))
    assert blocks.selectExpr("count(value)", "max(last)").first() == (60_000, 59_999)


def test_keeps_one_row_per_text_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "a"),
        (1, "a"),
        (2, "b"),
        (2, "b"),
        (2, "c"),
        (None, "d"),
        (None, "d"),
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, [*rows, (3, None, None), (4, "")])
    )
    expected = [(None, "d"), (1, "a"), (2, "b"), (2, "c"), (4, "")]
    assert collect_sorted_rows(drop_exact_duplicates(docs)) == collect_sorted_rows(
        add_conflicting_columns(create_documents_df(spark, expected))
    )
    actual = find_exact_duplicates(docs, carry=["value", "kept"]).where("kept")
    assert collect_sorted_rows(actual, "keep_id", "group_size", "value") == [
        (keep_id, size, "value")
        for keep_id, size in [(None, 2), (1, 2), (2, 1), (2, 2), (4, 2)]
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(drop_exact_duplicates(create_documents_df(spark, []))) == []
    )
