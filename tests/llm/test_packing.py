"""Tests that best-fit packing assigns each token once, meets constraints and fills bins well."""

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from demandlab.llm import packing, queries
from demandlab.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from tests.helpers import result
from tests.llm.corpus import (
    create_documents_df,
    collect_sorted_rows,
    read_input_rows,
    add_conflicting_columns,
    split_words,
)

MARKS = st.none() | st.integers(0, 3)


def assert_valid_packing(chunks: pd.DataFrame, capacity: int, per_source: int) -> None:
    assigned = chunks.dropna(subset="bin_id").sort_values("bin_offset")
    end_offsets = assigned.groupby("bin_id").length.cumsum()
    assert (
        end_offsets == assigned.bin_offset + assigned.length
    ).all() and end_offsets.max() <= capacity
    assert not assigned.duplicated(["bin_id", "cluster"]).any()
    assert assigned.groupby(["bin_id", "source"]).size().max() <= per_source


@given(st.lists(st.tuples(st.integers(1, 10), MARKS, MARKS)), st.integers(1, 3))
@settings(deadline=None)
def test_assigns_each_chunk_to_fullest_compatible_bin(chunks, per_source):
    bins, expected = [], []
    for length, source, cluster in chunks:
        candidates = [
            (-sum(chunk[0] for chunk in bin_chunks), bin_id)
            for bin_id, bin_chunks in enumerate(bins)
            if sum(chunk[0] for chunk in bin_chunks) + length <= 10
            and (
                source is None
                or sum(chunk[1] == source for chunk in bin_chunks) < per_source
            )
            and (cluster is None or all(chunk[2] != cluster for chunk in bin_chunks))
        ]
        negated_offset, bin_id = min(candidates, default=(0, len(bins)))
        bins += [[]] * (not candidates)
        bins[bin_id].append((length, source, cluster))
        expected.append((bin_id, -negated_offset))
    assert list(pack_best_fit(chunks, 10, per_source)) == expected


def test_query_packs_all_words_with_high_fill_rate(spark, sample_dir):
    chunks = result(queries.packed_documents(spark, sample_dir))
    assert_valid_packing(chunks, 2048, 4)
    docs = read_input_rows(sample_dir, "documents")
    word_counts = {row["doc_id"]: len(split_words(row["text"])) for row in docs}
    assert chunks.groupby("doc_id").length.sum().to_dict() == word_counts
    assert (
        chunks.groupby("doc_id").size() == (pd.Series(word_counts) + 2047) // 2048
    ).all()
    assert chunks.length.sum() / (2048 * chunks.bin_id.nunique()) > 0.98


def test_skewed_cluster_and_duplicate_rows_are_split_across_batches(spark, monkeypatch):
    monkeypatch.setattr(packing, "LOT_PIECES", 50)
    rows = [(n, f"{n} " * (1 + n % 45), f"site{n % 7}") for n in range(300)]
    rows += [(n, "a copy") for n in range(300, 450)] + [(450, "a repeated row")] * 150
    docs = create_documents_df(spark, rows)
    sort_columns = ("doc_id", "copy_no", "piece_no")
    chunks = result(pack_documents(docs, capacity=32, per_source=2), *sort_columns)
    assert_valid_packing(chunks, 32, 2)
    assert chunks.length.sum() == sum(len(split_words(row[1])) for row in rows)
    assert chunks.query("doc_id == 450").copy_no.tolist() == list(range(150))
    assert result(pack_documents(docs.repartition(5), 32, 2), *sort_columns).equals(
        chunks
    )


def test_assembled_sequences_contain_chunk_words(spark):
    docs = create_documents_df(
        spark, [(1, "a b c d e f"), (None, "g"), (None, "g"), (2, "h\ni"), (3, None)]
    )
    assert collect_sorted_rows(
        assemble_sequences(docs, pack_documents(docs, capacity=4))
    ) == [
        (0, ["a", "b", "c", "d"], [4]),
        (1, ["e", "f", "h", "i"], [2, 2]),
        (2, ["g"], [1]),
        (3, ["g"], [1]),
    ]


def test_packing_handles_nulls_and_empty_and_oversized_documents(spark):
    rows = [(None, "a", None), (1, "b", None), (2, None), (3, " "), (4, "c " * 500_001)]
    chunks = pack_documents(
        add_conflicting_columns(create_documents_df(spark, rows)), 250_000, per_source=1
    )
    assert collect_sorted_rows(chunks, "doc_id", "start", "length", "bin_id") == [
        (None, 0, 1, 2),
        (1, 0, 1, 2),
        (2, 0, 0, None),
        (3, 0, 0, None),
        (4, 0, 250_000, 0),
        (4, 250_000, 250_000, 1),
        (4, 500_000, 1, 2),
    ]
    assert collect_sorted_rows(pack_documents(create_documents_df(spark, []))) == []
