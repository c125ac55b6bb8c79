"""Tests that each corpus pipeline stage is applied to the full output of the previous stage."""

from collections import Counter
from fractions import Fraction

import corpus_pipeline
from demandlab.sources.tables import JobOutputs, load, create_local_dataframe
from tests.llm.corpus import (
    components,
    create_documents_df,
    generate_words,
    collect_sorted_rows,
    get_shingles,
    add_conflicting_columns,
    split_words,
)


def run_stages(spark, docs, data_dir: str, out_dir: str) -> list:
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            JobOutputs(spark, out_dir).table(name, stage(spark, results[-1], data_dir))
        )
    assert all(df.dtypes == docs.dtypes for df in results[:-1])
    return results[1:]


def test_stages_filter_deduplicate_mix_and_pack(spark, tiny_dir, out_dir):
    docs = load(spark, tiny_dir, "documents")
    *stage_dfs, packed_df = run_stages(spark, docs, tiny_dir, out_dir)
    filtered, exact_deduped, near_deduped, mixed = (
        collect_sorted_rows(df, "doc_id", "text") for df in stage_dfs
    )

    for doc_id, quality, toxic in collect_sorted_rows(load(spark, tiny_dir, "labels")):
        assert (doc_id in dict(filtered)) == (quality and not toxic)
    assert exact_deduped == sorted(
        {text: (doc_id, text) for doc_id, text in filtered}.values()
    )
    groups = components(
        {doc_id: get_shingles(text, 5) for doc_id, text in exact_deduped},
        Fraction(4, 5),
    )
    assert near_deduped == [row for row in exact_deduped if groups[row[0]] == row[0]]
    assert len(near_deduped) < len(exact_deduped) < len(filtered) < docs.count()
    assert set(mixed) <= set(near_deduped) and max(Counter(mixed).values()) == 2

    word_counts = Counter()
    for doc_id, text in mixed:
        word_counts[doc_id] += len(split_words(text))
    assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == word_counts
    assert (
        max(Counter(collect_sorted_rows(packed_df, "bin_id", "doc_id")).values()) == 1
    )


def test_pipeline_handles_edge_case_rows_end_to_end(spark, tmp_path):
    text = " ".join(generate_words(0, 60))
    rows = [
        (None, "unnamed words", None),
        (1, text),
        (2, text),
        (2, text),
        (3, f"{text} more"),
    ]
    rows += [(4, None), (5, ""), (6, " ".join(generate_words(1, 20_000)))]
    writer = JobOutputs(spark, str(tmp_path))
    writer.table(
        "documents.parquet", add_conflicting_columns(create_documents_df(spark, rows))
    )
    labels = [(1, None, None), (2, 1, None), (None, 0, 0)]
    writer.table(
        "labels.parquet",
        create_local_dataframe(spark, labels, "doc_id long, quality int, toxic int"),
    )
    packed_df = corpus_pipeline.run(spark, writer.folder)
    assert set(collect_sorted_rows(packed_df, "doc_id", "size")) == {
        (None, 2),
        (2, 60),
        (5, 0),
        (6, 20_000),
    }


def test_all_stages_handle_empty_input(spark, tiny_dir, out_dir):
    assert all(
        df.isEmpty()
        for df in run_stages(spark, create_documents_df(spark, []), tiny_dir, out_dir)
    )
