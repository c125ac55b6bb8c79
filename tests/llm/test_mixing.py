"""Tests for source mixing against a pure Python reference for budget redistribution."""

from collections import Counter

import pytest

from demandlab.llm import queries
from demandlab.llm.mixing import (
    MixConfig,
    weight_by_name,
    weight_round_robin,
    mix_sources,
    plan_mix,
)
from tests.helpers import result
from tests.llm.corpus import (
    create_documents_df,
    collect_sorted_rows,
    read_input_rows,
    add_conflicting_columns,
    split_words,
)


def expected_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    budget, capped = 1.5 * sum(sizes.values()), {}
    while True:
        uncapped = [name for name in names if name not in capped]
        budget_per_weight = (budget - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if budget_per_weight * weights[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return {name: budget_per_weight * weights[name] for name in names} | capped
        capped |= newly_capped


def test_query_approximates_targets_with_whole_document_copies(spark, sample_dir):
    plan = result(queries.source_mix(spark, sample_dir), "doc_id")
    sizes = [
        len(split_words(row["text"]))
        for row in read_input_rows(sample_dir, "documents")
    ]
    assert plan["size"].tolist() == sizes
    expected = expected_targets(plan.groupby("source")["size"].sum().to_dict())
    assert plan.target.tolist() == pytest.approx(
        [expected[name] for name in plan.source]
    )
    assert (plan.copies - plan.target / plan.source_size).abs().max() < 1
    assert plan.taken.equals(plan["size"] * plan.copies) and plan.copies.max() == 2
    assert plan.taken.sum() == pytest.approx(1.5 * sum(sizes), rel=0.05)


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    sizes = {"B": 1, "a": 900, "b": 100, "é": 260, "￿": 500, "😀": 0, "": 30, None: 380}
    rows = [
        (n, "word\x0b" * size, name) for n, (name, size) in enumerate(sizes.items())
    ]
    targets_df = plan_mix(create_documents_df(spark, rows), queries.MIX_CONFIG).select(
        "source", "target"
    )
    assert dict(targets_df.collect()) == pytest.approx(expected_targets(sizes))


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_large_mix_matches_weights_regardless_of_partitioning(spark):
    source_expr = (
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source"
    )
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'three short words' AS text", source_expr
    )
    config = MixConfig(weight_by_name({"web": 3, None: 2.5}, default=4.5), max_rate=4)
    mixed_rows = collect_sorted_rows(mix_sources(docs, config), "doc_id", "source")
    counts = Counter(source for _, source in mixed_rows)
    assert counts == pytest.approx(
        {"web": 9_000, "books": 13_500, None: 7_500}, rel=0.03
    )
    assert (
        collect_sorted_rows(
            mix_sources(docs.repartition(5), config), "doc_id", "source"
        )
        == mixed_rows
    )


def test_upsampling_preserves_edge_case_rows(spark):
    eligible_rows = [
        (None, "a b", None),
        (1, "c " * 500_000),
        (2, "d"),
        (2, "d"),
        (3, None),
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, [*eligible_rows, (4, " ", "wordless")])
    )
    mixed_df = mix_sources(
        docs, MixConfig(weight_round_robin([1]), volume=5, max_rate=2)
    )
    assert mixed_df.dtypes == docs.dtypes
    assert collect_sorted_rows(mixed_df) == collect_sorted_rows(
        add_conflicting_columns(create_documents_df(spark, eligible_rows * 2))
    )


def test_empty_input_returns_empty_mix(spark):
    assert (
        collect_sorted_rows(
            mix_sources(create_documents_df(spark, []), queries.MIX_CONFIG)
        )
        == []
    )
