"""Tests for ordinal classifier fitting and its accuracy on held-out documents."""

from pathlib import Path

import numpy as np
import pytest
from numpy.testing import assert_allclose

from demandlab.llm import queries
from demandlab.llm.ordinal import SparseRows, fit_ordinal
from demandlab.llm.quality import fit_quality_model
from demandlab.sources.tables import load, load_repartitioned, create_local_dataframe
from tests.helpers import frame, result
from tests.llm.corpus import (
    create_documents_df,
    collect_sorted_rows,
    add_conflicting_columns,
)

RATING_WORDS = {1: "dreadful", 2: "weak", 4: "good", 5: "superb"}


def create_ratings_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, grade int")


@pytest.fixture(scope="module")
def reviews(spark):
    grades = list(RATING_WORDS) * 30
    docs = create_documents_df(
        spark, ((n, f"a {RATING_WORDS[grade]} book") for n, grade in enumerate(grades))
    )
    return docs, create_ratings_df(spark, enumerate(grades))


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(20_000, 3))
    weights = [1.5, -1, 0]
    thresholds = [-1, 0.5, 2]
    ranks = np.searchsorted(thresholds, x @ weights + rng.logistic(size=len(x)))
    rows = SparseRows(np.tile([0, 1, 3], len(x)), x.ravel(), np.full(len(x), 3))
    fitted_weights, fitted_thresholds = fit_ordinal(
        rows, ranks, n_features=4, penalty=0.1
    )
    assert_allclose(fitted_weights, [1.5, -1, 0, 0], atol=0.06)
    assert_allclose(fitted_thresholds, thresholds, atol=0.06)


def test_model_keeps_clean_and_rejects_low_quality_and_toxic_holdout_docs(
    spark, data_root: Path
):
    data_dir = str(data_root / "sf0.1")
    docs = load_repartitioned(spark, data_dir, "documents", "doc_id")
    model = queries.labelled_quality_model(
        spark, docs.where("doc_id % 4 != 0"), data_dir
    )
    predictions = result(
        model.grade(docs.where("doc_id % 4 = 0"), queries.CLEAN).drop("text")
    )
    retention_rate = (
        predictions.merge(frame(data_dir, "labels"))
        .groupby(["quality", "toxic"])
        .kept.mean()
    )
    assert (
        retention_rate[1, 0] >= 0.99
        and retention_rate[0, 0] <= 0.05
        and retention_rate[1, 1] <= 0.2
    )


def test_query_grades_every_document(spark, tiny_dir):
    predictions = result(queries.document_grades(spark, tiny_dir), "doc_id")
    assert len(predictions) == load(spark, tiny_dir, "documents").count()
    assert predictions.expected_grade.between(0, 2).all()
    assert predictions.kept.equals(predictions.tail_probability >= 0.5)


def test_expected_grades_match_ratings_and_tail_probability_is_monotonic(reviews):
    docs, ratings_df = reviews
    model = fit_quality_model(docs, ratings_df)
    lenient, strict = (
        result(model.grade(docs.limit(4), min_grade), "doc_id")
        for min_grade in (2, 4.5)
    )
    assert_allclose(lenient.expected_grade, list(RATING_WORDS), atol=0.1)
    assert lenient.kept.tolist() == [False, True, True, True]
    assert strict.kept.tolist() == [False, False, False, True]
    assert (strict.tail_probability <= lenient.tail_probability).all()


def test_training_sample_is_bounded_and_independent_of_partitioning(reviews):
    docs, ratings_df = reviews
    model_a, model_b = (
        fit_quality_model(docs.repartition(n), ratings_df, max_rows=9) for n in (1, 5)
    )
    assert np.array_equal(model_a.weights, model_b.weights)
    assert len(fit_quality_model(docs, ratings_df, max_rows=1).grades) == 1
    assert len(fit_quality_model(docs, ratings_df, max_entries=15).grades) == 1


def test_edge_case_rows_are_graded_on_full_text_and_returned_unchanged(spark):
    long_text = "plain " * 300_000
    rows = [(1, None, None), (2, "fine"), (2, "fine"), (None, "")]
    rows += [(3, long_text + "spam " * 100_000), (4, long_text)]
    docs = add_conflicting_columns(create_documents_df(spark, rows))
    ratings_df = create_ratings_df(
        spark, [(1, 0), (2, 1), (3, 0), (3, 1), (4, 1), (4, None), (None, 1), (9, 7)]
    )
    model = fit_quality_model(docs, ratings_df, penalty=0.01)
    assert model.grades.tolist() == [0, 1]
    assert collect_sorted_rows(model.select(docs, 1)) == collect_sorted_rows(
        docs.where("doc_id IN (2, 4)")
    )
    assert collect_sorted_rows(model.select(docs.limit(0), 1)) == []


def test_model_without_ratings_keeps_all_documents(spark, reviews):
    docs, ratings_df = reviews
    model = fit_quality_model(docs, ratings_df.limit(0))
    assert set(collect_sorted_rows(model.grade(docs, 5), "expected_grade", "kept")) == {
        (None, True)
    }
    assert not len(fit_quality_model(create_documents_df(spark, []), ratings_df).grades)
