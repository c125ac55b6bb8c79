"""Parameter sweep of linear model fit over the number of principal components."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from demandlab.functions.numbers import is_finite
from demandlab.functions.sql import to_select_exprs, literal_at, quote
from demandlab.models.components import build_scree_records
from demandlab.models.linear import (
    LinearModel,
    intercepts,
    least_squares_weights,
    validate_moments,
)
from demandlab.models.transform import FeatureTransform, fit_inputs
from demandlab.operators.moments import compute_table_moments


class SweepStep(NamedTuple):
    """Fit metrics for a model using the first ``n_components`` components and all indicators."""

    n_components: int
    n_rows: int
    cumulative_ratio: float
    r2: float
    rmse: float


def sweep_component_counts(
    df: DataFrame,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
    target: str,
) -> Iterator[SweepStep]:
    """Fit one model per component count, reusing the moments of the full feature set.

    One extra scan sums the squared residuals of all models. Deriving them from the moments
    would suffer catastrophic cancellation for a near-perfect fit.
    """
    components, encoder = fit_inputs(df, numeric_columns, categorical_columns)
    transform = FeatureTransform.from_fit(components, encoder, len(numeric_columns))
    index_exprs = {f"_place_{i}": expr for i, expr in enumerate(encoder.set_places())}
    labelled_df = df.where(is_finite(quote(target))).selectExpr(
        "*", *to_select_exprs(index_exprs)
    )
    features_df = transform.apply(labelled_df, [target, *index_exprs])
    columns = [quote(name) for name in (*transform.features, target)]
    moments = validate_moments(compute_table_moments(features_df, columns))

    def build_sse_expr(n_components: int) -> str:
        subset_moments = moments.subset(
            [*range(n_components), *range(len(numeric_columns), len(columns))]
        )
        weights = least_squares_weights(subset_moments)
        component_weights = dict(zip(transform.components, weights[:n_components]))
        prediction_expr = LinearModel(
            float(intercepts(subset_moments, weights)), component_weights
        ).expression()
        indicator_terms = (
            literal_at(weights[n_components:].tolist(), name) for name in index_exprs
        )
        return f"sum(pow({' - '.join([quote(target), prediction_expr, *indicator_terms])}, 2))"

    sse_row = features_df.selectExpr(
        *map(build_sse_expr, range(1, len(numeric_columns) + 1))
    ).first()
    # Adding a component cannot increase the SSE, except through rounding error.
    sse_values = np.minimum.accumulate(sse_row).tolist()
    sst = float(moments.scatter[-1, -1])
    for component, sse in zip(
        build_scree_records(components.explained_ratios()), sse_values, strict=True
    ):
        metrics = 1 - sse / sst if sst else 1.0, (sse / moments.n) ** 0.5
        cumulative_ratio = component["cumulative_ratio"]
        yield SweepStep(
            component["component_no"], moments.n, cumulative_ratio, *metrics
        )
