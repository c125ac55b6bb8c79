"""The linear model, and fitting it to a feature table by least squares.

Wherever a function takes ``Moments``, the target is their last column.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from demandlab.columns import INTERCEPT, ROW_ID, TARGET
from demandlab.errors import InsufficientDataError
from demandlab.functions.numbers import weighted_sum
from demandlab.functions.sql import literal, quote
from demandlab.models.solvers import least_squares
from demandlab.operators.encoding import get_baseline_columns
from demandlab.operators.evaluation import filter_labelled
from demandlab.operators.moments import Moments, compute_table_moments
from demandlab.sources.tables import require_columns


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature; features are matched by name."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def through_means(
        cls, moments: Moments, features: Sequence[str], weights: np.ndarray
    ) -> Self:
        """The model with these weights whose residuals sum to zero."""
        intercept = float(intercepts(moments, weights))
        return cls(intercept, dict(zip(features, weights.tolist(), strict=True)))

    @property
    def features(self) -> list[str]:
        """The columns that the model reads."""
        return list(self.weights)

    def terms(self) -> dict[str, float]:
        """The intercept, then the weights."""
        return {INTERCEPT: self.intercept, **self.weights}

    def expression(self) -> str:
        """The forecast as a built-in expression over the feature columns."""
        products = weighted_sum(
            (quote(name), weight) for name, weight in self.weights.items()
        )
        return f"({literal(self.intercept)} + {products})"

    def predict(self, features: DataFrame, output: str = "yhat") -> DataFrame:
        """Add the forecast to a table or stream."""
        require_columns(features, self.weights)
        return features.withColumn(output, expr(self.expression()))


def feature_columns(table: DataFrame) -> list[str]:
    """All columns of a feature table but the row identifier and the target."""
    return [name for name in table.columns if name not in (ROW_ID, TARGET)]


def intercepts(moments: Moments, weights: np.ndarray) -> np.ndarray:
    """The best intercept for each line of weights."""
    return moments.mean[-1] - weights @ moments.mean[:-1]


def squared_errors(
    moments: Moments, weights: np.ndarray, intercept: np.ndarray
) -> np.ndarray:
    """The sum of squared errors on the summarised rows for each line of weights."""
    residual = np.concatenate([-weights, np.ones((*weights.shape[:-1], 1))], axis=-1)
    spread = ((residual @ moments.scatter) * residual).sum(axis=-1).clip(min=0)
    return spread + moments.n * (residual @ moments.mean - intercept) ** 2


def least_squares_weights(moments: Moments, ridge: float = 0.0) -> np.ndarray:
    """The least-squares weights; the ones of the smallest norm if they are not unique."""
    return least_squares(moments.scatter[:-1, :-1], moments.scatter[:-1, -1], ridge)


def validate_moments(moments: Moments | None) -> Moments:
    """Fail unless the moments cover some rows, all with finite features."""
    if moments is None:
        raise InsufficientDataError(f"no training row has a finite {TARGET}")
    if not np.isfinite(moments.scatter).all():
        raise InsufficientDataError("the features hold missing or infinite values")
    return moments


def fit_drop_first(moments: Moments, features: Sequence[str]) -> LinearModel:
    """Least squares on all features but the first indicator of each block."""
    binary = [
        name for name, flag in zip(features, moments.binary[:-1], strict=True) if flag
    ]
    baselines = get_baseline_columns(binary)
    places = [place for place, name in enumerate(features) if name not in baselines]
    kept = moments.subset([*places, -1])
    names = [features[place] for place in places]
    return LinearModel.through_means(kept, names, least_squares_weights(kept))


def training_moments(train: DataFrame) -> Moments | None:
    """The moments of the features and the target, over the rows that have a target."""
    return compute_table_moments(
        filter_labelled(train), [*map(quote, feature_columns(train)), TARGET]
    )


def fit_linear(train: DataFrame) -> LinearModel:
    """Fit the linear demand model to a feature table in one scan."""
    return fit_drop_first(
        validate_moments(training_moments(train)), feature_columns(train)
    )
