"""Principal component analysis (PCA) of the standardised numeric inputs."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from demandlab.errors import InsufficientDataError
from demandlab.operators.scaling import Scaler, fit_scalers

SCREE_SCHEMA = (
    "component_no int, explained_ratio double, cumulative_ratio double,"
    " is_k90 boolean, is_k95 boolean, is_elbow boolean"
)

# Differences smaller than this are treated as floating-point noise.
_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True, eq=False)
class PrincipalComponents:
    """A fitted PCA model.

    ``correlations`` is the covariance matrix of the imputed and standardised inputs, so all
    entries for a constant input are zero. Row k of ``loadings`` is the k-th component, and
    ``variances`` holds the corresponding eigenvalues in descending order.
    """

    scalers: Sequence[Scaler]
    correlations: np.ndarray
    variances: np.ndarray
    loadings: np.ndarray

    def correlation_pairs(self) -> list[tuple[str, str, float | None]]:
        """Return each pair of inputs with its correlation, which is None if either is constant."""
        return [
            (
                first.column_name,
                second.column_name,
                (
                    float(self.correlations[i, j])
                    if first.std_value and second.std_value
                    else None
                ),
            )
            for (i, first), (j, second) in combinations(enumerate(self.scalers), 2)
        ]

    def explained_ratios(self) -> np.ndarray:
        """Return the explained variance ratio of each component."""
        if not self.variances.any():
            raise InsufficientDataError("none of the numeric inputs varies")
        return self.variances / self.variances.sum()


def fit_components(df: DataFrame, columns: Sequence[str]) -> PrincipalComponents:
    """Fit the scalers and PCA with two aggregation scans and one small eigendecomposition."""
    scalers = fit_scalers(df, columns)
    correlations = _correlation_matrix(df, scalers)
    return PrincipalComponents(scalers, correlations, *principal_axes(correlations))


def principal_axes(correlations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the component variances in descending order, and one row of loadings for each."""
    variances, eigenvectors = np.linalg.eigh(correlations)
    return variances[::-1].clip(min=0), np.array(
        [_normalize_sign(axis) for axis in eigenvectors.T[::-1]]
    )


def _correlation_matrix(df: DataFrame, scalers: Sequence[Scaler]) -> np.ndarray:
    matrix = np.diag([1.0 if scaler.std_value else 0.0 for scaler in scalers])
    nonconstant_indices = np.flatnonzero(matrix.diagonal()).tolist()
    pairs = list(combinations(nonconstant_indices, 2))
    if pairs:
        standardised_df = df.selectExpr(
            *(f"{scalers[i].standardised()} AS z{i}" for i in nonconstant_indices)
        )
        products = standardised_df.selectExpr(
            *(f"avg(z{i} * z{j})" for i, j in pairs)
        ).first()
        for (i, j), product in zip(pairs, products, strict=True):
            matrix[i, j] = matrix[j, i] = product
    return matrix.clip(-1, 1)


def _normalize_sign(vector: np.ndarray) -> np.ndarray:
    """Orient an eigenvector so its largest-magnitude entry (the first on ties) is positive."""
    magnitudes = np.abs(vector)
    return (
        vector
        * np.sign(vector[np.argmax(magnitudes >= magnitudes.max() - _TIE_TOLERANCE)])
        + 0.0
    )


def suggest_component_counts(ratios: Sequence[float]) -> dict[str, int]:
    """Return the component counts for 90% and 95% explained variance and the scree plot elbow."""
    ratios = np.asarray(ratios)
    cumulative = np.cumsum(ratios) + _TIE_TOLERANCE
    curvature = 2 * ratios[1:-1] - ratios[:-2] - ratios[2:]
    return {
        "k90": int(np.argmax(cumulative >= 0.90)) + 1,
        "k95": int(np.argmax(cumulative >= 0.95)) + 1,
        "elbow": (
            int(np.argmax(curvature >= curvature.max() - _TIE_TOLERANCE)) + 2
            if curvature.size
            else 1
        ),
    }


def build_scree_records(ratios: Sequence[float]) -> list[dict[str, Any]]:
    """Build per-component records of explained and cumulative ratios, flagging suggested counts."""
    counts = suggest_component_counts(ratios)
    return [
        {
            "component_no": component_no,
            "explained_ratio": float(ratio),
            "cumulative_ratio": min(float(cumulative), 1.0),
            **{f"is_{name}": component_no == count for name, count in counts.items()},
        }
        for component_no, (ratio, cumulative) in enumerate(
            zip(ratios, np.cumsum(ratios), strict=True), 1
        )
    ]
