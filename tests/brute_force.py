"""Slow, in-memory NumPy reference implementations of the models."""

import numpy as np
import pandas as pd

from demandlab.queries.shared_sql import FEATURES, INPUTS, LEVELS
from tests.helpers import frame

BASELINE_FEATURES = [f"{column}___{levels[0]}" for column, levels in LEVELS.items()]
NON_BASELINE_FEATURES = [name for name in FEATURES if name not in BASELINE_FEATURES]
ALPHAS = np.logspace(-4, 4, 50)


def load_labelled_data(
    data_dir: str, table_name: str, features: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Load the features and target of the labelled rows, in row_id order."""
    pdf = frame(data_dir, table_name).dropna(subset="objetivo")
    return pdf[features].to_numpy(), pdf.objetivo.to_numpy()


def centre_columns(x: np.ndarray) -> np.ndarray:
    """Subtract the column means; constant columns become exactly zero."""
    return (x - x.mean(axis=0)) * (np.ptp(x, axis=0) > 0)


def prepend_intercept(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the model coefficients: the optimal intercept followed by the weights."""
    return np.append(y.mean() - x.mean(axis=0) @ weights, weights)


def predict(coefficients: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Return a linear model's predictions."""
    return coefficients[0] + x @ coefficients[1:]


def fit_least_squares(
    x: np.ndarray, y: np.ndarray, l2_penalty: float = 0.0
) -> np.ndarray:
    """Fit least squares or ridge coefficients using the SVD of the design matrix."""
    design = np.vstack([centre_columns(x), np.sqrt(l2_penalty) * np.eye(x.shape[1])])
    target = np.append(centre_columns(y), np.zeros(x.shape[1]))
    return prepend_intercept(x, y, np.linalg.lstsq(design, target, rcond=1e-10)[0])


def fit_elastic_net(
    x: np.ndarray, y: np.ndarray, alpha: float, l1_ratio: float
) -> np.ndarray:
    """Fit elastic net coefficients by coordinate descent on the residuals."""
    columns = centre_columns(x).T.copy()
    residuals = centre_columns(y)
    weights = np.zeros(len(columns))
    for _ in range(20_000):
        prev_weights = weights.copy()
        for j in np.flatnonzero(columns.any(axis=1)):
            variance = columns[j] @ columns[j] / len(y)
            rho = columns[j] @ residuals / len(y) + variance * weights[j]
            soft_thresholded = np.sign(rho) * max(abs(rho) - alpha * l1_ratio, 0)
            weights[j] = soft_thresholded / (variance + alpha * (1 - l1_ratio))
            residuals -= (weights[j] - prev_weights[j]) * columns[j]
        if np.abs(weights - prev_weights).max() < 1e-10:
            break
    return prepend_intercept(x, y, weights)


def compute_optimality_gap(
    x: np.ndarray,
    y: np.ndarray,
    coefficients: np.ndarray,
    alpha: float,
    l1_ratio: float,
) -> float:
    """Return the largest violation of the elastic net optimality (KKT) conditions."""
    residuals = y - predict(coefficients, x)
    weights = coefficients[1:]
    neg_gradient = x.T @ residuals / len(y) - alpha * (1 - l1_ratio) * weights
    l1_penalty = alpha * l1_ratio
    gaps = np.where(
        weights == 0,
        np.abs(neg_gradient) - l1_penalty,
        np.abs(neg_gradient - l1_penalty * np.sign(weights)),
    )
    return max(gaps.max(), abs(residuals.mean()))


def compute_metrics(actual: np.ndarray, predicted: np.ndarray) -> dict[str, float]:
    """Compute the R2, RMSE and MAE of the predictions."""
    errors = actual - predicted
    mse = np.mean(errors**2)
    return {
        "r2": 1 - mse / np.var(actual),
        "rmse": np.sqrt(mse),
        "mae": np.abs(errors).mean(),
    }


def cross_validate(
    x: np.ndarray, y: np.ndarray, fit, *hyperparams: float
) -> pd.DataFrame:
    """Run five-fold cross-validation with contiguous folds and return the metrics per fold."""
    fold_metrics = []
    for fold in np.array_split(np.arange(len(y)), 5):
        coefficients = fit(np.delete(x, fold, axis=0), np.delete(y, fold), *hyperparams)
        fold_metrics.append(compute_metrics(y[fold], predict(coefficients, x[fold])))
    return pd.DataFrame(fold_metrics)


def standardised(train: pd.DataFrame, pdf: pd.DataFrame) -> np.ndarray:
    """Mean-impute and standardise the numeric inputs using the training set's statistics."""
    train_inputs = train[INPUTS].astype(float)
    inputs = pdf[INPUTS].astype(float)
    std = (
        train_inputs.fillna(train_inputs.mean())
        .std(ddof=0)
        .where(train_inputs.nunique() > 1, 1)
    )
    return ((inputs - train_inputs.mean()) / std).fillna(0).to_numpy()


def components(train: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Compute each principal component's explained variance ratio and loadings by SVD."""
    _, singular_values, loadings = np.linalg.svd(
        standardised(train, train), full_matrices=False
    )
    largest = np.take_along_axis(
        loadings, np.abs(loadings).argmax(axis=1, keepdims=True), axis=1
    )
    return singular_values**2 / np.sum(singular_values**2), loadings * np.sign(largest)


def scores(train: pd.DataFrame, pdf: pd.DataFrame, n_components: int = 5) -> np.ndarray:
    """Project the rows onto the training set's leading principal components."""
    return standardised(train, pdf) @ components(train)[1][:n_components].T


def indicators(train: pd.DataFrame, pdf: pd.DataFrame, skip: int = 0) -> np.ndarray:
    """One-hot encode using the training set's levels, dropping the first ``skip`` per column."""
    columns = []
    for name in LEVELS:
        level_masks = [
            pdf[name] == level for level in sorted(train[name].dropna().unique())
        ]
        columns += (level_masks + [pdf[name].isna()] * train[name].hasnans)[skip:]
    return np.column_stack(columns).astype(float)
