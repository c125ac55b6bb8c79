"""Queries for model training and diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from demandlab.columns import (
    CATEGORICAL_INPUTS,
    DEMAND,
    ELASTIC_NET_LABEL,
    LASSO_LABEL,
    N_COMPONENTS,
    NUMERIC_INPUTS,
    RIDGE_LABEL,
    ROW_ID,
    TARGET,
)
from demandlab.functions.numbers import finite_or_null
from demandlab.functions.sql import literal, to_named_columns
from demandlab.models import reports
from demandlab.models.backtest import backtest_by_month
from demandlab.models.comparison import rank_model_kinds
from demandlab.models.forest.scoring import describe_trees
from demandlab.models.forest.training import grow_forest
from demandlab.models.linear import fit_linear, validate_moments, training_moments
from demandlab.models.per_group import fit_per_group
from demandlab.models.regularized import CrossValidation
from demandlab.models.sweep import sweep_component_counts
from demandlab.operators.evaluation import compute_split_metrics
from demandlab.plans.training import (
    read_splits,
    train_forest,
    train_linear,
    train_regularized,
    tune_forest,
)
from demandlab.runtime import new_scratch_path
from demandlab.sources.tables import load, create_local_dataframe, spread, table_paths

# Predictors for the per-store demand models, and the minimum valid rows needed to fit one.
STORE_MODEL_INPUTS = (
    "units_sold",
    "units_ordered",
    "inventory_level",
    "price",
    "discount",
    "competitor_pricing",
)
MIN_STORE_ROWS = 20


def _get_split_paths(data_dir: str) -> list[str]:
    return table_paths(data_dir, "features_train", "features_test")


def train_linear_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the linear training job; return the intercept and retained feature coefficients."""
    return train_linear(
        spark, *_get_split_paths(data_dir), new_scratch_path(spark, "linear")
    )


def linear_train_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model and return train and test metrics; a wide gap indicates overfitting."""
    train, test = read_splits(spark, *_get_split_paths(data_dir))
    return compute_split_metrics(
        {"train": train, "test": test}, fit_linear(train).expression()
    )


def linear_fit_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate linear demand model for each store on the unscaled measures."""
    history = load(spark, data_dir, "demand_history")
    return fit_per_group(
        history, "store_id", STORE_MODEL_INPUTS, DEMAND, MIN_STORE_ROWS
    )


def component_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a linear fit on the history for each component count, to help select the count."""
    history = load(spark, data_dir, "demand_history")
    return create_local_dataframe(
        spark,
        sweep_component_counts(history, NUMERIC_INPUTS, CATEGORICAL_INPUTS, DEMAND),
        "n_components int, n_rows bigint, cumulative_ratio double, r2 double, rmse double",
    )


def monthly_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each month with a transform and linear model fitted only on earlier months."""
    history = load(spark, data_dir, "demand_history")
    return backtest_by_month(
        history, NUMERIC_INPUTS, CATEGORICAL_INPUTS, DEMAND, N_COMPONENTS
    )


def train_regularized_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the regularization job; return hyperparameters, test metrics and the best model."""
    return train_regularized(
        spark, *_get_split_paths(data_dir), new_scratch_path(spark, "regularized")
    )


def _build_cross_validation(spark: SparkSession, data_dir: str) -> CrossValidation:
    return CrossValidation.of(load(spark, data_dir, "features_train"))


def ridge_cv_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-fold cross-validation r2 for each ridge penalty."""
    return reports.ridge_curve(spark, _build_cross_validation(spark, data_dir))


def lasso_cv_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-fold cross-validation error for each lasso penalty."""
    return reports.lasso_curve(spark, _build_cross_validation(spark, data_dir))


def elastic_net_cv_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean cross-validation error for each elastic net L1 ratio and penalty."""
    return reports.elastic_net_curve(spark, _build_cross_validation(spark, data_dir))


def lasso_coefficient_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lasso coefficients per penalty, showing the order in which features drop out."""
    moments = validate_moments(
        training_moments(load(spark, data_dir, "features_train"))
    )
    return reports.lasso_path(spark, moments)


def regularized_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of OLS and the three tuned models, with their hyperparameters."""
    tuned_models = _build_cross_validation(spark, data_dir).tuned_models()
    hyperparameter_columns = to_named_columns(
        ridge_alpha=literal(tuned_models[RIDGE_LABEL].alpha),
        lasso_alpha=literal(tuned_models[LASSO_LABEL].alpha),
        elastic_alpha=literal(tuned_models[ELASTIC_NET_LABEL].alpha),
        elastic_l1_ratio=literal(tuned_models[ELASTIC_NET_LABEL].l1_ratio),
    )
    return reports.coefficients_side_by_side(spark, tuned_models).select(
        "*", *hyperparameter_columns
    )


def component_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each component's OLS coefficient with its tuned elastic net coefficient."""
    tuned_models = _build_cross_validation(spark, data_dir).tuned_models()
    return reports.component_shrinkage(
        reports.coefficients_side_by_side(spark, tuned_models)
    )


def regularized_metric_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test r2, rmse and mae of OLS and the three tuned models for a bar chart."""
    return reports.metric_bars(train_regularized_job(spark, data_dir))


def train_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forest training job; return the target and prediction for each test row."""
    predictions = train_forest(
        spark, *_get_split_paths(data_dir), new_scratch_path(spark, "forest")
    )
    return predictions.selectExpr(
        ROW_ID, f"{finite_or_null(TARGET)} AS {TARGET}", "prediction"
    )


def tune_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation errors for six forest configurations and the refitted best's test r2."""
    return tune_forest(
        spark, *_get_split_paths(data_dir), new_scratch_path(spark, "tuned-forest")
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest and rank the features by their share of the total error reduction."""
    return reports.importances(*grow_forest(load(spark, data_dir, "features_train")))


def forest_tree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest and return each tree's size and depth to show whether limits are reached."""
    return describe_trees(grow_forest(load(spark, data_dir, "features_train")).nodes)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all five model types on the same rows and rank them by test r2."""
    train_path, test_path = _get_split_paths(data_dir)
    train, test = read_splits(spark, train_path, test_path)
    return rank_model_kinds(train, spread(test, test_path))
