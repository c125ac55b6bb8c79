"""Grid search over a forest's maximum depth and features per split, with holdout validation."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from demandlab.columns import ROW_ID
from demandlab.errors import InsufficientDataError
from demandlab.functions.sql import literal
from demandlab.models.forest.scoring import Forest, prune_to_depth
from demandlab.models.forest.training import ForestSettings, grow_forest
from demandlab.operators.evaluation import compare_forecasts, filter_labelled
from demandlab.operators.ranking import RankSelector
from demandlab.runtime import run_concurrently

VALIDATION_PARTS = 5
MIN_ROWS = 10


class Trial(NamedTuple):
    """One hyperparameter combination and its validation metrics."""

    max_depth: int
    split_features: int
    n_fit: int
    n_valid: int
    valid_r2: float
    valid_rmse: float

    def applied_to(self, settings: ForestSettings) -> ForestSettings:
        """Return a copy of ``settings`` with this trial's hyperparameters."""
        return replace(
            settings, max_depth=self.max_depth, features_per_split=self.split_features
        )


def run_grid_search(
    train_df: DataFrame,
    depths: Sequence[int],
    split_features: Sequence[int],
    settings: ForestSettings = ForestSettings(),
) -> list[Trial]:
    """Evaluate each hyperparameter pair on the last fifth of the labelled rows, by row id.

    Trials are sorted best first: by ascending RMSE, then depth, then features per split.
    Splits don't depend on the depth limit, so one deep forest is pruned to each candidate depth.
    """
    labelled_df = filter_labelled(train_df)
    selector = RankSelector(labelled_df, ROW_ID)
    if selector.n_values < MIN_ROWS:
        raise InsufficientDataError(f"tuning needs {MIN_ROWS} rows with a target")
    n_fit = selector.n_values - selector.n_values // VALIDATION_PARTS
    train_filter = f"{ROW_ID} <= {literal(selector.values_at([n_fit])[0])}"

    def run_trial(nodes: DataFrame, depth: int, n_features: int) -> Trial:
        scored_df = Forest(prune_to_depth(nodes, depth)).predict(
            labelled_df.where(f"NOT ({train_filter})")
        )
        metrics = compare_forecasts(scored_df, {"forest": "prediction"}).first()
        return Trial(depth, n_features, n_fit, metrics.n_rows, metrics.r2, metrics.rmse)

    trials = []
    for n_features in set(split_features):
        max_depth_settings = replace(
            settings, max_depth=max(depths), features_per_split=n_features
        )
        nodes = grow_forest(labelled_df.where(train_filter), max_depth_settings).nodes
        trial_jobs = (
            partial(run_trial, nodes, depth, n_features) for depth in set(depths)
        )
        trials += run_concurrently(labelled_df.sparkSession, *trial_jobs)
    return sorted(trials, key=lambda trial: (trial.valid_rmse, *trial[:2]))
