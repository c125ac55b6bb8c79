"""Transform typed records into principal components and one-hot indicators."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from demandlab.columns import component_names
from demandlab.functions.numbers import weighted_sum
from demandlab.functions.sql import to_select_exprs, quote
from demandlab.models.components import PrincipalComponents, fit_components
from demandlab.operators.encoding import CategoricalEncoder, fit_encoder
from demandlab.operators.scaling import scale_expr
from demandlab.runtime import run_concurrently
from demandlab.sources.tables import require_columns


class NumericInput(NamedTuple):
    """Scaling parameters and PCA loadings for one input. ``center`` also imputes missing values."""

    name: str
    center: float
    spread: float
    loadings: Sequence[float]


@dataclass(frozen=True)
class FeatureTransform:
    """Fitted preprocessing parameters, applied as literals in a single projection."""

    numeric: Sequence[NumericInput]
    encoder: CategoricalEncoder

    @classmethod
    def from_fit(
        cls,
        components: PrincipalComponents,
        encoder: CategoricalEncoder,
        n_components: int,
    ) -> Self:
        """Keep the leading components. Inputs with no training values get zero loadings."""
        if not 1 <= n_components <= len(components.scalers):
            raise ValueError(f"n_components must be 1 to {len(components.scalers)}")
        numeric_inputs = [
            NumericInput(
                scaler.column_name,
                scaler.mean_value or 0.0,
                scaler.std_value or 1.0,
                (
                    loadings[:n_components].tolist()
                    if scaler.n_values
                    else [0.0] * n_components
                ),
            )
            for scaler, loadings in zip(
                components.scalers, components.loadings.T, strict=True
            )
        ]
        return cls(numeric_inputs, encoder)

    @property
    def inputs(self) -> list[str]:
        """The names of the required input columns."""
        return [item.name for item in self.numeric] + list(self.encoder.levels)

    @property
    def components(self) -> list[str]:
        """The names of the component columns."""
        return list(component_names(len(self.numeric[0].loadings)))

    @property
    def indicators(self) -> list[str]:
        """The names of the indicator columns."""
        return [indicator.column_name for indicator in self.encoder.indicators]

    @property
    def features(self) -> list[str]:
        """All feature columns in training order."""
        return self.components + self.indicators

    def apply(self, df: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
        """Return ``passthrough_columns`` and the features for a batch or streaming DataFrame."""
        require_columns(df, [*passthrough_columns, *self.inputs])
        scaled_exprs = {
            f"_input_{i}": scale_expr(item.name, item.center, item.center, item.spread)
            for i, item in enumerate(self.numeric)
        }
        component_loadings = zip(*(item.loadings for item in self.numeric), strict=True)
        component_exprs = {
            name: weighted_sum(zip(scaled_exprs, loadings, strict=True))
            for name, loadings in zip(self.components, component_loadings, strict=True)
        }
        return df.selectExpr("*", *to_select_exprs(scaled_exprs)).selectExpr(
            *map(quote, passthrough_columns),
            *to_select_exprs(component_exprs | self.encoder.columns()),
        )


def fit_inputs(
    df: DataFrame, numeric_columns: Sequence[str], categorical_columns: Sequence[str]
) -> tuple[PrincipalComponents, CategoricalEncoder]:
    """Fit the principal components and the categorical encoder concurrently."""
    components, encoder = run_concurrently(
        df.sparkSession,
        lambda: fit_components(df, numeric_columns),
        lambda: fit_encoder(df, categorical_columns),
    )
    return components, encoder
