"""Aggregate expressions for regression metrics, and a traffic-light rating derived from them."""

from demandlab.functions.sql import literal

# Thresholds for the traffic-light rating.
GREEN_MIN_R2 = 0.7
GREEN_MAX_NRMSE = 0.5
YELLOW_MIN_R2 = 0.4
YELLOW_MAX_NRMSE = 0.8

VERDICT_MEANINGS = {
    "VERDE": "reliable for data like this",
    "AMARILLO": "usable with care, depending on the purpose",
    "ROJO": "not reliable for data like this",
}


def error_metrics(actual: str, predicted: str, r2_min_rows: int = 2) -> dict[str, str]:
    """Return aggregate expressions for n_rows, r2, rmse, nrmse, mae and mape_pct, keyed by name.

    Rows with a null ``actual`` are ignored. All six metrics are computed in a single pass with
    partial aggregation. For a constant target, nrmse is null and r2 is 1 if the predictions are
    exact, otherwise 0. MAPE uses a denominator of 1 where the target is zero.
    """
    error = f"({actual} - {predicted})"
    mse = f"avg({error} * {error})"
    mae = f"avg(abs({error}))"
    value_range = f"(max({actual}) - min({actual}))"
    return {
        "n_rows": f"count({actual})",
        "r2": (
            f"CASE WHEN count({actual}) < {r2_min_rows} THEN NULL"
            f" WHEN {value_range} = 0 THEN IF({mae} = 0, 1D, 0D)"
            f" ELSE 1 - try_divide({mse}, var_pop({actual})) END"
        ),
        "rmse": f"sqrt({mse})",
        "nrmse": f"try_divide(sqrt({mse}), {value_range})",
        "mae": mae,
        "mape_pct": f"100 * avg(abs({error} / IF({actual} = 0, 1D, {actual})))",
    }


def verdict(r2: str = "r2", nrmse: str = "nrmse") -> str:
    """Return VERDE if both metrics are green, AMARILLO if either is yellow, otherwise ROJO."""
    green_min_r2 = literal(GREEN_MIN_R2)
    green_max_nrmse = literal(GREEN_MAX_NRMSE)
    is_r2_yellow = f"{r2} >= {literal(YELLOW_MIN_R2)} AND {r2} < {green_min_r2}"
    is_nrmse_yellow = (
        f"{nrmse} > {green_max_nrmse} AND {nrmse} <= {literal(YELLOW_MAX_NRMSE)}"
    )
    return (
        f"CASE WHEN {r2} >= {green_min_r2} AND {nrmse} <= {green_max_nrmse} THEN 'VERDE'"
        f" WHEN ({is_r2_yellow}) OR ({is_nrmse_yellow}) THEN 'AMARILLO' ELSE 'ROJO' END"
    )
