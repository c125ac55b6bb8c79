"""Column names, column groups and model names shared by all jobs."""

ROW_ID = "row_id"
REQUEST_ID = "request_id"

# The target column, as named in inventory records and in feature tables respectively.
DEMAND = "demand_forecast"
TARGET = "objetivo"

# Table grain: one record per store, product and day.
RECORD_KEY = ("store_id", "product_id", "date_timestamp")

TEXT_COLUMNS = ("category", "region", "seasonality")

# Measures reported by stores, which are screened for outliers.
MEASURES = (
    "inventory_level",
    "units_sold",
    "units_ordered",
    "demand_forecast",
    "price",
    "discount",
    "competitor_pricing",
)

# The numeric columns whose distribution is reported before features are fitted.
DIAGNOSED_COLUMNS = (
    "store_id",
    "product_id",
    "inventory_level",
    "units_sold",
    "units_ordered",
    "price",
    "discount",
    "competitor_pricing",
    "date_timestamp",
)

# Model inputs. Numeric inputs are reduced with PCA; categorical inputs are one-hot encoded.
NUMERIC_INPUTS = (
    "discount",
    "units_sold",
    "units_ordered",
    "inventory_level",
    "price",
    "competitor_pricing",
    "date_timestamp",
)
RANGE_SCALED_INPUTS = ("discount",)
CATEGORICAL_INPUTS = ("category", "region", "holiday_promotion", "seasonality")

# One-hot columns are named column___level, with "nan" as the level for missing values.
LEVEL_SEPARATOR = "___"
NULL_LEVEL = "nan"

N_COMPONENTS = 5


def component_names(n_components: int) -> tuple[str, ...]:
    """Return the column names of the first ``n_components`` principal components."""
    return tuple(f"pc{i}" for i in range(1, n_components + 1))


def is_component(name: str) -> bool:
    """Check whether a feature is a principal component rather than a one-hot column."""
    return name.startswith("pc") and name[2:].isdigit()


# Categorical levels of the standard feature tables, and the resulting 20 features.
STANDARD_LEVELS = {
    "category": ("clothing", "electronics", "furniture", "groceries", "toys"),
    "region": ("east", "north", "south", "west"),
    "holiday_promotion": ("0", "1"),
    "seasonality": ("autumn", "spring", "summer", "winter"),
}
STANDARD_FEATURES = component_names(N_COMPONENTS) + tuple(
    column + LEVEL_SEPARATOR + level
    for column, levels in STANDARD_LEVELS.items()
    for level in levels
)

# Model labels, as they appear in reports and in the prediction log.
LINEAR_LABEL = "Regresion Lineal"
FOREST_LABEL = "Random Forest"
BASE_LABEL = "Reg. Lineal (base)"
RIDGE_LABEL = "Ridge (L2)"
LASSO_LABEL = "Lasso (L1)"
ELASTIC_NET_LABEL = "Elastic Net"

# The names under which production models are stored.
LINEAR = "linear"
FOREST = "forest"
WINNER = "winner"
INTERCEPT = "Intercept"
