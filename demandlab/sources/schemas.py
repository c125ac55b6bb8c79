"""Input table schemas, declared as mappings from column name to SQL type."""

from collections.abc import Iterable, Mapping

from demandlab.columns import (
    DEMAND,
    LEVEL_SEPARATOR,
    STANDARD_FEATURES,
    TARGET,
    is_component,
)
from demandlab.functions.sql import quote

ColumnTypes = Mapping[str, str]

# Maps each export column to its CSV header.
CSV_HEADERS = {
    "date_text": "Date",
    "store_code": "Store ID",
    "product_code": "Product ID",
    "category": "Category",
    "region": "Region",
    "inventory_level": "Inventory Level",
    "units_sold": "Units Sold",
    "units_ordered": "Units Ordered",
    "demand_forecast": "Demand Forecast",
    "price": "Price",
    "discount": "Discount",
    "weather_condition": "Weather Condition",
    "holiday_promotion": "Holiday/Promotion",
    "competitor_pricing": "Competitor Pricing",
    "seasonality": "Seasonality",
}

EXPORT_SCHEMA = {
    "row_id": "bigint",
    "date_text": "string",
    "store_code": "string",
    "product_code": "string",
    "category": "string",
    "region": "string",
    "inventory_level": "double",
    "units_sold": "double",
    "units_ordered": "double",
    "demand_forecast": "double",
    "price": "double",
    "discount": "double",
    "weather_condition": "string",
    "holiday_promotion": "int",
    "competitor_pricing": "double",
    "seasonality": "string",
}

CSV_LINES_SCHEMA = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

CLEAN_RECORD_SCHEMA = {
    "store_id": "bigint",
    "product_id": "bigint",
    "category": "string",
    "region": "string",
    "inventory_level": "double",
    "units_sold": "double",
    "units_ordered": "double",
    "demand_forecast": "double",
    "price": "double",
    "discount": "double",
    "holiday_promotion": "int",
    "competitor_pricing": "double",
    "seasonality": "string",
    "date_timestamp": "bigint",
}

HISTORY_SCHEMA = {"row_id": "bigint", **CLEAN_RECORD_SCHEMA}

REQUESTS_SCHEMA = {
    "request_id": "bigint",
    "requested_at": "timestamp",
    **{name: dtype for name, dtype in CLEAN_RECORD_SCHEMA.items() if name != DEMAND},
}

REPORTS_SCHEMA = {
    "request_id": "bigint",
    "reported_at": "timestamp",
    "actual": "double",
}

PREDICTION_LOG_SCHEMA = {
    "prediction_id": "bigint",
    "logged_at": "timestamp",
    "model_name": "string",
    "store_id": "bigint",
    "product_id": "bigint",
    "actual": "double",
    "predicted": "double",
}

LABELLED_FEATURES_SCHEMA = {
    "row_id": "bigint",
    **dict.fromkeys((*STANDARD_FEATURES, TARGET), "double"),
}

SAVED_TRANSFORM_SCHEMA = {
    "column_name": "string",
    "center": "double",
    "spread": "double",
    "loadings": "array<double>",
    "levels": "array<string>",
}

SAVED_LINEAR_SCHEMA = {"model_name": "string", "feature": "string", "weight": "double"}

SAVED_FOREST_SCHEMA = {
    "node_id": "bigint",
    "tree_id": "bigint",
    "node_depth": "int",
    "is_leaf": "boolean",
    "feature": "string",
    "threshold": "double",
    "left_id": "bigint",
    "right_id": "bigint",
    "node_value": "double",
}


def infer_schema_from_names(names: Iterable[str]) -> ColumnTypes:
    """Return the known column types, plus those of any feature columns in ``names``."""
    known_types = (
        CSV_LINES_SCHEMA
        | EXPORT_SCHEMA
        | HISTORY_SCHEMA
        | REQUESTS_SCHEMA
        | {TARGET: "double", "yhat": "double"}
    )
    features = (name for name in names if is_component(name) or LEVEL_SEPARATOR in name)
    return known_types | dict.fromkeys(features, "double")


def to_ddl(schema: ColumnTypes) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"{quote(name)} {dtype}" for name, dtype in schema.items())
