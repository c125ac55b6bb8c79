"""Queries for data splitting, encoding, scaling and PCA."""

from pyspark.sql import DataFrame, SparkSession

from demandlab.columns import (
    CATEGORICAL_INPUTS,
    DEMAND,
    N_COMPONENTS,
    NUMERIC_INPUTS,
    RANGE_SCALED_INPUTS,
    REQUEST_ID,
    ROW_ID,
    TARGET,
)
from demandlab.functions.numbers import finite_or_null
from demandlab.models.components import (
    SCREE_SCHEMA,
    PrincipalComponents,
    fit_components,
    build_scree_records,
)
from demandlab.models.transform import FeatureTransform
from demandlab.operators.component_charts import (
    NEW_SERIES,
    TRAIN_SERIES,
    component_grid,
    component_sample,
)
from demandlab.operators.encoding import (
    CategoricalEncoder,
    describe_indicator_blocks,
    encode_vectors,
    build_vocabulary,
)
from demandlab.operators.evaluation import filter_labelled
from demandlab.operators.sampling import assign_folds
from demandlab.operators.scaling import (
    compute_column_statistics,
    fit_scalers,
    scale_inputs,
)
from demandlab.plans.features import apply_features, fit_features
from demandlab.plans.history import split_history
from demandlab.runtime import new_scratch_path
from demandlab.sources.tables import (
    load,
    read_table,
    create_local_dataframe,
    table_path,
    table_paths,
)


def fit_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job; return each history row's split, components, indicators and target."""
    history_path = table_path(data_dir, "demand_history")
    return fit_features(spark, history_path, new_scratch_path(spark, "features"))


def fit_scatter_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job without a test split and return its binned scatter plot data."""
    out_dir = new_scratch_path(spark, "features")
    fit_features(spark, table_path(data_dir, "demand_history"), out_dir, test_share=0)
    return read_table(spark, f"{out_dir}/figures/scatter")


def apply_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved feature transform to every scoring request."""
    input_paths = table_paths(data_dir, "scoring_requests", "saved_transform")
    return apply_features(spark, *input_paths, new_scratch_path(spark, "new-features"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each history row belongs to the 25% test split."""
    history_path = table_path(data_dir, "demand_history")
    split_df = split_history(spark, history_path, new_scratch_path(spark, "split"))
    return split_df.select(ROW_ID, "is_test")


def cv_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a row number and cross-validation fold to each labelled training row."""
    return assign_folds(
        filter_labelled(load(spark, data_dir, "features_train")).select(ROW_ID)
    )


def onehot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each categorical level in the history with its one-hot feature number and name."""
    return build_vocabulary(load(spark, data_dir, "demand_history"), CATEGORICAL_INPUTS)


def _load_requests(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...]
) -> DataFrame:
    """Load the request ID and the given columns, deduplicating redelivered requests."""
    return (
        load(spark, data_dir, "scoring_requests")
        .select(REQUEST_ID, *columns)
        .distinct()
    )


def onehot_encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each request with the history's vocabulary and count its unseen levels."""
    vocabulary = onehot_vocabulary(spark, data_dir)
    requests = _load_requests(spark, data_dir, CATEGORICAL_INPUTS)
    return encode_vectors(requests, vocabulary, CATEGORICAL_INPUTS, [REQUEST_ID])


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the imputation value, range and standard deviation of each numeric history input."""
    return compute_column_statistics(
        load(spark, data_dir, "demand_history"), NUMERIC_INPUTS
    )


def impute_and_scale_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and scale each request's numeric inputs using statistics from the history."""
    scalers = fit_scalers(load(spark, data_dir, "demand_history"), NUMERIC_INPUTS)
    requests = _load_requests(spark, data_dir, NUMERIC_INPUTS)
    return scale_inputs(requests, scalers, [REQUEST_ID], by_range=RANGE_SCALED_INPUTS)


def _fit_history_components(spark: SparkSession, data_dir: str) -> PrincipalComponents:
    return fit_components(load(spark, data_dir, "demand_history"), NUMERIC_INPUTS)


def input_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric inputs after mean imputation."""
    pairs = _fit_history_components(spark, data_dir).correlation_pairs()
    return create_local_dataframe(
        spark, pairs, "column_a string, column_b string, correlation double"
    )


def pca_scree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each component's explained variance ratio and three suggested component counts."""
    return create_local_dataframe(
        spark,
        build_scree_records(
            _fit_history_components(spark, data_dir).explained_ratios()
        ),
        SCREE_SCHEMA,
    )


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loading of each numeric input on the first five principal components."""
    top_loadings = (
        _fit_history_components(spark, data_dir).loadings[:N_COMPONENTS].tolist()
    )
    rows = (
        (component_no, name, loading)
        for component_no, loadings in enumerate(top_loadings, start=1)
        for name, loading in zip(NUMERIC_INPUTS, loadings, strict=True)
    )
    return create_local_dataframe(
        spark, rows, "component_no int, column_name string, loading double"
    )


def pca_project_history_and_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project history rows and requests onto the principal components fitted on the history."""
    history = load(spark, data_dir, "demand_history")
    components = fit_components(history, NUMERIC_INPUTS)
    history_inputs = history.selectExpr(
        f"'{TRAIN_SERIES}' AS series",
        f"{ROW_ID} AS source_id",
        f"{finite_or_null(DEMAND)} AS {TARGET}",
        *NUMERIC_INPUTS,
    )
    request_inputs = _load_requests(spark, data_dir, NUMERIC_INPUTS).selectExpr(
        f"'{NEW_SERIES}'", REQUEST_ID, "double(NULL)", *NUMERIC_INPUTS
    )
    projection = FeatureTransform.from_fit(
        components, CategoricalEncoder({}), N_COMPONENTS
    )
    projected = projection.apply(
        history_inputs.union(request_inputs), ["series", "source_id", TARGET]
    )
    return projected.select("series", "source_id", *projection.components, TARGET)


def indicator_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the training set's indicator columns, their one-hot blocks and block baselines."""
    return describe_indicator_blocks(load(spark, data_dir, "features_train"))


def component_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training and new rows per cell of the first three components, with the mean target."""
    train = load(spark, data_dir, "features_train")
    new = load(spark, data_dir, "features_new")
    return component_grid(train, new)


def component_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 1,000 training and 1,000 new rows for a scatter plot."""
    train = load(spark, data_dir, "features_train")
    new = load(spark, data_dir, "features_new")
    return component_sample(train, new)
