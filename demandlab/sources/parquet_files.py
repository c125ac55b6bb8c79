"""Parquet writer with optional partitioning and observed metrics."""

import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation

from demandlab.functions.sql import to_named_columns
from demandlab.sources import files

log = logging.getLogger(__name__)


def write_with_metrics(
    df: DataFrame,
    path: str,
    metric_exprs: Mapping[str, str],
    partition_by: Sequence[str] = (),
    rebalance: bool = True,
) -> dict[str, Any]:
    """Overwrite a Parquet table and return the aggregate metrics observed during the write.

    Disable ``rebalance`` if each output partition's rows are already co-located in a few tasks.
    """
    files.register_output_path(df.sparkSession, path)
    observation = Observation()
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    if metric_exprs:
        df = df.observe(observation, *to_named_columns(**metric_exprs))
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None)
    log.info("wrote %s", path)
    return observation.get if metric_exprs else {}
