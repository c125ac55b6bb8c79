"""Tests for batch job outputs, failure handling and reruns."""

import shutil
from pathlib import Path

import pandas as pd
import pytest

from demandlab.columns import STANDARD_FEATURES
from demandlab.errors import OutputConflictError
from demandlab.plans import (
    history,
)
from demandlab.sources.tables import table_path
from tests.helpers import (
    frame,
    result,
)

FEATURES = list(STANDARD_FEATURES)
SPLITS = ("features_train", "features_test")
ARTIFACT_TABLES = ("saved_transform", "saved_linear", "saved_forest")


def test_job_does_not_overwrite_directory_it_does_not_own(spark, tiny_dir, out_dir):
    source = Path(out_dir, "train", "history.parquet")
    source.parent.mkdir(parents=True)
    shutil.copyfile(table_path(tiny_dir, "demand_history"), source)
    with pytest.raises(OutputConflictError):
        history.split_history(spark, str(source.parent), out_dir)
    assert source.exists()
