"""End-to-end tests for the export-to-forecast pipeline and its CLI."""

from pathlib import Path

import numpy as np
import pytest

from demandlab import cli
from demandlab.queries.catalogue import QUERIES
from demandlab.sources.tables import table_paths
from tests.brute_force import indicators, fit_least_squares, predict, scores
from tests.helpers import frame, result, read_parquet_output

FORECAST_COLUMNS = ["yhat_linear", "yhat_forest", "yhat_winner"]


@pytest.mark.usefixtures("spark")
def test_cli_runs_queries_streams_and_jobs(tiny_dir, out_dir, caplog):
    query_args = ["query", "--data-dir", tiny_dir, "--out-dir", out_dir, "--name"]
    assert cli.main([*query_args, "raw_column_profile"]) == 0
    assert len(read_parquet_output(f"{out_dir}/result")) == 15
    assert cli.main([*query_args, "nothing"]) == 1

    export_path, features_path, model_path = table_paths(
        tiny_dir, "inventory_raw", "features_new", "saved_linear"
    )
    assert (
        cli.main(
            ["stream-cleaning", "--export-path", export_path, "--out-dir", out_dir]
        )
        == 0
    )
    assert len(read_parquet_output(f"{out_dir}/clean")) == len(
        frame(tiny_dir, "inventory_raw")
    )

    score_args = [
        "score-linear",
        "--features-path",
        features_path,
        "--model-path",
        model_path,
        "--out-dir",
        out_dir,
    ]
    assert cli.main([*score_args, "--expected", "pc1", "pc9"]) == 1
    assert "missing columns: pc9" in caplog.text


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_command_has_help_text(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []
