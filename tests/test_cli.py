"""CLI tests: each job writes its expected output, and failures return a non-zero exit code."""

from pathlib import Path

import pytest

from tests.support import run_concurrently
from txrisk.cli import main

# Braces make the path a glob, so a single file can also serve as a streaming source directory.
TABLES = {
    "ledger": "ledger",
    "feed": "{ledger_feed}",
    "requests": "{score_requests}",
    "labels": "account_labels",
    "cases": "reviewed_requests",
    "model": "model_versions",
    "centers": "segment_centers",
}
JOBS = {
    "validate": (["ledger"], "validation"),
    "explore": (["ledger"], "densities"),
    "rfm --as-of 2024-06-01": (["ledger"], "rfm"),
    "audit --imputation median --capping zscore --scaling minmax": (
        ["ledger"],
        "audit",
    ),
    "feature-matrix": (["ledger"], "matrix"),
    "label --segments 4": (["ledger"], "transactions"),
    "study-segments": (["ledger"], "stability"),
    "split --test-share 0.3 --stratify-by fraud_result": (
        ["ledger"],
        "split/split_name=test",
    ),
    "tune --family logistic_regression": (["cases"], "search.json"),
    "scorecard": (["ledger"], "scorecard"),
    "leaderboard": (["cases", "model"], "leaderboard.json"),
    "score-requests": (["requests", "model"], "responses"),
    "screen-features": (["ledger", "labels"], "screening"),
    "point-in-time": (["ledger"], "features"),
    "backtest-label": (["ledger", "centers"], "accounts"),
    "walk-forward": (["ledger"], "metrics"),
    "explain": (["requests", "model"], "feature_ranking"),
    "recalibrate": (["cases", "requests", "model"], "curve/belongs_to.json"),
    "drift --alert-above 0.5": (["cases", "requests", "model"], "alerts"),
    "merge-feed": (["ledger", "feed"], "rfm/accounts"),
    "stream-requests": (["requests", "model"], "responses"),
    "stream-transactions": (["feed", "ledger", "model"], "scores"),
    "stream-rfm": (["feed"], "accounts"),
    "monitor-requests": (["requests", "model"], "hourly"),
    "monitor-feed": (["feed", "ledger"], "daily"),
}


@pytest.fixture(scope="module")
def run(spark, small_dir):
    def run_job(command, output, *inputs):
        input_args = [f"--{name}={small_dir}/{TABLES[name]}.parquet" for name in inputs]
        return main([*command.split(), *input_args, f"--output={output}"])

    return run_job


@pytest.fixture(scope="module")
def outcomes(run, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("jobs")

    def check_job(command):
        (inputs, expected_path), output = JOBS[command], base_dir / command.split()[0]
        assert run(command, output, *inputs) == 0
        assert (output / expected_path).exists()

    return run_concurrently(check_job, JOBS)


@pytest.mark.parametrize("command", JOBS)
def test_job_writes_expected_output(outcomes, command):
    outcomes[command].result()


def test_downstream_jobs_load_saved_models(run, output):
    assert run("prepare", output, "ledger") == 0
    assert run(f"prepare-batch --model {output}/preparation", output, "feed") == 0
    assert run("train-accounts", output, "ledger", "labels") == 0
    assert run(f"score-accounts --model {output}/model", output, "feed") == 0
    assert Path(output, "features").exists() and Path(output, "scores").exists()


def test_failures_return_nonzero_exit_code(run, small_dir, output):
    assert run(f"ingest --exports {output}/absent", output) == 1
    assert run(f"train --ledger {output}/absent", output) == 1
    assert run(f"audit --ledger {small_dir}/account_labels.parquet", output) == 1
    assert run(f"stream-requests --model {output}/absent", output, "requests") == 1
    with pytest.raises(SystemExit) as usage_error:
        run("prepare --scaling robust", output, "ledger")
    assert usage_error.value.code == 2
