"""Compute risk scores from a payment ledger. Each job reads the given input paths and writes under --output."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from txrisk import defaults
from txrisk.functions.parsing import STRICT_TIMESTAMP_FORMATS, TIMESTAMP_FORMATS
from txrisk.learning.families import FULL_SEARCH, SHORT_SEARCH
from txrisk.learning.stored_models import StoredModels
from txrisk.operators.quality import validate_ledger
from txrisk.operators.rfm import build_validated_rfm_table, build_rfm_features
from txrisk.operators.segments import StoredSegments
from txrisk.plans.account_scoring import score_accounts, train_account_model
from txrisk.plans.backtests import (
    backtest_proxy_label,
    retrain_monthly,
    write_point_in_time_features,
)
from txrisk.plans.evaluation import compare_stored_models
from txrisk.plans.exploration import explore
from txrisk.plans.feature_matrix import build_feature_matrix
from txrisk.plans.ingest import ingest_exports
from txrisk.plans.oversight import explain_requests, recalibrate, report_drift
from txrisk.plans.preparation import (
    GRAINS,
    PreparationConfig,
    audit_preparation,
    prepare_batch,
    prepare_ledger,
)
from txrisk.plans.proxy_labels import export_proxy_labels
from txrisk.plans.request_scoring import ServedModel, score_requests
from txrisk.plans.scorecard import fit_scorecard
from txrisk.plans.screening import screen_account_features
from txrisk.plans.segment_studies import compare_segment_counts, measure_stability
from txrisk.plans.training import train_and_select, train_family
from txrisk.plans.training_data import TrainingData, get_labelled_cases, write_split
from txrisk.plans.upkeep import LedgerStore, RfmStore
from txrisk.schema import FEED_SCHEMA, REQUEST_SCHEMA
from txrisk.session import build_session
from txrisk.sources.tables import read_parquet, write_table
from txrisk.stages.cleaning import CAPPING_METHODS, NUMERIC_STRATEGIES
from txrisk.stages.scaling import SCALING_METHODS
from txrisk.streaming.monitoring import (
    maintain_rfm,
    monitor_feed_quality,
    monitor_requests,
)
from txrisk.streaming.runner import read_parquet_stream
from txrisk.streaming.scoring import score_request_stream, score_transaction_stream

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], None]

_OPTIONS = {
    "exports": {"required": True, "help": "CSV file, or folder of CSV files"},
    "ledger": {"required": True, "help": "Parquet table of past transactions"},
    "feed": {
        "required": True,
        "help": "Parquet table or, for a stream, landing folder of new transactions",
    },
    "requests": {
        "required": True,
        "help": "Parquet table or, for a stream, landing folder of scoring requests",
    },
    "labels": {
        "required": True,
        "help": "Parquet table of account_id and is_high_risk",
    },
    "cases": {
        "required": True,
        "help": "Parquet table of review_id, the five model features and is_high_risk",
    },
    "model": {
        "required": True,
        "help": "folder of a saved model, or Parquet table of stored linear models",
    },
    "centers": {"required": True, "help": "Parquet table of the stored segments"},
    "output": {"required": True, "help": "folder for the results"},
    "snake-case-headers": {
        "action": "store_true",
        "help": "read header names like AccountId as account_id",
    },
    "time-spellings": {
        "choices": list(TIMESTAMP_FORMATS),
        "nargs": "+",
        "default": STRICT_TIMESTAMP_FORMATS,
    },
    "multi-line": {"action": "store_true", "help": "let quoted fields span lines"},
    "alert-above": {
        "type": float,
        "default": defaults.DRIFT_THRESHOLD,
        "help": "Kolmogorov-Smirnov distance",
    },
    "as-of": {
        "type": datetime.fromisoformat,
        "help": "time that recency counts up to (default: the latest)",
    },
    "imputation": {"choices": NUMERIC_STRATEGIES, "default": "mean"},
    "capping": {"choices": CAPPING_METHODS, "default": "iqr"},
    "scaling": {"choices": SCALING_METHODS, "default": "standard"},
    "grain": {"choices": GRAINS, "default": "account"},
    "segments": {"type": int, "default": defaults.N_SEGMENTS},
    "seed": {"type": int, "default": defaults.SEED},
    "test-share": {"type": float, "default": defaults.TEST_SHARE},
    "stratify-by": {"help": "column whose classes keep their proportions"},
    "family": {"choices": list(FULL_SEARCH), "required": True},
    "short-search": {
        "action": "store_true",
        "help": "try two settings per tree family instead of the full search",
    },
    "interval": {
        "help": "keep running with a micro-batch this often, like '30 seconds' (default: catch up and stop)"
    },
}
_PREPARATION_OPTIONS = ("imputation", "capping", "scaling", "grain")

_JOBS: dict[str, tuple[Job, tuple[str, ...]]] = {}


def _register_job(name: str, *options: str) -> Callable[[Job], Job]:
    """Register a function as a subcommand that takes `options` and --output."""

    def register(job: Job) -> Job:
        _JOBS[name] = job, (*options, "output")
        return job

    return register


def _build_preparation(args: Arguments) -> PreparationConfig:
    return PreparationConfig(args.imputation, args.capping, args.scaling, args.grain)


@_register_job(
    "ingest", "exports", "snake-case-headers", "time-spellings", "multi-line"
)
def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load CSV exports into a typed, validated ledger."""
    options = {
        name: getattr(args, name)
        for name in ("snake_case_headers", "time_spellings", "multi_line")
    }
    ingest_exports(spark, args.exports, args.output, **options)


@_register_job("validate", "ledger")
def _validate(spark: SparkSession, args: Arguments) -> None:
    """Run all data quality checks."""
    write_table(
        validate_ledger(read_parquet(spark, args.ledger)), f"{args.output}/validation"
    )


@_register_job("explore", "ledger")
def _explore(spark: SparkSession, args: Arguments) -> None:
    """Write summary tables for exploratory data analysis."""
    explore(read_parquet(spark, args.ledger), args.output)


@_register_job("rfm", "ledger", "as-of")
def _rfm(spark: SparkSession, args: Arguments) -> None:
    """Compute recency, frequency and monetary value (RFM) per account."""
    write_table(
        build_validated_rfm_table(read_parquet(spark, args.ledger), args.as_of),
        f"{args.output}/rfm",
    )


@_register_job("prepare", "ledger", *_PREPARATION_OPTIONS)
def _prepare(spark: SparkSession, args: Arguments) -> None:
    """Fit and save the preprocessing pipeline, and write model-ready features."""
    prepare_ledger(
        read_parquet(spark, args.ledger), args.output, _build_preparation(args)
    )


@_register_job("prepare-batch", "feed", "model")
def _prepare_batch(spark: SparkSession, args: Arguments) -> None:
    """Apply a saved preprocessing pipeline to new transactions."""
    prepare_batch(read_parquet(spark, args.feed), args.model, args.output)


@_register_job("audit", "ledger", *_PREPARATION_OPTIONS)
def _audit(spark: SparkSession, args: Arguments) -> None:
    """Validate the preprocessed features before training."""
    write_table(
        audit_preparation(read_parquet(spark, args.ledger), _build_preparation(args)),
        f"{args.output}/audit",
    )


@_register_job("feature-matrix", "ledger")
def _build_feature_matrix(spark: SparkSession, args: Arguments) -> None:
    """Build the transaction-level feature matrix."""
    build_feature_matrix(read_parquet(spark, args.ledger), args.output)


@_register_job("label", "ledger", "segments", "seed")
def _label(spark: SparkSession, args: Arguments) -> None:
    """Derive the proxy risk label and export labelled accounts and transactions."""
    export_proxy_labels(
        read_parquet(spark, args.ledger), args.output, args.segments, args.seed
    )


@_register_job("study-segments", "ledger", "seed")
def _evaluate_segments(spark: SparkSession, args: Arguments) -> None:
    """Compare clustering into three and four segments, and measure proxy label stability."""
    rfm_df = build_rfm_features(read_parquet(spark, args.ledger))
    write_table(
        compare_segment_counts(rfm_df, seed=args.seed), f"{args.output}/segment_counts"
    )
    write_table(measure_stability(rfm_df, seed=args.seed), f"{args.output}/stability")


@_register_job("split", "ledger", "test-share", "stratify-by", "seed")
def _split(spark: SparkSession, args: Arguments) -> None:
    """Split the ledger into training and test sets of exact sizes."""
    write_split(
        read_parquet(spark, args.ledger),
        args.output,
        args.test_share,
        args.stratify_by,
        args.seed,
    )


@_register_job("train", "ledger", "short-search", "seed")
def _train(spark: SparkSession, args: Arguments) -> None:
    """Label the ledger, tune three model families and save the best model."""
    families = list((SHORT_SEARCH if args.short_search else FULL_SEARCH).values())
    train_and_select(
        read_parquet(spark, args.ledger), args.output, families, seed=args.seed
    )


@_register_job("tune", "cases", "family", "short-search", "seed")
def _tune(spark: SparkSession, args: Arguments) -> None:
    """Tune one model family on labelled cases and save the best model."""
    data = TrainingData.split(
        get_labelled_cases(read_parquet(spark, args.cases)), "review_id", seed=args.seed
    )
    train_family(
        data,
        (SHORT_SEARCH if args.short_search else FULL_SEARCH)[args.family],
        args.output,
    )


@_register_job("scorecard", "ledger")
def _fit_scorecard(spark: SparkSession, args: Arguments) -> None:
    """Fit and save the weight-of-evidence fraud scorecard."""
    write_table(
        fit_scorecard(read_parquet(spark, args.ledger), args.output),
        f"{args.output}/scorecard",
    )


@_register_job("leaderboard", "cases", "model")
def _build_leaderboard(spark: SparkSession, args: Arguments) -> None:
    """Evaluate and rank stored models on labelled cases."""
    models = StoredModels.from_table(read_parquet(spark, args.model))
    compare_stored_models(
        get_labelled_cases(read_parquet(spark, args.cases)), models, args.output
    )


@_register_job("train-accounts", "ledger", "labels")
def _train_accounts(spark: SparkSession, args: Arguments) -> None:
    """Train and save a model on preprocessed account features, and score the ledger's accounts."""
    train_account_model(
        read_parquet(spark, args.ledger), read_parquet(spark, args.labels), args.output
    )


@_register_job("score-accounts", "feed", "model")
def _score_accounts(spark: SparkSession, args: Arguments) -> None:
    """Score the accounts of new transactions with a model of train-accounts."""
    score_accounts(read_parquet(spark, args.feed), args.model, args.output)


@_register_job("score-requests", "requests", "model")
def _score_requests(spark: SparkSession, args: Arguments) -> None:
    """Validate and score a table of requests."""
    score_requests(
        read_parquet(spark, args.requests),
        ServedModel.load(spark, args.model),
        args.output,
    )


@_register_job("screen-features", "ledger", "labels")
def _screen_features(spark: SparkSession, args: Arguments) -> None:
    """Select account features by information value and variance inflation factor."""
    screening = screen_account_features(
        read_parquet(spark, args.ledger), read_parquet(spark, args.labels), args.output
    )
    write_table(screening, f"{args.output}/screening")


@_register_job("point-in-time", "ledger")
def _build_point_in_time_features(spark: SparkSession, args: Arguments) -> None:
    """Compute point-in-time features for each transaction from its account's prior history."""
    write_point_in_time_features(read_parquet(spark, args.ledger), args.output)


@_register_job("backtest-label", "ledger", "centers")
def _backtest_label(spark: SparkSession, args: Arguments) -> None:
    """Backtest the proxy label against each segment's account activity in the month after labelling."""
    segments = StoredSegments.from_table(read_parquet(spark, args.centers))
    backtest = backtest_proxy_label(
        read_parquet(spark, args.ledger), segments, args.output
    )
    write_table(backtest, f"{args.output}/backtest")


@_register_job("walk-forward", "ledger")
def _walk_forward(spark: SparkSession, args: Arguments) -> None:
    """Retrain a fraud model monthly and compare it with a baseline that is never retrained."""
    retrain_monthly(read_parquet(spark, args.ledger), args.output)


@_register_job("explain", "requests", "model")
def _explain(spark: SparkSession, args: Arguments) -> None:
    """Explain the score of every valid request."""
    explain_requests(
        read_parquet(spark, args.requests),
        ServedModel.load(spark, args.model),
        args.output,
    )


@_register_job("recalibrate", "cases", "requests", "model")
def _recalibrate(spark: SparkSession, args: Arguments) -> None:
    """Fit a calibration curve on labelled cases and apply it to requests."""
    cases = get_labelled_cases(read_parquet(spark, args.cases))
    requests = read_parquet(spark, args.requests)
    recalibrate(cases, requests, ServedModel.load(spark, args.model), args.output)


@_register_job("drift", "cases", "requests", "model", "alert-above")
def _measure_drift(spark: SparkSession, args: Arguments) -> None:
    """Measure daily drift of requests relative to the labelled cases."""
    cases = get_labelled_cases(read_parquet(spark, args.cases))
    requests = read_parquet(spark, args.requests)
    report_drift(
        cases,
        requests,
        ServedModel.load(spark, args.model),
        args.output,
        args.alert_above,
    )


@_register_job("merge-feed", "ledger", "feed")
def _merge_feed(spark: SparkSession, args: Arguments) -> None:
    """Merge one feed batch into the stored ledger and RFM table, initializing both from --ledger on the first run."""
    for store in (
        LedgerStore(spark, f"{args.output}/ledger"),
        RfmStore(spark, f"{args.output}/rfm"),
    ):
        store.initialize(read_parquet(spark, args.ledger))
        store.merge(read_parquet(spark, args.feed))


@_register_job("stream-requests", "requests", "model", "interval")
def _stream_requests(spark: SparkSession, args: Arguments) -> None:
    """Score requests as they arrive."""
    model = ServedModel.load(spark, args.model)
    requests = read_parquet_stream(spark, args.requests, REQUEST_SCHEMA)
    score_request_stream(
        requests, model, args.output, args.interval
    ).query.awaitTermination()


@_register_job("stream-transactions", "feed", "ledger", "model", "interval")
def _stream_transactions(spark: SparkSession, args: Arguments) -> None:
    """Score transactions as they arrive."""
    model = ServedModel.load(spark, args.model)
    feed = read_parquet_stream(spark, args.feed, FEED_SCHEMA)
    ledger = read_parquet(spark, args.ledger)
    score_transaction_stream(
        feed, ledger, model, args.output, args.interval
    ).query.awaitTermination()


@_register_job("stream-rfm", "feed", "interval")
def _stream_rfm(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update RFM metrics from the transaction stream."""
    maintain_rfm(
        read_parquet_stream(spark, args.feed, FEED_SCHEMA), args.output, args.interval
    ).query.awaitTermination()


@_register_job("monitor-requests", "requests", "model", "interval")
def _monitor_requests(spark: SparkSession, args: Arguments) -> None:
    """Maintain hourly metrics for the request stream."""
    model = ServedModel.load(spark, args.model)
    requests = read_parquet_stream(spark, args.requests, REQUEST_SCHEMA)
    monitor_requests(
        requests, model, args.output, args.interval
    ).query.awaitTermination()


@_register_job("monitor-feed", "feed", "ledger", "interval")
def _monitor_feed(spark: SparkSession, args: Arguments) -> None:
    """Maintain daily data quality metrics for the transaction stream."""
    feed = read_parquet_stream(spark, args.feed, FEED_SCHEMA)
    ledger = read_parquet(spark, args.ledger)
    monitor_feed_quality(
        feed, ledger, args.output, args.interval
    ).query.awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="txrisk", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, (job, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(run=job)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code: 0 on success and 1 on failure."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("txrisk").setLevel(logging.INFO)
    try:
        args.run(build_session(f"txrisk {args.job}"), args)
    except (ValueError, OSError, PySparkException) as error:
        log.error("%s failed: %s", args.job, error)
        return 1
    return 0
