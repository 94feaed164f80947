"""Command-line entry point: ``python -m txrisk <job> ...``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from txrisk.functions.verdicts import KURTOSIS_THRESHOLD, SKEW_THRESHOLD
from txrisk.jobs import backtest, ingest, profile, score, train, training_table
from txrisk.operators.features.derived import PaymentHistory
from txrisk.operators.learning.candidates import STANDARD_CANDIDATES, Candidate
from txrisk.operators.profiling.profile import ProfileSettings
from txrisk.plans.catalog import named_queries
from txrisk.schema import CUSTOMER, LABEL, PARTNER_COLUMN_MAPPING, PAYMENT_ID, SEED
from txrisk.session import build_session
from txrisk.sources.tables import read_payments
from txrisk.streaming.requests import score_requests
from txrisk.streaming.runner import Pace

Arguments = argparse.Namespace


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load new payment CSV files into a typed table, a quarantine table and a ledger."""
    ledger = ingest.ingest_folder(
        spark, args.csv_folder, args.output, args.names
    ).ledger()
    totals = (
        "count(*) AS files",
        "sum(record_count) AS records",
        "sum(bad_count) AS bad_lines",
    )
    ledger.selectExpr(*totals).show()


def _profile(spark: SparkSession, args: Arguments) -> None:
    """Profile any table and store the reports under a run id."""
    settings = ProfileSettings(
        skew_threshold=args.skew_threshold,
        kurtosis_threshold=args.kurtosis_threshold,
        sample_size=args.sample_size,
        seed=args.seed,
        include_distributions=not args.no_distributions,
        keep_values=args.keep_values,
    )
    source = args.table if args.format == "csv" else spark.read.parquet(args.table)
    print(
        profile.run_profile(spark, source, args.output, settings, args.run_id).summary()
    )


def _build_training_table(spark: SparkSession, args: Arguments) -> None:
    """Build a labelled training table from raw payments."""
    payments = read_payments(spark, args.payments, args.format)
    training_table.build_training_table(payments, args.output, args.seed)


def _label(spark: SparkSession, args: Arguments) -> None:
    """Label payments using saved customer segments."""
    payments = read_payments(spark, args.payments, args.format)
    labelled_df = training_table.label_payments(payments, args.segments, args.output)
    labelled_df.groupBy(LABEL).count().show()


def _select_candidates(args: Arguments) -> list[Candidate]:
    return [
        candidate
        for candidate in STANDARD_CANDIDATES
        if candidate.name in args.candidates
    ]


def _show_runs(runs: DataFrame) -> None:
    columns = ("run_id", "candidate", "best_params", "f1_score", "roc_auc", "is_winner")
    runs.orderBy("run_order").select(*columns).show()


def _train(spark: SparkSession, args: Arguments) -> None:
    """Tune the candidate classifiers, track every run and register the best model."""
    payments = read_payments(spark, args.payments, args.format)
    options = {
        "candidates": _select_candidates(args),
        "split_by": args.split_by,
        "seed": args.seed,
    }
    if args.labels:
        history = PaymentHistory(payments, spark.read.parquet(args.labels))
        _show_runs(train.run_session(history, args.output, **options))
    else:
        _show_runs(train.train_and_register(payments, args.output, **options))


def _train_features(spark: SparkSession, args: Arguments) -> None:
    """Tune classifiers on a Parquet feature table, track every run and register the best model."""
    features_df = spark.read.parquet(args.features)
    column_args = (args.label, args.ids)
    runs = train.train_on_features(
        features_df, args.output, *column_args, _select_candidates(args), seed=args.seed
    )
    _show_runs(runs)


def _score_calls(spark: SparkSession, args: Arguments) -> None:
    """Score logged batch calls with the latest registered model."""
    calls = spark.read.parquet(args.calls)
    options = {"fallback": args.fallback, "names": args.names}
    score.score_batch_calls(calls, args.registry, args.output, **options)


def _score_files(spark: SparkSession, args: Arguments) -> None:
    """Load CSV files that use partner column names, and score each file as one batch."""
    paths = args.partner_folder, args.registry, args.output
    decisions = score.score_partner_files(spark, *paths, fallback=args.fallback)
    decisions.groupBy("risk_level").count().show()


def _score_history(spark: SparkSession, args: Arguments) -> None:
    """Score every payment with the latest registered model."""
    payments = read_payments(spark, args.payments, args.format)
    scores = score.rescore_history(
        payments, args.registry, args.output, fallback=args.fallback
    )
    scores.groupBy("risk_level").count().show()


def _backtest(spark: SparkSession, args: Arguments) -> None:
    """Backtest every registered model version against known customer outcomes."""
    payments = read_payments(spark, args.payments, args.format)
    labels = spark.read.parquet(args.labels)
    report = backtest.backtest_versions(payments, labels, args.registry, args.output)
    report.orderBy("model_version").show()


def _score_stream(spark: SparkSession, args: Arguments) -> None:
    """Score individual requests from a streaming file source."""
    trigger = Pace(args.interval, args.files_per_batch)
    paths = args.source, args.registry, args.sink, args.progress
    score_requests(spark, *paths, trigger, args.fallback, args.names).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a folder of Parquet tables."""
    result = named_queries()[args.name](spark, args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="txrisk", description="Payment risk jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for path_arg in path_args:
            command.add_argument(path_arg)
        if {"table", "payments"} & set(path_args):
            command.add_argument(
                "--format", choices=["parquet", "csv"], default="parquet"
            )
        if name.startswith("score-"):
            command.add_argument(
                "--fallback", help="the spare copy to use if the registry is lost"
            )
        if {"csv_folder", "calls", "source"} & set(path_args):
            command.add_argument(
                "--partner-names",
                dest="names",
                action="store_const",
                const=PARTNER_COLUMN_MAPPING,
                help="also accept field names such as CustomerId",
            )
        return command

    add_job("ingest", _ingest, "csv_folder", "output")

    command = add_job("profile", _profile, "table", "output")
    command.add_argument("--run-id")
    command.add_argument("--skew-threshold", type=float, default=SKEW_THRESHOLD)
    command.add_argument("--kurtosis-threshold", type=float, default=KURTOSIS_THRESHOLD)
    command.add_argument("--sample-size", type=int)
    command.add_argument("--seed", type=int, default=SEED)
    command.add_argument("--no-distributions", action="store_true")
    command.add_argument(
        "--keep-values", action="store_true", help="allow comparing runs later"
    )

    command = add_job("training-table", _build_training_table, "payments", "output")
    command.add_argument("--seed", type=int, default=SEED)

    candidate_names = [candidate.name for candidate in STANDARD_CANDIDATES]
    command = add_job("train", _train, "payments", "output")
    command.add_argument(
        "--labels", help="a Parquet table of known labels, in place of the proxy"
    )
    command.add_argument(
        "--candidates", nargs="+", choices=candidate_names, default=candidate_names
    )
    command.add_argument(
        "--split-by", choices=[PAYMENT_ID, CUSTOMER], default=PAYMENT_ID
    )
    command.add_argument("--seed", type=int, default=SEED)

    command = add_job("train-features", _train_features, "features", "output")
    command.add_argument("--label", default=LABEL)
    command.add_argument("--ids", nargs="+", default=[PAYMENT_ID, CUSTOMER])
    command.add_argument(
        "--candidates", nargs="+", choices=candidate_names, default=candidate_names
    )
    command.add_argument("--seed", type=int, default=SEED)

    add_job("label", _label, "payments", "segments", "output")
    add_job("backtest", _backtest, "payments", "labels", "registry", "output")
    add_job("score-calls", _score_calls, "calls", "registry", "output")
    add_job("score-files", _score_files, "partner_folder", "registry", "output")
    add_job("score-history", _score_history, "payments", "registry", "output")

    command = add_job(
        "score-stream", _score_stream, "source", "registry", "sink", "progress"
    )
    command.add_argument(
        "--interval", help="keep running at this pace, such as '1 minute'"
    )
    command.add_argument("--files-per-batch", type=int)

    command = add_job("query", _query)
    query_names = sorted(named_queries())
    command.add_argument(
        "name", choices=query_names, metavar="name", help="%(choices)s"
    )
    command.add_argument("data_dir")
    command.add_argument("--save", help="write the result to this new Parquet folder")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("txrisk").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (ValueError, LookupError, OSError) as error:
        raise SystemExit(f"txrisk: {error}") from error
