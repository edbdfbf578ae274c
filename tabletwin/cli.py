"""Make synthetic twins of tables and judge them. Inputs are CSV with a header, or Parquet."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tabletwin import __version__
from tabletwin.jobs.end_to_end import STAGES, EndToEndPipeline
from tabletwin.jobs.evaluate import evaluate
from tabletwin.jobs.release import release
from tabletwin.jobs.retrain import ACCEPTABLE_SCORE, retrain
from tabletwin.jobs.sample import ANY_AMOUNT, sample_from_saved_model
from tabletwin.jobs.train import SYNTHETIC_ROWS, train_and_generate
from tabletwin.jobs.visualize import MAX_PLOTTED_COLUMNS, visualize
from tabletwin.layout import REAL, SEED
from tabletwin.models.adversarial import Training
from tabletwin.models.classifier import Boosting
from tabletwin.operators.pair import TablePair
from tabletwin.plans import streams
from tabletwin.session import start_session
from tabletwin.sources.folders import resolve_output_folder, validate_output_folders
from tabletwin.sources.labelled import ColumnRoles, load_table, load_tables
from tabletwin.sources.outputs import write_reports
from tabletwin.sources.payments import payments_of

logger = logging.getLogger("tabletwin")

_PATH_OPTIONS = {
    "--real": "the real table",
    "--synthetic": "the synthetic table",
    "--model": "the generator's folder",
    "--tables": "the folder of Parquet tables that rows arrive in",
    "--output": "the folder for the results",
}

_STREAMING_JOBS = {
    "ingest": streams.stream_csv_ingest,
    "balance": streams.stream_class_balance,
    "summary": streams.stream_summary_statistics,
    "metrics": streams.stream_model_metrics,
    "drift": streams.stream_shape_drift,
    "scoring": streams.stream_fraud_scoring,
    "orders": streams.stream_sample_requests,
    "refresh": streams.stream_generator_refresh,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code. Unexpected errors propagate with a traceback."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.WARNING if args.quiet else logging.INFO)
    try:
        args.run(start_session(f"tabletwin {args.command}"), args)
    except (FileNotFoundError, ValueError) as error:
        logger.error("%s", error)
        return 1
    return 0


def _train(spark: SparkSession, args: Namespace) -> None:
    """profile the real table, fit and save a generator, and write synthetic rows as CSV"""
    paths = args.real, args.model, args.output, _resolve_report_path(spark, args)
    settings = args.rows, args.seed, _build_adversarial_config(args)
    train_and_generate(spark, *paths, *settings, _build_roles(args))


def _retrain(spark: SparkSession, args: Namespace) -> None:
    """train the adversarial generator until its quality is good enough, and save the best"""
    validate_output_folders(spark, [args.model], kept=[args.real])
    real_df = load_table(
        spark, args.real, REAL, ColumnRoles(ignored=tuple(args.ignore))
    )
    attempts = retrain(payments_of(real_df), args.model, args.target)
    write_reports(_resolve_report_path(spark, args), attempts=attempts)


def _sample(spark: SparkSession, args: Namespace) -> None:
    """write more rows from a saved generator"""
    paths = (args.model, args.output)
    amount_range = (args.min_amount, args.max_amount)
    sample_from_saved_model(
        spark, *paths, args.rows, args.label, amount_range, args.seed
    )


def _evaluate(spark: SparkSession, args: Namespace) -> None:
    """score the quality of synthetic rows and their use for training, and give a verdict"""
    paths = args.real, args.synthetic, _resolve_report_path(spark, args)
    evaluate(spark, *paths, Boosting(n_trees=args.trees), _build_roles(args))


def _visualize(spark: SparkSession, args: Namespace) -> None:
    """compare the leading columns' distributions, the classes and summary statistics"""
    paths = args.real, args.synthetic, args.output
    visualize(spark, *paths, _build_roles(args), args.columns)


def _release(spark: SparkSession, args: Namespace) -> None:
    """publish the synthetic rows that are valid and close to no real payment"""
    output_paths = f"{args.output}/released", f"{args.output}/held_back"
    validate_output_folders(spark, output_paths, kept=[args.real, args.synthetic])
    roles = ColumnRoles(ignored=tuple(args.ignore))
    tables = load_tables(spark, args.real, args.synthetic, roles)
    verdicts_df = release(TablePair(*map(payments_of, tables)), *output_paths)
    write_reports(args.output, verdicts=verdicts_df.groupBy("verdict").count())


def _run(spark: SparkSession, args: Namespace) -> None:
    """train, evaluate and visualize in order, keeping the stages that are already finished"""
    settings = (
        args.rows,
        args.seed,
        _build_adversarial_config(args),
        Boosting(n_trees=args.trees),
    )
    pipeline = EndToEndPipeline(
        spark, args.real, args.output, *settings, _build_roles(args)
    )
    if args.stage:
        pipeline.run_stage(args.stage)
    else:
        write_reports(args.output, summary=pipeline.run())


def _stream(spark: SparkSession, args: Namespace) -> None:
    """bring a streaming job up to date, resuming it if its output folder has been used before"""
    _STREAMING_JOBS[args.job](spark, args.tables, folder=args.output)


def _resolve_report_path(spark: SparkSession, args: Namespace) -> str:
    return resolve_output_folder(spark, args.reports, "reports")


def _build_roles(args: Namespace) -> ColumnRoles:
    return ColumnRoles(args.target, args.positive, tuple(args.ignore))


def _build_adversarial_config(args: Namespace) -> Training | None:
    if args.method == "copula":
        return None
    hyperparams = args.epochs, args.batch_size, args.embedding
    return Training(*hyperparams, shard_rows=args.shard_rows, seed=args.seed)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tabletwin", description=__doc__)
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, path_flags: Sequence[str]
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for path_flag in path_flags:
            command.add_argument(
                path_flag, required=True, metavar="PATH", help=_PATH_OPTIONS[path_flag]
            )
        command.add_argument(
            "--quiet", action="store_true", help="do not log the reports"
        )
        return command

    train_cmd = add_command("train", _train, ["--real", "--model", "--output"])
    retrain_cmd = add_command("retrain", _retrain, ["--real", "--model"])
    sample_cmd = add_command("sample", _sample, ["--model", "--output"])
    evaluate_cmd = add_command("evaluate", _evaluate, ["--real", "--synthetic"])
    visualize_cmd = add_command(
        "visualize", _visualize, ["--real", "--synthetic", "--output"]
    )
    release_cmd = add_command(
        "release", _release, ["--real", "--synthetic", "--output"]
    )
    run_cmd = add_command("run", _run, ["--real", "--output"])
    add_command("stream", _stream, ["--tables", "--output"]).add_argument(
        "job", choices=_STREAMING_JOBS
    )

    for command in (train_cmd, retrain_cmd, evaluate_cmd):
        command.add_argument(
            "--reports", metavar="PATH", help="the folder for the reports"
        )
    for command in (train_cmd, sample_cmd, run_cmd):
        _add_count_argument(command, "--rows", SYNTHETIC_ROWS, "rows to generate")
        command.add_argument("--seed", type=int, default=SEED)
    for command in (train_cmd, run_cmd):
        command.add_argument(
            "--method", choices=["copula", "adversarial"], default="copula"
        )
        _add_count_argument(
            command, "--epochs", Training.epochs, "epochs of adversarial training"
        )
        _add_count_argument(
            command, "--batch-size", Training.batch_size, "rows per training step"
        )
        _add_count_argument(
            command, "--embedding", Training.embedding_dim, "random inputs per row"
        )
        _add_count_argument(
            command, "--shard-rows", Training.shard_rows, "rows that one task trains on"
        )
    for command in (train_cmd, evaluate_cmd, visualize_cmd, run_cmd):
        command.add_argument(
            "--target", metavar="COLUMN", help="the class column (default Class)"
        )
        command.add_argument(
            "--positive", metavar="VALUE", help="the class to find (default 1)"
        )
    for command in (
        train_cmd,
        retrain_cmd,
        evaluate_cmd,
        visualize_cmd,
        release_cmd,
        run_cmd,
    ):
        command.add_argument(
            "--ignore", nargs="+", default=(), metavar="COLUMN", help="left out"
        )
    for command in (evaluate_cmd, run_cmd):
        _add_count_argument(
            command, "--trees", Boosting.n_trees, "boosted trees per classifier"
        )
    _add_count_argument(
        visualize_cmd, "--columns", MAX_PLOTTED_COLUMNS, "columns to plot"
    )
    retrain_cmd.add_argument(
        "--target", type=float, default=ACCEPTABLE_SCORE, help="score to reach"
    )
    sample_cmd.add_argument("--label", help="generate this class only; 1 is fraud")
    for flag, default_bound in zip(("--min-amount", "--max-amount"), ANY_AMOUNT):
        sample_cmd.add_argument(
            flag, type=float, default=default_bound, help="inclusive; needs --label"
        )
    run_cmd.add_argument(
        "--stage", choices=STAGES, help="run only this stage, finished or not"
    )
    return parser


def _add_count_argument(
    command: ArgumentParser, flag: str, default: int, help_text: str
) -> None:
    def count(text: str) -> int:
        if int(text) < 1:
            raise ArgumentTypeError("must be at least 1")
        return int(text)

    command.add_argument(
        flag, type=count, default=default, help=f"{help_text} (default {default})"
    )
