"""Command-line interface for the two CSV jobs, upload ingestion, model rollback and predefined queries."""

import argparse
import inspect
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from starcast.jobs.holdout import Predictor, run_holdout
from starcast.jobs.registry import ModelRegistry
from starcast.jobs.upload_store import UploadStore
from starcast.operators.als import AlsSettings, model_based_cf
from starcast.operators.item_cf import WEIGHTINGS, item_based_cf
from starcast.plans.catalog import QUERIES
from starcast.session import build_session
from starcast.sources.upload_folders import read_uploads
from starcast.sources.versions import publish_table
from starcast.workspace import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{query.summary}")
    else:
        spark = build_session(args.master)
        with scratch_scope(spark):
            args.run(spark, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starcast", description="Predict star ratings with Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit's, or all local cores"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    csv_job = argparse.ArgumentParser(add_help=False)
    csv_job.add_argument(
        "train", help="CSV file or folder with a header, then user, item and rating"
    )
    csv_job.add_argument("test", help="held-out ratings in the same form")
    csv_job.add_argument(
        "output", help="folder for predictions, rejected rows and the report"
    )
    csv_job.add_argument(
        "--single-file", action="store_true", help="write the predictions as one file"
    )
    csv_job.add_argument(
        "--infer-schema", action="store_true", help="read all-numeric ids as numbers"
    )

    defaults = AlsSettings()
    model_based = subparsers.add_parser(
        "model-based", parents=[csv_job], help="predict by matrix factorization"
    )
    model_based.add_argument("--rank", type=int, default=defaults.rank)
    model_based.add_argument("--max-iter", type=int, default=defaults.max_iter)
    model_based.add_argument("--reg-param", type=float, default=defaults.reg_param)
    model_based.add_argument("--seed", type=int, default=defaults.seed)
    model_based.set_defaults(run=_run_model_based)

    item_based = subparsers.add_parser(
        "item-based", parents=[csv_job], help="predict from item neighbourhoods"
    )
    item_based.add_argument(
        "--weighting", choices=WEIGHTINGS, default="pearson_rounded"
    )
    item_based.add_argument(
        "--use-observed",
        action="store_true",
        help="answer a rated pair with its rating",
    )
    item_based.set_defaults(run=_run_item_based)

    ingest = subparsers.add_parser(
        "ingest", help="load the CSV files of a folder that are not loaded yet"
    )
    ingest.add_argument("uploads", help="folder of CSV files")
    ingest.add_argument("output", help="folder of the ratings table and the quarantine")
    ingest.add_argument(
        "--skip-copies",
        action="store_true",
        help="recognize files by content, not by path",
    )
    ingest.set_defaults(run=_run_ingest)

    rollback = subparsers.add_parser(
        "rollback", help="serve the previously served model again"
    )
    rollback.add_argument("registry", help="output folder of retrain_and_publish")
    rollback.set_defaults(run=_run_rollback)

    query = subparsers.add_parser(
        "query", help="run a ready-made query and show its first rows"
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument("data_dir", help="folder of the input tables")
    query.add_argument("--output", help="folder in which to keep the result")
    query.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the ready-made queries")
    return parser


def _run_holdout_command(
    spark: SparkSession, args: argparse.Namespace, predictor: Predictor
) -> None:
    result = run_holdout(
        spark,
        args.train,
        args.test,
        args.output,
        predictor,
        args.single_file,
        infer_schema=args.infer_schema,
    )
    print(result.summary())


def _run_model_based(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = AlsSettings(args.rank, args.max_iter, args.reg_param, args.seed)
    _run_holdout_command(spark, args, partial(model_based_cf, settings=settings))


def _run_item_based(spark: SparkSession, args: argparse.Namespace) -> None:
    _run_holdout_command(
        spark,
        args,
        partial(
            item_based_cf, weighting=args.weighting, use_observed=args.use_observed
        ),
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    store = UploadStore(spark, args.output, args.skip_copies)
    store.load(read_uploads(spark, args.uploads))
    print(
        f"ratings: {store.ratings().count()}\nquarantined lines: {store.quarantine().count()}"
    )


def _run_rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    print(f"serving model {ModelRegistry(spark, args.registry).roll_back()}")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query_fn = QUERIES[args.name].run
    if "output" in inspect.signature(query_fn).parameters:
        result_df = query_fn(spark, args.data_dir, output=args.output)
    elif args.output:
        result_df = publish_table(query_fn(spark, args.data_dir), args.output)
    else:
        result_df = query_fn(spark, args.data_dir)
    result_df.show(truncate=40)
