"""The command line. Run ``python -m rentlens --help`` for the commands."""

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from fractions import Fraction
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from rentlens import plans
from rentlens.errors import InvalidInput, RentLensError
from rentlens.jobs import final_model, requests, study
from rentlens.jobs import listings as listing_jobs
from rentlens.jobs.results import own_results, results_table
from rentlens.models import explanation
from rentlens.models.averaged import AveragedModel
from rentlens.operators import budgets
from rentlens.operators.estimates import score_listings
from rentlens.session import start_session
from rentlens.sources.feed import read_feed_files
from rentlens.sources.store import Store
from rentlens.sources.tables import read_table, require_path
from rentlens.streaming import listings as listing_stream
from rentlens.streaming import monitor, runner, selection
from rentlens.streaming import requests as request_stream

_MAX_DISPLAY_ROWS = 50

# These tables are read through the function that merges their parts.
_UPSERTED_TABLES = {
    "results": results_table,
    "streamed_listings": listing_stream.clean_table,
    "daily_errors": monitor.daily_table,
    "chosen_models": selection.choices_table,
}

_SHARED_ARGUMENTS = {
    "files": {"help": "CSV file, folder or glob pattern"},
    "requests": {"help": "estimate requests in Parquet"},
    "--store": {"required": True, "help": "folder for tables, models and reports"},
    "--model": {
        "metavar": "MODEL_KEY",
        "help": "a saved model other than the final one",
    },
    "--output": {
        "help": "new Parquet folder for the result; without it the first rows are shown"
    },
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions that the modules of ``rentlens.plans`` list in ``__all__``."""
    modules = [
        import_module(found.name)
        for found in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: getattr(m, name) for m in modules for name in getattr(m, "__all__", [])
    }


def _read_parquet(spark: SparkSession, path: str, what: str) -> DataFrame:
    return spark.read.parquet(require_path(spark, path, what))


def _read_requests(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _read_parquet(spark, args.requests, "the requests").dropDuplicates(
        ["request_id"]
    )


def _get_current_study(spark: SparkSession, args: argparse.Namespace) -> Store:
    return study.current_study(Store(spark, args.store))


def _load_model(spark: SparkSession, args: argparse.Namespace) -> AveragedModel:
    store = _get_current_study(spark, args)
    return (
        AveragedModel.load(store, args.model)
        if args.model
        else final_model.load_final(store)
    )


def _write_or_show(rows: DataFrame, output: str | None = None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(_MAX_DISPLAY_ROWS, truncate=60)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load listing CSV files into the store, and quarantine malformed lines."""
    parsed = listing_jobs.ingest_feed(
        Store(spark, args.store), read_feed_files(spark, args.files)
    )
    _write_or_show(parsed.groupBy("status").count())


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge listing CSV files into the stored clean listings."""
    store = Store(spark, args.store)
    if args.listings:
        listing_jobs.init_clean_table(
            store, _read_parquet(spark, args.listings, "the listings")
        )
    outcomes = listing_jobs.merge_feed(store, read_feed_files(spark, args.files))
    _write_or_show(outcomes.groupBy("outcome").count())


def run_study(spark: SparkSession, args: argparse.Namespace) -> None:
    """Explore the listings, train all models, and promote the best."""
    root = Store(spark, args.store)
    if args.listings:
        listings = _read_parquet(spark, args.listings, "the listings")
    else:
        listings = root.table(args.table).read()
    store = study.run_study(root, listings, args.only, args.tuning, args.choice)
    if results_table(store).exists():
        _write_or_show(own_results(store).orderBy("row_position"))
    print(f"The study is stored in {store.folder.path}")


def estimate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate and price requests with the final model, and store the answers."""
    asked = _read_parquet(spark, args.requests, "the requests")
    answers = requests.estimate_requests(_get_current_study(spark, args), asked)
    _write_or_show(answers.groupBy("status").count())


def what_if(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show how the final model's estimate of each request moves when one detail changes."""
    estimator = requests.Estimator(_get_current_study(spark, args))
    _write_or_show(estimator.what_if(_read_requests(spark, args)), args.output)


def compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare the final model's estimates of pairs of requests."""
    estimator = requests.Estimator(_get_current_study(spark, args))
    pairs = _read_parquet(spark, args.pairs, "the pairs")
    _write_or_show(estimator.compare(pairs, _read_requests(spark, args)), args.output)


def afford(spark: SparkSession, args: argparse.Namespace) -> None:
    """Weigh each session's latest estimate, or a typed-in rent, against the household's income."""
    estimator = requests.Estimator(_get_current_study(spark, args))
    checks = _read_parquet(spark, args.checks, "the budget checks")
    rents = estimator.budget_rents(checks, _read_requests(spark, args))
    _write_or_show(budgets.affordability(rents, args.guideline), args.output)


def grid(spark: SparkSession, args: argparse.Namespace) -> None:
    """Price a typical home for every city, bedroom count and size with the final model."""
    _write_or_show(
        requests.Estimator(_get_current_study(spark, args)).price_grid(), args.output
    )


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Price a table of raw listings with the final model, or with another saved one."""
    model = _load_model(spark, args)
    _write_or_show(
        score_listings(_read_parquet(spark, args.listings, "the listings"), model),
        args.output,
    )


def features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the features that weigh most in the final model, or in another saved one."""
    _write_or_show(explanation.leading_features(spark, _load_model(spark, args)))


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Consume the Parquet files that arrive in a folder, continuing where the last run stopped."""
    rows = runner.read_stream(spark, args.table, args.inbox, args.files_per_batch)
    store = Store(spark, args.store)
    if args.table == "listings":
        running = listing_stream.start(rows, store, args.every)
    elif args.table == "estimate_requests":
        running = request_stream.start(rows, study.current_study(store), args.every)
    elif args.table == "archived_predictions":
        running = monitor.start(rows, store, args.every)
    elif args.data:
        static = [
            read_table(spark, args.data, name) for name in ("model_registry", "studies")
        ]
        running = selection.start(rows, store, *static, args.every)
    else:
        raise InvalidInput(
            "Give --data, the folder with the tables model_registry and studies."
        )
    running.awaitTermination()


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the latest version of one of the current study's reports."""
    _write_or_show(_get_current_study(spark, args).read_report(args.name))


def table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or export a stored table of the current study, or else of the store itself."""
    opened = _UPSERTED_TABLES.get(args.name, lambda store: store.table(args.name))
    stored = opened(_get_current_study(spark, args))
    if not stored.exists():
        stored = opened(Store(spark, args.store))
    _write_or_show(stored.read(), args.output)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of Parquet tables."""
    known = get_named_queries()
    if args.name not in known:
        raise InvalidInput(
            f"There is no query '{args.name}'. The command 'queries' lists them."
        )
    _write_or_show(known[args.name](spark, args.data), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rentlens", description="Rent valuation on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run: Callable, *shared: str, name: str | None = None) -> Callable:
        added = commands.add_parser(
            name or run.__name__, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for argument in shared:
            added.add_argument(argument, **_SHARED_ARGUMENTS[argument])
        return added.add_argument

    command(ingest, "files", "--store")

    option = command(merge, "files", "--store")
    option(
        "--listings",
        help="raw listings in Parquet to start the clean table from, if it is new",
    )

    option = command(run_study, "--store", name="study")
    option(
        "--listings",
        help="raw listings in Parquet; without it a table of the store is read",
    )
    stored = [listing_jobs.RAW_LISTINGS, listing_jobs.CLEAN_LISTINGS]
    option(
        "--table",
        choices=stored,
        default=stored[0],
        help="the table of 'ingest' or of 'merge'",
    )
    option(
        "--only",
        nargs="+",
        metavar="STAGE",
        help="resume the current study with these stages",
    )
    option(
        "--tuning",
        action="store_true",
        help="also search for settings, which takes far longer",
    )
    option(
        "--choice",
        metavar="MODEL_KEY",
        help="promote this model in place of the rule's pick",
    )

    command(estimate, "requests", "--store")
    command(what_if, "requests", "--store", "--output", name="what-if")
    command(grid, "--store", "--output")
    command(features, "--store", "--model")

    option = command(compare, "requests", "--store", "--output")
    option("pairs", help="pairs of request ids in Parquet")

    option = command(afford, "requests", "--store", "--output")
    option("checks", help="budget checks in Parquet")
    option(
        "--guideline",
        type=Fraction,
        default=budgets.GUIDELINE,
        help="share for housing",
    )

    option = command(score, "--store", "--model", "--output")
    option("listings", help="listings in Parquet; they need no rent")

    option = command(stream, "--store")
    option("table", choices=list(runner.SCHEMAS))
    option("inbox", help="folder in which the files arrive")
    option(
        "--every", metavar="INTERVAL", help="keep running, for example every '1 minute'"
    )
    option("--files-per-batch", type=int)
    option(
        "--data", help="folder with model_registry and studies, for result_submissions"
    )

    option = command(report, "--store")
    option("name", help="for example results, model_comparison or final_model_errors")

    option = command(table, "--store", "--output")
    option("name", help="for example estimates, invalid_requests or malformed_lines")

    option = command(query, "--output")
    option("name")
    option("--data", required=True, help="folder of the Parquet tables")

    commands.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, function in get_named_queries().items():
            print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rentlens").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or start_session(), args)
    except RentLensError as error:
        print(f"rentlens: {error}", file=sys.stderr)
        return 1
    return 0
