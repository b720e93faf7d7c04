"""The command line: the warehouse's jobs for a scheduler to call, and any query by name."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from matchyard.plans.build import (
    register_stored_tables,
    build_models,
    build_data_dictionary,
    record_build_report,
)
from matchyard.plans.daily import run_daily
from matchyard.plans.landed_files import (
    register_files,
    read_landing_folder,
    get_rejected_files,
)
from matchyard.plans.loading import load_all, get_rejected_responses
from matchyard.plans.models import MODELS
from matchyard.plans.refresh import ActivityMart
from matchyard.plans.warehouse import Warehouse
from matchyard.quality.data_tests import run_data_tests
from matchyard.runtime import build_session
from matchyard.schemas import RAW_TABLES, RESPONSES_SCHEMA
from matchyard.streaming import ingest, matches
from matchyard.streaming.jobs import read_parquet_stream

Query = Callable[[SparkSession, str], DataFrame]

EXIT_TESTS_FAILED = 3

_QUERY_PACKAGES = ("sources", "plans", "history", "quality", "analytics", "learning")
_MAX_DISPLAY_ROWS = 50
_BATCH_BYTES = 1 << 30
_STREAMING_JOBS = {
    job.name: job
    for job in (
        matches.LatestMatches,
        matches.TeamMatchResults,
        matches.TournamentCounts,
        matches.StatusChanges,
        matches.DistinctVersions,
        ingest.LeagueWindows,
        ingest.LoadRuns,
    )
}


def discover_queries() -> dict[str, Query]:
    """The queries of all packages."""
    modules = [
        importlib.import_module(f"matchyard.{name}.queries") for name in _QUERY_PACKAGES
    ]
    return get_module_queries(*modules)


def get_module_queries(*modules: ModuleType) -> dict[str, Query]:
    """The public functions that some `queries` modules define."""
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.name, args.history)


def _read_responses(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    if args.json:
        return register_files(
            warehouse, read_landing_folder(warehouse.spark, args.responses)
        )
    return warehouse.spark.read.schema(RESPONSES_SCHEMA).parquet(
        args.responses, recursiveFileLookup=True
    )


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=60)


def _daily(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load new responses, rebuild the models and run their tests."""
    warehouse = _open_warehouse(spark, args)
    run = run_daily(warehouse, _read_responses(warehouse, args), args.select)
    _show(run.summary)
    return 0 if run.passed else EXIT_TESTS_FAILED


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append new responses to the raw tables."""
    warehouse = _open_warehouse(spark, args)
    for name, load in load_all(
        warehouse, _read_responses(warehouse, args), args.table
    ).items():
        print(f"{name}: {load.rows} rows loaded, {load.rejected} responses rejected")


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load responses as a stream, which looks only at files that it has not seen."""
    warehouse = _open_warehouse(spark, args)
    if args.json:
        job = ingest.FolderLoadJob(warehouse, args.responses)
        stream = job.source(args.batch_bytes)
    else:
        job = ingest.RawLoad(warehouse)
        stream = read_parquet_stream(
            spark, args.responses, RESPONSES_SCHEMA, args.batch_bytes
        )
    job.start(stream, args.every).awaitTermination()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a table that is fed from the raw tables up to date, or keep it so."""
    job = _STREAMING_JOBS[args.table](_open_warehouse(spark, args))
    job.start(every=args.every, max_batch_bytes=args.batch_bytes).awaitTermination()
    _show(job.read())


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build models, with those that they depend on."""
    warehouse = _open_warehouse(spark, args)
    _show(record_build_report(warehouse, build_models(warehouse, args.select)))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the tournament activity mart up to date from the new loads alone."""
    ActivityMart(_open_warehouse(spark, args)).refresh()


def _describe(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the columns of built models, with their types, tests and descriptions."""
    warehouse = _open_warehouse(spark, args)
    built = register_stored_tables(warehouse)
    columns = build_data_dictionary(warehouse, args.select or built)
    columns.show(columns.count(), truncate=False)


def _test(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the data tests of models that have been built."""
    warehouse = _open_warehouse(spark, args)
    built = register_stored_tables(warehouse)
    verdict = run_data_tests(warehouse, args.select or built)
    _show(verdict.report)
    return 0 if verdict.passed else EXIT_TESTS_FAILED


def _rejected(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the latest rejected responses and the refused files, with the reasons."""
    warehouse = _open_warehouse(spark, args)
    _show(get_rejected_responses(warehouse).orderBy("response_id", ascending=False))
    _show(get_rejected_files(warehouse))


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of replaced table versions, for a retention job to clear."""
    for folder in _open_warehouse(spark, args).superseded(args.keep):
        print(folder.path)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query over a data folder."""
    result = discover_queries()[args.query](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _build_parser() -> argparse.ArgumentParser:
    shared = [argparse.ArgumentParser(add_help=False) for _ in range(4)]
    warehouse, responses, models, interval = shared
    warehouse.add_argument("warehouse", help="the root folder of the warehouse")
    warehouse.add_argument(
        "--name", default="matchyard", help="the prefix of its schemas"
    )
    warehouse.add_argument(
        "--history", help="a data folder whose raw tables a new one starts from"
    )
    responses.add_argument(
        "responses", help="the folder of landed responses, as Parquet"
    )
    responses.add_argument(
        "--json", action="store_true", help="they are a JSON file each"
    )
    models.add_argument(
        "--select", nargs="+", choices=MODELS, metavar="MODEL", help="default: all"
    )
    interval.add_argument(
        "--every", help="such as '5 minutes'; default: stop when up to date"
    )
    interval.add_argument(
        "--batch-bytes",
        type=int,
        default=_BATCH_BYTES,
        help="the most input per micro-batch",
    )

    parser = argparse.ArgumentParser(prog="matchyard", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), parents=parents, help=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    command(_daily, warehouse, responses, models)
    command(_load, warehouse, responses).add_argument(
        "--table",
        nargs="+",
        choices=RAW_TABLES,
        default=list(RAW_TABLES),
        help="default: all",
    )
    command(_follow, warehouse, responses, interval)
    command(_stream, warehouse, interval).add_argument("table", choices=_STREAMING_JOBS)
    command(_build, warehouse, models)
    command(_refresh, warehouse)
    command(_describe, warehouse, models)
    command(_test, warehouse, models)
    command(_rejected, warehouse)
    superseded = command(_superseded, warehouse)
    superseded.add_argument(
        "--keep", type=int, default=10, help="versions per table to keep"
    )
    query = command(_query)
    queries = discover_queries()
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {q.__doc__.splitlines()[0]}" for name, q in queries.items()
    )
    query.add_argument(
        "query", choices=queries, metavar="query", help="one of those below"
    )
    query.add_argument("data_dir", help="a folder with a <table>.parquet per table")
    query.add_argument(
        "--output", help="a new folder for the result; default: show its first rows"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is `TESTS_FAILED` if it ran, but a data test failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("matchyard").setLevel(logging.INFO)
    return args.run(SparkSession.getActiveSession() or build_session(), args) or 0
