"""Command-line interface for running jobs on a download folder and querying the warehouse."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook import plans
from quarterbook.errors import (
    ConstraintError,
    InvalidArgumentError,
    MissingInputError,
    QuarterbookError,
)
from quarterbook.jobs import intake, refresh, stages
from quarterbook.operators import lookup, reports, search
from quarterbook.operators.ledger import EXPENSE_KEYWORDS
from quarterbook.schemas import ACTIVE, CANCELLED, EXPENSES, PROVIDERS, UNKNOWN
from quarterbook.session import build_session
from quarterbook.sources.downloads import (
    scan_archives,
    scan_registry_files,
    stream_archives,
)
from quarterbook.sources.filesystem import Folder
from quarterbook.sources.store import Snapshot, TableStore
from quarterbook.streaming import archive_intake

MAX_DISPLAY_ROWS = 100

REPORTS: dict[str, Callable[[Snapshot], DataFrame]] = {
    "growth": lambda snapshot: reports.get_top_providers_by_growth(
        snapshot.read(EXPENSES)
    ),
    "states": lambda snapshot: reports.get_top_states_by_expenses(
        snapshot.read(EXPENSES), snapshot.read(PROVIDERS)
    ),
    "above-mean": lambda snapshot: reports.count_providers_above_mean(
        snapshot.read(EXPENSES)
    ),
    "dashboard": lambda snapshot: reports.dashboard(
        snapshot.read(EXPENSES), snapshot.read(PROVIDERS)
    ),
    "counts": refresh.warehouse_figures,
}

_ARGUMENT_HELP = {
    "downloads": "folder with the ZIP archives and registry files",
    "earlier": "output folder of an earlier run",
    "out": "new folder for this run's files and reports",
    "warehouse": "folder of the warehouse",
    "store": "folder of a table store, such as the warehouse",
    "tax_id": "the provider's tax id, with or without punctuation",
    "data_dir": "folder with one <table>.parquet per input table",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. On a ``QuarterbookError``, print its message and return exit code 1."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quarterbook").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        for path in filter(None, (args.out, args.save)):
            if Folder(spark, path).has_files():
                raise InvalidArgumentError(
                    f"{path} is in use, and nothing is ever overwritten."
                )
        result_df = args.run(spark, args)
    except QuarterbookError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if result_df is not None and args.save:
        result_df.write.parquet(args.save)
    elif result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def get_predefined_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in ``quarterbook.plans``, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module_info.ispkg:
            module = importlib.import_module(f"{module_info.name}.queries")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    queries[name] = function
    return queries


def _batch(spark: SparkSession, args: Namespace) -> None:
    """Run all three batch stages."""
    stages.run_all_stages(*_downloads(spark, args), args.out, args.keywords)


def _totals(spark: SparkSession, args: Namespace) -> None:
    """Run only the first stage, which aggregates archives into quarterly totals."""
    stages.run_totals(scan_archives(spark, args.downloads), args.out, args.keywords)


def _consolidate(spark: SparkSession, args: Namespace) -> None:
    """Run only the second stage, using a previous run's quarterly totals."""
    totals_df = stages.read_totals(spark, args.earlier)
    stages.run_consolidation(totals_df, _load_registry(spark, args), args.out)


def _summarize(spark: SparkSession, args: Namespace) -> None:
    """Run only the third stage, using a previous run's consolidated expenses."""
    consolidated_df = stages.read_consolidated(spark, args.earlier)
    stages.run_summary(consolidated_df, _load_registry(spark, args), args.out)


def _import(spark: SparkSession, args: Namespace) -> None:
    """Publish a previous run's stage files to the warehouse."""
    registry_files_df = scan_registry_files(spark, args.downloads)
    inputs = refresh.ImportInputs.from_stage_files(registry_files_df, args.earlier)
    _report_publish_result(
        refresh.import_warehouse(TableStore(spark, args.warehouse), inputs)
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the batch stages and publish their result to the warehouse."""
    store = TableStore(spark, args.warehouse)
    downloads = _downloads(spark, args)
    _report_publish_result(
        refresh.refresh_warehouse(store, *downloads, args.out, args.keywords)
    )


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally ingest ledger rows from archives added since the last run."""
    store = TableStore(spark, args.store)
    archive_intake.ingest_archive_batch(stream_archives(spark, args.downloads), store)
    return store.snapshot().read(archive_intake.SEEN_ARCHIVES)


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List segment folders not referenced by a store's latest versions. Nothing is deleted."""
    for path in TableStore(spark, args.store).unused_segments(args.keep):
        print(path)


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a summary report on the warehouse."""
    return REPORTS[args.name](_load_published_snapshot(spark, args))


def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a page of providers, optionally filtered by text and status."""
    providers_df = _load_published_snapshot(spark, args).read(PROVIDERS)
    matches_df = search.search_providers(providers_df, args.text, args.status)
    page_df = search.paginate_providers(
        matches_df, args.page, args.page_size, args.collation
    )
    return page_df.withColumn("total_matches", F.lit(matches_df.count()))


def _provider(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show one provider's record."""
    provider_df = lookup.get_provider_detail(
        _load_published_snapshot(spark, args).read(PROVIDERS), args.tax_id
    )
    if provider_df.isEmpty():
        raise MissingInputError(f"No provider has the tax id {args.tax_id}.")
    return provider_df


def _history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show one provider's expenses in chronological order."""
    return lookup.get_provider_history(
        _load_published_snapshot(spark, args).read(EXPENSES), args.tax_id
    )


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a folder of Parquet tables."""
    return get_predefined_queries()[args.name](spark, args.data_dir)


def _downloads(spark: SparkSession, args: Namespace) -> tuple[DataFrame, DataFrame]:
    return scan_archives(spark, args.downloads), scan_registry_files(
        spark, args.downloads
    )


def _load_registry(spark: SparkSession, args: Namespace) -> DataFrame:
    return intake.read_registry(scan_registry_files(spark, args.downloads), args.out)


def _load_published_snapshot(spark: SparkSession, args: Namespace) -> Snapshot:
    snapshot = TableStore(spark, args.warehouse).snapshot()
    if not snapshot.version:
        raise MissingInputError(f"Nothing has been published to {args.warehouse}.")
    return snapshot


def _report_publish_result(result: refresh.ImportResult) -> None:
    print(json.dumps(asdict(result)))
    if not result.published:
        raise ConstraintError(
            f"Nothing was published, because of {', '.join(result.violations)}."
        )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quarterbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *arg_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, out=None, save=None)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, help=_ARGUMENT_HELP[arg_name])
        return subparser

    for subparser in (
        add_command("refresh", _refresh, "downloads", "warehouse", "out"),
        add_command("batch", _batch, "downloads", "out"),
        add_command("totals", _totals, "downloads", "out"),
    ):
        subparser.add_argument(
            "--keywords",
            nargs="+",
            default=EXPENSE_KEYWORDS,
            help="words that mark an expense",
        )
    add_command("consolidate", _consolidate, "downloads", "earlier", "out")
    add_command("summarize", _summarize, "downloads", "earlier", "out")
    add_command("import", _import, "downloads", "earlier", "warehouse")
    unused_parser = add_command("unused", _unused, "store")
    unused_parser.add_argument(
        "--keep", type=int, default=2, help="versions that must stay readable"
    )

    ingest_parser = add_command("ingest", _ingest, "downloads", "store")
    report_parser = add_command("report", _report, "warehouse")
    report_parser.add_argument("name", choices=REPORTS)
    search_parser = add_command("search", _search, "warehouse")
    search_parser.add_argument("--text", help="part of a name or tax id")
    search_parser.add_argument("--status", choices=(ACTIVE, CANCELLED, UNKNOWN))
    search_parser.add_argument("--page", type=int, default=1)
    search_parser.add_argument(
        "--page-size", type=int, default=search.DEFAULT_PAGE_SIZE
    )
    search_parser.add_argument(
        "--collation", default="UTF8_BINARY", help="UNICODE sorts Á beside A"
    )
    provider_parser = add_command("provider", _provider, "warehouse", "tax_id")
    history_parser = add_command("history", _history, "warehouse", "tax_id")
    query_parser = add_command("query", _query, "data_dir")
    query_parser.add_argument(
        "name", choices=get_predefined_queries(), metavar="name", help="%(choices)s"
    )
    for subparser in (
        ingest_parser,
        report_parser,
        search_parser,
        provider_parser,
        history_parser,
        query_parser,
    ):
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write all rows there as Parquet"
        )
    return parser
