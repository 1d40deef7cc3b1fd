"""The command line: one subcommand per recurring job. Exits with 1 if any task failed."""

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.periods import Lookback, month_range
from tallyhouse.jobs import close, ingest, refresh
from tallyhouse.jobs.arrivals import load_new_exports
from tallyhouse.jobs.cycle import run_cycle
from tallyhouse.jobs.reclassify import reclassify
from tallyhouse.jobs.runs import DONE, Run, warn_if_any_rows
from tallyhouse.operators.categories import RuleBook
from tallyhouse.operators.manifest import list_store_folders
from tallyhouse.operators.stores import find_invalid_slots
from tallyhouse.operators.validation import ExportTree
from tallyhouse.plans.catalog import build_catalog
from tallyhouse.plans.context import Context
from tallyhouse.session import build_session
from tallyhouse.settings import Calendar
from tallyhouse.sources.csv_export import CsvExport
from tallyhouse.sources.file_tree import list_files
from tallyhouse.sources.layouts import KINDS, LAYOUTS, Dialect
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import PARTITION_COLUMNS, Warehouse
from tallyhouse.streaming import exports, settlement, wallet

_STREAMING_JOBS = {
    "newest_order_lines": lambda house, data, args: exports.start_order_exports_stream(
        house,
        data.stream("export_files"),
        data.stores,
        args.every,
        _build_dialect(args),
    ),
    "wallet_movements": lambda house, data, args: wallet.start_distinct_movements_stream(
        house, data.stream("wallet_ledger"), args.every
    ),
    "wallet_daily": lambda house, data, args: wallet.start_daily_totals_stream(
        house, data.stream("wallet_ledger"), data.labels, args.every
    ),
    "unwithdrawn_balances": lambda house, data, args: wallet.start_unwithdrawn_balances_stream(
        house, data.stream("wallet_ledger"), args.every
    ),
    "order_states": lambda house, data, args: settlement.start_order_states_stream(
        house, data.book_streams(), args.every
    ),
    "monthly_journal": lambda house, data, args: settlement.start_monthly_journal_stream(
        house, data.book_streams(), data.stores, args.months, args.every
    ),
}


def main(arguments: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(arguments)
    if args.job is _follow and args.table == "monthly_journal" and not args.months:
        parser.error("following monthly_journal needs --months")
    if args.job is _ingest and args.store and args.mode == ingest.WriteMode.REPLACE:
        parser.error(
            "--store with --mode replace would drop the rows of all other stores"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    run = args.job(build_session(), args)
    if run is None:
        return 0
    for task, status, seconds, detail in run.outcomes:
        print(f"{task:20} {status:8} {seconds:7.1f} s  {detail}".rstrip())
    return int(any(outcome.status != DONE for outcome in run.outcomes))


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Start the source tables from typed history in the input folder."""
    for layout in LAYOUTS:
        history = spark.read.parquet(f"{args.inputs}/{layout.table}.parquet")
        ingest.adopt_table(Warehouse(spark, args.warehouse), history, layout)


def _ingest(spark: SparkSession, args: Namespace) -> Run:
    """Validate and load the exports of all stores, or of those named."""
    tree = _build_export_tree(spark, args, args.store)
    remote_files = (
        Context(spark, args.inputs).read("remote_files") if args.mirror else None
    )
    return ingest.ingest(
        Warehouse(spark, args.warehouse), tree, remote_files, args.mode
    )


def _arrivals(spark: SparkSession, args: Namespace) -> None:
    """Merge the exports that no earlier run has taken, and report what that did per store."""
    report = load_new_exports(
        Warehouse(spark, args.warehouse), _build_export_tree(spark, args)
    )
    _write_or_show(report, args.out)


def _preview(spark: SparkSession, args: Namespace) -> None:
    """Show what merging the exports would delete, add and change, without doing it."""
    books = Warehouse(spark, args.warehouse).books()
    _write_or_show(
        ingest.preview_merge(books, _build_export_tree(spark, args)), args.out
    )


def _paste(spark: SparkSession, args: Namespace) -> None:
    """Append the exports of one kind that staff pasted into spreadsheets, without a key check."""
    house = Warehouse(spark, args.warehouse)
    data = Context(spark, args.inputs)
    layout = LAYOUTS[KINDS.index(args.kind)].in_dialect(_build_dialect(args))
    ingest.append_sheets(house, data.read("sheet_rows"), layout, data.stores)


def _close(spark: SparkSession, args: Namespace) -> Run:
    """Rebuild the order journals, and the journal, report and dashboard of some months."""
    house = Warehouse(spark, args.warehouse)
    data = Context(spark, args.inputs)
    extent = close.Extent(
        _filter_stores(data.stores, args.store) if args.store else None, args.append
    )
    return close.close_months(
        house, None, data.stores, data.labels, _build_calendar(args), extent
    )


def _cycle(spark: SparkSession, args: Namespace) -> Run:
    """Merge new exports, then close some months."""
    house = Warehouse(spark, args.warehouse)
    labels = Context(spark, args.inputs).labels
    return run_cycle(
        house, _build_export_tree(spark, args), labels, _build_calendar(args), args.mode
    )


def _refresh(spark: SparkSession, args: Namespace) -> Run:
    """Merge new exports, then rebuild only the orders and store-months that they touch."""
    house = Warehouse(spark, args.warehouse)
    labels = Context(spark, args.inputs).labels
    tree = _build_export_tree(spark, args)
    return refresh.refresh_journals(
        house, tree, labels, _build_calendar(args), args.mode
    )


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current as Parquet files land in the input folder."""
    data = Context(spark, args.inputs, args.files_per_batch)
    _STREAMING_JOBS[args.table](
        Warehouse(spark, args.warehouse), data, args
    ).awaitTermination()


def _reclassify(spark: SparkSession, args: Namespace) -> None:
    """Put new wallet rules before all others in the closed books, and show what moved."""
    house = Warehouse(spark, args.warehouse)
    data = Context(spark, args.inputs)
    work = close.StoredBookkeeping(
        house.books(), data.stores, _build_calendar(args), warehouse=house
    )
    _write_or_show(
        reclassify(house, work, RuleBook.in_order(args.rule)).summary(), args.out
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a table as CSV files, and list them."""
    export = CsvExport(spark, args.to, args.split_by)
    export.publish(
        Warehouse(spark, args.warehouse).table(args.table).read(), args.replace
    )
    for file in (
        export.files().filter("line_count > 0").orderBy("file_path").toLocalIterator()
    ):
        print(f"{export.folder}/{file.file_path}")


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a table's small files as large ones. Stop whatever writes to it first."""
    Warehouse(spark, args.warehouse).table(args.table).compact(args.months)


def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List the data folders that no table uses. Those of a running job are among them."""
    for table in Warehouse(spark, args.warehouse).stored_tables().values():
        for folder in table.superseded_folders():
            print(folder)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over the stored tables."""
    _write_or_show(
        Warehouse(spark, args.warehouse).sql(args.query, dict(args.set)), args.out
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on an input folder."""
    _write_or_show(build_catalog()[args.name](spark, args.inputs), args.out)


def _write_or_show(rows: DataFrame, path: str | None) -> None:
    if path:
        rows.write.parquet(path)
    else:
        rows.show(truncate=False)


def _build_export_tree(
    spark: SparkSession, args: Namespace, only: Sequence[str] = ()
) -> ExportTree:
    """The exports of all stores, or of those named. No other folder of a tree is listed."""
    data = Context(spark, args.inputs)
    warn_if_any_rows(
        find_invalid_slots(data.read("store_config")).select("slot_no"),
        "invalid settings slots",
    )
    stores = _filter_stores(data.stores, only) if only else data.stores
    if args.tree:
        files = list_files(spark, args.tree, below=list_store_folders(stores))
    else:
        files = data.read("export_files")
    return ExportTree(files, stores, args.files_per_folder, _build_dialect(args))


def _filter_stores(stores: DataFrame, folder_ids: Sequence[str]) -> DataFrame:
    return stage(stores.filter(stores["folder_id"].isin(*folder_ids)), "named-stores")


def _build_dialect(args: Namespace) -> Dialect:
    return Dialect(args.marketplace, tuple(args.time_format))


def _build_calendar(args: Namespace) -> Calendar:
    return Calendar(
        args.start_date, args.run_date, args.months, Lookback(step_days=args.step_days)
    )


def _months(text: str) -> tuple[str, ...]:
    first, _, last = text.partition("..")
    try:
        months = month_range(first, last or first)
    except ValueError:
        months = ()
    if not months:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not yyyyMM or an ascending yyyyMM..yyyyMM"
        )
    return months


def _parameter(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _build_parser() -> ArgumentParser:
    shared = (ArgumentParser(add_help=False) for _ in range(7))
    house, inputs, dialect, tree, mode, dates, out = shared
    house.add_argument("--warehouse", required=True, help="folder of the stored tables")
    inputs.add_argument("--inputs", required=True, help="folder of the input tables")
    dialect.add_argument(
        "--marketplace", default=Dialect().marketplace, help="its name in headers"
    )
    dialect.add_argument(
        "--time-format", action="append", default=[], help="such as dd/MM/yyyy"
    )
    tree.add_argument(
        "--tree", help="folder that holds raw/, instead of the export_files table"
    )
    picking = ArgumentParser(add_help=False, parents=[tree])
    picking.add_argument(
        "--files-per-folder", type=int, help="only the newest; by default, all"
    )
    mode.add_argument(
        "--mode",
        choices=list(ingest.WriteMode),
        default=ingest.WriteMode.MERGE,
        help="incremental merges only the files that it has not loaded before",
    )
    dates.add_argument(
        "--months", required=True, type=_months, help="202412 or 202401..202412"
    )
    dates.add_argument("--start-date", required=True, type=date.fromisoformat)
    dates.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    dates.add_argument(
        "--step-days", type=int, help="look back in such steps, not in months"
    )
    out.add_argument(
        "--out", help="write all rows to this new Parquet folder instead of a preview"
    )

    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job, *options: ArgumentParser) -> ArgumentParser:
        name = job.__name__.lstrip("_")
        sub = commands.add_parser(
            name, parents=options, help=job.__doc__, description=job.__doc__
        )
        sub.set_defaults(job=job)
        return sub

    command(_adopt, house, inputs)
    loading = command(_ingest, house, inputs, dialect, picking, mode)
    loading.add_argument(
        "--mirror", action="store_true", help="also plan the mirror sync"
    )
    command(_arrivals, house, inputs, dialect, tree, out).set_defaults(
        files_per_folder=None
    )
    command(_preview, house, inputs, dialect, picking, out)
    command(_paste, house, inputs, dialect).add_argument("kind", choices=KINDS)
    closing = command(_close, house, inputs, dates)
    closing.add_argument(
        "--append", action="store_true", help="keep orders before the start date"
    )
    for scoped in (loading, closing):
        scoped.add_argument(
            "--store", action="append", metavar="FOLDER_ID", help="by default, all"
        )
    command(_cycle, house, inputs, dialect, picking, mode, dates)
    command(_refresh, house, inputs, dialect, picking, mode, dates)
    command(_reclassify, house, inputs, dates, out).add_argument(
        "--rule",
        type=_parameter,
        action="append",
        required=True,
        metavar="PHRASE=LABEL",
    )
    following = command(_follow, house, inputs, dialect)
    following.add_argument("table", choices=list(_STREAMING_JOBS))
    following.add_argument(
        "--every", help="such as '1 minute'; by default, stop when caught up"
    )
    following.add_argument(
        "--files-per-batch", type=int, help="by default, all that have arrived"
    )
    following.add_argument(
        "--months", type=_months, help="report months of the monthly journal"
    )
    publishing = command(_publish, house)
    publishing.add_argument("table", choices=list(PARTITION_COLUMNS), metavar="TABLE")
    publishing.add_argument("--to", required=True, help="folder of the export")
    publishing.add_argument(
        "--replace", action="store_true", help="what earlier runs published"
    )
    publishing.add_argument("--split-by", action="append", default=[], metavar="COLUMN")
    compacting = command(_compact, house)
    compacting.add_argument("table", choices=list(PARTITION_COLUMNS), metavar="TABLE")
    compacting.add_argument(
        "--months", type=_months, help="by default, the whole table"
    )
    command(_superseded, house)
    asking = command(_sql, house, out)
    asking.add_argument("query")
    asking.add_argument(
        "--set", type=_parameter, action="append", default=[], metavar="NAME=VALUE"
    )
    command(_query, inputs, out).add_argument("name", choices=list(build_catalog()))
    return parser
