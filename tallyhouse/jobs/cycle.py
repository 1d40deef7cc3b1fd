"""The end-to-end scheduled job, from ingesting new export files to writing the dashboard."""

from dataclasses import replace

from tallyhouse.jobs.close import Extent, run_close_tasks
from tallyhouse.jobs.ingest import WriteMode, finalize_load, build_load_tasks
from tallyhouse.jobs.runs import Run
from tallyhouse.operators.categories import RuleBook
from tallyhouse.operators.validation import ExportTree
from tallyhouse.settings import Calendar
from tallyhouse.sources.warehouse import Warehouse


def run_cycle(
    warehouse: Warehouse,
    tree: ExportTree,
    labels: RuleBook,
    calendar: Calendar,
    mode: WriteMode | str = WriteMode.MERGE,
    extent: Extent = Extent(),
) -> Run:
    """Merge the exports into the source tables, then close the calendar's report months.

    Each table tracks the files it has merged, so a restart never merges a file twice. The close
    runs only if all three merges succeed.
    """
    run = Run(warehouse, "cycle")
    tree = replace(tree, stores=extent.narrow(tree.stores))
    load_tasks = build_load_tasks(warehouse, tree, WriteMode(mode))
    run.perform(load_tasks)
    run_close_tasks(run, None, tree.stores, labels, calendar, load_tasks, extent)
    return finalize_load(run, mode)
