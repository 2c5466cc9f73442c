"""The command line: one command per job."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, isnull

from groundtime.functions.paths import reference_month
from groundtime.plans import (
    amend,
    apply,
    correlate,
    export,
    history,
    match_workbooks,
    undo,
)
from groundtime.plans.close import close_month
from groundtime.plans.ingest import Deliveries, Rules, ingest, register_aircraft
from groundtime.plans.snapshot import compact, write_snapshot
from groundtime.review.fields import get_column_roles
from groundtime.review.merge import CONTESTED, HELD
from groundtime.review.sheet import EARLIEST, LATEST
from groundtime.review.uploads import (
    list_workbooks,
    read_csv_uploads,
    read_workbook_uploads,
)
from groundtime.runtime.scratch import materialize
from groundtime.runtime.session import build_session
from groundtime.schemas import SCHEMAS
from groundtime.sources.dropzone import DEFAULT_ZONE, RunWindow
from groundtime.sources.store import Store
from groundtime.sources.tables import read_source
from groundtime.streaming.ingest import get_delivery_status, watch_folder
from groundtime.streaming.runner import DAILY_INTERVAL

# The exit status of a job that did what it could but set something aside.
EXIT_CODE_REJECTS = 3

_QUERY_MODULES = {
    "sources": ("queries",),
    "feeds": ("queries",),
    "review": ("audit", "sheet"),
    "plans": (
        "amend",
        "apply",
        "close",
        "correlate",
        "export",
        "history",
        "ingest",
        "match_workbooks",
    ),
    "streaming": ("ingest", "maintain"),
    "reports": ("deliveries", "downtime", "integrity", "reliability", "timeline"),
    "models": ("narratives", "predictions"),
}
_SHEET_FORMATS = ("xlsx", "csv", "parquet")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the job modules that take ``(spark, data_dir)``, by name."""
    modules = (
        import_module(f"groundtime.{package}.{name}")
        for package, own in _QUERY_MODULES.items()
        for name in own
    )
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(query).parameters)[:2] == ["spark", "data_dir"]
    }


def _open_store(spark: SparkSession, args: Namespace) -> Store:
    return Store(spark, args.store, args.seed)


def _build_rules(args: Namespace) -> Rules:
    return Rules(
        RunWindow(args.since, args.run_date, args.prefix.upper()),
        skip_seen=args.skip_seen,
    )


def _interruptions(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_source(
        spark,
        "interruptions",
        args.interruptions,
        dict(pair.split("=", 1) for pair in args.option),
    )


def _read_deliveries(spark: SparkSession, args: Namespace) -> Deliveries:
    if args.workbooks and args.month_folders:
        return Deliveries.from_month_folders(
            _open_store(spark, args), args.workbooks, _build_rules(args), args.zone
        )
    if args.workbooks:
        return Deliveries.from_folder(spark, args.workbooks)
    drop_files = spark.read.schema(SCHEMAS["drop_files"]).parquet(
        f"{args.decoded}/drop_files.parquet"
    )
    sheet_rows = spark.read.schema(SCHEMAS["sheet_rows"]).parquet(
        f"{args.decoded}/sheet_rows.parquet"
    )
    return Deliveries.from_tables(drop_files, sheet_rows)


def _read_uploads(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.sheet_format == "xlsx":
        return read_workbook_uploads(spark, args.sheets)
    if args.sheet_format == "csv":
        return read_csv_uploads(spark, args.sheets)
    return read_source(spark, "review_rows", args.sheets)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(50, truncate=40)


def _read_month_rows(spark: SparkSession, args: Namespace) -> DataFrame:
    deliveries = _read_deliveries(spark, args)
    files = None
    if args.month and args.workbooks:
        files = deliveries.files.filter(
            reference_month(col("source_file")) == args.month
        )
    return deliveries.sheet_rows(files)


def _show_receipts(receipts: DataFrame) -> int:
    receipts.orderBy(isnull("error"), *receipts.columns[:2]).show(50, truncate=False)
    return 0 if receipts.filter(isnotnull("error")).isEmpty() else EXIT_CODE_REJECTS


def _correlate(spark: SparkSession, args: Namespace) -> None:
    """Match delivered events to interruptions and pilot reports, and save the matches."""
    inputs = _read_month_rows(spark, args), _interruptions(spark, args)
    correlate.correlate(
        _open_store(spark, args),
        *inputs,
        args.month,
        keep_corrections=args.keep_corrections,
    )


def _export_matches(spark: SparkSession, args: Namespace) -> None:
    """Write the saved matches as an xlsx workbook per feed and month, in place of those written before."""
    match_workbooks.write_match_workbooks(
        _open_store(spark, args), _read_month_rows(spark, args), args.output, args.month
    )


def _import_matches(spark: SparkSession, args: Namespace) -> int:
    """Save the matches of workbooks that were corrected by hand."""
    return _show_receipts(
        match_workbooks.save_match_workbooks(
            _open_store(spark, args), args.folder, args.month
        ).receipts
    )


def _matches(spark: SparkSession, args: Namespace) -> None:
    """Write the saved matches as CSV sheets, or save sheets that were corrected by hand."""
    if args.write:
        correlate.write_match_sheets(_open_store(spark, args), args.write)
    else:
        correlate.save_match_sheets(_open_store(spark, args), args.read)


def _ingest(spark: SparkSession, args: Namespace) -> int:
    """Load delivered events into the store, and retry the files that failed last time."""
    store = _open_store(spark, args)
    run_at = datetime.now()
    if not args.interruptions and not store.has("correlated_months"):
        raise SystemExit("Pass --interruptions, or run correlate first.")
    if args.amend and args.skip_seen:
        raise SystemExit(
            "--amend needs the files that events were loaded from, which --skip-seen passes over."
        )
    related = (
        _interruptions(spark, args)
        if args.interruptions
        else correlate.load_matches(store)
    )
    deliveries = _read_deliveries(spark, args)
    rows = ingest(store, deliveries, related, _build_rules(args), run_at)
    if args.amend:
        files = (
            deliveries.files
            if args.workbooks
            else spark.read.parquet(f"{args.decoded}/drop_files.parquet")
        )
        amend.amend_events(store, rows, files).groupBy(
            "amended_fields", "held_fields"
        ).count().show(truncate=False)
    store.read("run_log").filter(col("run_at") == run_at.isoformat()).orderBy(
        "feed"
    ).show(truncate=False)
    return 0 if store.read("reject_ledger").isEmpty() else EXIT_CODE_REJECTS


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Ingest workbooks as they appear in the drop zone."""
    store = _open_store(spark, args)
    interval = None if args.once else args.every
    options = {
        "archive": args.archive,
        "retry_rejects": args.retry_rejects,
        "month_folders": args.month_folders,
    }
    interruptions = partial(_interruptions, spark, args)
    job = watch_folder(
        store,
        args.workbooks,
        interruptions,
        _build_rules(args),
        interval,
        zone=args.zone,
        **options,
    )
    job.awaitTermination()


def _files(spark: SparkSession, args: Namespace) -> None:
    """Show when each delivered file was taken and what became of it, or that it still waits for its month."""
    _write_or_show(get_delivery_status(_open_store(spark, args)), args.output)


def _register(spark: SparkSession, args: Namespace) -> None:
    """Add aircraft to the fleet register, or correct them."""
    register_aircraft(
        _open_store(spark, args), read_source(spark, "aircraft", args.aircraft)
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the review sheet for a range of reference months."""
    store = _open_store(spark, args)
    tables = store.read
    path = export.build_export_path(args.output)
    if args.sheet_format == "xlsx":
        export.export_workbooks(tables, path, args.first, args.last)
    else:
        export.export_sheet(tables, path, args.first, args.last, args.sheet_format)
    if args.sheet_format != "parquet":
        overlong = materialize(
            export.find_oversized_cells(tables, args.first, args.last)
        )
        if count := overlong.count():
            overlong.write.csv(f"{path}/_overlong_cells", header=True)
            print(
                f"{count} cells are too long for spreadsheet programs; see _overlong_cells.",
                file=sys.stderr,
            )
    print(
        f"To merge edits of this export, pass --exported-version {store.version}.",
        file=sys.stderr,
    )
    print(path)


def _apply(spark: SparkSession, args: Namespace) -> None:
    """Apply edited review sheets to the store."""
    store = _open_store(spark, args)
    uploads = _read_uploads(spark, args)
    if args.one_by_one:
        apply.replay_uploads(store, uploads)
    elif args.batches_of:
        apply.write_change_batches(store, uploads, args.batches_of)
        print(*store.folders["change_batches"])
    else:
        apply.apply_sheet(store, uploads).groupBy("entity", "action").count().orderBy(
            "entity", "action"
        ).show()


def _inbox(spark: SparkSession, args: Namespace) -> int:
    """Apply the new workbooks of a folder one by one, setting damaged ones aside, and show their receipts."""
    return _show_receipts(
        apply.apply_workbooks(
            _open_store(spark, args), *list_workbooks(spark, args.folder)
        )
    )


def _merge(spark: SparkSession, args: Namespace) -> int:
    """Apply only what edited sheets changed in their export, keeping other people's edits."""
    store = _open_store(spark, args)
    exported = Store(spark, args.store, args.seed, args.exported_version)
    sides = store, _read_uploads(spark, args), exported
    outcomes = (
        apply.compute_merged_edits(*sides).outcomes
        if args.preview
        else apply.merge_uploads(*sides)
    )
    outcomes.groupBy("entity", "status").count().orderBy("entity", "status").show()
    return (
        0
        if outcomes.filter(col("status").isin(CONTESTED, HELD)).isEmpty()
        else EXIT_CODE_REJECTS
    )


def _undo(spark: SparkSession, args: Namespace) -> int:
    """Take back one run of applied uploads, keeping what was edited since."""
    job = undo.preview_undo if args.preview else undo.undo_run
    outcomes = job(_open_store(spark, args), args.version, args.seed)
    outcomes.groupBy("entity", "action", "status").count().orderBy(
        "entity", "action", "status"
    ).show(50)
    return (
        0
        if outcomes.filter(
            col("status").isin(undo.OVERTAKEN, undo.PARTLY_UNDONE)
        ).isEmpty()
        else EXIT_CODE_REJECTS
    )


def _fields(spark: SparkSession, args: Namespace) -> None:
    """Show which event fields an upload may write, or choose those that the store calculates."""
    store = _open_store(spark, args)
    if args.calculated is not None:
        apply.set_calculated_fields(store, args.calculated)
    events = store.schema("downtime_events")
    for name, role in get_column_roles(events.names, events).items():
        print(f"{role:<12}{name}")


def _record(spark: SparkSession, args: Namespace) -> None:
    """Add edited review sheets to the events' history. Do this before applying them."""
    history.record_uploads(_open_store(spark, args), _read_uploads(spark, args))


def _as_of(spark: SparkSession, args: Namespace) -> None:
    """Show or copy the events as they stood at an earlier time."""
    _write_or_show(
        history.read_events_as_of(_open_store(spark, args), args.moment), args.output
    )


def _close(spark: SparkSession, args: Namespace) -> None:
    """Correlate, ingest, apply and export, continuing where a stopped close with the same id left off."""
    inputs = (
        _read_deliveries(spark, args),
        _interruptions(spark, args),
        _read_uploads(spark, args),
    )
    months = close_month(
        _open_store(spark, args),
        *inputs,
        _build_rules(args),
        args.output,
        args.close_id,
    )
    months.orderBy(desc("reference_month")).show(36)


def _table(spark: SparkSession, args: Namespace) -> None:
    """Show or copy a table of the store, such as run_log or reject_ledger."""
    rows = Store(spark, args.store, args.seed, args.version).read(args.name)
    _write_or_show(rows.filter(args.where).select(args.columns), args.output)


def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """Copy the store's current records into a folder of tables, to query or to seed a fresh store."""
    write_snapshot(_open_store(spark, args), args.output)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the many writes of the store's large tables, so that reading them stays quick."""
    compact(_open_store(spark, args), args.buckets)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of tables."""
    _write_or_show(discover_queries()[args.name](spark, args.tables), args.output)


def _add_store(command: ArgumentParser) -> None:
    command.add_argument("--store", required=True, help="folder of the event store")
    command.add_argument(
        "--seed", help="folder of <table>.parquet that a new store starts from"
    )


def _add_deliveries(command: ArgumentParser) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--workbooks", help="root folder of the drop zone")
    source.add_argument(
        "--decoded", help="folder with drop_files.parquet and sheet_rows.parquet"
    )


def _add_interruptions(command: ArgumentParser, required: bool = True) -> None:
    otherwise = "" if required else "; without it, the saved matches are used"
    command.add_argument(
        "--interruptions",
        required=required,
        help=f"Parquet path, table or JDBC URL{otherwise}",
    )
    command.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="option for that reader",
    )


def _add_window(command: ArgumentParser) -> None:
    command.add_argument(
        "--since",
        required=True,
        type=date.fromisoformat,
        help="earliest reference month",
    )
    command.add_argument(
        "--run-date", type=date.fromisoformat, help="today unless given"
    )
    command.add_argument(
        "--prefix", default=RunWindow.prefix, help="how the names of wanted files start"
    )
    command.add_argument(
        "--skip-seen",
        action="store_true",
        help="pass over files that loaded in an earlier run",
    )
    command.add_argument(
        "--month-folders",
        action="store_true",
        help="open only the YYYY/MM folders from --since on",
    )
    command.add_argument(
        "--zone",
        default=DEFAULT_ZONE,
        help="with --month-folders: the folder that holds the regions",
    )


def _add_month(command: ArgumentParser) -> None:
    command.add_argument(
        "--month", type=lambda text: date.fromisoformat(f"{text}-01"), metavar="YYYY-MM"
    )
    command.set_defaults(month_folders=False)


def _add_sheets(command: ArgumentParser) -> None:
    command.add_argument(
        "--sheets", required=True, help="an edited review sheet, or a folder of them"
    )
    command.add_argument("--sheet-format", choices=_SHEET_FORMATS, default="xlsx")


def _add_output(command: ArgumentParser) -> None:
    command.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; else the top is shown",
    )


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="groundtime", description="Spark jobs for aircraft out-of-service data."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Callable, *argument_sets: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = run.__name__.lstrip("_").replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for add_arguments in argument_sets:
            add_arguments(command)
        return command

    command = add(
        _correlate, _add_store, _add_deliveries, _add_interruptions, _add_month
    )
    command.add_argument(
        "--keep-corrections",
        action="store_true",
        help="keep what analysts deleted and added",
    )

    command = add(_export_matches, _add_store, _add_deliveries, _add_month)
    command.add_argument(
        "--output", required=True, help="folder of the match workbooks"
    )
    add(_import_matches, _add_store, _add_month).add_argument(
        "folder", help="folder of the match workbooks"
    )

    direction = add(_matches, _add_store).add_mutually_exclusive_group(required=True)
    direction.add_argument("--write", metavar="FOLDER")
    direction.add_argument("--read", metavar="FOLDER")

    command = add(
        _ingest,
        _add_store,
        _add_deliveries,
        _add_window,
        partial(_add_interruptions, required=False),
    )
    command.add_argument(
        "--amend",
        action="store_true",
        help="write the corrections in re-sent events afterwards",
    )

    command = add(_watch, _add_store, _add_interruptions, _add_window)
    command.add_argument(
        "--workbooks", required=True, help="root folder of the drop zone"
    )
    command.add_argument(
        "--every", default=DAILY_INTERVAL, help="interval between batches"
    )
    command.add_argument(
        "--once", action="store_true", help="take what has arrived, then stop"
    )
    command.add_argument("--archive", help="folder to move finished files to")
    command.add_argument(
        "--retry-rejects",
        action="store_true",
        help="try the rejected files again in every batch",
    )

    add(_files, _add_store, _add_output)
    add(_register, _add_store).add_argument(
        "aircraft", help="Parquet path or table of the aircraft"
    )

    command = add(_export, _add_store)
    command.add_argument("--output", required=True, help="folder to make the export in")
    command.add_argument(
        "--from", dest="first", type=date.fromisoformat, default=EARLIEST
    )
    command.add_argument("--to", dest="last", type=date.fromisoformat, default=LATEST)
    command.add_argument("--sheet-format", choices=_SHEET_FORMATS, default="xlsx")

    manner = add(_apply, _add_store, _add_sheets).add_mutually_exclusive_group()
    manner.add_argument(
        "--one-by-one",
        action="store_true",
        help="take each file as its own upload, oldest first",
    )
    manner.add_argument(
        "--batches-of",
        type=int,
        metavar="N",
        help="only write the changes, as JSON batches",
    )

    add(_inbox, _add_store).add_argument(
        "folder", help="folder that analysts save their edited workbooks in"
    )

    command = add(_merge, _add_store, _add_sheets)
    command.add_argument(
        "--exported-version",
        required=True,
        type=int,
        help="the version that the export named",
    )
    command.add_argument(
        "--preview", action="store_true", help="only show what would be merged"
    )

    command = add(_undo, _add_store)
    command.add_argument(
        "version",
        type=int,
        help="the version that the run made, as its receipts name it",
    )
    command.add_argument(
        "--preview", action="store_true", help="only show what would be taken back"
    )

    add(_fields, _add_store).add_argument(
        "--calculated", nargs="*", metavar="FIELD", help="all of them from now on"
    )
    add(_record, _add_store, _add_sheets)
    add(_as_of, _add_store, _add_output).add_argument(
        "moment", type=datetime.fromisoformat, help="a time in UTC"
    )

    command = add(
        _close,
        _add_store,
        _add_deliveries,
        _add_interruptions,
        _add_window,
        _add_sheets,
    )
    command.add_argument(
        "--close-id",
        required=True,
        help="a name such as 2023-03; give it again to resume",
    )
    command.add_argument("--output", required=True, help="folder to make the export in")

    command = add(_table, _add_store, _add_output)
    command.add_argument(
        "name", choices=sorted(SCHEMAS), metavar="TABLE", help="one of %(choices)s"
    )
    command.add_argument("--columns", nargs="+", default=["*"])
    command.add_argument("--where", default="true", help="condition in Spark SQL")
    command.add_argument("--version", type=int, help="an earlier version of the store")

    add(_snapshot, _add_store).add_argument(
        "--output", required=True, help="new folder for the tables"
    )

    add(_compact, _add_store).add_argument(
        "--buckets", type=int, help="parts to hash links and removals into"
    )

    command = add(_query, _add_output)
    command.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="QUERY",
        help="one of %(choices)s",
    )
    command.add_argument("--tables", required=True, help="folder of <table>.parquet")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(arguments)
    return args.run(SparkSession.getActiveSession() or build_session(), args) or 0
