"""Command line for the warehouse: `python -m cardmart <command> ...`."""

import argparse
import importlib
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cardmart.plans.feed.staging import (
    FILE_STATUS,
    STAGING,
    stage_files,
    stage_whole_files,
)
from cardmart.plans.fraud.all_periods import screen_all_periods
from cardmart.plans.fraud.report import fraud_report_backfill, fraud_report_daily
from cardmart.plans.history.overwrite_model import (
    repair_overwrite_model,
    overwrite_model_reconciliation,
)
from cardmart.plans.history.repair import repair_history
from cardmart.plans.loading import steps
from cardmart.plans.loading.change_feed import changed_rows, sync_dimension_replica
from cardmart.plans.loading.corrections import CORRECTION_LOG, load_corrections
from cardmart.plans.loading.intake import FeedJob
from cardmart.plans.loading.nightly import run_nightly
from cardmart.plans.loading.warehouse import OUTCOME_COLUMNS, Warehouse
from cardmart.plans.loading.withdrawal import withdraw_batch
from cardmart.plans.maintenance import vacuum
from cardmart.schema import CORRECTIONS, STAGED
from cardmart.session import build_session
from cardmart.sources.frames import literal_frame
from cardmart.sources.scratch import spilled
from cardmart.sources.store import TableStore
from cardmart.sources.tables import open_tables
from cardmart.streaming import alerts, ingest, monitors
from cardmart.streaming.runner import start_job_stream

STREAM_STEPS = {
    "facts": ingest.append_facts,
    "clients": ingest.upsert_live_clients,
    "terminals": steps.merge_terminals,
    "expiry-alerts": alerts.raise_expiry_alerts,
    "city-hops": alerts.rescreen_city_hops,
    "amount-guessing": alerts.rescreen_amount_guessing,
    "city-windows": monitors.update_city_windows,
    "card-sessions": monitors.update_card_sessions,
}


def stage(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read a CSV file or folder into a staging store."""
    store = TableStore(spark, args.staging)
    if args.strict:
        stage_whole_files(store, args.files, args.load_ts, args.repair_dates)
        return store.read(FILE_STATUS)
    stage_files(store, args.files, args.load_ts, args.repair_dates)
    return store.read(STAGING).groupBy("load_ts").count()


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the staged batches that the warehouse still lacks."""
    warehouse = Warehouse(spark, args.warehouse, strict=args.strict)
    if args.adopt:
        warehouse.adopt(open_tables(spark, args.adopt))
    outcomes = warehouse.load_pending(
        open_tables(spark, args.staging).read(STAGED), args.applied_ts
    )
    return literal_frame(spark, outcomes, OUTCOME_COLUMNS)


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Screen a day of the warehouse's current period, and store the alerts there."""
    if args.all_periods:
        return (
            screen_all_periods(Warehouse(spark, args.warehouse))
            .groupBy("fraud_code", "hidden")
            .count()
        )
    period = Warehouse(spark, args.warehouse).current().root
    if args.all_days:
        return fraud_report_backfill(spark, period, output=period)
    return fraud_report_daily(spark, period, output=period, day=args.day)


def nightly(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage, load and screen every CSV file that the warehouse has not read yet."""
    options = args.load_ts, args.repair_dates, args.strict, args.applied_ts
    return literal_frame(
        spark, run_nightly(spark, args.files, args.warehouse, *options), OUTCOME_COLUMNS
    )


def correct(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load corrections of quarantined rows."""
    warehouse = Warehouse(spark, args.warehouse)
    load_corrections(
        warehouse, open_tables(spark, args.staging).read(CORRECTIONS), args.applied_ts
    )
    return warehouse.current().read(CORRECTION_LOG).groupBy("load_ts", "status").count()


def withdraw(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Take a wrongly delivered batch back out, keeping the work of the later ones."""
    return (
        withdraw_batch(Warehouse(spark, args.warehouse), args.load_ts)
        .groupBy("load_ts", "status")
        .count()
    )


def changes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the dimension rows that loads have added or altered."""
    return changed_rows(Warehouse(spark, args.warehouse), args.after)


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a downstream copy of the dimensions up to date."""
    sync_dimension_replica(
        Warehouse(spark, args.warehouse), TableStore(spark, args.copy)
    )


def reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check that the overwrite model agrees with the history model, and fail if it does not."""
    if args.mend:
        repair_overwrite_model(
            Warehouse(spark, args.warehouse).current(), datetime.now()
        )
    issues = (
        overwrite_model_reconciliation(spark, args.warehouse)
        .groupBy("subject", "issue")
        .count()
        .collect()
    )
    if issues:
        counts = ", ".join(
            f"{count} {issue} {subject}" for subject, issue, count in sorted(issues)
        )
        raise SystemExit(f"the models disagree: {counts}")
    print("the models agree")


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Close broken version chains, and move open versions onto their parents' current ones as of the last load."""
    warehouse = Warehouse(spark, args.warehouse)
    repair_history(warehouse.current(), warehouse.last_applied())


def compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the current period's small files, and list the folders that it no longer needs."""
    period = Warehouse(spark, args.warehouse).current()
    vacuum.compact(period)
    return literal_frame(
        spark,
        [(path,) for path in period.snapshot().unused_paths()],
        {"unused": "string"},
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make the current period queryable by name in a database of the session's catalog, now and after every load."""
    Warehouse(spark, args.warehouse).publish(args.database)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a stream over a landing folder."""
    store = TableStore(spark, args.output)
    if args.kind == "csv":
        ingest.start_csv_ingest(store, args.landing, args.every).awaitTermination()
    else:
        start_job_stream(
            FeedJob(store, STREAM_STEPS[args.kind]), args.landing, args.every
        ).awaitTermination()


def show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Print the first rows of a table; without a name, list the tables."""
    tables = open_tables(spark, args.location)
    if args.table:
        return tables.read(tables.table(args.table))
    return literal_frame(
        spark, [(name,) for name in tables.table_names()], {"table_name": "string"}
    )


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run any job of the library on a warehouse or a folder of tables."""
    module, _, function = args.job.rpartition(".")
    return getattr(importlib.import_module(f"cardmart.{module}"), function)(
        spark, args.location
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cardmart",
        description="A card-transaction warehouse with fraud reporting.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *locations: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        for name in locations:
            options.add_argument(name)
        if "warehouse" in locations and action is not publish:
            options.add_argument(
                "--database", help="afterwards, publish the warehouse to this database"
            )
        if action in (load, nightly, correct):
            options.add_argument(
                "--applied-ts",
                type=datetime.fromisoformat,
                help="start new versions no earlier",
            )
        if action in (run, changes):
            options.add_argument(
                "--save",
                metavar="FOLDER",
                help="write the result to a new Parquet folder",
            )
        if "files" in locations:
            options.add_argument(
                "--load-ts",
                type=datetime.fromisoformat,
                help="for files outside a batch folder",
            )
            options.add_argument(
                "--repair-dates",
                action="store_true",
                help="exchange day and month of trans_date",
            )
        return options

    options = command(stage, "files", "staging")
    options.add_argument(
        "--strict", action="store_true", help="keep a whole file out if one line is bad"
    )

    options = command(load, "staging", "warehouse")
    options.add_argument(
        "--strict", action="store_true", help="fail instead of quarantining rows"
    )
    options.add_argument(
        "--adopt",
        metavar="TABLES",
        help="start a new warehouse from this folder of tables",
    )

    options = command(report, "warehouse").add_mutually_exclusive_group()
    options.add_argument(
        "--day",
        type=date.fromisoformat,
        help="default: the day of the latest transaction",
    )
    options.add_argument(
        "--all-days", action="store_true", help="rebuild the report of the whole period"
    )
    options.add_argument(
        "--all-periods", action="store_true", help="screen all periods as one timeline"
    )

    options = command(nightly, "files", "warehouse")
    options.add_argument(
        "--strict",
        action="store_true",
        help="fail at a malformed line or a refused row",
    )

    command(correct, "staging", "warehouse")
    command(withdraw, "warehouse").add_argument("load_ts", type=datetime.fromisoformat)
    command(changes, "warehouse").add_argument(
        "--after", type=int, default=0, help="only after this load_no"
    )
    command(follow, "warehouse", "copy")
    command(reconcile, "warehouse").add_argument(
        "--mend", action="store_true", help="first mend the overwrite model"
    )
    command(repair, "warehouse")
    command(compact, "warehouse")
    command(publish, "warehouse", "database")

    options = command(stream, "landing", "output")
    options.add_argument("--kind", required=True, choices=["csv", *STREAM_STEPS])
    options.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep watching at this interval, e.g. "1 minute"',
    )

    command(show, "location").add_argument("table", nargs="?")

    options = command(run)
    options.add_argument(
        "job", help="module and function, e.g. plans.marts.turnover.turnover_rollup"
    )
    options.add_argument("location")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session()
    result = args.action(spark, args)
    if getattr(args, "save", None):
        result = spilled(result, args.save)
    if getattr(args, "database", None) and args.action is not publish:
        publish(spark, args)
    if result is not None:
        result.show(truncate=False)
