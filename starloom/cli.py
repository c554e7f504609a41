"""The command line: ``python -m starloom --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.learning import queries as learning
from starloom.model import (
    CUSTOMER_UPDATES,
    ERASURE_REQUESTS,
    JSON_RECORDS,
    ORDER_UPDATES,
    ORDERS,
    STAR_TABLES,
)
from starloom.plans import queries as plans
from starloom.plans import repairs
from starloom.plans.backfill import DAYS_PER_BATCH, backfill
from starloom.plans.bronze import RAW_RECORDS, UNPARSED_RECORDS
from starloom.plans.daily import STEPS, run_daily
from starloom.plans.erasure import erase_customers
from starloom.plans.extract import write_delivery
from starloom.plans.reclaim import reclaim_storage
from starloom.plans.share import Share, export_star
from starloom.plans.summary import read_summary
from starloom.quality import queries as quality
from starloom.reports import queries as reports
from starloom.session import build_session
from starloom.sources.sample import SampleDelivery
from starloom.sources.snapshot import import_tables, read_tables
from starloom.sources.warehouse import Warehouse
from starloom.streaming import loads, totals, watches
from starloom.streaming import queries as streaming
from starloom.streaming.runtime import read_parquet_stream

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, quality, reports, learning, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
# Each streaming job, and the logs that it follows.
STREAMS = {
    "ingest_records": (loads.ingest_records, [JSON_RECORDS]),
    "stage_orders": (loads.stage_orders, [ORDERS.feed]),
    "version_customers": (loads.version_customers, [CUSTOMER_UPDATES]),
    "upsert_facts": (loads.upsert_facts, [ORDER_UPDATES]),
    "track_statuses": (totals.track_statuses, [ORDER_UPDATES]),
    "track_activity": (totals.track_activity, [ORDER_UPDATES]),
    "watch_deadlines": (watches.watch_deadlines, [ORDER_UPDATES]),
    "await_customers": (watches.await_customers, [ORDER_UPDATES, CUSTOMER_UPDATES]),
}
# The repairs that need nothing but the warehouse.
REPAIRS = {
    "repair_history": repairs.repair_history,
    "merge_product_keys": repairs.merge_product_keys,
    "merge_city_spellings": repairs.merge_city_spellings,
    "remove_repeated_facts": repairs.remove_repeated_facts,
    "fill_calendar": repairs.fill_calendar,
    "recover_orders": repairs.recover_orders,
}
# The tables that gain folders with every load or batch.
COMPACTABLE_TABLES = (
    *STAR_TABLES,
    RAW_RECORDS,
    UNPARSED_RECORDS,
    ORDERS.staging,
    watches.UNKNOWN_CUSTOMER_MESSAGES,
    watches.ORDER_DEADLINES,
)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    args.command(args)


def _sample(args: argparse.Namespace) -> None:
    """Write a made-up delivery as CSV files."""
    spark = build_session()
    delivery = SampleDelivery(
        args.date, args.customers, args.products, args.orders, args.seed
    )
    write_delivery(spark, delivery.feeds(spark), args.output)


def _run(args: argparse.Namespace) -> None:
    """Load a delivery of CSV files, or resume its unfinished run."""
    spark = build_session()
    options = {it: getattr(args, it) for it in ("strict", "resume", "stop_after")}
    run_daily(spark, args.input, args.warehouse, args.date, args.load_date, **options)
    read_summary(Warehouse(spark, args.warehouse), args.date).show(
        truncate=False, vertical=True
    )


def _backfill(args: argparse.Namespace) -> None:
    """Catch up on missed days from the change logs."""
    spark = build_session()
    warehouse = Warehouse(spark, args.warehouse)
    logs = read_tables(spark, args.logs, CUSTOMER_UPDATES, ORDER_UPDATES)
    days = backfill(warehouse, *logs, args.until, args.days_per_pass)
    read_summary(warehouse, *days).orderBy("run_date").show(len(days))


def _stream(args: argparse.Namespace) -> None:
    """Follow Parquet files that arrive in INBOX/<log name>/."""
    spark = build_session()
    build, logs = STREAMS[args.job]
    streams = [
        read_parquet_stream(
            spark, f"{args.inbox}/{log.name}", log.schema, args.files_per_batch
        )
        for log in logs
    ]
    job = build(Warehouse(spark, args.warehouse), *streams)
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()


def _repair(args: argparse.Namespace) -> None:
    """Correct the stored star schema."""
    REPAIRS[args.job](Warehouse(build_session(), args.warehouse))


def _adopt(args: argparse.Namespace) -> None:
    """Start a warehouse from a star schema in Parquet, without copying it."""
    import_tables(
        Warehouse(build_session(), args.warehouse), args.snapshot, *STAR_TABLES
    )


def _export(args: argparse.Namespace) -> None:
    """Write the star schema as plain Parquet for outside readers."""
    export_star(Warehouse(build_session(), args.warehouse), args.output, args.masked)


def _share(args: argparse.Namespace) -> None:
    """Publish the gold tables to a standing share, or bring it up to date."""
    spark = build_session()
    copied = Share(spark, args.output).refresh(Warehouse(spark, args.warehouse))
    print("refreshed:", ", ".join(copied) or "nothing")


def _erase(args: argparse.Namespace) -> None:
    """Erase the requested customers, and list the unused folders that may still hold them."""
    spark = build_session()
    (requests,) = read_tables(spark, args.requests, ERASURE_REQUESTS)
    print(*erase_customers(Warehouse(spark, args.warehouse), requests).left, sep="\n")


def _unused(args: argparse.Namespace) -> None:
    """Apply pending removals, and list the folders that no table uses any more."""
    print(
        *reclaim_storage(Warehouse(build_session(), args.warehouse), args.input).left,
        sep="\n",
    )


def _compact(args: argparse.Namespace) -> None:
    """Rewrite the growing tables into few, evenly sized files. Stop their writers first."""
    warehouse = Warehouse(build_session(), args.warehouse)
    for table in map(warehouse.table, COMPACTABLE_TABLES):
        if table.version:
            table.compact()


def _query(args: argparse.Namespace) -> None:
    """Run a report, check, model or trial load on a warehouse or snapshot folder."""
    result = QUERIES[args.name](build_session(), args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _list(_: argparse.Namespace) -> None:
    """List the queries."""
    for name, function in QUERIES.items():
        print(f"{name:30} {inspect.getdoc(function).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[[argparse.Namespace], None],
    ) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        purpose = action.__doc__
        added = commands.add_parser(name, help=purpose, description=purpose)
        added.set_defaults(command=action)
        return added

    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    sample = command(_sample)
    sample.add_argument(
        "output", help="folder for customers.csv, products.csv and orders.csv"
    )
    sample.add_argument(
        "--date", default=date.today(), help="day of the delivery", **day
    )
    for option in ("customers", "products", "orders", "seed"):
        sample.add_argument(
            f"--{option}", type=int, default=getattr(SampleDelivery, option)
        )

    run = command(_run)
    run.add_argument(
        "input", help="folder with customers.csv, products.csv and orders.csv"
    )
    run.add_argument("warehouse", help="warehouse folder, created if absent")
    run.add_argument(
        "--date", default=date.today(), help="run date; default today", **day
    )
    run.add_argument(
        "--load-date", help="start of new customer versions; default run date", **day
    )
    run.add_argument(
        "--strict", action="store_true", help="fail on bad values and repeated keys"
    )
    run.add_argument(
        "--fresh",
        dest="resume",
        action="store_false",
        help="abandon the date's unfinished run",
    )
    run.add_argument("--stop-after", choices=STEPS[1:])

    catch_up = command(_backfill)
    catch_up.add_argument(
        "logs", help="snapshot folder with customer_updates and order_updates"
    )
    catch_up.add_argument("warehouse")
    catch_up.add_argument("--until", default=date.max, help="last day to load", **day)
    catch_up.add_argument("--days-per-pass", type=int, default=DAYS_PER_BATCH)

    stream = command(_stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("inbox")
    stream.add_argument("warehouse")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream.add_argument("--files-per-batch", type=int, default=1_000)

    repair = command(_repair)
    repair.add_argument("job", choices=REPAIRS)
    repair.add_argument("warehouse")

    adopt = command(_adopt)
    adopt.add_argument(
        "snapshot", help="folder with fact_orders.parquet and the four dimensions"
    )
    adopt.add_argument("warehouse")

    export = command(_export)
    export.add_argument("warehouse")
    export.add_argument("output", help="new snapshot folder")
    export.add_argument(
        "--unmasked",
        dest="masked",
        action="store_false",
        help="keep names, e-mails and ids",
    )

    share = command(_share)
    share.add_argument("warehouse")
    share.add_argument("output", help="the share's folder, created if absent")

    erase = command(_erase)
    erase.add_argument("requests", help="folder with erasure_requests.parquet")
    erase.add_argument("warehouse")

    unused = command(_unused)
    unused.add_argument("warehouse")
    unused.add_argument(
        "--input", help="also list the replaced CSV data sets in this folder"
    )

    command(_compact).add_argument("warehouse")

    query = command(_query)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("folder")
    query.add_argument("--output", help="write all rows to this new Parquet folder")

    command(_list)
    return parser
