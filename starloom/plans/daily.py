"""Daily pipeline: load a delivery through all layers, resumable after any step."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.model import DAILY_TABLES, DATASETS, FACT_ORDERS, RUN_SUMMARY, Dataset
from starloom.plans.bronze import land_csv, land_deliveries, land_feeds
from starloom.plans.extract import write_delivery
from starloom.plans.gold import load_dimensions, load_facts
from starloom.plans.silver import stage_raw, extract_text_fields
from starloom.plans.summary import store_summary
from starloom.quality.deliveries import find_key_violations
from starloom.session import run_concurrently
from starloom.sources.files import Location
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STEPS = ("extract", "bronze", "silver", "dimensions", "facts", "summary")

Counts = dict[str, int]
Step = Callable[[Warehouse], Counts]


class StepFailedError(RuntimeError):
    """Raised when a step fails. Earlier steps have completed, and later ones have not started."""

    def __init__(self, step: str, run_date: date):
        super().__init__(f"step '{step}' of the run for {run_date} failed")
        self.step = step


def run_daily(
    spark: SparkSession,
    input_folder: str,
    warehouse_folder: str,
    run_date: date,
    load_date: date | None = None,
    *,
    feeds: Mapping[Dataset, DataFrame] | None = None,
    strict: bool = False,
    resume: bool = True,
    stop_after: str | None = None,
) -> dict[str, Counts]:
    """Load the CSV files in ``input_folder`` and return the row counts for each step.

    ``run_date`` identifies the run and its summary row. ``load_date`` is the effective date of new
    customer versions and defaults to ``run_date``. If ``feeds`` are given, they are first written
    to the input folder. ``strict`` fails the run on unparseable files and values, and on missing
    or duplicate keys.

    If the warehouse's latest run was for the same date and did not finish, it is resumed at its
    first incomplete step. Set ``resume=False`` to restart, e.g. after correcting the input files.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    steps: dict[str, Step] = {}
    if feeds is not None:
        steps["extract"] = lambda _: write_delivery(spark, feeds, input_folder)
    # Ingest outside the run's load scope, so a retry re-reads all files in their current state.
    steps["bronze"] = lambda _: land_csv(warehouse, input_folder, strict)
    steps |= _build_post_bronze_steps(run_date, load_date or run_date, strict)
    return _run_steps(warehouse, run_date, steps, resume, stop_after)


def run_from_feeds(
    warehouse: Warehouse,
    feeds: Mapping[Dataset, DataFrame],
    run_date: date,
    load_date: date | None = None,
    *,
    strict: bool = False,
    resume: bool = True,
    stop_after: str | None = None,
) -> dict[str, Counts]:
    """Like :func:`run_daily`, for a delivery that is already in DataFrames. Preserves nulls."""
    steps: dict[str, Step] = {"bronze": lambda _: land_feeds(warehouse, feeds)}
    steps |= _build_post_bronze_steps(run_date, load_date or run_date, strict)
    return _run_steps(warehouse, run_date, steps, resume, stop_after)


def run_from_uploads(
    warehouse: Warehouse,
    uploads: DataFrame,
    run_date: date,
    load_date: date | None = None,
    *,
    resume: bool = True,
) -> dict[str, Counts]:
    """Like :func:`run_daily`, for all complete deliveries in a table of uploaded files."""
    steps: dict[str, Step] = {"bronze": lambda _: land_deliveries(warehouse, uploads)}
    steps |= _build_post_bronze_steps(run_date, load_date or run_date, strict=False)
    return _run_steps(warehouse, run_date, steps, resume, stop_after=None)


def _build_post_bronze_steps(
    run_date: date, load_date: date, strict: bool
) -> dict[str, Step]:
    def run_silver(warehouse: Warehouse) -> Counts:
        if strict:
            feeds = {
                dataset: extract_text_fields(warehouse.read(dataset.raw), dataset)
                for dataset in DATASETS
            }
            find_key_violations(feeds, strict=True)
        return stage_raw(warehouse, strict=strict)

    def run_dimensions(warehouse: Warehouse) -> Counts:
        return {
            name: result.rows
            for name, result in load_dimensions(warehouse, load_date).items()
        }

    def run_facts(warehouse: Warehouse) -> Counts:
        return {FACT_ORDERS.name: load_facts(warehouse).rows}

    def run_summary(warehouse: Warehouse) -> Counts:
        return {RUN_SUMMARY.name: store_summary(warehouse, run_date).rows}

    return {
        "silver": run_silver,
        "dimensions": run_dimensions,
        "facts": run_facts,
        "summary": run_summary,
    }


def _run_steps(
    warehouse: Warehouse,
    run_date: date,
    steps: Mapping[str, Step],
    resume: bool,
    stop_after: str | None,
) -> dict[str, Counts]:
    """Run the steps in order, saving each step's row counts as its completion checkpoint."""
    if stop_after is not None and stop_after not in steps:
        raise ValueError(
            f"cannot stop after '{stop_after}'; the steps are {', '.join(steps)}"
        )
    warehouse.check_reachable()
    run_concurrently(
        warehouse.spark,
        {spec.name: warehouse.table(spec).create for spec in DAILY_TABLES},
    )

    runs_dir = warehouse.root / "_runs"
    run_name = _resolve_run_name(runs_dir, run_date, resume)
    checkpoint_dir = runs_dir / run_name
    scoped_warehouse = warehouse.during("daily", run_name)
    counts = {}
    for name, step in steps.items():
        checkpoint_file = f"{name}.json"
        if not (checkpoint_dir / checkpoint_file).exists():
            try:
                checkpoint_dir.publish_json(checkpoint_file, step(scoped_warehouse))
            except Exception as error:
                raise StepFailedError(name, run_date) from error
        counts[name] = (checkpoint_dir / checkpoint_file).read_json()
        log.info("run %s, step %s: %s", run_name, name, counts[name])
        if name == stop_after:
            break
    return counts


def _resolve_run_name(runs_dir: Location, run_date: date, resume: bool) -> str:
    """Return the name of the run to resume, or a name for a new run.

    Only the latest run can be resumed, since each run overwrites the staging tables.
    """
    run_count = runs_dir.count("*")
    latest = f"{run_count:06d}_{run_date}"
    if (
        resume
        and (runs_dir / latest).exists()
        and not (runs_dir / latest / f"{STEPS[-1]}.json").exists()
    ):
        return latest
    return f"{run_count + 1:06d}_{run_date}"
