"""End-to-end tests for the CLI commands."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starloom import cli
from starloom.model import DIM_CUSTOMER, RUN_SUMMARY, STAR_TABLES
from starloom.plans.bronze import RAW_RECORDS, UNPARSED_RECORDS
from starloom.plans.share import Share
from starloom.quality.integrity import find_history_violations
from starloom.sources.snapshot import read_table
from tests.support import rows, read_records, write_snapshot


def test_sample_run_and_query_commands(spark, warehouse, tmp_path, capsys):
    inputs = str(tmp_path / "in")
    report = str(tmp_path / "report")
    cli.main(["sample", inputs, "--date", "2025-07-01", "--orders", "77"])
    cli.main(
        [
            "run",
            inputs,
            warehouse.folder,
            "--date",
            "2025-07-01",
            "--load-date",
            "2025-07-03",
        ]
    )
    assert "total_orders     | 77" in capsys.readouterr().out
    assert warehouse.read(DIM_CUSTOMER).first().effective_start_date == date(2025, 7, 3)
    cli.main(["query", "status_breakdown", warehouse.folder, "--output", report])
    assert spark.read.parquet(report).agg(F.sum("order_count")).first()[0] == 77


def test_adopt_and_export_round_trip_star_schema(spark, snapshots, warehouse, tmp_path):
    original = snapshots["awkward"]
    exported = str(tmp_path / "out")
    cli.main(["adopt", original, warehouse.folder])
    with pytest.raises(FileExistsError, match="fact_orders"):
        cli.main(["adopt", snapshots["empty"], warehouse.folder])
    cli.main(["compact", warehouse.folder])
    cli.main(["export", warehouse.folder, exported, "--unmasked"])
    for spec in STAR_TABLES:
        assert rows(read_table(spark, exported, spec)) == rows(
            read_table(spark, original, spec)
        )


def test_customer_erasure_propagates_to_next_share_release(
    spark, snapshots, warehouse, tmp_path
):
    erased_id = read_records(snapshots["usual"], "dim_customer")[0]["customer_id"]
    requests = write_snapshot(
        tmp_path / "requests", erasure_requests=[{"customer_id": erased_id}]
    )
    cli.main(["adopt", snapshots["usual"], warehouse.folder])
    cli.main(["erase", requests, warehouse.folder])
    cli.main(["unused", warehouse.folder])
    cli.main(["share", warehouse.folder, str(tmp_path / "share")])
    shared = Share(spark, str(tmp_path / "share")).read(DIM_CUSTOMER)
    assert set(
        rows(shared.filter(shared.customer_id == erased_id).select("email"))
    ) == {(None,)}


def test_repair_updates_warehouse_in_place(snapshots, warehouse):
    cli.main(["adopt", snapshots["awkward"], warehouse.folder])
    assert find_history_violations(warehouse.read(DIM_CUSTOMER)).count() > 0
    cli.main(["repair", "repair_history", warehouse.folder])
    assert find_history_violations(warehouse.read(DIM_CUSTOMER)).count() == 0


def test_backfill_stops_at_until_date(snapshots, warehouse, capsys):
    cli.main(["adopt", snapshots["awkward"], warehouse.folder])
    cli.main(
        ["backfill", snapshots["awkward"], warehouse.folder, "--until", "2025-07-02"]
    )
    assert "2025-07-02" in capsys.readouterr().out
    assert max(warehouse.table(RUN_SUMMARY).partitions()) == "2025-07-02"


def test_stream_ingests_exactly_once_across_compaction(snapshots, warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    (inbox / "json_records").mkdir(parents=True)
    shutil.copy(f"{snapshots['awkward']}/json_records.parquet", inbox / "json_records")
    stream_command = ["stream", "ingest_records", str(inbox), warehouse.folder]
    for command in (stream_command, ["compact", warehouse.folder], stream_command):
        cli.main(command)
    counts = [warehouse.read(spec).count() for spec in (RAW_RECORDS, UNPARSED_RECORDS)]
    assert all(counts) and sum(counts) == len(
        read_records(snapshots["awkward"], "json_records")
    )


def test_every_query_is_listed_and_documented(capsys):
    cli.main(["list"])
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert query_names == list(cli.QUERIES)
    assert [name for name in query_names if f"| `{name}` |" not in docs] == []
