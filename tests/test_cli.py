"""End-to-end tests for the command-line interface."""

import json

import pytest

from lotwise.cli import main
from lotwise.sources.store import Store
from lotwise.streaming.live import LATEST_AVAILABILITY
from tests.builders import make_delivery, write_landing


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_json_lines_are_loaded_streamed_and_queried(spark, tmp_path, capsys):
    body = {
        "Result": [
            {"carparkNo": "A1", "lotType": "C", "lotsAvailable": "7", "deck": "B2"}
        ]
    }
    metadata = {
        "poll_id": 1,
        "feed": "availability",
        "ingested_at": "2025-05-20T08:00:00",
    }
    landing_path = tmp_path / "polls.json"
    store_args = ("--store", tmp_path / "store")
    landing_path.write_text(json.dumps(metadata | {"body": json.dumps(body)}))

    source_args = (
        "--landing",
        landing_path,
        "--format",
        "json",
        "--feeds",
        "availability",
    )
    assert run("load", *source_args, *store_args, "--keep", "level=deck") == 0
    assert run("stream-table", "latest_availability", *store_args, "--catch-up") == 0
    statement = "SELECT level || '@' || observed_time FROM availability WHERE carpark_no = :code"
    assert run("sql", statement, *store_args, "--set", "code=A1") == 0

    assert "B2@08:00:00" in capsys.readouterr().out
    assert (
        LATEST_AVAILABILITY.read(Store(spark, store_args[1])).first().lots_available
        == 7
    )


def test_load_writes_full_report_on_partial_failure(spark, tmp_path):
    landing_path = write_landing(
        tmp_path / "polls", [make_delivery(1, "incidents", {"value": [{}]})]
    )
    (tmp_path / "quarantine").write_text("a file where the table's folder should be")

    options = (
        "--store",
        tmp_path,
        "--feeds",
        "incidents",
        "--out",
        tmp_path / "report",
    )
    assert run("load", "--landing", landing_path, *options) == 1

    report_df = spark.read.parquet(str(tmp_path / "report"))
    outcomes = sorted(report_df.select("table_name", "status", "rows_added").collect())
    assert outcomes == [("incidents", "success", 1), ("quarantine", "error", 0)]


def test_stream_load_keeps_requested_and_new_fields(spark, tmp_path):
    body = {"Result": [{"vehCat": "Car", "parkingSystem": "C", "sunPHMin": "30 mins"}]}
    landing_path = write_landing(
        tmp_path / "polls", [make_delivery(1, "tariffs", body)]
    )
    options = (
        "--store",
        tmp_path / "store",
        "--keep",
        "system=parkingSystem",
        "--catch-up",
    )
    assert run("stream-load", "--landing", landing_path, *options) == 0
    stored_row = Store(spark, tmp_path / "store").read("tariffs").first()
    assert (stored_row.system, stored_row.sun_ph_min) == ("C", "30 mins")


def test_named_query_writes_all_rows(spark, data_dir, tmp_path):
    assert (
        run("query", "rate_density", "--store", data_dir, "--out", tmp_path / "out")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 200


def test_failed_job_logs_error_and_exits_nonzero(spark, data_dir, tmp_path, caplog):
    assert (
        run("update", "--store", data_dir, "--model", tmp_path, "--date", "2025-04-29")
        == 1
    )
    assert "no model is saved" in caplog.text


def test_rejects_invalid_arguments():
    with pytest.raises(SystemExit):
        run("query", "no_such_query", "--store", "anywhere")
