"""Tests for the command-line interface."""

import json

import pytest

from siloscope.cli import JOBS, SERVICES, main
from siloscope.sources.store import TableStore
from tests.support import at, make_history_entry, values


@pytest.mark.parametrize("command", [*JOBS, *SERVICES])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert "--store" in capsys.readouterr().out


def test_job_reads_upstream_store_and_accepts_parameters(
    spark, tables, tmp_path, capsys
):
    tables.put(
        sensor_history=[make_history_entry("a", 70, {"mq_rs": 14_000})],
        devices=[{"device_id": "a", "silo_id": 1}],
    )
    history_dir = str(tmp_path / "history")
    report_dir = str(tmp_path / "report")
    main(["store-history", "--input", tables.folder, "--store", history_dir])
    tables.put(sensor_history=[])
    report_args = ["--window-seconds", "60", "--baseline-ohms", "2080"]
    main(
        [
            "report",
            "--input",
            tables.folder,
            "--table-from",
            f"sensor_history={history_dir}",
            "--store",
            report_dir,
            *report_args,
        ]
    )
    assert values(
        TableStore(spark, report_dir).read("window_metrics"),
        "period_start",
        "avg_co2_ppm",
    ) == [(at(60), 397.97)]
    main(["show", "--store", report_dir, "--table", "window_metrics"])
    assert "397.97" in capsys.readouterr().out


def test_streaming_service_reads_json_from_landing_directory(spark, store, tmp_path):
    (tmp_path / "landing").mkdir()
    message = {
        "seq": 1,
        "topic": "devices/a/hello",
        "received_at": "2025-03-11T04:00:01",
    }
    (tmp_path / "landing/first.json").write_text(json.dumps(message))
    source_args = [
        "--source",
        str(tmp_path / "landing"),
        "--format",
        "json",
        "--files-per-batch",
        "1",
    ]
    main(["stream-transitions", *source_args, "--store", store.root])
    assert values(
        TableStore(spark, store.root).read("presence_events"), "device_id", "changed_at"
    ) == [("a", at(1))]
