"""Tests for the CLI, its environment variable defaults, and service logging."""

import logging
import os
import signal
import threading
import time

import pytest

from gaugeworks import cli
from gaugeworks.analytics.service_logs import (
    service_error_rates,
    sessionize_service_runs,
)
from gaugeworks.jobs.backfill import MetricsBackfill
from gaugeworks.jobs.retention import SampleArchive
from gaugeworks.session import setting
from tests.builders import (
    BODIES,
    make_arrow_table,
    write_topic_file,
    envelope,
    make_df,
    make_status_line,
)
from tests.comparison import assert_same_rows, run_reference_sql


@pytest.fixture(autouse=True)
def undo_what_commands_configure(spark):
    with setting(spark, "spark.sql.session.timeZone", "UTC"):
        yield
    package_logger = logging.getLogger("gaugeworks")
    package_logger.handlers.clear()
    package_logger.setLevel(logging.NOTSET)


@pytest.fixture
def options(tmp_path):
    messages = [{"payload": envelope(make_status_line(*BODIES[0]))}, {"payload": None}]
    write_topic_file(tmp_path / "source", make_arrow_table("raw_messages", messages))
    (tmp_path / "rules").write_text("farm_rules: [{pattern: north, farm: n}]")
    return lambda *names: [f"--{name}={tmp_path / name}" for name in names]


def test_topics_and_rules_default_to_env_vars(monkeypatch):
    monkeypatch.setenv("KAFKA_BOOTSTRAP_SERVER", "broker:9092")
    monkeypatch.setenv("KAFKA_INPUT_TOPIC", "lines")
    monkeypatch.setenv("KAFKA_OUTPUT_TOPIC", "records")
    monkeypatch.setenv("FARM_RULES_PATH", "/rules.yaml")
    args = cli.build_parser().parse_args(["convert", "--checkpoint=c", "--rejects=r"])
    assert args.source == "kafka://broker:9092/lines"
    assert args.output == "kafka://broker:9092/records"
    assert args.rules == "/rules.yaml"


def test_convert_and_export_runs_both_services(options, capsys):
    option_names = ("source", "records", "output", "checkpoint", "rules", "rejects")
    cli.main(["convert-and-export", *options(*option_names)])
    cli.main(["scrape", *options("output")])
    stdout = capsys.readouterr().out
    labels = 'component="vswitch",host="north-1",farm="n",interval="total",metric="frame_drop"'
    assert f"coverage{{{labels}}} 400.0\n" in stdout


def test_sigterm_stops_converter_and_logs_clean_shutdown(spark, options, tmp_path):
    log_path = tmp_path / "log-file"

    def terminate_after_records_sent():
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline and not (
            log_path.exists() and " sent" in log_path.read_text()
        ):
            time.sleep(0.1)
        if callable(signal.getsignal(signal.SIGTERM)):
            os.kill(os.getpid(), signal.SIGTERM)

    threading.Thread(target=terminate_after_records_sent, daemon=True).start()
    path_args = options("source", "output", "checkpoint", "rules", "rejects")
    cli.main([*options("log-file"), "convert", *path_args, "--every=0.2"])
    log_rows = [
        {"instance_name": "i", "log_line": line}
        for line in log_path.read_text().splitlines()
    ]
    logs_df = make_df(spark, "service_logs", log_rows)
    assert sessionize_service_runs(logs_df).select(
        "ending", "without_rules"
    ).collect() == [("clean", False)]
    assert sum(row.records_sent for row in service_error_rates(logs_df).collect()) == 4


def test_backfill_accepts_path_options(spark, options, tmp_path):
    cli.main(
        ["backfill", f"--messages={tmp_path / 'source'}", *options("rules", "output")]
    )
    backfill = MetricsBackfill(spark, str(tmp_path / "output"))
    assert (backfill.metrics().count(), backfill.rejects().count()) == (4, 1)


def test_maintain_command_expires_and_compacts_archive(spark, odd_dir, tmp_path):
    history_path = odd_dir / "metric_history.parquet"
    cli.main(
        [
            "maintain",
            f"--archive={tmp_path}",
            "--retention-hours=2",
            f"--add={history_path}",
        ]
    )
    samples_df = SampleArchive(spark, str(tmp_path)).samples.read()
    assert_same_rows(
        samples_df, run_reference_sql("expire_and_compact_archive", odd_dir)
    )


def test_lists_current_and_stale_folders(spark, options, tmp_path, capsys):
    def list_folders(*flags):
        cli.main(["folders", f"--table={tmp_path / 'output'}", *flags])
        return capsys.readouterr().out.split()

    quarantine_args = [
        "quarantine",
        f"--messages={tmp_path / 'source'}",
        *options("output"),
    ]
    cli.main(quarantine_args)
    first_run_folders = list_folders()
    assert list_folders("--stale") == []
    cli.main(quarantine_args)
    assert list_folders("--stale") == first_run_folders
    assert spark.read.parquet(*list_folders()).first().outcome == "empty"


@pytest.mark.parametrize(
    "command",
    [
        "quarantine --messages={data}/raw_messages.parquet",
        "upgrade --records={data}/metric_records.parquet",
        "merge gauges --records={data}/metric_records.parquet --seed={data}/metric_history.parquet",
        "merge points --records={data}/metric_records.parquet",
        "rollup --history={data}/metric_history.parquet",
        "relabel --history={data}/metric_history.parquet --rules={data}/farm_rules.parquet",
        "export-history --history={data}/metric_history.parquet",
        "export --source={data}/metric_records.parquet --checkpoint={scratch}",
        "export --source={data}/metric_records.parquet --checkpoint={scratch} --hourly-windows",
        "feed-dashboards --source={data}/raw_messages.parquet --checkpoint={scratch}/position "
        "--records={scratch}/records --rejects={scratch}/rejects --rules={data}/farm_rules.parquet "
        "--message-log={scratch}/log --keep-days=1 --kafka-option=a=b=c",
        "monitor gauge-expiries --source={data}/metric_records.parquet --checkpoint={scratch}",
        "roll-out --source={data}/raw_messages.parquet --checkpoint={scratch} "
        "--rule-files={data}/farm_rule_files.parquet",
        "query partition_audit --data={data}",
    ],
)
def test_command_writes_output(data_root, tmp_path, command):
    paths = {"data": data_root / "sf0.001", "scratch": tmp_path / "scratch"}
    cli.main(
        [
            *(arg.format(**paths) for arg in command.split()),
            f"--output={tmp_path / 'out'}",
        ]
    )
    assert any((tmp_path / "out").rglob("part-*"))
