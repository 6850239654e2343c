import os
import signal
import threading
import time
from pathlib import Path

import pytest

from tests.support.results import rows
from tests.support.tables import write_stream_input, make_reading, write_tables
from tidewheel import cli
from tidewheel.plans.catalog import get_all_jobs, get_all_queries
from tidewheel.plans.ingest.transport import (
    ABOVE_THRESHOLD,
    COPIED_READINGS,
    REMAINING_RECORDS,
)


@pytest.fixture
def main(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *arguments: cli.main(arguments)


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["job", "no_such_job"],
        ["job", "count_words_as_they_come", "only-one-location"],
        ["job", "count_down", "in", "out", "--max-passes", "many"],
    ],
)
def test_invalid_arguments_print_usage_without_starting_spark(
    arguments, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", pytest.fail)
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 2
    assert capsys.readouterr().err.startswith("usage: tidewheel")


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for kind, names in (("job", get_all_jobs()), ("query", get_all_queries())):
        for name in names:
            with pytest.raises(SystemExit):
                parser.parse_args([kind, name, "--help"])
            assert f"usage: tidewheel {kind} {name}" in capsys.readouterr().out


def test_job_accepts_paths_and_options(spark, main, tmp_path, output):
    input_dir = write_stream_input(
        tmp_path / "in", "readings", [make_reading(1, 5), make_reading(2, 6)]
    )
    main("job", "split_readings", input_dir, output, "--condition", "v > 5")
    assert [
        rows(table.read(spark, output), "v")
        for table in (ABOVE_THRESHOLD, REMAINING_RECORDS)
    ] == [[(6,)], [(5,)]]


def test_query_result_is_shown_or_written(spark, main, tmp_path, output, capsys):
    data_dir = write_tables(tmp_path, readings=[make_reading(1, 5), make_reading(2, 7)])
    main("query", "feed_parity_totals", data_dir)
    assert "seeded_total" in capsys.readouterr().out
    main("query", "feed_parity_totals", data_dir, "--seed", "100", "--output", output)
    assert rows(spark.read.parquet(f"{output}/feed_parity_totals")) == [
        (1, 1, 2, 12, 112)
    ]


def test_stream_stops_on_sigterm_and_can_resume(spark, main, tmp_path, output):
    def terminate_after_first_batch():
        deadline = time.monotonic() + 60
        while (
            not Path(output, "_checkpoint/commits/0").exists()
            and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        if spark.streams.active:
            os.kill(os.getpid(), signal.SIGTERM)

    input_dir = write_stream_input(tmp_path / "in", "readings", [make_reading(1, 5)])
    threading.Thread(target=terminate_after_first_batch, daemon=True).start()
    main("job", "relay_readings", input_dir, output, "--every", "100 milliseconds")
    assert spark.streams.active == []

    write_stream_input(input_dir, "readings", [make_reading(2, 6)])
    main("job", "relay_readings", input_dir, output)
    assert rows(COPIED_READINGS.read(spark, output), "seq") == [(1,), (2,)]
