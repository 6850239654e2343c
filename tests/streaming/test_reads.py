"""Test how many times jobs and operators scan their input."""

import re

import pytest

from tests.support.results import get_optimized_plan
from tests.support.sessions import LARGE_INPUT_SETTINGS, create_session_with_settings
from tests.support.streams import run_in_batches
from tests.support.tables import make_reading
from tidewheel.operators.blocks import split_into_blocks
from tidewheel.plans.histories.streams import emit_histories
from tidewheel.plans.loops.streams import count_down
from tidewheel.plans.scoring.feed_settings import score_by_feed
from tidewheel.plans.scoring.streams import score_live
from tidewheel.plans.totals.streams import sum_by_parity
from tidewheel.plans.watermarks.reorder import reorder_readings
from tidewheel.plans.watermarks.streams import emit_histories_with_lag
from tidewheel.plans.windows.arrival_time import aggregate_parity_windows
from tidewheel.sinks.publisher import Publisher

N_ROWS = 200


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the optimized plan of each write, keyed by output directory name."""
    plans, original_publish = {}, Publisher.publish

    def publish_spy(publisher, *writes):
        plans.update({write.name: get_optimized_plan(write.rows) for write in writes})
        return original_publish(publisher, *writes)

    monkeypatch.setattr(Publisher, "publish", publish_spy)
    return plans


@pytest.mark.parametrize(
    "job",
    [
        aggregate_parity_windows,
        count_down,
        emit_histories,
        emit_histories_with_lag,
        score_live,
        sum_by_parity,
    ],
)
def test_micro_batch_is_scanned_once(spark, tmp_path, job):
    queries = []

    def start_query(*args):
        queries.append(job(*args))
        return queries[-1]

    batch = {"readings": [make_reading(seq, seq % 60, at=seq) for seq in range(N_ROWS)]}
    if job is score_live:
        batch["param_updates"] = []
    run_in_batches(
        create_session_with_settings(spark, LARGE_INPUT_SETTINGS),
        start_query,
        tmp_path,
        batch,
    )
    # Spark counts a row in numInputRows every time it is scanned.
    assert queries[0].lastProgress.numInputRows == N_ROWS


def test_split_into_blocks_scans_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    ids_df = create_session_with_settings(spark, LARGE_INPUT_SETTINGS).range(N_ROWS)
    assert split_into_blocks(
        ids_df.mapInArrow(count_rows, ids_df.schema), [], ["id"]
    ).any_split
    assert rows_read.value == N_ROWS


def test_reordering_joins_once_and_sorts_by_event_time_once(
    session, tmp_path, written_plans
):
    batch = {"readings": [make_reading(seq, 0, at=seq) for seq in range(N_ROWS)]}
    run_in_batches(session, reorder_readings, tmp_path, batch)

    window_specs = re.findall(
        r"windowspecdefinition\((.*?)specified", written_plans["released/batch=0"]
    )
    sort_orders = {
        tuple(re.findall(r"(\w+)#\w+ (?:ASC|DESC)", spec)) for spec in window_specs
    }
    assert {order for order in sort_orders if "_block" not in order} == {
        ("seq",),
        ("event_us", "seq"),
    }
    assert "- Join " not in written_plans["held/snapshot-0"]


def test_connected_streams_materialize_cache_in_one_scan(spark, tmp_path, monkeypatch):
    dataframe_cls = type(spark.range(0))
    plans = []
    original_collect = dataframe_cls.collect

    def collect_spy(df):
        plans.append(get_optimized_plan(df))
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
    batch = {
        "readings": [make_reading(1, 2)],
        "feed_params": [(1, 1, None, 0, 3, None)],
    }
    run_in_batches(spark, score_by_feed, tmp_path, batch)
    # Row counts would not reveal a second scan: in local mode it waits for the first to fill the cache.
    assert plans[0].count("InMemoryRelation") == 1


def test_counts_and_watermarks_share_one_window_operator(
    spark, tmp_path, written_plans
):
    batch = {"readings": [make_reading(seq, seq % 60, at=seq) for seq in range(N_ROWS)]}
    run_in_batches(spark, emit_histories_with_lag, tmp_path, batch)
    executed_plan, _, _ = written_plans["record_lags/batch=0"].partition(
        "== Initial Plan =="
    )
    assert executed_plan.count("- Window ") == 1
    assert "_exit" not in executed_plan
