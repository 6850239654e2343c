"""Test physical plan properties that determine how queries scale."""

import re

import pytest

from tests.support.keyed import frame, make_keyed_rows
from tests.support.results import get_physical_plan
from tests.support.sessions import create_session_with_settings
from tidewheel.operators.blocks import split_into_blocks
from tidewheel.operators.marks import find_spaced_marks
from tidewheel.operators.running import Sum, with_running_aggregates
from tidewheel.plans.catalog import get_all_queries
from tidewheel.session import MIN_SPLIT_ROWS

ORDERED_QUERIES = [
    "approx_lag_quantiles",
    "capped_threshold_history",
    "history_cost_report",
    "out_of_order_report",
    "parity_running_sum_backfill",
    "run_stalls",
    "running_word_count_backfill",
    "watermark_delay_tradeoff",
    "wraparound_audit",
]


@pytest.fixture
def plan(spark, sample_tables):
    session = create_session_with_settings(spark, {MIN_SPLIT_ROWS.key: 40})
    return lambda name: get_physical_plan(
        get_all_queries()[name](session, sample_tables)
    )


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_ordered_queries_partition_windows_by_block_and_stay_in_jvm(plan, name):
    plan_text = plan(name)
    window_specs = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plan_text
    )
    assert window_specs and all("_block" in spec for spec in window_specs)
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoopJoin", plan_text
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("feed_parity_totals", "feed_id:bigint,v:int"),
        ("window_rollup", "event_ts:timestamp,v:int"),
        ("event_vs_arrival_windows", "event_ts:timestamp,arrival_ts:timestamp,v:int"),
        ("sampled_total_estimates", "seq:bigint,arrival_ts:timestamp,v:int"),
    ],
)
def test_aggregates_scan_once_with_column_pruning_and_filter_pushdown(
    plan, name, columns
):
    plan_text = plan(name)
    assert re.findall(r"ReadSchema: struct<(.*)>", plan_text) == [columns]
    assert re.search(r"PushedFilters: .*IsNotNull\(v\)", plan_text)
    assert "partial_" in plan_text


def test_capped_history_scans_once_each_for_rows_counts_and_block_tails(plan):
    assert plan("capped_threshold_history").count("ReadSchema") == 3


def test_full_histories_are_aggregated_by_page_not_by_key(plan):
    plan_text = plan("threshold_history_backfill")
    grouping_keys = re.findall(
        r"Keys \[\d+\]: \[(.*)\]\nFunctions .*collect_list\(struct\(last", plan_text
    )
    assert grouping_keys and all("_receiver" in keys for keys in grouping_keys)


@pytest.mark.parametrize("min_split_rows", [40, 10_000], ids=["split", "unsplit"])
def test_running_counts_and_marks_share_one_sort_and_shuffle(spark, min_split_rows):
    session = create_session_with_settings(spark, {MIN_SPLIT_ROWS.key: min_split_rows})
    with_counts = with_running_aggregates(
        split_into_blocks(
            frame(session, make_keyed_rows("even_ids")), ["key"], ["seq"]
        ),
        n=Sum("1"),
    )
    rows_subplan, _, _ = get_physical_plan(
        find_spaced_marks(with_counts, "v", 5).rows
    ).partition("LocalTableScan")
    assert re.findall(r"- (Sort|Exchange) ", rows_subplan) == ["Sort", "Exchange"]
