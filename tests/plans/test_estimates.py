"""Check sampling, approximation and model-fitting queries against exact results and error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support.odd_tables import make_edge_case_rows
from tests.support.results import rows
from tests.support.sessions import LARGE_INPUT_SETTINGS, create_session_with_settings
from tests.support.tables import run_sql, write_tables
from tidewheel.plans.catalog import get_equivalent_sql
from tidewheel.plans.ingest.sampling import sample_readings, sampled_total_estimates
from tidewheel.plans.learning import fits
from tidewheel.plans.watermarks.stored import approx_lag_quantiles
from tidewheel.plans.words import vocabulary
from tidewheel.plans.words.counts import tokenize_lines
from tidewheel.session import MIN_SPLIT_ROWS

HOUR_US = "epoch_us(time_bucket(INTERVAL '1 hour', arrival_ts))"
EXAMPLES_SQL = """
    SELECT DISTINCT feed_id, outcome_id, v, actual FROM outcomes
    WHERE v IS NOT NULL AND isfinite(actual)"""


@pytest.fixture(params=["sample", "odd"])
def tables(request, spark):
    """Return the (session, data directory) arguments for a query."""
    settings = LARGE_INPUT_SETTINGS if request.param == "odd" else {}
    return create_session_with_settings(spark, settings), request.getfixturevalue(
        f"{request.param}_tables"
    )


def load_examples_by_feed(data_dir, condition="true"):
    pairs_by_feed = defaultdict(list)
    for feed_id, _, v, actual in rows(
        run_sql(f"{EXAMPLES_SQL} AND {condition}", data_dir)
    ):
        pairs_by_feed[feed_id].append((v, actual))
    return {
        feed_id: np.array(pairs, float).T for feed_id, pairs in pairs_by_feed.items()
    }


def test_samples_about_half_of_each_group(tables):
    records = rows(
        run_sql(f"SELECT DISTINCT seq, feed_id, v, {HOUR_US} FROM readings", tables[1])
    )
    sample = rows(sample_readings(*tables))
    sample_set = set(sample)
    assert len(sample_set) == len(sample) and sample_set <= {
        record[:3] for record in records
    }
    assert abs(len(sample_set) - len(records) / 2) <= 3 * math.sqrt(len(records))
    for column in (1, 2, 3):
        sample_counts = Counter(
            record[column] for record in records if record[:3] in sample_set
        )
        for group, n in Counter(record[column] for record in records).items():
            assert abs(sample_counts[group] - n / 2) <= 3 * math.sqrt(n)


def test_sampling_decision_is_independent_of_other_rows(spark, odd_tables, tmp_path):
    subset = make_edge_case_rows()["readings"][::-3]
    ids = {reading[0] for reading in subset}
    expected = [
        row for row in rows(sample_readings(spark, odd_tables)) if row[0] in ids
    ]
    assert (
        rows(sample_readings(spark, write_tables(tmp_path, readings=subset)))
        == expected
    )


def test_sampled_totals_are_within_tolerance_and_exact_for_full_sample(tables):
    sql = f"""
        SELECT {HOUR_US}, count(*), sum(v)::BIGINT, sum(v * v)::BIGINT
        FROM (SELECT DISTINCT * FROM readings WHERE v BETWEEN 0 AND 99) GROUP BY ALL"""
    exact = rows(run_sql(sql, tables[1]))
    estimates = rows(sampled_total_estimates(*tables))
    for (hour_us, n, total, sum_of_squares), estimate in zip(
        exact, estimates, strict=True
    ):
        assert estimate == (
            hour_us,
            pytest.approx(n, abs=12 * math.sqrt(n)),
            pytest.approx(total, abs=12 * math.sqrt(sum_of_squares)),
        )
    assert rows(sampled_total_estimates(*tables, one_in=1)) == [
        row[:3] for row in exact
    ]


def test_vocabulary_estimates_are_within_five_percent(spark, sample_tables, output):
    sql = f"""
        SELECT {HOUR_US}, list(word) FROM ({get_equivalent_sql(tokenize_lines)})
        JOIN (SELECT DISTINCT * FROM text_lines) USING (line_id) GROUP BY ALL"""
    hourly_words = rows(run_sql(sql, sample_tables))
    session = create_session_with_settings(spark, {MIN_SPLIT_ROWS.key: 4})
    estimates = rows(vocabulary.approx_vocabulary_size(session, sample_tables))
    seen = set()
    for (hour_us, words), estimate in zip(hourly_words, estimates, strict=True):
        seen.update(words)
        assert estimate[:2] == (hour_us, len(words))
        assert estimate[2:] == pytest.approx((len(set(words)), len(seen)), rel=0.05)

    sketches = vocabulary.sketch_vocabulary(
        spark, f"{sample_tables}/text_lines.parquet", output
    )
    words_in_range = {word for _, words in hourly_words[2:6] for word in words}
    estimate = vocabulary.estimate_vocabulary(
        sketches, hourly_words[2][0], hourly_words[6][0]
    )
    assert estimate == pytest.approx(len(words_in_range), rel=0.05)


def test_lag_quantile_rank_error_is_within_half_a_percent(tables):
    sql = f"""
        SELECT site, {HOUR_US}, list(lag_us) FROM (
            SELECT *, epoch_us(arrival_ts) - max(epoch_us(event_ts)) OVER (
                PARTITION BY run_id ORDER BY seq RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS lag_us
            FROM readings)
        LEFT JOIN feeds USING (feed_id) WHERE lag_us IS NOT NULL GROUP BY ALL"""
    exact = rows(run_sql(sql, tables[1]))
    summaries = rows(approx_lag_quantiles(*tables))
    for (site, hour_us, lags), summary in zip(exact, summaries, strict=True):
        assert summary[:4] == (site, hour_us, len(lags), max(lags))
        for probability, quantile in zip((0.5, 0.95, 0.99), summary[4:]):
            assert np.mean(np.array(lags) < quantile) <= probability + 0.005
            assert np.mean(np.array(lags) <= quantile) >= probability - 0.005


def smooth_l1_loss(multiplier, v, actual):
    return np.hypot(fits.HUBER_DELTA, actual - multiplier * v).sum()


def min_smooth_l1_loss(v, actual):
    low, high = -1e12, 1e12
    for _ in range(200):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        is_decreasing = smooth_l1_loss(left, v, actual) > smooth_l1_loss(
            right, v, actual
        )
        low, high = (left, high) if is_decreasing else (low, right)
    return smooth_l1_loss(low, v, actual)


def test_robust_fit_converges_to_minimum_loss(tables):
    examples = load_examples_by_feed(tables[1])
    fitted = rows(fits.robust_multiplier_fit(*tables))
    assert Counter(row[0] for row in fitted) == Counter(examples.keys())
    for feed_id, n, multiplier, loss in fitted:
        v, actual = examples[feed_id]
        assert (n, loss) == (
            len(v),
            pytest.approx(smooth_l1_loss(multiplier, v, actual)),
        )
        assert loss <= (1 + fits.TOLERANCE) * min_smooth_l1_loss(v, actual)
        assert v.any() or multiplier == 2


def test_model_outperforms_least_squares_on_held_out_examples(
    spark, sample_tables, tmp_path, output
):
    training = load_examples_by_feed(sample_tables, "outcome_id % 5 != 0")
    baseline = {
        feed_id: v @ y / (v @ v) for feed_id, (v, y) in training.items() if v.any()
    }
    held_out = rows(run_sql(f"{EXAMPLES_SQL} AND outcome_id % 5 = 0", sample_tables))
    baseline_mae = np.mean(
        [abs(v * baseline.get(feed_id, 2) - y) for feed_id, _, v, y in held_out]
    )

    outcomes_path = f"{sample_tables}/outcomes.parquet"
    model_path = str(tmp_path / "model")
    fits.train_model(spark, outcomes_path, model_path)
    scored_df = fits.evaluate_model(
        spark.newSession(), outcomes_path, model_path, output
    )
    assert rows(scored_df, "feed_id", "outcome_id", "v", "actual") == held_out
    model_mae = np.mean([abs(a - b) for a, b in rows(scored_df, "predicted", "actual")])
    assert model_mae < baseline_mae
    report = rows(fits.EVALUATION.read(spark, output))
    assert report == [pytest.approx((len(held_out), model_mae, baseline_mae))]


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    training = [(1, None, 0, 10, 50.0), (2, None, 0, 20, 100.0)]
    for label in (0.0, 1e9):
        write_tables(
            tmp_path, outcomes=[*training, (5, None, 0, 3, label), (10, 8, 0, 3, label)]
        )
        scored_df = fits.train_publish_score(spark, str(tmp_path))
        assert rows(scored_df, "outcome_id", "predicted") == [(5, 15.0), (10, 6.0)]
