import time

import pytest

from tests.support.results import rows
from tests.support.sessions import create_session_with_settings
from tests.support.tables import write_stream_input, make_reading
from tidewheel.functions.time import HOUR
from tidewheel.plans.ingest import generated
from tidewheel.plans.ingest.transport import relay_readings
from tidewheel.plans.scoring.streams import RESULTS, score_live
from tidewheel.plans.scoring.updates import get_accepted_updates
from tidewheel.session import BATCH_BYTES
from tidewheel.sources.deliveries import by_seq, iter_hourly_loads
from tidewheel.sources.generator import Constant, Uniform, generate
from tidewheel.sources.tables import INT_PAIRS, READINGS, SchemaMismatch
from tidewheel.streaming.runner import stop_after_batch


@pytest.mark.parametrize(
    "columns",
    [
        pytest.param("1L AS pair_id, 2 AS x", id="missing"),
        pytest.param("1L AS pair_id, 2 AS x, 3 AS y, 4 AS z", id="extra"),
        pytest.param("1L AS pair_id, 2 AS x, '3' AS y", id="other type"),
    ],
)
def test_read_rejects_schema_mismatch(spark, output, columns):
    spark.sql(f"SELECT {columns}").write.parquet(output)
    with pytest.raises(SchemaMismatch, match="int_pairs is"):
        INT_PAIRS.read(spark, output)


def test_read_accepts_any_column_order(spark, output):
    spark.sql("SELECT 3 AS y, 1L AS pair_id, 2 AS x").write.parquet(output)
    assert rows(INT_PAIRS.read(spark, output)) == [(1, 2, 3)]


def test_deliveries_are_consecutive_and_keep_duplicates_together(spark, odd_tables):
    readings_df = READINGS.load(spark, odd_tables)
    assignments = sorted(set(rows(readings_df.select("seq", by_seq(readings_df, 3)))))
    ids, delivery_ids = zip(*assignments)
    assert len(set(ids)) == len(ids)
    assert list(delivery_ids) == sorted(delivery_ids) and set(delivery_ids) == {0, 1, 2}


def test_order_independent_job_splits_backlog_into_batches(spark, tmp_path, output):
    for seq in range(3):
        input_dir = write_stream_input(
            tmp_path / "in", "readings", [make_reading(seq, 0)]
        )
    stream = relay_readings(
        create_session_with_settings(spark, {BATCH_BYTES.key: 1}), input_dir, output
    )
    stream.awaitTermination()
    assert [progress.numInputRows for progress in stream.recentProgress] == [1, 1, 1]


def test_hourly_loads_are_in_chronological_order(spark, tmp_path):
    records = [
        make_reading(1, 0, at=36_000),
        make_reading(2, 0, at=-1),
        make_reading(3, 0, at=7_200),
    ]
    loads = iter_hourly_loads(
        READINGS.read(spark, write_stream_input(tmp_path, "readings", records))
    )
    assert [(hour_us // HOUR, rows(load_df, "seq")) for hour_us, load_df in loads] == [
        (-1, [(2,)]),
        (2, [(3,)]),
        (10, [(1,)]),
    ]


def test_larger_row_count_preserves_earlier_generated_rows(spark):
    small, large = (
        rows(generate(spark, n, v=Uniform(6, seed=3), c=Constant(2))) for n in (10, 200)
    )
    assert small == large[:10]
    assert {row[1:] for row in large} == {(v, 2) for v in range(6)}


def stop_after(stream, n_batches):
    while stream.isActive and len(stream.recentProgress) < n_batches:
        time.sleep(0.1)
    stop_after_batch(stream)


def test_generated_stream_matches_generated_table(spark, output):
    for _ in range(2):
        stop_after(
            generated.emit_values(spark, output, rows_per_batch=50, every="0 seconds"),
            2,
        )
    streamed = rows(generated.VALUES.read(spark, output))
    assert len(streamed) >= 150
    assert streamed == rows(
        generated.generate_values(spark, output, n_rows=len(streamed))
    )


def test_generated_streams_work_as_job_inputs(spark, tmp_path, output):
    data_dir = str(tmp_path / "data")
    control_dir = str(tmp_path / "control")
    stop_after(generated.emit_updates(spark, control_dir, every="0 seconds"), 5)
    stop_after(
        generated.emit_readings(spark, data_dir, constant=2, every="0 seconds"), 2
    )
    score_live(
        spark, f"{data_dir}/readings", f"{control_dir}/param_updates", output
    ).awaitTermination()

    updates_df = get_accepted_updates(
        generated.GENERATED_UPDATES.read(spark, control_dir)
    )
    _, multiplier = rows(updates_df, "update_id", "multiplier")[-1]
    n_readings = generated.GENERATED_READINGS.read(spark, data_dir).count()
    scores = rows(RESULTS.read(spark, output, "kind = 'data'"), "id", "result")
    assert scores == [(seq, 2 * multiplier) for seq in range(n_readings)]
