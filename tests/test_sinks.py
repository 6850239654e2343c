from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support.keyed import frame
from tests.support.results import rows
from tidewheel.sinks import growing, versioned
from tidewheel.sinks.outputs import Output
from tidewheel.sinks.publisher import Publisher
from tidewheel.sinks.versioned import VersionedTable

NUMBERS = Output("numbers", "id bigint")
PRICES = VersionedTable("prices", "key bigint, price bigint", ["key"])


def prices(spark, *pairs):
    return frame(spark, pairs, ("key", "price"))


def make_failing_df(spark):
    return spark.range(3).selectExpr(
        "IF(id = 2, raise_error('failed by the test'), id) AS id"
    )


def test_rows_are_conformed_to_declared_schema(spark, output):
    written_df = NUMBERS.replace(spark.sql("SELECT 'x' AS extra, 5 AS id"), output)
    assert (written_df.dtypes, rows(written_df)) == ([("id", "bigint")], [(5,)])


def test_replace_backs_up_previous_data(spark, output):
    NUMBERS.replace(spark.range(3), output)
    assert rows(NUMBERS.replace(spark.range(7, 8), output)) == [(7,)]
    assert rows(spark.read.parquet(f"{output}/_replaced/numbers/*")) == [
        (0,),
        (1,),
        (2,),
    ]


def test_failed_write_leaves_table_unchanged(spark, output):
    NUMBERS.replace(spark.range(1), output)
    with pytest.raises(PySparkException, match="failed by the test"):
        NUMBERS.replace(make_failing_df(spark), output)
    assert rows(NUMBERS.read(spark, output)) == [(0,)]


def test_nothing_is_published_unless_every_write_succeeds(spark, output):
    writes = NUMBERS.batch(spark.range(1), 0), NUMBERS.batch(make_failing_df(spark), 1)
    with pytest.raises(PySparkException, match="failed by the test"):
        Publisher(spark, output).publish(*writes)
    assert rows(NUMBERS.read(spark, output)) == []


def test_batch_append_is_idempotent(spark, output):
    counts = [
        Publisher(spark, output).publish(NUMBERS.batch(spark.range(1), n))
        for n in (0, 0, 1)
    ]
    assert counts == [1, 0, 1]
    assert rows(NUMBERS.read(spark, output)) == [(0,), (0,)]


def test_publisher_deletes_only_its_own_dirs(spark, output):
    owner = Publisher(spark, output)
    other = Publisher(spark, output)
    owner.publish(NUMBERS.batch(spark.range(1), 0))
    other.discard("numbers/batch=0")
    assert Path(output, "numbers/batch=0").exists()
    owner.discard("numbers/batch=0")
    assert not Path(output, "numbers/batch=0").exists()


def test_upsert_inserts_and_updates_including_nulls(spark, output):
    PRICES.apply(prices(spark, (1, 10), (2, 20), (None, 30)), output)
    PRICES.apply(prices(spark, (2, None), (3, 40), (None, 50)), output)
    assert rows(PRICES.read(spark, output)) == [(None, 50), (1, 10), (2, None), (3, 40)]
    assert rows(PRICES.read(spark, output, before=1)) == [(None, 30), (1, 10), (2, 20)]


def test_changes_are_compacted_into_snapshot(spark, output, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", 2)
    for version in range(4):
        PRICES.apply(prices(spark, (0, version), (version + 1, 0)), output)
    assert PRICES.superseded(spark, output, 4) == [
        "prices/changes-0",
        "prices/changes-1",
    ]
    assert rows(PRICES.read(spark, output)) == [(0, 3), (1, 0), (2, 0), (3, 0), (4, 0)]


def test_read_filters_by_keys(session, output):
    PRICES.apply(prices(session, (1, 10), (2, 20)), output)
    PRICES.apply(prices(session, (1, 11)), output)
    assert rows(PRICES.read(session, output, keys_of=prices(session, (1, 0)))) == [
        (1, 11)
    ]


def test_table_without_keys_is_append_only(spark, output, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", 2)
    journal = VersionedTable("journal", PRICES.schema)
    for price in range(4):
        journal.apply(prices(spark, (1, price)), output)
    assert rows(journal.read(spark, output)) == [(1, 0), (1, 1), (1, 2), (1, 3)]


def test_append_only_table_reads_compacted_dirs_and_prunes_buckets(
    spark, output, monkeypatch
):
    monkeypatch.setattr(growing, "FOLDERS_PER_MERGE", 2)
    log = growing.AppendOnlyTable("log", PRICES.schema, ["key"])
    for batch_id in range(6):
        batch_df = prices(spark, *((key, batch_id) for key in (None, 1, 2, 3)))
        Publisher(spark, output).publish(log.add(batch_df, output, batch_id))

    result_df = log.read(output, 6, keys_of=prices(spark, (None, 0)))
    assert rows(result_df) == [(None, batch_id) for batch_id in range(6)]
    assert len(result_df.inputFiles()) == 2
    assert log.superseded(spark, output, 6) == [
        f"log/upto-{last}" for last in (0, 1, 2, 4)
    ]
