import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.support.keyed import ID_DISTRIBUTIONS, group_by_key, frame, make_keyed_rows
from tests.support.results import sort_rows, get_physical_plan, rows
from tests.support.sessions import create_session_with_settings
from tidewheel.operators.blocks import BLOCK, SPLIT, split_into_blocks
from tidewheel.operators.boundaries import MAX_BLOCKS
from tidewheel.operators.folds import concat_values
from tidewheel.operators.running import Max, Sum, with_running_aggregates
from tidewheel.session import MIN_SPLIT_ROWS


def test_blocks_preserve_sort_order_and_all_rows(keyed):
    input_rows, blocks = keyed
    for _, _, block_ids in group_by_key(rows(blocks.rows, "key", "seq", BLOCK)):
        assert list(block_ids) == sorted(block_ids)
    assert rows(blocks.result()) == sort_rows(input_rows)


def test_only_hot_keys_are_split(keyed):
    _, blocks = keyed
    split_keys = {key for (key,) in rows(blocks.rows.where(SPLIT), "key")}
    assert split_keys == ({1, None} if blocks.any_split else set())


@pytest.mark.parametrize(
    ("key", "order"),
    [
        pytest.param("id % 2", ["id"], id="two keys"),
        pytest.param("IF(id % 3 = 0, NULL, id)", ["id"], id="a third of the keys null"),
        pytest.param("id DIV 100000", ["id"], id="large keys one after the other"),
        pytest.param("0", ["IF(id % 3 = 0, id, id * id * 1000)"], id="uneven ids"),
        pytest.param("0", ["IF(id % 3 = 0, 7, id)", "id"], id="a third at one time"),
        pytest.param(
            "0", ["IF(id % 3 = 0, NULL, id)", "id"], id="a third without time"
        ),
        pytest.param("0", ["IF(id % 3 = 0, 7, id)"], id="a third copies of one row"),
    ],
)
def test_block_size_is_bounded_on_skewed_data(spark, key, order):
    session = create_session_with_settings(spark, {MIN_SPLIT_ROWS.key: 1_000})
    order_columns = {f"order_{index}": expr(sql) for index, sql in enumerate(order)}
    df = session.range(300_000).withColumns({"key": expr(key), **order_columns})
    blocks = split_into_blocks(df, ["key"], list(order_columns))
    block_sizes_df = blocks.rows.groupBy(*blocks.identity).count()
    assert block_sizes_df.agg(F.max("count")).first()[0] < 300_000 / 20


def test_block_count_is_bounded_with_many_shuffle_partitions(spark):
    session = create_session_with_settings(
        spark, {MIN_SPLIT_ROWS.key: 1, "spark.sql.shuffle.partitions": 10**6}
    )
    blocks = split_into_blocks(
        session.range(1, 10**6).selectExpr("id", "id * id * id AS seq"), [], ["seq"]
    )
    session.conf.set("spark.sql.shuffle.partitions", 8)

    assert (
        0.9 * MAX_BLOCKS
        < blocks.rows.select(BLOCK).distinct().count()
        < 1.1 * MAX_BLOCKS
    )
    assert with_running_aggregates(blocks, n=Sum("1")).rows.where("n != id").isEmpty()


@pytest.mark.parametrize("shape", ID_DISTRIBUTIONS)
def test_distinct_removes_duplicates(session, shape):
    input_rows = make_keyed_rows(shape)
    blocks = split_into_blocks(
        frame(session, input_rows), ["key"], ["seq"], distinct=True
    )
    assert rows(blocks.result()) == sort_rows(set(input_rows))


@pytest.mark.parametrize("min_split_rows", [40, 10_000], ids=["split", "unsplit"])
def test_chained_operators_shuffle_and_sort_rows_once(spark, min_split_rows):
    session = create_session_with_settings(spark, {MIN_SPLIT_ROWS.key: min_split_rows})
    blocks = split_into_blocks(
        frame(session, make_keyed_rows("even_ids")), ["key"], ["seq"], distinct=True
    )
    running_max = with_running_aggregates(
        with_running_aggregates(blocks, total=Sum("v")), peak=Max("total")
    )
    main_branch, _, _ = get_physical_plan(
        concat_values(running_max, "v", by=["peak"])
    ).partition("LocalTableScan")
    assert re.findall(r"- (Sort|Exchange) ", main_branch) == ["Sort", "Exchange"]


def test_order_columns_must_be_integers_and_cannot_be_overwritten(spark):
    df = spark.range(3).selectExpr("id", "string(id) AS name")
    with pytest.raises(ValueError, match="int or bigint"):
        split_into_blocks(df, [], ["name"])
    with pytest.raises(ValueError, match="cannot be replaced"):
        with_running_aggregates(split_into_blocks(df, [], ["id"]), id=Sum("1"))
