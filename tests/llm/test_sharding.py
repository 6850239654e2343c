from collections import Counter
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.llm import brute_force
from tests.llm.corpora import documents, create_documents
from tests.support.results import rows
from tidewheel.llm.minimax import MinimaxPartition, GroupRange
from tidewheel.llm.sharding import assign_shards, write_shards


@pytest.mark.parametrize(
    "n_documents, n_shards", [(40, 16), (3000, 16), (60_000, 3), (50, 1)]
)
def test_minimizes_max_shard_size_while_preserving_hash_order(
    spark, n_documents, n_shards
):
    text_expr = "concat(id DIV 2, repeat('é', pmod(hash(id DIV 2), 60))) AS text"
    sharded_df = assign_shards(
        spark.range(n_documents).selectExpr("id AS doc_id", text_expr), n_shards
    )
    assignments = rows(sharded_df.selectExpr("xxhash64(text)", "shard", "slot", "size"))

    group_sizes, shard_sizes = Counter(), Counter()
    for key, shard, _, size in assignments:
        group_sizes[key] += size
        shard_sizes[shard] += size
    assert len(assignments) == n_documents and sorted(shard_sizes) == list(
        range(n_shards)
    )
    assert max(shard_sizes.values()) == brute_force.find_min_capacity(
        list(group_sizes.values()), n_shards
    )
    assert all(
        a[1] <= b[1] and (a[0] != b[0] or a[1] == b[1])
        for a, b in pairwise(assignments)
    )
    assert brute_force.has_contiguous_slots(row[1:3] for row in assignments)


def test_large_group_stays_in_one_shard_regardless_of_partitioning(session):
    docs = create_documents(
        session, ["copy" if i % 3 == 0 else f"{i:04d}" for i in range(6000)]
    )
    assignments = rows(assign_shards(docs, 16), "doc_id", "shard", "slot")
    assert assignments == rows(
        assign_shards(docs.repartition(5), 16), "doc_id", "shard", "slot"
    )
    assert len({shard for doc_id, shard, _ in assignments if doc_id % 3 == 0}) == 1
    counts = Counter(shard for _, shard, _ in assignments)
    assert len(counts) == 16 and max(counts.values()) == 2000
    assert brute_force.has_contiguous_slots(row[1:] for row in assignments)


def test_slot_assignment_spreads_skewed_duplicates_across_tasks(session):
    ids_df = session.range(0, 60_000, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, 0, id) AS doc_id"
    )
    docs = ids_df.selectExpr(
        "*", "string(doc_id) AS text", "1 AS count", "2 AS `a.b`", "3 AS _part"
    )
    sharded_df = assign_shards(docs, 4)
    assignments = rows(sharded_df)
    assert assignments == rows(assign_shards(docs.repartition(7), 4))
    assert [row[:5] for row in assignments] == rows(docs)
    assert brute_force.has_contiguous_slots(row[-2:] for row in assignments)
    assert len({row[-2] for row in assignments if row[0] == 0}) == 1

    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    counts_by_id_and_partition = Counter(
        rows(sharded_df.select("doc_id", spark_partition_id()))
    )
    assert max(counts_by_id_and_partition.values()) < 0.6 * 20_000


def test_null_and_duplicate_rows_get_distinct_slots(spark):
    docs = documents(spark, [(None, None), (1, ""), (1, ""), (None, "")])
    assert rows(assign_shards(docs, 4), "size", "shard", "slot") == [
        (1, 0, i) for i in range(4)
    ]


def test_writes_shards_in_slot_order_with_custom_group_and_size(spark, output):
    docs = documents(spark, [(i, "text", None, f"s{i % 8}") for i in range(80)])
    write_shards(assign_shards(docs, 4, group=col("source"), size=lit(2)), output)
    for shard in range(4):
        files = sorted(Path(output).glob(f"shard={shard}/*.parquet"))
        shard_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in shard_rows] == list(range(20))
        assert len({row["source"] for row in shard_rows}) == 2


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from([1, 2, 3, 5, 8, 60]), min_size=1, max_size=30),
    st.integers(1, 8),
)
def test_minimax_partition_minimizes_capacity_and_empty_partitions(sizes, n_parts):
    group_ranges = [
        GroupRange(key, 0, size, size, 1, 1) for key, size in enumerate(sizes)
    ]
    partition = MinimaxPartition(group_ranges, n_parts)
    part_sizes = [
        sum(sizes[a:b]) for a, b in pairwise([0, *partition.cuts(), len(sizes)])
    ]
    assert (
        not partition.undecided
        and len(part_sizes) == n_parts
        and sum(part_sizes) == sum(sizes)
    )
    assert (
        max(part_sizes)
        == partition.capacity
        == brute_force.find_min_capacity(sizes, n_parts)
    )
    assert sum(part_size > 0 for part_size in part_sizes) == min(n_parts, len(sizes))
