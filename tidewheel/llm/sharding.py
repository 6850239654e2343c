"""Partition a corpus into shards, minimizing the largest shard without splitting any group.

Groups are ordered by hash, and each shard is a contiguous range of groups. The search for the
minimum capacity avoids collecting every group. It starts from aggregates over coarse key ranges,
and Spark refines only the ranges near shard boundaries, until every boundary falls between two
groups. The data collected grows with the shard count and the logarithm of the group count.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tidewheel.llm.frames import materialize_with_metrics, get_unused_column_names
from tidewheel.llm.minimax import MinimaxPartition, GroupRange
from tidewheel.operators.joins import join_lookup_table
from tidewheel.session import checkpointed

log = logging.getLogger(__name__)

# Key bits added per refinement. Ranges of at most 2**FAN_OUT_BITS groups split into single groups.
FAN_OUT_BITS = 8
# Boundaries shift slightly as capacity grows, so also refine this many groups on either side.
MARGIN_GROUPS = 64
# Target rows per cell, a hash bucket of a shard. Having many cells per task balances the load.
CELL_ROWS = 256


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    group: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Add each row's ``size``, ``shard`` and ``slot`` (its zero-based position in the shard).

    Slots follow a deterministic pseudo-random order. All input rows and columns are preserved,
    including rows with null or duplicate ids; existing columns with the three new names are
    replaced. A group larger than an even share determines the capacity, and the remaining groups
    are spread over the other shards. With too few groups the trailing shards are empty, and empty
    input produces no rows.

    Args:
        group: grouping key; rows with equal keys share a shard. Defaults to the text, with null
            treated as empty.
        size: row size as a positive integer; null and values below 1 count as 1. Defaults to the
            text's byte length plus 1.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be positive, not {n_shards}")
    text = coalesce("text", lit(""))
    size = octet_length(text) + 1 if size is None else size
    key_col, hash_col, cell_col, offset_col, occurrence_col = get_unused_column_names(
        docs, "key", "draw", "cell", "offset", "copy"
    )
    df = docs.withColumns(
        {
            key_col: xxhash64(text if group is None else group),
            hash_col: xxhash64("doc_id", "text"),
            "size": greatest(size, lit(1)).cast("bigint"),
        }
    )
    metadata = checkpointed(df.select(key_col, hash_col, "size"))
    skewed_hashes = (
        metadata.groupBy(hash_col)
        .count()
        .where(f"count > {CELL_ROWS}")
        .select(hash_col)
    )
    skewed_hashes, (n_skewed,) = materialize_with_metrics(
        skewed_hashes, checkpointed, count("*")
    )
    if n_skewed:
        df = _reassign_skewed_draws(df, skewed_hashes, hash_col)
        metadata = checkpointed(df.select(key_col, hash_col, "size"))
    boundaries, max_rows = _find_shard_boundaries(
        metadata.select(col(key_col).alias("key"), "size"), n_shards
    )

    # Number rows per cell, so that no single task processes a whole shard or a very large group.
    partition_cols = {
        "shard": expr(_binary_search_sql(key_col, boundaries)),
        cell_col: pmod(hash_col, lit(math.ceil(max_rows / CELL_ROWS) or 1)),
    }
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy(cell_col))
    counts = metadata.withColumns(partition_cols).groupBy("shard", cell_col).count()
    offsets = counts.select(
        "shard", cell_col, (running_count - col("count")).alias(offset_col)
    )
    # Number duplicate rows first, so that hashing scatters them instead of leaving them adjacent.
    duplicate_window = Window.partitionBy("shard", cell_col, hash_col).orderBy("size")
    cell_window = Window.partitionBy("shard", cell_col).orderBy(
        xxhash64(hash_col, occurrence_col)
    )
    numbered = (
        df.withColumns(partition_cols)
        .join(offsets.hint("shuffle_hash"), ["shard", cell_col])
        .withColumn(occurrence_col, row_number().over(duplicate_window))
        .withColumn("slot", col(offset_col) + row_number().over(cell_window) - 1)
    )
    added_cols = ["size", "shard", "slot"]
    input_cols = (
        "`" + name.replace("`", "``") + "`" for name in docs.drop(*added_cols).columns
    )
    return numbered.select(*input_cols, *added_cols)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`assign_shards` as ``shard=<n>`` partitions in a new directory.

    Each shard's Parquet files hold consecutive slots when read in filename order.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def _reassign_skewed_draws(
    df: DataFrame, skewed_hashes: DataFrame, hash_col: str
) -> DataFrame:
    """Salt each row hash found in ``skewed_hashes`` to spread those rows across cells.

    The salt is a row number assigned partition by partition. The set of salts is the same
    regardless of how the rows are partitioned.
    """
    partition_col, row_num_col, offset_col = get_unused_column_names(
        df, "part", "place", "offset"
    )
    skewed_rows = join_lookup_table(df, skewed_hashes, [hash_col], "left_semi")
    # Checkpoint the partition assignment, because a retried task could receive different rows.
    skewed_rows = checkpointed(
        skewed_rows.withColumn(partition_col, spark_partition_id())
    )
    n_preceding = F.sum("count").over(
        Window.partitionBy(hash_col).orderBy(partition_col)
    ) - col("count")
    offsets = (
        skewed_rows.groupBy(hash_col, partition_col)
        .count()
        .select(hash_col, partition_col, n_preceding.alias(offset_col))
    )
    row_num = row_number().over(
        Window.partitionBy(hash_col, partition_col).orderBy("size")
    )
    salted = (
        join_lookup_table(
            skewed_rows.withColumn(row_num_col, row_num),
            offsets,
            [hash_col, partition_col],
        )
        .withColumn(hash_col, xxhash64(hash_col, col(offset_col) + col(row_num_col)))
        .drop(partition_col, row_num_col, offset_col)
    )
    return join_lookup_table(df, skewed_hashes, [hash_col], "left_anti").union(salted)


def _find_shard_boundaries(df: DataFrame, n_shards: int) -> tuple[list[int], int]:
    """Return the start keys of non-empty shards after the first, and the maximum rows per shard."""
    groups = checkpointed(
        df.groupBy("key").agg(F.sum("size").alias("size"), count("*").alias("n_rows"))
    )
    ranges = _collect_group_ranges(
        groups, lit(64 - n_shards.bit_length() - FAN_OUT_BITS // 2)
    )
    if not ranges:
        return [], 0
    while (partition := MinimaxPartition(ranges, n_shards)).undecided:
        coarse_ranges = _find_nearby_splittable_ranges(ranges, partition.undecided)
        refined_ranges = _collect_group_ranges(groups, _refinement_shift(coarse_ranges))
        ranges = sorted({*ranges} - coarse_ranges | {*refined_ranges})
    log.info("%d shards need a capacity of %d", n_shards, partition.capacity)

    split_indices = partition.cuts()
    shards = (
        ranges[start:end] for start, end in pairwise([0, *split_indices, len(ranges)])
    )
    max_rows = max(sum(key_range.n_rows for key_range in shard) for shard in shards)
    return [
        ranges[index].first_key for index in split_indices if index < len(ranges)
    ], max_rows


def _collect_group_ranges(groups: DataFrame, shift: Column) -> list[GroupRange]:
    """Aggregate groups with a non-null ``shift`` into key ranges and collect them in key order."""
    ranges = (
        groups.withColumn("shift", shift)
        .where("shift IS NOT NULL")
        .groupBy("shift", expr("shiftright(key, shift)"))
        .agg(
            F.min("key").alias("first_key"),
            F.sum("size").alias("size"),
            F.max("size").alias("largest"),
            count("*").alias("n_groups"),
            F.sum("n_rows").alias("n_rows"),
        )
    )
    return sorted(
        GroupRange(*row) for row in ranges.select(*GroupRange._fields).collect()
    )


def _find_nearby_splittable_ranges(
    ranges: Sequence[GroupRange], indices: Sequence[int]
) -> set[GroupRange]:
    """Return the multi-group ranges at ``indices`` or within the margin around them."""
    nearby = set()
    for index in indices:
        radius = math.ceil(MARGIN_GROUPS / ranges[index].n_groups)
        nearby.update(ranges[max(index - radius, 0) : index + radius + 1])
    return {key_range for key_range in nearby if key_range.n_groups > 1}


def _refinement_shift(coarse_ranges: set[GroupRange]) -> Column:
    """Return the bit shift that refines the range of ``key``, or null outside ``coarse_ranges``."""
    prefixes_by_shift = defaultdict(list)
    for key_range in coarse_ranges:
        new_shift = (
            max(key_range.shift - FAN_OUT_BITS, 0)
            if key_range.n_groups > 2**FAN_OUT_BITS
            else 0
        )
        prefixes_by_shift[key_range.shift, new_shift].append(
            f"{key_range.first_key >> key_range.shift}L"
        )
    cases = (
        f"WHEN shiftright(key, {shift}) IN ({', '.join(prefixes)}) THEN {new_shift}"
        for (shift, new_shift), prefixes in prefixes_by_shift.items()
    )
    return expr(f"CASE {' '.join(cases)} END")


def _binary_search_sql(key_col: str, bounds: Sequence[int], offset: int = 0) -> str:
    """Build SQL that counts the sorted ``bounds`` at or below ``key_col`` using binary search."""
    if not bounds:
        return str(offset)
    middle = len(bounds) // 2
    left_sql = _binary_search_sql(key_col, bounds[:middle], offset)
    right_sql = _binary_search_sql(key_col, bounds[middle + 1 :], offset + middle + 1)
    return f"IF({key_col} < {bounds[middle]}L, {left_sql}, {right_sql})"
