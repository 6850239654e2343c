"""Detect skewed keys and compute their block boundaries from a bounded sample.

Sampling only affects load balancing. Results are the same for any choice of boundaries.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, rand

from tidewheel.session import MAX_COLLECTED_VALUES, MIN_SPLIT_ROWS, get_parallelism

log = logging.getLogger(__name__)

# A key is split if it has more than a quarter of the average number of rows per task.
KEYS_PER_TASK = 4
# Number of blocks for the smallest split key. Smaller blocks balance better across tasks.
MIN_BLOCKS_PER_KEY = 4
# Together these cap the sample at about half a million rows, regardless of input size.
MAX_BLOCKS = 32_768
SAMPLES_PER_BLOCK = 16

# A row's values in the sort columns.
Position = tuple[int | None, ...]


@dataclass(frozen=True)
class LargeKeys:
    """Sampled rows of the skewed keys that need splitting, returned by :func:`find_large_keys`.

    Attributes:
        key_hash: SQL expression that hashes the key columns.
        order: integer columns that sort the rows within a key.
        limit: row count above which a key is split.
        stride: number of sampled rows per block.
        positions: sorted positions of the sampled rows for each key hash, in ascending hash order.
    """

    key_hash: str
    order: Sequence[str]
    limit: int
    stride: int
    positions: dict[int, list[Position]]

    def condition(self) -> str:
        """Return a SQL predicate that matches rows with a skewed key."""
        hashes = ", ".join(f"{value}L" for value in self.positions)
        return f"{self.key_hash} IN ({hashes})" if hashes else "false"

    def longest(self) -> int:
        """Return an approximate upper bound on the number of rows per key."""
        max_samples = max(map(len, self.positions.values()), default=0)
        return max(
            self.limit, self.limit * max_samples // (self.stride * MIN_BLOCKS_PER_KEY)
        )

    def has_large_ties(self) -> bool:
        """Return whether the rows tied at one position exceed a block. Ties cannot be split."""
        boundaries = self._cut_points()
        return len(set(boundaries)) < len(boundaries)

    def with_block(self, df: DataFrame, name: str) -> DataFrame:
        """Add a block number column that is non-decreasing in each key's sort order."""
        block_expr = self._equal_ranges() if self.positions else "0"
        if block_expr is None:
            df, block_expr = self._with_rank(df, name), name
        return df.withColumn(name, expr(f"IF({self.condition()}, {block_expr}, 0)"))

    def _cut_points(self) -> list[Position]:
        """Return the sorted block boundaries as ``(hash, *position)`` tuples."""
        stride = self.stride
        return [
            (key, *pos)
            for key, samples in self.positions.items()
            for pos in samples[stride::stride]
        ]

    def _equal_ranges(self) -> str | None:
        """Return SQL for equal-width buckets on the first sort column, or None if they are skewed.

        IDs and timestamps are usually uniform enough, and division is much cheaper than a search.
        """
        values_by_key = [
            np.array(
                [
                    -np.inf if position[0] is None else position[0]
                    for position in samples
                ],
                float,
            )
            for samples in self.positions.values()
        ]
        # Nulls and outliers go to the underflow and overflow buckets.
        trimmed = [
            _trim_ends(values, self.stride * (MIN_BLOCKS_PER_KEY - 1))
            for values in values_by_key
        ]
        low = min(values[0] for values in trimmed)
        high = max(values[-1] for values in trimmed)
        n_buckets = max(map(len, values_by_key)) // self.stride
        while (
            -np.inf < low < high and (n_buckets + 2) * len(values_by_key) <= MAX_BLOCKS
        ):
            edges = np.linspace(low, high, n_buckets + 1)
            max_bucket_size = max(
                np.bincount(np.digitize(values, edges)).max()
                for values in values_by_key
            )
            if max_bucket_size <= self.stride * MIN_BLOCKS_PER_KEY:
                return f"int(coalesce(width_bucket({self.order[0]}, {low}D, {high}D, {n_buckets}), 0))"
            n_buckets *= 2
        return None

    def _with_rank(self, df: DataFrame, name: str) -> DataFrame:
        """Add the number of boundaries at or before each row. Works for any distribution.

        The binary search is unrolled into one projection per level so that it stays in generated
        code. Each level embeds only the pivots it can visit.
        """
        boundaries = self._cut_points()
        fields = ["_hash", *self.order]
        boundary_type = f"struct<{', '.join(f'{field}: bigint' for field in fields)}>"
        position = f"cast(struct({', '.join((self.key_hash, *self.order))}) AS {boundary_type})"

        df = df.selectExpr("*", f"{position} AS _position", f"0 AS {name}")
        for level in reversed(range(len(boundaries).bit_length())):
            pivots = boundaries[2**level - 1 :: 2 ** (level + 1)]
            pivots_json = json.dumps(
                [dict(zip(fields, boundary)) for boundary in pivots]
            )
            pivot = f"get(from_json('{pivots_json}', 'array<{boundary_type}>'), {name})"
            df = df.withColumn(
                name, expr(f"2 * {name} + IF(_position >= {pivot}, 1, 0)")
            )
        return df.drop("_position")


def find_large_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> LargeKeys:
    """Detect skewed keys in a single scan of ``df``.

    The initial sample is dense enough for the smallest block size. Its size gives an estimate of
    the row count, which determines the downsampling rate. If the sample is too large to collect,
    it is counted and downsampled on the executors.
    """
    spark = df.sparkSession
    key_hash = f"xxhash64({', '.join(keys)})" if keys else "0L"
    max_keys = min(
        KEYS_PER_TASK * get_parallelism(spark), MAX_BLOCKS // MIN_BLOCKS_PER_KEY
    )
    max_sample_rows = min(
        MAX_COLLECTED_VALUES.get(spark), MAX_BLOCKS * SAMPLES_PER_BLOCK
    )
    _, max_fraction = _get_sampling_params(MIN_SPLIT_ROWS.get(spark))
    sample_df = df.selectExpr(f"{key_hash} AS _hash", *order).sample(
        max_fraction, seed=0
    )
    sample_df = sample_df.withColumn("_draw", rand(seed=1) * max_fraction).persist()
    try:
        sample = sample_df.limit(max_sample_rows).toArrow()
        is_complete = len(sample) < max_sample_rows
        n_rows = round(
            (len(sample) if is_complete else sample_df.count()) / max_fraction
        )
        threshold = max(MIN_SPLIT_ROWS.get(spark), n_rows // max_keys)
        stride, fraction = _get_sampling_params(threshold)
        if not is_complete:
            sample = sample_df.where(col("_draw") < fraction).toArrow()
    finally:
        sample_df.unpersist()

    downsampled = sample.filter(pc.less(sample["_draw"], fraction)).drop_columns(
        "_draw"
    )
    rows = zip(*(column.to_pylist() for column in downsampled.columns))
    positions = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    ):
        positions[row[0]].append(row[1:])
    skewed = {
        key: samples
        for key, samples in positions.items()
        if len(samples) > stride * MIN_BLOCKS_PER_KEY
    }
    log.info(
        "about %d rows by %s: %d keys have over %d",
        n_rows,
        list(keys),
        len(skewed),
        threshold,
    )
    return LargeKeys(key_hash, order, threshold, stride, skewed)


def _get_sampling_params(split_threshold: int) -> tuple[int, float]:
    """Return the samples per block and the sampling fraction for ``split_threshold``."""
    block_rows = max(split_threshold // MIN_BLOCKS_PER_KEY, 1)
    stride = min(SAMPLES_PER_BLOCK, block_rows)
    return stride, stride / block_rows


def _trim_ends(values: np.ndarray, max_trim: int) -> np.ndarray:
    margin = min(max_trim, len(values) // MIN_BLOCKS_PER_KEY)
    return values[margin:-margin]
