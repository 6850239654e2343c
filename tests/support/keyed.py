"""Keyed rows for testing the ordered operators against plain Python loops."""

import random
from itertools import groupby

import pyarrow as pa

from tests.support.results import sort_rows

ID_DISTRIBUTIONS = ["even_ids", "clustered_ids", "many_copies"]


def make_keyed_rows(distribution, count=400):
    """Return shuffled ``(key, seq, v)`` rows skewed towards two hot keys, one of them null."""
    rng = random.Random(distribution)
    offsets = (
        [-(2**63), -5, 2**40, 2**63 - 10**6] if distribution == "clustered_ids" else [0]
    )
    ids = {rng.choice(offsets) + rng.randrange(10**6) for _ in range(count)}
    rows = [
        (rng.choice([1, 1, None, rng.randrange(2, 30)]), seq, rng.randrange(-20, 100))
        for seq in sorted(ids)
    ]
    rows += rng.sample(rows, 20)
    if distribution == "many_copies":
        rows += [(1, 500_000, 60)] * (count // 2)
    return rng.sample(rows, len(rows))


def frame(spark, rows, columns=("key", "seq", "v")):
    """Create a DataFrame of bigint columns from the given rows."""
    schema = pa.schema((column, pa.int64()) for column in columns)
    table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def group_by_key(rows):
    """Yield ``(key, ids, values)`` for each key, in sorted order."""
    for key, group in groupby(sort_rows(rows), key=lambda row: row[0]):
        _, ids, values = zip(*group)
        yield key, ids, values


def text(values):
    return ", ".join(map(str, values))
