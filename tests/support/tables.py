"""Write input tables without Spark. Timestamps are given in epoch microseconds."""

import os
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tidewheel.functions.time import SECOND
from tidewheel.sources import tables

SCHEMAS = {
    t.name: t.schema for t in vars(tables).values() if isinstance(t, tables.Table)
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
}


def make_reading(seq, v, *, at=0, arrived=None, feed=1, run=1):
    """Return a ``readings`` row with event time ``at`` and arrival time ``arrived``.

    Both are given in seconds. The arrival time defaults to the event time.
    """
    event_us = None if at is None else int(at * SECOND)
    arrival_us = (event_us or 0) if arrived is None else int(arrived * SECOND)
    return seq, feed, run, event_us, arrival_us, v


def write_table(path, name, rows):
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        (column, ARROW_TYPES[data_type]) for column, data_type in columns
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )
    return str(path)


def write_tables(data_dir, **rows_by_table):
    for name, rows in rows_by_table.items():
        write_table(Path(data_dir) / f"{name}.parquet", name, rows)
    return str(data_dir)


def write_stream_input(input_dir, name, rows):
    """Atomically add one Parquet file to a stream's input directory."""
    os.makedirs(input_dir, exist_ok=True)
    temp_file = Path(write_table(Path(input_dir) / f".{uuid.uuid4().hex}", name, rows))
    temp_file.rename(temp_file.with_name(f"{temp_file.name[1:]}.parquet"))
    return str(input_dir)


def run_sql(sql, data_dir):
    """Run DuckDB SQL over a directory of Parquet tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()
