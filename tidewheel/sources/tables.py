"""Input tables, their declared schemas, and batch and streaming readers.

The first six tables are collector logs. The collector assigns each message an id and an arrival
timestamp and writes it at least once, so rows with the same id are duplicates. Files are unordered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, raise_error, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tidewheel.folders import FileSystem
from tidewheel.session import BATCH_BYTES, ORDERED_BATCH_BYTES

# SQL expression for a message's arrival time in epoch microseconds, valid for any of the logs.
ARRIVAL_US = "unix_micros(arrival_ts)"

# Per-type sentinels that a stream reads when a file is missing a column. Null would look like
# valid data. Ints are widened to bigint so that their sentinel lies outside the int range.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9187201950435737471L",
    "double": "-1.2345678901234567E-301D",
    "string": "'absent column 7f3c9a1e5b8d4026'",
    "timestamp": "TIMESTAMP '9871-02-03 04:05:06.789123Z'",
}
_EXISTS_DEFAULT_KEY = "EXISTS_DEFAULT"


class SchemaMismatch(ValueError):
    """Raised when the stored schema does not match the declared schema."""


@dataclass(frozen=True)
class Table:
    """A Parquet table, stored as a single file or a directory that is read recursively."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its path under ``data_dir``."""
        return self.read(spark, self.path(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table and validate its schema, as Spark would read a missing column as null."""
        reader = spark.read.option("recursiveFileLookup", True)
        actual_dtypes = reader.parquet(path).dtypes
        df = reader.schema(self.schema).parquet(path)
        if sorted(actual_dtypes) != sorted(df.dtypes):
            actual_schema = ", ".join(
                f"{name} {data_type}" for name, data_type in actual_dtypes
            )
            raise SchemaMismatch(
                f"{path} holds ({actual_schema}), but {self.name} is ({self.schema})"
            )
        return df

    def read_stream(
        self, spark: SparkSession, path: str, *, any_order: bool = False
    ) -> DataFrame:
        """Read the table as a stream.

        Files that arrive together are unordered, so each micro-batch reads all new files. A
        backlog is split only if the job accepts rows in ``any_order``, or if the session sets
        ``ORDERED_BATCH_BYTES`` to indicate that the files were written in order.

        If a column used by the job is missing from a file or has an incompatible type, the
        micro-batch fails before anything is committed.
        """
        declared_schema = StructType.fromDDL(self.schema)
        read_schema = StructType(
            [_with_missing_column_sentinel(field) for field in declared_schema]
        )
        stream = _load_file_stream(
            spark,
            spark.readStream.format("parquet").schema(read_schema),
            path,
            any_order,
        )
        return stream.select(*map(self._required, declared_schema, read_schema))

    def _required(self, declared_field: StructField, read_field: StructField) -> Column:
        column = col(declared_field.name)
        error_message = f"{SchemaMismatch.__name__}: a file of {self.name} lacks column {declared_field.name}"
        is_missing = column == expr(read_field.metadata[_EXISTS_DEFAULT_KEY])
        validated = when(is_missing, raise_error(error_message)).otherwise(column)
        return validated.cast(declared_field.dataType).alias(declared_field.name)


def _with_missing_column_sentinel(field: StructField) -> StructField:
    """Return the field for streaming reads, defaulting to its type's sentinel (null if none)."""
    read_type = LongType() if field.dataType == IntegerType() else field.dataType
    sentinel = _MISSING_COLUMN_SENTINELS.get(read_type.simpleString(), "NULL")
    return StructField(field.name, read_type, metadata={_EXISTS_DEFAULT_KEY: sentinel})


def read_line_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream a directory of plain UTF-8 text files, in any order, as the column ``line_text``."""
    return _load_file_stream(
        spark, spark.readStream.format("text"), path, any_order=True
    ).toDF("line_text")


def _load_file_stream(
    spark: SparkSession, reader: DataStreamReader, path: str, any_order: bool
) -> DataFrame:
    max_bytes_setting = BATCH_BYTES if any_order else ORDERED_BATCH_BYTES
    reader = reader.option("maxBytesPerTrigger", max_bytes_setting.get(spark))
    if FileSystem(spark, path).is_file(path):
        # File streams accept a directory or glob but not a single file, so wrap the name in a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.option("recursiveFileLookup", True).load(path)


# Integer readings sent by feeds. A run is one execution of a feed's source; event_ts comes from
# the sender's clock.
READINGS = Table(
    "readings",
    "seq bigint, feed_id bigint, run_id bigint, event_ts timestamp, arrival_ts timestamp, v int",
)
# Text lines received from connections.
TEXT_LINES = Table(
    "text_lines",
    "line_id bigint, conn_id bigint, arrival_ts timestamp, line_text string",
)
# Unparsed integer messages.
RAW_FRAMES = Table(
    "raw_frames",
    "frame_id bigint, feed_id bigint, arrival_ts timestamp, payload string",
)
# Proposed updates to the global scoring multiplier.
PARAM_UPDATES = Table(
    "param_updates",
    "update_id bigint, issued_ts timestamp, arrival_ts timestamp, val int",
)
# Per-feed changes to the multiplier (val) or alert threshold. Null leaves a setting unchanged.
FEED_PARAMS = Table(
    "feed_params",
    "change_id bigint, feed_id bigint, issued_ts timestamp, arrival_ts timestamp, val int, "
    "threshold int",
)
# Labelled examples: a value sent by a feed and its ground-truth score.
OUTCOMES = Table(
    "outcomes",
    "outcome_id bigint, feed_id bigint, arrival_ts timestamp, v int, actual double",
)
# Input to the feedback loops: an original value x and a counter y.
INT_PAIRS = Table("int_pairs", "pair_id bigint, x int, y int")
# State saved by a previous deployment, per feed and parity. A higher state_id is more recent.
SAVED_STATE = Table(
    "saved_state",
    "state_id bigint, feed_id bigint, parity int, saved_ts timestamp, total bigint, "
    "history array<int>",
)
# Feed dimension table, with each feed's expected interval between records and its value bound.
FEEDS = Table(
    "feeds",
    "feed_id bigint, host string, port int, site string, period_ms int, value_bound int",
)
# Long text documents in multiple languages.
DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
