"""A job's output tables, each with a declared schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewheel.folders import FileSystem
from tidewheel.sinks.publisher import Publisher, PendingWrite


def get_schema_ddl(df: DataFrame) -> str:
    """Return the schema of ``df`` as a DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast the columns of ``df`` to match the DDL string ``schema``."""
    return df.to(StructType.fromDDL(schema))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty and prunes from query plans."""
    return spark.sql(f"SELECT inline(cast(NULL AS array<struct<{schema}>>)) LIMIT 0")


@dataclass(frozen=True)
class Output:
    """A Parquet table at ``<root>/<name>`` that is either fully overwritten or appended to.

    Attributes:
        schema: the schema as a DDL string. Rows are conformed to it on write.
        partition_by: the partition columns.
    """

    name: str
    schema: str
    partition_by: Sequence[str] = ()

    def read(self, spark: SparkSession, root: str, where: str = "true") -> DataFrame:
        """Read the rows written so far. ``where`` may filter on ``batch`` for an appended table."""
        table_dir = f"{root}/{self.name}"
        if not FileSystem(spark, table_dir).exists(table_dir):
            return create_empty_df(spark, self.schema)
        return conform_to_schema(
            spark.read.schema(self.schema).parquet(table_dir).where(where), self.schema
        )

    def replace(self, rows: DataFrame, root: str) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back."""
        write = PendingWrite(
            self.name,
            conform_to_schema(rows, self.schema),
            self.partition_by,
            replaces=True,
        )
        Publisher(rows.sparkSession, root).publish(write)
        return self.read(rows.sparkSession, root)

    def batch(
        self, rows: DataFrame, batch_id: int | str, *, replaces: bool = False
    ) -> PendingWrite:
        """Return a pending write that appends ``rows`` as the partition ``batch=<batch_id>``."""
        partition_dir = f"{self.name}/batch={batch_id}"
        return PendingWrite(
            partition_dir,
            conform_to_schema(rows, self.schema),
            self.partition_by,
            replaces,
        )
