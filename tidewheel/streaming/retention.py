"""Find obsolete files from previous runs of a job. A run never deletes another run's files."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidewheel.folders import FileSystem
from tidewheel.sinks import growing, versioned
from tidewheel.streaming.runner import get_last_committed_batch


def obsolete_folders(spark: SparkSession, output: str) -> list[str]:
    """List the directories in a job's output that neither the job nor new readers still need.

    These hold replaced outputs, and state that neither the last committed batch nor any later
    batch depends on. They are safe to delete while the job is running.
    """
    fs = FileSystem(spark, output)
    last_committed_id = get_last_committed_batch(spark, output)
    state_tables = [f"_state/{name}" for name in fs.names(f"{output}/_state/*")]
    obsolete_dirs = fs.names(f"{output}/_replaced")
    for name in (*state_tables, *fs.names(f"{output}/[a-z]*")):
        obsolete_dirs += versioned.superseded_folders(
            spark, output, name, last_committed_id
        )
        obsolete_dirs += growing.list_superseded_dirs(
            spark, output, name, last_committed_id
        )
    return [f"{output}/{directory}" for directory in obsolete_dirs]
