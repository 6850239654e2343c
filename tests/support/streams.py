"""Run a streaming job one micro-batch at a time."""

from tests.support.tables import write_stream_input


def run_in_batches(spark, job, base_dir, *batches, **options):
    """Restart ``job`` for each batch (rows keyed by input table) and return the output path."""
    output = str(base_dir / "output")
    for batch in batches:
        inputs = [
            write_stream_input(base_dir / name, name, rows)
            for name, rows in batch.items()
        ]
        job(spark, *inputs, output, **options).awaitTermination()
    return output
