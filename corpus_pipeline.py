"""From raw documents to training shards, in five stages.

Each stage consumes the output of the previous one. ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves the
``documents`` schema.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tidewheel.llm.decontamination import drop_contaminated
from tidewheel.llm.frames import scratch_tables, materialize_to_parquet
from tidewheel.llm.mixing import mix_sources, compute_repetition_rates
from tidewheel.llm.near_duplicates import drop_near_duplicates
from tidewheel.llm.queries import TOXICITY_HOLDOUT_FILTER, N_SHARDS, load
from tidewheel.llm.sharding import assign_shards, write_shards
from tidewheel.llm.toxicity import drop_toxic, fit_toxicity
from tidewheel.session import build_session, new_scratch_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the non-holdout labels and drop documents it predicts are toxic."""
    train_labels = load(spark, sf_dir, "labels").where(
        f"NOT ({TOXICITY_HOLDOUT_FILTER})"
    )
    return drop_toxic(docs, fit_toxicity(docs, train_labels, compact=True))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or reparameterised benchmark item."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(docs, compute_repetition_rates(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to shards balanced by byte size, adding ``size``, ``shard`` and ``slot``."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in shared storage.

    Only the final output is retained. Empty input tables produce an empty result. See each
    operator for how it handles nulls, duplicate rows and extra columns.
    """
    docs = load(spark, sf_dir, "documents")
    *intermediate_stages, (_, last_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_to_parquet(
            last_stage(spark, docs, sf_dir), new_scratch_dir(spark)
        )


def main() -> None:
    """Run the pipeline from the command line and write one directory per shard."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds the tables")
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus pipeline"), args.data_dir), args.output)


if __name__ == "__main__":
    main()
