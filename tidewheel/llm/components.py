"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode

from tidewheel.llm.frames import Materializer, salted_join
from tidewheel.llm.kernels.forests import contract
from tidewheel.session import MAX_COLLECTED_VALUES, estimate_task_count

_FOREST_SCHEMA = "node bigint, component bigint"


def connected_components(
    edges: DataFrame, materialize: Materializer, n_edges: int | None = None
) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, the smallest node id it can reach.

    Each task contracts a bounded partition of the edges into stars. Every node is then relinked to
    its smallest grandparent, and the edges are repartitioned by node and contracted again. These are
    the large-star and small-star steps of Kiveris et al. (2014), which converge in few iterations.

    Args:
        edges: two non-null bigint columns. It is scanned twice, so it should be materialized.
        n_edges: an upper bound on the edge count, if known. Providing it skips the first scan.
    """
    spark = edges.sparkSession
    n_edges = edges.count() if n_edges is None else n_edges
    n_tasks = max(
        estimate_task_count(spark, n_edges),
        n_edges // MAX_COLLECTED_VALUES.get(spark) + 1,
    )
    forest = materialize(
        edges.repartition(n_tasks).mapInArrow(contract, _FOREST_SCHEMA)
    )
    # A single task sees every edge, so it needs no further iterations.
    while n_tasks > 1 and not _is_star_forest(forest):
        parents = (
            forest.groupBy("node").agg(F.min("component")).toDF("component", "above")
        )
        with_grandparents = salted_join(forest, parents, "component", "left")
        edges = with_grandparents.select(
            "node", coalesce("above", "component").alias("component")
        )
        # A node has at most one edge per upstream task, which limits partition skew.
        forest = materialize(
            edges.repartition(n_tasks, "node").mapInArrow(contract, _FOREST_SCHEMA)
        )
    return forest


def _is_star_forest(forest: DataFrame) -> bool:
    """Return true if no node has multiple parents, or both a parent and a child."""
    endpoints = forest.select(
        posexplode(array("component", "node")).alias("is_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees.where("is_child = 1 AND n > 1").count() == 0
