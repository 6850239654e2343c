"""Near-duplicate detection using HyperMinHash LSH, verified against full shingle sets.

Documents with identical shingle sets collapse into one *node*. Nodes whose registers match in a
band share a *bucket*, and every pair in a bucket is compared, pruned by a similarity bound, or
connected transitively. Bucket sizes are not capped, but large buckets are never expanded into all
their pairs:

1. Compare each bucket's members with its most representative member. This connects a large group
   of near-duplicates in a linear number of comparisons.
2. Prune a node from large buckets if too few of its shingles occur in other components in those
   buckets. This filters out documents that only share a passage or a template.
3. Compare members still outside their bucket's main component with all other members, in tiles of
   bounded size. These pairs are never materialized as rows: a tile first emits only the members
   that need full-set verification, then only the edges needed to merge their components.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    first,
    greatest,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tidewheel.llm.components import connected_components
from tidewheel.llm.frames import (
    Materializer,
    document_key,
    materialize_with_metrics,
    salted_join,
    scratch_tables,
    get_unused_column_names,
)
from tidewheel.llm.kernels import shingles
from tidewheel.llm.kernels.hyperminhash import BUCKET_BITS, N_REGISTERS, REGISTER
from tidewheel.llm.kernels.similarity import JaccardMatcher
from tidewheel.operators.joins import join_lookup_table, estimate_size_bytes
from tidewheel.session import checkpointed

# Buckets with more nodes than this are considered large.
LARGE_BUCKET_SIZE = 16
# Approximate number of slots per tile side. A node with a large shingle set takes multiple slots.
TILE_SIDE = 512
SHINGLES_PER_SLOT = 2048

_PAIR_SCHEMA = "a bigint, b bigint"
# Candidate columns to join onto the document texts.
_CANDIDATE_COLUMNS = ("key", "node", "in_crowd")


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group the documents that are connected by a Jaccard similarity of at least ``threshold``.

    A text's shingle set contains its distinct n-grams of ``shingle_words`` words, split on ASCII
    whitespace with A-Z lowercased. A shorter text forms a single shingle. Null texts and texts
    without words have an empty set and never match. Texts are never truncated.

    Each input row produces one output row, so duplicate rows produce duplicate results and empty
    input produces empty output. Rows that share an id are each evaluated on their own text. Null
    ids sort last, so such rows are kept only if all ids in the group are null. Other columns are
    ignored.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept``
        (whether ``doc_id`` equals ``component_id``).
    """
    groups = _assign_groups(docs, shingle_words, threshold)
    assignments = groups.selectExpr(
        "key.doc_id", "n_shingles", "first_key.doc_id AS component_id"
    )
    return assignments.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate to one row per group found by :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept with all its columns, and appears only once even if it is
    duplicated in the input.
    """
    key_col, row_num_col = get_unused_column_names(docs, "key", "place")
    groups = _assign_groups(docs, shingle_words, threshold)
    key_counts = groups.groupBy(
        col("key").alias(key_col), expr("key = first_key AS kept")
    ).count()
    # The keys to drop or deduplicate are usually few enough to broadcast, avoiding a shuffle of the texts.
    duplicate_keys, (n_bytes, n_repeated) = materialize_with_metrics(
        key_counts.where("NOT kept OR count > 1"),
        checkpointed,
        estimate_size_bytes([key_col]),
        count_if("kept"),
    )
    keyed_docs = docs.withColumn(key_col, document_key())
    unique_docs = join_lookup_table(
        keyed_docs,
        duplicate_keys.select(key_col),
        [key_col],
        "left_anti",
        n_bytes=n_bytes,
    )
    if not n_repeated:
        return unique_docs.drop(key_col)
    repeated_docs = join_lookup_table(
        keyed_docs, duplicate_keys.where("kept").select(key_col), [key_col], "left_semi"
    )
    ranked = repeated_docs.withColumn(
        row_num_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return unique_docs.union(
        ranked.where(col(row_num_col) == 1).drop(row_num_col)
    ).drop(key_col)


def _assign_groups(docs: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, and the ``first_key`` of its group."""
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, not {shingle_words}")
    matcher = JaccardMatcher(threshold)
    texts = docs.select(document_key().alias("key"), "text")
    with scratch_tables(docs.sparkSession) as materialize:
        compute_sketches = partial(shingles.with_sketches, n_words=shingle_words)
        schema = f"key {dict(texts.dtypes)['key']}, size bigint, digest binary, registers binary"
        sketches = materialize(texts.mapInArrow(compute_sketches, schema))
        node_aggs = _min_document_key().alias("key"), first("registers").alias(
            "registers"
        )
        nodes, (max_copies,) = materialize_with_metrics(
            sketches.where("size > 0")
            .groupBy("digest", "size")
            .agg(*node_aggs, F.count("*").alias("n_copies"))
            .withColumn("node", monotonically_increasing_id()),
            materialize,
            _max_or_zero("n_copies"),
        )
        search = _ComponentSearch(materialize, shingle_words, matcher)
        components, n_linked = search.components(texts, nodes.drop("n_copies"))
        assignments = _with_component(nodes.drop("registers"), components)
        assignments = materialize(assignments.select("digest", "key", "component"))

        min_keys = assignments.groupBy("component").agg(
            _min_document_key().alias("first_key")
        )
        by_digest = salted_join(
            assignments.drop("key"), min_keys, "component", most_rows=n_linked + 1
        )
        rows, by_digest = sketches.drop("registers"), by_digest.drop("component")
        rows = salted_join(rows, by_digest, "digest", "left", most_rows=max_copies)
        return checkpointed(
            rows.selectExpr(
                "key", "size AS n_shingles", "coalesce(first_key, key) AS first_key"
            )
        )


class _ComponentSearch:
    """Find connected components of near-duplicate nodes from their sketches."""

    def __init__(
        self, materialize: Materializer, shingle_words: int, matcher: JaccardMatcher
    ) -> None:
        self._store = materialize
        self._shingle_words = shingle_words
        self._similarity = matcher
        self._largest_bucket = math.inf

    def components(self, texts: DataFrame, nodes: DataFrame) -> tuple[DataFrame, int]:
        """Find the nodes that are connected to a node with a smaller id.

        Returns:
            A DataFrame of their ``node`` and ``component``, and an upper bound on its row count.
        """
        materialize = self._store
        shared = materialize(self._shared_buckets(nodes))
        candidates, (n_candidates, n_large_bucket_nodes, max_collisions, n_bytes) = (
            materialize_with_metrics(
                shared.groupBy("node")
                .agg(
                    F.sum("n").alias("popularity"),
                    (F.max("n") > LARGE_BUCKET_SIZE).alias("in_crowd"),
                )
                .join(nodes.drop("digest"), "node"),
                materialize,
                F.count("*"),
                count_if("in_crowd"),
                _max_or_zero("popularity"),
                estimate_size_bytes(_CANDIDATE_COLUMNS),
            )
        )
        candidate_sets = materialize(self._sets(texts, candidates, n_bytes))
        sketches = candidates.select("node", "size", "registers")
        shingle_sets = candidate_sets.drop("in_crowd")

        max_degree = min(n_candidates, max_collisions)
        hub_pairs = _join_pair_attributes(
            materialize(self._spokes(shared, candidates)), sketches, max_degree
        )
        likely_matches = materialize(
            hub_pairs.mapInArrow(self._similarity.likely_pairs, _PAIR_SCHEMA)
        )
        pairs = _join_pair_attributes(likely_matches, shingle_sets, max_degree)
        edges = pairs.mapInArrow(self._similarity.verified_pairs, _PAIR_SCHEMA)
        edges, (n_edges,) = materialize_with_metrics(edges, materialize, F.count("*"))
        components = connected_components(edges, materialize, n_edges)
        n_linked = min(n_edges, n_candidates)

        profiles = _build_candidate_profiles(
            candidates, candidate_sets, components, materialize, n_large_bucket_nodes
        )
        members = self._open_members(shared, profiles)
        tiles = _tiles(members.join(sketches.drop("size"), "node"))
        likely_matches = _partition_by_tile(tiles).mapInArrow(
            self._similarity.likely_members, tiles.schema
        )
        tiles_with_sets = _partition_by_tile(likely_matches.join(shingle_sets, "node"))
        edges = tiles_with_sets.mapInArrow(
            self._similarity.links_in_tiles, _PAIR_SCHEMA
        )
        edges, (n_edges,) = materialize_with_metrics(edges, materialize, F.count("*"))
        if n_edges:
            components = connected_components(
                edges.union(components), materialize, n_linked + n_edges
            )
        return components, n_linked + n_edges

    def _join_by_bucket(self, members: DataFrame, bucket_attrs: DataFrame) -> DataFrame:
        return salted_join(
            members, bucket_attrs, "bucket", most_rows=self._largest_bucket
        )

    def _shared_buckets(self, nodes: DataFrame) -> DataFrame:
        """Return ``bucket``, ``node`` and bucket size ``n`` for buckets with at least two nodes.

        The low bits of a bucket id encode its band index.
        """
        band_width = self._similarity.band_width
        n_bytes = band_width * REGISTER.itemsize
        band_hash = f"xxhash64(substring(registers, band * {n_bytes} + 1, {n_bytes}))"
        bands = nodes.selectExpr(
            "*", f"explode(sequence(0, {N_REGISTERS // band_width - 1})) AS band"
        )
        members = bands.selectExpr(
            f"({band_hash} << {BUCKET_BITS}) + band AS bucket", "node"
        )
        sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
        sizes, (self._largest_bucket,) = materialize_with_metrics(
            sizes, self._store, _max_or_zero("n")
        )
        return self._join_by_bucket(members, sizes.hint("shuffle_hash"))

    def _sets(self, texts: DataFrame, candidates: DataFrame, n_bytes: int) -> DataFrame:
        """Recompute the candidates' full shingle sets, which are too large to store for all nodes."""
        candidate_texts = join_lookup_table(
            texts,
            candidates.select(*_CANDIDATE_COLUMNS),
            ["key"],
            "inner",
            n_bytes=n_bytes,
        )
        return (
            candidate_texts.dropDuplicates(["node"])
            .select("node", "in_crowd", "text")
            .mapInArrow(
                partial(shingles.with_sets, n_words=self._shingle_words),
                "node bigint, in_crowd boolean, shingles array<bigint>",
            )
        )

    def _spokes(self, shared: DataFrame, candidates: DataFrame) -> DataFrame:
        """Pair each member with its bucket's hub, the node with the most collisions across bands."""
        members = self._store(
            shared.join(candidates.select("node", "popularity"), "node")
        )
        hubs = members.groupBy("bucket").agg(
            expr("max(struct(popularity, node)).node AS a")
        )
        hub_pairs = self._join_by_bucket(members, self._store(hubs)).selectExpr(
            "a", "node AS b"
        )
        return hub_pairs.where("a != b").distinct()

    def _open_members(self, shared: DataFrame, profiles: DataFrame) -> DataFrame:
        """Return the members that could still match a node in another component of their bucket.

        ``shareable`` is an upper bound on the shingle overlap of such a match. ``places`` is the
        number of tile slots the bucket needs, and ``main`` is its largest component.
        """
        meets_threshold = self._similarity.is_reached
        size = col("size")
        max_overlap = col("shareable")
        members = self._store(
            # Skip two-node buckets: their only pair was already covered by the hub comparison.
            shared.where("n > 2")
            .join(profiles, "node")
            .withColumn(
                "shareable", expr(f"IF(n > {LARGE_BUCKET_SIZE}, n_common, size)")
            )
            .where(meets_threshold(max_overlap, size, max_overlap))
            .drop("n", "n_common")
        )
        size_aggs = F.sum("places").alias("places"), F.min("smallest").alias("smallest")
        slots_expr = f"ceil(size / {SHINGLES_PER_SLOT}) AS places"
        multi_component_buckets = self._store(
            members.selectExpr("*", slots_expr, "size AS smallest")
            .groupBy("bucket", "component")
            .agg(*size_aggs)
            .groupBy("bucket")
            .agg(F.max(struct("places", "component")).alias("main"), *size_aggs)
            .where("places > main.places")
        )
        can_match = meets_threshold(
            max_overlap, size, greatest(max_overlap, "smallest")
        )
        return self._join_by_bucket(members, multi_component_buckets).where(can_match)


def _build_candidate_profiles(
    candidates: DataFrame,
    candidate_sets: DataFrame,
    components: DataFrame,
    materialize: Materializer,
    n_large_bucket_nodes: int,
) -> DataFrame:
    """Return each candidate's ``size`` and ``component``, plus ``n_common`` for large-bucket nodes.

    ``n_common`` counts the node's shingles that also occur in a large-bucket node of another
    component.
    """
    large_bucket_sets = candidate_sets.where("in_crowd")
    shingle = explode("shingles").alias("shingle")
    common_shingles = (
        _with_component(large_bucket_sets, components)
        .select("component", shingle)
        .groupBy("shingle")
        .agg(expr("min(component) < max(component) AS is_common"))
        .where("is_common")
    )
    occurrences = salted_join(
        large_bucket_sets.select("node", shingle),
        materialize(common_shingles),
        "shingle",
        most_rows=n_large_bucket_nodes,
    )
    counts = occurrences.groupBy("node").agg(F.count("*").alias("n_common"))
    profiles = _with_component(candidates.select("node", "size"), components)
    return profiles.join(counts, "node", "left").fillna({"n_common": 0})


def _partition_by_tile(members: DataFrame) -> DataFrame:
    return members.repartition("tile").sortWithinPartitions("tile")


def _tiles(members: DataFrame) -> DataFrame:
    """Tile each bucket, with members outside the main component as rows and all members as columns."""
    is_main = col("component") == col("main.component")
    n_rows = ceil((col("places") - col("main.places")) / TILE_SIDE)
    n_columns = ceil(col("places") / TILE_SIDE)
    node_row, node_column = (pmod(xxhash64("node"), n) for n in (n_rows, n_columns))

    def assign_tile(row: Column, column: Column, is_left: bool) -> Column:
        tile = xxhash64("bucket", row, column)
        return struct(tile.alias("tile"), lit(is_left).alias("is_left"))

    left = transform(
        sequence(lit(0), n_columns - 1), lambda i: assign_tile(node_row, i, True)
    )
    right = transform(
        sequence(lit(0), n_rows - 1), lambda i: assign_tile(i, node_column, False)
    )
    return members.select(
        inline(when(is_main, right).otherwise(concat(left, right))),
        is_main.alias("is_main"),
        pmod("bucket", lit(N_REGISTERS)).alias("band"),
        *("node", "component", "size", "shareable", "registers"),
    )


def _join_pair_attributes(
    pairs: DataFrame, node_attrs: DataFrame, max_degree: int
) -> DataFrame:
    """Join ``node_attrs`` onto ``a`` and ``b``, salting the join on ``a`` because it may be skewed."""
    a, b = (
        node_attrs.toDF(
            *(
                side if name == "node" else f"{side}_{name}"
                for name in node_attrs.columns
            )
        )
        for side in "ab"
    )
    return salted_join(pairs, a, "a", most_rows=max_degree).join(b, "b")


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _max_or_zero(count: str) -> Column:
    return coalesce(F.max(count), lit(0))


def _min_document_key() -> Column:
    """Aggregate to the document key with the smallest id, ordering null ids last."""
    return F.min(struct(isnull("key.doc_id"), "key"))["key"]
