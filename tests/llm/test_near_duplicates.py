import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    documents,
    create_documents,
    generate_text,
    table,
    words,
)
from tests.support.results import rows
from tidewheel.llm import near_duplicates
from tidewheel.llm.components import connected_components
from tidewheel.llm.frames import materialize_with_metrics, salted_join, scratch_tables
from tidewheel.llm.kernels.hyperminhash import (
    estimate_jaccard,
    expected_collisions,
    compute_registers,
)
from tidewheel.llm.kernels.shingles import compute_shingle_sets
from tidewheel.llm.kernels.similarity import JaccardMatcher
from tidewheel.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tidewheel.session import checkpointed


def apply_random_edits(base_words, seed, n_edits):
    rng = random.Random(seed)
    tokens = list(base_words)
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.randrange(3)}"
    return " ".join(tokens)


def make_adversarial_corpus():
    """Build large groups, chains and shared passages with many similarities near the threshold."""
    base = words(1, 100)
    chain = words(2, 300)
    passage = generate_text(3, 60)
    texts = [apply_random_edits(base, i, 1 + i % 4) for i in range(150)]
    texts += [" ".join(chain[start : start + 93]) for start in range(0, 200, 10)]
    texts += [f"{passage} {generate_text(100 + i, 3 + i % 25)}" for i in range(100)]
    texts += [generate_text(4, 30)] * 60 + [
        generate_text(4, 30).upper().replace(" ", "\t\r\n")
    ]
    texts += [" ".join(words(5, 8)[:n]) for n in (6, 7, 8)]
    texts += ["a b", " A  b ", "a b c", "É", "é", "a\xa0b", "", "", " \n", None, None]
    random.Random(0).shuffle(texts)
    return texts


def test_groups_match_all_pairs_comparison(session, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SIDE", 8)
    texts = make_adversarial_corpus()
    groups = find_near_duplicate_groups(
        create_documents(session, texts), shingle_words=4
    )
    expected = brute_force.near_duplicates(dict(enumerate(texts)), 4)
    assert collect_by_id(groups, "n_shingles", "component_id") == expected
    assert collect_by_id(groups, "kept") == {
        i: min_id == i for i, (_, min_id) in expected.items()
    }


def test_tiling_alone_finds_all_edges_in_buckets_of_three_or_more(spark, monkeypatch):
    def spokes_for_pairs_only(
        search, shared, candidates, original=near_duplicates._ComponentSearch._spokes
    ):
        return original(search, shared.where("n = 2"), candidates)

    monkeypatch.setattr(
        near_duplicates._ComponentSearch, "_spokes", spokes_for_pairs_only
    )
    monkeypatch.setattr(near_duplicates, "TILE_SIDE", 8)
    texts = [apply_random_edits(words(1, 100), i, 1 + i % 4) for i in range(80)]
    groups = find_near_duplicate_groups(create_documents(spark, texts))
    expected = brute_force.near_duplicates(dict(enumerate(texts)), 5)
    assert collect_by_id(groups, "n_shingles", "component_id") == expected


def test_large_groups_shared_passages_and_templates_skip_tiling(spark, monkeypatch):
    tiled_row_counts = []

    def spy_tiles(members, original=near_duplicates._tiles):
        tiled_row_counts.append(members.where("places > 16").count())
        return original(members)

    monkeypatch.setattr(near_duplicates, "_tiles", spy_tiles)
    copies = [f"{generate_text(1, 100)} {i}" for i in range(300)]
    shared_passage_pairs = [
        f"{generate_text(2, 100)} {generate_text(1000 + i // 2, 40)} {i}"
        for i in range(300)
    ]
    templated = [
        f"{generate_text(3, 100)} {generate_text(2000 + i, 15)}" for i in range(300)
    ]
    groups = find_near_duplicate_groups(
        create_documents(spark, copies + shared_passage_pairs + templated)
    )
    assert groups.where("kept").count() == 1 + 150 + 300
    assert tiled_row_counts == [0]


def test_tile_skips_comparisons_between_connected_nodes(monkeypatch):
    n_nodes, comparisons = 300, []
    hashes, offsets = compute_shingle_sets(
        pa.array(f"{generate_text(1, 100)} {i}" for i in range(n_nodes)), 5
    )
    nodes = pa.record_batch(
        {
            "component": np.arange(n_nodes),
            "registers": [row.tobytes() for row in compute_registers(hashes, offsets)],
            "shingles": np.split(hashes.view(np.int64), offsets[1:-1]),
            "is_main": [False] * n_nodes,
            **dict.fromkeys(["size", "shareable"], np.diff(offsets)),
            **dict.fromkeys(["tile", "band"], [0] * n_nodes),
        }
    )

    def spy_are_similar(*args, original=JaccardMatcher._are_similar):
        comparisons.append(original(*args))
        return comparisons[-1]

    monkeypatch.setattr(JaccardMatcher, "_are_similar", spy_are_similar)
    sides = (
        nodes.append_column("is_left", [is_left] * n_nodes) for is_left in (True, False)
    )
    (edges,) = JaccardMatcher(0.8).links_in_tiles(sides)
    assert edges.to_pydict() == {"a": list(range(1, n_nodes)), "b": [0] * (n_nodes - 1)}
    assert len(comparisons) < 20 * n_nodes


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    a = generate_text(1, 50)
    b = generate_text(2, 50)
    c = generate_text(3, 50)
    long = generate_text(4, 150_000)
    docs = [
        (None, a),
        (7, f"{a} more"),
        (7, f"{a} more"),
        (7, b),
        (8, b),
        (None, c),
        (None, c),
    ]
    docs += [
        (1, long),
        (2, f"{long} more"),
        (3, f"{long} {generate_text(5, 50_000)}"),
        (4, ""),
        (5, ""),
    ]
    deduplicated = drop_near_duplicates(documents(spark, docs))
    expected = [docs[i] for i in (5, 7, 9, 10, 11)] + sorted([docs[1], docs[3]])
    assert rows(deduplicated, "doc_id", "text") == expected


def test_connected_components_of_chain_and_star_graphs(session):
    nodes = random.Random(0).sample(range(-500, 500), 500)
    edges = [*pairwise(nodes[:150]), *((nodes[150], n) for n in nodes[151:400])]
    edges += [*combinations(nodes[400:410], 2), *zip(nodes[410::2], nodes[411::2])]
    with scratch_tables(session) as materialize:
        actual = rows(
            connected_components(
                table(session, "a bigint, b bigint", edges), materialize
            )
        )
    labels = brute_force.label_connected_components(nodes, edges)
    assert actual == sorted(
        (node, label) for node, label in labels.items() if node != label
    )


def test_salted_join_distributes_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    facts = session.range(90_000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")
    lookup = session.range(-1, 10).toDF("key").withColumn("found", lit(1)).hint("merge")
    joined = salted_join(facts, lookup, "key", "left").withColumn(
        "task", spark_partition_id()
    )
    assert joined.agg(count("*"), F.sum("found")).first() == (90_000, 30_006)
    assert joined.where("key = -1").select("task").distinct().count() > 2


def test_rows_per_join_key_stay_within_declared_bound(spark, monkeypatch):
    def checked_salted_join(df, other, key, how="inner", *, most_rows):
        assert df.groupBy(key).count().where(col("count") > most_rows).isEmpty(), key
        return salted_join(df, other, key, how, most_rows=most_rows)

    monkeypatch.setattr(near_duplicates, "salted_join", checked_salted_join)
    texts = make_adversarial_corpus()
    assert find_near_duplicate_groups(create_documents(spark, texts)).count() == len(
        texts
    )


@pytest.mark.parametrize(
    "condition, expected", [("id > 2", [7, 9]), ("false", [0, None])]
)
def test_collects_metrics_during_materialization(spark, condition, expected):
    df = spark.range(10).repartition(3).where(condition)
    with scratch_tables(spark) as write_to_scratch:
        for materialize in (write_to_scratch, checkpointed):
            materialized, metrics = materialize_with_metrics(
                df, materialize, count("*"), F.max("id")
            )
            assert (rows(materialized), metrics) == (rows(df), expected)


@pytest.mark.parametrize("size", [10, 200, 20_000])
def test_estimate_and_register_match_rate_approximate_jaccard(size):
    rng, n_pairs = np.random.default_rng(size), 100
    hashes = rng.integers(0, 2**64, (n_pairs, size), np.uint64)
    sides = (np.sort(hashes[:, : size * 9 // 10]), np.sort(hashes[:, size // 10 :]))
    offsets = np.arange(n_pairs + 1) * (size * 9 // 10)
    sizes = np.full(n_pairs, size * 9 // 10)
    left, right = (compute_registers(side.ravel(), offsets) for side in sides)

    estimates = estimate_jaccard(left, right, sizes, sizes)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.min() > JaccardMatcher(0.8).cutoff
    assert (left == right).mean() == pytest.approx(0.8, abs=0.015)


def test_expected_collisions_match_observed_for_disjoint_sets():
    hashes = np.sort(
        np.random.default_rng(0).integers(0, 2**64, (200, 2000), np.uint64)
    )
    registers = compute_registers(hashes.ravel(), np.arange(201) * 2000)
    left = registers[:100, None]
    right = registers[100:]
    collisions = ((left == right) & (right < 2**15)).sum(axis=2)
    expected = expected_collisions(np.array([2000]), np.array([2000]))[0]
    assert collisions.mean() == pytest.approx(expected, rel=0.15)


def test_shingle_counts_band_widths_and_threshold_boundary():
    _, offsets = compute_shingle_sets(
        pa.array(["a a a a a a", None, "a", "a b a b a", " "]), 2
    )
    assert np.diff(offsets).tolist() == [1, 0, 1, 2, 0]
    assert [JaccardMatcher(threshold).band_width for threshold in (0.01, 0.8, 1.0)] == [
        1,
        5,
        256,
    ]
    assert JaccardMatcher(0.8).is_reached(8, 9, 9) and not JaccardMatcher(
        0.8
    ).is_reached(8, 9, 10)
