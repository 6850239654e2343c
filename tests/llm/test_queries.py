"""Validate reports on the sample tables against reference implementations and held-out labels."""

import hashlib
import zlib

import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force
from tests.llm.corpora import collect_by_id
from tests.support.results import assert_tables_equal, get_physical_plan
from tests.support.tables import run_sql
from tidewheel.llm import __main__ as command_line
from tidewheel.llm import queries
from tidewheel.plans.catalog import get_equivalent_sql


def column(folder, table_name, column_name):
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column_name].to_pylist())))


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def folder(test_data):
    """Return the path to the second-smallest dataset, which has enough labels for training."""
    return str(test_data / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return column(folder, "documents", "text")


def test_toxicity_scores(spark, folder, texts):
    actual = collect_by_id(
        queries.toxicity_scores(spark, folder), "held_out", "predicted"
    )
    assert {i: row[0] for i, row in actual.items()} == {
        i: zlib.crc32(str(i).encode()) % 5 == 0 for i in texts
    }
    labels = column(folder, "labels", "toxic")
    correct = [actual[i][1] == toxic for i, toxic in labels.items() if actual[i][0]]
    assert sum(correct) / len(correct) > 0.9


def test_language_predictions(spark, folder):
    actual = collect_by_id(
        queries.language_predictions(spark, folder), "held_out", "lang_pred"
    )
    languages = column(folder, "documents", "lang")
    assert all(
        actual[i][0] == (zlib.crc32(str(i).encode()) % 4 == 2) for i in languages
    )
    correct = [
        actual[i][1] == language for i, language in languages.items() if actual[i][0]
    ]
    assert sum(correct) / len(correct) > 0.97


def test_quality_verdicts(spark, folder):
    expected = run_sql(get_equivalent_sql(queries.quality_verdicts), folder)
    assert_tables_equal(queries.quality_verdicts(spark, folder).toArrow(), expected)


def test_repeated_bytes(spark, folder, texts):
    report = queries.repeated_bytes(spark, folder)
    actual = collect_by_id(report, "n_bytes", "n_removed", "n_spans", "kept_sha256")
    for doc_id, (spans, remaining) in zip(
        texts, brute_force.without_repeats(texts.values(), 100)
    ):
        n_bytes = len(texts[doc_id].encode())
        assert actual[doc_id] == (
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            sha256(remaining),
        )


def test_benchmark_leaks(spark, folder, texts):
    items = [item.upper() for item in column(folder, "benchmark", "text").values()]
    expected = {
        i: any(item in text.upper() for item in items) for i, text in texts.items()
    }
    assert (
        collect_by_id(queries.benchmark_leaks(spark, folder), "contaminated")
        == expected
    )


def test_shard_manifest(spark, folder, texts):
    report = queries.shard_manifest(spark, folder)
    actual = collect_by_id(
        report, "size", "text_crc32", "law", "grown_shard", "shard", "slot"
    )
    for doc_id, text in texts.items():
        data = text.encode()
        assert actual[doc_id][:4] == (len(data) + 1, zlib.crc32(data), "bytes", None)
    assert {row[4] for row in actual.values()} == set(range(16))
    assert len({(text, actual[i][4]) for i, text in texts.items()}) == len(
        set(texts.values())
    )
    assert brute_force.has_contiguous_slots(row[4:] for row in actual.values())
    assert "SinglePartition" not in get_physical_plan(report)


def test_source_mixture(spark, folder, texts):
    mixture = queries.source_mixture(spark, folder).collect()
    assert len(mixture) == pytest.approx(len(texts), rel=0.15)
    assert all(row.text == texts[row.doc_id] for row in mixture)


def test_near_duplicate_components(spark, sample_tables):
    expected = brute_force.near_duplicates(
        column(sample_tables, "documents", "text"), 4
    )
    report = queries.near_duplicate_components(spark, sample_tables)
    assert collect_by_id(report, "n_shingles", "component_id") == expected


def test_cli_writes_report(spark, sample_tables, output, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(["shard_manifest", sample_tables, output])
    assert len(pq.read_table(output)) == len(column(sample_tables, "documents", "text"))
