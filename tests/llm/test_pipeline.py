"""Test the pipeline on synthetic cases, and its stages and reports on edge-case and empty tables."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text, table
from tests.support.results import rows
from tests.support.sessions import started_ahead
from tidewheel.llm import frames, queries

STAGES = dict(corpus_pipeline.STAGES)
# Output and intermediate column names used by the operators, plus two that need quoting.
CONFLICTING_COLUMNS = """
    score predicted held_out label draw key _key __key _rate count copy size digest node component
    host words tokens at kept spans shard slot toxic item_id n a.b c`d
""".split()

LEAKED_TEXT = generate_text(9000, 30)
TOXIC_IDS = range(0, 300, 6)
# The insult is made up for the test.
SYNTHETIC_TEXTS = {
    i: generate_text(i, 80) + " scumbucket" * 4 * (i in TOXIC_IDS) for i in range(300)
}
SYNTHETIC_TEXTS |= {
    300: SYNTHETIC_TEXTS[1],
    301: f"{SYNTHETIC_TEXTS[2]} more",
    302: f"{generate_text(302, 40)} {LEAKED_TEXT}",
}
EDGE_CASE_DOCS = [
    (None, None, None, None),
    (None, "no id", "en", "s0"),
    (400, "", None, None),
]
EDGE_CASE_DOCS += [
    (401, "same id"),
    (401, "other text"),
    (402, "twice"),
    (402, "twice"),
    (403, " \n\0😀"),
]
EDGE_CASE_DOCS += [
    (404, generate_text(404, 150_000), "en", "s1"),
    (405, "x" * 1_200_000, "de", "s1"),
]


def write_input_tables(spark, folder, docs, extra_columns=()):
    labels = [(i, int(i in TOXIC_IDS)) for i in range(200 if docs else 0)]
    tables = {
        "documents": documents(spark, docs),
        "labels": table(spark, "doc_id bigint, toxic int", labels),
        "benchmark": table(
            spark, "item_id bigint, text string", [(1, LEAKED_TEXT)] if docs else []
        ),
    }
    for name, df in tables.items():
        extras = (
            lit("own").alias(extra)
            for extra in extra_columns
            if extra not in df.columns
        )
        df.select("*", *extras).coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    synthetic_docs = [
        (i, text, "en", f"s{int(i % 7 == 0)}") for i, text in SYNTHETIC_TEXTS.items()
    ]
    datasets = {
        "planted": [synthetic_docs],
        "odd": [synthetic_docs + EDGE_CASE_DOCS, CONFLICTING_COLUMNS],
        "empty": [[]],
    }
    return {
        name: write_input_tables(spark, tmp_path_factory.mktemp(name), *args)
        for name, args in datasets.items()
    }


# The next two tests monkeypatch modules, so they must run before ``results`` starts its threads.
def test_toxicity_stage_collects_at_most_eight_bytes_per_ngram(
    spark, folders, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "drop_toxic", lambda docs, model: model)
    folder = folders["planted"]
    model = STAGES["toxicity"](spark, queries.load(spark, folder, "documents"), folder)
    assert 0 < model.buckets.nbytes + model.embeddings.nbytes <= 8 * len(model.buckets)


def test_small_near_duplicate_groups_skip_skew_detection(spark, folders, monkeypatch):
    checked_keys = []
    monkeypatch.setattr(
        frames, "large_key_sizes", lambda df, keys: checked_keys.extend(keys)
    )
    folder = folders["planted"]
    deduplicated = STAGES["near_duplicates"](
        spark, queries.load(spark, folder, "documents"), folder
    )
    assert deduplicated.count() == len(SYNTHETIC_TEXTS) - 2
    assert checked_keys == []


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_step(tables, step):
        folder = folders[tables]
        if step in STAGES:
            return STAGES[step](
                spark, queries.load(spark, folder, "documents"), folder
            ).toArrow()
        return step(spark, folder).toArrow()

    with started_ahead(request, run_step) as futures:
        yield futures


@pytest.fixture
def result(request, results):
    return results[request.node.nodeid].result()


@pytest.mark.parametrize("step", [corpus_pipeline.run])
@pytest.mark.parametrize("tables", ["planted"])
def test_pipeline_applies_all_stages(result, tables, step):
    ids = result["doc_id"].to_pylist()
    assert set(ids) <= SYNTHETIC_TEXTS.keys() - {*TOXIC_IDS, 300, 301, 302}
    assert len(set(ids)) < len(ids) == pytest.approx(250, rel=0.2)
    assert result["source"].to_pylist().count("s1") > len(ids) / 5
    assert len(set(rows(result, "doc_id", "shard"))) == len(set(ids))
    assert brute_force.has_contiguous_slots(rows(result, "shard", "slot"))


@pytest.mark.parametrize("step", STAGES)
@pytest.mark.parametrize("tables", ["odd"])
def test_stage_preserves_schema_and_expected_rows_on_edge_cases(
    spark, folders, result, tables, step
):
    before = queries.load(spark, folders[tables], "documents").toArrow()
    overwritten_columns = ["size", "shard", "slot"] if step == "sharding" else []
    before, after = before.drop_columns(overwritten_columns), result.drop_columns(
        overwritten_columns
    )
    assert after.schema == before.schema

    dropped_ids = {
        "toxicity": TOXIC_IDS,
        "near_duplicates": [300, 301],
        "decontamination": [302],
    }
    expected = [row for row in rows(before) if row[0] not in dropped_ids.get(step, [])]
    if step == "mixing":
        assert set() < set(rows(after)) <= set(expected)
    elif step == "near_duplicates":
        assert rows(after) == list(dict.fromkeys(expected))
    else:
        assert rows(after) == expected


@pytest.mark.parametrize(
    "step", [report for report in queries.REPORTS if report != queries.source_mixture]
)
@pytest.mark.parametrize("tables", ["odd"])
def test_report_returns_one_row_per_input_row_on_edge_cases(
    spark, folders, result, tables, step
):
    docs = queries.load(spark, folders[tables], "documents")
    assert rows(result, "doc_id") == rows(docs, "doc_id")
    assert not any("own" in row for row in rows(result))


@pytest.mark.parametrize("step", [*queries.REPORTS, corpus_pipeline.run])
@pytest.mark.parametrize("tables", ["empty"])
def test_empty_input_returns_no_rows(result, tables, step):
    assert len(result) == 0 and "doc_id" in result.column_names
