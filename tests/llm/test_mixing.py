import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import documents, table
from tests.support.results import get_physical_plan, rows
from tidewheel.llm import mixing
from tidewheel.llm.mixing import mix_sources, poisson_quantile, compute_repetition_rates

RATES_SCHEMA = "source string, rate double"


def corpus(spark):
    source_expr = (
        "CASE WHEN id < 16000 THEN 'web' WHEN id < 19000 THEN 'books' END AS source"
    )
    return spark.range(20_000).selectExpr("id AS doc_id", "'abc' AS text", source_expr)


def poisson_pmf(count, mean):
    return math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(probability, mean):
        count, cdf = 0, poisson_pmf(0, mean)
        while cdf <= probability:
            count += 1
            cdf += poisson_pmf(count, mean)
        return count

    cases = [
        (p, mean)
        for p in (1e-9, 0.1, 0.5, 0.999999)
        for mean in (1e-4, 0.7, 3.0, 2000.0)
    ]
    df = table(spark, "p double, mean double", cases)
    df = df.withColumn("count", poisson_quantile(col("p"), col("mean")))
    assert rows(df) == [(*case, reference_quantile(*case)) for case in sorted(cases)]


def test_sources_match_target_weights_and_copy_counts_are_poisson(session):
    docs = corpus(session)
    rates = compute_repetition_rates(
        docs, {"web": 2, "books": 2, None: 1, "absent": 5}, epochs=2
    )
    assert rows(rates, "source", "share") == [(None, 0.2), ("books", 0.4), ("web", 0.4)]

    mixed = rows(mix_sources(docs, rates), "source", "doc_id")
    source_counts = Counter(source for source, _ in mixed)
    assert source_counts == pytest.approx(
        {"web": 16_000, "books": 16_000, None: 8000}, rel=0.04
    )
    copy_histogram = Counter(
        Counter(doc_id for source, doc_id in mixed if source == "web").values()
    )
    for count in (1, 2, 3):
        assert copy_histogram[count] == pytest.approx(
            16_000 * poisson_pmf(count, 1), rel=0.1
        )


def test_mixture_is_globally_shuffled_and_deterministic_per_seed(spark):
    docs = corpus(spark)
    rates = compute_repetition_rates(docs)
    baseline, repartitioned, reseeded = (
        mix_sources(df, rates, seed=seed, numbered=True).toArrow()
        for df, seed in [(docs, 1), (docs.repartition(3), 1), (docs, 2)]
    )
    assert baseline == repartitioned != reseeded
    assert baseline["shuffle_key"].to_pylist() == sorted(
        baseline["shuffle_key"].to_pylist()
    )
    assert len(set(rows(baseline, "doc_id", "copy"))) == len(baseline)
    assert set(baseline["source"][:100].to_pylist()) == {"web", "books", None}


def test_temperature_smooths_shares_and_unlisted_sources_get_zero_rate(spark):
    docs = documents(spark, [(1, "12345678", None, "large"), (2, None, None, "small")])
    assert rows(compute_repetition_rates(docs), "source", "share") == [
        ("large", 0.75),
        ("small", 0.25),
    ]
    assert rows(compute_repetition_rates(docs, {"small": 3}), "rate") == [(0,), (10,)]
    assert rows(mix_sources(docs, compute_repetition_rates(docs, {}))) == []


def test_high_rates_trigger_repartition_without_changing_mixture(session, monkeypatch):
    sources = ["tiny", *["small"] * 30, *["large"] * 300]
    docs = documents(
        session, [(i, "abc", None, source) for i, source in enumerate(sources)]
    )
    docs = docs.selectExpr("*", "1 AS count", "2 AS `a.b`")
    rates = table(
        session, RATES_SCHEMA, [("tiny", 5000.0), ("small", 17.0), ("large", 0.8)]
    )
    repartitioned = mix_sources(docs, rates, numbered=True)
    monkeypatch.setattr(mixing, "STEEP_RATE", 10_000)
    baseline = mix_sources(docs, rates, numbered=True)

    assert "hashpartitioning(_draw" in get_physical_plan(repartitioned)
    assert "hashpartitioning(_draw" not in get_physical_plan(baseline)
    assert repartitioned.toArrow() == baseline.toArrow()
    copy_ids = [
        copy for doc_id, copy in rows(repartitioned, "doc_id", "copy") if doc_id == 0
    ]
    assert copy_ids == list(range(len(copy_ids))) and len(copy_ids) == pytest.approx(
        5000, rel=0.06
    )


def test_duplicate_rows_are_each_upsampled(spark):
    rates = table(spark, RATES_SCHEMA, [(None, 20.0)])
    row = (None, None)
    single_count, duplicated_count = (
        mix_sources(documents(spark, [row] * n), rates).count() for n in (1, 2)
    )
    assert duplicated_count == 2 * single_count > 0


@pytest.mark.parametrize(
    "options", [{"weights": {"a": -1}}, {"epochs": math.nan}, {"temperature": 0}]
)
def test_invalid_options_raise_value_error(spark, options):
    with pytest.raises(ValueError):
        compute_repetition_rates(corpus(spark), **options)
