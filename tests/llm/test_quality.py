import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    documents,
    create_documents,
    generate_text,
    table,
)
from tidewheel.llm.quality import (
    fit_beta_prior,
    evaluate_quality,
    compute_document_metrics,
)

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def test_document_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "a ",
        "b ",
        "A ",
        "é😀",
        "\n",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\xa0",
        "\x85",
        "#|",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    texts += [
        None,
        "",
        "a a a",
        "a a a a",
        "x\n \nx\n \nx ",
        generate_text(1, 150_000),
        "a b " * 50_000,
    ]
    actual = collect_by_id(
        compute_document_metrics(create_documents(spark, texts)), *COUNT_COLUMNS
    )
    assert actual == {
        i: brute_force.compute_quality_counts(text) for i, text in enumerate(texts)
    }


def test_quality_thresholds_are_inclusive(spark):
    def make_repetitive_text(n_repeated, n_unique):
        repeated = generate_text(1, n_repeated)
        unique = generate_text(2, n_unique)
        return f"{repeated} {unique} {repeated}"

    texts = [
        generate_text(0, 50),
        generate_text(0, 49),
        make_repetitive_text(25, 50),
        make_repetitive_text(25, 49),
        None,
    ]
    actual = collect_by_id(evaluate_quality(create_documents(spark, texts)), "kept")
    assert actual == {0: True, 1: False, 2: True, 3: False, 4: False}


def test_host_filter_drops_passing_pages_only_for_large_low_quality_hosts(session):
    host_counts = {f"good{i}": (2, 20) for i in range(12)}
    host_counts |= {"hot": (30, 300), "spam": (40, 60), "small": (2, 3), None: (9, 10)}
    pages = [
        (host, k < n_failed)
        for host, (n_failed, n) in host_counts.items()
        for k in range(n)
    ]
    docs = [
        (i, "x" if failed else generate_text(i, 60), None, host)
        for i, (host, failed) in enumerate(pages)
    ]

    actual = collect_by_id(
        evaluate_quality(documents(session, docs)), "base_failed", "kept"
    )
    assert actual == {
        i: (failed, not failed and host != "spam")
        for i, (host, failed) in enumerate(pages)
    }


def test_recovers_beta_prior_from_noisy_rates(spark):
    rng = np.random.default_rng(0)
    n_documents = rng.integers(1, 60, 20_000)
    n_failed = rng.binomial(n_documents, rng.beta(2, 8, len(n_documents)))
    hosts = table(
        spark, "n_failed bigint, n_documents bigint", zip(n_failed, n_documents)
    )
    assert fit_beta_prior(hosts) == pytest.approx((2, 8), rel=0.1)


@pytest.mark.parametrize(
    "hosts", [[], [(0, 5)], [(5, 5)], [(0, 1), (1, 1)], [(0, 9), (9, 9)]]
)
def test_beta_prior_is_bounded_for_degenerate_inputs(spark, hosts):
    alpha, beta = fit_beta_prior(
        table(spark, "n_failed bigint, n_documents bigint", hosts)
    )
    assert alpha >= 0 and beta >= 0 and 2 <= alpha + beta <= 1000
