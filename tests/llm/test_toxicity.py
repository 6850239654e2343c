"""The insults and their misspellings are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    collect_by_id,
    create_documents,
    generate_text,
    table,
    words,
)
from tests.support.results import rows
from tidewheel.llm.kernels.subwords import SubwordBags
from tidewheel.llm.samples import sample_training_documents
from tidewheel.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

INSULTS = ["dumbwizzock", "scumbucket", "muckfuzzle"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_toxic_text(seed, insults):
    rng = random.Random(seed)
    tokens = words(seed, 100)
    for position in rng.sample(range(100), 4):
        tokens[position] = rng.choice(insults)
    return " ".join(tokens)


TEXTS = [
    make_toxic_text(i, INSULTS) if i % 5 == 0 else generate_text(i, 100)
    for i in range(600)
]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(i, int(i % 5 == 0)) for i in range(400)]
    edge_case_labels = [(None, 1), (401, None), (402, 7), (9999, 1), labels[0]]
    return fit_toxicity(
        create_documents(spark, TEXTS),
        table(spark, LABELS_SCHEMA, labels + edge_case_labels),
    )


def test_classifies_held_out_documents_correctly(spark, model):
    docs = create_documents(spark, TEXTS).where("doc_id >= 400")
    expected = {i: int(i % 5 == 0) for i in range(400, 600)}
    assert collect_by_id(score_toxicity(docs, model), "predicted") == expected
    assert rows(drop_toxic(docs, model)) == rows(docs.where("doc_id % 5 != 0"))


def test_generalizes_to_unseen_misspellings(spark, model):
    texts = [
        make_toxic_text(i, ["dumbwizzockz", "SCUMBUCKETT!", "mmuckfuzzle"])
        for i in range(20)
    ]
    assert set(
        collect_by_id(
            score_toxicity(create_documents(spark, texts), model), "predicted"
        ).values()
    ) == {1}


def test_long_text_is_not_truncated_and_text_without_words_scores_zero(spark, model):
    long_text = generate_text(1, 200_000)
    texts = [long_text, long_text + " scumbucket" * 10_000, None, "", " \n", "?!"]
    scores = collect_by_id(
        score_toxicity(create_documents(spark, texts), model), "score"
    )
    assert scores[0] < 0.5 < scores[1] <= 1
    assert [scores[i] for i in range(2, 6)] == [0, 0, 0, 0]


def test_scores_are_independent_of_batching(model):
    scorer = model.scorer()
    texts = pa.array(TEXTS[:10])
    assert scorer(texts) == pytest.approx(
        [scorer(texts[i : i + 1])[0] for i in range(10)]
    )


def test_compact_model_returns_identical_scores(model):
    texts = pa.array(TEXTS)
    assert model.compact().scorer()(texts).tolist() == model.scorer()(texts).tolist()


@pytest.mark.parametrize("labels, expected", [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_prediction_is_constant_with_fewer_than_two_classes(spark, labels, expected):
    docs = create_documents(spark, TEXTS[:3])
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, table(spark, LABELS_SCHEMA, labels))
    )
    assert set(collect_by_id(scored_df, "predicted").values()) == {expected}


def test_gradient_uses_transpose_of_mean_pooling():
    bags = SubwordBags(pa.array([*TEXTS[:5], "", "a a a"]))
    rng = np.random.default_rng(0)
    bucket_weights = rng.normal(size=len(bags.renumber_buckets()))
    text_grads = rng.normal(size=7)
    assert bags.average(bucket_weights) @ text_grads == pytest.approx(
        bags.spread(text_grads) @ bucket_weights
    )
    assert bags.average(np.ones_like(bucket_weights)) == pytest.approx(
        [1, 1, 1, 1, 1, 0, 1]
    )


@pytest.mark.parametrize("max_documents, max_bytes", [(20, 10**6), (10**6, 20 * 50)])
def test_training_sample_is_bounded_balanced_and_deterministic(
    spark, max_documents, max_bytes
):
    docs = create_documents(spark, [f"{i % 700:050d}" for i in range(1400)])
    labels = docs.selectExpr("doc_id", "doc_id % 10 = 0 AS label")
    sample, repartitioned_sample = (
        sample_training_documents(
            df, labels, max_documents=max_documents, max_bytes=max_bytes
        )
        .toArrow()
        .sort_by("draw")
        for df in (docs, docs.repartition(3))
    )
    assert sample == repartitioned_sample
    assert sorted(sample["label"].to_pylist()) == [False] * 10 + [True] * 10
    assert len(sample["text"].unique()) == 20
