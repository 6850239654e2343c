import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import collect_by_id, documents, create_documents, generate_text
from tidewheel.llm.kernels.centroids import (
    N_BUCKETS,
    fit_spherical_kmeans,
    cosine_similarities,
    iter_tfidf_vectors,
)
from tidewheel.llm.languages import fit_languages, identify_languages

KNOWN_LANGUAGES = ["de", "en", "es"]


def corpus(ids):
    return [
        (
            i,
            generate_text(i, 5 + i % 90, KNOWN_LANGUAGES[i % 3]),
            KNOWN_LANGUAGES[i % 3],
        )
        for i in ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (900, None, "en"),
        (901, "123", "xx"),
        (902, generate_text(1, 50, "ru"), None),
    ]
    return fit_languages(
        documents(spark, corpus(range(240)) + edge_cases), max_documents=160
    )


def test_predicts_language_of_held_out_documents(spark, model):
    held_out = corpus(range(300, 450))
    mislabelled = documents(spark, [(i, text, "zz") for i, text, _ in held_out])
    predictions = collect_by_id(identify_languages(mislabelled, model), "language")
    assert predictions == {i: language for i, _, language in held_out}
    assert sorted(set(model.languages)) == KNOWN_LANGUAGES and len(
        model.languages
    ) > len(KNOWN_LANGUAGES)


def test_rejects_unknown_language_but_reports_nearest(spark, model):
    (prediction,) = identify_languages(
        create_documents(spark, [generate_text(7, 80, "ru")]), model
    ).collect()
    assert (prediction.rejected, prediction.language) == (True, "und")
    assert prediction.nearest in KNOWN_LANGUAGES


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = identify_languages(
        create_documents(spark, [None, "", " 12 ²!", "\u0301😀"]), model
    )
    assert set(collect_by_id(predictions, "nearest", "language", "score").values()) == {
        ("und", "und", 0.0)
    }


def test_scores_full_text_ignoring_case_and_punctuation(spark, model):
    text = generate_text(2, 40, "es")
    mostly_german = generate_text(3, 2000) + " " + generate_text(4, 150_000, "de")
    texts = [text, text.upper().replace(" ", "!! 7 "), mostly_german]
    actual = collect_by_id(
        identify_languages(create_documents(spark, texts), model), "nearest", "score"
    )
    assert actual[0] == actual[1] and actual[0][0] == "es" and 0.5 < actual[0][1] <= 1
    assert actual[2][0] == "de"


def test_ties_break_alphabetically_and_unlabelled_corpus_is_undetermined(spark):
    docs = documents(spark, [(1, "abc", "yy"), (2, "abc", "xx")])
    assert collect_by_id(identify_languages(docs, fit_languages(docs)), "nearest") == {
        1: "xx",
        2: "xx",
    }
    unlabelled = create_documents(spark, ["abc"])
    predictions = identify_languages(unlabelled, fit_languages(unlabelled))
    assert collect_by_id(predictions, "nearest", "score") == {0: ("und", 0.0)}


def test_kmeans_fits_one_centroid_per_script():
    texts = pa.array([generate_text(i, 50, "ru" if i % 2 else "en") for i in range(20)])
    vectors = list(iter_tfidf_vectors(texts, np.ones(N_BUCKETS, np.float32)))
    centroids = fit_spherical_kmeans(vectors, 2)
    assert np.linalg.norm(centroids, axis=0) == pytest.approx([1, 1], rel=1e-4)
    assert (
        cosine_similarities(vectors, centroids).argmax(axis=1).tolist() == [0, 1] * 10
    )
