"""Nearest-centroid language identification, with multiple centroids per language and outlier rejection.

Texts are represented as normalised TF-IDF vectors of hashed character n-grams. Only clustering uses
a bounded sample; document frequencies and rejection baselines are computed from all labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, when

from tidewheel.llm.frames import sanitized_text
from tidewheel.llm.kernels import centroids as kernel
from tidewheel.llm.samples import sample_training_documents
from tidewheel.sinks.outputs import get_schema_ddl

UNDETERMINED = "und"

# Short texts have low similarity to every centroid, so baselines are computed per size class.
_SIZE_CLASS = "int(log2(greatest(n_ngrams, 1)))"
_N_SIZE_CLASSES = kernel.BUCKET_BITS + 1


@dataclass(frozen=True)
class LanguageModel:
    """Model fitted by :func:`fit_languages`. Its size depends only on the number of centroids.

    Attributes:
        centroids: matrix with one column per centroid.
        languages: the language of each centroid, in alphabetical order.
        usual_cosines: baseline for each centroid and size class, computed as the mean cosine
            similarity of the texts in that centroid's language.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    usual_cosines: np.ndarray


def fit_languages(
    docs: DataFrame,
    *,
    centroids_per_language: int = 4,
    max_documents: int = 4000,
    max_bytes: int = 16 * 1024**2,
) -> LanguageModel:
    """Fit a model on documents with a non-null ``lang`` and at least one letter in their text.

    If there are no such documents, the model always predicts ``und``.

    Args:
        max_documents: maximum number of texts sampled for clustering, split evenly across languages.
        max_bytes: maximum total size of the sampled texts, in bytes.
    """
    labelled = docs.where("lang IS NOT NULL")
    labels = labelled.selectExpr("doc_id", "lang AS label")
    sample = sample_training_documents(
        labelled, labels, max_documents=max_documents, max_bytes=max_bytes
    )
    sample = sample.toArrow().sort_by("draw")
    labelled = labelled.select("lang", sanitized_text().alias("text"))
    idf = _inverse_document_frequencies(labelled)

    languages, centroid_blocks = [], []
    for language in sorted(sample["label"].unique().to_pylist()):
        texts = (
            sample["text"].filter(pc.equal(sample["label"], language)).combine_chunks()
        )
        if vectors := [
            vector for vector in kernel.iter_tfidf_vectors(texts, idf) if len(vector[0])
        ]:
            centroid_blocks.append(
                kernel.fit_spherical_kmeans(vectors, centroids_per_language)
            )
            languages += [language] * centroid_blocks[-1].shape[1]
    if not languages:
        zero_centroid = np.zeros((kernel.N_BUCKETS, 1), np.float32)
        return LanguageModel(
            idf, zero_centroid, [UNDETERMINED], np.ones((1, _N_SIZE_CLASSES))
        )
    centroids = np.hstack(centroid_blocks)
    predictions = _with_nearest_centroid(labelled, idf, centroids, languages)
    return LanguageModel(
        idf, centroids, languages, _compute_baseline_cosines(predictions, languages)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, min_similarity_ratio: float = 0.6
) -> DataFrame:
    """Predict each text's language from its nearest centroid.

    Texts are never truncated. Null texts and texts without letters get ``und`` with a score of 0,
    as does every text if the model has no languages. Ties are broken alphabetically by language.
    Each input row produces one output row, even if its id is null or duplicated, and empty input
    produces empty output. Other columns are ignored.

    Args:
        min_similarity_ratio: a text is rejected if its cosine similarity is at or below this
            fraction of the baseline for its size class in the nearest language.

    Returns:
        ``doc_id``, ``nearest``, ``score`` (cosine similarity), ``rejected`` and ``language`` (the
        nearest language, or ``und`` if rejected).
    """
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    baseline_index = col("centroid") * _N_SIZE_CLASSES + expr(_SIZE_CLASS)
    baseline = lit(model.usual_cosines.ravel())[baseline_index]
    rejected = col("cosine") <= min_similarity_ratio * baseline
    return _with_nearest_centroid(
        texts, model.idf, model.centroids, model.languages
    ).select(
        "doc_id",
        "nearest",
        col("cosine").alias("score"),
        rejected.alias("rejected"),
        when(rejected, UNDETERMINED).otherwise(col("nearest")).alias("language"),
    )


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    partial_counts = docs.select("text").mapInArrow(
        kernel.document_frequencies, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(kernel.N_BUCKETS)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    # Every text is padded with spaces, so the maximum document frequency is the number of texts.
    return (1 + np.log((1 + counts.max()) / (1 + counts))).astype(np.float32)


def _with_nearest_centroid(
    texts: DataFrame, idf: np.ndarray, centroids: np.ndarray, languages: list[str]
) -> DataFrame:
    schema = f"{get_schema_ddl(texts.drop('text'))}, centroid int, cosine double, n_ngrams int"
    find_nearest = partial(kernel.with_nearest_centroid, idf=idf, centroids=centroids)
    nearest = when(col("n_ngrams") > 0, lit(languages)[col("centroid")])
    return texts.mapInArrow(find_nearest, schema).withColumn(
        "nearest", nearest.otherwise(UNDETERMINED)
    )


def _compute_baseline_cosines(
    predictions: DataFrame, languages: list[str]
) -> np.ndarray:
    """Average correct predictions' cosines by language and size class, interpolating any gaps."""
    means = (
        predictions.where("nearest = lang")
        .groupBy("lang", expr(_SIZE_CLASS))
        .agg(F.round(avg("cosine"), 6))
        .collect()
    )
    observed_means = {language: {0: 0.0} for language in languages}
    for language, size_class, mean in sorted(means):
        observed_means.setdefault(language, {})[size_class] = mean
    size_classes = np.arange(_N_SIZE_CLASSES)
    return np.array(
        [
            np.interp(size_classes, *zip(*observed_means[lang].items()))
            for lang in languages
        ]
    )
