"""Score documents for toxicity using subword embeddings trained on labelled documents.

Each word is represented as a bag of character n-grams, so an unseen misspelling still shares most
of its vectors with the word seen in training.
"""

from __future__ import annotations

import pickle
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from tidewheel.llm.frames import sanitized_text
from tidewheel.llm.kernels.subwords import SubwordClassifier, pickled_model, train
from tidewheel.llm.samples import sample_training_documents

# Minimum score at which a text is classified as toxic.
THRESHOLD = 0.5


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 8000,
    max_bytes: int = 16 * 1024**2,
    dimensions: int = 8,
    steps: int = 60,
    seed: int = 0,
    compact: bool = False,
) -> SubwordClassifier:
    """Jointly train the embeddings and softmax layer on a bounded sample of labelled documents.

    Labels other than 0 and 1, and labels with no matching document, are ignored. A text with both
    labels counts once per class. If only one class is present the model predicts that class, and
    with no training data it predicts 0.

    Args:
        labels: ``doc_id`` and ``toxic``.
        max_documents: maximum number of training texts, split evenly between the classes.
        max_bytes: maximum total size of the training texts.
        steps: number of full-batch gradient steps.
        compact: collect only the single value per embedding that scoring needs. Scores are
            unchanged. This saves memory, as Spark holds several copies of a model during collect.
    """
    valid_labels = labels.where("toxic IN (0, 1)").selectExpr(
        "doc_id", "toxic = 1 AS label"
    )
    sample = sample_training_documents(
        docs, valid_labels, max_documents=max_documents, max_bytes=max_bytes
    )
    # Training needs about ten times the sample size in memory, so run it on an executor.
    fit = partial(
        pickled_model, dimensions=dimensions, steps=steps, seed=seed, compact=compact
    )
    if model_rows := sample.repartition(1).mapInArrow(fit, "model binary").collect():
        return SubwordClassifier(**pickle.loads(model_rows[0].model))
    return train(pa.array([], pa.string()), np.zeros(0, bool), dimensions, steps, seed)


def score_toxicity(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

    The score depends only on the text, which is never truncated. Text that is null or has no words
    scores 0. All rows and columns are preserved, including rows with null or duplicate ids;
    existing columns with the two new names are replaced. Empty input produces no rows.
    """
    scored = docs.withColumn("score", _score(model))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Filter to the rows for which :func:`score_toxicity` predicts 0, preserving all columns."""
    return docs.where(_score(model) < THRESHOLD)


def _score(model: SubwordClassifier) -> Column:
    scorer = model.scorer()

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(scorer(texts))

    return toxicity(sanitized_text())
