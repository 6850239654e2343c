"""Character n-gram TF-IDF vectorization and nearest-centroid assignment."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewheel.llm.kernels.arrays import (
    Batches,
    mark_run_starts,
    compute_slice_bounds,
    slice_text_batches,
)
from tidewheel.llm.kernels.text import to_code_points, add_boundary_markers, hash_ngrams

NGRAM_SIZES = (1, 2, 3)
BUCKET_BITS = 15
N_BUCKETS = 2**BUCKET_BITS
MAX_ITERATIONS = 20

# A sparse vector as (bucket indices, values), either L2-normalized or empty.
Vector = tuple[np.ndarray, np.ndarray]

_SPACE = ord(" ")


def count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed n-grams in a slice of texts, returning CSR-style buckets, counts and offsets.

    Letters are lowercased, and each run of other characters is collapsed to one space. A text with
    no letters has no n-grams.
    """
    has_letter = pc.match_substring_regex(texts, r"\pL")
    code_points, row_ids = to_code_points(
        pc.if_else(has_letter, add_boundary_markers(texts, " ", " "), "")
    )
    code_points = _normalize_code_points(code_points)
    keep_mask = (code_points != _SPACE) | mark_run_starts(code_points, row_ids)
    row_ids, buckets = hash_ngrams(
        code_points[keep_mask], row_ids[keep_mask], NGRAM_SIZES, BUCKET_BITS
    )
    packed_keys = row_ids.view(np.uint32) << BUCKET_BITS | buckets
    packed_keys.sort()
    run_starts = np.flatnonzero(mark_run_starts(packed_keys))
    distinct_keys = packed_keys[run_starts]
    offsets = np.searchsorted(distinct_keys >> BUCKET_BITS, np.arange(len(texts) + 1))
    return (
        distinct_keys & (N_BUCKETS - 1),
        np.diff(run_starts, append=len(packed_keys)),
        offsets,
    )


def document_frequencies(batches: Batches) -> Batches:
    """Compute the document frequency of each ``bucket`` within a partition."""
    counts = np.zeros(N_BUCKETS, np.int64)
    for batch in slice_text_batches(batches):
        counts += np.bincount(count_ngrams(batch["text"])[0], minlength=N_BUCKETS)
    nonzero_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})


def iter_tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> Iterator[Vector]:
    """Yield each text's L2-normalized TF-IDF vector, with sublinear term frequency scaling."""
    for bounds in compute_slice_bounds(texts):
        buckets, counts, offsets = count_ngrams(texts[bounds])
        values = (1 + np.log(counts.astype(np.float32))) * idf[buckets]
        for start, end in pairwise(offsets.tolist()):
            row_values = values[start:end]
            yield buckets[start:end], row_values / np.sqrt(row_values @ row_values)


def cosine_similarities(vectors: Iterable[Vector], centroids: np.ndarray) -> np.ndarray:
    """Return one row per vector, with its cosine similarity to each column of ``centroids``."""
    return np.array(
        [values @ centroids.take(buckets, axis=0) for buckets, values in vectors]
    )


def fit_spherical_kmeans(vectors: Sequence[Vector], n_clusters: int) -> np.ndarray:
    """Fit spherical k-means on non-empty vectors; return up to ``n_clusters`` centroids as columns.

    The centroids are initialized from the first vectors, so the input should be in random order.
    """
    centroids = np.column_stack(
        [_normalized_centroid([seed]) for seed in vectors[:n_clusters]]
    )
    labels = None
    for _ in range(MAX_ITERATIONS):
        previous_labels, labels = labels, cosine_similarities(
            vectors, centroids
        ).argmax(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        clusters = (np.flatnonzero(labels == label) for label in np.unique(labels))
        centroids = np.column_stack(
            [_normalized_centroid(vectors[i] for i in members) for members in clusters]
        )
    return centroids


def with_nearest_centroid(
    batches: Batches, idf: np.ndarray, centroids: np.ndarray
) -> Batches:
    """Replace ``text`` with its nearest ``centroid``, ``cosine`` similarity and ``n_ngrams``."""
    for batch in slice_text_batches(batches):
        vectors = list(iter_tfidf_vectors(batch["text"], idf))
        similarities = cosine_similarities(vectors, centroids).astype(np.float64)
        yield (
            batch.drop_columns("text")
            .append_column(
                "centroid", pa.array(similarities.argmax(axis=1), pa.int32())
            )
            .append_column("cosine", pa.array(similarities.max(axis=1).clip(0, 1)))
            .append_column(
                "n_ngrams",
                pa.array([len(buckets) for buckets, _ in vectors], pa.int32()),
            )
        )


def _normalized_centroid(vectors: Iterable[Vector]) -> np.ndarray:
    total = np.zeros(N_BUCKETS, np.float32)
    for buckets, values in vectors:
        total[buckets] += values
    return total / np.linalg.norm(total)


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase letters, keep combining marks, and replace all other characters with spaces."""
    alphabet = [*range(128), *np.unique(code_points[code_points >= 128]).tolist()]
    lookup = np.full(alphabet[-1] + 1, _SPACE, np.uint32)
    for code_point in alphabet:
        if unicodedata.category(chr(code_point))[0] in "LM":
            lookup[code_point] = ord(chr(code_point).lower()[0])
    return lookup[code_points]
