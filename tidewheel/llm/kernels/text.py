"""Vectorised word tokenisation and character n-gram hashing."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewheel.llm.kernels.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_run_ids,
)

# Odd multipliers: one for the polynomial n-gram hash, one to distribute hashes across buckets.
_HASH_BASE = np.uint32(0x01000193)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace, treating nulls as empty strings.

    Returns:
        The vocabulary of distinct words, a flat array with the vocabulary index of each word
        occurrence, and each text's offset into that array.
    """
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(encoded.dictionary).to_numpy().astype(bool)[token_ids]
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(tokens.value_lengths().to_numpy())
    ]
    return encoded.dictionary, token_ids[is_word], offsets


def add_boundary_markers(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Wrap each text in markers to distinguish boundary n-grams from interior ones."""
    return pc.binary_join_element_wise(prefix, texts.cast(pa.string()), suffix, "")


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the text index of each code point."""
    joined = flatten_bytes(texts)[0].tobytes().decode()
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), offsets_to_run_ids(
        lengths_to_offsets(lengths)
    )


def hash_ngrams(
    code_points: np.ndarray,
    text_indices: np.ndarray,
    sizes: Sequence[int],
    bucket_bits: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every n-gram contained within a single text."""
    index_chunks, bucket_chunks = [], []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for size in range(1, max(sizes) + 1):
        hashes = hashes[:-1] * _HASH_BASE + code_points[size - 1 :]
        if size in sizes:
            end_text_indices = text_indices[size - 1 :]
            in_bounds = text_indices[: len(hashes)] == end_text_indices
            index_chunks.append(end_text_indices[in_bounds])
            bucket_chunks.append(
                (hashes[in_bounds] * _HASH_MULTIPLIER) >> np.uint32(32 - bucket_bits)
            )
    return np.concatenate(index_chunks), np.concatenate(bucket_chunks)
