"""Compute word shingle sets and their HyperMinHash sketches."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tidewheel.llm.kernels.arrays import (
    Batches,
    to_binary_array,
    mark_run_starts,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from tidewheel.llm.kernels.hyperminhash import N_REGISTERS, compute_registers
from tidewheel.llm.kernels.text import split_words


def compute_shingle_sets(
    texts: pa.Array, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

    Only ASCII letters are lowercased. A text with fewer than ``n_words`` words produces a single
    shingle, or none if it has no words.
    """
    vocabulary, word_ids, offsets = split_words(pc.ascii_lower(texts))
    vocab_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[word_ids]

    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - n_words + 1, word_counts > 0)
    starts = concat_ranges(offsets[:-1], shingle_counts)
    ends = np.repeat(offsets[1:], shingle_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(n_words):
        next_hashes = mix64(hashes + word_hashes.take(starts + step, mode="clip"))
        hashes = np.where(starts + step < ends, next_hashes, hashes)

    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_distinct = mark_run_starts(ends, hashes)
    return hashes[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def with_sketches(batches: Batches, n_words: int) -> Batches:
    """Replace ``text`` with its shingle set's ``size``, 128-bit ``digest`` and ``registers``."""
    for batch in slice_text_batches(batches):
        hashes, offsets = compute_shingle_sets(batch["text"], n_words)
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        registers = compute_registers(hashes, offsets).ravel()
        sketches = to_binary_array(registers, np.arange(len(offsets)) * N_REGISTERS)
        yield (
            batch.drop_columns("text")
            .append_column("size", pa.array(np.diff(offsets)))
            .append_column("digest", pa.array(digests, pa.binary()))
            .append_column("registers", sketches)
        )


def with_sets(batches: Batches, n_words: int) -> Batches:
    """Replace ``text`` with a ``shingles`` column holding its full shingle set."""
    for batch in slice_text_batches(batches):
        hashes, offsets = compute_shingle_sets(batch["text"], n_words)
        shingle_sets = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), hashes.view(np.int64)
        )
        yield batch.drop_columns("text").append_column("shingles", shingle_sets)
