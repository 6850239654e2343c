"""HyperMinHash sketches for sets of 64-bit hashes (Yu and Weber, 2017).

The leading bits of a hash select one of 256 buckets. Each bucket has a 16-bit register that encodes
the remaining bits of its minimum hash like a float: 5 bits for the leading zero count and 10 for
the mantissa after the first set bit. The top bit flags a register that was copied into an empty
bucket during densification.
"""

from __future__ import annotations

import numpy as np

from tidewheel.llm.kernels.arrays import mark_run_starts, mix64, offsets_to_run_ids

BUCKET_BITS = 8
N_REGISTERS = 2**BUCKET_BITS
MANTISSA_BITS = 10
MAX_ZEROS = 31
REGISTER = np.dtype("<u2")
BORROWED_FLAG = 1 << 15

_DOUBLE_BITS = 53


def compute_registers(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of registers for each sorted run of ``hashes``."""
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    set_ids = offsets_to_run_ids(offsets)
    is_bucket_min = mark_run_starts(set_ids, buckets)
    remaining_bits = (hashes[is_bucket_min] << np.uint64(BUCKET_BITS)) >> np.uint64(
        64 - _DOUBLE_BITS
    )
    fraction, exponent = np.frexp(np.maximum(remaining_bits, 1).astype(np.float64))
    leading_zeros = np.minimum(_DOUBLE_BITS - exponent, MAX_ZEROS)
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)

    registers = np.full((len(offsets) - 1, N_REGISTERS), BORROWED_FLAG, REGISTER)
    registers[set_ids[is_bucket_min], buckets[is_bucket_min]] = (
        leading_zeros << MANTISSA_BITS | mantissa
    )
    _densify_registers(registers)
    return registers


def _densify_registers(registers: np.ndarray) -> None:
    """Fill each empty bucket in place from the first occupied bucket in its probe sequence.

    Each bucket has its own fixed random probe sequence, so filled buckets match between two sets
    with the same probability as any other bucket. Leaving registers empty would make all short
    texts collide in LSH bands.
    """
    priorities = mix64(np.arange(N_REGISTERS**2, dtype=np.uint64)).reshape(
        N_REGISTERS, -1
    )
    is_occupied = registers < BORROWED_FLAG
    rows, empty_buckets = np.nonzero(
        ~is_occupied & is_occupied.any(axis=1, keepdims=True)
    )
    for source_buckets in priorities.argsort(axis=1).T:
        if not len(rows):
            break
        found = is_occupied[rows, source_buckets[empty_buckets]]
        source_registers = registers[rows[found], source_buckets[empty_buckets[found]]]
        registers[rows[found], empty_buckets[found]] = source_registers | BORROWED_FLAG
        rows = rows[~found]
        empty_buckets = empty_buckets[~found]


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum hash is approximately exponentially distributed. Each leading zero count
    covers the range from ``lower_bounds`` to ``2 * lower_bounds``, which the mantissa divides into
    equal intervals.
    """
    left_rate = left_sizes / N_REGISTERS
    right_rate = right_sizes / N_REGISTERS
    lower_bounds = 0.5 ** np.arange(1, MAX_ZEROS + 2)
    survival = np.exp(-np.outer(left_rate + right_rate, lower_bounds))
    mean_interval_width = (survival - survival**2) @ (lower_bounds / 2**MANTISSA_BITS)
    return (
        N_REGISTERS
        * mean_interval_width
        * left_rate
        * right_rate
        / (left_rate + right_rate)
    )


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the row-wise Jaccard similarity of non-empty sets from their registers."""
    n_matches = ((left == right) & (left < BORROWED_FLAG)).sum(axis=1)
    n_occupied = ((left < BORROWED_FLAG) | (right < BORROWED_FLAG)).sum(axis=1)
    return (n_matches - expected_collisions(left_sizes, right_sizes)) / n_occupied
