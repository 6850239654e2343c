"""Compare shingle sets: filter pairs by sketch estimate, then verify the candidates exactly."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa

from tidewheel.llm.kernels.arrays import (
    SLICE_ROWS,
    Batches,
    mark_run_starts,
    flatten_bytes,
    rebatch_by_key,
)
from tidewheel.llm.kernels.forests import merge_components, build_star_edges
from tidewheel.llm.kernels.hyperminhash import N_REGISTERS, REGISTER, estimate_jaccard

# Probability that a pair exactly at the threshold shares no LSH band.
FALSE_NEGATIVE_RATE = 1e-8


class JaccardMatcher:
    """Approximate and exact checks for a Jaccard similarity of at least ``threshold``.

    Attributes:
        band_width: the maximum number of registers per LSH band that still finds similar pairs.
        cutoff: the minimum estimated similarity for a pair to be worth verifying.
    """

    def __init__(self, threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {threshold}"
            )
        self._ratio = Fraction(threshold).limit_denominator(10**6)
        widths = range(2, N_REGISTERS + 1)
        valid_widths = (
            w
            for w in widths
            if (1 - threshold**w) ** (N_REGISTERS // w) <= FALSE_NEGATIVE_RATE
        )
        self.band_width = max(valid_widths, default=1)
        stddev = math.sqrt(threshold * (1 - threshold) / N_REGISTERS)
        # The last term allows for the skew of the binomial distribution near 1.
        self.cutoff = threshold - 5 * stddev - 6 / N_REGISTERS

    def is_reached(
        self, intersection_size: Any, left_size: Any, right_size: Any
    ) -> Any:
        """Check whether the exact similarity meets the threshold, for scalars, arrays or columns."""
        union_size = left_size + right_size - intersection_size
        return (
            intersection_size * self._ratio.denominator
            >= union_size * self._ratio.numerator
        )

    def likely_pairs(self, batches: Batches) -> Batches:
        """Keep the pairs ``a``, ``b`` whose estimated similarity meets the cutoff."""
        for batch in batches:
            sketches = (
                _decode_registers(batch[name])
                for name in ("a_registers", "b_registers")
            )
            estimates = estimate_jaccard(
                *sketches, *_columns_to_numpy(batch, "a_size", "b_size")
            )
            yield batch.select(["a", "b"]).filter(estimates >= self.cutoff)

    def verified_pairs(self, batches: Batches) -> Batches:
        """Keep the pairs ``a``, ``b`` whose exact similarity meets the threshold."""
        for batch in batches:
            is_similar = map(
                self._are_similar, *(_sets(batch[f"{side}_shingles"]) for side in "ab")
            )
            yield batch.select(["a", "b"]).filter(np.fromiter(is_similar, bool))

    def likely_members(self, batches: Batches) -> Batches:
        """Keep the rows that have a candidate match on the opposite side of their ``tile``."""
        for batch in rebatch_by_key(batches, "tile"):
            has_candidate = np.zeros(len(batch), bool)
            for pairs in self._likely_in_tiles(batch):
                has_candidate[pairs] = True
            yield batch.filter(has_candidate)

    def links_in_tiles(self, batches: Batches) -> Batches:
        """Verify candidate pairs per ``tile`` and yield only the edges needed to merge components.

        Pairs already connected by earlier edges skip verification, so a tile of near-duplicates
        takes roughly one comparison per member.
        """
        for batch in rebatch_by_key(batches, "tile"):
            shingle_sets = _sets(batch["shingles"])
            components, component_indices = np.unique(
                batch["component"].to_numpy(), return_inverse=True
            )
            roots = np.arange(len(components))
            for pairs in self._likely_in_tiles(batch):
                unconnected = pairs[:, np.not_equal(*roots[component_indices[pairs]])]
                is_similar = (
                    self._are_similar(shingle_sets[a], shingle_sets[b])
                    for a, b in unconnected.T.tolist()
                )
                roots = merge_components(
                    roots,
                    component_indices[unconnected[:, np.fromiter(is_similar, bool)]],
                )
            yield build_star_edges(components, roots).rename_columns(["a", "b"])

    def _are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        intersection = np.intersect1d(left, right, assume_unique=True)
        return self.is_reached(len(intersection), len(left), len(right))

    def _likely_in_tiles(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield candidate pairs as (2, n) row indices, each only in its first matching band."""
        registers = _decode_registers(batch["registers"])
        size, band = _columns_to_numpy(batch, "size", "band")
        for pairs in self._open_pairs(batch):
            earlier_registers = registers[:, : band[pairs[0, 0]] * self.band_width]
            matches = earlier_registers[pairs[0]] == earlier_registers[pairs[1]]
            shares_earlier_band = (
                matches.reshape(len(matches), -1, self.band_width)
                .all(axis=2)
                .any(axis=1)
            )
            pairs = pairs[:, ~shares_earlier_band]
            yield pairs[
                :, estimate_jaccard(*registers[pairs], *size[pairs]) >= self.cutoff
            ]

    def _open_pairs(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield chunks of the left-right pairs in each tile that could merge two components.

        Members of a bucket's main component appear only on the right side. All others appear on
        both sides of some tile, so their pairs are kept in one order only to avoid duplicates.
        """
        component, size, shareable = _columns_to_numpy(
            batch, "component", "size", "shareable"
        )
        tiles, is_left, is_main = _columns_to_numpy(batch, "tile", "is_left", "is_main")
        for tile_rows in np.split(
            np.arange(len(batch)), np.flatnonzero(mark_run_starts(tiles))[1:]
        ):
            left = tile_rows[is_left[tile_rows]][:, None]
            right = tile_rows[~is_left[tile_rows]]
            max_intersection = np.minimum(shareable[left], shareable[right])
            is_canonical_pair = is_main[right] | (component[left] < component[right])
            can_meet_threshold = self.is_reached(
                max_intersection, size[left], size[right]
            )
            rows, columns = np.nonzero(is_canonical_pair & can_meet_threshold)
            pairs = np.stack([left[rows, 0], right[columns]])
            for offset in range(0, len(rows), SLICE_ROWS):
                yield pairs[:, offset : offset + SLICE_ROWS]


def _columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def _decode_registers(column: pa.Array) -> np.ndarray:
    return flatten_bytes(column)[0].view(REGISTER).reshape(-1, N_REGISTERS)


def _sets(column: pa.ListArray) -> list[np.ndarray]:
    hashes = column.values.to_numpy()
    return [hashes[start:end] for start, end in pairwise(column.offsets.to_pylist())]
