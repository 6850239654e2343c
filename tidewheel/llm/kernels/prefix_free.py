"""Prefix-free parsing (Boucher et al., 2019) of texts into independently sortable contexts.

A *trigger* is a fixed-width string selected by its rolling hashes, regardless of its position. A
*phrase* runs from one trigger to the end of the next. Every corpus suffix begins with a phrase
suffix, and no such phrase suffix is a prefix of another.

Suffixes are only compared up to the minimum repeat length. All suffixes that share the same first
trigger occurrence can therefore be represented by one short *context*: the phrase ending at that
trigger, plus the start of the following phrases.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tidewheel.llm.kernels.arrays import (
    SLICE_BYTES,
    SLICE_ROWS,
    Batches,
    to_binary_array,
    mark_run_starts,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_text_batches,
)

# Window size in bytes and odd multiplier of the rolling hash.
HASHED_BYTES = 8
_HASH_BASE = 0x9E3779B1
# Maximum number of contexts built at a time.
_CONTEXT_BATCH_SIZE = 65_536


@dataclass(frozen=True)
class PrefixFreeParser:
    """Selects triggers so that every string of ``length`` bytes contains one.

    A string is a trigger if its minimum rolling hash is the first or the last (a closed syncmer;
    Edgar, 2021). Unlike modulo-based selection, this bounds the length of every phrase.
    """

    length: int

    @property
    def width(self) -> int:
        """The number of bytes in a trigger."""
        return (self.length + HASHED_BYTES + 1) // 2

    @property
    def reach(self) -> int:
        """The maximum distance in bytes from the start of a suffix to its first trigger."""
        return self.length - self.width

    def triggers(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each trigger's start offset in ``data`` and the index of its text."""
        chunks = [
            offset
            + np.flatnonzero(
                self._is_trigger(data[offset : offset + SLICE_BYTES + self.width - 1])
            )
            for offset in range(0, len(data) - self.width + 1, SLICE_BYTES)
        ]
        starts = np.concatenate([np.zeros(0, np.int64), *chunks])
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts + self.width <= offsets[text_indices + 1]
        return starts[in_bounds], text_indices[in_bounds]

    def fingerprints(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each trigger."""
        chunks = [
            _hash_rows(
                sliding_window_view(data, self.width)[
                    starts[offset : offset + _CONTEXT_BATCH_SIZE]
                ]
            )
            for offset in range(0, len(starts), _CONTEXT_BATCH_SIZE)
        ]
        return np.concatenate([np.zeros(0, np.int64), *chunks])

    def frames(
        self, data: np.ndarray, starts: np.ndarray, lead: np.ndarray, tail: np.ndarray
    ) -> np.ndarray:
        """Return one row per start offset, with ``lead`` bytes before it and ``tail`` bytes from it.

        ``starts`` must be ascending. Rows are zero-padded, with each start at column ``reach``.
        """
        base_offset = max(starts[0] - self.reach, 0)
        padded = np.pad(
            data[base_offset : starts[-1] + self.length], (self.reach, self.length)
        )
        rows = sliding_window_view(padded, self.reach + self.length)[
            starts - base_offset
        ]
        return rows * self.filled(lead, tail)

    def filled(self, lead: np.ndarray, tail: np.ndarray) -> np.ndarray:
        """Return a mask of the non-padding columns in each frame."""
        columns = np.arange(-self.reach, self.length, dtype=np.int16)
        start = -lead.astype(np.int16)[:, None]
        end = tail.astype(np.int16)[:, None]
        return (start <= columns) & (columns < end)

    def _is_trigger(self, data: np.ndarray) -> np.ndarray:
        hashes, window = data.astype(np.uint32), 1
        while window < HASHED_BYTES:
            hashes = (
                hashes[:-window] * np.uint32(pow(_HASH_BASE, window, 2**32))
                + hashes[window:]
            )
            window *= 2
        hashes *= np.uint32(_HASH_BASE)

        n_hashes = self.width - HASHED_BYTES + 1
        min_hashes, window = hashes, 1
        while window < n_hashes:
            step = min(window, n_hashes - window)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            window = window + step
        return (min_hashes == hashes[: len(min_hashes)]) | (
            min_hashes == hashes[n_hashes - 1 :]
        )


@dataclass(frozen=True)
class Contexts:
    """Trigger occurrences, each with the suffixes that start up to ``lead`` bytes before it.

    Attributes:
        places: rows of (document id, text hash, trigger position); lower values count as earlier.
        tail: the number of bytes available from the start of the trigger.
        frames: the context bytes, in the layout returned by :meth:`PrefixFreeParser.frames`.
    """

    parser: PrefixFreeParser
    places: np.ndarray
    lead: np.ndarray
    tail: np.ndarray
    frames: np.ndarray

    def __getitem__(self, rows: np.ndarray | slice) -> Contexts:
        columns = (self.places, self.lead, self.tail, self.frames)
        return Contexts(self.parser, *(column[rows] for column in columns))

    def __len__(self) -> int:
        return len(self.lead)

    def ages(self) -> np.ndarray:
        """Return the dense rank of each context, ordered by ``places``."""
        order = np.lexsort(self.places.T[::-1])
        ranks = np.empty(len(self), np.int64)
        ranks[order] = np.cumsum(mark_run_starts(*self.places[order].T))
        return ranks

    def is_later_copy(self) -> np.ndarray:
        """Mark contexts that duplicate an earlier one, meaning all their suffixes are repeats."""
        keys = build_sort_keys(self.frames, self.lead, self.tail)
        order = np.argsort(keys)
        is_duplicate = np.empty(len(self), bool)
        is_duplicate[order] = mark_later_occurrences(
            self.ages()[order], mark_run_starts(keys[order])
        )
        return is_duplicate

    def single_suffixes(self) -> Contexts:
        """Explode the contexts into one context per suffix."""
        min_lead = self.parser.length - self.tail
        counts = self.lead - min_lead + 1
        lead = concat_ranges(min_lead, counts)
        tail = self.parser.length - lead
        exploded = self[np.repeat(np.arange(len(self)), counts)]
        frames = exploded.frames * self.parser.filled(lead, tail)
        return replace(exploded, lead=lead, tail=tail, frames=frames)

    def to_shards(self, shards: np.ndarray) -> pa.RecordBatch:
        """Return one row per context, with its shard key and unpadded bytes."""
        context_bytes = self.frames[self.parser.filled(self.lead, self.tail)]
        context = to_binary_array(
            context_bytes, lengths_to_offsets(self.lead + self.tail)
        )
        return _build_context_batch(shards, self.places, self.lead, self.tail, context)

    def to_ranges(self) -> pa.RecordBatch:
        """Convert fully duplicated contexts to range rows with null bytes and an arbitrary shard.

        The contexts must be in text order. Overlapping contexts are merged into one row.
        """
        starts = self.places[:, 2] - self.lead
        ends = self.places[:, 2] + self.tail
        overlaps_previous = (np.roll(starts, 1) < starts) & (starts <= np.roll(ends, 1))
        run_starts = np.flatnonzero(
            mark_run_starts(*self.places.T[:2]) | ~overlaps_previous
        )
        locations = self.places[run_starts]
        tail = np.maximum.reduceat(ends, run_starts) - locations[:, 2]
        null_contexts = pa.nulls(len(run_starts), pa.binary())
        return _build_context_batch(
            locations.sum(axis=1), locations, self.lead[run_starts], tail, null_contexts
        )


def trigger_occurrences(
    batches: Batches, parser: PrefixFreeParser, skip: np.ndarray
) -> Batches:
    """Yield ``doc_id`` with each distinct ``trigger`` in its text, excluding those in ``skip``."""
    for batch in slice_text_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        starts, text_indices = parser.triggers(data, offsets)
        triggers = parser.fingerprints(data, starts)
        order = np.lexsort([triggers, text_indices])
        order = order[
            mark_run_starts(text_indices[order], triggers[order])
            & ~_isin_sorted(triggers[order], skip)
        ]
        doc_ids = batch["doc_id"].take(text_indices[order])
        yield pa.record_batch({"doc_id": doc_ids, "trigger": triggers[order]})


def repeatable_contexts(
    batches: Batches, parser: PrefixFreeParser, frequent: np.ndarray
) -> Batches:
    """Yield the contexts of triggers that occur more than once, keyed by shard.

    The ``shared`` column lists triggers that also occur in other texts, excluding ``frequent`` ones.
    """
    for batch in slice_text_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        starts, text_indices = parser.triggers(data, offsets)
        triggers = parser.fingerprints(data, starts)
        positions = starts - offsets[text_indices]
        lead = np.minimum(np.diff(starts, prepend=-1) - 1, positions)
        tail = np.minimum(offsets[text_indices + 1] - starts, parser.length)

        sorted_triggers = np.sort(triggers)
        repeated = np.sort(
            np.append(
                sorted_triggers[~mark_run_starts(sorted_triggers)],
                batch["shared"].flatten().to_numpy(),
            )
        )
        is_frequent = _isin_sorted(triggers, frequent)
        is_candidate = (is_frequent | _isin_sorted(triggers, repeated)) & (
            lead + tail >= parser.length
        )
        key_columns = (
            batch[name].fill_null(0).to_numpy()[text_indices]
            for name in ("doc_id", "text_hash")
        )
        locations = np.column_stack([*key_columns, positions])

        candidate_rows = np.flatnonzero(is_candidate)
        for offset in range(0, len(candidate_rows), _CONTEXT_BATCH_SIZE):
            rows = candidate_rows[offset : offset + _CONTEXT_BATCH_SIZE]
            frames = parser.frames(data, starts[rows], lead[rows], tail[rows])
            contexts = Contexts(parser, locations[rows], lead[rows], tail[rows], frames)
            yield from filter(
                len, _route_to_shards(contexts, triggers[rows], is_frequent[rows])
            )


def mark_later_occurrences(ranks: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    """Mark the entries whose rank is greater than the minimum in their run."""
    return (
        ranks
        > np.minimum.reduceat(ranks, np.flatnonzero(is_run_start))[
            np.cumsum(is_run_start) - 1
        ]
    )


def build_sort_keys(rows: np.ndarray, *tie_breakers: np.ndarray) -> np.ndarray:
    """Return one key per row that sorts by the row's bytes and then by ``tie_breakers``."""
    tie_breaker_bytes = np.column_stack(tie_breakers).astype(">u4").view(np.uint8)
    key_bytes = np.hstack([rows, tie_breaker_bytes])
    return key_bytes.view(f"S{key_bytes.shape[1]}").ravel()


def _route_to_shards(
    contexts: Contexts, triggers: np.ndarray, is_frequent: np.ndarray
) -> Batches:
    """Shard contexts by trigger, or by suffix hash for frequent triggers to avoid skew."""
    is_duplicate = contexts.is_later_copy()
    yield contexts[is_duplicate].to_ranges()
    shard_by_trigger = ~is_duplicate & ~is_frequent
    yield contexts[shard_by_trigger].to_shards(triggers[shard_by_trigger])

    frequent_contexts = contexts[~is_duplicate & is_frequent]
    for offset in range(0, len(frequent_contexts), SLICE_ROWS):
        suffixes = frequent_contexts[offset : offset + SLICE_ROWS].single_suffixes()
        is_duplicate = suffixes.is_later_copy()
        yield suffixes[is_duplicate].to_ranges()
        yield suffixes[~is_duplicate].to_shards(
            _hash_rows(suffixes.frames[~is_duplicate])
        )


def _build_context_batch(
    shards: np.ndarray,
    locations: np.ndarray,
    lead: np.ndarray,
    tail: np.ndarray,
    context: pa.Array,
) -> pa.RecordBatch:
    int32_columns = {
        "text_hash": locations[:, 1],
        "position": locations[:, 2],
        "lead": lead,
        "tail": tail,
    }
    return pa.record_batch(
        {
            "shard": shards.astype(np.int32),
            "doc_id": locations[:, 0],
            **{name: column.astype(np.int32) for name, column in int32_columns.items()},
            "context": context,
        }
    )


def _isin_sorted(values: np.ndarray, sorted_lookup: np.ndarray) -> np.ndarray:
    if not len(sorted_lookup):
        return np.zeros(len(values), bool)
    return (
        sorted_lookup.take(np.searchsorted(sorted_lookup, values), mode="clip")
        == values
    )


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for words in np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view(np.uint64).T:
        hashes = mix64(hashes + words)
    return hashes.view(np.int64)
