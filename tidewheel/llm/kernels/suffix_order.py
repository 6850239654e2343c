"""Sort the suffixes in a shard using a prefix-free parse.

Suffixes are ordered by the suffixes of the *dictionary* of distinct phrases, with ties broken by
the suffixes of the *parse*, the sequence of phrases. Each phrase's bytes are sorted only once,
regardless of how often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tidewheel.llm.kernels.arrays import (
    Batches,
    mark_run_starts,
    flatten_bytes,
    rebatch_by_key,
)
from tidewheel.llm.kernels.prefix_free import (
    Contexts,
    PrefixFreeParser,
    mark_later_occurrences,
    build_sort_keys,
)


def repeated_ranges(batches: Batches, parser: PrefixFreeParser) -> Batches:
    """Yield the ``start``, ``end`` range covered by each context's repeated substrings.

    These substrings all contain the context's trigger, so they form one contiguous range. A context
    without bytes is already known to be fully duplicated.
    """
    for batch in rebatch_by_key(batches, "shard"):
        doc_id, text_hash, position, lead, tail = (
            batch[name].to_numpy().astype(np.int64)
            for name in ("doc_id", "text_hash", "position", "lead", "tail")
        )
        data, offsets = flatten_bytes(batch["context"])
        if len(rows := np.flatnonzero(np.diff(offsets))):
            locations = np.column_stack([doc_id, text_hash, position])[rows]
            frames = parser.frames(
                data, offsets[rows] + lead[rows], lead[rows], tail[rows]
            )
            contexts = Contexts(parser, locations, lead[rows], tail[rows], frames)
            lead[rows], tail[rows] = _find_repeat_extents(contexts)
        columns = [doc_id, batch["text_hash"], position - lead, position + tail]
        yield pa.record_batch(columns, ["doc_id", "text_hash", "start", "end"]).filter(
            tail > 0
        )


def sort_corpus_suffixes(
    contexts: Contexts,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sort the suffixes by combining the suffix order of the dictionary with that of the parse.

    Suffixes at different distances from their first trigger differ before that trigger ends, so
    each distance is sorted independently.

    Yields:
        The distance, the context indices sorted by their suffix at that distance, and a mask of
        the suffixes whose first ``length`` bytes differ from those of the previous suffix.
    """
    parser = contexts.parser
    parse_order, lcp = _build_parse_suffix_array(contexts)
    lead = contexts.lead[parse_order]
    tail = contexts.tail[parse_order]
    trigger_ranks = np.cumsum(lcp < parser.width)
    phrase_prefixes = contexts.frames[parse_order, : parser.reach]
    _, unique_rows, phrase_ids = np.unique(
        build_sort_keys(phrase_prefixes, lead, trigger_ranks),
        return_index=True,
        return_inverse=True,
    )

    dictionary_ranks = _rank_dictionary_suffixes(
        phrase_prefixes[unique_rows], lead[unique_rows], trigger_ranks[unique_rows]
    )
    for distance, suffix_ranks in enumerate(dictionary_ranks):
        min_tail = parser.length - distance
        parse_ranks = np.flatnonzero((lead >= distance) & (tail >= min_tail))
        keys = np.sort(suffix_ranks[phrase_ids[parse_ranks]] << 32 | parse_ranks)
        parse_ranks = keys & 0xFFFFFFFF
        tail_ranks = np.cumsum(lcp < min_tail)[parse_ranks]
        yield distance, parse_order[parse_ranks], mark_run_starts(
            keys >> 32, tail_ranks
        )


def _find_repeat_extents(contexts: Contexts) -> tuple[np.ndarray, np.ndarray]:
    """Return how many bytes the repeated substrings extend before and after each trigger's start."""
    location_ranks = contexts.ages()
    lead, tail = np.zeros((2, len(contexts)), np.int64)
    for distance, order, is_run_start in sort_corpus_suffixes(contexts):
        duplicate_rows = order[
            mark_later_occurrences(location_ranks[order], is_run_start)
        ]
        lead[duplicate_rows] = distance
        tail[duplicate_rows] = np.maximum(
            tail[duplicate_rows], contexts.parser.length - distance
        )
    return lead, tail


def _build_parse_suffix_array(contexts: Contexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix and longest common prefix (LCP) arrays for suffixes starting at triggers.

    Phrases are prefix-free, so sorting by their bytes is equivalent to sorting by their ranks.
    """
    suffix_bytes = contexts.frames[:, contexts.parser.reach :]
    order = np.argsort(build_sort_keys(suffix_bytes, contexts.tail))
    suffix_bytes = suffix_bytes[order]
    tail = contexts.tail[order]
    is_mismatch = np.pad(
        suffix_bytes[1:] != suffix_bytes[:-1], ((0, 0), (0, 1)), constant_values=True
    )
    lcp = np.minimum(is_mismatch.argmax(axis=1), np.minimum(tail[1:], tail[:-1]))
    return order, np.append(0, lcp)


def _rank_dictionary_suffixes(
    phrase_prefixes: np.ndarray, lead: np.ndarray, trigger_ranks: np.ndarray
) -> Iterator[np.ndarray]:
    """Rank the phrases by their closing trigger, then by suffixes of increasing length.

    A suffix's rank follows from its first byte and the rank of the remainder, so each step is
    induced from the previous one. Ranks are undefined for phrases too short for the current step.
    """
    ranks = trigger_ranks.copy()
    yield ranks
    for distance in range(1, lead.max() + 1):
        rows = np.flatnonzero(lead >= distance)
        keys = phrase_prefixes[rows, -distance].astype(np.int64) << 32 | ranks[rows]
        ranks[rows] = np.unique(keys, return_inverse=True)[1]
        yield ranks
