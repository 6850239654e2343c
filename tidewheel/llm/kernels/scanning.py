"""Build trigram posting lists and verify candidate documents with regular expressions."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewheel.llm.kernels.arrays import (
    Batches,
    mark_run_starts,
    flatten_bytes,
    slice_text_batches,
)

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret. Matches are leftmost-first and non-overlapping.

    Attributes:
        pattern: a Python regular expression; case folding and character classes are ASCII-only.
        group: the capture group that contains the secret.
        min_length: the minimum secret length; matches with a shorter secret are dropped.
        whole_match: whether the span covers the whole match instead of only the secret.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    def spans(self, text: str) -> list[tuple[int, int]]:
        return [
            match.span(0 if self.whole_match else self.group)
            for match in re.finditer(self.pattern, text, re.ASCII)
            if match.end(self.group) - match.start(self.group) >= self.min_length
        ]


def postings(batches: Batches, trigram_filter: Sequence[int] | None) -> Batches:
    """Build an inverted index of ``segment``, ``trigram`` and ``doc_ids`` per slice of texts."""
    is_indexed = np.full(2**24, trigram_filter is None)
    is_indexed[trigram_filter or []] = True
    for batch in slice_text_batches(batches):
        data, offsets = flatten_bytes(pc.ascii_lower(batch["text"]))
        data = data.astype(np.int32)
        trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        starts = np.flatnonzero(is_indexed[trigrams])
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts + 3 <= offsets[text_indices + 1]
        entries = np.sort(
            trigrams[starts[in_bounds]].astype(np.int64) << 32 | text_indices[in_bounds]
        )
        entries = entries[mark_run_starts(entries)]

        run_starts = np.flatnonzero(mark_run_starts(entries >> 32))
        list_offsets = pa.array(np.append(run_starts, len(entries)), pa.int32())
        doc_ids = batch["doc_id"].take(entries & 0xFFFFFFFF)
        yield pa.record_batch(
            {
                "segment": np.full(
                    len(run_starts), pc.min(batch["doc_id"]).as_py() or 0, np.int64
                ),
                "trigram": (entries[run_starts] >> 32).astype(np.int32),
                "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
            }
        )


def find_verified_spans(
    batches: Batches, rules: Sequence[SecretRule], full_scan_rule_ids: Sequence[int]
) -> Batches:
    """Scan each text with the rules indexed by its ``candidate_for`` and ``full_scan_rule_ids``."""
    for batch in slice_text_batches(batches):
        spans = []
        for text, candidate_rule_ids in zip(
            batch["text"].to_pylist(), batch["candidate_for"].to_pylist()
        ):
            matches = sorted(
                (start, rule_id, end)
                for rule_id in (*full_scan_rule_ids, *(candidate_rule_ids or ()))
                for start, end in rules[rule_id].spans(text)
            )
            spans.append(
                [(rules[rule_id].kind, start, end) for start, rule_id, end in matches]
            )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "spans": pa.array(spans, _SPANS_TYPE)}
        )
