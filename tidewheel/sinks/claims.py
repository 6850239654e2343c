"""Fingerprint inputs to distinguish a rerun from reuse of a directory with different input."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from tidewheel.folders import FileSystem


class InputChangedError(ValueError):
    """Raised when a step's stored results were computed from different input or options."""


def record_or_verify_fingerprint(
    root: str, step: str, df: DataFrame, *, has_results: bool, **options: object
) -> None:
    """Record a fingerprint of a step's input and options in ``root``, or verify the stored one.

    The fingerprint depends on row content, not file layout. A new one may be recorded as long as
    the step has no results, for example after a failure.

    Raises:
        InputChangedError: if the step ``has_results`` and the fingerprint does not match.
    """
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    count_and_checksum = df.agg(count("*"), F.sum(row_hash.cast("decimal(38)"))).first()
    fingerprint = hashlib.sha256(
        repr((*count_and_checksum, sorted(options.items()))).encode()
    ).hexdigest()
    fs = FileSystem(df.sparkSession, root)
    marker_dir = f"{root}/_inputs/{step}"
    markers = fs.names(f"{marker_dir}/*")
    if markers and markers[-1].endswith(fingerprint):
        return
    if has_results:
        raise InputChangedError(
            f"{root} holds {step} from other input or options; use another folder"
        )
    fs.create(f"{marker_dir}/{len(markers):06d}-{fingerprint}")
