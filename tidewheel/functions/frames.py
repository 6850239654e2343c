"""Parsing for text frames in the format ``<event time in epoch milliseconds>,<value>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, expr, lit, struct, substring_index, when

# Whitespace trimmed from a payload, and the pattern that the trimmed frame must match.
PADDING = " \t\r\n"
FRAME_PATTERN = r"\A[0-9]{1,13},-?[0-9]+\z"


def parse_frame(payload: str) -> Column:
    """Parse a payload into a struct of ``status``, ``event_us`` and ``v``.

    Invalid input never raises. The status is ``empty``, ``malformed``, ``overflow`` (the value does
    not fit in 32 bits) or ``ok``. The other two fields are null unless it is ``ok``.
    """
    frame = btrim(payload, lit(PADDING))
    event_us = substring_index(frame, ",", 1).try_cast("bigint") * 1000
    value = substring_index(frame, ",", -1).try_cast("int")

    def build_error(status: str) -> Column:
        return expr(
            f"struct('{status}' AS status, bigint(NULL) AS event_us, int(NULL) AS v)"
        )

    parsed = struct(
        lit("ok").alias("status"), event_us.alias("event_us"), value.alias("v")
    )
    return (
        when(frame.isNull() | (frame == ""), build_error("empty"))
        .when(~frame.rlike(FRAME_PATTERN), build_error("malformed"))
        .when(value.isNull(), build_error("overflow"))
        .otherwise(parsed)
    )
