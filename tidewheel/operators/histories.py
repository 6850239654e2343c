"""Unbounded histories: emit all of a key's values so far whenever a record fires the trigger.

Values are first concatenated into small *pages* in parallel. All histories that end on the same
page are prefixes of one string, which is built once, in its own task, and truncated for each
trigger. Streaming queries persist their pages and read them back for keys that fire again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidewheel.functions.arrays import SEPARATOR, concat_ordered_values
from tidewheel.operators.blocks import Blocks
from tidewheel.operators.joins import join_lookup_table, estimate_size_bytes
from tidewheel.operators.running import Sum, with_running_aggregates
from tidewheel.session import checkpointed, estimate_task_count

VALUES_PER_PAGE = 512


def emit_when(
    records: Blocks, value: str, fires: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Emit the key's full ``history`` for each record of a batch input that matches ``fires``.

    Returns the keys, ``n`` (the history length), the triggering record's ``columns`` and
    ``history``. ``value`` must be numeric and non-null.
    """
    pages = build_history_pages(
        with_running_aggregates(records, n=Sum("1")), value, fires, columns
    )
    return assemble_full_histories(checkpointed(pages), records.keys)


def build_history_pages(
    numbered: Blocks, value: str, fires: str, columns: Sequence[str]
) -> DataFrame:
    """Group records into pages by ``n``, their one-based row number within the key.

    Each page has the keys, ``last`` (its highest row number), ``text`` (its concatenated values)
    and ``firings`` (the row number and ``columns`` of each record that matches ``fires``).
    """
    trigger_struct = f"struct({', '.join(('n', *columns))})"
    pages = numbered.rows.groupBy(
        *numbered.identity, expr(f"n DIV {VALUES_PER_PAGE}")
    ).agg(
        expr("max(n) AS last"),
        concat_ordered_values(value, ["n"]).alias("text"),
        expr(f"collect_list({trigger_struct}) FILTER (WHERE {fires}) AS firings"),
    )
    return pages.select(*numbered.keys, "last", "text", "firings")


def assemble_full_histories(pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per triggering record in ``pages``, with its full ``history``.

    Each page with a trigger receives a copy of its key's pages up to and including itself. This
    replicates no more data than the page emits, and distributes even a single key across the
    cluster. Pages after the last trigger are not shuffled, so a key that never fires can be
    arbitrarily large.
    """
    trigger_pages = pages.where("size(firings) > 0")
    output_size = expr("coalesce(sum(size(firings) * last), 0)")
    n_values, n_bytes = trigger_pages.agg(
        output_size, estimate_size_bytes([*keys, "last"])
    ).first()
    receivers = trigger_pages.groupBy(*keys).agg(
        expr("collect_list(last) AS _receivers")
    )
    return (
        join_lookup_table(pages, receivers, keys, "inner", n_bytes=n_bytes)
        .selectExpr("*", "explode(filter(_receivers, end -> end >= last)) AS _receiver")
        .withColumn("_own", expr("IF(last = _receiver, firings, NULL)"))
        .repartition(
            estimate_task_count(pages.sparkSession, n_values), *keys, "_receiver"
        )
        .groupBy(*keys, "_receiver")
        .agg(
            concat_ordered_values("text", ["last"]).alias("text"),
            expr("first(_own, true) AS firings"),
        )
        .selectExpr(*keys, "inline(firings)", "text")
        .selectExpr(
            "* EXCEPT (text)",
            f"substring_index(text, '{SEPARATOR}', int(n)) AS history",
        )
    )
