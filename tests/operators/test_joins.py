import random

import pytest

from tests.support.keyed import frame, make_keyed_rows
from tests.support.results import sort_rows, get_physical_plan, rows
from tests.support.sessions import create_session_with_settings
from tidewheel.operators.asof import MAX_INTERVALS_PER_BUCKET, asof_join
from tidewheel.operators.joins import join_lookup_table, semi_join
from tidewheel.session import MAX_BROADCAST_BYTES, MAX_BROADCAST_UPDATES, MIN_SPLIT_ROWS

LABELS = {1: 10, None: 20, 5: 30, 99: 40}
DEFAULTS = {"a": 2, "b": None}


def test_lookup_join_preserves_all_fact_rows(session):
    facts = make_keyed_rows("even_ids")
    lookup_df = frame(session, LABELS.items(), ("key", "label"))
    joined_df = join_lookup_table(frame(session, facts), lookup_df, ["key"])
    assert rows(joined_df) == sort_rows((*fact, LABELS.get(fact[0])) for fact in facts)


def test_semi_join_ignores_duplicate_right_keys(session):
    facts = make_keyed_rows("even_ids")
    keys_df = frame(session, [(None,), (5,), (5,)], ["key"])
    matched_df = semi_join(frame(session, facts), keys_df, ["key"])
    assert rows(matched_df) == sort_rows(fact for fact in facts if fact[0] in (None, 5))


@pytest.mark.parametrize(("limit", "is_shuffled"), [(10**6, False), (10**4, True)])
def test_lookup_join_shuffles_only_above_broadcast_threshold(spark, limit, is_shuffled):
    session = create_session_with_settings(
        spark, {MAX_BROADCAST_BYTES.key: limit, MIN_SPLIT_ROWS.key: 40}
    )
    lookup_df = session.range(1_000).selectExpr("id AS key", "id AS label")
    plan = get_physical_plan(
        join_lookup_table(
            frame(session, make_keyed_rows("even_ids")), lookup_df, ["key"]
        )
    )
    assert "BroadcastHashJoin" in plan
    assert ("SortMergeJoin" in plan) == is_shuffled


def run_asof_join(session, data, updates, keys=()):
    return asof_join(
        frame(session, data, ("key", "at", "seq")),
        frame(session, updates, ("key", "since", "update_id", "a", "b")),
        DEFAULTS,
        data_order=("at", "seq"),
        update_order=("since", "update_id"),
        keys=keys,
    )


@pytest.mark.parametrize("keys", [[], ["key"]], ids=["for all", "by key"])
@pytest.mark.parametrize(
    "values", [[0, -1, 7], [None, 3, 4]], ids=["complete", "partial"]
)
def test_asof_join_matches_sequentially_applied_updates(session, keys, values):
    rng = random.Random(0)
    data = [
        (rng.choice([1, 2, None]), rng.randrange(-900, 900, 10), seq)
        for seq in range(300)
    ]
    updates = [
        (
            rng.choice([1, 2]),
            rng.randrange(-700, 700, 20),
            update_id,
            *rng.choices(values, k=2),
        )
        for update_id in range(60)
    ]
    expected = [(1, None, -1, *DEFAULTS.values())]
    for key, event_time, seq in data:
        a, b = DEFAULTS.values()
        for update_key, valid_from, _, new_a, new_b in sorted(
            updates, key=lambda update: update[1:3]
        ):
            if valid_from <= event_time and (not keys or update_key == key):
                a = a if new_a is None else new_a
                b = b if new_b is None else new_b
        expected.append((key, event_time, seq, a, b))

    dirty_updates = [*updates, *updates[:5], (1, None, 99, 9, 9)]
    assert rows(
        run_asof_join(session, [*data, (1, None, -1)], dirty_updates, keys)
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("times", "is_shuffled"),
    [
        pytest.param(range(1_000), False, id="few"),
        pytest.param(range(1_001), True, id="too many"),
        pytest.param([*range(MAX_INTERVALS_PER_BUCKET + 1), 2**60], True, id="crowded"),
    ],
)
def test_asof_join_shuffles_only_when_updates_exceed_broadcast_limits(
    spark, times, is_shuffled
):
    session = create_session_with_settings(spark, {MAX_BROADCAST_UPDATES.key: 1_000})
    joined_df = run_asof_join(
        session, [(1, 5, 0), (1, 9, 1)], [(1, ts, ts, ts, 0) for ts in times]
    )
    assert ("hashpartitioning" in get_physical_plan(joined_df)) == is_shuffled
    assert rows(joined_df, "seq", "a") == [(0, 5), (1, 9)]
