"""Small synthetic tables that cover the edge cases their schemas allow.

Ids are negative or very large and not in arrival order, timestamps fall on both sides of the Unix
epoch, one hot feed holds a third of the rows, and one row of each log is heavily duplicated.
"""

import math
import random

from tidewheel.functions.time import HOUR, SECOND
from tidewheel.functions.values import INT32_MAX, INT32_MIN

FEED_IDS = [7, 7, 7, None, -3, 2**62, 11, 12, 404]
EDGE_CASE_VALUES = [
    None,
    None,
    0,
    50,
    51,
    -1,
    -3,
    -4,
    100,
    101,
    500,
    INT32_MIN,
    INT32_MAX,
]
WORDS = [
    "the",
    "the",
    "THE",
    "Ko'va--KO_2",
    "größe",
    "İx",
    "\u212a9",
    "e\u0301a",
    "мир",
    "_",
    "🙂",
]
SEPARATORS = [" ", " ", "\t", "\u00a0", ", ", "\r", "\n"]
PAYLOADS = [
    *(
        "1741111200000,42",
        " 5,-7\r\n",
        "0,-0",
        "007,0000000000000000000000012",
        "1,2147483647",
    ),
    *(
        "1,-2147483648",
        "1,2147483648",
        "1,-2147483649",
        "1," + "9" * 60,
        "12345678901234,1",
    ),
    *(
        None,
        "",
        " \t\r\n",
        "\u00a01,2",
        "1,2\u2028",
        "1,2\x0b",
        "1,+2",
        "-1,2",
        "1, 2",
        "1,2.0",
    ),
    *("1,", ",2", "1,2,3", "1,2\n3,4", "time,value", "1,\u0663"),
]


def make_edge_case_rows(seed=1):
    """Return the rows of every table, keyed by table name."""
    rng = random.Random(seed)

    def random_arrival_us():
        start_us = rng.choice([-70 * SECOND, -70 * SECOND, HOUR - 40 * SECOND])
        return (
            start_us
            + rng.randrange(100) * SECOND
            + rng.choice([0, 0, 1, 500_000, 999_999])
        )

    def random_event_us(arrival_us):
        delay_us = rng.choice(
            [None, -2 * SECOND, 0, 0, 1, SECOND, 5 * SECOND, 70 * SECOND, HOUR]
        )
        return None if delay_us is None else arrival_us - delay_us

    def random_value():
        return (
            rng.choice(EDGE_CASE_VALUES) if rng.random() < 0.2 else rng.randrange(100)
        )

    def random_setting():
        return rng.choice([None, None, 0, -1, 1, 3, 9, 1000])

    def random_text():
        words = [
            rng.choice([*WORDS, f"w{rng.randrange(99)}"])
            for _ in range(rng.randrange(9))
        ]
        return (
            None
            if rng.random() < 0.05
            else "".join(w + rng.choice(SEPARATORS) for w in words)
        )

    def random_outcome(arrival_us):
        v = random_value()
        edge_labels = [None, math.nan, math.inf, -math.inf, 1e6]
        label = (
            rng.choice(edge_labels)
            if rng.random() < 0.1
            else 3.5 * (v or 0) + rng.gauss(0, 5)
        )
        return random_feed(), arrival_us, v, label

    def random_feed():
        return rng.choice(FEED_IDS)

    def make_table(count, make_fields):
        ids = {
            rng.choice([-(2**61), 0, 2**62]) + rng.randrange(10**6)
            for _ in range(count)
        }
        return [(row_id, *make_fields(random_arrival_us())) for row_id in sorted(ids)]

    def make_log(count, make_fields):
        messages = make_table(count, make_fields)
        duplicates = rng.sample(messages, count // 10) + [rng.choice(messages)] * (
            count // 4
        )
        return rng.sample(messages + duplicates, len(messages + duplicates))

    def random_history():
        return rng.choice(
            [None, [], [random_value() for _ in range(rng.randrange(40))]]
        )

    def random_counter():
        return rng.choice([random_value(), 1, 1000, 1001, 250])

    return {
        "readings": make_log(
            400,
            lambda ts: (
                random_feed(),
                rng.randrange(4),
                random_event_us(ts),
                ts,
                random_value(),
            ),
        ),
        "text_lines": [
            *make_log(150, lambda ts: (random_feed() or 0, ts, random_text())),
            (-1, 99, 9 * HOUR, None),
        ],
        "raw_frames": make_log(
            150, lambda ts: (random_feed(), ts, rng.choice(PAYLOADS))
        ),
        "param_updates": make_log(
            120, lambda ts: (random_event_us(ts), ts, random_setting())
        ),
        "feed_params": make_log(
            80,
            lambda ts: (
                random_feed() or 5,
                random_event_us(ts),
                ts,
                random_setting(),
                random_setting(),
            ),
        ),
        "outcomes": [
            *make_log(400, random_outcome),
            (-1, 20, 0, 0, 9.0),
            (-2, 21, 0, 4, None),
        ],
        "int_pairs": make_table(60, lambda ts: (random_value(), random_counter())),
        "saved_state": make_table(
            30,
            lambda ts: (
                random_feed() or 5,
                rng.randrange(-1, 2),
                ts,
                random_setting(),
                random_history(),
            ),
        ),
        "feeds": [
            (7, "a.example", 1, "north", 250, 100),
            (-3, "a.example", 2, "NORTH ", None, 10),
            (2**62, "b.example", 1, None, 0, None),
            (11, "b.example", 2, "south", INT32_MAX, 0),
            (12, "c.example", 1, "south", -5, 100),
        ],
        "documents": make_table(
            40, lambda ts: (random_text(), rng.choice(["de", "DE", None]), "test", 0)
        ),
    }
