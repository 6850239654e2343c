"""Create Spark sessions with isolated settings and run test workloads concurrently."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from tidewheel import session

# With these limits, a few hundred rows exercise the code paths meant for terabyte-scale inputs.
LARGE_INPUT_SETTINGS = {
    session.MIN_SPLIT_ROWS.key: 40,
    session.MAX_COLLECTED_VALUES.key: 128,
    session.MAX_BROADCAST_BYTES.key: 1,
    session.MAX_BROADCAST_UPDATES.key: 1,
    session.MIN_DELIVERIES.key: 3,
    # Coalescing small partitions would hide results that depend on how rows are partitioned.
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 13,
    "spark.sql.shuffle.partitions": 3,
}


def create_session_with_settings(spark, settings):
    new_session = spark.newSession()
    for key, value in settings.items():
        new_session.conf.set(key, str(value))
    return new_session


@contextmanager
def started_ahead(request, work):
    """Submit ``work`` with the parameters of each selected test that uses the requesting fixture.

    Small Spark jobs leave most cores idle, so running a few concurrently greatly reduces run time.
    Yields the futures, keyed by test id.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    try:
        yield {test.nodeid: pool.submit(work, **test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)
