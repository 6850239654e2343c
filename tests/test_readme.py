import re
from pathlib import Path

from tests.support.results import rows
from tests.support.tables import write_stream_input, make_reading
from tidewheel.plans.catalog import get_all_jobs, get_all_queries

README = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")


def test_every_job_and_query_is_listed():
    assert {*get_all_jobs(), *get_all_queries()} <= set(re.findall(r"`(\w+)`", README))


def test_readme_examples_run(spark, tmp_path, output):
    input_dir = write_stream_input(
        tmp_path / "in", "readings", [make_reading(1, 5), make_reading(2, 95)]
    )
    namespace = {"spark": spark, "readings": input_dir, "output": output}
    exec("\n".join(re.findall(r"```python\n(.*?)```", README, re.DOTALL)), namespace)

    assert rows(namespace["totals"], "total", "best_before") == [(5, None), (100, 5)]
    assert rows(namespace["histories"]) == [(1, 2, "5, 95")]
    assert rows(namespace["TOTALS"].read(spark, output)) == [(1, 1, 5), (1, 2, 100)]
