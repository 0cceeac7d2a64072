"""Tests that task retries, such as those after executor loss, do not change query results."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from policylake.llm import queries
from tests.support import get_data_dir, to_sorted_tuples


def fail_first_attempts(monkeypatch, failure_phase: str, marker_dir: Path) -> None:
    """Make every mapInArrow task fail once: while its files are open, or after its last row."""
    original_map_in_arrow = DataFrame.mapInArrow

    def inject_failure(batches, phase):
        yield from batches
        task_context = TaskContext.get()
        if phase == failure_phase and task_context.attemptNumber() == 0:
            (marker_dir / str(task_context.taskAttemptId())).touch()
            raise OSError("this failure is made up for the test")

    def flaky_map_in_arrow(df, func, schema):
        def run_attempt(batches):
            return inject_failure(func(inject_failure(batches, "working")), "done")

        return original_map_in_arrow(df, run_attempt, schema)

    monkeypatch.setattr(DataFrame, "mapInArrow", flaky_map_in_arrow)


@pytest.mark.parametrize(
    "query",
    [queries.packed_token_ids, queries.archived_pages, queries.quality_likeness],
)
def test_task_retries_produce_identical_results(
    spark, monkeypatch, tmp_path_factory, query
):
    data_dir = get_data_dir("sf0.001")
    expected = to_sorted_tuples(query(spark, data_dir))
    for failure_phase in ("working", "done"):
        marker_dir = tmp_path_factory.mktemp(failure_phase)
        with monkeypatch.context() as patch:
            fail_first_attempts(patch, failure_phase, marker_dir)
            assert to_sorted_tuples(query(spark, data_dir)) == expected
        assert expected and any(marker_dir.iterdir())
