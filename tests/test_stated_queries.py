"""Tests that each entry point with a reference SQL query returns exactly the same rows."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from policylake.queries.catalog import discover_entry_points
from policylake.queries.sql import list_sql_queries, build_statement

# These process many input batches, so they take about a minute regardless of table size.
SLOW_STREAM_QUERIES = (
    "analyst_views_stream",
    "layout_upkeep_stream",
    "purchase_change_log_stream",
    "rollup_with_large_dimension",
    "topic_watch_stream",
)
# A full refresh fails without an export; that case is covered in test_loading.
CASES = [
    (name, dataset)
    for dataset in ("usual", "awkward", "empty")
    for name in list_sql_queries()
    if (name, dataset) != ("users_full_refresh", "empty")
]
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.fixture(scope="module")
def scalable_plans_only(spark):
    """Fail any write, checkpoint or collect whose physical plan has an unscalable operator."""

    def with_plan_check(action):
        def run_if_scalable(df_or_writer, *args, **kwargs):
            df = (
                df_or_writer._df
                if isinstance(df_or_writer, DataFrameWriter)
                else df_or_writer
            )
            assert not UNSCALABLE_OPERATOR_PATTERN.findall(
                df._jdf.queryExecution().sparkPlan().toString()
            )
            return action(df_or_writer, *args, **kwargs)

        return run_if_scalable

    dataframe_cls = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter, "parquet", with_plan_check(DataFrameWriter.parquet)
        )
        for name in ("checkpoint", "collect", "toArrow"):
            patch.setattr(
                dataframe_cls, name, with_plan_check(getattr(dataframe_cls, name))
            )
        yield


@pytest.fixture(scope="module")
def outcomes(request, spark, folders, scalable_plans_only):
    """Yield a result future per selected case. Small jobs mostly wait, so run six concurrently."""

    def run_query(name: str, dataset: str):
        return discover_entry_points()[name](spark, folders[dataset]).toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module and "outcomes" in item.fixturenames
    ]
    selected_cases.sort(key=lambda case: case[0] not in SLOW_STREAM_QUERIES)
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


def test_plan_check_rejects_unscalable_write(spark, scalable_plans_only, tmp_path):
    cross_joined_df = spark.range(2).crossJoin(spark.range(2).toDF("other"))
    with pytest.raises(AssertionError, match="BroadcastNestedLoopJoin"):
        cross_joined_df.write.parquet(str(tmp_path / "pairs"))
