"""Test jobs against their SQL definitions on typical, edge-case and empty tables, and check plan scalability."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from starmill.jobs import JOBS
from starmill.sql_definitions import SQL_FILES
from tests.helpers import DETERMINISTIC_JOBS, assert_matches_sql, final_plan

# Maps each case to its (Spark session, source data) fixture names.
CASES = {
    "ordinary": ("spark", "small_source"),
    "awkward": ("spark_at_scale", "awkward_source"),
    "empty": ("spark", "empty_source"),
}

# Physical operators that evaluate every pair of rows or send rows to Python workers.
UNSCALABLE_OPERATOR_PATTERN = (
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)
SINGLE_PARTITION_WINDOW_PATTERN = r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition"
SINGLE_PARTITION_WINDOW_ALLOWLIST = {"monthly_sales_trend", "gender_source_agreement"}


def assert_scalable(df, allow_single_partition_window=False):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(UNSCALABLE_OPERATOR_PATTERN, plan)
    assert allow_single_partition_window or not re.search(
        SINGLE_PARTITION_WINDOW_PATTERN, plan
    )


def check_job(spark, name, source):
    result_df = DETERMINISTIC_JOBS[name](spark, source)
    assert_scalable(result_df, name in SINGLE_PARTITION_WINDOW_ALLOWLIST)
    if name in SQL_FILES:
        assert_matches_sql(result_df, name, source)
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def checked_writes():
    """Patch Parquet writes so intermediate tables get the same plan scalability check as job results."""
    write_parquet = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_scalable(writer._df)
        write_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module")
def outcomes(request, checked_writes):
    """Run the selected cases in a thread pool, since Spark scheduling overhead dominates jobs this small."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {}
        for params in selected_params:
            spark, source = map(request.getfixturevalue, CASES[params["case"]])
            futures[params["case"], params["name"]] = pool.submit(
                check_job, spark, params["name"], source
            )
        yield futures
        pool.shutdown(cancel_futures=True)


def test_assert_scalable_rejects_single_partition_window(spark):
    with pytest.raises(AssertionError):
        assert_scalable(
            spark.range(0, 9, numPartitions=3).selectExpr(
                "row_number() OVER (ORDER BY id)"
            )
        )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("future_birthdates", "GreaterThan(bdate,2025-01-01)"),
        ("csv_read_products", "EqualTo(source_table,crm_prd_info)"),
        ("product_versions_with_sales", "ReadSchema: struct<sls_prd_key:string>"),
        ("product_yearly_performance", "ReadSchema: struct<customer_id:bigint>"),
        ("key_pattern_search", "row_number(), 1, Partial"),
    ],
)
def test_filters_columns_and_limits_are_pushed_down(
    spark, small_source, name, expected
):
    assert expected in final_plan(JOBS[name](spark, small_source))


@pytest.mark.parametrize(
    "name", ["csv_read_customers", "silver_blocking_values", "invalid_sales_dates"]
)
def test_row_level_jobs_do_not_shuffle(spark_at_scale, small_source, name):
    assert "Exchange" not in final_plan(JOBS[name](spark_at_scale, small_source))


def test_every_job_is_documented():
    assert [name for name, job in JOBS.items() if not job.__doc__] == []
