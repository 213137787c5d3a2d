"""Tests for partitioning and storage of the denormalized sales table."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmill.plans.gold import sales_mart, denormalize_sales
from starmill.session import clone_session
from tests.helpers import final_plan, star_in_one_partition


def test_large_input_split_is_denormalized_across_multiple_partitions(spark):
    denormalized_df = denormalize_sales(star_in_one_partition(spark, 1_600_000))
    partition_stats = (
        denormalized_df.groupBy(F.spark_partition_id())
        .agg(F.count("country"), F.sum("cost"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in partition_stats) <= 1_500_000
    assert sum(row_count for _, row_count, _ in partition_stats) == 1_600_000
    assert sum(cost for _, _, cost in partition_stats) == 3_200_000


def test_product_join_avoids_shuffle_just_above_broadcast_threshold(spark):
    star = star_in_one_partition(
        clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}), 510_000
    )
    plan = final_plan(denormalize_sales(star).agg(F.max(F.hash("*"))))
    assert "hashpartitioning(customer_key" in plan
    assert "hashpartitioning(product_key" not in plan


@pytest.mark.parametrize(
    ("session", "key"), [("spark", "customer_key"), ("spark_at_scale", "product_key")]
)
def test_mart_files_are_sorted_and_compressed(
    request, awkward_source, tmp_path, session, key
):
    sales_mart(request.getfixturevalue(session), awkward_source, str(tmp_path))
    files = [
        pq.ParquetFile(path) for path in tmp_path.glob("marts/*/sales_mart/*/*.parquet")
    ]
    assert {file.metadata.row_group(0).column(0).compression for file in files} == {
        "ZSTD"
    }
    for file in files:
        keys = file.read()[key].drop_null().to_pylist()
        assert keys == sorted(keys)
