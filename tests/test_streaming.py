"""Tests for streaming micro-batches, restarts and crash recovery. The invalid records are synthetic."""

import random
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from starmill import Warehouse
from starmill.schemas import CUSTOMERS, PRODUCTS, SALES
from starmill.streaming import master_data, sales
from tests.helpers import add_file, assert_matches_sql, rows, write_tables

INVALID_RECORDS = {
    SALES: [
        ("SO1", "P-1", 1, 20210230, None, None, 1, 1, 1),
        ("SO1", "P-1", 1, None, None, None, 1, 65536, 65536),
    ],
    PRODUCTS: [(1, "AA-BB-P-3", "Tent", "ten", "M", date(2022, 1, 1), None)],
}
EXPECTED_SALES_ERRORS = [("impossible_date", "sls_order_dt"), ("overflow", "sls_sales")]
EXPECTED_PARSE_ERRORS = [
    ("field_count", None),
    *(("bad_integer", c) for c in ("sls_order_dt", "sls_sales", *["sls_cust_id"] * 2)),
]

# Maps each job name to its stream and expected quarantine errors.
STREAMS = {
    "stream_bronze_ingest": (sales.BRONZE_INGEST, EXPECTED_PARSE_ERRORS),
    "stream_silver_sales": (sales.SILVER_SALES, EXPECTED_SALES_ERRORS),
    "stream_fact_sales": (sales.FACTS, EXPECTED_SALES_ERRORS),
    "stream_daily_sales": (sales.DAILY_TOTALS, EXPECTED_SALES_ERRORS),
    "stream_sales_quality": (sales.QUALITY_MONITOR, None),
    "stream_customer_upsert": (master_data.CUSTOMER_UPSERTS, None),
    "stream_product_versions": (
        master_data.PRODUCT_VERSIONS,
        [("not_integer", "prd_cost")],
    ),
}


def remove_last_checkpoint_commit(layer_dir):
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    commits_dir = layer_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


def test_batch_that_fails_after_write_is_applied_exactly_once_on_restart(
    either_spark, awkward_source, tmp_path
):
    def write_then_fail(batch):
        sales.DAILY_TOTALS.write(batch)
        if batch.number == 1:
            raise OSError("power cut")

    failing_stream = replace(sales.DAILY_TOTALS, write=write_then_fail)
    with pytest.raises(StreamingQueryException, match="power cut"):
        failing_stream.catch_up(
            either_spark, awkward_source, str(tmp_path), files_per_batch=1
        )
    totals_df = sales.stream_daily_sales(
        either_spark, awkward_source, target=str(tmp_path)
    )
    assert_matches_sql(totals_df, "stream_daily_sales", awkward_source)


def test_missing_source_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=SALES):
        sales.stream_silver_sales(spark, str(tmp_path))


def test_stream_rejects_checkpoint_older_than_its_tables(
    spark, awkward_source, tmp_path
):
    with Warehouse(spark, str(tmp_path)).layer(sales.SILVER_SALES.layer).load(
        batch_id=5
    ):
        pass
    with pytest.raises(StreamingQueryException, match="older than its tables"):
        sales.stream_silver_sales(spark, awkward_source, target=str(tmp_path))


def test_streaming_upsert_writes_only_incoming_customers(spark, tmp_path):
    def make_customer(customer_id, name, year):
        return customer_id, "Q", name, "Lee", "M", "F", date(year, 1, 1)

    source = write_tables(
        tmp_path, {CUSTOMERS: [make_customer(n, "Ann", 2020) for n in range(100)]}
    )
    warehouse = Warehouse(spark)
    stream = master_data.CUSTOMER_UPSERTS
    query = stream.start(warehouse, source, every="100 milliseconds")
    try:
        query.processAllAvailable()
        snapshot_before = warehouse.layer(stream.layer).current()
        add_file(
            tmp_path,
            CUSTOMERS,
            [make_customer(5, "Newer", 2021), make_customer(5, "Older", 2019)],
        )
        query.processAllAvailable()
    finally:
        query.stop()

    snapshot_after = warehouse.layer(stream.layer).current()
    assert rows(snapshot_after[CUSTOMERS].select("cst_firstname")) == {
        ("Ann",): 99,
        ("Newer",): 1,
    }
    assert (
        snapshot_before.parts(CUSTOMERS).items()
        < snapshot_after.parts(CUSTOMERS).items()
    )
    assert rows(
        warehouse.audit.read().filter(f"table_name = '{CUSTOMERS}'").select("rows")
    ) == {(100,): 1, (1,): 1}
