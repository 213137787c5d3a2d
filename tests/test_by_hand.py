"""Test jobs on small synthetic datasets against hand-computed results rather than reference SQL."""

from collections import Counter
from datetime import date

import pytest

from starmill import Warehouse
from starmill.jobs import JOBS
from starmill.plans import incremental
from starmill.schemas import (
    ARCHIVE,
    BRONZE,
    CATEGORIES,
    CLEANSED,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tests.helpers import rows, table, write_tables

CUSTOMER_ANN = (1, "Q1", "Ann", "Lee", "M", "F", None)
CATEGORY_TENTS = ("CM_TE", "Camping", "Tents", "Yes")


def make_product(prd_id, number, start=date(2020, 1, 1), end=None, category="CM-TE"):
    return prd_id, f"{category}-{number}", number, "4", "M", start, end


def make_sale(
    order="SO1",
    number="A",
    ordered=20240101,
    shipped=None,
    quantity=1,
    price=10,
    customer=1,
    due=None,
):
    return (
        order,
        number,
        customer,
        ordered,
        shipped,
        due,
        quantity * price,
        quantity,
        price,
    )


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job on the given tables and returns the selected columns as a multiset."""

    def run_job(job_name, tables, *columns):
        source = write_tables(
            tmp_path / job_name,
            {CUSTOMERS: [CUSTOMER_ANN], CATEGORIES: [CATEGORY_TENTS], **tables},
        )
        return rows(JOBS[job_name](spark, source).select(*columns or "*"))

    return run_job


def test_abc_classes_end_at_exactly_80_and_95_percent(run):
    prices = {"A": 80, "B": 15, "C": 5}
    tables = {
        PRODUCTS: [make_product(n, number) for n, number in enumerate("ABCD")],
        SALES: [
            make_sale(number=number, price=price) for number, price in prices.items()
        ],
    }
    assert run(
        "product_abc_classes", tables, "total_sales", "cumulative_share", "abc_class"
    ) == Counter([(80, 0.8, "A"), (15, 0.95, "B"), (5, 1.0, "C"), (0, 1.0, "C")])


def test_monthly_sales_trend_treats_missing_months_as_zero(run):
    prices_by_date = {20230110: 30, 20230310: 60, 20240110: 45, 20240210: 15}
    sales = [
        make_sale(ordered=day, price=price) for day, price in prices_by_date.items()
    ]
    assert run(
        "monthly_sales_trend",
        {SALES: sales},
        "running_sales",
        "moving_avg_sales",
        "yearly_growth",
    ) == Counter(
        [(30, 10.0, None), (90, 30.0, None), (135, 15.0, 0.5), (150, 20.0, None)]
    )


def test_median_lead_time_uses_lower_middle_value_for_even_count(run):
    sales = [
        make_sale(shipped=20240101 + days, due=20240106) for days in (0, 2, 5, 9)
    ] + [make_sale(shipped=20231231)]
    assert run("shipping_lead_times", {SALES: sales}) == {
        (2024, None, 4, 4.0, 2, 9, 1): 1
    }


def test_product_and_customer_reports(run):
    sales = [
        make_sale(quantity=2),
        make_sale("SO2", ordered=20240301, price=25),
        make_sale("SO2", customer=9, price=5),
    ]
    tables = {PRODUCTS: [make_product(1, "A"), make_product(2, "B")], SALES: sales}
    assert run("product_report", tables) == Counter(
        [
            (1, "A", "A", "Camping", 2, 1, 4, 50, 34, 12.5, date(2024, 3, 1)),
            (2, "B", "B", "Camping", 0, 0, 0, 0, 0, None, None),
        ]
    )
    columns = "order_count", "total_sales", "total_quantity", "last_order_date"
    assert run("customer_report", tables, *columns) == {(2, 45, 3, date(2024, 3, 1)): 1}


def test_extract_changes_counts_duplicate_lines(run):
    archive_rows = []
    for day, keys in {date(2024, 1, 1): "aaab", date(2024, 2, 1): "abbc"}.items():
        archive_rows += [(f"{day}/{name}", 1, day, name, "header") for name in BRONZE]
        archive_rows += [
            (f"{day}/{LOCATIONS}", n, day, LOCATIONS, f"{key},DE")
            for n, key in enumerate(keys, start=2)
        ]
    changes = run(
        "extract_changes", {ARCHIVE: archive_rows}, "kept", "added", "removed"
    )
    assert changes == {(0, 4, 0): 1, (2, 2, 2): 1, (0, 0, 0): 10}


def test_validity_by_start_differs_when_end_dates_are_out_of_order(run):
    versions = [
        make_product(1, "A", date(2020, 1, 1)),
        make_product(2, "A", date(2021, 1, 1), date(2019, 1, 1)),
        make_product(3, "B"),
    ]
    end_dates = run(
        "product_validity_by_start",
        {PRODUCTS: versions},
        "end_by_end_order",
        "end_by_start_order",
        "differs",
    )
    assert end_dates == Counter(
        [
            (None, date(2020, 12, 31), True),
            (date(2019, 12, 31), None, True),
            (None, None, False),
        ]
    )


def test_detects_conflicting_order_lines_and_shared_product_numbers(run):
    sales = [
        make_sale(),
        make_sale(customer=2),
        make_sale("SO2"),
        make_sale("SO2", ordered=20240102),
        make_sale("SO3", "B"),
        make_sale("SO3", "B"),
    ]
    tables = {
        PRODUCTS: [
            make_product(1, "A"),
            make_product(2, "A", category="XX-YY"),
            make_product(3, "B"),
        ],
        SALES: sales,
    }
    assert run("conflicting_order_lines", tables, "sls_ord_num") == {
        ("SO1",): 1,
        ("SO2",): 1,
    }
    assert run("shared_product_numbers", tables) == {("A", 2, 2, 4, 4): 1}


def test_detects_invalid_raw_dates_and_amounts(run):
    raw_dates = [0, -1, 202401, 19891231, 19900101, 20500101, 20500102, None]
    invalid_dates = run(
        "invalid_sales_dates",
        {SALES: [make_sale(ordered=day) for day in raw_dates]},
        "raw_value",
    )
    assert invalid_dates == Counter(
        [(None,), (-1,), (202401,), (19891231,), (20500102,)]
    )

    sales = [
        make_sale("same day", shipped=20240101),
        make_sale("zero", shipped=0),
        make_sale("due", due=20231231),
        make_sale("undated"),
    ]
    assert run("out_of_sequence_orders", {SALES: sales}, "sls_ord_num") == {
        ("zero",): 1,
        ("due",): 1,
    }

    amount_cases = [
        (20, 2, 10),
        (21, 2, 10),
        (21, 2, 10),
        (20, -2, -10),
        (0, 0, 10),
        (None, 2, 10),
    ]
    actual = run(
        "inconsistent_amounts",
        {SALES: [(*make_sale()[:6], *values) for values in amount_cases]},
        *BRONZE[SALES].names[6:],
    )
    assert actual == Counter(set(amount_cases[1:]))


def test_counts_join_fanout_without_materializing_joined_rows(run):
    tables = {
        CUSTOMERS: [CUSTOMER_ANN, (2, "Q2", "Bo", "Ek", "S", None, None)],
        DEMOGRAPHICS: [("Q1", None, "F"), ("Q1", None, "M")] * 50_000,
        LOCATIONS: [("Q1", "DE")] * 100_000,
    }
    assert run("dimension_join_fanout", tables) == {("dim_customers", 1, 10**10): 1}
    assert run(
        "gender_source_agreement", tables, "crm_gender", "erp_gender", "row_count"
    ) == Counter(
        [
            ("Female", "Female", 5 * 10**9),
            ("Female", "Male", 5 * 10**9),
            ("n/a", None, 1),
        ]
    )
    assert run("dimension_value_domains", tables, "raw_value", "row_count") == Counter(
        [
            ("Female", 10**10),
            ("Married", 10**10),
            ("Germany", 10**10),
            ("n/a", 1),
            ("Single", 1),
            (None, 1),
        ]
    )


def test_backlog_counts_distinct_orders_per_day(run):
    sales = [
        make_sale("SO1", ordered=20241228, shipped=20241230),
        make_sale("SO1", ordered=20241229, shipped=20241231, price=5),
        make_sale("SO2", ordered=20241229, shipped=20241229),
        make_sale(None, ordered=20250101, shipped=20250109, price=7),
    ]
    assert run("daily_order_backlog", {SALES: sales}) == Counter(
        [
            (date(2024, 12, 28), None, 1, 1, 10, 0),
            (date(2024, 12, 29), None, 2, 1, 15, 1),
            (date(2024, 12, 30), None, 1, 1, 5, 1),
            (date(2025, 1, 1), None, 1, 0, 7, 0),
        ]
    )


def test_bridge_decomposes_sales_change_into_price_volume_new_and_lost(run):
    yearly_sales = [
        ("A", 2021, 2, 10),
        ("B", 2021, 1, 7),
        ("A", 2022, 3, 12),
        ("C", 2022, 1, 5),
        ("A", 2024, 1, 1),
    ]
    sales = [
        make_sale(number=n, ordered=year * 10_000 + 101, quantity=q, price=price)
        for n, year, q, price in yearly_sales
    ]
    tables = {
        PRODUCTS: [make_product(n, number) for n, number in enumerate("ABC")],
        SALES: sales,
    }
    assert run("price_volume_bridge", tables) == Counter(
        [
            (2022, "Camping", 41, 27, 5, 7, 10.0, 6.0),
            (2023, "Camping", 0, 41, 0, 41, 0.0, 0.0),
            (2024, "Camping", 1, 0, 1, 0, 0.0, 0.0),
        ]
    )


def test_incremental_load_deletes_latest_duplicates_and_logs_each_change_once(
    spark, monkeypatch
):
    monkeypatch.setattr(incremental, "RUN_LENGTH", 2)
    layer = Warehouse(spark).layer(incremental.LAYER, incremental.TABLE_SCHEMAS)
    for month, orders in [(1, "aab"), (2, "aaaab"), (3, "aaaccccc"), (3, "aaaccccc")]:
        sales_df = table(
            spark, [(order, *[None] * 8) for order in orders], CLEANSED[SALES]
        )
        incremental.apply_sales_changes(layer, sales_df, date(2024, month, 1))

    stored_df = incremental.stored_sales(layer.current()).selectExpr(
        "sls_ord_num", "month(dwh_create_date)"
    )
    assert rows(stored_df) == {("a", 1): 2, ("a", 2): 1, ("c", 3): 5}
    changes_df = layer.current()[incremental.CHANGES].filter("month(extract_date) = 3")
    assert rows(
        changes_df.selectExpr(
            "change", "sls_ord_num", "month(dwh_create_date)", "copies"
        )
    ) == Counter(
        [("deleted", "a", 2, 1), ("deleted", "b", 1, 1), ("inserted", "c", 3, 5)]
    )
