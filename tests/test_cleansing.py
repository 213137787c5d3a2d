"""Test the cleansing rules and star schema against hand-computed results."""

from collections import Counter
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmill.functions.dates import age_in_years
from starmill.plans import cleansing
from starmill.plans.star import Star
from starmill.schemas import (
    BRONZE,
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tests.helpers import rows, table

TODAY = date(2025, 1, 1)

# Each case is (raw amount, quantity, raw price, expected amount, expected price).
SALES_REPAIR_CASES = [
    (50, 2, 25, 50, 25),
    (None, 2, 25, 50, 25),
    (-50, 2, 25, 50, 25),
    (70, 2, 25, 50, 25),
    (7, 2, None, 7, 3),
    (-7, 2, None, None, -3),
    (70, 2, -25, 50, 35),
    (None, 2, -25, 50, None),
    (50, 2, 0, 0, 25),
    (50, 0, None, 50, None),
    (50, None, 25, 50, 25),
    (50, -2, 25, 50, 25),
    (1, 1, 2**31 - 1, 2**31 - 1, 2**31 - 1),
]


def create_bronze_df(spark, table_name, records):
    return table(spark, records, BRONZE[table_name])


def make_sale(
    order="SO1", product="X1", customer=1, ordered=None, amount=1, quantity=1, price=1
):
    return order, product, customer, ordered, None, None, amount, quantity, price


def version(
    product_id=1, product_key="AA-BB-X1", cost="1", line="M", start=None, end=None
):
    return product_id, product_key, "Tent", cost, line, start, end


def test_repairs_amount_and_price_from_raw_values(spark):
    sales = [
        make_sale(customer=n, amount=a, quantity=q, price=p)
        for n, (a, q, p, *_) in enumerate(SALES_REPAIR_CASES)
    ]
    cleansed_df = cleansing.cleanse_sales(create_bronze_df(spark, SALES, sales))
    assert rows(
        cleansed_df.select("sls_cust_id", "sls_sales", "sls_quantity", "sls_price")
    ) == Counter(
        (n, amount, quantity, price)
        for n, (_, quantity, _, amount, price) in enumerate(SALES_REPAIR_CASES)
    )


def test_parses_only_eight_digit_integers_as_dates(spark):
    expected = {
        20200229: date(2020, 2, 29),
        10000101: date(1000, 1, 1),
        99991231: date(9999, 12, 31),
    }
    expected |= dict.fromkeys([0, -1, 5489, 202001011, -2020101, None])
    cleansed_df = cleansing.cleanse_sales(
        create_bronze_df(
            spark, SALES, [make_sale(customer=n, ordered=n) for n in expected]
        )
    )
    assert dict(cleansed_df.select("sls_cust_id", "sls_order_dt").collect()) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("name", "record", "message"),
    [
        (
            SALES,
            make_sale(ordered=20210230),
            "sls_order_dt '20210230': impossible_date",
        ),
        (SALES, make_sale(quantity=65536, price=32768), "sls_sales '1': overflow"),
        (
            SALES,
            make_sale(amount=-(2**31), quantity=-1, price=None),
            "sls_price 'null': overflow",
        ),
        (PRODUCTS, version(cost="12.5"), "prd_cost '12.5': not_integer"),
        (PRODUCTS, version(cost=""), "prd_cost '': not_integer"),
        (PRODUCTS, version(cost="\x011"), "not_integer"),
    ],
)
def test_unrepairable_value_raises_regardless_of_ansi_mode(
    spark, ansi, name, record, message
):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    with pytest.raises(PySparkException, match=message):
        cleansing.cleanse({name: create_bronze_df(session, name, [record])}, TODAY)[
            name
        ].collect()


def test_customer_deduplication_keeps_latest_record_and_treats_null_date_as_latest(
    spark,
):
    versions = [
        (1, "old", "A", "B", "M", "M", date(2020, 1, 1)),
        (1, " new", " Ann\t ", None, " s ", " f ", date(2021, 1, 1)),
        (2, "dated", "A", "B", "M", "M", date(2021, 1, 1)),
        (2, "undated", "A", "B", "Married", "Male", None),
        (3, None, "A", "B", "M", "M", None),
        (3, "tie", "A", "B", None, "", None),
        (None, "no id", "A", "B", "M", "M", None),
    ]
    assert set(
        rows(cleansing.cleanse_customers(create_bronze_df(spark, CUSTOMERS, versions)))
    ) == {
        (1, " new", "Ann\t", None, "Single", "Female", date(2021, 1, 1)),
        (2, "undated", "A", "B", "n/a", "n/a", None),
        (3, "tie", "A", "B", "n/a", "n/a", None),
    }


def test_product_versions_are_end_dated_in_raw_end_date_order(either_spark):
    versions = [
        version(1, "AA-BB-X1", start=date(2020, 1, 1), end=date(2015, 6, 30)),
        version(2, "AA-BB-X1", start=date(2021, 1, 1), end=date(2016, 6, 30)),
        version(3, "AA-BB-X1", start=date(2022, 1, 1)),
        version(4, "AA-CC-X1", start=date(2019, 1, 1), end=date(2014, 6, 30)),
        version(5, "AA-BB-X2", start=date(2021, 1, 1), end=date(2015, 6, 30)),
        version(6, "AA-BB-X2", start=date(2020, 1, 1), end=date(2016, 6, 30)),
    ]
    cleansed_df = cleansing.cleanse_products(
        create_bronze_df(either_spark, PRODUCTS, versions)
    )
    end_dates = [row.prd_end_dt for row in cleansed_df.orderBy("prd_id").collect()]
    assert end_dates == [
        date(2020, 12, 31),
        date(2021, 12, 31),
        None,
        None,
        date(2019, 12, 31),
        None,
    ]


def test_cleanses_product_keys_costs_and_lines(spark):
    versions = [
        version(1, "AA-BB-X1-9", " 12 ", "r "),
        version(2, "AA-B", "-3", "S"),
        version(3, None, None, "Roads"),
    ]
    cleansed_df = cleansing.cleanse_products(
        create_bronze_df(spark, PRODUCTS, versions)
    )
    assert set(
        rows(cleansed_df.select("cat_id", "prd_key", "prd_cost", "prd_line"))
    ) == {
        ("AA_BB", "X1-9", 12, "Roads"),
        ("AA_B", "", -3, "Other Sales"),
        (None, None, 0, "n/a"),
    }


def test_cleanses_demographics(spark):
    records = [
        ("NASQ1", TODAY, " male "),
        ("NASNAS1", date(2025, 1, 2), "F\t"),
        ("nasQ1", None, "f"),
        (None,) * 3,
    ]
    assert set(
        rows(
            cleansing.cleanse_demographics(
                create_bronze_df(spark, DEMOGRAPHICS, records), TODAY
            )
        )
    ) == {
        ("Q1", TODAY, "Male"),
        ("NAS1", None, "n/a"),
        ("nasQ1", None, "Female"),
        (None, None, "n/a"),
    }


def test_location_standardization_is_idempotent(spark):
    locations = [
        ("Q-V-1", " usa "),
        ("Q–2", "de"),
        ("3", " "),
        ("4", None),
        (None, " france "),
    ]
    cleansed_df = cleansing.cleanse_locations(
        create_bronze_df(spark, LOCATIONS, locations)
    )
    expected = {
        ("QV1", "United States"),
        ("Q–2", "Germany"),
        ("3", "n/a"),
        ("4", "n/a"),
        (None, "france"),
    }
    assert set(rows(cleansed_df)) == expected
    assert rows(cleansing.cleanse_locations(cleansed_df)) == rows(cleansed_df)


def test_leap_day_birthday_falls_on_march_1_in_non_leap_years(spark):
    as_of_dates = [
        date(2001, 2, 28),
        date(2001, 3, 1),
        date(2004, 2, 29),
        date(2000, 2, 28),
    ]
    ages_df = spark.range(1).select(
        *(age_in_years(F.lit(date(2000, 2, 29)), F.lit(day)) for day in as_of_dates)
    )
    assert tuple(ages_df.first()) == (0, 1, 4, None)


def test_star_schema_keeps_unmatched_rows_and_fans_out_on_duplicate_keys(either_spark):
    sources = {
        CUSTOMERS: [
            (n, f"Q{n}", "A", "B", "M", gender, None)
            for n, gender in ((30, "M"), (20, None), (10, None))
        ],
        DEMOGRAPHICS: [("NASQ30", None, "F"), ("Q20", None, "F")],
        LOCATIONS: [("Q-20", "US"), ("Q-20", "DE"), ("Q-30", None)],
        PRODUCTS: [
            version(1, start=date(2020, 1, 1), end=TODAY),
            version(2, start=TODAY),
            version(3, "ZZ-ZZ-X2"),
        ],
        CATEGORIES: [("AA_BB", "Camping", "Tents", "Yes")],
        SALES: [
            make_sale("SO1", "X1", 20, 20200601),
            make_sale("SO2", "x1", 10),
            make_sale("SO3", "X2", None),
        ],
    }
    tables = {
        name: create_bronze_df(either_spark, name, records)
        for name, records in sources.items()
    }
    star = Star.from_silver(cleansing.cleanse(tables, TODAY))

    assert set(
        rows(star.customers.select("customer_key", "customer_id", "country", "gender"))
    ) == {
        (1, 10, None, "n/a"),
        (2, 20, "Germany", "Female"),
        (3, 20, "United States", "Female"),
        (4, 30, "n/a", "Male"),
    }
    assert set(rows(star.products.select("product_key", "product_id", "category"))) == {
        (1, 2, "Camping"),
        (2, 3, None),
    }
    assert rows(
        star.sales().select("order_number", "product_key", "customer_key")
    ) == Counter([("SO1", 1, 2), ("SO1", 1, 3), ("SO2", None, 1), ("SO3", 2, None)])
