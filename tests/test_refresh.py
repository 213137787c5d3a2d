"""End-to-end warehouse tests, from CSV ingestion to reports. All test data is synthetic."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from starmill import LoadRefused, Warehouse, refresh_warehouse
from starmill.cli import main
from starmill.jobs import JOBS
from starmill.plans.bronze import replace_bronze
from starmill.plans.gold import dim_customers, sales_mart
from starmill.plans.history import CUSTOMER_REGISTRY_SCHEMA, merge_customers
from starmill.plans.inputs import has_current_star, open_star
from starmill.plans.recovery import restart_stopped_load
from starmill.plans.silver import replace_silver
from starmill.quality.cleansing_audits import customer_version_ranks
from starmill.quality.suites import SchemaDriftError, check_silver
from starmill.schemas import (
    ARCHIVE,
    BRONZE,
    CLEANSED,
    CUSTOMERS,
    DIM_CUSTOMERS,
    FACT_SALES,
    LOAD_TIMESTAMP_COLUMN,
    LOCATIONS,
    SALES,
    SILVER,
)
from starmill.session import clone_session
from tests.helpers import assert_matches_sql, final_plan, rows, table, write_tables

FILES = {
    "crm/cust_info.csv": [
        "1,Q1, Ann ,Lee,M,,01/02/2020",
        "1,Q1,Old,Lee,S,F,2019-01-01",
        "2,Q2,Bo,Ek,S,M,",
    ],
    "crm/prd_info.csv": ["7,CM-TE-T1,Tent,10,M ,01/07/2003,"],
    "crm/sales_details.csv": [
        "SO1,T1,1,20240105,20240107,20240120,,2,25",
        "SO2,T1,9,0,,,30,1,",
    ],
    "erp/CUST_AZ12.csv": ["NASQ1,05/04/1980,Female"],
    "erp/LOC_A101.csv": ["Q-1,DE"],
    "erp/PX_CAT_G1V2.csv": ["CM_TE,Camping,Tents,Yes"],
}
THIRD_SALE = {"crm/sales_details.csv": ["SO3,T1,2,20240301,,,5,1,5"]}


def write_source_files(source_dir, extra_lines=None, without=None):
    for name, lines in FILES.items():
        if name != without:
            (source_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (source_dir / name).write_bytes(
                "\r\n".join(
                    ["header", *lines, *(extra_lines or {}).get(name, [])]
                ).encode()
            )
    return str(source_dir)


def count_sales_per_layer(warehouse):
    sales_tables = (
        (warehouse.bronze, SALES),
        (warehouse.silver, SALES),
        (warehouse.gold, FACT_SALES),
    )
    return [layer.current()[name].count() for layer, name in sales_tables]


def read_catalog_table(warehouse, name):
    return warehouse.spark.table(warehouse.sql_prefix() + name)


def get_layer_versions(warehouse):
    return [
        layer.current().version
        for layer in (warehouse.bronze, warehouse.silver, warehouse.gold)
    ]


@pytest.fixture
def warehouse(spark, tmp_path):
    refresh_warehouse(
        spark, write_source_files(tmp_path / "first"), str(tmp_path / "warehouse")
    )
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_refresh_loads_star_schema_and_registers_catalog_tables(spark, warehouse):
    original_prefix = warehouse.sql_prefix()
    warehouse.register(prefix="trial_")
    query = (
        "SELECT order_number, sales_amount, price, first_name, gender, country, category FROM {0}fact_sales"
        " LEFT JOIN {0}dim_customers USING (customer_key) LEFT JOIN {0}dim_products USING (product_key)"
    )
    expected = {
        ("SO1", 50, 25, "Ann", "Female", "Germany", "Camping"),
        ("SO2", 30, 30, None, None, None, "Camping"),
    }
    for prefix in ("trial_", original_prefix):
        assert set(rows(spark.sql(query.format(f"{prefix}gold.")))) == expected
    assert spark.table("trial_bronze.crm_cust_info").count() == 3

    (load_timestamp,) = {
        row[LOAD_TIMESTAMP_COLUMN]
        for df in warehouse.silver.current().values()
        for row in df.collect()
    }
    assert datetime.now() - load_timestamp < timedelta(minutes=10)
    quality_results = warehouse.layer("gold_quality").current()
    assert rows(quality_results["summary"].filter("NOT passed")) == Counter(
        [("facts_without_customer", 1, False)]
    )
    assert quality_results["facts_without_customer"].first().order_number == "SO2"
    assert dict(warehouse.audit.read().groupBy("layer").count().collect()) == {
        "bronze": 7,
        "silver": 7,
        "gold": 4,
        "gold_quality": 10,
    }


def test_rejected_load_stops_at_failing_layer_and_next_refresh_replaces_all_layers(
    spark, warehouse, tmp_path
):
    def refresh(dir_name, **overrides):
        refresh_warehouse(
            spark,
            write_source_files(tmp_path / dir_name, **overrides),
            warehouse.root.path,
        )

    with pytest.raises(LoadRefused, match=r"LOC_A101.csv, line 3: field_count"):
        refresh("damaged", extra_lines=THIRD_SALE | {"erp/LOC_A101.csv": ["a,b,c"]})
    with pytest.raises(LoadRefused, match="erp_cust_az12: not delivered"):
        refresh("partial", extra_lines=THIRD_SALE, without="erp/CUST_AZ12.csv")
    (tmp_path / "partial" / "erp" / "CUST_AZ12.csv").touch()
    with pytest.raises(LoadRefused, match="erp_cust_az12: not delivered"):
        refresh_warehouse(spark, str(tmp_path / "partial"), warehouse.root.path)
    assert count_sales_per_layer(warehouse) == [2, 2, 2]

    with pytest.raises(LoadRefused, match="prd_cost 'ten': not_integer"):
        refresh(
            "uncleansable",
            extra_lines=THIRD_SALE | {"crm/prd_info.csv": ["8,CM-TE-T2,Tarp,ten,M,,"]},
        )
    assert count_sales_per_layer(warehouse) == [3, 2, 2]

    refresh("sound", extra_lines=THIRD_SALE)
    assert count_sales_per_layer(warehouse) == [3, 3, 3]
    assert read_catalog_table(warehouse, "gold.fact_sales").count() == 3


def test_cost_with_line_break_is_rejected_as_non_integer(spark, tmp_path):
    source_dir = write_source_files(
        tmp_path / "files", {"crm/prd_info.csv": ['8,CM-TE-T2,Tarp,"1', '2",M,,']}
    )
    with pytest.raises(LoadRefused, match="prd_cost '1\r\n2': not_integer"):
        refresh_warehouse(
            spark, source_dir, str(tmp_path / "warehouse"), multi_line=True
        )


def test_published_star_schema_reflects_silver_reload(spark, warehouse):
    first_sale_df = warehouse.bronze.current()[SALES].filter("sls_cust_id = 1")
    replace_silver(warehouse, {SALES: first_sale_df}, tables=[SALES])
    assert count_sales_per_layer(warehouse) == [2, 1, 1]
    assert (
        read_catalog_table(warehouse, "gold.fact_sales").count()
        == read_catalog_table(warehouse, "silver.crm_sales_details").count()
        == 1
    )
    plan = final_plan(
        read_catalog_table(warehouse, "gold.fact_sales")
        .filter("price = 25")
        .select("price")
    )
    assert (
        plan.count("FileScan") == 1
        and "EqualTo(price,25)], ReadSchema: struct<price:int>" in plan
    )


def test_catalog_names_are_not_overwritten_by_dry_run_or_other_warehouse(
    spark, warehouse, small_source, tmp_path
):
    prefix = warehouse.sql_prefix()
    other_root = str(tmp_path / "other")
    dim_customers(spark, small_source)
    dim_customers(spark, small_source, target=other_root)
    with pytest.raises(ValueError, match="belong to something else"):
        Warehouse(spark, other_root).register(prefix)
    joined_df = spark.table(f"{prefix}gold.fact_sales").join(
        spark.table(f"{prefix}gold.dim_customers"), "customer_key"
    )
    assert rows(joined_df.select("order_number", "first_name")) == {("SO1", "Ann"): 1}
    assert (
        read_catalog_table(Warehouse(spark, other_root), "gold.dim_customers").count()
        > 2
    )


@pytest.mark.parametrize("line", ['Q1,"a\rb"', "Q1,a\r", 'Q1,"a\nb"'])
def test_archived_line_with_embedded_line_breaks_parses_as_one_record(
    spark, tmp_path, line
):
    extract_date = date(2024, 1, 1)
    archive_rows = [(name, 1, extract_date, name, "header") for name in BRONZE] + [
        (LOCATIONS, 2, extract_date, LOCATIONS, line)
    ]
    attempts_df = JOBS["load_bronze"](
        spark,
        write_tables(tmp_path, {ARCHIVE: archive_rows}),
        str(tmp_path / "warehouse"),
    )
    assert rows(attempts_df.drop("extract_date", "table_name")) == {
        ("loaded", 0, 0, 0): 5,
        ("loaded", 1, 0, 1): 1,
    }
    locations_df = Warehouse(spark, str(tmp_path / "warehouse")).bronze.current()[
        LOCATIONS
    ]
    assert rows(locations_df) == {("Q1", line[3:].strip('"')): 1}


def test_parse_error_in_later_input_split_reports_file_line_number(spark, tmp_path):
    session = clone_session(spark, {"spark.sql.files.maxPartitionBytes": "500"})
    with pytest.raises(LoadRefused, match="LOC_A101.csv, line 303: field_count"):
        replace_bronze(
            Warehouse(session),
            write_source_files(
                tmp_path, {"erp/LOC_A101.csv": ["Q,DE"] * 300 + ["", "Q,DE", ""]}
            ),
        )


def test_catalog_and_schema_report_reflect_stored_columns(spark, warehouse):
    with warehouse.layer("silver").load() as load:
        load.replace(
            SALES, load.base[SALES].withColumn("note.1", F.lit(None).cast("double"))
        )
    versions_before = get_layer_versions(warehouse)
    catalog = {
        row[:3]: row[3:]
        for row in JOBS["warehouse_catalog"](spark, warehouse.root.path).collect()
    }
    assert len(catalog) == 102 and get_layer_versions(warehouse) == versions_before
    assert catalog["silver", SALES, "note.1"] == (11, "double", 2, 2, None)
    assert catalog["silver", SALES, LOAD_TIMESTAMP_COLUMN][:4] == (
        10,
        "timestamp_ntz",
        2,
        0,
    )
    assert catalog["bronze", CUSTOMERS, "cst_gndr"][:4] == (6, "string", 3, 1)
    assert catalog["gold", FACT_SALES, "customer_key"][:4] == (3, "bigint", 2, 1)
    assert all(entry[-1] for (layer, _, _), entry in catalog.items() if layer == "gold")

    report_df = JOBS["silver_schema_report"](spark, warehouse.root.path).filter(
        "column_position > 9"
    )
    assert set(rows(report_df.select("column_name", "declared_type"))) == {
        (LOAD_TIMESTAMP_COLUMN, "timestamp_ntz"),
        ("note.1", None),
    }


def test_stale_star_schema_is_bypassed_then_fully_rebuilt(spark, warehouse):
    with warehouse.silver.load() as load:
        load.replace(SALES, load.base[SALES].filter("sls_cust_id = 1"))
    assert not has_current_star(warehouse)
    assert open_star(spark, warehouse.root.path).sales().count() == 1

    dim_customers(spark, warehouse.root.path, target=warehouse.root.path)
    assert has_current_star(warehouse)
    assert count_sales_per_layer(warehouse) == [2, 1, 1]


def test_rejected_initial_load_leaves_empty_typed_tables_in_catalog(spark, tmp_path):
    with pytest.raises(LoadRefused):
        refresh_warehouse(
            spark,
            str(tmp_path / "nothing"),
            str(tmp_path / "it's 100% new"),
            catalog_prefix="new_",
        )
    sales_df = spark.table("new_silver.crm_sales_details")
    assert (sales_df.schema.simpleString(), sales_df.count()) == (
        SILVER[SALES].simpleString(),
        0,
    )


def test_quality_suites_detect_corrupted_layers_without_modifying_them(
    spark, warehouse
):
    gold = warehouse.gold.current()
    root = warehouse.root.path
    with warehouse.silver.load() as load:
        load.replace(
            CUSTOMERS, load.base[CUSTOMERS].withColumn("cst_lastname", F.lit("Lee "))
        )
    with warehouse.gold.load() as load:
        load.replace(
            DIM_CUSTOMERS,
            gold[DIM_CUSTOMERS].withColumns(
                {"customer_key": F.lit(5), "gender": F.lit("?")}
            ),
        )
        load.replace(FACT_SALES, gold[FACT_SALES].filter("order_number = 'SO1'"))

    def get_failed_checks(suite, target):
        return dict(
            JOBS[suite](spark, root, target)
            .filter("NOT passed")
            .drop("passed")
            .collect()
        )

    versions_before = get_layer_versions(warehouse)
    for target in (None, root):
        assert get_failed_checks("silver_quality_suite", target) == {
            "untrimmed_names": 2
        }
        assert get_failed_checks("gold_quality_suite", target) == {
            "customer_key_repeats": 1,
            "unknown_genders": 2,
            "facts_without_customer": 1,
            "extra_fact_rows": -1,
        }
    assert get_layer_versions(warehouse) == versions_before

    with warehouse.layer("silver").load() as load:
        load.replace(SALES, load.base[SALES].withColumn("sls_price", F.lit("25")))
    with pytest.raises(SchemaDriftError, match="sls_price is string, not int"):
        check_silver(warehouse)


@pytest.mark.parametrize("stop_after", [1, len(BRONZE) - 1])
def test_uncommitted_files_from_interrupted_load_are_invisible_to_readers(
    spark, awkward_source, tmp_path, stop_after
):
    result_df = restart_stopped_load(spark, awkward_source, str(tmp_path), stop_after)
    assert_matches_sql(result_df, "restart_stopped_load", awkward_source)
    tables_written = [
        len(list(load_dir.iterdir()))
        for load_dir in (tmp_path / "bronze").glob("load-*")
    ]
    assert sorted(tables_written) == [stop_after, 6, 6, 6]


def test_merge_customers_is_idempotent(spark):
    def merge_snapshot(registry_df, day, *customers):
        snapshot_df = table(
            spark,
            [
                (cst_id, None, name, None, "n/a", "n/a", None)
                for cst_id, name in customers
            ],
            CLEANSED[CUSTOMERS],
        )
        return merge_customers(registry_df, snapshot_df, date(2024, 1, day))

    initial_df = merge_snapshot(
        table(spark, [], CUSTOMER_REGISTRY_SCHEMA),
        1,
        (30, "Cy"),
        (20, "Bo"),
        (40, "Di"),
    )
    updated_df = merge_snapshot(initial_df, 2, (10, "Al"), (20, None), (30, "Cy"))
    state_df = updated_df.select(
        "customer_key", "cst_id", "cst_firstname", F.day("changed_on"), "is_present"
    )
    assert set(rows(state_df)) == {
        (1, 20, None, 2, True),
        (2, 30, "Cy", 1, True),
        (3, 40, "Di", 1, False),
        (4, 10, "Al", 2, True),
    }
    assert rows(
        merge_snapshot(updated_df, 2, (10, "Al"), (20, None), (30, "Cy"))
    ) == rows(updated_df)


def test_mart_year_filter_uses_partition_pruning(spark, small_source):
    plan = final_plan(sales_mart(spark, small_source).filter("order_year = 2023"))
    assert "PartitionFilters: [isnotnull(order_year" in plan


def test_customer_version_ranks_filters_by_customer_id(spark, awkward_source):
    all_versions_df = customer_version_ranks(spark, awkward_source)
    assert rows(customer_version_ranks(spark, awkward_source, customer_id=1)) == rows(
        all_versions_df.filter("cst_id = 1")
    )


def test_cli_commands(spark, tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    output_path = str(tmp_path / "report")
    # A real CLI run has its own catalog, so no other warehouse owns the unprefixed schema names.
    for schema in ("bronze", "silver", "gold"):
        spark.sql(f"DROP SCHEMA IF EXISTS {schema} CASCADE")
    assert main(["refresh", str(tmp_path / "nothing"), root]) == 1
    assert (
        main(
            [
                "refresh",
                write_source_files(tmp_path / "files"),
                root,
                "--as-of",
                "1970-01-01",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "sql",
                root,
                "SELECT concat('born: ', count(birthdate)) FROM gold.dim_customers",
            ]
        )
        == 0
    )
    assert (
        main(["check", root, "bronze"]) == main(["audit", root]) == main(["jobs"]) == 0
    )
    assert (
        main(
            [
                "run",
                "future_birthdates",
                root,
                "as_of=1979-12-31",
                "--output",
                output_path,
            ]
        )
        == 0
    )

    captured = capsys.readouterr()
    assert "not delivered" in captured.err
    assert all(
        text in captured.out
        for text in ("born: 0", "invalid_sales_dates", "loaded", "cohort_retention")
    )
    assert spark.read.parquet(output_path).first().cid == "NASQ1"
