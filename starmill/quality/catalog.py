"""A data catalog: the actual schemas and statistics of stored tables, with star schema column descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.frames import union_with_label
from starmill.operators.profiling import list_columns
from starmill.periods import REPORTING_DATE
from starmill.plans.gold import publish_star
from starmill.plans.inputs import open_raw
from starmill.plans.silver import replace_silver
from starmill.schemas import LOAD_TIMESTAMP_COLUMN
from starmill.session import run_in_parallel
from starmill.sources.layers import Layer
from starmill.sources.warehouse import Warehouse

DESCRIPTIONS = {
    "customer_key": "Surrogate key of a row of dim_customers; it may change with each load.",
    "customer_id": "The CRM's id of the customer.",
    "customer_number": "The number under which both the CRM and the ERP know the customer.",
    "first_name": "First name, trimmed.",
    "last_name": "Last name, trimmed.",
    "country": "Country from the ERP: n/a if blank there, null if the ERP lacks the customer.",
    "marital_status": "Married, Single or n/a.",
    "gender": "Male, Female or n/a; from the CRM if it knows, else from the ERP.",
    "birthdate": "Birthdate from the ERP; null if missing or in the future.",
    "create_date": "The day on which the CRM saved this version of the customer.",
    "product_key": "Surrogate key of a row of dim_products; it may change with each load.",
    "product_id": "The CRM's id of the product's current version.",
    "product_number": "The number by which sales lines name the product.",
    "product_name": "Name of the current version.",
    "category_id": "Category code, taken from the start of the CRM's product key.",
    "category": "Category from the ERP; null if the code is unknown there.",
    "subcategory": "Subcategory from the ERP; null if the code is unknown there.",
    "maintenance": "Whether products of the subcategory need maintenance.",
    "cost": "Current unit cost in whole units of money; 0 if missing.",
    "product_line": "Mountain, Roads, Touring, Other Sales or n/a.",
    "start_date": "The first day of the current version.",
    "order_number": "The order that the line belongs to.",
    "order_date": "The day of the order; null if the delivered value is no date.",
    "ship_date": "The day of shipment; null if the delivered value is no date.",
    "due_date": "The day on which payment is due; null if the delivered value is no date.",
    "sales_amount": "Value of the line in whole units of money, repaired to quantity times price.",
    "quantity": "Units ordered, as delivered.",
    "price": "Unit price; derived from amount and quantity if missing or not positive.",
    LOAD_TIMESTAMP_COLUMN: "The time of the silver load that wrote the row.",
}


def describe_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return one row per ``layer``, ``table_name`` and stored column, including undeclared columns. Read-only."""

    def describe_layer(layer: Layer) -> DataFrame:
        snapshot = layer.current()
        column_stats = run_in_parallel(
            warehouse.spark,
            lambda table: list_columns(snapshot.as_stored(table)),
            snapshot,
        )
        return union_with_label(dict(zip(snapshot, column_stats)), "table_name")

    layers = {
        layer.name: describe_layer(layer)
        for layer in (warehouse.bronze, warehouse.silver, warehouse.gold)
    }
    descriptions = F.map_from_arrays(
        F.lit(list(DESCRIPTIONS)), F.lit(list(DESCRIPTIONS.values()))
    )
    return union_with_label(layers, "layer").withColumn(
        "description", F.try_element_at(descriptions, "column_name")
    )


def warehouse_catalog(spark: SparkSession, source: str) -> DataFrame:
    """List every column in all three layers with its actual type, row count, null count and description.

    A directory of raw tables is loaded into a temporary warehouse first.
    """
    warehouse = Warehouse(spark, source)
    if not warehouse.exists():
        warehouse = Warehouse(spark)
        raw = open_raw(spark, source)
        with warehouse.bronze.load() as load:
            run_in_parallel(spark, lambda table: load.replace(table, raw[table]), raw)
        replace_silver(warehouse, as_of=REPORTING_DATE)
        publish_star(warehouse)
    return describe_warehouse(warehouse)
