"""Table schemas for the bronze, silver and gold layers. Schemas are never inferred, and all columns are nullable."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

MAX_TEXT_LENGTH = 50
LOAD_TIMESTAMP_COLUMN = "dwh_create_date"

# The six source tables. Bronze and silver share these names.
CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"
FACT_SALES = "fact_sales"


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of the given schemas in order."""
    return StructType([field for schema in schemas for field in schema])


# Column order matches the field order in the source CSV files.
BRONZE = {
    CUSTOMERS: columns(
        cst_id=BIGINT,
        cst_key=TEXT,
        cst_firstname=TEXT,
        cst_lastname=TEXT,
        cst_marital_status=TEXT,
        cst_gndr=TEXT,
        cst_create_date=DATE,
    ),
    PRODUCTS: columns(
        prd_id=BIGINT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=TEXT,
        prd_line=TEXT,
        prd_start_dt=DATE,
        prd_end_dt=DATE,
    ),
    SALES: columns(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=INT,
        sls_ship_dt=INT,
        sls_due_dt=INT,
        sls_sales=INT,
        sls_quantity=INT,
        sls_price=INT,
    ),
    DEMOGRAPHICS: columns(cid=TEXT, bdate=DATE, gen=TEXT),
    LOCATIONS: columns(cid=TEXT, cntry=TEXT),
    CATEGORIES: columns(id=TEXT, cat=TEXT, subcat=TEXT, maintenance=TEXT),
}

# Cleansing changes only the product and sales schemas.
CLEANSED = {
    **BRONZE,
    PRODUCTS: columns(
        prd_id=BIGINT,
        cat_id=TEXT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=DATE,
        prd_end_dt=DATE,
    ),
    SALES: columns(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=DATE,
        sls_ship_dt=DATE,
        sls_due_dt=DATE,
        sls_sales=INT,
        sls_quantity=INT,
        sls_price=INT,
    ),
}

SILVER = {
    table: concat_schemas(schema, columns(**{LOAD_TIMESTAMP_COLUMN: TIMESTAMP}))
    for table, schema in CLEANSED.items()
}

GOLD = {
    DIM_CUSTOMERS: columns(
        customer_key=BIGINT,
        customer_id=BIGINT,
        customer_number=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        country=TEXT,
        marital_status=TEXT,
        gender=TEXT,
        birthdate=DATE,
        create_date=DATE,
    ),
    DIM_PRODUCTS: columns(
        product_key=BIGINT,
        product_id=BIGINT,
        product_number=TEXT,
        product_name=TEXT,
        category_id=TEXT,
        category=TEXT,
        subcategory=TEXT,
        maintenance=TEXT,
        cost=INT,
        product_line=TEXT,
        start_date=DATE,
    ),
    FACT_SALES: columns(
        order_number=TEXT,
        product_key=BIGINT,
        customer_key=BIGINT,
        order_date=DATE,
        ship_date=DATE,
        due_date=DATE,
        sales_amount=INT,
        quantity=INT,
        price=INT,
    ),
}

# The archive stores the raw lines of every delivered CSV file.
ARCHIVE = "extract_lines"
ARCHIVE_SCHEMA = columns(
    file_name=TEXT, line_no=INT, extract_date=DATE, source_table=TEXT, line_text=TEXT
)
LINE_ORIGIN = columns(file_name=TEXT, line_no=INT, extract_date=DATE)


def declared_type(field: StructField) -> str:
    """Return a column's SQL type name, including the length limit for strings."""
    return (
        f"varchar({MAX_TEXT_LENGTH})"
        if field.dataType == TEXT
        else field.dataType.simpleString()
    )
