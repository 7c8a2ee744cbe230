"""Schema definitions for the source extracts and the star schema tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)


def make_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base`` followed by nullable ``columns``, in order."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


# Required columns for every extract, by normalised header name.
SALES_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "customer_name",
    "segment",
    "city",
    "state",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
)

_TEXT_COLUMNS = dict.fromkeys(SALES_COLUMNS, TEXT)
_TYPED_COLUMNS = _TEXT_COLUMNS | {"order_date": DATE, "sales": AMOUNT}

RAW_SALES_SCHEMA = make_schema(
    row_id=BIGINT, **_TEXT_COLUMNS, remark=TEXT, exported_at=TIMESTAMP
)
RAW_CSV_LINES_SCHEMA = make_schema(file_id=BIGINT, line_no=BIGINT, line_text=TEXT)
SALES_REPAIRS_SCHEMA = make_schema(
    repair_id=BIGINT, row_id=BIGINT, order_date=TEXT, sales=TEXT
)

SALES_LINES_SCHEMA = make_schema(row_id=BIGINT, **_TYPED_COLUMNS)
CSV_SALES_LINES_SCHEMA = make_schema(source_file=TEXT, line_no=BIGINT, **_TYPED_COLUMNS)

REJECTED_ROWS_SCHEMA = make_schema(RAW_SALES_SCHEMA, reason=TEXT)
REJECTED_CSV_LINES_SCHEMA = make_schema(
    source_file=TEXT, line_no=BIGINT, line_text=TEXT, reason=TEXT
)
REJECTED_CSV_FILES_SCHEMA = make_schema(
    source_file=TEXT, header=TEXT, missing=TEXT, repeated=TEXT
)

DIM_DATE_SCHEMA = make_schema(
    datekey=BIGINT,
    fulldate=DATE,
    year=INT,
    quarter=INT,
    monthofyear=INT,
    monthname=TEXT,
    dayofweek=TEXT,
    isweekend=BOOLEAN,
)
DIM_CUSTOMER_SCHEMA = make_schema(
    customerkey=BIGINT,
    customerid=TEXT,
    customername=TEXT,
    segment=TEXT,
    region=TEXT,
    state=TEXT,
    city=TEXT,
)
DIM_PRODUCT_SCHEMA = make_schema(
    productkey=BIGINT,
    productid=TEXT,
    productname=TEXT,
    category=TEXT,
    subcategory=TEXT,
)
FACT_SALES_SCHEMA = make_schema(
    saleskey=BIGINT,
    datekey=BIGINT,
    customerkey=BIGINT,
    productkey=BIGINT,
    orderid=TEXT,
    totalsales=AMOUNT,
    quantitysold=INT,
    unitprice=AMOUNT,
    discount=DecimalType(5, 4),
    totalprofit=AMOUNT,
)

# The first column of every star schema table is its primary key.
DIMENSION_SCHEMAS = {
    "dimdate": DIM_DATE_SCHEMA,
    "dimcustomer": DIM_CUSTOMER_SCHEMA,
    "dimproduct": DIM_PRODUCT_SCHEMA,
}
STAR_TABLE_SCHEMAS = DIMENSION_SCHEMAS | {"factsales": FACT_SALES_SCHEMA}
KEY_COLUMNS = {name: schema.names[0] for name, schema in STAR_TABLE_SCHEMAS.items()}
