"""Table schemas and schema enforcement for stored data."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


class SchemaError(ValueError):
    """A required column is missing or has the wrong data type."""


def build_schema(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of `schemas` in the given order."""
    return StructType([field for schema in schemas for field in schema])


# Lowercased header names of the raw export. All raw columns are strings.
RAW_COLUMNS = (
    "invoiceno",
    "stockcode",
    "description",
    "category",
    "quantity",
    "invoicedate",
    "unitprice",
    "customerid",
    "country",
    "discount",
    "paymentmethod",
    "shippingcost",
    "saleschannel",
    "returnstatus",
    "shipmentprovider",
    "warehouselocation",
    "orderpriority",
)
RAW_SCHEMA = build_schema(**dict.fromkeys(RAW_COLUMNS, STRING))
ARRIVAL_SCHEMA = build_schema(received_at=TIMESTAMP)
BRONZE_SCHEMA = concat_schemas(RAW_SCHEMA, ARRIVAL_SCHEMA)

# Typed invoice schema. Dashboards depend on these exact column names, including `slaes_channel`.
INVOICE_SCHEMA = build_schema(
    pkid_invoice=STRING,
    product_sku=STRING,
    product_description=STRING,
    category=STRING,
    quantity=INT,
    date_of_invoice=TIMESTAMP,
    unity_price=FLOAT,
    fkid_customer=STRING,
    country=STRING,
    percentage_discount=FLOAT,
    payment_method=STRING,
    shipping_cost=FLOAT,
    slaes_channel=STRING,
    is_returned=BOOLEAN,
    shipment_provider=STRING,
    warehouse_location=STRING,
    order_priority=INT,
    total_cost_invoice=DOUBLE,
)
INVOICE_COLUMNS = tuple(INVOICE_SCHEMA.names)
KEY = "pkid_invoice"
CUSTOMER = "fkid_customer"
PRODUCT = "product_sku"
TOTAL = "total_cost_invoice"
# Categorical string columns, which have low cardinality apart from misspelled values.
LABEL_COLUMNS = (
    "category",
    "country",
    "payment_method",
    "slaes_channel",
    "shipment_provider",
    "warehouse_location",
)

# The only column in a table of rejected invoice numbers.
INVALID_KEY = "pkid_invoice_unvalid"
INVALID_KEY_SCHEMA = build_schema(**{INVALID_KEY: STRING})

CORRECTION_SCHEMA = concat_schemas(
    build_schema(change_id=LONG, changed_at=TIMESTAMP, is_deleted=BOOLEAN),
    INVOICE_SCHEMA,
)
CSV_LINE_SCHEMA = build_schema(file_id=LONG, line_no=LONG, line_text=STRING)
RULE_SCHEMA = build_schema(
    rule_id=LONG,
    rule_name=STRING,
    target_column=STRING,
    check_kind=STRING,
    min_value=DOUBLE,
    max_value=DOUBLE,
    allowed_values=ArrayType(STRING),
    rejects=BOOLEAN,
)


def enforce_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select the `schema` columns in order, or raise `SchemaError` listing every mismatch."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
    return df if df.columns == schema.names else df.select(schema.names)
