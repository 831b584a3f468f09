"""Declared schemas of the retail tables, the landing tables and the marts.

Every table is read through one of these, so a job never pays for schema
inference and a drifted file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_FLAT_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
    "boolean": BooleanType(),
}


def flat_schema(ddl: str) -> StructType:
    """A ``StructType`` from ``"name type, ..."`` with primitive types, no session needed."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _FLAT_TYPES[type_name.lower()], True))
    return StructType(fields)

# Raw customer export: every column arrives as text and is typed by cleaning.
RAW_CUSTOMER = flat_schema(
    "customer_id string, first_name string, last_name string, address string, "
    "pincode string, phone_number string, customer_joining_date string"
)

PRODUCT = flat_schema(
    "id bigint, name string, current_price double, old_price double, "
    "created_date timestamp, updated_date timestamp, expiry_date date"
)

STORE = flat_schema(
    "id bigint, address string, store_pincode bigint, store_manager_name string, "
    "store_opening_date date, reviews string"
)

SALES_TEAM = flat_schema(
    "id bigint, first_name string, last_name string, manager_id double, is_manager string, "
    "address string, pincode bigint, joining_date date"
)

SALES = flat_schema(
    "customer_id bigint, store_id bigint, product_name string, sales_date date, "
    "sales_person_id bigint, price int, quantity int, total_cost int, "
    "additional_column string, received_at timestamp"
)

# Sales with the arrival time as stored: a wall-clock time with no zone, for
# calendar arithmetic that must not depend on the session time zone.
SALES_WALL_CLOCK = flat_schema(
    "customer_id bigint, store_id bigint, product_name string, sales_date date, "
    "sales_person_id bigint, price int, quantity int, total_cost int, "
    "additional_column string, received_at timestamp_ntz"
)

LINES = flat_schema("file_name string, line_no bigint, line string")

PRODUCT_FEED = flat_schema("feed_id bigint, received_at timestamp, body string")

CLEAN_CUSTOMER = flat_schema(
    "customer_id int, first_name string, last_name string, address string, "
    "pincode int, phone_number int, customer_joining_date date"
)

CLEAN_CUSTOMER_FIXED = flat_schema(
    "customer_id int, first_name string, last_name string, address string, "
    "pincode string, phone_number string, customer_joining_date date"
)

CUSTOMER_MART = flat_schema(
    "customer_id bigint, first_name string, last_name string, address string, "
    "pincode int, phone_number int, sales_date date, total_cost int"
)

CUSTOMER_MART_FIXED = flat_schema(
    "customer_id bigint, first_name string, last_name string, address string, "
    "pincode string, phone_number string, sales_date date, total_cost int"
)

SALES_TEAM_MART = flat_schema(
    "store_id bigint, sales_person_id bigint, sales_person_first_name string, "
    "sales_person_last_name string, store_manager_name string, manager_id double, "
    "is_manager string, sales_person_address string, sales_person_pincode bigint, "
    "sales_date date, total_cost int, sales_month string"
)

# The raw tables of the retail star, by the name they are stored under.
RETAIL_TABLES = {
    "dim_customer": RAW_CUSTOMER,
    "dim_product": PRODUCT,
    "dim_store": STORE,
    "dim_sales_team": SALES_TEAM,
    "fact_sales": SALES,
}

LANDING_TABLES = {
    "catalog_lines": LINES,
    "employee_lines": LINES,
    "product_feed": PRODUCT_FEED,
}

# What users and customers did; only the columns that queries read are declared.
ACTIVITY_TABLES = {
    "events": flat_schema("event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string"),
    "orders": flat_schema("o_orderkey bigint, o_custkey bigint, o_orderdate timestamp"),
    "lineitem": flat_schema("l_orderkey bigint, l_shipdate timestamp"),
}

ALL_TABLES = {**RETAIL_TABLES, **LANDING_TABLES, **ACTIVITY_TABLES}
