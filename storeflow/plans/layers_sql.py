"""Reference SQL for the layered retail run, in DuckDB's dialect."""

from __future__ import annotations

from storeflow.plans.retail_sql import CLEAN_CUSTOMERS_CTE, CLEAN_CUSTOMERS_FIXED, CUSTOMER_MONTHLY_PURCHASE, WIDE_CTE

BRONZE_REFRESH = f"""WITH {CLEAN_CUSTOMERS_CTE}
SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM clean_customers
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'dim_sales_team', count(*) FROM dim_sales_team
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales"""

SILVER_REFRESH = f"""WITH {WIDE_CTE}
SELECT 'wide_sales' AS dataset, count(*) AS row_count FROM wide
UNION ALL SELECT 'customer_mart', count(*) FROM wide
UNION ALL SELECT 'sales_team_mart', count(*) FROM wide"""

RETAIL_FULL_REFRESH = CUSTOMER_MONTHLY_PURCHASE

RETAIL_FULL_REFRESH_FIXED = f"""WITH clean AS ({CLEAN_CUSTOMERS_FIXED}),
one_customer AS (
  SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY first_name, last_name,
    address NULLS FIRST, pincode, phone_number NULLS FIRST, customer_joining_date) = 1
)
SELECT f.customer_id, first_name || ' ' || last_name AS full_name, month(sales_date)::INTEGER AS Month, year(sales_date)::INTEGER AS Year,
  address, phone_number, sum(total_cost)::DECIMAL(18,2) AS Monthly_Purchase
FROM fact_sales f JOIN one_customer c ON c.customer_id = f.customer_id
WHERE product_name IN (SELECT name FROM dim_product) AND store_id IN (SELECT id FROM dim_store)
  AND sales_person_id IN (SELECT id FROM dim_sales_team)
GROUP BY ALL"""

# Declared mart columns and their Spark SQL type names.
_MART_COLUMNS = {
    "customer_mart": [
        ("customer_id", "bigint"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("address", "string"),
        ("pincode", "int"),
        ("phone_number", "int"),
        ("sales_date", "date"),
        ("total_cost", "int"),
    ],
    "sales_team_mart": [
        ("store_id", "bigint"),
        ("sales_person_id", "bigint"),
        ("sales_person_first_name", "string"),
        ("sales_person_last_name", "string"),
        ("store_manager_name", "string"),
        ("manager_id", "double"),
        ("is_manager", "string"),
        ("sales_person_address", "string"),
        ("sales_person_pincode", "bigint"),
        ("sales_date", "date"),
        ("total_cost", "int"),
        ("sales_month", "string"),
    ],
}

MART_VALIDATION = f"WITH {WIDE_CTE},\nm AS (SELECT *, strftime(sales_date, '%Y-%m') AS sales_month FROM wide)\n" + "\nUNION ALL\n".join(
    f"SELECT '{mart}' AS mart, '{col}' AS column_name, 'ok' AS status, '{kind}' AS declared_type, "
    f"'{kind}' AS found_type, count(*) - count({col}) AS bad_values FROM m"
    for mart, columns in _MART_COLUMNS.items()
    for col, kind in columns
)
