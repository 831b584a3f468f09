"""Reference SQL for the retail queries, in DuckDB's dialect.

Each constant states, as plain SQL over the stored tables (registered as
views under their table names), what the Spark query of the same name in
``storeflow.plans.retail`` returns. The SQL follows the row-level definition
(window sums over wide rows, ranks over mart rows) rather than the
aggregate-first plans the Spark jobs use, so a test comparing the two checks
the plan rewrite as well as the rules.
"""

from __future__ import annotations

LENIENT_INT = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"
NUMERIC_TEXT = r"^[0-9]+(\.[0-9]+)?$"


def _int(expr: str) -> str:
    """Lenient text-to-int: integer part of a plain decimal number, NULL when it does not fit."""
    return f"TRY_CAST(NULLIF(regexp_extract({expr}, '{LENIENT_INT}', 1), '') AS INTEGER)"


def _iso_date(expr: str) -> str:
    return (
        f"CASE WHEN regexp_matches({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
        f"THEN TRY_CAST({expr} AS DATE) END"
    )


_PINCODE_TEXT = (
    f"CASE WHEN pincode IS NULL OR {_int('pincode')} IS NULL OR length(pincode) <> 6 "
    f"THEN token ELSE pincode END"
)
_PHONE_TEXT = (
    f"CASE WHEN {_int('phone_number')} IS NULL OR length(phone_number) <> 10 "
    f"THEN '0000000000' ELSE phone_number END"
)

# Raw customers tagged with the first failed plain rule and the repaired values.
TAGGED_CUSTOMERS_CTE = f"""
c0 AS (
  SELECT *,
    CASE WHEN {_int('pincode')} IS NOT NULL AND coalesce(regexp_matches(address, '{NUMERIC_TEXT}'), false)
         THEN 'sampleaddress1' ELSE address END AS addr2
  FROM dim_customer
),
c1 AS (
  SELECT *, regexp_split_to_array(addr2, '[, -]')[-1] AS token FROM c0
),
tagged AS (
  SELECT *,
    CASE
      WHEN {_int('customer_id')} IS NULL THEN 'bad_id'
      WHEN first_name IS NULL OR last_name IS NULL THEN 'missing_name'
      WHEN regexp_matches(first_name, '[0-9]') OR regexp_matches(last_name, '[0-9]') THEN 'digit_in_name'
      WHEN address IS NULL AND pincode IS NULL THEN 'no_address_or_pincode'
      WHEN coalesce(regexp_matches(address, '{NUMERIC_TEXT}'), false) AND pincode IS NULL
        THEN 'numeric_address_no_pincode'
      WHEN {_int('token')} IS NULL THEN 'no_trailing_code'
    END AS reason
  FROM c1
)"""

CLEAN_CUSTOMERS_CTE = f"""{TAGGED_CUSTOMERS_CTE},
clean_customers AS (
  SELECT {_int('customer_id')} AS customer_id, first_name, last_name, addr2 AS address,
    {_int(_PINCODE_TEXT)} AS pincode,
    {_int(_PHONE_TEXT)} AS phone_number,
    coalesce({_iso_date('customer_joining_date')}, DATE '2021-01-01') AS customer_joining_date
  FROM tagged WHERE reason IS NULL
)"""

CLEAN_CUSTOMERS = f"WITH {CLEAN_CUSTOMERS_CTE}\nSELECT * FROM clean_customers"

CUSTOMER_REJECTS = f"""WITH {TAGGED_CUSTOMERS_CTE}
SELECT customer_id, first_name, last_name, address, pincode, phone_number, customer_joining_date, reason
FROM tagged WHERE reason IS NOT NULL"""

_STAGES = [
    "bad_id",
    "missing_name",
    "digit_in_name",
    "no_address_or_pincode",
    "numeric_address_no_pincode",
    "no_trailing_code",
]

CLEANING_ROW_COUNTS = (
    f"WITH {TAGGED_CUSTOMERS_CTE},\n"
    "stages AS (SELECT * FROM (VALUES "
    + ", ".join(
        f"('{s}', {i})" for i, s in enumerate(["input", *_STAGES, "kept"])
    )
    + """) AS v(stage, stage_order)),
ranked AS (
  SELECT CASE reason """
    + " ".join(f"WHEN '{s}' THEN {i + 1}" for i, s in enumerate(_STAGES))
    + """ END AS reason_order FROM tagged
)
SELECT stage, CAST(stage_order AS INTEGER) AS stage_order,
  CAST((SELECT count(*) FROM ranked WHERE reason_order IS NULL OR
        reason_order > CASE WHEN stage = 'kept' THEN 99 ELSE stage_order END) AS BIGINT) AS rows_after,
  CAST(CASE WHEN stage IN ('input', 'kept') THEN 0
       ELSE (SELECT count(*) FROM ranked WHERE reason_order = stage_order) END AS BIGINT) AS rows_dropped
FROM stages"""
)

_FIXED_PIN = r"CASE WHEN regexp_matches(regexp_replace(trim(pincode), '\.0*$', ''), '^[0-9]{6}$') THEN regexp_replace(trim(pincode), '\.0*$', '') END"
_FIXED_CODE = "CASE WHEN regexp_matches(regexp_split_to_array(address, '[, -]')[-1], '^[0-9]{6}$') THEN regexp_split_to_array(address, '[, -]')[-1] END"
_PHONE_DIGITS = r"regexp_replace(regexp_replace(trim(phone_number), '\.0$', ''), '[\s-]', '', 'g')"

CLEAN_CUSTOMERS_FIXED = f"""WITH f0 AS (
  SELECT *, {_FIXED_PIN} AS pin, {_FIXED_CODE} AS code, {_PHONE_DIGITS} AS p0 FROM dim_customer
),
f1 AS (
  SELECT *,
    CASE WHEN starts_with(p0, '+91') THEN substr(p0, 4)
         WHEN regexp_matches(p0, '^91[0-9]{{10}}$') THEN substr(p0, 3)
         WHEN regexp_matches(p0, '^0[0-9]{{10}}$') THEN substr(p0, 2)
         ELSE p0 END AS p1
  FROM f0
),
tagged AS (
  SELECT *,
    CASE
      WHEN {_int('customer_id')} IS NULL THEN 'bad_id'
      WHEN first_name IS NULL OR last_name IS NULL THEN 'missing_name'
      WHEN regexp_matches(first_name, '[0-9]') OR regexp_matches(last_name, '[0-9]') THEN 'digit_in_name'
      WHEN address IS NULL AND pincode IS NULL THEN 'no_address_or_pincode'
      WHEN coalesce(regexp_matches(address, '{NUMERIC_TEXT}'), false) AND pincode IS NULL
        THEN 'numeric_address_no_pincode'
      WHEN coalesce(pin, code) IS NULL THEN 'no_valid_pincode'
    END AS reason
  FROM f1
)
SELECT {_int('customer_id')} AS customer_id, first_name, last_name,
  CASE WHEN coalesce(regexp_matches(address, '{NUMERIC_TEXT}'), false) AND pin IS NOT NULL
       THEN 'sampleaddress1' ELSE address END AS address,
  coalesce(pin, code) AS pincode,
  CASE WHEN regexp_matches(p1, '^[0-9]{{10}}$') THEN p1 END AS phone_number,
  coalesce({_iso_date('customer_joining_date')}, DATE '2021-01-01') AS customer_joining_date
FROM tagged WHERE reason IS NULL"""

_WIDE_SELECT = """f.customer_id, f.store_id, f.product_name, f.sales_date, f.sales_person_id, f.price,
    f.quantity, f.total_cost, f.additional_column,
    c.first_name, c.last_name, c.address, c.pincode, c.phone_number, c.customer_joining_date,
    p.expiry_date, s.address AS store_address, s.store_manager_name,
    t.manager_id, t.is_manager, t.joining_date, t.first_name AS sales_person_first_name,
    t.last_name AS sales_person_last_name, t.address AS sales_person_address,
    t.pincode AS sales_person_pincode"""

WIDE_CTE = f"""{CLEAN_CUSTOMERS_CTE},
wide AS (
  SELECT {_WIDE_SELECT}
  FROM fact_sales f
  JOIN clean_customers c ON f.customer_id = c.customer_id
  JOIN dim_product p ON f.product_name = p.name
  JOIN dim_store s ON f.store_id = s.id
  JOIN dim_sales_team t ON f.sales_person_id = t.id
)"""

WIDE_FIXED_CTE = f"""{CLEAN_CUSTOMERS_CTE},
one_customer AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY first_name, last_name, address,
      pincode, phone_number, customer_joining_date) AS rn
    FROM clean_customers WHERE customer_id IS NOT NULL) WHERE rn = 1
),
one_product AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY updated_date DESC NULLS LAST,
      id DESC NULLS LAST) AS rn
    FROM dim_product WHERE name IS NOT NULL) WHERE rn = 1
),
one_store AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY address, store_manager_name) AS rn
    FROM dim_store WHERE id IS NOT NULL) WHERE rn = 1
),
wide_fixed AS (
  SELECT {_WIDE_SELECT}
  FROM fact_sales f
  JOIN one_customer c ON f.customer_id = c.customer_id
  JOIN one_product p ON f.product_name = p.name
  JOIN one_store s ON f.store_id = s.id
  JOIN dim_sales_team t ON f.sales_person_id = t.id
)"""

WIDE_SALES = f"WITH {WIDE_CTE}\nSELECT * FROM wide"

WIDE_SALES_FIXED = f"WITH {WIDE_FIXED_CTE}\nSELECT * FROM wide_fixed"

CUSTOMER_MART = f"""WITH {WIDE_CTE}
SELECT customer_id, first_name, last_name, address, pincode, phone_number, sales_date, total_cost FROM wide"""

SALES_TEAM_MART = f"""WITH {WIDE_CTE}
SELECT store_id, sales_person_id, sales_person_first_name, sales_person_last_name, store_manager_name,
  manager_id, is_manager, sales_person_address, sales_person_pincode, sales_date, total_cost,
  strftime(sales_date, '%Y-%m') AS sales_month
FROM wide"""

CUSTOMER_MONTHLY_PURCHASE = f"""WITH {WIDE_CTE}
SELECT DISTINCT customer_id, full_name, Month, Year, address, phone_number, Monthly_Purchase FROM (
  SELECT customer_id, concat_ws(' ', first_name, last_name) AS full_name,
    CAST(month(sales_date) AS INTEGER) AS Month, CAST(year(sales_date) AS INTEGER) AS Year,
    address, phone_number,
    CAST(sum(total_cost) OVER (PARTITION BY concat_ws(' ', first_name, last_name),
      year(sales_date), month(sales_date)) AS BIGINT) AS Monthly_Purchase
  FROM wide)"""

SPEND_BY_CALENDAR_MONTH = f"""WITH {WIDE_CTE}
SELECT concat_ws(' ', first_name, last_name) AS full_name, CAST(month(sales_date) AS INTEGER) AS month,
  CAST(sum(total_cost) AS BIGINT) AS spend
FROM wide GROUP BY 1, 2"""

CUSTOMER_MONTH_TOTAL = f"""WITH {WIDE_CTE}
SELECT customer_id, first_name, last_name, address, pincode, phone_number, sales_date, total_cost,
  concat_ws(' ', first_name, last_name) AS full_name,
  CAST(sum(total_cost) OVER (PARTITION BY concat_ws(' ', first_name, last_name),
    year(sales_date), month(sales_date)) AS BIGINT) AS month_total
FROM wide"""

_SELLER_RANKED = f"""{WIDE_CTE},
m AS (
  SELECT *, concat_ws(' ', sales_person_first_name, sales_person_last_name) AS full_name,
    strftime(sales_date, '%Y-%m') AS sales_month FROM wide
),
s AS (SELECT *, sum(total_cost) OVER (PARTITION BY full_name, sales_month) AS monthly_sales FROM m),
r AS (SELECT *, rank() OVER (PARTITION BY full_name ORDER BY monthly_sales DESC NULLS LAST) AS rnk FROM s)"""

_INCENTIVE_SELECT = """SELECT DISTINCT store_id, sales_person_id, sales_person_address, full_name, sales_month,
  CAST(monthly_sales AS BIGINT) AS monthly_sales,
  CAST(round(CAST(monthly_sales AS DECIMAL(22,2)) * 0.01, 2) AS DOUBLE) AS incentive
FROM r"""

SALES_INCENTIVE = f"WITH {_SELLER_RANKED}\n{_INCENTIVE_SELECT} WHERE rnk = 1"

MONTHLY_INCENTIVE = f"WITH {_SELLER_RANKED}\n{_INCENTIVE_SELECT}"

SELLER_MONTH_RANK = f"""WITH {_SELLER_RANKED}
SELECT store_id, sales_person_id, full_name, sales_month, total_cost,
  CAST(monthly_sales AS BIGINT) AS monthly_sales, CAST(rnk AS INTEGER) AS rnk FROM r"""

CUSTOMER_MONTHLY_PURCHASE_FIXED = f"""WITH {WIDE_FIXED_CTE}
SELECT customer_id, concat_ws(' ', first_name, last_name) AS full_name,
  CAST(month(sales_date) AS INTEGER) AS Month, CAST(year(sales_date) AS INTEGER) AS Year,
  address, phone_number, CAST(sum(CAST(total_cost AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS Monthly_Purchase
FROM wide_fixed GROUP BY customer_id, first_name, last_name, Month, Year, address, phone_number"""

TOP_CUSTOMERS_PER_MONTH = f"""WITH {WIDE_FIXED_CTE},
spend AS (
  SELECT CAST(year(sales_date) AS INTEGER) AS Year, CAST(month(sales_date) AS INTEGER) AS Month,
    customer_id, CAST(sum(CAST(total_cost AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS spend
  FROM wide_fixed GROUP BY 1, 2, 3
),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY Year, Month ORDER BY spend DESC) AS INTEGER) AS place
  FROM spend WHERE spend IS NOT NULL
)
SELECT Year, Month, customer_id, spend, place FROM ranked WHERE place <= 10"""

SALES_INCENTIVE_FIXED = f"""WITH {WIDE_FIXED_CTE},
per_month AS (
  SELECT sales_person_id, strftime(sales_date, '%Y-%m') AS sales_month,
    CAST(sum(CAST(total_cost AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS monthly_sales
  FROM wide_fixed GROUP BY 1, 2
),
best AS (SELECT *, max(monthly_sales) OVER (PARTITION BY sales_person_id) AS top FROM per_month)
SELECT b.sales_person_id, concat_ws(' ', t.first_name, t.last_name) AS full_name,
  t.address AS sales_person_address, b.sales_month, b.monthly_sales,
  CAST(round(b.monthly_sales * 0.01, 2) AS DECIMAL(18,2)) AS incentive
FROM best b JOIN dim_sales_team t ON b.sales_person_id = t.id
WHERE b.monthly_sales = b.top OR b.top IS NULL"""

# The corrected rules' tagging, shared by the fixed rejects and row counts.
_FIXED_TAGGED = CLEAN_CUSTOMERS_FIXED[len("WITH "):CLEAN_CUSTOMERS_FIXED.index("\nSELECT ")]

CUSTOMER_REJECTS_FIXED = f"""WITH {_FIXED_TAGGED}
SELECT customer_id, first_name, last_name, address, pincode, phone_number, customer_joining_date, reason
FROM tagged WHERE reason IS NOT NULL"""

_FIXED_STAGES = [
    "bad_id",
    "missing_name",
    "digit_in_name",
    "no_address_or_pincode",
    "numeric_address_no_pincode",
    "no_valid_pincode",
]

CLEANING_ROW_COUNTS_FIXED = (
    f"WITH {_FIXED_TAGGED},\n"
    "stages AS (SELECT * FROM (VALUES "
    + ", ".join(f"('{s}', {i})" for i, s in enumerate(["input", *_FIXED_STAGES, "kept"]))
    + """) AS v(stage, stage_order)),
ranked AS (
  SELECT CASE reason """
    + " ".join(f"WHEN '{s}' THEN {i + 1}" for i, s in enumerate(_FIXED_STAGES))
    + """ END AS reason_order FROM tagged
)
SELECT stage, CAST(stage_order AS INTEGER) AS stage_order,
  CAST((SELECT count(*) FROM ranked WHERE reason_order IS NULL OR
        reason_order > CASE WHEN stage = 'kept' THEN 99 ELSE stage_order END) AS BIGINT) AS rows_after,
  CAST(CASE WHEN stage IN ('input', 'kept') THEN 0
       ELSE (SELECT count(*) FROM ranked WHERE reason_order = stage_order) END AS BIGINT) AS rows_dropped
FROM stages"""
)

STORE_MONTHLY_SALES_FIXED = f"""WITH {WIDE_FIXED_CTE}
SELECT store_id, strftime(sales_date, '%Y-%m') AS sales_month, CAST(sum(total_cost) AS BIGINT) AS monthly_sales,
  count(*) AS sale_rows
FROM wide_fixed GROUP BY 1, 2"""

SELLER_MONTH_TOTAL = f"""WITH {_SELLER_RANKED}
SELECT store_id, sales_person_id, full_name, sales_month, total_cost,
  CAST(monthly_sales AS BIGINT) AS monthly_sales FROM r"""
