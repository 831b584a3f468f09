"""Reference SQL for the audit and statistics queries, in DuckDB's dialect.

Each constant states what the Spark query of the same name in
``storeflow.plans.audits`` returns, over the stored tables registered as
views under their table names.
"""

from __future__ import annotations

from storeflow.plans.retail_sql import CLEAN_CUSTOMERS_CTE

DUPLICATE_KEYS = f"""WITH {CLEAN_CUSTOMERS_CTE}
SELECT 'dim_product' AS table_name, name AS key_value, count(*) AS occurrences
  FROM dim_product WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 2
UNION ALL
SELECT 'dim_store', CAST(id AS VARCHAR), count(*) FROM dim_store WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'dim_sales_team', CAST(id AS VARCHAR), count(*) FROM dim_sales_team WHERE id IS NOT NULL
  GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'dim_customer', CAST(customer_id AS VARCHAR), count(*) FROM clean_customers
  WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2"""

ORPHAN_SALES = f"""WITH {CLEAN_CUSTOMERS_CTE},
flags AS (
  SELECT f.*,
    f.customer_id IS NULL OR f.customer_id NOT IN (SELECT customer_id FROM clean_customers
      WHERE customer_id IS NOT NULL) AS missing_customer,
    f.product_name IS NULL OR f.product_name NOT IN (SELECT name FROM dim_product
      WHERE name IS NOT NULL) AS missing_product,
    f.store_id IS NULL OR f.store_id NOT IN (SELECT id FROM dim_store WHERE id IS NOT NULL) AS missing_store,
    f.sales_person_id IS NULL OR f.sales_person_id NOT IN (SELECT id FROM dim_sales_team
      WHERE id IS NOT NULL) AS missing_seller
  FROM fact_sales f
)
SELECT * FROM flags WHERE missing_customer OR missing_product OR missing_store OR missing_seller"""

DISTINCT_ROWS = "SELECT DISTINCT * FROM fact_sales"

DISTINCT_VALUES = """SELECT 'dim_sales_team' AS table_name, 'is_manager' AS column_name, is_manager AS value,
  count(*) AS rows FROM dim_sales_team GROUP BY is_manager
UNION ALL
SELECT 'fact_sales', 'product_name', product_name, count(*) FROM fact_sales GROUP BY product_name"""

DESCRIBE_SCHEMA = """SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
  CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
    WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp'
    ELSE lower(data_type) END AS data_type,
  is_nullable = 'YES' AS nullable
FROM information_schema.columns
WHERE table_name IN ('fact_sales', 'dim_product', 'dim_store', 'dim_sales_team', 'dim_customer')"""

STORE_MONTHLY_SALES = """SELECT store_id, strftime(sales_date, '%Y-%m') AS sales_month,
  CAST(sum(total_cost) AS BIGINT) AS monthly_sales, count(*) AS sale_rows
FROM fact_sales GROUP BY 1, 2"""

STORE_MONTHS = "SELECT DISTINCT store_id, strftime(sales_date, '%Y-%m') AS sales_month FROM fact_sales"

SORT_DESC = f"""SELECT row_number() OVER (ORDER BY monthly_sales DESC NULLS LAST, store_id NULLS FIRST,
    sales_month NULLS FIRST) AS ord, store_id, sales_month, monthly_sales
FROM ({STORE_MONTHLY_SALES})"""

PREVIEW_ROWS = """SELECT received_at, sales_date, customer_id, store_id, product_name, total_cost
FROM fact_sales
ORDER BY received_at NULLS FIRST, sales_date NULLS FIRST, customer_id NULLS FIRST,
  product_name NULLS FIRST, total_cost NULLS FIRST, additional_column NULLS FIRST
LIMIT 20"""

LATE_SALES_AUDIT = """SELECT store_id, strftime(received_at, '%Y-%m') AS arrival_month, count(*) AS arrived,
  count(*) FILTER (WHERE received_at > CAST(sales_date AS TIMESTAMP) + INTERVAL 30 DAY) AS late,
  CAST(max(date_diff('day', sales_date, CAST(received_at AS DATE))) AS INTEGER) AS max_delay_days
FROM fact_sales GROUP BY 1, 2"""

SALES_AFTER_EXPIRY = """WITH one_product AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY updated_date DESC NULLS LAST,
      id DESC NULLS LAST) AS rn
    FROM dim_product WHERE name IS NOT NULL) WHERE rn = 1
)
SELECT f.store_id, f.product_name, f.sales_date, p.expiry_date, f.total_cost
FROM fact_sales f JOIN one_product p ON f.product_name = p.name
WHERE p.expiry_date IS NOT NULL AND f.sales_date >= p.expiry_date"""

SALES_TEAM_HIERARCHY = """WITH RECURSIVE e AS (
  SELECT t.id,
    CASE WHEN t.manager_id = floor(t.manager_id)
          AND EXISTS (SELECT 1 FROM dim_sales_team u WHERE u.id = t.manager_id)
         THEN CAST(t.manager_id AS BIGINT) END AS nxt
  FROM dim_sales_team t WHERE t.id IS NOT NULL
),
walk(id, cur, depth, path, cyc, done) AS (
  SELECT id, id, 0, [id], false, false FROM e
  UNION ALL
  SELECT w.id,
    CASE WHEN e.nxt IS NULL OR list_contains(w.path, e.nxt) THEN w.cur ELSE e.nxt END,
    CASE WHEN e.nxt IS NULL OR list_contains(w.path, e.nxt) THEN w.depth ELSE w.depth + 1 END,
    CASE WHEN e.nxt IS NULL OR list_contains(w.path, e.nxt) THEN w.path ELSE list_append(w.path, e.nxt) END,
    e.nxt IS NOT NULL AND list_contains(w.path, e.nxt),
    e.nxt IS NULL OR list_contains(w.path, e.nxt)
  FROM walk w JOIN e ON e.id = w.cur WHERE NOT w.done
)
SELECT id, cur AS top_id, CAST(depth AS INTEGER) AS depth, cyc AS cycle FROM walk WHERE done"""

_SALES_COLUMNS = "customer_id, store_id, product_name, sales_date, sales_person_id, price, quantity, total_cost, additional_column, received_at"

SALES_RECONCILIATION = f"""WITH {CLEAN_CUSTOMERS_CTE},
counted AS (
  SELECT year(sales_date)::INTEGER AS Year, month(sales_date)::INTEGER AS Month, coalesce(total_cost, 0)::BIGINT AS cost,
    (SELECT count(*) FROM clean_customers c WHERE c.customer_id = f.customer_id)
      * (SELECT count(*) FROM dim_product p WHERE p.name = f.product_name)
      * (SELECT count(*) FROM dim_store s WHERE s.id = f.store_id)
      * (SELECT count(*) FROM dim_sales_team t WHERE t.id = f.sales_person_id) AS copies,
    row_number() OVER (PARTITION BY {_SALES_COLUMNS}) AS nth
  FROM fact_sales f
)
SELECT Year, Month, sum(cost)::BIGINT AS sales_cost, coalesce(sum(cost) FILTER (copies = 0), 0)::BIGINT AS lost_cost,
  coalesce(sum(cost * (copies - 1)) FILTER (copies > 0), 0)::BIGINT AS multiplied_cost, sum(cost * copies)::BIGINT AS report_cost,
  coalesce(sum(cost) FILTER (nth > 1), 0)::BIGINT AS resent_cost
FROM counted GROUP BY 1, 2"""

CUSTOMER_RETENTION = """WITH firsts AS (
  SELECT customer_id, date_trunc('month', min(sales_date)) AS cohort FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY 1
),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, datediff('month', cohort, sales_date)::INTEGER AS months_since,
  count(DISTINCT customer_id) AS active_customers, any_value(cohort_size) AS cohort_size
FROM fact_sales JOIN firsts USING (customer_id) JOIN sizes USING (cohort) GROUP BY 1, 2"""

#: With exact numbers of customers, which the cube estimates.
SALES_CUBE = """WITH sales AS (SELECT *, strftime(sales_date, '%Y-%m') AS sales_month FROM fact_sales)
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(store_id) = 0 THEN 'store_id' END, CASE WHEN grouping(product_name) = 0
    THEN 'product_name' END, CASE WHEN grouping(sales_month) = 0 THEN 'sales_month' END), ''), 'all') AS level,
  store_id, product_name, sales_month, sum(total_cost)::BIGINT AS total_sales, count(*) AS sale_rows, count(DISTINCT customer_id) AS customers
FROM sales GROUP BY CUBE (store_id, product_name, sales_month)"""
