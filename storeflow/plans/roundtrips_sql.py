"""Reference SQL for the sink round trips, in DuckDB's dialect: what reading back must give."""

from __future__ import annotations

from storeflow.plans.catalog_sql import CLEANED_CATALOG
from storeflow.plans.retail_sql import SALES_TEAM_MART

CSV_WRITE = "SELECT * FROM fact_sales"

CSV_INFER = "SELECT * FROM fact_sales"

PARQUET_DECLARED = "SELECT pincode, id, is_manager, manager_id FROM dim_sales_team"

PARQUET_PARTITIONED = SALES_TEAM_MART

TSV_SINGLE_FILE = "SELECT " + ", ".join(
    f'NULLIF(CAST("{c}" AS VARCHAR), \'\') AS "{c}"'
    for c in [
        "show_id", "type", "title", "director", "cast", "country", "date_added",
        "release_year", "rating", "duration", "listed_in", "description",
    ]
) + f" FROM ({CLEANED_CATALOG})"

OBJECT_STORE_READ = "SELECT * FROM dim_product"

JDBC_WRITE = "SELECT * FROM dim_store UNION ALL SELECT * FROM dim_store"

JDBC_READ = "SELECT * FROM fact_sales"

PARQUET_SCAN = "SELECT * FROM fact_sales"

PARQUET_WRITE = "SELECT * FROM fact_sales"
