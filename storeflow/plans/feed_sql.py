"""Reference SQL for the product-delivery queries, in DuckDB's dialect.

Bodies are parsed with DuckDB's JSON functions: ``json_valid`` tells a body
that is JSON from one that is not, and a declared structure gives the
products list.
"""

from __future__ import annotations

_PARSED = """parsed AS (
  SELECT feed_id, received_at,
    from_json(body, '{"products": [{"id": "BIGINT", "name": "VARCHAR",
      "features": {"RAM": "VARCHAR", "storage": "VARCHAR"}, "tags": ["VARCHAR"]}]}') AS j
  FROM product_feed WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
items AS (
  SELECT feed_id, received_at, unnest(j.products) AS p FROM parsed
)"""

PRODUCT_FEED_INGEST = f"""WITH {_PARSED}
SELECT feed_id, received_at, p.id AS product_id, p.name AS name, p.features.RAM AS ram,
  p.features.storage AS storage, p.tags AS tags
FROM items"""

ARRAY_FIELD = f"""WITH {_PARSED}
SELECT feed_id, list_transform(j.products, lambda x: x.name) AS product_names FROM parsed"""

NESTED_FILTER = f"""WITH {_PARSED}
SELECT feed_id, p.id AS product_id, p.name AS name, p.features.storage AS storage
FROM items WHERE p.features.RAM = '8GB'"""
