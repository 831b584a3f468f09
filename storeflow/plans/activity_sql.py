"""DuckDB SQL stating what the queries in :mod:`storeflow.plans.activity` return."""

PREVIOUS_OTHER_EVENT = """
SELECT e.event_id, e.ts, e.user_id, e.event_type, p.event_id AS previous_id, p.ts AS previous_ts, p.event_type AS previous_type
FROM events e LEFT JOIN LATERAL (
  SELECT event_id, ts, event_type FROM events o
  WHERE o.user_id = e.user_id AND o.event_type <> e.event_type AND o.ts < e.ts
  ORDER BY o.ts DESC, o.event_id DESC, o.event_type DESC LIMIT 1
) p ON TRUE"""

OVERLAPPING_ORDERS = """
WITH periods AS (
  SELECT o_orderkey AS k, o_custkey AS c, o_orderdate AS a, max(l_shipdate) AS b
  FROM orders JOIN lineitem ON l_orderkey = o_orderkey
  WHERE o_custkey IS NOT NULL GROUP BY ALL HAVING max(l_shipdate) >= o_orderdate
)
SELECT x.c AS customer_key, x.k AS first_order, y.k AS second_order, greatest(x.a, y.a) AS overlap_start, least(x.b, y.b) AS overlap_end
FROM periods x JOIN periods y ON x.c = y.c AND x.k < y.k AND x.a <= y.b AND y.a <= x.b"""

MANAGER_TEAM_SALES = """
WITH RECURSIVE links AS (
  SELECT t.id AS below, m.id AS above FROM dim_sales_team t JOIN dim_sales_team m ON t.manager_id = m.id
),
reach AS (
  SELECT below, above FROM links UNION SELECT r.below, l.above FROM reach r JOIN links l ON l.below = r.above
),
own AS (
  SELECT t.id, t.first_name || ' ' || t.last_name AS full_name, coalesce(s.total, 0)::BIGINT AS own_sales
  FROM dim_sales_team t LEFT JOIN (
    SELECT sales_person_id, sum(total_cost) AS total FROM fact_sales GROUP BY 1
  ) s ON s.sales_person_id = t.id
)
SELECT o.id, o.full_name, count(b.id) AS team_size, o.own_sales, coalesce(sum(b.own_sales), 0)::BIGINT AS team_sales
FROM own o LEFT JOIN reach r ON r.above = o.id AND r.below <> o.id LEFT JOIN own b ON b.id = r.below
GROUP BY o.id, o.full_name, o.own_sales"""

USER_MOVING_AVERAGE = """
SELECT event_id, ts, user_id, value,
  CASE WHEN user_id IS NULL OR ts IS NULL THEN 0 ELSE count(value) OVER past END AS readings,
  CASE WHEN user_id IS NOT NULL AND ts IS NOT NULL THEN avg(value) OVER past END AS moving_average
FROM events
WINDOW past AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND CURRENT ROW)"""

_RUNS = """
WITH seen AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (
  SELECT user_id, ts, (ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL {gap})::INTEGER AS apart FROM seen
),
runs AS (
  SELECT user_id, ts, sum(coalesce(apart, 0)) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM marked
),
found AS (SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events FROM runs GROUP BY user_id, run)"""

USER_SESSIONS = _RUNS.format(gap="6 HOURS") + "\nSELECT * FROM found"

SILENT_USERS = _RUNS.format(gap="48 HOURS") + """
SELECT * FROM (
  SELECT user_id, session_end AS silent_since, session_end + INTERVAL 48 HOURS AS alert_at,
    lead(session_start) OVER (PARTITION BY user_id ORDER BY session_start) AS returned_at
  FROM found
) WHERE returned_at IS NOT NULL OR alert_at < (SELECT max(ts) FROM seen)"""

CLICKS_AND_PURCHASES = """
WITH seen AS (SELECT DISTINCT * FROM events),
clicks AS (SELECT * FROM seen WHERE event_type = 'click'),
purchases AS (SELECT * FROM seen WHERE event_type = 'purchase')
SELECT coalesce(c.user_id, p.user_id) AS user_id, c.event_id AS click_id, c.ts AS click_ts,
  p.event_id AS purchase_id, p.ts AS purchase_ts, p.value AS purchase_value
FROM clicks c FULL JOIN purchases p ON c.user_id = p.user_id AND p.ts >= c.ts AND p.ts <= c.ts + INTERVAL 24 HOURS"""
