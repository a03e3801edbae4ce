"""Reference SQL (DuckDB dialect) for the landing, catalog, normalisation and graph jobs."""

from __future__ import annotations

from saleslake.plans.customers_sql import CURRENT_CUSTOMERS_SQL
from saleslake.plans.sales_sql import ENRICHED_TRANSACTIONS_SQL, cents, dollars

LAND_SALES_BATCHES_SQL = """
SELECT 'sales' AS source, year, month, day, 'json' AS format, CAST(count(*) AS BIGINT) AS record_count,
       CASE WHEN count(*) > 0 THEN 'Success' ELSE 'Failed' END AS status
FROM purchases GROUP BY year, month, day
"""

REGISTER_LAKE_TABLES_SQL = """
SELECT 'sales' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT (year, month, day)) AS BIGINT) AS partition_count, CAST(13 AS INTEGER) AS column_count
FROM purchases
UNION ALL
SELECT 'customers', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT), CAST(8 AS INTEGER) FROM customers
UNION ALL
SELECT 'products', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT), CAST(6 AS INTEGER) FROM products
"""

NORMALIZE_COLUMN_TYPES_SQL = """
SELECT customer_id, name, email, country, strftime(signup_date, '%Y-%m-%d') AS signup_date, customer_tier,
       strftime(CAST(created_at AS TIMESTAMP), '%Y-%m-%d') AS created_at,
       strftime(CAST(ingested_at AS TIMESTAMP), '%Y-%m-%d') AS ingested_at
FROM customers
"""

_GRAPH = f"""current_customers AS ({CURRENT_CUSTOMERS_SQL}),
edges AS (
  SELECT referrer_id AS src, referred_id AS dst, min(referral_date) AS referral_date
  FROM referrals WHERE referrer_id IS NOT NULL AND referred_id IS NOT NULL
  GROUP BY referrer_id, referred_id),
vertices AS (
  SELECT customer_id FROM current_customers
  UNION SELECT src FROM edges UNION SELECT dst FROM edges)"""

REFERRAL_GRAPH_SQL = f"""
WITH {_GRAPH}
SELECT v.customer_id, c.signup_date,
       CAST((SELECT count(*) FROM edges e WHERE e.src = v.customer_id) AS BIGINT) AS out_degree,
       CAST((SELECT count(*) FROM edges e WHERE e.dst = v.customer_id) AS BIGINT) AS in_degree
FROM vertices v LEFT JOIN current_customers c ON v.customer_id = c.customer_id
"""


def _label_propagation_sql(iterations: int) -> str:
    steps = ["l0 AS (SELECT customer_id, customer_id AS community FROM vertices)"]
    for i in range(1, iterations + 1):
        steps.append(f"""v{i} AS (
  SELECT n.dst AS customer_id, l.community, count(*) AS n
  FROM nbrs n JOIN l{i - 1} l ON n.src = l.customer_id GROUP BY n.dst, l.community),
w{i} AS (
  SELECT customer_id, community FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, community ASC) AS rn FROM v{i})
  WHERE rn = 1),
l{i} AS (
  SELECT l.customer_id, coalesce(w.community, l.community) AS community
  FROM l{i - 1} l LEFT JOIN w{i} w ON l.customer_id = w.customer_id)""")
    return f"""
WITH {_GRAPH},
nbrs AS (
  SELECT src, dst FROM edges WHERE src <> dst
  UNION ALL SELECT dst AS src, src AS dst FROM edges WHERE src <> dst),
{','.join(steps)}
SELECT customer_id, community FROM l{iterations}
"""


REFERRAL_COMMUNITIES_SQL = _label_propagation_sql(5)

REFERRAL_REVENUE_SQL = f"""
WITH RECURSIVE credit AS (
  SELECT referred_id, referrer_id, referral_date FROM referrals WHERE referral_date IS NOT NULL AND referrer_id != referred_id
  QUALIFY row_number() OVER (PARTITION BY referred_id ORDER BY referral_date, referrer_id) = 1),
own AS (SELECT referrer_id, referred_id, coalesce(sum({cents('total_amount')}), 0) AS cents
        FROM credit LEFT JOIN ({ENRICHED_TRANSACTIONS_SQL}) ON customer_id = referred_id AND transaction_date >= CAST(referral_date AS DATE)
        GROUP BY ALL),
reached AS (SELECT referrer_id, referred_id FROM credit
            UNION SELECT r.referrer_id, c.referred_id FROM reached r JOIN credit c ON c.referrer_id = r.referred_id)
SELECT referrer_id, direct_customers, direct_revenue, network_customers, network_revenue
FROM (SELECT referrer_id, count(*) AS direct_customers, {dollars('sum(cents)')} AS direct_revenue FROM own GROUP BY 1)
JOIN (SELECT r.referrer_id, count(*) AS network_customers, {dollars('sum(cents)')} AS network_revenue
      FROM reached r JOIN own o USING (referred_id) WHERE r.referrer_id != referred_id GROUP BY 1) USING (referrer_id)
"""
