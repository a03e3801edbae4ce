"""Reference SQL (DuckDB dialect) for jobs over the stored tables."""

from __future__ import annotations

from saleslake.plans.sales_sql import ENRICHED_TRANSACTIONS_SQL, cents, dollars, pct2

COHORT_RETENTION_SQL = f"""
WITH sale AS (SELECT customer_id, date_trunc('month', transaction_date) AS month, {cents('total_amount')} AS c
              FROM ({ENRICHED_TRANSACTIONS_SQL}) WHERE transaction_date IS NOT NULL),
cohort AS (SELECT customer_id, min(month) AS cohort_month FROM sale GROUP BY 1),
size AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT CAST(cohort_month AS DATE) AS cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers, {dollars('sum(c)')} AS revenue,
       {pct2('count(DISTINCT customer_id)', 'cohort_size')} AS retention_pct
FROM sale JOIN cohort USING (customer_id) JOIN size USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""

MONTHLY_CONVERSION_SQL = f"""
WITH event AS (SELECT json_extract_string(payload, '$.user_id') AS user_id, json_extract_string(payload, '$.page') AS page,
                      date_trunc('month', try_strptime(json_extract_string(payload, '$.ts'), '%Y-%m-%dT%H:%M:%SZ')) AS month
               FROM clickstream WHERE json_valid(payload)),
buyer AS (SELECT DISTINCT customer_id, date_trunc('month', transaction_date) AS month FROM ({ENRICHED_TRANSACTIONS_SQL}))
SELECT CAST(e.month AS DATE) AS month, count(DISTINCT user_id) AS visitors,
       count(DISTINCT user_id) FILTER (page = 'product') AS product_viewers, count(DISTINCT user_id) FILTER (page = 'cart') AS cart_users,
       count(DISTINCT user_id) FILTER (page = 'checkout') AS checkout_users, count(DISTINCT b.customer_id) AS buyers,
       {pct2('count(DISTINCT b.customer_id)', 'count(DISTINCT user_id)')} AS conversion_pct
FROM event e LEFT JOIN buyer b ON b.customer_id = e.user_id AND b.month = e.month
WHERE user_id IS NOT NULL AND e.month IS NOT NULL GROUP BY e.month
"""

CUSTOMER_UPSERT_BATCHES_SQL = """
WITH version AS (SELECT *, strftime(ingested_at, '%Y-%m') AS month FROM customers),
state AS (SELECT m.month AS at, v.* FROM (SELECT DISTINCT month FROM version) m JOIN version v ON v.month <= m.month
          QUALIFY row_number() OVER (PARTITION BY m.month, customer_id ORDER BY ingested_at DESC, customer_tier DESC NULLS LAST,
                  email DESC NULLS LAST, name DESC NULLS LAST, country DESC NULLS LAST) = 1),
first AS (SELECT customer_id, min(month) AS month FROM version GROUP BY 1),
touched AS (SELECT v.month, v.customer_id, f.month = v.month AS inserted, s.customer_tier AS after,
                   (SELECT arg_max(struct_pack(t := p.customer_tier), p.at) FROM state p WHERE p.customer_id = v.customer_id AND p.at < v.month).t AS before
            FROM (SELECT DISTINCT month, customer_id FROM version) v JOIN first f USING (customer_id)
            JOIN state s ON s.at = v.month AND s.customer_id = v.customer_id)
SELECT t.month AS batch_month, (SELECT count(*) FROM version v WHERE v.month = t.month) AS versions_received,
       count(*) FILTER (inserted) AS customers_inserted, count(*) FILTER (NOT inserted) AS customers_updated,
       count(*) FILTER (NOT inserted AND before IS DISTINCT FROM after) AS tier_changes,
       (SELECT count(*) FROM state s WHERE s.at = t.month) AS dimension_rows
FROM touched t GROUP BY t.month
"""
