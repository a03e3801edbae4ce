"""Reference SQL (DuckDB dialect) for the score, target and histogram jobs.

Quantiles follow the same definition as the jobs: position p = (n - 1) * q over the sorted
values, (ceil(p) - p) * lower + (p - floor(p)) * upper between neighbours.
"""

from __future__ import annotations

from saleslake.plans.customers_sql import RFM_FEATURES_SQL

RFM_SCORES_SQL = f"""
WITH rfm AS ({RFM_FEATURES_SQL}),
r AS (SELECT * FROM rfm WHERE days_since_purchase IS NOT NULL),
m AS (SELECT max(days_since_purchase) AS d, max(purchase_count) AS p, max(total_spent) AS t FROM r),
s AS (
  SELECT customer_id, total_spent / CAST(purchase_count AS DOUBLE) AS avg_order_value,
         CASE WHEN m.d = 0 THEN CAST(1 AS DOUBLE)
              ELSE CAST(1 AS DOUBLE) - CAST(days_since_purchase AS DOUBLE) / CAST(m.d AS DOUBLE) END AS recency_score,
         CAST(purchase_count AS DOUBLE) / CAST(m.p AS DOUBLE) AS frequency_score,
         CASE WHEN m.t <> 0 THEN total_spent / m.t END AS monetary_score
  FROM r, m)
SELECT *, CAST(0.3 AS DOUBLE) * recency_score + CAST(0.3 AS DOUBLE) * frequency_score
          + CAST(0.4 AS DOUBLE) * monetary_score AS engagement_score
FROM s
"""


def quantile_sql(values: str, column: str, q: float) -> str:
    """SQL for one quantile (the job's definition) of ``column`` over the relation ``values``."""
    return f"""(SELECT CASE WHEN floor(pos) = ceil(pos) OR lo.v = hi.v THEN lo.v
             ELSE (ceil(pos) - pos) * lo.v + (pos - floor(pos)) * hi.v END
     FROM (SELECT CAST(count(*) - 1 AS DOUBLE) * CAST({q} AS DOUBLE) AS pos FROM {values}) p,
          (SELECT {column} AS v, row_number() OVER (ORDER BY {column}) - 1 AS r FROM {values}) lo,
          (SELECT {column} AS v, row_number() OVER (ORDER BY {column}) - 1 AS r FROM {values}) hi
     WHERE lo.r = floor(p.pos) AND hi.r = ceil(p.pos))"""


CLV_TARGET_BODY = f"""rfm AS ({RFM_FEATURES_SQL}),
t AS (SELECT customer_id, CAST(greatest(days_since_purchase, 1) AS INTEGER) AS days_active,
             total_spent / CAST(greatest(days_since_purchase, 1) AS DOUBLE) * CAST(365 AS DOUBLE) AS clv_uncapped
      FROM rfm WHERE days_since_purchase IS NOT NULL),
target AS (SELECT customer_id, days_active, clv_uncapped, {quantile_sql('t', 'clv_uncapped', 0.95)} AS clv_cap FROM t)"""

CLV_TARGET_SQL = f"""
WITH {CLV_TARGET_BODY}
SELECT customer_id, days_active, clv_uncapped, clv_cap, least(clv_uncapped, clv_cap) AS clv_12_months FROM target
"""

CLV_HISTOGRAM_SQL = f"""
WITH {CLV_TARGET_BODY},
v AS (SELECT least(clv_uncapped, clv_cap) AS x FROM target),
r AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / CAST(10 AS DOUBLE) AS w FROM v),
b AS (SELECT CASE WHEN r.hi = r.lo THEN 1 ELSE least(CAST(floor((x - r.lo) / r.w) AS INTEGER) + 1, 10) END AS bin
      FROM v, r),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11))
SELECT bins.bin, r.lo + CAST(bins.bin - 1 AS DOUBLE) * r.w AS lower, r.lo + CAST(bins.bin AS DOUBLE) * r.w AS upper,
       CAST((SELECT count(*) FROM b WHERE b.bin = bins.bin) AS BIGINT) AS customers
FROM bins, r
"""
