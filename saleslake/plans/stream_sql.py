"""Reference SQL (DuckDB dialect) for the streaming, refresh and profiling jobs."""

from __future__ import annotations

from saleslake.plans.customers_sql import RFM_FEATURES_SQL
from saleslake.plans.sales_sql import DAILY_SUMMARY_SQL, ENRICHED_TRANSACTIONS_SQL

INGESTION_METRICS_SQL = """
SELECT CAST(to_timestamp(floor(epoch(started_at) / 300) * 300) AS TIMESTAMP) AS window_start,
       CAST(to_timestamp(floor(epoch(started_at) / 300) * 300 + 300) AS TIMESTAMP) AS window_end,
       CAST(count(*) AS BIGINT) AS runs,
       CAST(coalesce(sum(record_count), 0) AS BIGINT) AS records_ingested,
       CAST(count(*) FILTER (WHERE status = 'Failed') AS BIGINT) AS errors,
       avg(duration_ms) AS avg_duration_ms,
       CAST(count(*) FILTER (WHERE status = 'Failed') AS DOUBLE) / CAST(count(*) AS DOUBLE) AS error_rate,
       CAST(count(*) FILTER (WHERE status = 'Failed') AS DOUBLE) / CAST(count(*) AS DOUBLE) > 0.05 AS alert
FROM ingest_runs GROUP BY 1, 2
"""

REFRESH_DAILY_SUMMARY_SQL = f"""
SELECT year, month, day, region, total_transactions, total_revenue, unique_customers, unique_products
FROM ({DAILY_SUMMARY_SQL})
"""

RAW_TO_CURATED_REFRESH_SQL = f"""
SELECT year, month, day, region, total_transactions, total_revenue, unique_customers, weekend_transactions
FROM ({DAILY_SUMMARY_SQL})
"""

_PURCHASE_COLUMNS = [("transaction_id", "string"), ("date", "string"), ("timestamp", "string"),
                     ("customer_id", "string"), ("product_id", "string"), ("quantity", "bigint"),
                     ("unit_price", "double"), ("total_amount", "double"), ("region", "string"),
                     ("payment_method", "string"), ("year", "string"), ("month", "string"),
                     ("day", "string")]

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, '{t}' AS data_type,
       CAST(count(*) FILTER (WHERE "{c}" IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) AS BIGINT) AS row_count FROM purchases""" for c, t in _PURCHASE_COLUMNS)

CLV_TRAIN_TEST_SPLIT_SQL = f"""
WITH rfm AS ({RFM_FEATURES_SQL})
SELECT customer_id, CAST(bucket AS INTEGER) AS bucket, CASE WHEN bucket < 20 THEN 'test' ELSE 'train' END AS split
FROM (SELECT customer_id, CAST(('0x' || substr(md5('42:' || customer_id), 1, 8)) AS UBIGINT) % 100 AS bucket
      FROM rfm WHERE days_since_purchase IS NOT NULL)
"""

LATE_CLICK_POLICY_SQL = """
WITH event AS (SELECT received_at, json_extract_string(payload, '$.user_id') AS user_id, json_extract_string(payload, '$.page') AS page,
                      try_strptime(json_extract_string(payload, '$.ts'), '%Y-%m-%dT%H:%M:%SZ') AS ts
               FROM clickstream WHERE json_valid(payload)),
judged AS (SELECT *, time_bucket(INTERVAL 10 SECOND, ts) AS window_start,
                  max(ts) OVER (ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS latest
           FROM event WHERE ts IS NOT NULL),
checkout AS (SELECT *, coalesce(window_start + INTERVAL 70 SECOND < latest, false) AS late FROM judged WHERE page = 'checkout')
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, user_id,
       count(*) FILTER (NOT late) AS checkout_count, count(*) FILTER (late) AS late_count
FROM checkout GROUP BY window_start, user_id
"""

DEDUPLICATE_SALES_STREAM_SQL = f"""
SELECT transaction_id, transaction_date, customer_id, product_id, total_amount, region, copies
FROM ({ENRICHED_TRANSACTIONS_SQL})
JOIN (SELECT transaction_id, count(*) AS copies FROM purchases
      WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND total_amount > 0 AND quantity > 0 AND unit_price > 0
      GROUP BY transaction_id) USING (transaction_id)
"""
