"""Reference SQL (DuckDB dialect) for the sales ETL and its reports.

Each constant states, over the raw ``purchases`` view, what the matching job in
:mod:`saleslake.plans.sales` returns; the tests run both and compare. Money is summed in whole
cents and rounded half-up with integer arithmetic, exactly as the Spark jobs do.
"""

from __future__ import annotations

from saleslake.plans import DEFAULT_AS_OF, DEFAULT_NOW
from saleslake.operators.enrich import timestamp_text


def cents(x: str) -> str:
    return f"CAST(round(({x}) * 100) AS BIGINT)"


def dollars(c: str) -> str:
    return f"(CAST(({c}) AS DOUBLE) / CAST(100 AS DOUBLE))"


def half_up(n: str, d: str) -> str:
    return f"(CASE WHEN ({d}) > 0 THEN sign({n}) * ((2 * abs({n}) + ({d})) // (2 * ({d}))) END)"


def pct2(part: str, whole: str) -> str:
    return dollars(half_up(f"({part}) * 10000", whole))


AS_OF = f"DATE '{DEFAULT_AS_OF.isoformat()}'"

ENRICHED_TRANSACTIONS_SQL = f"""
WITH cleaned AS (
  SELECT transaction_id, date, "timestamp", customer_id, product_id, quantity, unit_price,
         total_amount, region, payment_method, year, month, day,
         CASE WHEN regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T].*)?$')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS transaction_date
  FROM purchases
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND total_amount > 0 AND quantity > 0 AND unit_price > 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY
      transaction_date ASC NULLS FIRST, product_id ASC NULLS FIRST, total_amount ASC NULLS FIRST,
      quantity ASC NULLS FIRST, unit_price ASC NULLS FIRST, payment_method ASC NULLS FIRST,
      customer_id ASC NULLS FIRST, region ASC NULLS FIRST, year ASC NULLS FIRST,
      month ASC NULLS FIRST, day ASC NULLS FIRST, date ASC NULLS FIRST,
      "timestamp" ASC NULLS FIRST) AS rn
  FROM cleaned
), kept AS (
  SELECT *, CAST(round(quantity * unit_price * 100) AS BIGINT) AS calc_cents,
         {cents('total_amount')} AS total_cents
  FROM ranked WHERE rn = 1
)
SELECT transaction_id, date, "timestamp", customer_id, product_id, quantity, unit_price,
       total_amount, region, payment_method, year, month, day,
       '{timestamp_text(DEFAULT_NOW)}' AS processing_timestamp,
       '{DEFAULT_NOW.strftime('%Y-%m-%d')}' AS processing_date,
       transaction_date,
       dayname(transaction_date) AS day_of_week,
       coalesce(dayofweek(transaction_date) IN (0, 6), false) AS is_weekend,
       monthname(transaction_date) AS month_name,
       {dollars('calc_cents')} AS calculated_total,
       CASE WHEN total_cents = calc_cents THEN 'VALID' ELSE 'MISMATCH' END AS amount_validation,
       CASE WHEN total_amount < 50 THEN 'low' WHEN total_amount < 200 THEN 'medium'
            WHEN total_amount < 500 THEN 'high' ELSE 'premium' END AS revenue_category,
       CASE WHEN quantity <= 1 THEN 'single' WHEN quantity <= 3 THEN 'small'
            WHEN quantity <= 5 THEN 'medium' ELSE 'bulk' END AS order_size,
       {dollars('calc_cents - total_cents')} AS discount_amount,
       CASE WHEN calc_cents > 0 THEN {pct2('calc_cents - total_cents', 'calc_cents')}
            ELSE CAST(0 AS DOUBLE) END AS discount_percentage
FROM kept
"""


def _over_enriched(select: str) -> str:
    return f"WITH enriched AS ({ENRICHED_TRANSACTIONS_SQL})\n{select}"


SALES_QUALITY_METRICS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_records,
       CAST(count(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) AS null_transaction_ids,
       CAST(count(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) AS null_amounts,
       CAST(count(*) FILTER (WHERE total_amount < 0) AS BIGINT) AS negative_amounts,
       CAST(count(*) FILTER (WHERE quantity <= 0) AS BIGINT) AS zero_quantities
FROM purchases
"""

REJECTED_SALES_SQL = """
SELECT *, CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id'
               WHEN customer_id IS NULL THEN 'missing_customer_id'
               WHEN product_id IS NULL THEN 'missing_product_id'
               WHEN total_amount IS NULL OR total_amount <= 0 THEN 'bad_total_amount'
               WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
               WHEN unit_price IS NULL OR unit_price <= 0 THEN 'bad_unit_price' END AS reject_reason
FROM purchases
WHERE NOT (transaction_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
           AND coalesce(total_amount > 0, false) AND coalesce(quantity > 0, false)
           AND coalesce(unit_price > 0, false))
"""

DAILY_SUMMARY_SQL = _over_enriched(f"""
SELECT year, month, day, region,
       CAST(count(*) AS BIGINT) AS total_transactions,
       {dollars('sum(' + cents('total_amount') + ')')} AS total_revenue,
       {dollars('sum(' + cents('total_amount') + ')')} / CAST(count(*) AS DOUBLE) AS avg_transaction_value,
       min(total_amount) AS min_transaction, max(total_amount) AS max_transaction,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(count(DISTINCT product_id) AS BIGINT) AS unique_products,
       CAST(count(*) FILTER (WHERE is_weekend) AS BIGINT) AS weekend_transactions,
       CAST(count(*) FILTER (WHERE payment_method = 'credit_card') AS BIGINT) AS credit_card_count,
       CAST(count(*) FILTER (WHERE payment_method = 'paypal') AS BIGINT) AS paypal_count,
       CAST(count(*) FILTER (WHERE payment_method = 'debit_card') AS BIGINT) AS debit_card_count,
       {AS_OF} AS processing_date
FROM enriched GROUP BY year, month, day, region
""")


def _money_group(keys: str, count_alias: str, sum_alias: str, avg_alias: str, extra: str = "") -> str:
    c = f"sum({cents('total_amount')})"
    return f"""
SELECT {keys}, CAST(count(*) AS BIGINT) AS {count_alias}, {dollars(c)} AS {sum_alias},
       {dollars(half_up(c, 'count(*)'))} AS {avg_alias}{extra}
FROM enriched GROUP BY {keys}
"""


REVENUE_BY_REGION_PAYMENT_SQL = _over_enriched(_money_group(
    "region, payment_method", "transaction_count", "total_revenue", "avg_transaction_value",
    ", min(total_amount) AS min_transaction, max(total_amount) AS max_transaction"))

WEEKEND_VS_WEEKDAY_SQL = _over_enriched(f"""
SELECT CASE WHEN is_weekend THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       CAST(count(*) AS BIGINT) AS transactions,
       {dollars('sum(' + cents('total_amount') + ')')} AS revenue,
       {dollars(half_up('sum(' + cents('total_amount') + ')', 'count(*)'))} AS avg_value
FROM enriched GROUP BY is_weekend
""")

REVENUE_CATEGORY_DISTRIBUTION_SQL = _over_enriched(f"""
SELECT revenue_category, transaction_count, total_revenue, avg_transaction,
       {pct2('c', 'sum(c) OVER ()')} AS revenue_percentage
FROM (SELECT revenue_category, CAST(count(*) AS BIGINT) AS transaction_count,
             {dollars('sum(' + cents('total_amount') + ')')} AS total_revenue,
             {dollars(half_up('sum(' + cents('total_amount') + ')', 'count(*)'))} AS avg_transaction,
             sum({cents('total_amount')}) AS c
      FROM enriched GROUP BY revenue_category)
""")

ORDER_SIZE_ANALYSIS_SQL = _over_enriched(f"""
SELECT order_size, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       {dollars('sum(' + cents('total_amount') + ')')} AS total_revenue,
       {dollars(half_up('sum(quantity) * 100', 'count(*)'))} AS avg_quantity_per_order,
       {dollars(half_up('sum(' + cents('total_amount') + ')', 'count(*)'))} AS avg_revenue_per_order
FROM enriched GROUP BY order_size
""")

DISCOUNT_ANALYSIS_SQL = _over_enriched(f"""
SELECT CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(count(*) FILTER (WHERE discount_amount > 0) AS BIGINT) AS discounted_transactions,
       {pct2('count(*) FILTER (WHERE discount_amount > 0)', 'count(*)')} AS discount_rate_pct,
       {dollars(half_up('sum(' + cents('discount_amount') + ')', 'count(*)'))} AS avg_discount,
       {dollars(half_up('sum(' + cents('discount_percentage') + ')', 'count(*)'))} AS avg_discount_pct,
       {dollars('sum(' + cents('discount_amount') + ')')} AS total_discounts_given
FROM enriched
""")

TOP_CUSTOMERS_SQL = _over_enriched(f"""
SELECT customer_id, CAST(count(*) AS BIGINT) AS purchase_count,
       {dollars('sum(' + cents('total_amount') + ')')} AS total_spent,
       {dollars(half_up('sum(' + cents('total_amount') + ')', 'count(*)'))} AS avg_order_value,
       CAST(sum(quantity) AS BIGINT) AS total_items_purchased,
       max(day_of_week) AS last_purchase_day,
       dayname(max(transaction_date)) AS latest_purchase_day
FROM enriched GROUP BY customer_id
ORDER BY total_spent DESC, customer_id ASC LIMIT 5
""")

PRODUCT_PERFORMANCE_SQL = _over_enriched(f"""
SELECT product_id, CAST(count(*) AS BIGINT) AS times_sold, CAST(sum(quantity) AS BIGINT) AS total_units,
       {dollars('sum(' + cents('total_amount') + ')')} AS total_revenue,
       {dollars(half_up('sum(' + cents('unit_price') + ')', 'count(*)'))} AS avg_unit_price,
       {dollars(half_up('sum(' + cents('total_amount') + ')', 'count(*)'))} AS avg_transaction_value
FROM enriched GROUP BY product_id
""")

AMOUNT_VALIDATION_SUMMARY_SQL = _over_enriched(f"""
SELECT amount_validation, transaction_count, {pct2('transaction_count', 'sum(transaction_count) OVER ()')} AS percentage
FROM (SELECT amount_validation, CAST(count(*) AS BIGINT) AS transaction_count FROM enriched GROUP BY amount_validation)
""")

DAY_OF_WEEK_PATTERN_SQL = _over_enriched(_money_group(
    "day_of_week", "transactions", "revenue", "avg_transaction_value",
    ", CAST(sum(quantity) AS BIGINT) AS total_units_sold"))

PAYMENT_PREFERENCE_BY_REGION_SQL = _over_enriched(f"""
SELECT region, payment_method, usage_count,
       {pct2('usage_count', 'sum(usage_count) OVER (PARTITION BY region)')} AS pct_in_region
FROM (SELECT region, payment_method, CAST(count(*) AS BIGINT) AS usage_count
      FROM enriched GROUP BY region, payment_method)
""")

ETL_RUN_SUMMARY_SQL = f"""
WITH enriched AS ({ENRICHED_TRANSACTIONS_SQL}),
counts AS (
  SELECT count(*) AS input_records,
         count(*) FILTER (WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL
             AND product_id IS NOT NULL AND total_amount > 0 AND quantity > 0
             AND unit_price > 0) AS accepted_records
  FROM purchases)
SELECT CAST(input_records AS BIGINT) AS input_records,
       CAST(accepted_records AS BIGINT) AS accepted_records,
       CAST(input_records - accepted_records AS BIGINT) AS rejected_records,
       {pct2('accepted_records', 'input_records')} AS accepted_pct,
       {pct2('input_records - accepted_records', 'input_records')} AS rejected_pct,
       CAST(accepted_records - (SELECT count(*) FROM enriched) AS BIGINT) AS duplicates_removed,
       CAST((SELECT count(*) FROM enriched) AS BIGINT) AS output_records,
       CAST((SELECT count(*) FROM (SELECT DISTINCT year, month, day, region FROM enriched)) AS BIGINT) AS summary_rows
FROM counts
"""

BASIC_SALES_ETL_SQL = f"""
SELECT *, date AS date_str,
       CAST({DEFAULT_AS_OF.year} AS INTEGER) AS processing_year,
       CAST({DEFAULT_AS_OF.month} AS INTEGER) AS processing_month,
       CAST({DEFAULT_AS_OF.day} AS INTEGER) AS processing_day,
       '{DEFAULT_AS_OF.isoformat()}' AS processed_date,
       'raw_sales_parquet' AS data_source,
       CASE WHEN total_amount < 100 THEN 'low' WHEN total_amount < 500 THEN 'medium' ELSE 'high' END AS revenue_category,
       CASE WHEN quantity IS NULL OR quantity = 0 THEN NULL
            ELSE total_amount / CAST(quantity AS DOUBLE) END AS avg_unit_price
FROM purchases
WHERE transaction_id IS NOT NULL AND total_amount > 0
"""
