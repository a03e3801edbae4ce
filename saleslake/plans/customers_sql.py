"""Reference SQL (DuckDB dialect) for the customer, dashboard, filter and time-series jobs."""

from __future__ import annotations

from saleslake.plans.customers import DEFAULT_PARTITION, DEFAULT_RANGE
from saleslake.plans.sales_sql import AS_OF, ENRICHED_TRANSACTIONS_SQL, cents, dollars, half_up, pct2

CURRENT_CUSTOMERS_SQL = """
SELECT customer_id, name, email, country, signup_date, customer_tier,
       CAST(created_at AS TIMESTAMP) AS created_at, CAST(ingested_at AS TIMESTAMP) AS ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
        ingested_at DESC NULLS LAST, customer_tier DESC NULLS LAST, email DESC NULLS LAST,
        name DESC NULLS LAST, country DESC NULLS LAST, signup_date DESC NULLS LAST,
        created_at DESC NULLS LAST) AS rn
      FROM customers)
WHERE rn = 1
"""


def _with(select: str) -> str:
    return (f"WITH enriched AS ({ENRICHED_TRANSACTIONS_SQL}),\n"
            f"current_customers AS ({CURRENT_CUSTOMERS_SQL})\n{select}")


SUM_CENTS = f"sum({cents('total_amount')})"

CUSTOMER_REGION_FEATURES_SQL = _with(f"""
SELECT customer_id, region, {dollars('s1')} AS lifetime_value, n AS purchase_frequency,
       avg_basket_size,
       CASE WHEN n > 1 THEN sqrt(CAST(n * s2 - s1 * s1 AS DOUBLE) / CAST(n * (n - 1) AS DOUBLE)) / CAST(100 AS DOUBLE) END
         AS spend_volatility
FROM (SELECT customer_id, region, CAST({SUM_CENTS} AS HUGEINT) AS s1,
             CAST(sum(CAST({cents('total_amount')} AS HUGEINT) * {cents('total_amount')}) AS HUGEINT) AS s2,
             CAST(count(*) AS BIGINT) AS n, avg(quantity) AS avg_basket_size
      FROM enriched GROUP BY customer_id, region) a
WHERE customer_id IN (SELECT customer_id FROM current_customers)
""")

CUSTOMER_PROFILE_SQL = _with(f"""
SELECT a.customer_id, {dollars('c')} AS total_spent, num_purchases, avg_basket_size,
       last_purchase_date, name, email, country, customer_tier,
       CAST(date_diff('day', last_purchase_date, {AS_OF}) AS INTEGER) AS days_since_purchase
FROM (SELECT customer_id, {SUM_CENTS} AS c, CAST(count(*) AS BIGINT) AS num_purchases,
             avg(quantity) AS avg_basket_size, max(transaction_date) AS last_purchase_date
      FROM enriched GROUP BY customer_id) a
JOIN current_customers cc ON a.customer_id = cc.customer_id
""")

SALES_WITH_DIMENSIONS_SQL = _with("""
SELECT e.transaction_id, e.customer_id, e.product_id, e.quantity, e.total_amount, e.region,
       e.transaction_date, c.name AS customer_name, c.country, c.customer_tier,
       p.name AS product_name, p.category, p.manufacturer
FROM enriched e
LEFT JOIN current_customers c ON e.customer_id = c.customer_id
LEFT JOIN products p ON e.product_id = p.product_id
""")

RFM_FEATURES_SQL = _with(f"""
, base AS (
  SELECT customer_id, {SUM_CENTS} AS c, CAST(count(*) AS BIGINT) AS purchase_count,
         avg(quantity) AS avg_basket_size, max(transaction_date) AS last_purchase_date
  FROM enriched GROUP BY customer_id),
region_mode AS (
  SELECT customer_id, region AS primary_region FROM (
    SELECT customer_id, region, row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, region ASC) rn
    FROM enriched WHERE region IS NOT NULL GROUP BY customer_id, region) WHERE rn = 1),
pay_mode AS (
  SELECT customer_id, payment_method AS preferred_payment FROM (
    SELECT customer_id, payment_method, row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, payment_method ASC) rn
    FROM enriched WHERE payment_method IS NOT NULL GROUP BY customer_id, payment_method) WHERE rn = 1)
SELECT b.customer_id, {dollars('c')} AS total_spent, purchase_count, avg_basket_size,
       {dollars('c')} / CAST(purchase_count AS DOUBLE) AS avg_transaction_value,
       last_purchase_date, primary_region, preferred_payment,
       CAST(date_diff('day', last_purchase_date, {AS_OF}) AS INTEGER) AS days_since_purchase,
       CAST(date_diff('day', last_purchase_date, {AS_OF}) AS DOUBLE) / CAST(purchase_count AS DOUBLE) AS avg_days_between_purchases
FROM base b LEFT JOIN region_mode r ON b.customer_id IS NOT DISTINCT FROM r.customer_id
LEFT JOIN pay_mode p ON b.customer_id IS NOT DISTINCT FROM p.customer_id
""").replace("WHERE rn = 1\n)\n, base", "WHERE rn = 1\n), base")

CUSTOMER_MEASURES_SQL = _with(f"""
SELECT customer_id, {dollars(SUM_CENTS)} AS total_spent, CAST(count(*) AS BIGINT) AS purchase_count,
       {dollars(half_up(SUM_CENTS, 'count(*)'))} AS avg_order_value,
       CASE WHEN count(*) > 1 THEN 'Repeat' ELSE 'New' END AS customer_type
FROM enriched GROUP BY customer_id
""")

TRANSACTION_DISPLAY_FIELDS_SQL = _with(f"""
SELECT transaction_id,
       CASE revenue_category WHEN 'low' THEN 'Low (< $50)' WHEN 'medium' THEN 'Medium ($50-$199.99)'
            WHEN 'high' THEN 'High ($200-$499.99)' WHEN 'premium' THEN 'Premium ($500+)' END AS revenue_label,
       CASE order_size WHEN 'single' THEN 'Single Item' WHEN 'small' THEN 'Small (2-3)'
            WHEN 'medium' THEN 'Medium (4-5)' WHEN 'bulk' THEN 'Bulk (6+)' END AS order_size_label,
       strftime(transaction_date, '%Y-%m') AS year_month,
       CASE WHEN total_amount <> 0 THEN (total_amount - discount_amount) / total_amount * 100 END AS profit_margin,
       CAST(date_diff('day', transaction_date, {AS_OF}) AS INTEGER) AS days_since_transaction
FROM enriched
""")

ROLLING_REVENUE_30D_SQL = _with(f"""
, daily AS (
  SELECT region, transaction_date, {SUM_CENTS} AS c, count(*) AS n
  FROM enriched WHERE transaction_date IS NOT NULL GROUP BY region, transaction_date),
rolled AS (
  SELECT region, transaction_date,
         sum(c) OVER (PARTITION BY region ORDER BY transaction_date RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW) AS rc,
         sum(n) OVER (PARTITION BY region ORDER BY transaction_date RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW) AS rn
  FROM daily)
SELECT e.transaction_id, e.region, e.transaction_date, e.total_amount,
       {dollars('r.rc')} / CAST(r.rn AS DOUBLE) AS rolling_avg_30d, {dollars('r.rc')} AS rolling_sum_30d,
       CAST(r.rn AS BIGINT) AS rolling_count_30d
FROM enriched e JOIN rolled r ON e.region IS NOT DISTINCT FROM r.region AND e.transaction_date = r.transaction_date
""").replace("WHERE rn = 1\n)\n, daily", "WHERE rn = 1\n), daily")

EXECUTIVE_KPIS_SQL = _with(f"""
SELECT {dollars(SUM_CENTS)} AS total_revenue, CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(count(*) AS BIGINT) AS total_orders,
       {dollars(half_up(SUM_CENTS, 'count(*)'))} AS avg_order_value,
       {dollars(half_up('sum(quantity) * 100', 'count(*)'))} AS avg_basket_size
FROM enriched
""")

REVENUE_BY_REGION_SQL = _with(f"""
SELECT region, {dollars(SUM_CENTS)} AS total_revenue, CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(count(*) AS BIGINT) AS transactions
FROM enriched GROUP BY region
""")

SALES_TREND_DAILY_SQL = _with(f"""
SELECT transaction_date, {dollars(SUM_CENTS)} AS revenue, CAST(count(*) AS BIGINT) AS orders
FROM enriched WHERE transaction_date IS NOT NULL GROUP BY transaction_date
""")

SALES_TREND_MONTHLY_SQL = _with(f"""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
       strftime(date_trunc('month', transaction_date), '%Y-%m') AS month,
       {dollars(SUM_CENTS)} AS revenue, CAST(count(*) AS BIGINT) AS orders
FROM enriched WHERE transaction_date IS NOT NULL GROUP BY 1, 2
""")

TOP_PRODUCTS_SQL = _with(f"""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_id ASC) AS INTEGER) AS rank,
       product_id, total_revenue, times_sold, total_units
FROM (SELECT product_id, {dollars(SUM_CENTS)} AS total_revenue, CAST(count(*) AS BIGINT) AS times_sold,
             CAST(sum(quantity) AS BIGINT) AS total_units
      FROM enriched GROUP BY product_id)
ORDER BY total_revenue DESC, product_id ASC LIMIT 10
""")

PRODUCT_CATEGORY_DISTRIBUTION_SQL = _with(f"""
SELECT category, transactions, {dollars('c')} AS total_revenue, {pct2('c', 'sum(c) OVER ()')} AS revenue_share
FROM (SELECT p.category, CAST(count(*) AS BIGINT) AS transactions, {SUM_CENTS} AS c
      FROM enriched e LEFT JOIN products p ON e.product_id = p.product_id GROUP BY p.category)
""")

PAYMENT_MIX_SQL = _with(f"""
SELECT payment_method, transactions, {pct2('transactions', 'sum(transactions) OVER ()')} AS share_pct, revenue
FROM (SELECT payment_method, CAST(count(*) AS BIGINT) AS transactions, {dollars(SUM_CENTS)} AS revenue
      FROM enriched GROUP BY payment_method)
""")

DISCOUNT_TIER_ANALYSIS_SQL = _with(f"""
SELECT discount_tier, CAST(count(*) AS BIGINT) AS orders,
       {dollars(half_up('sum(' + cents('discount_amount') + ')', 'count(*)'))} AS avg_discount,
       {dollars(half_up('sum(' + cents('discount_percentage') + ')', 'count(*)'))} AS avg_discount_pct,
       {dollars(SUM_CENTS)} AS revenue
FROM (SELECT *, CASE WHEN discount_percentage <= 0 THEN 'none' WHEN discount_percentage <= 5 THEN 'up_to_5'
                     WHEN discount_percentage <= 10 THEN 'up_to_10' ELSE 'over_10' END AS discount_tier
      FROM enriched)
GROUP BY discount_tier
""")

SALES_LAST_PERIOD_SQL = _with(f"""
SELECT transaction_id, customer_id, product_id, quantity, total_amount, region, payment_method,
       transaction_date, revenue_category
FROM enriched
WHERE transaction_date > {AS_OF} - INTERVAL 30 DAYS AND transaction_date <= {AS_OF}
""")

_Y, _M, _D = DEFAULT_PARTITION
SALES_FOR_INGESTION_DAY_SQL = _with(f"""
SELECT transaction_id, customer_id, product_id, quantity, unit_price, total_amount, region,
       payment_method, year, month, day, transaction_date, revenue_category, order_size,
       discount_amount, amount_validation
FROM enriched WHERE year = '{_Y}'{f" AND month = '{_M}'" if _M else ''}{f" AND day = '{_D}'" if _D else ''}
""")

SALES_FOR_DATE_RANGE_SQL = f"""
SELECT * FROM purchases
WHERE try_strptime(year || '-' || month || '-' || day, '%Y-%m-%d') BETWEEN DATE '{DEFAULT_RANGE[0].isoformat()}' AND DATE '{DEFAULT_RANGE[1].isoformat()}'
"""

REVENUE_BY_CUSTOMER_TIER_SQL = _with(f"""
, per_customer AS (SELECT customer_id, count(*) AS n, {SUM_CENTS} AS c FROM enriched GROUP BY customer_id),
tiers AS (
  SELECT cc.customer_tier, CAST(sum(p.n) AS BIGINT) AS transactions, CAST(count(p.customer_id) AS BIGINT) AS customers,
         sum(p.c) AS c
  FROM per_customer p LEFT JOIN current_customers cc ON p.customer_id = cc.customer_id
  GROUP BY cc.customer_tier)
SELECT customer_tier, transactions, customers, {dollars('c')} AS revenue, {pct2('c', 'sum(c) OVER ()')} AS revenue_share
FROM tiers
""").replace("WHERE rn = 1\n)\n, per_customer", "WHERE rn = 1\n), per_customer")

SALES_AS_OF_CUSTOMER_SQL = f"""
WITH sale AS (SELECT transaction_id, customer_id, transaction_date, total_amount FROM ({ENRICHED_TRANSACTIONS_SQL})),
version AS (SELECT s.transaction_id, v.country, v.customer_tier, v.ingested_at
            FROM sale s JOIN customers v ON v.customer_id = s.customer_id AND CAST(v.ingested_at AS DATE) <= s.transaction_date
            QUALIFY row_number() OVER (PARTITION BY s.transaction_id ORDER BY v.ingested_at DESC, v.customer_tier DESC NULLS LAST, v.email DESC NULLS LAST,
                    v.name DESC NULLS LAST, v.country DESC NULLS LAST, v.signup_date DESC NULLS LAST, v.created_at DESC NULLS LAST) = 1)
SELECT s.transaction_id, customer_id, transaction_date, total_amount, country, customer_tier, ingested_at AS version_ingested_at
FROM sale s LEFT JOIN version USING (transaction_id)
"""

BOUGHT_TOGETHER_SQL = f"""
WITH bought AS (SELECT DISTINCT customer_id, product_id FROM ({ENRICHED_TRANSACTIONS_SQL}) WHERE customer_id != 'CUST0000000000'),
buyer AS (SELECT product_id, count(*) AS buyers FROM bought GROUP BY 1),
pair AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS shared_customers
         FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id != b.product_id GROUP BY 1, 2)
SELECT p.product_id, CAST(row_number() OVER (PARTITION BY p.product_id ORDER BY shared_customers DESC, c.buyers, companion_id) AS INTEGER) AS rank,
       companion_id, shared_customers, {pct2('shared_customers', 'o.buyers')} AS share_pct,
       CAST(shared_customers * (SELECT count(DISTINCT customer_id) FROM bought) AS DOUBLE) / CAST(o.buyers * c.buyers AS DOUBLE) AS lift
FROM pair p JOIN buyer o ON o.product_id = p.product_id JOIN buyer c ON c.product_id = companion_id
QUALIFY rank <= 5
"""
