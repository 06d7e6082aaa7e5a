"""Independent SQL formulations of the warehouse, for DuckDB.

Tests run these over the same raw tables (registered as views under their
table names) and compare them with the Spark jobs. They are written the
straightforward way -- real joins against every dimension, one query per
table -- so they check the Spark plans' shortcuts rather than repeat them.
Numbers are cast to the Spark output types so results compare exactly.
"""

from __future__ import annotations

# --- common building blocks (CTE bodies) ------------------------------------

STG_TRANSACTIONS_CTE = """
stg_transactions AS (
  SELECT trans_num, transaction_at, transaction_date, transaction_amount, card_number, merchant_name,
         category, first_name, last_name, gender, street, city, state, zip_code, latitude, longitude,
         city_pop, job, date_of_birth, merchant_latitude, merchant_longitude, is_fraud, _source_loaded_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY trans_num
      ORDER BY _source_loaded_at DESC NULLS LAST, transaction_at DESC NULLS LAST, raw_amt DESC NULLS LAST,
               transaction_date NULLS LAST, transaction_amount NULLS LAST, card_number NULLS LAST,
               merchant_name NULLS LAST, category NULLS LAST, first_name NULLS LAST, last_name NULLS LAST,
               gender NULLS LAST, street NULLS LAST, city NULLS LAST, state NULLS LAST, zip_code NULLS LAST,
               latitude NULLS LAST, longitude NULLS LAST, city_pop NULLS LAST, job NULLS LAST,
               date_of_birth NULLS LAST, merchant_latitude NULLS LAST, merchant_longitude NULLS LAST,
               is_fraud NULLS LAST) AS rn
    FROM (
      SELECT trans_num,
             trans_date_trans_time AS transaction_at,
             CAST(trans_date_trans_time AS DATE) AS transaction_date,
             CAST(CAST(amt AS VARCHAR) AS DECIMAL(10,2)) AS transaction_amount,
             cc_num AS card_number,
             CASE WHEN merchant ILIKE 'fraud_%' THEN trim(substr(merchant, 7), ' ')
                  ELSE trim(merchant, ' ') END AS merchant_name,
             lower(trim(category, ' ')) AS category,
             trim(first, ' ') AS first_name,
             trim(last, ' ') AS last_name,
             upper(trim(gender, ' ')) AS gender,
             trim(street, ' ') AS street,
             trim(city, ' ') AS city,
             upper(trim(state, ' ')) AS state,
             trim(zip, ' ') AS zip_code,
             lat AS latitude, long AS longitude, city_pop,
             trim(job, ' ') AS job,
             dob AS date_of_birth,
             merch_lat AS merchant_latitude, merch_long AS merchant_longitude,
             is_fraud, _loaded_at AS _source_loaded_at, amt AS raw_amt
      FROM card_txns) c) r
  WHERE rn = 1)"""

DIM_DATES_CTE = """
dim_dates AS (
  SELECT md5(CAST(d AS VARCHAR)) AS date_key, d AS date_day
  FROM (SELECT CAST(t.d AS DATE) AS d
        FROM range(DATE '2019-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)) s)"""

DIM_CURRENCIES_CTE = """
dim_currencies AS (
  SELECT md5(currency_code) AS currency_key, currency_code, currency_name, region FROM currency_codes
  UNION ALL SELECT '-1', 'UNK', 'Unknown Currency', 'Unknown')"""

DIM_CUSTOMERS_CTE = """
dim_customers AS (
  SELECT md5(coalesce(CAST(card_number AS VARCHAR), '_null_')) AS customer_key, card_number, first_name,
         last_name, first_name || ' ' || last_name AS full_name, gender, street, city, state, zip_code,
         latitude, longitude, city_pop, job, date_of_birth,
         CASE WHEN date_of_birth IS NULL THEN 'Unknown'
              WHEN 2021 - year(date_of_birth) < 25 THEN '18-24'
              WHEN 2021 - year(date_of_birth) < 35 THEN '25-34'
              WHEN 2021 - year(date_of_birth) < 45 THEN '35-44'
              WHEN 2021 - year(date_of_birth) < 55 THEN '45-54'
              WHEN 2021 - year(date_of_birth) < 65 THEN '55-64'
              ELSE '65+' END AS age_group
  FROM (SELECT *, row_number() OVER (PARTITION BY card_number
                   ORDER BY _source_loaded_at DESC NULLS LAST, transaction_at DESC NULLS LAST,
                            trans_num DESC NULLS LAST) AS rn
        FROM stg_transactions) s
  WHERE rn = 1
  UNION ALL
  SELECT '-1', NULL, 'Unknown', 'Customer', 'Unknown Customer', 'U', NULL, NULL, NULL, NULL, NULL, NULL,
         NULL, NULL, NULL, 'Unknown')"""

DIM_MERCHANTS_CTE = """
dim_merchants AS (
  SELECT md5(coalesce(merchant_name, '_null_')) AS merchant_key, merchant_name, category,
         merchant_latitude, merchant_longitude
  FROM (SELECT *, row_number() OVER (PARTITION BY merchant_name
                   ORDER BY n DESC, category NULLS LAST, merchant_latitude NULLS LAST,
                            merchant_longitude NULLS LAST) AS rn
        FROM (SELECT merchant_name, category, merchant_latitude, merchant_longitude, count(*) AS n
              FROM stg_transactions GROUP BY ALL) g) r
  WHERE rn = 1
  UNION ALL SELECT '-1', 'Unknown Merchant', 'unknown', NULL, NULL)"""

FACT_TRANSACTIONS_CTE = """
fact_transactions AS (
  SELECT md5(coalesce(s.trans_num, '_null_')) AS transaction_key,
         coalesce(dd.date_key, '-1') AS date_key,
         coalesce(cur.currency_key, '-1') AS currency_key,
         coalesce(dc.customer_key, '-1') AS customer_key,
         coalesce(dm.merchant_key, '-1') AS merchant_key,
         s.trans_num, s.card_number, s.transaction_amount, s.is_fraud, s.transaction_at,
         s.transaction_date, s.category, s._source_loaded_at
  FROM stg_transactions s
  LEFT JOIN dim_dates dd ON s.transaction_date = dd.date_day
  LEFT JOIN (SELECT * FROM dim_customers WHERE customer_key <> '-1') dc ON s.card_number = dc.card_number
  LEFT JOIN (SELECT * FROM dim_merchants WHERE merchant_key <> '-1') dm ON s.merchant_name = dm.merchant_name
  LEFT JOIN (SELECT currency_key FROM dim_currencies WHERE currency_code = 'USD' AND currency_key <> '-1') cur
         ON TRUE)"""

STG_MARKET_PRICES_CTE = """
stg_market_prices AS (
  SELECT upper(trim(ticker, ' ')) AS ticker_symbol,
         try_cast(substr(bar_time, 1, 10) AS DATE) AS price_date,
         CASE WHEN isnan(open) THEN NULL ELSE TRY_CAST(CAST(open AS VARCHAR) AS DECIMAL(12,4)) END AS open_price,
         CASE WHEN isnan(high) THEN NULL ELSE TRY_CAST(CAST(high AS VARCHAR) AS DECIMAL(12,4)) END AS high_price,
         CASE WHEN isnan(low) THEN NULL ELSE TRY_CAST(CAST(low AS VARCHAR) AS DECIMAL(12,4)) END AS low_price,
         CASE WHEN isnan(close) THEN NULL ELSE TRY_CAST(CAST(close AS VARCHAR) AS DECIMAL(12,4)) END AS close_price,
         CASE WHEN isnan(adj_close) THEN NULL ELSE TRY_CAST(CAST(adj_close AS VARCHAR) AS DECIMAL(12,4)) END
           AS adjusted_close_price,
         volume, fetched_at AS _source_loaded_at, fetch_id
  FROM price_bars)"""

DIM_SECURITIES_CTE = """
dim_securities AS (
  SELECT md5(ticker_symbol) AS security_key, ticker_symbol,
         CASE ticker_symbol WHEN 'AAPL' THEN 'Apple Inc.' WHEN 'MSFT' THEN 'Microsoft Corporation'
              WHEN 'JPM' THEN 'JPMorgan Chase & Co.' WHEN 'GS' THEN 'Goldman Sachs Group Inc.'
              WHEN 'HSBA.L' THEN 'HSBC Holdings plc' WHEN 'BNP.PA' THEN 'BNP Paribas SA'
              WHEN 'SAP.DE' THEN 'SAP SE' WHEN 'NOVN.SW' THEN 'Novartis AG' ELSE ticker_symbol END
           AS security_name,
         CASE WHEN ticker_symbol LIKE '%.L' THEN 'LSE' WHEN ticker_symbol LIKE '%.PA' THEN 'Euronext Paris'
              WHEN ticker_symbol LIKE '%.DE' THEN 'XETRA' WHEN ticker_symbol LIKE '%.SW' THEN 'SIX'
              ELSE 'NYSE/NASDAQ' END AS exchange,
         CASE WHEN ticker_symbol IN ('AAPL', 'MSFT', 'SAP.DE') THEN 'Technology'
              WHEN ticker_symbol IN ('JPM', 'GS', 'HSBA.L', 'BNP.PA') THEN 'Financial Services'
              WHEN ticker_symbol = 'NOVN.SW' THEN 'Healthcare' ELSE 'Other' END AS sector,
         CASE WHEN ticker_symbol LIKE '%.L' THEN 'GBP' WHEN ticker_symbol LIKE '%.PA' THEN 'EUR'
              WHEN ticker_symbol LIKE '%.DE' THEN 'EUR' WHEN ticker_symbol LIKE '%.SW' THEN 'CHF'
              ELSE 'USD' END AS trading_currency
  FROM (SELECT DISTINCT ticker_symbol FROM stg_market_prices) t
  UNION ALL SELECT '-1', 'UNK', 'Unknown Security', 'Unknown', 'Unknown', 'UNK')"""

FACT_DAILY_PRICES_CTE = """
fact_daily_prices AS (
  SELECT md5(coalesce(p.ticker_symbol, '_null_') || '-' || coalesce(CAST(p.price_date AS VARCHAR), '_null_'))
           AS price_key,
         coalesce(dd.date_key, '-1') AS date_key,
         coalesce(cur.currency_key, '-1') AS currency_key,
         coalesce(ds.security_key, '-1') AS security_key,
         p.ticker_symbol, p.open_price, p.high_price, p.low_price, p.close_price, p.adjusted_close_price,
         p.volume,
         CAST(CASE WHEN p.prev_close IS NULL OR p.prev_close = 0 OR p.close_price IS NULL THEN NULL
              ELSE round((p.close_price - p.prev_close) / p.prev_close, 6) END AS DOUBLE) AS daily_return,
         p.price_date, p._source_loaded_at
  FROM (SELECT *, lag(close_price) OVER (PARTITION BY ticker_symbol ORDER BY price_date) AS prev_close
        FROM (SELECT *, row_number() OVER (PARTITION BY ticker_symbol, price_date
                         ORDER BY _source_loaded_at DESC NULLS LAST, fetch_id DESC NULLS LAST) AS rn
              FROM stg_market_prices) d
        WHERE rn = 1) p
  LEFT JOIN dim_dates dd ON p.price_date = dd.date_day
  LEFT JOIN (SELECT * FROM dim_securities WHERE security_key <> '-1') ds ON p.ticker_symbol = ds.ticker_symbol
  LEFT JOIN (SELECT * FROM dim_currencies WHERE currency_key <> '-1') cur
         ON ds.trading_currency = cur.currency_code)"""

STG_EXCHANGE_RATES_CTE = """
stg_exchange_rates AS (
  SELECT upper(trim(base_currency, ' ')) AS base_currency,
         upper(trim(target_currency, ' ')) AS target_currency,
         date AS rate_date,
         CASE WHEN isnan(rate) THEN NULL ELSE TRY_CAST(CAST(rate AS VARCHAR) AS DECIMAL(12,6)) END AS exchange_rate,
         _loaded_at AS _source_loaded_at
  FROM fx_rates)"""

FACT_EXCHANGE_RATES_CTE = """
fact_exchange_rates AS (
  SELECT md5(coalesce(r.base_currency, '_null_') || '-' || coalesce(r.target_currency, '_null_') || '-'
             || coalesce(CAST(r.rate_date AS VARCHAR), '_null_')) AS rate_key,
         coalesce(dd.date_key, '-1') AS date_key,
         coalesce(b.currency_key, '-1') AS base_currency_key,
         coalesce(t.currency_key, '-1') AS target_currency_key,
         r.base_currency, r.target_currency, r.exchange_rate,
         CAST(round(r.exchange_rate - r.prev_rate, 6) AS DECIMAL(14,6)) AS rate_change,
         r.rate_date, r._source_loaded_at
  FROM (SELECT *, lag(exchange_rate) OVER (PARTITION BY base_currency, target_currency ORDER BY rate_date)
                    AS prev_rate
        FROM (SELECT *, row_number() OVER (PARTITION BY base_currency, target_currency, rate_date
                         ORDER BY _source_loaded_at DESC NULLS LAST, exchange_rate DESC NULLS LAST) AS rn
              FROM stg_exchange_rates) d
        WHERE rn = 1) r
  LEFT JOIN dim_dates dd ON r.rate_date = dd.date_day
  LEFT JOIN (SELECT * FROM dim_currencies WHERE currency_key <> '-1') b ON r.base_currency = b.currency_code
  LEFT JOIN (SELECT * FROM dim_currencies WHERE currency_key <> '-1') t ON r.target_currency = t.currency_code)"""

_TXN_CTES = ",".join(
    [STG_TRANSACTIONS_CTE, DIM_DATES_CTE, DIM_CURRENCIES_CTE, DIM_CUSTOMERS_CTE, DIM_MERCHANTS_CTE, FACT_TRANSACTIONS_CTE]
)
_PRICE_CTES = ",".join([STG_MARKET_PRICES_CTE, DIM_SECURITIES_CTE, FACT_DAILY_PRICES_CTE])
_RATE_CTES = ",".join([STG_EXCHANGE_RATES_CTE, FACT_EXCHANGE_RATES_CTE])
ALL_CTES = "WITH " + ",".join([_TXN_CTES, _PRICE_CTES, _RATE_CTES])


def _with(body: str) -> str:
    return ALL_CTES + "\n" + body.strip()


# --- models -------------------------------------------------------------------

STG_TRANSACTIONS_SQL = _with("SELECT * FROM stg_transactions")
STG_MARKET_PRICES_SQL = _with("SELECT * EXCLUDE (fetch_id) FROM stg_market_prices")
STG_EXCHANGE_RATES_SQL = _with("SELECT * FROM stg_exchange_rates")
DIM_CURRENCIES_SQL = _with("SELECT * FROM dim_currencies")
DIM_CUSTOMERS_SQL = _with("SELECT * FROM dim_customers")
DIM_MERCHANTS_SQL = _with("SELECT * FROM dim_merchants")
DIM_SECURITIES_SQL = _with("SELECT * FROM dim_securities")
FACT_TRANSACTIONS_SQL = _with("SELECT * FROM fact_transactions")
FACT_DAILY_PRICES_SQL = _with("SELECT * FROM fact_daily_prices")
FACT_EXCHANGE_RATES_SQL = _with("SELECT * FROM fact_exchange_rates")

# --- reports ------------------------------------------------------------------

TRANSACTION_VOLUME_MONTHLY_SQL = _with("""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS period_start,
       count(*) AS transaction_count, CAST(sum(transaction_amount) AS DECIMAL(20,2)) AS total_amount
FROM fact_transactions GROUP BY 1""")

FRAUD_RATE_TREND_SQL = _with("""
SELECT CAST(year(transaction_date) AS INTEGER) AS year_number, CAST(month(transaction_date) AS INTEGER) AS month_number,
       count(*) AS transaction_count, CAST(sum(transaction_amount) AS DECIMAL(20,2)) AS total_amount,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       CAST(round(CAST(count(*) FILTER (WHERE is_fraud = 1) AS DECIMAL(20,0)) / count(*), 6) AS DOUBLE) AS fraud_rate
FROM fact_transactions WHERE transaction_date IS NOT NULL GROUP BY 1, 2""")

TOP_MERCHANT_CATEGORIES_SQL = _with("""
SELECT category, count(*) AS transaction_count, CAST(sum(transaction_amount) AS DECIMAL(20,2)) AS total_amount
FROM fact_transactions GROUP BY category
ORDER BY total_amount DESC NULLS LAST, category ASC NULLS LAST LIMIT 10""")

_FRAUD_MEASURES = """count(*) AS transaction_count, CAST(sum(f.transaction_amount) AS DECIMAL(20,2)) AS total_amount,
       count(*) FILTER (WHERE f.is_fraud = 1) AS fraud_count,
       CAST(round(CAST(count(*) FILTER (WHERE f.is_fraud = 1) AS DECIMAL(20,0)) / count(*), 6) AS DOUBLE) AS fraud_rate"""

GEOGRAPHIC_ACTIVITY_SQL = _with(f"""
SELECT c.state, c.city, {_FRAUD_MEASURES}
FROM fact_transactions f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1, 2""")

CUSTOMER_SEGMENTS_SQL = _with(f"""
SELECT c.age_group, c.gender, {_FRAUD_MEASURES}
FROM fact_transactions f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1, 2""")

PRICE_VOLUME_TRENDS_SQL = _with("""
SELECT ticker_symbol, year_number, month_number,
       max(CASE WHEN rn_first = 1 THEN close_price END) AS first_close,
       max(CASE WHEN rn_last = 1 THEN close_price END) AS last_close,
       max(high_price) AS month_high, min(low_price) AS month_low,
       CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS trading_days
FROM (SELECT *, CAST(year(price_date) AS INTEGER) AS year_number, CAST(month(price_date) AS INTEGER) AS month_number,
             row_number() OVER (PARTITION BY ticker_symbol, year(price_date), month(price_date) ORDER BY price_date) AS rn_first,
             row_number() OVER (PARTITION BY ticker_symbol, year(price_date), month(price_date) ORDER BY price_date DESC) AS rn_last
      FROM fact_daily_prices) x
GROUP BY 1, 2, 3""")

RETURN_VOLATILITY_SQL = _with("""
SELECT ticker_symbol, CAST(year(price_date) AS INTEGER) AS year_number, CAST(month(price_date) AS INTEGER) AS month_number,
       avg(daily_return) AS mean_return, stddev_samp(daily_return) AS volatility, count(daily_return) AS return_days
FROM fact_daily_prices GROUP BY 1, 2, 3""")

SECTOR_COMPARISON_SQL = _with("""
SELECT s.sector, avg(f.daily_return) AS mean_return, stddev_samp(f.daily_return) AS volatility,
       CAST(sum(f.volume) AS BIGINT) AS total_volume, count(DISTINCT f.ticker_symbol) AS ticker_count
FROM fact_daily_prices f LEFT JOIN dim_securities s ON f.security_key = s.security_key GROUP BY 1""")

DRILL_ACROSS_MONTHLY_SQL = _with("""
SELECT m.year_number, m.month_number, t.total_transaction_amount, p.avg_close_price, r.avg_exchange_rate
FROM (SELECT DISTINCT CAST(year(date_day) AS INTEGER) AS year_number, CAST(month(date_day) AS INTEGER) AS month_number
      FROM dim_dates) m
LEFT JOIN (SELECT year(transaction_date) AS y, month(transaction_date) AS mo,
                  CAST(sum(transaction_amount) AS DECIMAL(20,2)) AS total_transaction_amount
           FROM fact_transactions GROUP BY 1, 2) t ON t.y = m.year_number AND t.mo = m.month_number
LEFT JOIN (SELECT year(price_date) AS y, month(price_date) AS mo, avg(CAST(close_price AS DOUBLE)) AS avg_close_price
           FROM fact_daily_prices GROUP BY 1, 2) p ON p.y = m.year_number AND p.mo = m.month_number
LEFT JOIN (SELECT year(rate_date) AS y, month(rate_date) AS mo, avg(CAST(exchange_rate AS DOUBLE)) AS avg_exchange_rate
           FROM fact_exchange_rates GROUP BY 1, 2) r ON r.y = m.year_number AND r.mo = m.month_number""")

BASE_CURRENCY_REVENUE_SQL = _with("""
SELECT CAST(year(f.transaction_date) AS INTEGER) AS year_number, CAST(month(f.transaction_date) AS INTEGER) AS month_number,
       CAST(sum(f.transaction_amount) AS DECIMAL(20,2)) AS amount_usd,
       round(sum(CAST(f.transaction_amount AS DOUBLE) / CAST(r.exchange_rate AS DOUBLE)), 2) AS amount_eur,
       count(*) FILTER (WHERE r.exchange_rate IS NULL OR f.transaction_amount IS NULL) AS unconverted_count
FROM fact_transactions f
ASOF LEFT JOIN (SELECT rate_date, exchange_rate FROM fact_exchange_rates
                WHERE base_currency = 'EUR' AND target_currency = 'USD' AND exchange_rate > 0) r
  ON f.transaction_date >= r.rate_date
WHERE f.transaction_date IS NOT NULL
GROUP BY 1, 2""")

CURRENCY_EXPOSURE_SQL = _with("""
SELECT r.year_number, r.month_number, r.currency_code, r.avg_rate_vs_eur,
       CAST(coalesce((SELECT sum(f.transaction_amount) FROM fact_transactions f
                      WHERE year(f.transaction_date) = r.year_number AND month(f.transaction_date) = r.month_number
                        AND f.currency_key = c.currency_key), 0) AS DECIMAL(20,2)) AS transaction_amount
FROM (SELECT CAST(year(rate_date) AS INTEGER) AS year_number, CAST(month(rate_date) AS INTEGER) AS month_number,
             target_currency AS currency_code, avg(CAST(exchange_rate AS DOUBLE)) AS avg_rate_vs_eur
      FROM fact_exchange_rates WHERE base_currency = 'EUR' GROUP BY 1, 2, 3) r
LEFT JOIN (SELECT * FROM dim_currencies WHERE currency_key <> '-1') c ON r.currency_code = c.currency_code""")

MARKET_ACTIVITY_OVERLAY_SQL = _with("""
, daily AS (
  SELECT a.activity_date, a.transaction_count, a.fraud_count,
         CAST(round(CAST(a.fraud_count AS DECIMAL(20,0)) / a.transaction_count, 6) AS DOUBLE) AS fraud_rate,
         m.mean_return, m.mean_abs_return
  FROM (SELECT transaction_date AS activity_date, count(*) AS transaction_count,
               count(*) FILTER (WHERE is_fraud = 1) AS fraud_count
        FROM fact_transactions WHERE transaction_date IS NOT NULL GROUP BY 1) a
  JOIN (SELECT price_date AS activity_date, avg(daily_return) AS mean_return, avg(abs(daily_return)) AS mean_abs_return
        FROM fact_daily_prices WHERE daily_return IS NOT NULL GROUP BY 1) m USING (activity_date))
SELECT d.*, (SELECT CASE WHEN count(*) >= 2 AND stddev_samp(transaction_count) > 0 AND stddev_samp(mean_abs_return) > 0
                         THEN corr(transaction_count, mean_abs_return) END FROM daily) AS corr_count_abs_return
FROM daily d""")


# --- cost analytics -----------------------------------------------------------

COST_TOTAL_SQL = """
SELECT CAST(sum(credits_used) AS DECIMAL(22,2)) AS total_credits_used,
       CAST(sum(credits_used) * 3.00 AS DECIMAL(22,2)) AS estimated_cost_usd
FROM wh_metering"""

COST_BY_WAREHOUSE_SQL = """
SELECT warehouse_name, CAST(sum(credits_used) AS DECIMAL(22,2)) AS credits_used,
       CAST(sum(credits_used) * 3.00 AS DECIMAL(22,2)) AS estimated_cost_usd, count(*) AS num_intervals
FROM wh_metering GROUP BY 1 ORDER BY credits_used DESC NULLS LAST, warehouse_name"""

COST_DAILY_TREND_SQL = """
SELECT CAST(start_time AS DATE) AS usage_date, warehouse_name, CAST(sum(credits_used) AS DECIMAL(22,2)) AS credits_used
FROM wh_metering GROUP BY 1, 2 ORDER BY usage_date DESC NULLS LAST, warehouse_name"""

COST_REMAINING_BUDGET_SQL = """
SELECT CAST(400.00 - sum(credits_used) * 3.00 AS DECIMAL(22,2)) AS estimated_remaining_usd,
       CAST(sum(credits_used) AS DECIMAL(22,2)) AS total_credits_used
FROM wh_metering"""

AUTO_SUSPEND_AUDIT_SQL = """
SELECT name AS warehouse_name, size AS warehouse_size, auto_suspend AS auto_suspend_seconds, auto_resume,
       CASE WHEN auto_suspend <= 60 THEN '✅ Good' WHEN auto_suspend <= 300 THEN '⚠️ Consider lowering'
            ELSE '❌ Too high — costs risk' END AS suspend_status
FROM wh_pools WHERE deleted_on IS NULL"""

SLOWEST_QUERIES_SQL = """
SELECT query_id, query_text, warehouse_name, execution_status,
       CAST(total_elapsed_time AS DOUBLE) / 1000 AS elapsed_seconds, credits_used_cloud_services, start_time
FROM query_log WHERE start_time >= TIMESTAMP '2021-02-01 00:00:00' - INTERVAL 7 DAY
ORDER BY total_elapsed_time DESC NULLS LAST, query_id LIMIT 20"""

# --- data tests -----------------------------------------------------------------

CHECK_NOT_NULL_SQL = _with("""
SELECT c.column_name, s.trans_num, s._source_loaded_at
FROM stg_transactions s,
     (VALUES ('trans_num'), ('transaction_at'), ('transaction_date'), ('transaction_amount'), ('merchant_name')) c(column_name)
WHERE (c.column_name = 'trans_num' AND s.trans_num IS NULL)
   OR (c.column_name = 'transaction_at' AND s.transaction_at IS NULL)
   OR (c.column_name = 'transaction_date' AND s.transaction_date IS NULL)
   OR (c.column_name = 'transaction_amount' AND s.transaction_amount IS NULL)
   OR (c.column_name = 'merchant_name' AND s.merchant_name IS NULL)""")

CHECK_UNIQUE_TRANS_NUM_SQL = """
SELECT trans_num, count(*) AS n FROM card_txns WHERE trans_num IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

CHECK_ACCEPTED_VALUES_SQL = _with("""
SELECT 'stg_transactions' AS table_name, 'gender' AS column_name, gender AS bad_value, count(*) AS row_count
FROM stg_transactions WHERE gender IS NOT NULL AND gender NOT IN ('M', 'F') GROUP BY 3
UNION ALL
SELECT 'stg_transactions', 'is_fraud', CAST(is_fraud AS VARCHAR), count(*)
FROM stg_transactions WHERE is_fraud IS NOT NULL AND is_fraud NOT IN (0, 1) GROUP BY 3
UNION ALL
SELECT 'stg_exchange_rates', 'target_currency', target_currency, count(*)
FROM stg_exchange_rates WHERE target_currency IS NOT NULL
  AND target_currency NOT IN ('USD', 'GBP', 'CHF', 'JPY', 'CAD', 'AUD') GROUP BY 3""")

CHECK_RELATIONSHIPS_SQL = _with("""
, fk AS (
  SELECT 'fact_transactions' AS fact_name, 'date_key' AS column_name, date_key AS key_value FROM fact_transactions
  UNION ALL SELECT 'fact_transactions', 'currency_key', currency_key FROM fact_transactions
  UNION ALL SELECT 'fact_transactions', 'customer_key', customer_key FROM fact_transactions
  UNION ALL SELECT 'fact_transactions', 'merchant_key', merchant_key FROM fact_transactions
  UNION ALL SELECT 'fact_daily_prices', 'date_key', date_key FROM fact_daily_prices
  UNION ALL SELECT 'fact_daily_prices', 'currency_key', currency_key FROM fact_daily_prices
  UNION ALL SELECT 'fact_daily_prices', 'security_key', security_key FROM fact_daily_prices
  UNION ALL SELECT 'fact_exchange_rates', 'date_key', date_key FROM fact_exchange_rates
  UNION ALL SELECT 'fact_exchange_rates', 'base_currency_key', base_currency_key FROM fact_exchange_rates
  UNION ALL SELECT 'fact_exchange_rates', 'target_currency_key', target_currency_key FROM fact_exchange_rates),
parents AS (
  SELECT 'date' AS dim, date_key AS k FROM dim_dates
  UNION ALL SELECT 'currency', currency_key FROM dim_currencies
  UNION ALL SELECT 'customer', customer_key FROM dim_customers
  UNION ALL SELECT 'merchant', merchant_key FROM dim_merchants
  UNION ALL SELECT 'security', security_key FROM dim_securities)
SELECT fact_name, column_name, key_value, count(*) AS row_count
FROM fk
WHERE key_value IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM parents p WHERE p.k = fk.key_value AND p.dim = CASE
    WHEN column_name = 'date_key' THEN 'date' WHEN column_name LIKE '%currency_key' THEN 'currency'
    WHEN column_name = 'customer_key' THEN 'customer' WHEN column_name = 'merchant_key' THEN 'merchant'
    ELSE 'security' END)
GROUP BY 1, 2, 3""")

CHECK_NO_FUTURE_TRANSACTIONS_SQL = _with("""
SELECT transaction_key, trans_num, transaction_date, _source_loaded_at
FROM fact_transactions WHERE transaction_date > DATE '2021-01-10'""")

CHECK_POSITIVE_PRICES_SQL = _with("""
SELECT price_key, ticker_symbol, price_date, close_price FROM fact_daily_prices
WHERE close_price IS NULL OR close_price <= 0""")

CHECK_POSITIVE_RATES_SQL = _with("""
SELECT rate_key, base_currency, target_currency, rate_date, exchange_rate FROM fact_exchange_rates
WHERE exchange_rate IS NULL OR exchange_rate <= 0""")

CHECK_ROW_COUNT_MATCH_SQL = _with("""
SELECT f.n AS fact_row_count, s.n AS staging_row_count, f.n - s.n AS difference
FROM (SELECT count(*) AS n FROM fact_transactions) f CROSS JOIN (SELECT count(*) AS n FROM stg_transactions) s
WHERE f.n <> s.n""")

CHECK_UNIQUE_COMBINATION_SQL = _with("""
SELECT ticker_symbol, price_date, count(*) AS n FROM stg_market_prices
WHERE ticker_symbol IS NOT NULL AND price_date IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1""")

CHECK_EXPRESSION_SQL = _with("""
SELECT ticker_symbol, price_date, high_price, low_price, _source_loaded_at FROM stg_market_prices
WHERE high_price < low_price""")

SOURCE_FRESHNESS_SQL = """
SELECT source_name, max_loaded_at,
       CASE WHEN max_loaded_at IS NULL OR max_loaded_at < TIMESTAMP '2021-01-20 00:00:00' - INTERVAL 30 DAY THEN 'error'
            WHEN max_loaded_at < TIMESTAMP '2021-01-20 00:00:00' - INTERVAL 7 DAY THEN 'warn'
            ELSE 'pass' END AS status
FROM (SELECT 'transactions' AS source_name, max(_loaded_at) AS max_loaded_at FROM card_txns
      UNION ALL SELECT 'prices', max(fetched_at) FROM price_bars
      UNION ALL SELECT 'rates', max(_loaded_at) FROM fx_rates) s"""

LAYER_ROW_COUNTS_SQL = _with("""
SELECT 'raw_transactions' AS table_name, (SELECT count(*) FROM card_txns) AS row_count
UNION ALL SELECT 'raw_prices', (SELECT count(*) FROM price_bars)
UNION ALL SELECT 'raw_rates', (SELECT count(*) FROM fx_rates)
UNION ALL SELECT 'stg_transactions', (SELECT count(*) FROM stg_transactions)
UNION ALL SELECT 'stg_market_prices', (SELECT count(*) FROM stg_market_prices)
UNION ALL SELECT 'stg_exchange_rates', (SELECT count(*) FROM stg_exchange_rates)
UNION ALL SELECT 'dim_dates', (SELECT count(*) FROM dim_dates)
UNION ALL SELECT 'dim_currencies', (SELECT count(*) FROM dim_currencies)
UNION ALL SELECT 'dim_customers', (SELECT count(*) FROM dim_customers)
UNION ALL SELECT 'dim_merchants', (SELECT count(*) FROM dim_merchants)
UNION ALL SELECT 'dim_securities', (SELECT count(*) FROM dim_securities)
UNION ALL SELECT 'fact_transactions', (SELECT count(*) FROM fact_transactions)
UNION ALL SELECT 'fact_daily_prices', (SELECT count(*) FROM fact_daily_prices)
UNION ALL SELECT 'fact_exchange_rates', (SELECT count(*) FROM fact_exchange_rates)""")

RECONCILE_COUNTS_SQL = _with("""
SELECT rule_name, source_count, target_count, source_count = target_count AS passed
FROM (SELECT 'transactions' AS rule_name, (SELECT count(*) FROM stg_transactions) AS source_count,
             (SELECT count(*) FROM fact_transactions) AS target_count
      UNION ALL SELECT 'prices', (SELECT count(*) FROM stg_market_prices), (SELECT count(*) FROM fact_daily_prices)
      UNION ALL SELECT 'rates', (SELECT count(*) FROM stg_exchange_rates), (SELECT count(*) FROM fact_exchange_rates)) r""")

OHLCV_NORMALIZE_SQL = """
SELECT ticker, try_cast(substr(bar_time, 1, 10) AS DATE) AS date,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
       volume
FROM price_bars"""

# --- analytics ------------------------------------------------------------------

CARD_VELOCITY_ALERTS_SQL = _with("""
SELECT trans_num, card_number, transaction_at, txn_count_1h, amount_1h FROM (
  SELECT trans_num, card_number, transaction_at, count(*) OVER w AS txn_count_1h,
         CAST(sum(transaction_amount) OVER w AS DECIMAL(20,2)) AS amount_1h
  FROM stg_transactions WHERE card_number IS NOT NULL AND transaction_at IS NOT NULL
  WINDOW w AS (PARTITION BY card_number ORDER BY transaction_at
               RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)) x
WHERE txn_count_1h >= 5""")

CARD_ACTIVITY_SESSIONS_SQL = _with("""
SELECT card_number, min(transaction_at) AS session_start, max(transaction_at) AS session_end, count(*) AS txn_count,
       CAST(sum(transaction_amount) AS DECIMAL(20,2)) AS total_amount, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count
FROM (SELECT *, sum(CASE WHEN prev IS NULL OR transaction_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY card_number ORDER BY transaction_at, trans_num ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT *, lag(transaction_at) OVER (PARTITION BY card_number ORDER BY transaction_at, trans_num) AS prev
            FROM stg_transactions WHERE card_number IS NOT NULL AND transaction_at IS NOT NULL) a) b
GROUP BY card_number, sid""")

MERCHANT_DISTANCE_FRAUD_SQL = _with("""
SELECT band AS distance_band, count(*) AS transaction_count, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       CAST(round(CAST(count(*) FILTER (WHERE is_fraud = 1) AS DECIMAL(20,0)) / count(*), 6) AS DOUBLE) AS fraud_rate
FROM (SELECT is_fraud,
             CASE WHEN km IS NULL THEN 'unknown' WHEN km < 50 THEN '0-50' WHEN km < 100 THEN '50-100'
                  WHEN km < 200 THEN '100-200' WHEN km < 500 THEN '200-500' ELSE '500+' END AS band
      FROM (SELECT is_fraud,
                   2 * 6371 * asin(least(sqrt(pow(sin(radians(merchant_latitude - latitude) / 2), 2)
                     + cos(radians(latitude)) * cos(radians(merchant_latitude))
                       * pow(sin(radians(merchant_longitude - longitude) / 2), 2)), 1)) AS km
            FROM stg_transactions) d) b
GROUP BY 1""")

CARD_AMOUNT_OUTLIERS_SQL = _with("""
SELECT trans_num, card_number, transaction_amount, card_mean, card_stddev, z_score FROM (
  SELECT s.trans_num, s.card_number, s.transaction_amount, c.m AS card_mean, c.sd AS card_stddev,
         (CAST(s.transaction_amount AS DOUBLE) - c.m) / c.sd AS z_score
  FROM stg_transactions s
  JOIN (SELECT card_number, count(*) AS n, avg(CAST(transaction_amount AS DOUBLE)) AS m,
               stddev_samp(CAST(transaction_amount AS DOUBLE)) AS sd
        FROM stg_transactions WHERE card_number IS NOT NULL AND transaction_amount IS NOT NULL GROUP BY 1) c
    ON s.card_number = c.card_number
  WHERE s.transaction_amount IS NOT NULL AND c.n >= 10 AND c.sd > 0) x
WHERE abs(z_score) >= 4""")

ROLLING_VOLATILITY_20D_SQL = _with("""
SELECT ticker_symbol, price_date,
       CASE WHEN count(*) OVER w >= 20 AND count(daily_return) OVER w >= 2 THEN stddev_samp(daily_return) OVER w END
         AS volatility_20d
FROM fact_daily_prices
WINDOW w AS (PARTITION BY ticker_symbol ORDER BY price_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)""")

RAW_DUPLICATE_REPORT_SQL = """
SELECT r.trans_num, r.row_count, r.load_count, v.version_count
FROM (SELECT trans_num, count(*) AS row_count, count(DISTINCT _loaded_at) AS load_count
      FROM card_txns WHERE trans_num IS NOT NULL GROUP BY 1 HAVING count(*) > 1) r
JOIN (SELECT trans_num, count(*) AS version_count FROM (SELECT DISTINCT * FROM card_txns) d GROUP BY 1) v
  USING (trans_num)"""

# --- incremental loading --------------------------------------------------------

HIGH_WATER_FILTER_SQL = """
SELECT * FROM card_txns WHERE _loaded_at > TIMESTAMP '2021-01-06 06:04:26'"""

RESUME_DATE_PER_TICKER_SQL = """
SELECT t.ticker, coalesce(max(try_cast(substr(b.bar_time, 1, 10) AS DATE)) + 1, DATE '2019-01-01') AS resume_date
FROM (SELECT DISTINCT ticker FROM price_bars) t LEFT JOIN price_bars b ON b.ticker = t.ticker
GROUP BY 1"""

RESUME_DATE_GLOBAL_SQL = """
SELECT coalesce(max(date) + 1, DATE '2019-01-01') AS resume_date, DATE '2021-01-10' AS run_date,
       coalesce(max(date) + 1, DATE '2019-01-01') < DATE '2021-01-10' AS has_work
FROM fx_rates"""

BACKFILL_WINDOWS_SQL = """
SELECT base_currency, target_currency, CAST(ws AS DATE) AS window_start,
       least(CAST(ws AS DATE) + 365, DATE '2023-06-30') AS window_end
FROM (SELECT base_currency, target_currency, max(date) + 1 AS s FROM fx_rates GROUP BY 1, 2) x,
     LATERAL (SELECT unnest(generate_series(CAST(x.s AS TIMESTAMP), TIMESTAMP '2023-06-30', INTERVAL 366 DAY)) AS ws) g
WHERE x.s < DATE '2023-06-30' AND CAST(ws AS DATE) < DATE '2023-06-30'"""

DIM_DATES_SQL = """
SELECT md5(CAST(d AS VARCHAR)) AS date_key, d AS date_day, CAST(isodow(d) - 1 AS INTEGER) AS day_of_week,
       strftime(d, '%a') AS day_of_week_name, CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(dayofyear(d) AS INTEGER) AS day_of_year, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
       CAST(month(d) AS INTEGER) AS month_number, strftime(d, '%b') AS month_name,
       CAST(quarter(d) AS INTEGER) AS quarter_number, CAST(year(d) AS INTEGER) AS year_number,
       isodow(d) IN (6, 7) AS is_weekend, day(d) = 1 AS is_month_start, d = last_day(d) AS is_month_end,
       month(d) = 1 AND day(d) = 1 AS is_year_start, month(d) = 12 AND day(d) = 31 AS is_year_end,
       isodow(d) NOT IN (6, 7) AS is_trading_day
FROM (SELECT CAST(t.d AS DATE) AS d FROM range(DATE '2019-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)) s"""

CARD_SPEND_PROFILE_SQL = _with("""
SELECT card_number, year_number, month_number, CAST(sum(n) AS BIGINT) AS transaction_count,
       CAST(sum(spend) AS DECIMAL(20,2)) AS total_spend, count(merchant_name) AS merchant_count,
       CAST(round(CAST(max(spend) AS DECIMAL(38,6)) / nullif(sum(spend), 0), 6) AS DOUBLE) AS top_merchant_share
FROM (SELECT card_number, CAST(year(transaction_date) AS INTEGER) AS year_number,
             CAST(month(transaction_date) AS INTEGER) AS month_number, merchant_name,
             count(*) AS n, sum(transaction_amount) AS spend
      FROM stg_transactions WHERE card_number IS NOT NULL AND transaction_date IS NOT NULL
      GROUP BY ALL) m
GROUP BY 1, 2, 3""")

# --- fraud signals, markets, running time ------------------------------------------

FRAUD_FEATURE_TABLE_SQL = _with("""
SELECT trans_num, card_number, transaction_at, transaction_amount, count_1h, count_24h,
       CAST(coalesce(amount_24h, 0) AS DECIMAL(20,2)) AS amount_24h,
       CASE WHEN mean_30d <> 0 THEN transaction_amount / mean_30d END AS amount_ratio,
       date_diff('microsecond', last_at, transaction_at) / 1e6 AS seconds_since_last,
       CASE WHEN merchant_name IS NOT NULL THEN transaction_at = first_visit END AS is_new_merchant,
       CASE WHEN merchant_name IS NOT NULL THEN merchant_fraud_rate END AS merchant_fraud_rate, is_fraud
FROM (SELECT *, count(*) OVER (card RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS count_1h,
             count(*) OVER (card RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS count_24h,
             sum(transaction_amount) OVER (card RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW EXCLUDE GROUP)
               AS amount_24h,
             avg(CAST(transaction_amount AS DOUBLE)) OVER (card RANGE BETWEEN INTERVAL 720 HOUR PRECEDING AND CURRENT ROW
               EXCLUDE GROUP) AS mean_30d,
             max(transaction_at) OVER (card RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS last_at,
             min(transaction_at) OVER (PARTITION BY card_number, merchant_name) AS first_visit
      FROM (SELECT *, avg(CASE WHEN is_fraud = 1 THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY merchant_name
                     ORDER BY transaction_at RANGE BETWEEN UNBOUNDED PRECEDING
                     AND INTERVAL '168 hours 1 microsecond' PRECEDING) AS merchant_fraud_rate
            FROM stg_transactions WHERE transaction_at IS NOT NULL) m
      WHERE card_number IS NOT NULL
      WINDOW card AS (PARTITION BY card_number ORDER BY transaction_at)) f""")

FRAUD_RULE_COMPARISON_SQL = _with("""
, signals AS (
  SELECT s.is_fraud, s.transaction_amount,
         CASE WHEN s.card_number IS NOT NULL AND s.transaction_at IS NOT NULL THEN count(s.transaction_at) OVER (
           PARTITION BY s.card_number ORDER BY s.transaction_at RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)
         END AS velocity,
         CASE WHEN c.n >= 10 AND c.sd > 0 THEN abs(s.transaction_amount - c.m) / c.sd END AS amount,
         2 * 6371 * asin(least(sqrt(pow(sin(radians(merchant_latitude - latitude) / 2), 2)
           + cos(radians(latitude)) * cos(radians(merchant_latitude))
             * pow(sin(radians(merchant_longitude - longitude) / 2), 2)), 1)) AS distance
  FROM stg_transactions s
  LEFT JOIN (SELECT card_number, count(*) AS n, avg(CAST(transaction_amount AS DOUBLE)) AS m,
                    stddev_samp(CAST(transaction_amount AS DOUBLE)) AS sd
             FROM stg_transactions WHERE transaction_amount IS NOT NULL GROUP BY 1) c ON s.card_number = c.card_number)
SELECT rule_name, threshold, count(is_alert) AS alert_count, count(is_alert) FILTER (WHERE is_fraud = 1) AS fraud_count,
       CAST(coalesce(sum(transaction_amount) FILTER (WHERE is_alert AND is_fraud = 1), 0) AS DECIMAL(20,2)) AS fraud_amount,
       round(count(is_alert) FILTER (WHERE is_fraud = 1) / nullif(count(is_alert), 0), 6) AS alert_precision,
       round(count(is_alert) FILTER (WHERE is_fraud = 1) / nullif(count(*) FILTER (WHERE is_fraud = 1), 0), 6) AS fraud_recall
FROM (SELECT r.rule_name, r.threshold, s.is_fraud, s.transaction_amount,
             CASE WHEN CASE r.rule_name WHEN 'velocity' THEN s.velocity WHEN 'amount' THEN s.amount ELSE s.distance END
                       >= r.threshold THEN true END AS is_alert
      FROM (VALUES ('velocity', 2), ('velocity', 3), ('velocity', 5), ('velocity', 10), ('amount', 2), ('amount', 3),
                   ('amount', 4), ('amount', 5), ('distance', 50), ('distance', 100), ('distance', 200), ('distance', 500))
           r(rule_name, threshold) LEFT JOIN signals s ON true) x
GROUP BY rule_name, threshold""")

RETURN_CORRELATIONS_SQL = _with("""
SELECT a.ticker_symbol AS ticker_a, b.ticker_symbol AS ticker_b, count(*) AS common_days,
       CASE WHEN min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
            THEN round(corr(a.daily_return, b.daily_return), 6) END AS correlation
FROM fact_daily_prices a JOIN fact_daily_prices b ON a.price_date = b.price_date AND a.ticker_symbol < b.ticker_symbol
WHERE a.daily_return IS NOT NULL AND b.daily_return IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 20""")

SECURITY_RETURNS_EUR_SQL = _with("""
, months AS (
  SELECT p.*, s.trading_currency,
         CASE WHEN s.trading_currency = 'EUR' THEN 1 ELSE
           (SELECT CAST(arg_max(r.exchange_rate, r.rate_date) AS DOUBLE) FROM fact_exchange_rates r
            WHERE r.base_currency = 'EUR' AND r.target_currency = s.trading_currency AND r.exchange_rate > 0
              AND r.rate_date <= p.month_end_date) END AS rate
  FROM (SELECT ticker_symbol, CAST(year(price_date) AS INTEGER) AS year_number, CAST(month(price_date) AS INTEGER) AS month_number,
               max(price_date) AS month_end_date, arg_max(close_price, price_date) AS close_price
        FROM fact_daily_prices WHERE close_price > 0 AND price_date IS NOT NULL GROUP BY 1, 2, 3) p
  LEFT JOIN dim_securities s ON p.ticker_symbol IS NOT DISTINCT FROM s.ticker_symbol)
SELECT ticker_symbol, year_number, month_number, month_end_date, trading_currency, close_price, close_price / rate AS close_eur,
       round(CAST(close_price AS DOUBLE) / lag(close_price) OVER w - 1, 6) AS price_return,
       round(lag(rate) OVER w / rate - 1, 6) AS currency_return,
       round((close_price / rate) / lag(close_price / rate) OVER w - 1, 6) AS return_eur
FROM months WINDOW w AS (PARTITION BY ticker_symbol ORDER BY year_number, month_number)""")

AUTO_SUSPEND_SAVINGS_SQL = """
WITH settings AS (
  SELECT name, auto_suspend, false AS advised, greatest(auto_suspend, 0) AS s FROM wh_pools
  WHERE deleted_on IS NULL AND auto_suspend IS NOT NULL
  UNION ALL SELECT name, auto_suspend, false, NULL FROM wh_pools WHERE deleted_on IS NULL AND auto_suspend IS NULL
  UNION ALL SELECT name, auto_suspend, true, least(greatest(coalesce(auto_suspend, 60), 0), 60) FROM wh_pools
  WHERE deleted_on IS NULL),
periods AS (
  SELECT name, advised, q.start_time AS a,
         least(coalesce(greatest(q.start_time, q.end_time) + to_seconds(s), g.last_end), g.last_end) AS b
  FROM settings JOIN query_log q ON q.warehouse_name = name, (SELECT max(end_time) AS last_end FROM query_log) g
  WHERE q.start_time <= g.last_end),
islands AS (
  SELECT name, advised, min(a) AS a, max(b) AS b FROM (
    SELECT *, sum(opens) OVER (PARTITION BY name, advised ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS island FROM (
      SELECT *, CASE WHEN a <= max(b) OVER (PARTITION BY name, advised ORDER BY a, b
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS opens
      FROM periods) o) i
  GROUP BY name, advised, island),
totals AS (
  SELECT s.name, s.auto_suspend, s.advised, count(i.a) AS n,
         CAST(coalesce(sum(date_diff('microsecond', i.a, i.b)), 0) AS DECIMAL(20,0)) AS micros
  FROM settings s LEFT JOIN islands i ON i.name = s.name AND i.advised = s.advised GROUP BY 1, 2, 3)
SELECT t.name AS warehouse_name, t.auto_suspend AS auto_suspend_seconds,
       CAST(t.micros * 0.000001 AS DECIMAL(20,6)) AS running_seconds, t.n AS start_count,
       CAST(r.micros * 0.000001 AS DECIMAL(20,6)) AS recommended_seconds, r.n AS recommended_start_count,
       CAST((t.micros - r.micros) * 0.000001 AS DECIMAL(20,6)) AS saved_seconds
FROM totals t JOIN totals r ON r.name = t.name AND r.advised AND NOT t.advised"""
