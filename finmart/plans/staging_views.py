"""Spark SQL definitions of the staging models, for catalog views.

The same cleaning rules as ``finmart.plans.staging``, written as view text
over the raw tables of a namespace (``{raw}`` is replaced by its name), so a
published staging view is re-evaluated against the raw tables on every read.
"""

STG_TRANSACTIONS_VIEW = """
SELECT trans_num, transaction_at, transaction_date, transaction_amount, card_number, merchant_name, category,
       first_name, last_name, gender, street, city, state, zip_code, latitude, longitude, city_pop, job,
       date_of_birth, merchant_latitude, merchant_longitude, is_fraud, _source_loaded_at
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
           CAST(amt AS DECIMAL(10,2)) AS transaction_amount,
           cc_num AS card_number,
           CASE WHEN merchant ILIKE 'fraud_%' THEN trim(substring(merchant, 7)) ELSE trim(merchant) END
             AS merchant_name,
           lower(trim(category)) AS category,
           trim(first) AS first_name,
           trim(last) AS last_name,
           upper(trim(gender)) AS gender,
           trim(street) AS street,
           trim(city) AS city,
           upper(trim(state)) AS state,
           trim(zip) AS zip_code,
           lat AS latitude, long AS longitude, city_pop,
           trim(job) AS job,
           dob AS date_of_birth,
           merch_lat AS merchant_latitude, merch_long AS merchant_longitude,
           is_fraud, _loaded_at AS _source_loaded_at, amt AS raw_amt
    FROM {raw}.card_txns) cleaned) ranked
WHERE rn = 1
"""

STG_MARKET_PRICES_VIEW = """
SELECT upper(trim(ticker)) AS ticker_symbol,
       try_to_date(substring(bar_time, 1, 10), 'yyyy-MM-dd') AS price_date,
       CAST(CASE WHEN isnan(open) THEN NULL ELSE open END AS DECIMAL(12,4)) AS open_price,
       CAST(CASE WHEN isnan(high) THEN NULL ELSE high END AS DECIMAL(12,4)) AS high_price,
       CAST(CASE WHEN isnan(low) THEN NULL ELSE low END AS DECIMAL(12,4)) AS low_price,
       CAST(CASE WHEN isnan(close) THEN NULL ELSE close END AS DECIMAL(12,4)) AS close_price,
       CAST(CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS DECIMAL(12,4)) AS adjusted_close_price,
       volume,
       fetched_at AS _source_loaded_at
FROM {raw}.price_bars
"""

STG_EXCHANGE_RATES_VIEW = """
SELECT upper(trim(base_currency)) AS base_currency,
       upper(trim(target_currency)) AS target_currency,
       date AS rate_date,
       CAST(CASE WHEN isnan(rate) THEN NULL ELSE rate END AS DECIMAL(12,6)) AS exchange_rate,
       _loaded_at AS _source_loaded_at
FROM {raw}.fx_rates
"""

STAGING_VIEWS = {
    "stg_transactions": STG_TRANSACTIONS_VIEW,
    "stg_market_prices": STG_MARKET_PRICES_VIEW,
    "stg_exchange_rates": STG_EXCHANGE_RATES_VIEW,
}
