"""Fixed layouts of the raw tables and of the published models.

Each layout is a list of ``(column, Spark SQL type)`` pairs in output order.
"""

from __future__ import annotations

RAW_TRANSACTIONS = [
    ("trans_date_trans_time", "timestamp_ntz"),
    ("cc_num", "decimal(20,0)"),
    ("merchant", "string"),
    ("category", "string"),
    ("amt", "double"),
    ("first", "string"),
    ("last", "string"),
    ("gender", "string"),
    ("street", "string"),
    ("city", "string"),
    ("state", "string"),
    ("zip", "string"),
    ("lat", "double"),
    ("long", "double"),
    ("city_pop", "bigint"),
    ("job", "string"),
    ("dob", "date"),
    ("trans_num", "string"),
    ("unix_time", "bigint"),
    ("merch_lat", "double"),
    ("merch_long", "double"),
    ("is_fraud", "int"),
    ("_loaded_at", "timestamp_ntz"),
]

RAW_PRICES = [
    ("ticker", "string"),
    ("date", "date"),
    ("open", "double"),
    ("high", "double"),
    ("low", "double"),
    ("close", "double"),
    ("adj_close", "double"),
    ("volume", "bigint"),
    ("_loaded_at", "timestamp_ntz"),
]

RAW_RATES = [
    ("base_currency", "string"),
    ("target_currency", "string"),
    ("date", "date"),
    ("rate", "double"),
    ("_loaded_at", "timestamp_ntz"),
]

STG_TRANSACTIONS = [
    ("trans_num", "string"),
    ("transaction_at", "timestamp_ntz"),
    ("transaction_date", "date"),
    ("transaction_amount", "decimal(10,2)"),
    ("card_number", "decimal(20,0)"),
    ("merchant_name", "string"),
    ("category", "string"),
    ("first_name", "string"),
    ("last_name", "string"),
    ("gender", "string"),
    ("street", "string"),
    ("city", "string"),
    ("state", "string"),
    ("zip_code", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("city_pop", "bigint"),
    ("job", "string"),
    ("date_of_birth", "date"),
    ("merchant_latitude", "double"),
    ("merchant_longitude", "double"),
    ("is_fraud", "int"),
    ("_source_loaded_at", "timestamp_ntz"),
]

STG_MARKET_PRICES = [
    ("ticker_symbol", "string"),
    ("price_date", "date"),
    ("open_price", "decimal(12,4)"),
    ("high_price", "decimal(12,4)"),
    ("low_price", "decimal(12,4)"),
    ("close_price", "decimal(12,4)"),
    ("adjusted_close_price", "decimal(12,4)"),
    ("volume", "bigint"),
    ("_source_loaded_at", "timestamp_ntz"),
]

STG_EXCHANGE_RATES = [
    ("base_currency", "string"),
    ("target_currency", "string"),
    ("rate_date", "date"),
    ("exchange_rate", "decimal(12,6)"),
    ("_source_loaded_at", "timestamp_ntz"),
]

FACT_TRANSACTIONS = [
    ("transaction_key", "string"),
    ("date_key", "string"),
    ("currency_key", "string"),
    ("customer_key", "string"),
    ("merchant_key", "string"),
    ("trans_num", "string"),
    ("card_number", "decimal(20,0)"),
    ("transaction_amount", "decimal(10,2)"),
    ("is_fraud", "int"),
    ("transaction_at", "timestamp_ntz"),
    ("transaction_date", "date"),
    ("category", "string"),
    ("_source_loaded_at", "timestamp_ntz"),
]

FACT_DAILY_PRICES = [
    ("price_key", "string"),
    ("date_key", "string"),
    ("currency_key", "string"),
    ("security_key", "string"),
    ("ticker_symbol", "string"),
    ("open_price", "decimal(12,4)"),
    ("high_price", "decimal(12,4)"),
    ("low_price", "decimal(12,4)"),
    ("close_price", "decimal(12,4)"),
    ("adjusted_close_price", "decimal(12,4)"),
    ("volume", "bigint"),
    ("daily_return", "double"),
    ("price_date", "date"),
    ("_source_loaded_at", "timestamp_ntz"),
]

FACT_EXCHANGE_RATES = [
    ("rate_key", "string"),
    ("date_key", "string"),
    ("base_currency_key", "string"),
    ("target_currency_key", "string"),
    ("base_currency", "string"),
    ("target_currency", "string"),
    ("exchange_rate", "decimal(12,6)"),
    ("rate_change", "decimal(14,6)"),
    ("rate_date", "date"),
    ("_source_loaded_at", "timestamp_ntz"),
]

DIM_CUSTOMERS = [
    ("customer_key", "string"),
    ("card_number", "decimal(20,0)"),
    ("first_name", "string"),
    ("last_name", "string"),
    ("full_name", "string"),
    ("gender", "string"),
    ("street", "string"),
    ("city", "string"),
    ("state", "string"),
    ("zip_code", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("city_pop", "bigint"),
    ("job", "string"),
    ("date_of_birth", "date"),
    ("age_group", "string"),
]

SNAP_CUSTOMERS = [
    ("card_number", "decimal(20,0)"),
    ("first_name", "string"),
    ("last_name", "string"),
    ("gender", "string"),
    ("street", "string"),
    ("city", "string"),
    ("state", "string"),
    ("zip_code", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("city_pop", "bigint"),
    ("job", "string"),
    ("date_of_birth", "date"),
    ("_source_loaded_at", "timestamp_ntz"),
    ("scd_id", "string"),
    ("updated_at", "timestamp_ntz"),
    ("valid_from", "timestamp_ntz"),
    ("valid_to", "timestamp_ntz"),
]


def names(layout: list[tuple[str, str]]) -> list[str]:
    return [n for n, _ in layout]
