"""Declared schemas of the seven raw payment tables.

Keys are ``bigint``; money is ``decimal(10,2)``; ``fx_rate`` is
``decimal(10,4)``; ``interchange_rate`` is ``decimal(5,4)``.  Tables are read
with these schemas, never with inferred ones.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

FACT_TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.LongType(), False),
    T.StructField("customer_key", T.LongType(), True),
    T.StructField("card_key", T.LongType(), True),
    T.StructField("merchant_key", T.LongType(), True),
    T.StructField("bank_key", T.LongType(), True),
    T.StructField("scheme_key", T.LongType(), True),
    T.StructField("date_key", T.LongType(), True),
    T.StructField("transaction_amount", MONEY, False),
    T.StructField("interchange_fee", MONEY, False),
    T.StructField("scheme_fee", MONEY, False),
    T.StructField("fx_rate", T.DecimalType(10, 4), False),
    T.StructField("fraud_loss", MONEY, True),
    T.StructField("is_chargeback", T.BooleanType(), False),
    T.StructField("loaded_at", T.TimestampType(), False),
])

DIM_CUSTOMER = T.StructType([
    T.StructField("customer_key", T.LongType(), False),
    T.StructField("first_name", T.StringType(), False),
    T.StructField("last_name", T.StringType(), False),
    T.StructField("email", T.StringType(), False),
    T.StructField("telephone", T.StringType(), False),
    T.StructField("city", T.StringType(), False),
    T.StructField("country", T.StringType(), False),
    T.StructField("is_blocked", T.BooleanType(), False),
    T.StructField("block_reason", T.StringType(), True),
])

DIM_CARD = T.StructType([
    T.StructField("card_key", T.LongType(), False),
    T.StructField("card_type", T.StringType(), False),
    T.StructField("card_network", T.StringType(), False),
    T.StructField("currency", T.StringType(), False),
    T.StructField("card_status", T.StringType(), False),
    T.StructField("date_issued", T.DateType(), False),
    T.StructField("expiry_date", T.DateType(), False),
    T.StructField("customer_key", T.LongType(), True),
])

DIM_MERCHANT = T.StructType([
    T.StructField("merchant_key", T.LongType(), False),
    T.StructField("merchant_name", T.StringType(), False),
    T.StructField("business_category", T.StringType(), False),
    T.StructField("city", T.StringType(), False),
    T.StructField("country", T.StringType(), False),
    T.StructField("bank_key", T.LongType(), True),
])

DIM_BANK = T.StructType([
    T.StructField("bank_key", T.LongType(), False),
    T.StructField("bank_name", T.StringType(), False),
    T.StructField("country", T.StringType(), False),
    T.StructField("bank_type", T.StringType(), False),
])

DIM_SCHEME = T.StructType([
    T.StructField("scheme_key", T.LongType(), False),
    T.StructField("scheme_name", T.StringType(), False),
    T.StructField("region", T.StringType(), False),
    T.StructField("interchange_rate", T.DecimalType(5, 4), False),
])

DIM_DATE = T.StructType([
    T.StructField("date_key", T.LongType(), False),
    T.StructField("date", T.DateType(), False),
    T.StructField("day", T.IntegerType(), False),
    T.StructField("month", T.IntegerType(), False),
    T.StructField("quarter", T.IntegerType(), False),
    T.StructField("year", T.IntegerType(), False),
    T.StructField("is_weekend", T.BooleanType(), False),
])

# The seven raw tables, in the order parents are loaded before children.
RAW_TABLES: dict[str, T.StructType] = {
    "dim_date": DIM_DATE,
    "dim_bank": DIM_BANK,
    "dim_customer": DIM_CUSTOMER,
    "dim_scheme": DIM_SCHEME,
    "dim_merchant": DIM_MERCHANT,
    "dim_card": DIM_CARD,
    "fact_transactions": FACT_TRANSACTIONS,
}

# Primary key of each raw table: its first column.
PRIMARY_KEYS = {name: schema.fields[0].name for name, schema in RAW_TABLES.items()}

# The fact's foreign keys and the dimension each one references.
FOREIGN_KEYS = {
    "customer_key": "dim_customer",
    "card_key": "dim_card",
    "merchant_key": "dim_merchant",
    "bank_key": "dim_bank",
    "scheme_key": "dim_scheme",
    "date_key": "dim_date",
}

# Longest string each text column may hold in the warehouse (Unicode characters).
STRING_LIMITS = {
    ("dim_customer", "first_name"): 100,
    ("dim_customer", "last_name"): 100,
    ("dim_customer", "email"): 100,
    ("dim_customer", "telephone"): 50,
    ("dim_customer", "city"): 100,
    ("dim_customer", "country"): 100,
    ("dim_customer", "block_reason"): 200,
    ("dim_card", "card_type"): 50,
    ("dim_card", "card_network"): 50,
    ("dim_card", "currency"): 10,
    ("dim_card", "card_status"): 50,
    ("dim_merchant", "merchant_name"): 200,
    ("dim_merchant", "business_category"): 100,
    ("dim_merchant", "city"): 100,
    ("dim_merchant", "country"): 100,
    ("dim_bank", "bank_name"): 100,
    ("dim_bank", "country"): 100,
    ("dim_bank", "bank_type"): 50,
    ("dim_scheme", "scheme_name"): 50,
    ("dim_scheme", "region"): 50,
}

# Columns the warehouse lets be NULL; every other column is declared NOT NULL.
NULLABLE = {
    ("dim_customer", "block_reason"),
    ("dim_card", "customer_key"),
    ("dim_merchant", "bank_key"),
    *(("fact_transactions", key) for key in FOREIGN_KEYS),
}

# Postings that the card schemes report for transactions.
FACT_SETTLEMENTS = T.StructType([
    T.StructField("settlement_id", T.LongType(), False),
    T.StructField("transaction_id", T.LongType(), True),
    T.StructField("posting_date", T.DateType(), False),
    T.StructField("settled_amount", MONEY, False),
])

# Columns of the raw fact without its load time: the record as the processor sent it.
FACT_COLUMNS = [f.name for f in FACT_TRANSACTIONS.fields if f.name != "loaded_at"]
