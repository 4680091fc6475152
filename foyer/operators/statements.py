"""Rows derived from parsed statements and broker exports, before loading.

Dimensions (banks, currencies, account types, accounts, securities) are the
distinct values named in the files; transactions and operations are put in
their stored form.  All of it is row-local work plus ``distinct``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foyer.operators.cleaning import with_clean_payee

UNDEFINED = "Undefined"
BROKER_BANK = 0
BROKER_ACCOUNT_TYPE = "INVESTMENT"
BROKER_CURRENCY = "EUR"
CHECKING = "checking"


def derive_account_types(accounts: DataFrame) -> DataFrame:
    """Distinct account types (case kept), flagging checking accounts."""
    return (accounts.select(F.col("account_type").alias("name")).filter(F.col("name").isNotNull()).distinct()
            .withColumn("is_checking_account", F.lower("name").contains(CHECKING)))


def derive_accounts(accounts: DataFrame) -> DataFrame:
    """Distinct (bank, account, type, currency) named in statements, named Undefined."""
    return accounts.select(
        F.col("routing_number").try_cast("int").alias("bank_id"), F.col("account_id").alias("id"),
        F.col("account_type").alias("account_type_name"), F.col("currency").alias("currency_abbreviation"),
    ).distinct().withColumn("name", F.lit(UNDEFINED))


def derive_banks(accounts: DataFrame) -> DataFrame:
    """Distinct routing numbers named in statements, named Undefined."""
    return (accounts.select(F.col("routing_number").try_cast("int").alias("id")).distinct()
            .withColumn("name", F.lit(UNDEFINED)))


def derive_currencies(accounts: DataFrame) -> DataFrame:
    """Distinct currency codes named in statements."""
    return (accounts.select(F.col("currency").alias("abbreviation")).filter(F.col("abbreviation").isNotNull())
            .distinct().withColumn("name", F.lit(UNDEFINED)).withColumn("symbol", F.lit("-")))


def normalize_transactions(transactions: DataFrame, payee_rules: DataFrame) -> DataFrame:
    """Parsed statement transactions in stored form.

    ``id`` is the FITID as bigint (NULL when not an integer), ``is_expense``
    is amount <= 0 (zero is an expense), ``amount`` is unsigned and the clean
    payee comes from today's payee rules.
    """
    base = transactions.select(
        "path", "modified_at", "position", F.col("transaction_id").try_cast("bigint").alias("id"), "account_id", "date",
        "payee", "memo", (F.col("amount") <= 0).alias("is_expense"), F.abs("amount").alias("amount"))
    return with_clean_payee(base, payee_rules).select(
        "path", "modified_at", "position", "id", "account_id", "date", "payee", "memo", "is_expense", "amount",
        "clean_payee")


def derive_broker_accounts(account_ids: DataFrame) -> DataFrame:
    """Investment accounts broker exports refer to."""
    return (account_ids.select(F.col("account_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
            .select("id", F.lit(BROKER_BANK).alias("bank_id"), F.lit(BROKER_ACCOUNT_TYPE).alias("account_type"),
                    F.lit(BROKER_CURRENCY).alias("currency"), F.lit(UNDEFINED).alias("name")))


def derive_securities(rows: DataFrame) -> DataFrame:
    """Distinct (name, isin) pairs named in broker rows with an ISIN."""
    return (rows.filter(F.coalesce(F.col("isin"), F.lit("")) != "")
            .select(F.col("valeur").alias("name"), "isin").distinct()
            .select("name", "isin", F.lit(BROKER_CURRENCY).alias("currency_abbr"),
                    F.lit(UNDEFINED).alias("ticker"), F.lit(UNDEFINED).alias("type")))
