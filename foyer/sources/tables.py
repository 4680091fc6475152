"""Readers for the stored tables.

A store folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers select columns by name, so Catalyst prunes the scan to what each
query uses and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Tables of the household store and the raw inbox listing.
TABLES = (
    "spend_categories",
    "payee_rules",
    "memo_rules",
    "category_budgets",
    "bank_accounts",
    "ledger_entries",
    "balance_snapshots",
    "instruments",
    "daily_bars",
    "security_trades",
    "recurring_plans",
    "loan_terms",
    "landed_files",
)


def table_path(root: str, name: str) -> str:
    """Location of a stored table under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables of one store folder: ``Tables(spark, root).ledger_entries``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
