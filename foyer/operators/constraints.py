"""Constraint checks on a load batch: the store's integrity rules as queries.

Each rule returns the offending rows of the batch as ``table, rule, row_key,
detail``.  Not-null, enum, length and range rules are checked together in one
pass over the rows; uniqueness is a grouped count on the key (map-side
combined); foreign keys are anti-joins against the parent table's keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Rules:
    """Integrity rules of one table."""
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    foreign: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent column)
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)
    max_length: dict[str, int] = field(default_factory=dict)
    digits: dict[str, int] = field(default_factory=dict)  # digits that a number may have before its point


# The store's rules, per table.
RULES = {
    "bank_accounts": Rules(
        key=("id",), not_null=("id", "name", "account_type", "currency", "is_checking_account"), unique=(("id",),),
        max_length={"name": 128, "account_type": 45, "abbreviation": 16, "currency": 4}),
    "ledger_entries": Rules(
        key=("id",), not_null=("id", "account_id", "date", "amount", "is_expense", "user_ignore_transaction"),
        unique=(("id",),), foreign=(("account_id", "bank_accounts", "id"),),
        max_length={"payee": 256, "clean_payee": 128, "memo": 256},
        digits={"amount": 8}),
    "balance_snapshots": Rules(
        key=("id",), not_null=("id", "account_id", "date", "value"), unique=(("id",), ("account_id", "date")),
        foreign=(("account_id", "bank_accounts", "id"),), digits={"value": 8}),
    "instruments": Rules(
        key=("isin",), not_null=("isin", "ticker", "name", "type", "currency"), unique=(("isin",),),
        max_length={"isin": 12, "ticker": 32, "name": 128, "type": 32, "market": 64, "currency": 4}),
    "security_trades": Rules(
        key=("id",), not_null=("id", "date", "isin", "operation_type", "quantity", "net_amount", "gross_amount",
                               "net_unit_price", "account_id"),
        unique=(("id",),), foreign=(("isin", "instruments", "isin"), ("account_id", "bank_accounts", "id")),
        enums={"operation_type": ("purchase", "sale", "tax")},
        digits={"net_amount": 6, "gross_amount": 6, "net_unit_price": 6, "gross_unit_price": 6, "fees": 8}),
    "daily_bars": Rules(
        key=("id",), not_null=("id", "isin", "date"), unique=(("id",), ("isin", "date")),
        foreign=(("isin", "instruments", "isin"),),
        digits={"open_price": 6, "close_price": 6, "high": 6, "low": 6}),
}


def _row_key(cols: tuple[str, ...]) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


def broken_row_rules(rules: Rules) -> Column:
    """The rules a row breaks by itself, as an array of ``rule, detail``."""
    def broken(condition: Column, rule: str, detail: Column) -> Column:
        return F.when(condition, F.struct(F.lit(rule).alias("rule"), detail.cast("string").alias("detail")))

    found = [broken(F.col(c).isNull(), f"{c} is not null", F.lit(None)) for c in rules.not_null]
    found += [broken(~F.col(c).isin(*values), f"{c} in {', '.join(values)}", F.col(c))
              for c, values in rules.enums.items()]
    found += [broken(F.length(c) > n, f"{c} at most {n} characters", F.length(c))
              for c, n in rules.max_length.items()]
    found += [broken(F.abs(c) >= 10 ** n, f"{c} has at most {n} digits before the point", F.col(c))
              for c, n in rules.digits.items()]
    return F.array_compact(F.array(*found))


def row_rejects(table: str, batch: DataFrame) -> DataFrame:
    """Rows of ``batch`` that break a rule by themselves: ``table, rule, row_key, detail``."""
    rules = RULES[table]
    return batch.select(_row_key(rules.key).alias("row_key"), F.explode(broken_row_rules(rules)).alias("b")).select(
        F.lit(table).alias("table"), "b.rule", "row_key", "b.detail")


def check_constraints(table: str, batch: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Rows of ``batch`` that break a rule of ``table``: ``table, rule, row_key, detail``."""
    rules = RULES[table]
    key = _row_key(rules.key)
    out = [row_rejects(table, batch)]

    def rejects(df: DataFrame, rule: str, detail: Column) -> None:
        out.append(df.select(F.lit(table).alias("table"), F.lit(rule).alias("rule"), key.alias("row_key"),
                             detail.cast("string").alias("detail")))

    for cols in rules.unique:
        present = F.lit(True)
        for c in cols:
            present = present & F.col(c).isNotNull()
        counts = batch.filter(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
        dupes = batch.join(counts, list(cols))
        rejects(dupes, f"({', '.join(cols)}) is unique", F.col("n"))
    for c, parent, parent_col in rules.foreign:
        keys = parents[parent].select(F.col(parent_col).alias(c)).distinct()
        orphans = batch.filter(F.col(c).isNotNull()).join(keys, [c], "left_anti")
        rejects(orphans, f"{c} references {parent}.{parent_col}", F.col(c))
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result


def check_store(tables: dict[str, DataFrame]) -> DataFrame:
    """All rules of all checked tables, each table taken as a batch against the others."""
    out = None
    for name in RULES:
        part = check_constraints(name, tables[name], tables)
        out = part if out is None else out.unionByName(part)
    return out
