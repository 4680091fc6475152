"""Checks of the stored ledger: what reports leave out, what may be doubled, what was never loaded.

Plan shape: transactions are reduced to one row per account and day, or per account and
month, before they meet snapshots, gaps or reports. Lookups along time are running
windows over such rows, never joins on date ranges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foyer.functions.dates import month_end
from foyer.functions.text import fold
from foyer.operators.balances import ACCOUNT_RECONCILIATION_SQL, account_reconciliation
from foyer.operators.cleaning import with_clean_payee
from foyer.operators.rules import with_memo_matches
from foyer.operators.spending import RESOLVE_CATEGORY_SQL, TRANSACTIONS_MONTHLY_DETAILS_SQL, transactions_monthly_details

MONEY = "decimal(28,2)"


def report_reconciliation(ledger: DataFrame, memo_rules: DataFrame, payee_rules: DataFrame,
                          monthly: DataFrame) -> DataFrame:
    """Why the monthly report's totals differ from the ledger, per account, month and direction.

    ``monthly`` is the output of ``transactions_monthly_details``. The report leaves out
    ignored transactions and those whose memo matches no pattern, and counts a
    transaction once for every pair of matching memo pattern and payee rule. In every
    row, the ledger's amount less the ignored and dropped parts plus the repeated one
    is the report's amount.
    """
    rules = payee_rules.groupBy(fold("payee").alias("payee_key"), "is_expense").agg(F.count(F.lit(1)).alias("rules"))
    counted = with_memo_matches(ledger.select("id", "account_id", "date", "is_expense", "amount", "memo",
                                              fold("clean_payee").alias("payee_key"), "user_ignore_transaction"),
                                memo_rules).join(rules, ["payee_key", "is_expense"], "left")
    times = F.size("memo_matches") * F.coalesce("rules", F.lit(1))
    ignored, amount = F.col("user_ignore_transaction"), F.col("amount")
    keys = ["account_id", "month_last_day", "is_expense"]

    def total(part) -> F.Column:
        return F.coalesce(F.sum(part), F.lit(0)).cast(MONEY)

    parts = counted.groupBy("account_id", month_end("date").alias("month_last_day"), "is_expense").agg(
        total(amount).alias("ledger_amount"), total(F.when(ignored, amount)).alias("ignored_amount"),
        total(F.when(~ignored & (times == 0), amount)).alias("dropped_amount"),
        total(F.when(~ignored & (times > 1), (times - 1) * amount)).alias("repeated_amount"))
    reported = monthly.groupBy(*keys).agg(F.sum("amount").alias("reported"))
    return parts.join(reported, keys, "left").select(
        *parts.columns, F.coalesce("reported", F.lit(0)).cast(MONEY).alias("report_amount"))


def duplicate_transactions(ledger: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Transactions that look like an earlier one, and whether the statement balances confirm a double load.

    Look-alikes share account, date, direction and amount; the one with the smallest id
    is taken for the original. They are confirmed if removing all of an account's
    look-alikes before a statement's balance would explain that balance.
    """
    keys = ["account_id", "date", "is_expense", "amount"]
    groups = ledger.filter("amount <> 0").groupBy(*keys).agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    listed = ledger.select("id", *keys).join(groups, keys).filter("id <> first_id")
    signed = F.when(F.col("is_expense"), F.col("amount")).otherwise(-F.col("amount"))
    surplus = listed.groupBy("account_id", "date").agg(F.sum(signed).alias("surplus"))
    balances = account_reconciliation(snapshots, ledger).select(
        "account_id", "date", F.struct("date", "unexplained_amount").alias("snapshot"))
    days = surplus.unionByName(balances, allowMissingColumns=True).groupBy("account_id", "date").agg(
        F.max("surplus").alias("surplus"), F.max("snapshot").alias("snapshot"))
    coming = Window.partitionBy("account_id").orderBy("date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    dated = days.withColumn("snapshot", F.first("snapshot", ignorenulls=True).over(coming)).filter("surplus IS NOT NULL")
    in_period = Window.partitionBy("account_id", "snapshot.date")
    unexplained = F.col("snapshot.unexplained_amount")
    judged = dated.select("account_id", "date", unexplained.alias("unexplained_amount"), (
        (unexplained != 0) & (unexplained == F.sum("surplus").over(in_period))).alias("is_confirmed"))
    return listed.join(judged, ["account_id", "date"]).select(
        "id", "first_id", *keys[:2], "amount", "is_expense", "unexplained_amount", "is_confirmed")


def statement_gaps(blocks: DataFrame, ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Periods after an account's first statement that no statement covers, with the transactions stored in them.

    ``blocks`` has ``account_id``, ``covers_from`` and ``covers_to`` for each statement; one
    that lacks a date or ends before it starts covers nothing.
    """
    spans = blocks.filter("account_id IS NOT NULL AND covers_from <= covers_to").select(
        "account_id", "covers_from", "covers_to").distinct()
    by_start = Window.partitionBy("account_id").orderBy("covers_from", "covers_to")
    until = F.max("covers_to").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    following = F.lead("covers_from").over(by_start)
    gaps = spans.select("account_id", F.date_add(until, 1).alias("gap_start"), F.least(
        F.coalesce(F.date_sub(following, 1), F.lit(as_of)), F.lit(as_of)).alias("gap_end")).filter("gap_start <= gap_end")
    daily = ledger.groupBy("account_id", "date").agg(F.count(F.lit(1)).alias("n"))
    both = gaps.withColumn("date", F.col("gap_start")).unionByName(daily, allowMissingColumns=True)
    so_far = Window.partitionBy("account_id").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = both.select("account_id", "date", "n", F.last(F.when(
        F.col("gap_start").isNotNull(), F.struct("gap_start", "gap_end")), ignorenulls=True).over(so_far).alias("gap"))
    return within.filter("date <= gap.gap_end").groupBy("account_id", "gap").agg(F.sum("n").alias("n")).select(
        "account_id", "gap.gap_start", "gap.gap_end",
        (F.datediff("gap.gap_end", "gap.gap_start") + 1).cast("int").alias("days"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("stored_transactions"))


def recleaned(ledger: DataFrame, payee_rules: DataFrame) -> DataFrame:
    """The ledger with every clean payee as today's rules give it; all other columns stay as they are."""
    return with_clean_payee(ledger.drop("clean_payee"), payee_rules).select(*ledger.columns)


def category_changes(before: DataFrame, after: DataFrame, memo_rules: DataFrame, payee_rules: DataFrame,
                     categories: DataFrame) -> DataFrame:
    """How the monthly category totals differ between two versions of the ledger that differ in clean payees.

    One row per month, direction and category whose totals differ. Only the rows whose
    clean payee changed go through the report a second time.
    """
    keys = ["month_last_day", "is_expense", "category_id"]

    def totals(ledger: DataFrame, name: str) -> DataFrame:
        return transactions_monthly_details(ledger, memo_rules, payee_rules, categories).groupBy(*keys).agg(
            F.sum("amount").alias(name))

    new = after.select("id", F.col("clean_payee").alias("new_clean_payee"))
    changed = before.join(new, ["id"]).filter(~F.col("clean_payee").eqNullSafe(F.col("new_clean_payee")))
    lost = totals(changed.drop("new_clean_payee"), "lost")
    gained = totals(changed.drop("clean_payee").withColumnRenamed("new_clean_payee", "clean_payee"), "gained")
    moved = lost.unionByName(gained, allowMissingColumns=True).unionByName(
        totals(before, "amount_before"), allowMissingColumns=True).groupBy(*keys).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("amount_before", "lost", "gained")])
    difference = F.col("gained") - F.col("lost")
    return moved.filter(difference != 0).select(
        *keys, F.col("amount_before").cast(MONEY).alias("amount_before"),
        (F.col("amount_before") + difference).cast(MONEY).alias("amount_after"), difference.cast(MONEY).alias("difference"))


# Reference SQL (DuckDB).
REPORT_RECONCILIATION_SQL = f"""
WITH n AS (SELECT id, count(*) AS n FROM ({RESOLVE_CATEGORY_SQL}) GROUP BY id),
t AS (SELECT l.*, last_day(date) AS m, coalesce(n.n, 0) AS n FROM ledger_entries l LEFT JOIN n USING (id)),
r AS (SELECT account_id, month_last_day AS m, is_expense, sum(amount) AS a FROM ({TRANSACTIONS_MONTHLY_DETAILS_SQL})
      GROUP BY ALL)
SELECT t.account_id, t.m, t.is_expense, sum(amount), coalesce(sum(amount) FILTER (user_ignore_transaction), 0),
       coalesce(sum(amount) FILTER (NOT user_ignore_transaction AND n = 0), 0),
       coalesce(sum((n - 1) * amount) FILTER (n > 1), 0), coalesce(any_value(r.a), 0)
FROM t LEFT JOIN r ON r.account_id = t.account_id AND r.m = t.m AND r.is_expense = t.is_expense
GROUP BY t.account_id, t.m, t.is_expense
"""

DUPLICATE_TRANSACTIONS_SQL = f"""
WITH l AS (
  SELECT *, min(id) OVER (PARTITION BY account_id, date, is_expense, amount) AS first_id
  FROM ledger_entries WHERE amount <> 0),
r AS (SELECT * FROM ({ACCOUNT_RECONCILIATION_SQL}) r(account_id, date, v, b, d, unexplained, ok)),
d AS (
  SELECT l.*, (SELECT min(date) FROM r WHERE r.account_id = l.account_id AND r.date >= l.date) AS snapshot
  FROM l WHERE id <> first_id)
SELECT d.id, d.first_id, d.account_id, d.date, d.amount, d.is_expense, r.unexplained,
       r.unexplained <> 0 AND r.unexplained = (
         SELECT sum(CASE WHEN e.is_expense THEN e.amount ELSE -e.amount END) FROM d e
         WHERE e.account_id = d.account_id AND e.snapshot = d.snapshot)
FROM d LEFT JOIN r ON r.account_id = d.account_id AND r.date = d.snapshot
"""
