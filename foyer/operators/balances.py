"""Balance history: month-end cash rebuilt backwards from the latest snapshot.

Plan shape: flows are summed per (account, month) before anything else, so
the backward running sum is a window over one account's months (bounded by
the calendar) no matter how many transactions a busy account has.  The
earliest ledger date is a scalar subquery, evaluated once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foyer.functions.dates import month_end, month_start
from foyer.operators.portfolio import MONTHLY_HOLDINGS_VALUE_SQL


def latest_balance(snapshots: DataFrame) -> DataFrame:
    """Newest snapshot of each account: ``account_id, date, value``."""
    return (snapshots.groupBy("account_id")
            .agg(F.max("date").alias("date"), F.max_by("value", "date").alias("value")))


def earliest_ledger_date(ledger: DataFrame):
    """Scalar subquery: the earliest transaction date of any account."""
    return ledger.agg(F.min("date")).scalar()


def month_spine(snapshots: DataFrame, ledger: DataFrame) -> DataFrame:
    """Month ends from each account's latest snapshot back to the start of the ledger.

    From the month-end of the latest snapshot, each earlier month-end is added
    while the previous one is after the earliest ledger date, so the last row
    is the first month-end on or before it.
    """
    start = earliest_ledger_date(ledger)
    latest = latest_balance(snapshots).select("account_id", month_start("date").alias("m0"))
    months = (F.year("m0") - F.year(start)) * 12 + F.month("m0") - F.month(start)
    extra = F.when(F.last_day(start) != start, F.lit(1)).otherwise(F.lit(0))
    steps = F.greatest(months + extra, F.lit(0))
    return latest.select(
        "account_id",
        F.explode(F.sequence(F.lit(0), steps)).alias("k"), "m0",
    ).select("account_id", F.last_day(F.add_months("m0", -F.col("k"))).alias("month_last_day"))


def monthly_net_flow(ledger: DataFrame) -> DataFrame:
    """Income minus expenses per account and month, ignored transactions included."""
    signed = F.when(F.col("is_expense"), -F.col("amount")).otherwise(F.col("amount"))
    return (ledger.groupBy("account_id", month_end("date").alias("month_last_day"))
            .agg(F.sum(signed).cast("decimal(28,2)").alias("cash_flow")))


def cash_history(snapshots: DataFrame, ledger: DataFrame) -> DataFrame:
    """Month-end cash per account: latest snapshot minus the flows of all later months."""
    spine = month_spine(snapshots, ledger)
    flows = monthly_net_flow(ledger)
    latest = latest_balance(snapshots).select("account_id", F.col("value").alias("latest_value"))
    rows = (spine.select("account_id", "month_last_day", F.lit(True).alias("on_spine"),
                         F.lit(None).cast("decimal(28,2)").alias("cash_flow"))
            .unionByName(flows.join(latest.select("account_id"), ["account_id"], "left_semi")
                         .select("account_id", "month_last_day", F.lit(False).alias("on_spine"),
                                 "cash_flow")))
    index = (F.year("month_last_day") * 12 + F.month("month_last_day")).cast("long")
    later = Window.partitionBy("account_id").orderBy(index).rangeBetween(1, Window.unboundedFollowing)
    with_later = rows.withColumn("later_flows", F.sum("cash_flow").over(later))
    return (with_later.filter("on_spine").join(latest, ["account_id"])
            .select("account_id", "month_last_day",
                    (F.col("latest_value") - F.coalesce(F.col("later_flows"), F.lit(0)))
                    .cast("decimal(28,4)").alias("value")))


def balance_history(snapshots: DataFrame, ledger: DataFrame, holdings_value: DataFrame) -> DataFrame:
    """Month-end value of every account: rebuilt cash balances and holdings values.

    ``holdings_value`` is ``monthly_holdings_value``; its rows count from the
    first month-end after the earliest ledger date.  The union is distinct, so
    an account with cash and holdings rows of different values keeps both.
    """
    start = earliest_ledger_date(ledger)
    cash = cash_history(snapshots, ledger)
    holdings = holdings_value.filter(F.col("month_last_day") > start).select(
        "account_id", "month_last_day", F.col("value").cast("decimal(28,4)").alias("value"))
    return (cash.unionByName(holdings).distinct()
            .select("account_id", "month_last_day", month_start("month_last_day").alias("month_first_day"),
                    "value"))


def account_reconciliation(snapshots: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every statement balance against the balance rebuilt from the ledger.

    The rebuilt value walks back from the account's latest snapshot.
    ``unexplained_amount`` is what the balance moved since the previous
    snapshot beyond the transactions in between: positive when income is
    missing or expenses are surplus, NULL for an account's first snapshot.

    Transactions are summed per account and day first, so a window holds one
    row per day of an account.
    """
    signed = F.when(F.col("is_expense"), -F.col("amount")).otherwise(F.col("amount"))
    days = (snapshots.select("account_id", "date", "value", F.lit(True).alias("is_snapshot"),
                             F.lit(None).cast("decimal(28,2)").alias("flow"))
            .unionByName(ledger.groupBy("account_id", "date").agg(F.sum(signed).cast("decimal(28,2)").alias("flow")),
                         allowMissingColumns=True)
            .groupBy("account_id", "date")
            .agg(F.max("value").alias("value"), F.max("is_snapshot").alias("is_snapshot"), F.sum("flow").alias("flow")))
    by_day = Window.partitionBy("account_id").orderBy("date")
    total = F.coalesce(F.sum("flow").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0))
    # Statement value less all flows so far: constant for as long as the ledger explains the balance.
    balances = days.withColumn("base", F.col("value") - total).filter("is_snapshot")
    latest = F.last("base").over(by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    difference = F.col("base") - latest
    unexplained = F.col("base") - F.lag("base").over(by_day)
    return balances.select(
        "account_id", "date", F.col("value").alias("statement_value"),
        (F.col("value") - difference).cast("decimal(28,2)").alias("rebuilt_value"),
        difference.cast("decimal(28,2)").alias("difference"),
        unexplained.cast("decimal(28,2)").alias("unexplained_amount"),
        (unexplained == 0).alias("is_reconciled"))


def overdraft_periods(accounts: DataFrame, snapshots: DataFrame, ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """When each checking account was below zero at the end of the day, for how long and how deeply.

    Balances are rebuilt from the account's latest snapshot. A balance holds until the
    next day with transactions, so only such days have a row before the periods are
    put together.
    """
    until = F.col("date") <= F.lit(as_of)
    signed = F.when(F.col("is_expense"), -F.col("amount")).otherwise(F.col("amount"))
    checking = accounts.filter("is_checking_account").select(F.col("id").alias("account_id"))
    known = snapshots.filter(until).join(checking, ["account_id"], "left_semi")
    days = known.select("account_id", "date", "value", F.lit(0).alias("flow")).unionByName(
        ledger.filter(until).groupBy("account_id", "date").agg(F.sum(signed).alias("flow")), allowMissingColumns=True)
    days = days.groupBy("account_id", "date").agg(F.max("value").alias("value"), F.sum("flow").alias("flow"))
    by_day = Window.partitionBy("account_id").orderBy("date")
    whole = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    summed = days.withColumn("total", F.sum("flow").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # What the latest snapshot has beyond the flows up to its day was there from the start.
    opening = F.last(F.col("value") - F.col("total"), ignorenulls=True).over(whole)
    ends = F.coalesce(F.date_sub(F.lead("date").over(by_day), 1), F.lit(as_of))
    spans = summed.select("account_id", "date", ends.alias("end_date"), (opening + F.col("total")).alias("balance"))
    run = F.count_if(F.col("balance") >= 0).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    length = F.datediff("end_date", "date") + 1
    periods = spans.withColumn("run", run).filter("balance < 0").groupBy("account_id", "run").agg(
        F.min("date").alias("start_date"), F.max("end_date").alias("end_date"), F.sum(length).cast("int").alias("days"),
        F.min("balance").cast("decimal(28,2)").alias("lowest_value"),
        F.sum(F.col("balance") * length).cast("decimal(28,2)").alias("summed_value"))
    return periods.drop("run").withColumn("is_open", F.col("end_date") == F.lit(as_of))


# Reference SQL (DuckDB): the spine as a recursive walk back from the latest
# snapshot, later flows as a correlated sum.
LATEST_BALANCE_SQL = """
SELECT account_id, date, value FROM balance_snapshots s
WHERE date = (SELECT max(date) FROM balance_snapshots b WHERE b.account_id = s.account_id)
"""

MONTH_SPINE_SQL = """
WITH RECURSIVE start AS (SELECT min(date) AS e FROM ledger_entries),
latest AS (SELECT account_id, max(date) AS d FROM balance_snapshots GROUP BY account_id),
spine(account_id, month_last_day) AS (
  SELECT account_id, last_day(d) FROM latest
  UNION ALL
  SELECT s.account_id, last_day(s.month_last_day - INTERVAL 1 MONTH)
  FROM spine s, start WHERE s.month_last_day > start.e
)
SELECT account_id, CAST(month_last_day AS DATE) AS month_last_day FROM spine
"""

MONTHLY_NET_FLOW_SQL = """
SELECT account_id, last_day(date) AS month_last_day,
       CAST(sum(CASE WHEN is_expense THEN -amount ELSE amount END) AS DECIMAL(28,2)) AS cash_flow
FROM ledger_entries GROUP BY account_id, last_day(date)
"""

BALANCE_HISTORY_SQL = f"""
WITH spine AS ({MONTH_SPINE_SQL}),
lb AS ({LATEST_BALANCE_SQL}),
flows AS ({MONTHLY_NET_FLOW_SQL}),
cash AS (
  SELECT s.account_id, s.month_last_day,
         CAST(lb.value - coalesce((SELECT sum(f.cash_flow) FROM flows f
                                   WHERE f.account_id = s.account_id AND f.month_last_day > s.month_last_day), 0)
              AS DECIMAL(28,4)) AS value
  FROM spine s JOIN lb ON lb.account_id = s.account_id
),
holdings AS (
  SELECT account_id, month_last_day, value FROM ({MONTHLY_HOLDINGS_VALUE_SQL})
  WHERE month_last_day > (SELECT min(date) FROM ledger_entries)
),
u AS (SELECT * FROM cash UNION SELECT * FROM holdings)
SELECT account_id, month_last_day, CAST(date_trunc('month', month_last_day) AS DATE) AS month_first_day, value
FROM u
"""

ACCOUNT_RECONCILIATION_SQL = """
WITH flows AS (SELECT account_id, date, CASE WHEN is_expense THEN -amount ELSE amount END AS flow
               FROM ledger_entries),
s AS (
  SELECT account_id, date, value,
         lag(date) OVER w AS previous_date, lag(value) OVER w AS previous_value,
         max(date) OVER (PARTITION BY account_id) AS latest_date
  FROM balance_snapshots WINDOW w AS (PARTITION BY account_id ORDER BY date)
),
r AS (
  SELECT s.account_id, s.date, s.value,
         (SELECT b.value FROM balance_snapshots b WHERE b.account_id = s.account_id AND b.date = s.latest_date)
         - coalesce((SELECT sum(flow) FROM flows f WHERE f.account_id = s.account_id
                     AND f.date > s.date AND f.date <= s.latest_date), 0) AS rebuilt,
         s.value - s.previous_value
         - coalesce((SELECT sum(flow) FROM flows f WHERE f.account_id = s.account_id
                     AND f.date > s.previous_date AND f.date <= s.date), 0) AS unexplained
  FROM s
)
SELECT account_id, date, value, rebuilt, value - rebuilt, unexplained, unexplained = 0 FROM r
"""

OVERDRAFT_PERIODS_SQL = """
WITH s AS (SELECT account_id, max(date) AS sd, arg_max(value, date) AS v, min(date) AS first FROM balance_snapshots
           WHERE date <= :as_of AND account_id IN (SELECT id FROM bank_accounts WHERE is_checking_account)
           GROUP BY account_id),
f AS (SELECT account_id, date, sum(CASE WHEN is_expense THEN -amount ELSE amount END) AS flow
      FROM ledger_entries WHERE date <= :as_of GROUP BY ALL),
d AS (
  SELECT account_id, sd, v, CAST(unnest(generate_series(
    least(first, coalesce((SELECT min(date) FROM f WHERE f.account_id = s.account_id), first)), :as_of,
    INTERVAL 1 DAY)) AS DATE) AS day FROM s),
c AS (SELECT d.*, sum(coalesce(flow, 0)) OVER (PARTITION BY d.account_id ORDER BY day) AS total
      FROM d LEFT JOIN f ON f.account_id = d.account_id AND f.date = d.day),
b AS (SELECT account_id, day, v + total - max(total) FILTER (day = sd) OVER (PARTITION BY account_id) AS balance FROM c),
r AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY account_id ORDER BY day) AS INTEGER) AS run
      FROM b WHERE balance < 0)
SELECT account_id, min(day), max(day), count(*), min(balance), sum(balance), max(day) = :as_of
FROM r GROUP BY account_id, run
"""
