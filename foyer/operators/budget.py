"""Recurring plans: expected payments reconciled with actual transactions.

A plan (rent, salary, a subscription) is expanded into its due months with a
running amount due; transactions are assigned to the plan they pay with a
running amount paid; each due is settled by the first payment whose running
total covers it (first in, first out), so one large payment can settle
several dues and a partial one settles none.

Plan shape: the best plan is worked out once for each payee, direction and
month (day by day where a plan starts or ends), so the assignment is an
equi-join with one row per month, however many plans share a payee.
Payments are summed per plan and day before the running total, so a window
holds at most one row per day however many transactions a plan has.
Settlement merges dues and payments of a plan into one series ordered by
running amount and takes, for each due, the next payment in that order, so no
step pairs every due of a plan with every payment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foyer.functions.dates import month_end, months_between_ends
from foyer.functions.text import fold

# Frequency that steps one month; every other frequency steps one year.
MONTHLY = "monthly"
# Settlement statuses shown on the dashboard.
PAID = "Payé"
PAID_IN = "Payé en "
PENDING = "En attente"


def expand_plans(plans: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per due month of each plan, with the running amount due.

    ``n`` is the number of months from the start month to the end month (or
    the ``as_of`` month), at least 0; dues fall every ``step`` months from the
    start through ``ceil(n / step) * step``, so a yearly plan can get one due
    after its end date.
    """
    end = F.coalesce(F.col("end_date"), F.lit(as_of).cast("date"))
    n = F.greatest(months_between_ends(end, F.col("start_date")), F.lit(0))
    step = F.when(F.lower("frequency") == MONTHLY, F.lit(1)).otherwise(F.lit(12))
    dues = F.ceil(n / step).cast("int")
    expanded = plans.select(
        F.col("id").alias("plan_id"), "payee", "is_expense", "amount", "start_date", step.alias("step"),
        F.explode(F.sequence(F.lit(0), dues)).alias("j"))
    return expanded.select(
        "plan_id", "payee", "is_expense",
        F.last_day(F.add_months(F.trunc("start_date", "MM"), F.col("j") * F.col("step"))).alias("due_month_last_day"),
        F.col("amount").alias("due_amount"),
        (F.col("amount") * (F.col("j") + 1)).cast("decimal(28,2)").alias("total_due_amount"))


def _preferred_plans(plans: DataFrame, as_of: dt.date) -> DataFrame:
    """The plan that payments of a payee, direction and month go to: ``payee_key, is_expense, month, whole, days``.

    ``whole`` is the best plan of those that run through the whole month, and
    ``days`` maps days to the best one of those that start or end in it.
    """
    day, start, last = F.col("day"), F.col("start_date"), F.col("last_date")
    first_month, last_month = F.trunc(start, "MM"), F.trunc(last, "MM")
    one_month = F.make_interval(months=F.lit(1))
    edges = F.when(first_month == last_month, F.sequence(start, last)).otherwise(
        F.concat(F.sequence(start, F.last_day(start)), F.sequence(last_month, last)))
    between = F.when(F.add_months(first_month, 1) < last_month, F.sequence(
        F.add_months(first_month, 1), F.add_months(last_month, -1), one_month)).otherwise(F.array().cast("array<date>"))
    running = plans.select(
        fold(F.col("payee")).alias("payee_key"), "is_expense", "start_date",
        F.coalesce(F.add_months("end_date", 1), F.lit(as_of).cast("date")).alias("last_date"),
        F.struct(F.col("end_date").isNotNull().alias("has_end"), F.col("end_date").alias("plan_end"),
                 F.col("id").alias("plan_id")).alias("plan")).filter(start <= last)
    periods = running.select("payee_key", "is_expense", "plan", F.explode(F.concat(
        F.transform(edges, lambda d: F.struct(d.alias("day"), F.lit(False).alias("is_month"))),
        F.transform(between, lambda d: F.struct(d.alias("day"), F.lit(True).alias("is_month"))))).alias("p"))
    best = periods.groupBy("payee_key", "is_expense", "p.day", "p.is_month").agg(F.min("plan").alias("plan"))
    return best.groupBy("payee_key", "is_expense", F.trunc(day, "MM").alias("month")).agg(
        F.min(F.when(F.col("is_month"), F.col("plan"))).alias("whole"),
        F.map_from_entries(F.collect_list(F.when(~F.col("is_month"), F.struct("day", "plan")))).alias("days"))


def _assigned_payments(plans: DataFrame, ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """The plan each transaction pays: ``payee_key, is_expense, month, transaction_id, plan_id, date, amount``."""
    tx = ledger.select(
        F.col("id").alias("transaction_id"), fold(F.col("clean_payee")).alias("payee_key"),
        "is_expense", F.trunc("date", "MM").alias("month"), "date", "amount")
    key = ["payee_key", "is_expense", "month"]
    matched = tx.join(_preferred_plans(plans, as_of), key).withColumn(
        "plan", F.least("whole", F.try_element_at("days", F.col("date")))).filter(F.col("plan").isNotNull())
    best = matched.groupBy(*key, "transaction_id", "date", "amount").agg(F.min("plan").alias("pick"))
    return best.select(*key, "transaction_id", F.col("pick.plan_id").alias("plan_id"), "date", "amount")


def _daily_totals(assigned: DataFrame) -> DataFrame:
    """One row per plan and payment day, with the plan's running total paid."""
    daily = assigned.groupBy("plan_id", "date").agg(F.sum("amount").alias("day_amount"))
    running = Window.partitionBy("plan_id").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.select("plan_id", "date", F.sum("day_amount").over(running).cast("decimal(28,2)").alias("total_paid_amount"))


def match_planned_payments(plans: DataFrame, ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Assign each transaction to the plan it pays, with the plan's running total paid.

    A transaction (ignored ones included) matches a plan with the same
    direction whose payee equals its clean payee ignoring case and accents,
    dated from the plan's start to one month after its end (or ``as_of``).
    Among several plans the earliest end date wins, open-ended first, then the
    smallest id.  Rows of one date share one running total.
    """
    assigned = _assigned_payments(plans, ledger, as_of)
    return assigned.join(_daily_totals(assigned), ["plan_id", "date"]).select(
        "transaction_id", "plan_id", "date", F.col("amount").alias("paid_amount"), "total_paid_amount")


def _days_paid(assigned: DataFrame) -> DataFrame:
    """One row per plan and payment day: what was paid, and the day's first payment by id.

    A plan has one payee and direction, so its payments of a month are together already and needn't be sent again.
    """
    return assigned.groupBy("payee_key", "is_expense", "month", "plan_id", "date").agg(
        F.sum("amount").alias("day_amount"), F.min(F.struct("transaction_id", "amount")).alias("first"))


def settle_dues(dues: DataFrame, days: DataFrame) -> DataFrame:
    """Attach to each due the first payment whose running total covers it.

    Dues and payment days of a plan are merged into one series ordered by running
    amount (a due before a payment of the same amount, payments by date then
    id); each due takes the next payment after it in that series.  Running
    paid totals never decrease along payment order, so that payment is the
    earliest one covering the due.  The running totals are worked out in the
    same series, so a plan's rows are brought together once.
    """
    due_rows = dues.select(
        "plan_id", "payee", "is_expense", "due_month_last_day", "due_amount", "total_due_amount")
    pay_rows = days.select("plan_id", "date", "day_amount", F.col("first.transaction_id").alias("transaction_id"),
                           F.col("first.amount").cast("decimal(18,2)").alias("paid_amount"))
    series = due_rows.unionByName(pay_rows, allowMissingColumns=True)
    # All rows of a date share one total, and dues have no date.
    by_date = Window.partitionBy("plan_id").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    is_due = F.col("date").isNull()
    paid = series.withColumn("total_paid_amount", F.sum("day_amount").over(by_date).cast("decimal(28,2)"))
    # Scanning the series backwards, the next payment is the last one seen so
    # far: a running frame, linear in the plan's history.
    backwards = Window.partitionBy("plan_id").orderBy(
        F.desc(F.when(is_due, F.col("total_due_amount")).otherwise(F.col("total_paid_amount"))), F.asc(is_due),
        F.desc("date"), F.desc("transaction_id")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    payment = F.when(~is_due, F.struct("date", "transaction_id", "paid_amount", "total_paid_amount"))
    settled = paid.withColumn("settled_by", F.last(payment, ignorenulls=True).over(backwards))
    return settled.filter(is_due).select(*due_rows.columns, "settled_by")


def planned_transactions_history(plans: DataFrame, ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Running due versus paid per plan, and when and how each due was settled."""
    dues = expand_plans(plans, as_of)
    # Payments of one day share one running total, so only the day's first can settle a due.
    settled = settle_dues(dues, _days_paid(_assigned_payments(plans, ledger, as_of)))
    paid_month = month_end(F.col("settled_by.date"))
    status = (F.when(F.col("settled_by").isNull(), F.lit(PENDING))
              .when(paid_month == F.col("due_month_last_day"), F.lit(PAID))
              .otherwise(F.concat(F.lit(PAID_IN), F.date_format(paid_month, "MM/yyyy"))))
    return settled.select(
        "plan_id", "is_expense", "due_amount",
        F.col("settled_by.paid_amount").alias("paid_amount"),
        "total_due_amount",
        F.col("settled_by.total_paid_amount").alias("total_paid_amount"),
        "payee", "due_month_last_day",
        paid_month.alias("paid_month_last_day"),
        status.alias("status"))


# Reference SQL (DuckDB): dues from a range of offsets, settlement as a
# correlated "first covering payment" lookup.
EXPAND_PLANS_SQL = """
WITH p AS (
  SELECT *, greatest(0, (year(coalesce(end_date, :as_of)) - year(start_date)) * 12
                        + month(coalesce(end_date, :as_of)) - month(start_date)) AS n,
         CASE WHEN lower(frequency) = 'monthly' THEN 1 ELSE 12 END AS step
  FROM recurring_plans
)
SELECT p.id AS plan_id, p.payee, p.is_expense,
       last_day(CAST(date_trunc('month', p.start_date) AS DATE) + to_months(CAST(j * p.step AS INTEGER)))
         AS due_month_last_day,
       p.amount AS due_amount, CAST(p.amount * (j + 1) AS DECIMAL(28,2)) AS total_due_amount
FROM p, range(0, CAST(ceil(p.n / p.step) AS BIGINT) + 1) AS r(j)
"""

MATCH_PLANNED_PAYMENTS_SQL = """
WITH m AS (
  SELECT l.id AS transaction_id, p.id AS plan_id, l.date, l.amount,
         row_number() OVER (PARTITION BY l.id ORDER BY p.end_date ASC NULLS FIRST, p.id) AS rn
  FROM ledger_entries l JOIN recurring_plans p
    ON strip_accents(lower(p.payee)) = strip_accents(lower(l.clean_payee)) AND p.is_expense = l.is_expense
   AND l.date >= p.start_date
   AND l.date <= coalesce(CAST(p.end_date + INTERVAL 1 MONTH AS DATE), :as_of)
)
SELECT transaction_id, plan_id, date, amount AS paid_amount,
       CAST(sum(amount) OVER (PARTITION BY plan_id ORDER BY date) AS DECIMAL(28,2)) AS total_paid_amount
FROM m WHERE rn = 1
"""

PLANNED_TRANSACTIONS_HISTORY_SQL = f"""
WITH dues AS ({EXPAND_PLANS_SQL}),
pay AS ({MATCH_PLANNED_PAYMENTS_SQL}),
s AS (
  SELECT d.*, (SELECT p.transaction_id FROM pay p
               WHERE p.plan_id = d.plan_id AND p.total_paid_amount >= d.total_due_amount
               ORDER BY p.date, p.transaction_id LIMIT 1) AS tx
  FROM dues d
)
SELECT s.plan_id, s.is_expense, s.due_amount, p.paid_amount, s.total_due_amount, p.total_paid_amount, s.payee,
       s.due_month_last_day, last_day(p.date) AS paid_month_last_day,
       CASE WHEN p.transaction_id IS NULL THEN 'En attente'
            WHEN last_day(p.date) = s.due_month_last_day THEN 'Payé'
            ELSE 'Payé en ' || strftime(p.date, '%m/%Y') END AS status
FROM s LEFT JOIN pay p ON p.transaction_id = s.tx
"""
