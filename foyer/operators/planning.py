"""Looking ahead: budgets against spending, expected cash, and payments that deserve a plan.

Plan shape: the ledger is reduced to months (or to days, where a date matters) before
anything is joined to it, so budgets, plans and snapshots meet rows whose number is
bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foyer.functions.dates import month_end, month_start
from foyer.functions.text import fold
from foyer.operators.balances import latest_balance
from foyer.operators.budget import EXPAND_PLANS_SQL, expand_plans
from foyer.operators.spending import TRANSACTIONS_MONTHLY_DETAILS_SQL

MONEY = "decimal(28,2)"
MONTHS_AHEAD = 12
MONTHS_IN_A_ROW = 6


def budgets_in_force(budgets: DataFrame, months: DataFrame) -> DataFrame:
    """Budget of each category in each of ``months``: ``month_last_day, category_id, budget_amount``.

    A budget holds for whole months, from the month it starts in until a later one
    replaces it.
    """
    monthly = budgets.groupBy("category_id", month_start("start_date").alias("from_month")).agg(
        F.max_by("amount", F.struct("start_date", "id")).alias("budget_amount"))
    replaced = F.lead("from_month").over(Window.partitionBy("category_id").orderBy("from_month"))
    last = month_start(months.agg(F.max("month_last_day")).scalar())
    spans = monthly.withColumn("to_month", F.coalesce(F.add_months(replaced, -1), last)).withColumn(
        "to_month", F.least("to_month", last)).filter("from_month <= to_month")
    each = spans.select("category_id", "budget_amount", F.explode(F.transform(
        F.sequence("from_month", "to_month", F.expr("INTERVAL 1 MONTH")), F.last_day)).alias("month_last_day"))
    return each.join(months, ["month_last_day"], "left_semi")


def category_budget_vs_actual(monthly: DataFrame, budgets: DataFrame) -> DataFrame:
    """Each month's spending per category against the budget in force.

    ``monthly`` is the output of ``transactions_monthly_details``. A budget covers
    its own category only, not the categories below it. A category without spending
    has the amount 0, one without a budget has NULL in the budget columns.
    """
    actual = monthly.filter("is_expense").groupBy("month_last_day", "category_id").agg(
        F.sum("amount").alias("actual_amount"))
    budget = budgets_in_force(budgets, actual.select("month_last_day").distinct())
    both = actual.join(budget, ["month_last_day", "category_id"], "full").withColumn(
        "actual_amount", F.coalesce("actual_amount", F.lit(0)).cast(MONEY))
    return both.select(
        "month_last_day", "category_id", "budget_amount", "actual_amount",
        (F.col("budget_amount") - F.col("actual_amount")).cast(MONEY).alias("remaining_amount"),
        F.try_divide(F.col("actual_amount").cast("double"), F.col("budget_amount").cast("double")).alias("used_rate"))


def opening_cash(snapshots: DataFrame, ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """One row with all accounts' cash on ``as_of``: their latest snapshots and what has moved since."""
    until = F.col("date") <= F.lit(as_of)
    signed = F.when(F.col("is_expense"), -F.col("amount")).otherwise(F.col("amount"))
    flows = ledger.filter(until).groupBy("account_id", F.col("date").alias("day")).agg(F.sum(signed).alias("flow"))
    latest = latest_balance(snapshots.filter(until))
    moved = latest.join(flows, ["account_id"]).filter("day > date").agg(F.sum("flow"))
    return latest.agg((F.coalesce(F.sum("value"), F.lit(0)) + F.coalesce(moved.scalar(), F.lit(0))).alias("cash"))


def cash_flow_forecast(plans: DataFrame, snapshots: DataFrame, ledger: DataFrame, as_of: dt.date,
                       months: int = MONTHS_AHEAD) -> DataFrame:
    """Income, expenses and cash expected in each of the coming months from the recurring plans.

    Plans without an end go on. A month without dues has zeros and keeps the cash
    of the month before.
    """
    first = F.add_months(month_start(F.lit(as_of)), 1)
    last_day = (dt.date(as_of.year + (as_of.month + months) // 12, (as_of.month + months) % 12 + 1, 1)
                - dt.timedelta(1))
    spine = plans.sparkSession.range(months).select(
        F.last_day(F.add_months(first, F.col("id").cast("int"))).alias("month_last_day"))
    dues = expand_plans(plans, last_day).filter(
        (F.col("due_month_last_day") >= first) & (F.col("due_month_last_day") <= F.lit(last_day)))
    monthly = dues.groupBy(F.col("due_month_last_day").alias("month_last_day")).agg(
        *[F.sum(F.when(side, F.col("due_amount"))).alias(name)
          for name, side in (("income", ~F.col("is_expense")), ("expense", F.col("is_expense")))])
    rows = spine.join(monthly, ["month_last_day"], "left").select(
        "month_last_day", *[F.coalesce(c, F.lit(0)).cast(MONEY).alias(f"{c}_amount") for c in ("income", "expense")])
    rows = rows.withColumn("net_amount", (F.col("income_amount") - F.col("expense_amount")).cast(MONEY))
    # One row per forecast month.
    so_far = Window.orderBy("month_last_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("projected_value", (
        F.sum("net_amount").over(so_far) + opening_cash(snapshots, ledger, as_of).scalar()).cast(MONEY))


def suggest_recurring_plans(ledger: DataFrame, plans: DataFrame, as_of: dt.date,
                            months: int = MONTHS_IN_A_ROW) -> DataFrame:
    """A plan for each payee paid, or paying, in every one of the last months without one in force.

    The months before that of ``as_of`` count, over all accounts. The amount is the
    lower median of the monthly totals, the due day that of the months' first payment
    days, so one odd month doesn't matter. Payees are compared without case and accents.
    """
    this_month = month_start(F.lit(as_of))
    recent = ledger.filter(
        (F.col("date") >= F.add_months(this_month, -months)) & (F.col("date") < this_month)
        & ~F.col("user_ignore_transaction") & (F.col("amount") != 0) & F.col("clean_payee").isNotNull())
    key = fold("clean_payee").alias("payee_key")
    monthly = recent.groupBy(key, "is_expense", month_end("date").alias("month")).agg(
        F.min("clean_payee").alias("payee"), F.sum("amount").alias("total"), F.min(F.day("date")).alias("first_day"),
        F.count(F.lit(1)).alias("transactions"), F.max("date").alias("last_date"))

    def lower_median(column: str):
        return F.get(F.sort_array(F.collect_list(column)), F.lit((months - 1) // 2))

    steady = monthly.groupBy("payee_key", "is_expense").agg(
        F.min("payee").alias("payee"), lower_median("total").cast(MONEY).alias("amount"),
        lower_median("first_day").cast("int").alias("due_day"), F.sum("transactions").alias("transactions"),
        F.max("last_date").alias("last_date"), F.count(F.lit(1)).alias("months")).filter(F.col("months") == months)
    in_force = plans.filter((F.col("start_date") <= F.lit(as_of))
                            & F.coalesce(F.col("end_date") >= F.lit(as_of), F.lit(True))).select(
        fold("payee").alias("payee_key"), "is_expense")
    return steady.join(in_force, ["payee_key", "is_expense"], "left_anti").select(
        "payee", "is_expense", "amount", "due_day", "transactions", "last_date")


# Reference SQL (DuckDB): the budget as a lookup per month, dues from the expanded plans.
CATEGORY_BUDGET_VS_ACTUAL_SQL = f"""
WITH actual AS (
  SELECT month_last_day, category_id, sum(amount) AS a
  FROM ({TRANSACTIONS_MONTHLY_DETAILS_SQL}) WHERE is_expense GROUP BY ALL),
keys AS (
  SELECT month_last_day, category_id FROM actual
  UNION SELECT m.month_last_day, b.category_id
  FROM (SELECT DISTINCT month_last_day FROM actual) m JOIN category_budgets b ON b.start_date <= m.month_last_day),
rows AS (
  SELECT k.month_last_day, k.category_id,
         (SELECT b.amount FROM category_budgets b WHERE b.category_id = k.category_id
          AND b.start_date <= k.month_last_day ORDER BY b.start_date DESC, b.id DESC LIMIT 1) AS budget,
         coalesce(a.a, 0) AS actual
  FROM keys k LEFT JOIN actual a
    ON a.month_last_day = k.month_last_day AND a.category_id IS NOT DISTINCT FROM k.category_id)
SELECT month_last_day, category_id, budget, actual, budget - actual,
       CASE WHEN budget <> 0 THEN CAST(actual AS DOUBLE) / CAST(budget AS DOUBLE) END FROM rows
"""

CASH_FLOW_FORECAST_SQL = f"""
WITH spine AS (
  SELECT last_day(:as_of + to_months(CAST(i AS INTEGER))) AS month_last_day FROM range(1, 13) t(i)),
dues AS ({EXPAND_PLANS_SQL.replace(":as_of", "last_day(:as_of + INTERVAL 12 MONTH)")}),
latest AS (
  SELECT account_id, max(date) AS date, arg_max(value, date) AS value FROM balance_snapshots
  WHERE date <= :as_of GROUP BY account_id),
opening AS (
  SELECT coalesce((SELECT sum(value) FROM latest), 0) + coalesce((
    SELECT sum(CASE WHEN t.is_expense THEN -t.amount ELSE t.amount END)
    FROM ledger_entries t JOIN latest l ON l.account_id = t.account_id AND t.date > l.date AND t.date <= :as_of), 0) AS v),
monthly AS (
  SELECT s.month_last_day, coalesce(sum(d.due_amount) FILTER (NOT d.is_expense), 0) AS income,
         coalesce(sum(d.due_amount) FILTER (d.is_expense), 0) AS expense
  FROM spine s LEFT JOIN dues d ON d.due_month_last_day = s.month_last_day GROUP BY s.month_last_day)
SELECT month_last_day, income, expense, income - expense,
       (SELECT v FROM opening) + sum(income - expense) OVER (ORDER BY month_last_day) FROM monthly
"""

SUGGEST_RECURRING_PLANS_SQL = """
WITH recent AS (
  SELECT *, strip_accents(lower(clean_payee)) AS k, last_day(date) AS m FROM ledger_entries
  WHERE date >= date_trunc('month', :as_of) - INTERVAL 6 MONTH AND date < date_trunc('month', :as_of)
    AND NOT user_ignore_transaction AND amount <> 0 AND clean_payee IS NOT NULL),
monthly AS (
  SELECT k, is_expense, m, min(clean_payee) AS payee, sum(amount) AS total, min(day(date)) AS first_day,
         count(*) AS n, max(date) AS last_date FROM recent GROUP BY k, is_expense, m)
SELECT min(payee), is_expense, list_sort(list(total))[3], list_sort(list(first_day))[3], sum(n), max(last_date)
FROM monthly
WHERE NOT EXISTS (
  SELECT 1 FROM recurring_plans p WHERE strip_accents(lower(p.payee)) = k AND p.is_expense = monthly.is_expense
    AND p.start_date <= :as_of AND (p.end_date IS NULL OR p.end_date >= :as_of))
GROUP BY k, is_expense HAVING count(*) = 6
"""
