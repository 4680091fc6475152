"""Net-worth summary: gross assets, loans, income, expenses and saving per month.

Every input is already one row per month (or per account and month) when it
reaches this module, so the joins here are between small per-month tables.
The recent-months cut is applied last: the backward balance rebuild and the
running windows upstream always see the whole history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foyer.functions.dates import month_start

# Number of past months the summary shows.
RECENT_MONTHS = 15


def monthly_gross_assets(history: DataFrame) -> DataFrame:
    """Sum of all account values per month-end (``balance_history`` rows)."""
    return history.groupBy("month_last_day").agg(
        F.sum("value").cast("decimal(28,4)").alias("gross_asset_value"))


def monthly_loans(schedule: DataFrame) -> DataFrame:
    """Outstanding loan balance per month-end, summed over loans."""
    return schedule.groupBy("month_last_day").agg(
        F.sum("end_month_total_due_amount").alias("loaned_amount"))


def global_finance_data(history: DataFrame, income_expense: DataFrame, schedule: DataFrame,
                        as_of: dt.date, months: int = RECENT_MONTHS, missing_as_zero: bool = False) -> DataFrame:
    """Monthly net-worth summary for month-ends after the month ``months`` before ``as_of``.

    Net assets are gross assets minus outstanding loans, rounded to cents;
    saving is income minus expenses and the saving rate is saving / income.
    A month without loans, income or expenses has NULL there and in what follows
    from it, or 0 with ``missing_as_zero``.
    """
    cutoff = F.last_day(F.add_months(F.lit(as_of).cast("date"), -months))
    gross = monthly_gross_assets(history).filter(F.col("month_last_day") > cutoff)
    flows = income_expense.groupBy("month_last_day").agg(
        F.sum(F.when(~F.col("is_expense"), F.col("amount"))).cast("decimal(28,2)").alias("credit_value"),
        F.sum(F.when(F.col("is_expense"), F.col("amount"))).cast("decimal(28,2)").alias("expense_value"))
    loans = monthly_loans(schedule)
    joined = gross.join(loans, ["month_last_day"], "left").join(flows, ["month_last_day"], "left")
    if missing_as_zero:
        joined = joined.fillna(0, ["loaned_amount", "credit_value", "expense_value"])
    saving = (F.col("credit_value") - F.col("expense_value")).cast("decimal(28,2)")
    net = F.round(F.col("gross_asset_value").cast("double") - F.col("loaned_amount"), 2).cast("decimal(28,2)")
    return joined.select(
        "month_last_day", month_start("month_last_day").alias("month_first_day"),
        "gross_asset_value", "loaned_amount", net.alias("net_asset_value"),
        "credit_value", "expense_value", saving.alias("saving_value"),
        F.try_divide(saving.cast("double"), F.nullif(F.col("credit_value").cast("double"), F.lit(0.0)))
        .alias("saving_rate"))
