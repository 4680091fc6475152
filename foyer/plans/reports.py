"""Publishing the dashboard reports as stored tables.

All six reports are computed from one state of the store: every input table
is resolved once, before anything is written, so a load running alongside
cannot mix versions.  Each report is written as a new full version of its
table, committed in one step, so a reader sees either the old or the new
report, never a mix.  Later reports read the earlier ones back from storage
(the summary reads the balance history, the monthly details and the loan
schedules) instead of recomputing them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foyer.operators import balances, budget, loans, portfolio, spending, summary
from foyer.plans.store import Store
from foyer.session import shuffles_removed

INPUTS = ("ledger_entries", "memo_rules", "payee_rules", "spend_categories", "recurring_plans", "loan_terms",
          "security_trades", "daily_bars", "instruments", "balance_snapshots", "bank_accounts")

REPORTS = ("transactions_monthly_details", "planned_transactions_history", "amortization_table",
           "securities_wallet_evolution", "balance_history", "global_finance_data_15_month")


def publish_reports(store: Store, as_of: dt.date, label: str = "publish") -> DataFrame:
    """Recompute and write the six reports; returns ``report, rows``."""
    t = {name: store.read(name) for name in INPUTS}
    written: dict[str, DataFrame] = {}

    def publish(name: str, df: DataFrame) -> DataFrame:
        with shuffles_removed(store.spark):  # those of all reports would fill the disks together
            written[name] = store.replace(name, df, label)
        return written[name]

    monthly = publish("transactions_monthly_details", spending.transactions_monthly_details(
        t["ledger_entries"], t["memo_rules"], t["payee_rules"], t["spend_categories"]))
    publish("planned_transactions_history", budget.planned_transactions_history(
        t["recurring_plans"], t["ledger_entries"], as_of))
    schedule = publish("amortization_table", loans.amortization_table(t["loan_terms"]))
    publish("securities_wallet_evolution", portfolio.securities_wallet_evolution(
        t["security_trades"], t["daily_bars"], t["instruments"], as_of))
    holdings = portfolio.monthly_holdings_value(portfolio.month_end_holdings(
        t["security_trades"], t["daily_bars"], t["instruments"], as_of))
    history = publish("balance_history", balances.balance_history(
        t["balance_snapshots"], t["ledger_entries"], holdings))
    income_expense = spending.monthly_income_expense(monthly, t["bank_accounts"], t["spend_categories"])
    publish("global_finance_data_15_month", summary.global_finance_data(history, income_expense, schedule, as_of))
    spark = store.spark
    with shuffles_removed(spark):
        counts = [(name, written[name].count()) for name in REPORTS]
    return spark.createDataFrame(counts, "report string, rows bigint").select(
        "report", F.col("rows").cast("bigint"))
