"""Entry points: one function per report, reader or flow.

Each takes a SparkSession and the folder holding the store's tables
(``<root>/<table>.parquet``) and returns a DataFrame.  Reports that depend on
the date take ``as_of``; the default is the fixed reporting date below, so a
rerun over the same tables gives the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foyer.operators import (balances, budget, cleaning, constraints, forecasts, ledger_checks, loaders, loans,
                             payee_categories, planning, portfolio, rejects, returns, spending, statements, summary, transfers)
from foyer.plans import ingest, reports
from foyer.plans.store import Store
from foyer.session import run_dir, saved
from foyer.sources import broker, inbox, market, ofx
from foyer.sources.tables import Tables

# Reporting date used when none is given.
AS_OF = dt.date(2026, 12, 31)


# Spending -----------------------------------------------------------------

def tag_payment_method(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return spending.tag_payment_method(t.ledger_entries, t.memo_rules)


def resolve_category(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return spending.resolve_category(t.ledger_entries, t.memo_rules, t.payee_rules, t.spend_categories)


def transactions_monthly_details(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return spending.transactions_monthly_details(
        t.ledger_entries, t.memo_rules, t.payee_rules, t.spend_categories)


def memos_without_method(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return spending.memos_without_method(t.ledger_entries, t.memo_rules)


def uncategorised_payees(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return spending.uncategorised_payees(t.ledger_entries, t.memo_rules, t.payee_rules, t.spend_categories)


def forecast_spending(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Expected spending per category; the errors on the last twelve months go to ``model_measures``."""
    monthly = saved(forecasts.monthly_spending(transactions_monthly_details(spark, root)), "monthly-spending")
    errors = forecasts.held_out_errors(monthly, as_of).withColumn("model", F.lit("spending forecast"))
    _store(spark, root, "spending-forecast").append("model_measures", errors)
    return forecasts.forecast_spending(monthly, as_of)


def monthly_income_expense(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    monthly = spending.transactions_monthly_details(
        t.ledger_entries, t.memo_rules, t.payee_rules, t.spend_categories)
    return spending.monthly_income_expense(monthly, t.bank_accounts, t.spend_categories)


def suggest_payee_categories(spark: SparkSession, root: str) -> DataFrame:
    """Proposals for the uncategorised payees; the share of right ones on held-out rules goes to ``model_measures``."""
    store = _store(spark, root, "payee-categories")
    rules = store.read("payee_rules")
    store.append("model_measures", payee_categories.held_out_share(rules).withColumn("model", F.lit("payee categories")))
    return payee_categories.suggest_payee_categories(uncategorised_payees(spark, root), rules)


def match_internal_transfers(spark: SparkSession, root: str) -> DataFrame:
    return transfers.match_internal_transfers(Tables(spark, root).ledger_entries)


# Payee cleaning ------------------------------------------------------------

def payee_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.payee_dictionary(Tables(spark, root).payee_rules)


def match_known_payee(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cleaning.match_known_payee(t.ledger_entries, t.payee_rules).select("payee", "matched_payee")


def clean_payee(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cleaning.clean_payee(t.ledger_entries, t.payee_rules)


def clean_payee_drift(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cleaning.clean_payee_drift(t.ledger_entries, t.payee_rules)


# Portfolio ------------------------------------------------------------------

def running_position(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.running_position(Tables(spark, root).security_trades)


def average_unit_cost(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.average_unit_cost(Tables(spark, root).security_trades)


def realised_gains(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.realised_gains(Tables(spark, root).security_trades)


def holding_intervals(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return portfolio.holding_intervals(Tables(spark, root).security_trades, as_of)


def securities_wallet_evolution(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return portfolio.securities_wallet_evolution(t.security_trades, t.daily_bars, t.instruments, as_of)


def portfolio_return(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return portfolio.portfolio_return(t.security_trades, t.daily_bars, as_of)


def last_trading_days(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.last_trading_days(Tables(spark, root).daily_bars)


def month_end_holdings(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return portfolio.month_end_holdings(t.security_trades, t.daily_bars, t.instruments, as_of)


def monthly_holdings_value(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return portfolio.monthly_holdings_value(month_end_holdings(spark, root, as_of))


def price_fetch_windows(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return portfolio.price_fetch_windows(t.instruments, t.security_trades, t.daily_bars, as_of)


def securities_to_enrich(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.securities_to_enrich(Tables(spark, root).instruments)


def investment_annual_return(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return returns.investment_annual_return(t.security_trades, t.daily_bars, as_of)


def investment_monthly_gains(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return returns.investment_monthly_gains(t.security_trades, t.daily_bars, as_of)


# Balances -------------------------------------------------------------------

def latest_balance(spark: SparkSession, root: str) -> DataFrame:
    return balances.latest_balance(Tables(spark, root).balance_snapshots)


def month_spine(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return balances.month_spine(t.balance_snapshots, t.ledger_entries)


def monthly_net_flow(spark: SparkSession, root: str) -> DataFrame:
    return balances.monthly_net_flow(Tables(spark, root).ledger_entries)


def balance_history(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return balances.balance_history(t.balance_snapshots, t.ledger_entries,
                                    monthly_holdings_value(spark, root, as_of))


def account_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return balances.account_reconciliation(t.balance_snapshots, t.ledger_entries)


def overdraft_periods(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return balances.overdraft_periods(t.bank_accounts, t.balance_snapshots, t.ledger_entries, as_of)


# Checks of the ledger -------------------------------------------------------

def report_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ledger_checks.report_reconciliation(t.ledger_entries, t.memo_rules, t.payee_rules,
                                               transactions_monthly_details(spark, root))


def duplicate_transactions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ledger_checks.duplicate_transactions(t.ledger_entries, t.balance_snapshots)


def statement_gaps(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    periods = ofx.statement_periods(ingest.loadable_statements(t.landed_files))
    return ledger_checks.statement_gaps(periods, t.ledger_entries, as_of)


def reclean_ledger(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Write the ledger anew with today's clean payees; returns how the monthly category totals change."""
    store = _load_store(spark, root, store_dir)
    before, rules = store.read("ledger_entries"), store.read("payee_rules")
    after = store.replace("ledger_entries", ledger_checks.recleaned(before, rules))
    return ledger_checks.category_changes(before, after, store.read("memo_rules"), rules, store.read("spend_categories"))


# Recurring plans --------------------------------------------------------------

def expand_plans(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return budget.expand_plans(Tables(spark, root).recurring_plans, as_of)


def match_planned_payments(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return budget.match_planned_payments(t.recurring_plans, t.ledger_entries, as_of)


def planned_transactions_history(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return budget.planned_transactions_history(t.recurring_plans, t.ledger_entries, as_of)


def suggest_recurring_plans(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return planning.suggest_recurring_plans(t.ledger_entries, t.recurring_plans, as_of)


def cash_flow_forecast(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return planning.cash_flow_forecast(t.recurring_plans, t.balance_snapshots, t.ledger_entries, as_of)


def category_budget_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    monthly = transactions_monthly_details(spark, root)
    return planning.category_budget_vs_actual(monthly, Tables(spark, root).category_budgets)


# Loans ----------------------------------------------------------------------

def deferral_years(spark: SparkSession, root: str) -> DataFrame:
    return loans.deferral_years(Tables(spark, root).loan_terms)


def amortization_table(spark: SparkSession, root: str) -> DataFrame:
    return loans.amortization_table(Tables(spark, root).loan_terms)


# Net-worth summary -------------------------------------------------------------

def global_finance_data_15_month(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    history = balance_history(spark, root, as_of)
    income_expense = monthly_income_expense(spark, root)
    schedule = loans.amortization_table(t.loan_terms)
    return summary.global_finance_data(history, income_expense, schedule, as_of)


# Inbox readers ----------------------------------------------------------------

def scan_inbox(spark: SparkSession, root: str) -> DataFrame:
    return inbox.scan_inbox(Tables(spark, root).landed_files)


def file_status(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of each inbox file, recorded in a store with the file's content and counted per outcome."""
    store = _store(spark, root, "status")
    landed = store.read("landed_files")
    recorded = ingest.record_status(store, ingest.checked_files(landed), "status")
    store.append("file_counts", recorded.groupBy("kind", "outcome").count())
    return recorded.select("path", "kind", "outcome", "error")


def inbox_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every inbox record that the store refuses, written to the quarantine table ``inbox_rejects``."""
    store = _store(spark, root, "rejects")
    return store.append("inbox_rejects", rejects.inbox_rejects(store.read("landed_files"), store.read("payee_rules")))


def ofx_accounts(spark: SparkSession, root: str) -> DataFrame:
    return ofx.ofx_accounts(Tables(spark, root).landed_files)


def ofx_transactions(spark: SparkSession, root: str) -> DataFrame:
    return ofx.ofx_transactions(Tables(spark, root).landed_files)


def broker_rows(spark: SparkSession, root: str) -> DataFrame:
    return broker.broker_rows(Tables(spark, root).landed_files).drop("account_id")


def broker_account_id(spark: SparkSession, root: str) -> DataFrame:
    return broker.broker_account_id(Tables(spark, root).landed_files)


def normalize_quotes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return market.normalize_quotes(t.landed_files, t.instruments)


def normalize_security_info(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return market.normalize_security_info(t.landed_files, portfolio.securities_to_enrich(t.instruments))


def derive_account_types(spark: SparkSession, root: str) -> DataFrame:
    return statements.derive_account_types(ofx.ofx_accounts(Tables(spark, root).landed_files))


def derive_accounts(spark: SparkSession, root: str) -> DataFrame:
    return statements.derive_accounts(ofx.ofx_accounts(Tables(spark, root).landed_files))


def derive_banks(spark: SparkSession, root: str) -> DataFrame:
    return statements.derive_banks(ofx.ofx_accounts(Tables(spark, root).landed_files))


def derive_currencies(spark: SparkSession, root: str) -> DataFrame:
    return statements.derive_currencies(ofx.ofx_accounts(Tables(spark, root).landed_files))


def normalize_transactions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    files = saved(ofx.parsed_statements(t.landed_files), "parsed")
    return statements.normalize_transactions(ofx.statement_transactions(files), t.payee_rules).drop("modified_at")


def derive_broker_accounts(spark: SparkSession, root: str) -> DataFrame:
    return statements.derive_broker_accounts(broker.broker_account_id(Tables(spark, root).landed_files))


def derive_securities(spark: SparkSession, root: str) -> DataFrame:
    return statements.derive_securities(broker.broker_rows(Tables(spark, root).landed_files))


def parse_amount(spark: SparkSession, root: str) -> DataFrame:
    return broker.operation_rows(Tables(spark, root).landed_files).select("path", "line", "net_amount", "fees")


def classify_operations(spark: SparkSession, root: str) -> DataFrame:
    return broker.operation_rows(Tables(spark, root).landed_files).select("path", "line", "operation_type")


def price_operations(spark: SparkSession, root: str) -> DataFrame:
    return broker.operation_rows(Tables(spark, root).landed_files).select(
        "path", "line", "operation_type", "quantity", "net_amount", "fees", "gross_amount", "net_unit_price",
        "gross_unit_price")


# Loads (each appends to a store over the given tables and returns the new rows) ----

def _load_store(spark: SparkSession, root: str, store_dir: str | None) -> Store:
    """The store to load into: ``store_dir`` if given, so that a load can be repeated or resumed there."""
    return Store(spark, root, store_dir or run_dir(spark, "load"))


def _accepted_statements(store: Store) -> DataFrame:
    return ofx.statement_blocks(ingest.loadable_statements(store.read("landed_files")))


def _accepted_operations(store: Store) -> DataFrame:
    return broker.export_operations(ingest.loadable_exports(store.read("landed_files")))


def load_account_types(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    store = _load_store(spark, root, store_dir)
    return store.append("account_types", loaders.load_account_types(
        _accepted_statements(store), ingest.known_dimensions(store)))


def load_banks(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    store = _load_store(spark, root, store_dir)
    return store.append("banks", loaders.load_banks(_accepted_statements(store), ingest.known_dimensions(store)))


def load_currencies(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    store = _load_store(spark, root, store_dir)
    return store.append("currencies", loaders.load_currencies(
        _accepted_statements(store), ingest.known_dimensions(store)))


def load_accounts(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    store = _load_store(spark, root, store_dir)
    blocks = _accepted_statements(store)
    new = loaders.load_accounts(blocks, store.read("bank_accounts")).checkpoint()
    store.append("bank_accounts", ingest.account_rows(new, blocks))
    return new


def load_balances(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    store = _load_store(spark, root, store_dir)
    return ingest.append_balances(store, _accepted_statements(store)).select("account_id", "date", "value")


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    store = _load_store(spark, root, None)
    stored = store.read("balance_snapshots")
    return loaders.assign_ids(loaders.load_balances(_accepted_statements(store), stored), stored)


def load_transactions(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    store = _load_store(spark, root, store_dir)
    normalized = statements.normalize_transactions(
        ofx.statement_transactions(ingest.loadable_statements(store.read("landed_files"))), store.read("payee_rules"))
    new = loaders.load_transactions(normalized, store.read("ledger_entries"))
    return store.append("ledger_entries", new).select(*new.columns)


def load_securities(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    store = _load_store(spark, root, store_dir)
    new = loaders.load_securities(_accepted_operations(store), store.read("instruments"))
    return store.append("instruments", new).select(*new.columns)


def load_security_operations(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    store = _load_store(spark, root, store_dir)
    new = loaders.load_security_operations(_accepted_operations(store), store.read("security_trades"))
    return store.append("security_trades", ingest.with_operation_ids(new)).select(*new.columns)


def load_security_prices(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    store = _load_store(spark, root, store_dir)
    quotes = market.normalize_quotes(store.read("landed_files"), store.read("instruments"))
    new = loaders.load_security_prices(quotes, store.read("daily_bars"))
    return store.append("daily_bars", ingest.with_bar_ids(new)).select(*new.columns)


def update_security_info(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    store = _load_store(spark, root, store_dir)
    instruments = store.read("instruments")
    to_enrich = portfolio.securities_to_enrich(instruments)
    info = market.normalize_security_info(store.read("landed_files"), to_enrich)
    return store.replace("instruments", loaders.update_security_info(instruments, info, to_enrich))


# Flows (each run writes into a new store folder over the given tables) -------------

def _store(spark: SparkSession, root: str, label: str) -> Store:
    return Store(spark, root, run_dir(spark, label))


def ingest_bank_statements(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, root, "statements")
    return ingest.ingest_bank_statements(store, store.read("landed_files"))


def ingest_broker_exports(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, root, "exports")
    return ingest.ingest_broker_exports(store, store.read("landed_files"))


def refresh_market_data(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    store = _store(spark, root, "market")
    return ingest.refresh_market_data(store, store.read("landed_files"), as_of)


def process_inbox(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    store = _store(spark, root, "inbox")
    return ingest.process_inbox(store, store.read("landed_files"), as_of)


def publish_reports(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return reports.publish_reports(_store(spark, root, "reports"), as_of)


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return constraints.check_store({name: getattr(t, name) for name in constraints.RULES})
