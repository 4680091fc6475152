"""Worked examples with small rows built here, including odd ones."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from foyer.functions.dates import ofx_date
from foyer.functions.numbers import parse_fee, parse_french_amount
from foyer.functions.text import unescape
from foyer.operators import budget, loans, portfolio, spending


def _rules(spark, payees):
    return spark.createDataFrame([(i, p, True, 1) for i, p in enumerate(payees)],
                                 "id long, payee string, is_expense boolean, category_id long")


def test_french_amounts(spark):
    rows = spark.createDataFrame([("-1005,00 €",), ("1 234,56",), ("N/A",), ("",), ("12.50",)], "t string")
    got = [tuple(r) for r in rows.select(parse_french_amount(F.col("t")), parse_fee(F.col("t"))).collect()]
    assert got == [(Decimal("1005.0000"), Decimal("1005.00")), (Decimal("1.0000"), Decimal("1.00")),
                   (None, None), (None, Decimal("0.00")), (Decimal("12.0000"), Decimal("12.00"))]


def test_ofx_dates_and_entities(spark):
    rows = spark.createDataFrame([("20250316083015.000[+1:CET]", "A &amp; B"), ("20250316003015[+1:CET]", "&lt;x&gt;"),
                                  ("20240229", "caf&#233;"), ("20241301", "&amp;lt;"), ("junk", None)],
                                 "d string, t string")
    got = [tuple(r) for r in rows.select(ofx_date(F.col("d")), unescape(F.col("t"))).collect()]
    assert got == [(dt.date(2025, 3, 16), "A & B"), (dt.date(2025, 3, 15), "<x>"), (dt.date(2024, 2, 29), "café"),
                   (None, "&lt;"), (None, None)]


LOAN = "id long, description string, amount decimal(18,2), currency string, is_flat_rate boolean, " \
       "flat_rate_value double, subscription_date date, first_installment_date date, total_month_duration int, " \
       "bank_loan_id long, early_payments array<struct<id:long,date:date,amount:decimal(18,2)>>"


def test_amortization_worked_example(spark):
    loan = spark.createDataFrame([(1, "car", Decimal("1200"), "EUR", True, 0.12, dt.date(2024, 1, 10),
                                   dt.date(2024, 2, 10), 4, None, [])], LOAN)
    rows = [(r.month_last_day, r.start_month_total_due_amount, r.interest, r.month_due_amount, r.amount_repaid,
             r.end_month_total_due_amount) for r in loans.amortization_table(loan).orderBy("month_duration").collect()]
    assert rows == [
        (dt.date(2024, 1, 31), 1200.0, 11.0, 0.0, 0.0, 1200.0),
        (dt.date(2024, 2, 29), 1200.0, 144.0, 408.0265, 396.0265, 935.9735),
        (dt.date(2024, 3, 31), 935.9735, 9.3597, 475.0182, 465.6584, 470.315),
        (dt.date(2024, 4, 30), 470.315, 4.7032, 475.0182, 470.315, 0.0),
    ]


def test_loans_are_independent_and_end_at_zero(spark):
    loans_df = spark.createDataFrame([
        (1, "a", Decimal("100000"), "EUR", True, 0.02, dt.date(2020, 3, 15), dt.date(2022, 9, 30), 240, None, []),
        (2, "b", Decimal("5000"), "EUR", True, 0.0, dt.date(2021, 1, 31), dt.date(2021, 2, 28), 24, None,
         [(1, dt.date(2021, 6, 3), Decimal("100")), (2, dt.date(2021, 6, 20), Decimal("50"))]),
    ], LOAN)
    together = loans.amortization_table(loans_df)
    alone = loans.amortization_table(loans_df.filter("id = 1"))
    assert sorted(map(tuple, together.filter("id = 1").collect())) == sorted(map(tuple, alone.collect()))
    last = {r.id: r for r in together.groupBy("id").agg(F.max_by("end_month_total_due_amount", "month_duration")
                                                         .alias("end")).collect()}
    assert abs(last[1].end) < 1e-6 and abs(last[2].end) < 1e-6
    years = loans.deferral_years(loans_df.filter("id = 1")).count()
    assert years == 3


def test_plan_settlement_statuses(spark):
    plans = spark.createDataFrame([(1, True, Decimal("800"), None, dt.date(2024, 1, 1), 5, None, "monthly",
                                    "AGENCE LOYER")],
                                  "id long, is_expense boolean, amount decimal(18,2), maximum_amount decimal(18,2), "
                                  "start_date date, due_day int, end_date date, frequency string, payee string")
    ledger = spark.createDataFrame([
        (2, 1, dt.date(2024, 1, 10), "agence loyer", Decimal("800"), True, False),
        (5, 1, dt.date(2024, 3, 8), "AGENCE LOYER", Decimal("800"), True, False),
        (6, 1, dt.date(2024, 3, 9), "FRAIS", Decimal("10"), True, False),
    ], "id long, account_id long, date date, clean_payee string, amount decimal(18,2), is_expense boolean, "
       "user_ignore_transaction boolean")
    out = budget.planned_transactions_history(plans, ledger, dt.date(2024, 3, 15)).orderBy("due_month_last_day")
    got = [(r.due_month_last_day, r.total_due_amount, r.total_paid_amount, r.paid_month_last_day, r.status)
           for r in out.collect()]
    assert got == [
        (dt.date(2024, 1, 31), Decimal("800.00"), Decimal("800.00"), dt.date(2024, 1, 31), "Payé"),
        (dt.date(2024, 2, 29), Decimal("1600.00"), Decimal("1600.00"), dt.date(2024, 3, 31), "Payé en 03/2024"),
        (dt.date(2024, 3, 31), Decimal("2400.00"), None, None, "En attente"),
    ]


def test_monthly_details_withdrawal_and_unmatched_memo(spark):
    cats = spark.createDataFrame([(1, "Non catégorisé", None), (2, "Retrait", None), (5, "Alimentation", None),
                                  (6, "Supermarché", 5)], "id long, name string, parent_id long")
    memo = spark.createDataFrame([(1, 3, "CARTE", "CB%"), (2, 4, "RETRAIT", "RETRAIT%"), (3, 3, "CARTE", "%CARTE%")],
                                 "id long, payment_method_id long, method_name string, memo_pattern string")
    rules = spark.createDataFrame([(1, "CARREFOUR", True, 6)], "id long, payee string, is_expense boolean, "
                                  "category_id long")
    ledger = spark.createDataFrame([
        (3, 1, dt.date(2024, 1, 20), "carrefour", "cb 1234", Decimal("50"), True, False, None),
        (4, 1, dt.date(2024, 2, 3), "DAB", "RETRAIT DAB", Decimal("40"), True, False, None),
        (6, 1, dt.date(2024, 3, 9), "FRAIS", "COTISATION", Decimal("10"), True, False, None),
        (7, 1, dt.date(2024, 3, 9), "X", "CB PAIEMENT PAR CARTE", Decimal("5"), True, False, None),
        (8, 1, dt.date(2024, 3, 9), "X", "CB 1", Decimal("7"), True, True, None),
    ], "id long, account_id long, date date, clean_payee string, memo string, amount decimal(18,2), "
       "is_expense boolean, user_ignore_transaction boolean, user_tag_category_id long")
    out = spending.resolve_category(ledger, memo, rules, cats)
    got = sorted((r.id, r.memo_rule_id, r.category_id, r.parent_category_id) for r in out.collect())
    assert got == [(3, 1, 6, 5), (4, 2, 2, 2), (7, 1, 1, 1), (7, 3, 1, 1)]
    dropped = {r.id: r.matches for r in spending.memos_without_method(ledger, memo).collect()}
    assert dropped == {6: 0, 7: 2}


def _plans_of_one_payee(spark):
    """Plans that share a payee, and payments of it on days when other plans are the best."""
    def day(month, d=1):
        return dt.date(2024, month, d)

    plans = spark.createDataFrame(
        [(1, "Café", True, Decimal(5), day(1, 10), day(3, 20), 1, "monthly"), (2, "CAFE", True, Decimal(5), day(3, 5), day(6, 15), 1, "monthly"),
         (3, "cafe", True, Decimal(5), day(8, 12), None, 1, "monthly"), (4, "cafe", True, Decimal(5), day(8, 12), None, 1, "monthly"),
         (5, "cafe", False, Decimal(5), day(1), None, 1, "monthly"), (6, "cafe", True, Decimal(5), day(12, 30), None, 1, "monthly")],
        "id long, payee string, is_expense boolean, amount decimal(18,2), start_date date, end_date date, due_day int, frequency string")
    days = [day(1, 9), day(1, 10), day(2, 1), day(4, 20), day(4, 21), day(7, 15), day(7, 16), day(8, 11), day(8, 12), day(10), day(11, 30), day(12)]
    ledger = spark.createDataFrame([(i, "CAFÉ", True, d, Decimal(1)) for i, d in enumerate(days)],
                                   "id long, clean_payee string, is_expense boolean, date date, amount decimal(18,2)")
    return plans, ledger


@pytest.mark.parametrize("report", [budget.match_planned_payments, budget.planned_transactions_history])
def test_payments_are_not_paired_with_every_plan_of_their_payee(spark, capsys, report):
    report(*_plans_of_one_payee(spark), dt.date(2024, 11, 30)).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert joins and not any("start_date" in line for line in joins)


def test_dues_and_payments_of_a_plan_are_brought_together_once(spark, capsys):
    budget.planned_transactions_history(*_plans_of_one_payee(spark), dt.date(2024, 11, 30)).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(plan_id") == 1


def test_payments_go_to_the_best_plan_of_their_day(spark):
    found = budget.match_planned_payments(*_plans_of_one_payee(spark), dt.date(2024, 11, 30))
    assert [(r.transaction_id, r.plan_id) for r in found.orderBy("transaction_id").collect()] == [
        (1, 1), (2, 1), (3, 1), (4, 2), (5, 2), (8, 3), (9, 3), (10, 3)]


def test_valued_positions_stay_in_place_when_day_totals_join(spark, capsys):
    day = dt.date(2024, 1, 2)
    trades = spark.createDataFrame([(1, 7, "A", day, "purchase", 2, Decimal(3))], "id long, account_id long, isin string, "
                                   "date date, operation_type string, quantity int, net_unit_price decimal(18,4)")
    bars = spark.createDataFrame([("A", day, Decimal(3), Decimal(6))], "isin string, date date, open_price decimal(18,4), "
                                 "close_price decimal(18,4)")
    names = spark.createDataFrame([("A", "FUND A", "fund")], "isin string, name string, type string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to be sent around
    try:
        found = portfolio.securities_wallet_evolution(trades, bars, names, day)
        found.explain()
        assert [(r.capital_value, r.capital_rate, r.global_gain_rate) for r in found.collect()] == [(12, 1.0, 1.0)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin [date#" in capsys.readouterr().out
