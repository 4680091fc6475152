"""Readers, derived rows and store rules with hand-worked values, on files and rows made up for the tests."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from foyer import jobs
from foyer.functions.numbers import parse_french_amount
from foyer.functions.text import fold
from foyer.operators import constraints, loaders, portfolio, spending, statements, summary
from foyer.plans import ingest
from foyer.plans.store import Store
from foyer.sources import broker, ofx

LANDED = "path string, modified_at timestamp_ntz, length long, content binary"
INSTRUMENTS = "isin string, ticker string, name string, type string, currency string, market string"
STATEMENT = """OFXHEADER:100

<OFX><SIGNONMSGSRSV1><SONRS><DTSERVER>20240102233000[-1:X]</SONRS></SIGNONMSGSRSV1>
<STMTRS><CURDEF>EUR<BANKACCTFROM><BANKID>30004<ACCTID>00012<ACCTTYPE>CHECKING</BANKACCTFROM>
<STMTTRN><DTPOSTED>20240101<TRNAMT>-12.50<FITID>007<NAME>CARREFOUR &amp; CO<MEMO>CB 1</STMTTRN>
<LEDGERBAL><BALAMT>-3.20<DTASOF>20231231</LEDGERBAL></STMTRS>
<STMTRS><CURDEF>usd<ACCTID>13<ACCTTYPE>Savings<STMTTRN><DTPOSTED>20240103<TRNAMT>0<FITID>8</STMTTRN></STMTRS></OFX>
"""
EXPORT = ("Export\nle 03/01\nCompte n° 12345678901 EUR\n\nDate;Opération;Valeur;ISIN;Quantité;Montant Net;Frais;\r\n"
          "2024-01-02;Achat comptant;FUND A;AA0000000001;3;-100,01 €;1,00;\r\n\n"
          "2024-01-03;VENTE;FUND A;AA0000000001;2;1 050,00 €;;\r\n2024-01-04;Coupons;FUND B;BB0000000001;0;5,00;0,50;\r\n"
          "2024-01-05;Versement;;;;20,00;;\r\n")


def landed(spark, files):
    return spark.createDataFrame([(p, dt.datetime(2024, 1, at + 1), len(t), bytearray(t.encode()))
                                  for at, (p, t) in enumerate(files.items())], LANDED)


def values(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_statement_blocks_and_what_is_derived_from_them(spark):
    table = landed(spark, {"to_process/a.ofx": STATEMENT})
    accounts = ofx.ofx_accounts(table)
    day = dt.date(2024, 1, 3)  # half past eleven in the evening, an hour west of UTC
    assert values(accounts.drop("path"), "block") == [
        (1, "30004", 12, "CHECKING", "EUR", D("-3.20"), day), (2, None, 13, "Savings", "usd", None, day)]
    assert values(statements.derive_account_types(accounts), "name") == [("CHECKING", True), ("Savings", False)]
    assert values(statements.derive_banks(accounts), "id") == [(None, "Undefined"), (30004, "Undefined")]
    assert values(statements.derive_currencies(accounts), "abbreviation") == [
        ("EUR", "Undefined", "-"), ("usd", "Undefined", "-")]
    assert values(statements.derive_accounts(accounts), "id") == [
        (30004, 12, "CHECKING", "EUR", "Undefined"), (None, 13, "Savings", "usd", "Undefined")]
    known = spark.createDataFrame([("Checking", "EUR", 1)], "account_type string, currency string, bank_id int")
    assert values(loaders.load_account_types(accounts, known)) == [("savings", False)]
    assert values(loaders.load_currencies(accounts, known)) == [("usd", "Undefined", "-")]
    rules = spark.createDataFrame([(1, "CARREFOUR", True, 1)], "id long, payee string, is_expense boolean, category_id long")
    stored = statements.normalize_transactions(ofx.statement_transactions(ofx.parsed_statements(table)), rules)
    assert values(stored.drop("path", "modified_at"), "id") == [
        (1, 7, 12, dt.date(2024, 1, 1), "CARREFOUR & CO", "CB 1", True, D("12.50"), "CARREFOUR"),
        (2, 8, 13, dt.date(2024, 1, 3), None, None, True, D("0.00"), None)]


def test_export_rows_operations_and_what_is_derived_from_them(spark):
    table = landed(spark, {"to_process/a.csv": EXPORT})
    rows = broker.broker_rows(table)
    assert values(rows.select("line", "operation", "isin", "quantite", "montant_net", "frais"), "line") == [
        (6, "Achat comptant", "AA0000000001", "3", "-100,01 €", "1,00"), (8, "VENTE", "AA0000000001", "2", "1 050,00 €", ""),
        (9, "Coupons", "BB0000000001", "0", "5,00", "0,50"), (10, "Versement", "", "", "20,00", "")]
    assert values(broker.broker_account_id(table)) == [("to_process/a.csv", 12345678901)]
    columns = ["operation_type", "quantity", "net_amount", "gross_amount", "net_unit_price", "gross_unit_price"]
    assert values(broker.operation_rows(table).select("line", *columns), "line") == [
        (6, "purchase", 3, D("100.0100"), D("99.0100"), D("33.3367"), D("33.0033")),
        (8, "sale", 2, D(1), D(1), D("0.5"), D("0.5")), (9, "tax", 0, D(5), D("4.5"), None, None)]
    grouped = broker.export_operations(broker.parsed_exports(table), grouped=True)
    assert values(grouped.select("line", "net_amount"), "line") == [(6, D("100.0100")), (8, D(1050)), (9, D(5))]
    assert values(statements.derive_broker_accounts(broker.broker_account_id(table))) == [
        (12345678901, 0, "INVESTMENT", "EUR", "Undefined")]
    assert values(statements.derive_securities(rows), "isin") == [
        ("FUND A", "AA0000000001", "EUR", "Undefined", "Undefined"),
        ("FUND B", "BB0000000001", "EUR", "Undefined", "Undefined")]


def test_grouped_amounts(spark):
    texts = ["1 234,56", "1 234 567,8 €", "1.234,5", "12,5", "1 23", "x"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_french_amount(F.col("t"), 2, True))
    assert [r[0] for r in rows.collect()] == [D("1234.56"), D("1234567.80"), D("1234.50"), D("12.50"), D(1), None]


def test_market_refresh_adds_bars_after_the_stored_ones(spark, tmp_path):
    base = tmp_path / "base"
    day = dt.date(2024, 1, 1)
    for name, rows, schema in (
            ("instruments", [("I1", "abc", "a", "Undefined", "EUR", None)], INSTRUMENTS),
            ("security_trades", [(1, day, "I1", "purchase", 1, 1)],
             "id long, date date, isin string, operation_type string, quantity int, account_id long"),
            ("daily_bars", [(1, "I1", dt.date(2024, 1, 3), None, D(9), None, None, None)],
             "id long, isin string, date date, open_price decimal(18,4), close_price decimal(18,4), high decimal(18,4), "
             "low decimal(18,4), volume long")):
        spark.createDataFrame(rows, schema).write.parquet(os.fspath(base / f"{name}.parquet"))
    store = Store(spark, os.fspath(base), os.fspath(tmp_path / "store"))
    quotes = "ticker,Date,Open,Close,High,Low,Volume\n" + "".join(f"ABC,2024-01-0{d},1,{d},1,1,1\n" for d in range(1, 9))
    table = landed(spark, {"landing/quotes/1.csv": quotes,
                           "landing/info/a.json": '{"ticker": "abc", "quoteType": "ETF", "exchange": "PAR"}'})
    ingest.refresh_market_data(store, table, dt.date(2024, 1, 7))
    assert values(store.read("daily_bars").select("date", "close_price"), "date") == [
        (dt.date(2024, 1, 3), D(9)), *((dt.date(2024, 1, d), D(d)) for d in (4, 5, 6, 7))]
    assert values(store.read("instruments").select("type", "market")) == [("ETF", "PAR")]


ENTRY = ("id long, account_id long, date date, payee string, clean_payee string, memo string, amount decimal(18,2), "
         "user_tag_category_id long, user_ignore_transaction boolean, is_expense boolean")
SNAPSHOT = "id long, account_id long, date date, value decimal(18,2)"


def test_store_rules_and_a_strict_store(spark, tmp_path):
    day = dt.date(2024, 1, 1)
    good = (1, 5, day, "p", "c", "m", D("99999999.99"), None, False, True)
    rows = [good, (2, 5, day, "p" * 257, "c" * 129, None, D(100_000_000), None, False, True), (3, 6, None, *good[3:]),
            (4, 5, *good[2:6], D(-1), *good[7:]), (4, 5, *good[2:])]
    ledger = spark.createDataFrame(rows, ENTRY)
    accounts = spark.createDataFrame([(5,)], "id long")
    broken = constraints.check_constraints("ledger_entries", ledger, {"bank_accounts": accounts}).collect()
    assert sorted((r.row_key, r.rule) for r in broken) == [
        ("2", "amount has at most 8 digits before the point"), ("2", "clean_payee at most 128 characters"),
        ("2", "payee at most 256 characters"), ("3", "account_id references bank_accounts.id"), ("3", "date is not null"),
        ("4", "(id) is unique"), ("4", "(id) is unique")]
    ledger.limit(0).write.parquet(os.fspath(tmp_path / "base" / "ledger_entries.parquet"))
    for strict, kept in ((True, [1, 4, 4]), (False, [1, 2, 3, 4, 4])):
        store = Store(spark, os.fspath(tmp_path / "base"), os.fspath(tmp_path / f"store-{strict}"), strict)
        assert [r.id for r in store.append("ledger_entries", ledger).orderBy("id").collect()] == kept
        assert {r.row_key for r in store.read("refused_rows").collect()} == ({"2", "3"} if strict else set())


def test_all_latin_accents_fold(spark):
    row = spark.createDataFrame([("ẠẾǍ ệ ǭ ƒ ø Ž",)], "t string").select(fold("t")).first()
    assert row[0] == "aea e o ƒ ø z"


def test_summary_of_a_month_without_loans_or_income(spark):
    day = dt.date(2024, 1, 31)
    history = spark.createDataFrame([(day, D(100)), (day, D(50))], "month_last_day date, value decimal(28,4)")
    flows = spark.createDataFrame([(day, True, D(30))], "month_last_day date, is_expense boolean, amount decimal(28,2)")
    loans = spark.createDataFrame([], "month_last_day date, end_month_total_due_amount double")
    first = dt.date(2024, 1, 1)
    assert values(summary.global_finance_data(history, flows, loans, day)) == [
        (day, first, D(150), None, None, None, D(30), None, None)]
    assert values(summary.global_finance_data(history, flows, loans, day, missing_as_zero=True)) == [
        (day, first, D(150), 0, D(150), 0, D(30), D(-30), None)]


def test_first_memo_match_only_keeps_unmatched_transactions(spark):
    categories = spark.createDataFrame([(1, "Non catégorisé", None)], "id long, name string, parent_id long")
    memos = spark.createDataFrame([(1, 3, "CARTE", "CB%"), (2, 4, "AUTRE", "%1")],
                                  "id long, payment_method_id long, method_name string, memo_pattern string")
    rules = spark.createDataFrame([], "id long, payee string, is_expense boolean, category_id long")
    rows = [(i, 1, dt.date(2024, 1, 1), "p", "p", memo, D(1), None, False, True) for i, memo in enumerate(["CB 1", "x", None])]
    found = spending.resolve_category(spark.createDataFrame(rows, ENTRY), memos, rules, categories, first_match_only=True)
    assert values(found.select("id", "memo_rule_id", "category_id"), "id") == [(0, 1, 1), (1, None, 1), (2, None, 1)]


def test_the_average_cost_can_be_carried_past_a_sale(spark):
    day = dt.date(2024, 1, 1)
    trades = spark.createDataFrame([(1, day, "I", "purchase", 4, D(2), 1), (2, dt.date(2024, 1, 3), "I", "sale", 1, D(5), 1)],
                                   "id long, date date, isin string, operation_type string, quantity int, "
                                   "net_unit_price decimal(18,4), account_id long")
    bars = spark.createDataFrame([("I", dt.date(2024, 1, d), D(3), D(3)) for d in (2, 4)],
                                 "isin string, date date, open_price decimal(18,4), close_price decimal(18,4)")
    for carry, cost in ((False, None), (True, 6.0)):
        valued = portfolio.valued_positions(trades, bars, dt.date(2024, 1, 9), carry)
        assert [r.cost for r in valued.orderBy("date").collect()] == [8.0, cost]


@pytest.mark.parametrize("job, rows", [
    ("broker_rows", 4),
    ("derive_securities", 2),
    ("classify_operations", 3),
    ("parse_amount", 3),
    ("price_operations", 3),
])
def test_exports_are_split_into_lines_only_once(spark, tmp_path, capsys, job, rows):
    landed(spark, {"to_process/a.csv": EXPORT}).write.parquet(os.fspath(tmp_path / "landed_files.parquet"))
    found = getattr(jobs, job)(spark, os.fspath(tmp_path))
    assert found.count() == rows
    found.explain()
    # Each column is looked up in the header at two places of the plan, and nowhere again in a filter on the files.
    assert capsys.readouterr().out.count("array_position") <= 2 * len(broker.COLUMNS)
