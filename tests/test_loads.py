"""Worked examples for loads, ids, entities, patterns and the portfolio return."""

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import data_dir
from foyer import jobs
from foyer.functions.text import ACCENTED, UNACCENTED, fold, unescape
from foyer.operators.loaders import assign_ids, update_security_info
from foyer.operators.portfolio import portfolio_days
from foyer.operators.rules import with_memo_matches
from foyer.sources.inbox import scan_inbox


def test_every_new_balance_gets_an_id_of_its_own(spark):
    day = dt.date(2024, 5, 1)
    new = spark.createDataFrame([(12, day), (123456789012345, day), (1 << 50, dt.date(1960, 1, 1))],
                                "account_id long, date date")
    stored = spark.createDataFrame([(5,), (-(1 << 62) - 1,)], "id long")
    ids = [r.id for r in assign_ids(new, stored).collect()]
    assert None not in ids and len({*ids, 5, -(1 << 62) - 1}) == 5


def test_entities_are_decoded_once(spark):
    texts = ["&#128512;", "&#70000;", "&#38;lt;", "a &amp; b", "&#x1F600;", "&#0;", "plain", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(unescape(F.col("t"))).collect()]
    assert got == ["\U0001F600", chr(70000), "&lt;", "a & b", "\U0001F600", "&#0;", "plain", None]


def test_folding_drops_letters_accents_and_separate_marks(spark):
    assert len(ACCENTED) == len(UNACCENTED)
    row = spark.createDataFrame([("Țară été ÇA š ž",)], "t string").select(fold("t")).first()
    assert row[0] == "tara ete ca s z"


def test_a_backslash_in_a_memo_pattern_is_an_ordinary_character(spark):
    memos = spark.createDataFrame([(1, "CB\\12"), (2, "CB 12")], "id long, memo string")
    rules = spark.createDataFrame([(7, 1, "CARD", "CB\\%")],
                                  "id long, payment_method_id long, method_name string, memo_pattern string")
    got = {r.id: len(r.memo_matches) for r in with_memo_matches(memos, rules).collect()}
    assert got == {1: 1, 2: 0}


def test_inbox_holds_only_files_directly_in_it(spark):
    paths = ["to_process/a.ofx", "to_process/old/to_process/x.ofx", "to_process/b/c.csv", "to_process/B.CSV"]
    landed = spark.createDataFrame([(p, dt.datetime(2024, 1, 1), 1, b"") for p in paths],
                                   "path string, modified_at timestamp, length long, content binary")
    assert {r.path for r in scan_inbox(landed).collect()} == {"to_process/a.ofx", "to_process/B.CSV"}


def test_a_position_without_a_price_counts_in_the_portfolios_cost(spark):
    day = dt.date(2024, 5, 2)
    valued = spark.createDataFrame([(day, 100.0, 0.5), (day, 100.0, None), (day, None, None)],
                                   "date date, cost double, gain_rate double").withColumn("value", F.lit(1))
    assert portfolio_days(valued).first()["global_gain_rate"] == 0.25


def test_tickers_that_differ_only_in_case_stay_two_instruments(spark):
    schema = "isin string, ticker string, name string, type string, currency string, market string"
    instruments = spark.createDataFrame([("A", "AAA", "a", "Undefined", "EUR", None),
                                         ("B", "aaa", "b", "Undefined", "EUR", None)], schema)
    info = spark.createDataFrame([("AAA", "ETF", "PAR"), ("aaa", "EQUITY", "NYQ")], "ticker string, type string, market string")
    got = {r.isin: (r.type, r.market) for r in update_security_info(instruments, info, instruments).collect()}
    assert got == {"A": ("ETF", "PAR"), "B": ("EQUITY", "NYQ")}


def test_a_second_load_into_the_same_store_adds_nothing(spark, tmp_path):
    root, store = data_dir("sf0.001"), os.fspath(tmp_path / "store")
    for load in (jobs.load_banks, jobs.load_balances, jobs.load_transactions, jobs.load_security_operations,
                 jobs.load_accounts, jobs.load_securities):
        load(spark, root, store)
        assert load(spark, root, store).count() == 0, load.__name__
