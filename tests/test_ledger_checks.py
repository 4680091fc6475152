"""Statement gaps, overdrafts and the recleaned ledger, on small rows built here and on the stored tables."""

import datetime as dt
import os
from decimal import Decimal as D

from compare import data_dir
from foyer import jobs
from foyer.operators import balances, ledger_checks
from foyer.plans.store import Store
from foyer.sources.tables import read_table


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(n)


def test_gaps_between_statements_in_any_order(spark):
    spans = [(1, 0, 9), (1, 10, 19), (1, 5, 12), (1, 30, 39), (1, 32, 33), (1, 60, 50), (1, None, 55), (2, 0, 99), (3, 9, None),
             (None, 0, 1), (4, 0, 1), (4, 0, 1), (4, 48, 60)]
    blocks = spark.createDataFrame([(a, *(None if d is None else day(d) for d in s)) for a, *s in spans],
                                   "account_id long, covers_from date, covers_to date")
    ledger = spark.createDataFrame([(1, day(d)) for d in (0, 19, 20, 20, 29, 30, 40, 50, 51)] + [(9, day(20))],
                                   "account_id long, date date")
    for rows in (blocks, blocks.union(blocks).orderBy("covers_to")):
        got = ledger_checks.statement_gaps(rows, ledger, day(50)).orderBy("account_id", "gap_start").collect()
        assert [tuple(r) for r in got] == [(1, day(20), day(29), 10, 3), (1, day(40), day(50), 11, 2), (4, day(2), day(47), 46, 0)]


def test_overdrafts_of_one_account(spark):
    accounts = spark.createDataFrame([(1, True), (2, False)], "id long, is_checking_account boolean")
    snapshots = spark.createDataFrame([(1, day(0), D(5)), (1, day(6), D(-10)), (1, day(99), D(1)), (2, day(0), D(-1))],
                                      "account_id long, date date, value decimal(18,2)")
    ledger = spark.createDataFrame([(1, day(2), True, D(20)), (1, day(4), True, D(5)), (1, day(8), False, D(30)),
                                    (1, day(9), True, D(21))], "account_id long, date date, is_expense boolean, amount decimal(18,2)")
    got = balances.overdraft_periods(accounts, snapshots, ledger, day(10)).orderBy("start_date").collect()
    assert [tuple(r) for r in got] == [(1, day(2), day(7), 6, D(-10), D(-50), False), (1, day(9), day(10), 2, D(-1), D(-2), True)]


def test_a_second_recleaning_changes_nothing(spark, tmp_path):
    root, folder = data_dir("sf0.001"), os.fspath(tmp_path / "store")
    changes = jobs.reclean_ledger(spark, root, folder).collect()
    stored, store = read_table(spark, root, "ledger_entries"), Store(spark, root, folder)
    after = store.read("ledger_entries")
    assert stored.drop("clean_payee").exceptAll(after.drop("clean_payee")).count() == 0 and after.count() == stored.count()

    def totals(ledger):
        t = [read_table(spark, root, n) for n in ("memo_rules", "payee_rules", "spend_categories")]
        found = ledger_checks.transactions_monthly_details(ledger, *t).groupBy(
            "month_last_day", "is_expense", "category_id").sum("amount").collect()
        return {tuple(r)[:3]: r[3] for r in found}

    old, new = totals(stored), totals(after)
    want = {(*k, old.get(k, 0), new.get(k, 0)) for k in old | new if old.get(k, 0) != new.get(k, 0)}
    assert want and {tuple(r)[:5] for r in changes} == want
    assert jobs.reclean_ledger(spark, root, folder).count() == 0
