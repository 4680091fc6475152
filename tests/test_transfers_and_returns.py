"""Transfer pairs and money-weighted returns against brute force on small rows built here."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from compare import assert_same_rows, data_dir, duckdb_rows
from foyer import jobs
from foyer.operators import returns, transfers

LEDGER = ("id long, account_id long, date date, amount decimal(18,2), is_expense boolean, "
          "user_ignore_transaction boolean")


def one_by_one(rows, days):
    """Take all candidate pairs in order, one after the other."""
    pairs = sorted((abs((e[2] - i[2]).days), e[0], i[0], e[1], i[1], e[3])
                   for e in rows for i in rows if e[4] and not i[4] and not e[5] and not i[5]
                   and e[3] == i[3] > 0 and e[1] != i[1] and abs((e[2] - i[2]).days) <= days)
    taken, out = set(), set()
    for apart, expense, income, source, target, amount in pairs:
        if not {expense, income} & taken:
            taken |= {expense, income}
            out.add((expense, income, source, target, amount, apart))
    return out


@pytest.mark.parametrize(("accounts", "spread", "share"), [(2, 4, 0.5), (3, 30, 0.9), (9, 12, 0.2), (1, 5, 0.5)])
def test_transfers_equal_a_search_pair_by_pair(spark, accounts, spread, share):
    rng = np.random.default_rng(accounts)
    ids = rng.permutation(500).tolist()
    rows = [(i, int(rng.integers(accounts) ** 2 // accounts), dt.date(2024, 1, 1) + dt.timedelta(int(rng.integers(spread))),
             Decimal(int(rng.integers(4))), bool(rng.random() < share), bool(rng.random() < 0.1)) for i in ids]
    for days in (0, 3):
        got = transfers.match_internal_transfers(spark.createDataFrame(rows, LEDGER), days).collect()
        assert {tuple(r) for r in got} == one_by_one(rows, days)
        assert len(got) == len({r.expense_id for r in got})


def test_rates_of_known_flows():
    rate = returns.annual_rate
    assert rate([0, 365], [-100, 110]) == pytest.approx(0.1, abs=1e-12)
    assert rate([0, 730, 730], [-100, 0, 25]) == pytest.approx(-0.5, abs=1e-12)
    assert rate([0, 365], [-100, 100]) == pytest.approx(0, abs=1e-12)
    assert rate([5, 6], [-1, 2]) == pytest.approx(2.0 ** 365 - 1, rel=1e-9)
    # Two rates balance these flows, 10 % and 20 %; of -50 % and 300 %, the first is nearer to 0.
    assert rate([0, 365, 730], [-100, 230, -132]) == pytest.approx(0.1, abs=1e-9)
    assert rate([0, 365, 730], [-100, 450, -200]) == pytest.approx(-0.5, abs=1e-9)
    # They touch 0 once at 10 %, or never do.
    assert rate([0, 365, 730], [-100, 220, -121]) == pytest.approx(0.1, abs=1e-5)
    assert rate([0, 365, 730], [-100, 200, -150]) is None
    for flows in ([-100, -5], [0, 0], [100, 5]):
        assert rate([0, 365], flows) is None
    assert rate([3, 3], [-100, 110]) is None


def test_rates_do_not_depend_on_the_unit_of_money():
    rng = np.random.default_rng(1)
    for _ in range(50):
        days, flows = np.sort(rng.integers(0, 4000, 40)), rng.normal(size=40) * 1000
        rate, in_cents = returns.annual_rate(days, flows), returns.annual_rate(days, flows * 100)
        assert (rate is None) == (in_cents is None)
        if rate is not None:
            assert rate == pytest.approx(in_cents, rel=1e-9)
            values = flows * np.exp(-np.log1p(rate) * (days - days[0]) / 365)
            assert abs(values.sum()) < 1e-8 * np.abs(values).sum()


def test_a_held_security_without_a_price_leaves_the_return_open(spark):
    def day(n):
        return dt.date(2024, 1, 1) + dt.timedelta(n)

    trades = spark.createDataFrame([
        (1, "A", "purchase", 10, Decimal(100), day(0)), (1, "A", "sale", 10, Decimal(110), day(365)),
        (1, "A", "tax", 1, Decimal(50), day(365)), (2, "B", "purchase", 1, Decimal(9), day(0)),
        (3, "A", "purchase", 2, Decimal(20), day(0)), (3, "A", "purchase", 2, Decimal(20), day(900)),
        (4, "A", "sale", 2, Decimal(20), day(0))],
        "account_id long, isin string, operation_type string, quantity int, net_amount decimal(18,4), date date")
    bars = spark.createDataFrame([("A", day(1), Decimal(11)), ("A", day(360), Decimal(12)), ("A", day(361), None),
                                  ("A", day(800), Decimal(99)), ("B", day(1), None)],
                                 "isin string, date date, close_price decimal(18,4)")
    got = {r.account_id: tuple(r)[1:] for r in returns.investment_annual_return(trades, bars, day(365)).collect()}
    assert {k: v[:3] for k, v in got.items()} == {1: (100, 110, 0), 2: (9, 0, None), 3: (20, 0, 24)}
    assert got[1][3] == pytest.approx(0.1) and got[2][3] is None and got[3][3] == pytest.approx(0.2)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_invested_and_held_amounts_match_sql(spark, scale):
    root = data_dir(scale)
    sql = returns.INVESTED_AND_HELD_SQL.replace(":as_of", f"DATE '{jobs.AS_OF.isoformat()}'")
    rows = jobs.investment_annual_return(spark, root).drop("annual_return").collect()
    assert_same_rows(rows, duckdb_rows(root, sql))
