"""Transfers between own accounts: an expense on one account paired with an income on another.

Pairs have equal amounts and dates a few days apart. They are accepted one by one, the
fewest days first, then by expense id and income id, as long as both sides are free.

Plan shape: rows are first counted per amount and day, which tells how many rows of the
other direction lie within reach of each day. A day's rows beyond twice that number
can't find a partner (see ``_within_reach``), so an amount that many accounts pay
daily and few receive shrinks to what the few can take. What is left is dealt by amount and
matched in bounded groups; candidate pairs are never listed.
"""

from __future__ import annotations

import heapq
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAYS = 3
ROWS_PER_GROUP = 200_000
PAIRS = ("expense_id bigint, income_id bigint, from_account_id bigint, to_account_id bigint, "
         "amount decimal(18,2), days_apart int")


def _within_reach(ledger: DataFrame, days: int) -> DataFrame:
    """The rows that may find a partner: ``id, account_id, day, amount, is_expense``.

    Say that n rows of the other direction lie within reach of a day. Of one account's
    rows on that day, only the first n can be paired, as they all have the same
    choice. A row that is passed over leaves only partners of its own account, so
    every further row that isn't of that account finds one while any is left: the first
    2n rows of the day are enough.
    """
    rows = ledger.filter(~F.col("user_ignore_transaction") & (F.col("amount") > 0)).select(
        "id", "account_id", F.unix_date("date").alias("day"), "amount", "is_expense")
    daily = rows.groupBy("amount", "day").agg(F.count_if("is_expense").alias("expenses"),
                                              F.count_if(~F.col("is_expense")).alias("incomes"))
    near = Window.partitionBy("amount").orderBy("day").rangeBetween(-days, days)
    reach = daily.select("amount", "day", F.sum("incomes").over(near).alias("incomes"),
                         F.sum("expenses").over(near).alias("expenses")).filter("incomes > 0 AND expenses > 0")
    partners = F.when(F.col("is_expense"), F.col("incomes")).otherwise(F.col("expenses"))
    day = Window.partitionBy("amount", "day", "is_expense")
    own = F.row_number().over(Window.partitionBy("amount", "day", "is_expense", "account_id").orderBy("id"))
    return (rows.join(reach, ["amount", "day"]).withColumn("partners", partners)
            .withColumn("own_rank", own).filter("own_rank <= partners")
            .withColumn("day_rank", F.row_number().over(day.orderBy("id"))).filter("day_rank <= 2 * partners")
            .select("id", "account_id", "day", "amount", "is_expense"))


class _Incomes:
    """One day's free incomes of an amount, which give the first one of another account than a given one."""

    def __init__(self) -> None:
        self.by_account: dict[int, list[int]] = {}
        self.first: list[tuple[int, int]] = []  # each account's first income, as a heap

    def add(self, income: int, account: int) -> None:
        """Add an income; ids must come in descending order."""
        self.by_account.setdefault(account, []).append(income)

    def start(self) -> None:
        self.first = [(ids[-1], account) for account, ids in self.by_account.items()]
        heapq.heapify(self.first)

    def best(self, account: int) -> tuple[int, int] | None:
        if not self.first or self.first[0][1] != account:
            return self.first[0] if self.first else None
        return min(self.first[1:3], default=None)

    def take(self, account: int) -> None:
        """Remove the first income of ``account``, which stands first or second."""
        passed = heapq.heappop(self.first) if self.first[0][1] != account else None
        heapq.heappop(self.first)
        ids = self.by_account[account]
        ids.pop()
        if ids:
            heapq.heappush(self.first, (ids[-1], account))
        if passed:
            heapq.heappush(self.first, passed)


def match_amount(rows: list[tuple[int, int, int, bool]], days: int) -> list[tuple[int, int, int, int, int]]:
    """Pair the rows (``id, account, day, is_expense``) of one amount; gives ids, accounts and the days between."""
    incomes: dict[int, _Incomes] = {}
    for income, account, day, is_expense in sorted(rows, reverse=True):
        if not is_expense:
            incomes.setdefault(day, _Incomes()).add(income, account)
    for of_day in incomes.values():
        of_day.start()
    expenses, pairs = sorted(r[:3] for r in rows if r[3]), []
    for apart in range(days + 1):
        left = []
        for expense, account, day in expenses:
            found = [(best, at) for at in {day - apart, day + apart} if at in incomes
                     and (best := incomes[at].best(account))]
            if found:
                (income, to_account), at = min(found)
                incomes[at].take(to_account)
                pairs.append((expense, income, account, to_account, apart))
            else:
                left.append((expense, account, day))
        expenses = left
    return pairs


def match_internal_transfers(ledger: DataFrame, days: int = DAYS) -> DataFrame:
    """Pair the two sides of transfers between own accounts.

    A candidate pair is an expense and an income on different accounts, neither
    ignored by the user, with equal amounts above 0 and at most ``days`` days between
    them. No transaction is in two pairs, and no candidate pair is left with both
    sides free. Payee and memo play no part.
    """
    rows = _within_reach(ledger, days)
    groups = 1 + ledger.count() // ROWS_PER_GROUP

    def match(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("amount", kind="stable")
        columns = zip(part["amount"], part["id"], part["account_id"], part["day"], part["is_expense"])
        found = [(*pair[:4], amount, pair[4]) for amount, same in groupby(columns, key=lambda r: r[0])
                 for pair in match_amount([r[1:] for r in same], days)]
        return pd.DataFrame(found, columns=["expense_id", "income_id", "from_account_id", "to_account_id", "amount",
                                            "days_apart"])

    dealt = rows.withColumn("match_group", F.pmod(F.xxhash64("amount"), F.lit(groups)))
    return dealt.groupBy("match_group").applyInPandas(match, PAIRS)
