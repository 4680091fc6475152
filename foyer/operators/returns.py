"""Money-weighted return of investment accounts.

Plan shape: trades are summed per account and day, so the dated flows of an account fit into
one row however many trades it has; the rate is then found row by row in Arrow batches.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foyer.functions.dates import month_start
from foyer.operators.portfolio import PURCHASE, SALE, daily_positions

MONEY = "decimal(28,4)"
YEAR = 365.0
# Logarithms of 1 + rate beyond which a rate can't be told from -1 or from infinity.
LOWEST, HIGHEST = -36.0, 690.0
PRECISION = 1e-13


def _first_root(times: np.ndarray, flows: np.ndarray, end: float) -> float | None:
    """Smallest u from 0 to ``end`` at which the sum of flow * exp(-u * time) is 0.

    Money that comes in and money that goes out both lose value as u grows, so their
    values at the two ends of an interval bound the sum inside it. Intervals that
    can't hold a root are passed over; the others are halved.
    """
    gains, costs = np.maximum(flows, 0), np.maximum(-flows, 0)

    def at(u: float) -> tuple[float, float, float, float]:
        faded = np.exp(-u * times)
        return gains @ faded, costs @ faded, (gains * times) @ faded, (costs * times) @ faded

    edges = [0.0, *(2.0 ** k for k in range(-2, 20) if 2.0 ** k < end), end]
    waiting = list(zip(edges, edges[1:]))[::-1]
    while waiting:
        near, far = waiting.pop()
        low, high = at(near), at(far)
        if high[0] > low[1] or low[0] < high[1]:
            continue
        if far - near < PRECISION * max(1.0, near):
            return (near + far) / 2
        rises, falls = low[2] < high[3], high[2] > low[3]  # the sum has no turning point in between
        if rises or falls:
            ends = sorted((low[0] - low[1], high[0] - high[1]))
            if ends[0] > 0 or ends[1] < 0:
                continue
        middle = (near + far) / 2
        waiting += [(middle, far), (near, middle)]
    return None


def annual_rate(days: np.ndarray, flows: np.ndarray) -> float | None:
    """Rate above -1, nearest to 0, at which the flows' values on the first day add up to 0; None without one."""
    flows, days = np.asarray(flows, float), np.asarray(days, float)
    days, flows = days[flows != 0], flows[flows != 0]
    if not (flows > 0).any() or not (flows < 0).any() or days.min() == days.max():
        return None
    flows = flows / np.abs(flows).max()
    # Seen from the last day backwards, a negative rate is a positive one.
    above = _first_root((days - days.min()) / YEAR, flows, HIGHEST)
    below = _first_root((days.max() - days) / YEAR, flows, -LOWEST)
    found = [float(np.expm1(u)) for u in (above, below and -below) if u is not None]
    return min(found, key=abs, default=None)


def _annual_rates(days: pd.Series, flows: pd.Series) -> pd.Series:
    return pd.Series([annual_rate(d, f) for d, f in zip(days, flows)], dtype="float64")


def latest_closes(bars: DataFrame, as_of: dt.date) -> DataFrame:
    """Latest known close price of each security on or before ``as_of``."""
    known = bars.filter((F.col("date") <= F.lit(as_of)) & F.col("close_price").isNotNull())
    return known.groupBy("isin").agg(F.max_by("close_price", "date").alias("close_price"))


def held_value(trades: DataFrame, bars: DataFrame, as_of: dt.date) -> DataFrame:
    """Value of what each account holds on ``as_of``; NULL if a held security has no known price."""
    last = daily_positions(trades.filter(F.col("date") <= F.lit(as_of))).groupBy("account_id", "isin").agg(
        F.max_by("total_quantity", "date").alias("quantity")).filter("quantity > 0")
    value = F.col("quantity") * F.col("close_price")
    return last.join(latest_closes(bars, as_of), ["isin"], "left").groupBy("account_id").agg(
        F.when(F.count_if(value.isNull()) == 0, F.sum(value)).cast(MONEY).alias("value"), F.lit(True).alias("holds"))


def investment_annual_return(trades: DataFrame, bars: DataFrame, as_of: dt.date) -> DataFrame:
    """Money-weighted annual return of each account that ever bought a security.

    Purchases are money put in, sales money taken out, and what the account holds on
    ``as_of`` counts as taken out that day; taxes are left out. ``annual_return`` is
    the yearly rate that makes these flows balance, the one nearest to 0 if there are
    several, and NULL if there is none or the final value isn't known.
    """
    traded = trades.filter(F.col("operation_type").isin(PURCHASE, SALE) & (F.col("date") <= F.lit(as_of)))
    bought = F.when(F.col("operation_type") == PURCHASE, F.col("net_amount"))
    sold = F.when(F.col("operation_type") == SALE, F.col("net_amount"))
    daily = traded.groupBy("account_id", "date").agg(F.sum(bought).alias("bought"), F.sum(sold).alias("sold"))
    none = F.lit(0).cast(MONEY)
    flow = F.coalesce("sold", none) - F.coalesce("bought", none)
    accounts = daily.groupBy("account_id").agg(
        F.sum("bought").cast(MONEY).alias("invested_amount"),
        F.coalesce(F.sum("sold"), none).cast(MONEY).alias("withdrawn_amount"),
        F.collect_list(F.struct(F.unix_date("date").alias("day"), flow.cast("double").alias("flow"))).alias("flows"),
    ).filter(F.col("invested_amount").isNotNull())
    valued = accounts.join(held_value(trades, bars, as_of), ["account_id"], "left").withColumn(
        "final_value", F.when(F.col("holds"), F.col("value")).otherwise(none))
    last = F.struct(F.unix_date(F.lit(as_of)).alias("day"), F.col("final_value").cast("double").alias("flow"))
    flows = F.array_sort(F.concat("flows", F.array(last)))
    rates = F.pandas_udf(_annual_rates, "double")
    rate = F.when(F.col("final_value").isNotNull(), rates(
        flows["day"], F.transform(flows["flow"], lambda f: F.coalesce(f, F.lit(0.0)))))
    return valued.select("account_id", "invested_amount", "withdrawn_amount", "final_value",
                         rate.alias("annual_return"))


def _held_through_months(rows: DataFrame, keys: list[str], value: str, last: dt.date) -> DataFrame:
    """Carry each key's last ``value`` of a month on to the months after it, until it changes: one row a month."""
    monthly = rows.groupBy(*keys, month_start("date").alias("month")).agg(F.max_by(value, "date").alias(value))
    following = F.lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), month_start(F.lit(last)))
    return monthly.withColumn("until", until).select(
        *keys, value, F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"))


def investment_monthly_gains(trades: DataFrame, bars: DataFrame, as_of: dt.date) -> DataFrame:
    """Each investment account's change in value per month: money moved in or out, and market gain.

    A security keeps its last known price in months without quotes. Values are NULL
    while a held security has no price yet, and so are gains next to them. Months run
    from the account's first purchase or sale to that of ``as_of``.
    """
    until = F.col("date") <= F.lit(as_of)
    traded = trades.filter(until & F.col("operation_type").isin(PURCHASE, SALE))
    held = _held_through_months(daily_positions(traded), ["account_id", "isin"], "total_quantity", as_of)
    closes = _held_through_months(bars.filter(until & F.col("close_price").isNotNull()), ["isin"], "close_price", as_of)
    value = F.col("total_quantity") * F.col("close_price")
    closing = held.filter("total_quantity > 0").join(closes, ["isin", "month"], "left").groupBy("account_id", "month").agg(
        F.when(F.count_if(value.isNull()) == 0, F.sum(value)).cast(MONEY).alias("value"), F.lit(True).alias("holds"))

    def moved(kind: str):
        return F.coalesce(F.sum(F.when(F.col("operation_type") == kind, F.col("net_amount"))), F.lit(0)).cast(MONEY)

    flows = traded.groupBy("account_id", month_start("date").alias("month")).agg(
        moved(PURCHASE).alias("invested_amount"), moved(SALE).alias("withdrawn_amount"))
    months = flows.groupBy("account_id").agg(F.explode(F.sequence(
        F.min("month"), month_start(F.lit(as_of)), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    none = F.lit(0).cast(MONEY)
    rows = months.join(flows, ["account_id", "month"], "left").join(closing, ["account_id", "month"], "left").select(
        "account_id", "month", *[F.coalesce(c, none).alias(c) for c in ("invested_amount", "withdrawn_amount")],
        F.when(F.col("holds"), F.col("value")).otherwise(none).alias("closing_value"))
    by_month = Window.partitionBy("account_id").orderBy("month")
    opening = F.when(F.row_number().over(by_month) == 1, none).otherwise(F.lag("closing_value").over(by_month))
    gain = F.col("closing_value") - F.col("opening_value") - F.col("invested_amount") + F.col("withdrawn_amount")
    return rows.withColumn("opening_value", opening).select(
        "account_id", F.last_day("month").alias("month_last_day"), "opening_value", "invested_amount", "withdrawn_amount",
        gain.cast(MONEY).alias("gain_amount"), "closing_value")


# Reference SQL (DuckDB): all columns but the rate, which SQL can't solve for.
INVESTED_AND_HELD_SQL = """
WITH t AS (SELECT * FROM security_trades WHERE date <= :as_of AND operation_type IN ('purchase', 'sale')),
held AS (
  SELECT account_id, isin, sum(CASE operation_type WHEN 'purchase' THEN quantity ELSE -quantity END) AS quantity
  FROM t GROUP BY ALL HAVING quantity > 0),
closes AS (
  SELECT isin, arg_max(close_price, date) AS close_price FROM daily_bars
  WHERE date <= :as_of AND close_price IS NOT NULL GROUP BY isin),
final AS (
  SELECT account_id, CASE WHEN count(*) = count(close_price) THEN sum(quantity * close_price) END AS v, 1 AS holds
  FROM held LEFT JOIN closes USING (isin) GROUP BY account_id)
SELECT account_id, sum(net_amount) FILTER (operation_type = 'purchase') AS invested_amount,
       coalesce(sum(net_amount) FILTER (operation_type = 'sale'), 0) AS withdrawn_amount,
       CASE WHEN any_value(holds) = 1 THEN any_value(v) ELSE 0 END AS final_value
FROM t LEFT JOIN final USING (account_id) GROUP BY account_id HAVING invested_amount IS NOT NULL
"""

INVESTMENT_MONTHLY_GAINS_SQL = """
WITH t AS (SELECT * FROM security_trades WHERE date <= :as_of AND operation_type IN ('purchase', 'sale')),
m AS (
  SELECT account_id, last_day(CAST(unnest(generate_series(date_trunc('month', min(date)), date_trunc('month', :as_of),
                                                          INTERVAL 1 MONTH)) AS DATE)) AS m
  FROM t GROUP BY account_id),
held AS (
  SELECT m.account_id, m.m, t.isin, sum(CASE operation_type WHEN 'purchase' THEN quantity ELSE -quantity END) AS q
  FROM m JOIN t ON t.account_id = m.account_id AND t.date <= m.m GROUP BY ALL HAVING q > 0),
priced AS (
  SELECT held.*, b.close_price
  FROM held ASOF LEFT JOIN (SELECT * FROM daily_bars WHERE close_price IS NOT NULL AND date <= :as_of) b
    ON b.isin = held.isin AND b.date <= held.m),
v AS (
  SELECT account_id, m, CASE WHEN count(*) = count(close_price) THEN sum(q * close_price) END AS v, 1 AS holds
  FROM priced GROUP BY ALL),
f AS (
  SELECT account_id, last_day(date) AS m, sum(net_amount) FILTER (operation_type = 'purchase') AS i,
         sum(net_amount) FILTER (operation_type = 'sale') AS w FROM t GROUP BY ALL),
r AS (
  SELECT m.account_id, m.m, coalesce(i, 0) AS i, coalesce(w, 0) AS w, CASE WHEN holds = 1 THEN v ELSE 0 END AS closing,
         row_number() OVER a = 1 AS is_first FROM m LEFT JOIN v USING (account_id, m) LEFT JOIN f USING (account_id, m)
  WINDOW a AS (PARTITION BY m.account_id ORDER BY m.m)),
o AS (
  SELECT *, CASE WHEN is_first THEN 0 ELSE lag(closing) OVER (PARTITION BY account_id ORDER BY m) END AS opening FROM r)
SELECT account_id, m, opening, i, w, closing - opening - i + w, closing FROM o
"""
