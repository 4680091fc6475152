"""Portfolio valuation: positions, average cost, daily values and returns.

Plan shape at scale:

- Trades are first summed per (account, isin, day) or (isin, day).  Every
  running window then spans one series of trading days, so its size is
  bounded by the calendar, not by how many trades a hot account or fund has.
- A holding interval is joined to the quotes of its security through month
  buckets: each interval is exploded into the months it overlaps and joined
  on (isin, month), then cut to its days.  No step pairs every interval of a
  security with every quote of that security.
- Per-day portfolio totals are grouped by date and joined back, and the
  day-over-day change is a window over one row per quote day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foyer.functions.dates import month_end
from foyer.functions.text import fold

PURCHASE = "purchase"
SALE = "sale"
UNDEFINED = "Undefined"


def _signed_quantity() -> Column:
    return (F.when(F.col("operation_type") == PURCHASE, F.col("quantity"))
            .when(F.col("operation_type") == SALE, -F.col("quantity"))).cast("bigint")


def daily_positions(trades: DataFrame) -> DataFrame:
    """Running quantity per (account, isin) at the end of each purchase or sale day.

    Returns ``account_id, isin, date, total_quantity``; taxes are left out.
    """
    daily = (trades.filter(F.col("operation_type").isin(PURCHASE, SALE))
             .groupBy("account_id", "isin", "date")
             .agg(F.sum(_signed_quantity()).alias("day_quantity")))
    running = Window.partitionBy("account_id", "isin").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.select("account_id", "isin", "date",
                        F.sum("day_quantity").over(running).cast("bigint").alias("total_quantity"))


def running_position(trades: DataFrame) -> DataFrame:
    """Running quantity held after each purchase or sale row; rows of one day share one total."""
    rows = trades.filter(F.col("operation_type").isin(PURCHASE, SALE)).select(
        "id", "account_id", "isin", "date")
    return rows.join(daily_positions(trades), ["account_id", "isin", "date"]).select(
        "id", "account_id", "isin", "date", "total_quantity")


def purchase_cost_sums(trades: DataFrame, sale_days: bool = False) -> DataFrame:
    """Running purchase cost and quantity per isin on each of its purchase days, and on its sale days if wanted.

    ``cost_sum`` (sum of quantity x net unit price) and ``quantity_sum`` are
    exact, so money derived from the average cost can be rounded exactly.
    """
    bought = F.col("operation_type") == PURCHASE
    daily = (trades.filter(F.col("operation_type").isin(PURCHASE, SALE) if sale_days else bought)
             .groupBy("isin", "date")
             .agg(F.sum(F.when(bought, F.col("quantity") * F.col("net_unit_price"))).alias("cost"),
                  F.sum(F.when(bought, F.col("quantity").cast("bigint"))).alias("qty")))
    running = Window.partitionBy("isin").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.select("isin", "date",
                        F.sum("cost").over(running).cast("decimal(28,4)").alias("cost_sum"),
                        F.sum("qty").over(running).alias("quantity_sum"))


def average_unit_cost(trades: DataFrame) -> DataFrame:
    """Average purchase cost per isin on each of its purchase days, pooled across accounts.

    ``unit_cost_price`` is the sum of quantity x net unit price over all
    purchases up to that day divided by their quantity; sales never reset it.
    """
    sums = purchase_cost_sums(trades)
    return sums.select("isin", "date", F.try_divide(F.col("cost_sum").cast("double"),
                                                    F.col("quantity_sum").cast("double")).alias("unit_cost_price"))


def realised_gains(trades: DataFrame) -> DataFrame:
    """Gain of every sale against the average purchase cost, with the account's running total for the year.

    The unit cost is the average over all purchases of the security up to and
    including the day of the sale, in any account; without one, cost and gain
    are NULL.  Sales of one date share one running total.
    """
    traded = trades.filter(F.col("operation_type").isin(PURCHASE, SALE))
    is_purchase = F.col("operation_type") == PURCHASE
    daily = traded.groupBy("isin", "date").agg(
        F.sum(F.when(is_purchase, F.col("quantity") * F.col("net_unit_price"))).alias("cost"),
        F.sum(F.when(is_purchase, F.col("quantity").cast("bigint"))).alias("qty"))
    so_far = Window.partitionBy("isin").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unit_cost = daily.select("isin", "date", F.try_divide(
        F.sum("cost").over(so_far).cast("double"), F.sum("qty").over(so_far).cast("double")).alias("unit_cost_price"))
    cost = F.col("quantity") * F.col("unit_cost_price")
    sales = trades.filter(F.col("operation_type") == SALE).join(unit_cost, ["isin", "date"], "left").select(
        "id", "account_id", "isin", "date", "quantity", "unit_cost_price", F.col("net_amount").alias("proceeds_amount"),
        cost.alias("cost_amount"), (F.col("net_amount").cast("double") - cost).alias("gain_amount"))
    in_year = Window.partitionBy("account_id", F.year("date")).orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    totals = sales.groupBy("account_id", "date").agg(F.sum("gain_amount").alias("day_gain")).select(
        "account_id", "date", F.sum("day_gain").over(in_year).alias("year_gain_amount"))
    return sales.join(totals, ["account_id", "date"], "left").select(*sales.columns, "year_gain_amount")


def holding_intervals(trades: DataFrame, as_of: dt.date) -> DataFrame:
    """Periods during which an account holds a positive quantity of a security.

    Each day with a positive running total opens an interval that runs until
    the day before the next positive day, the next liquidation day (total 0,
    included) or ``as_of``, whichever is first.  Negative totals neither open
    nor close one.
    """
    as_of_lit = F.lit(as_of).cast("date")
    days = daily_positions(trades).filter(F.col("date") <= as_of_lit)
    following = Window.partitionBy("account_id", "isin").orderBy("date").rowsBetween(
        1, Window.unboundedFollowing)
    next_positive = F.min(F.when(F.col("total_quantity") > 0, F.col("date"))).over(following)
    next_zero = F.min(F.when(F.col("total_quantity") == 0, F.col("date"))).over(following)
    bounded = days.select(
        "account_id", "isin", F.col("date").alias("valid_from"), "total_quantity",
        F.least(F.date_sub(next_positive, 1), next_zero, as_of_lit).alias("valid_to"))
    return bounded.filter(F.col("total_quantity") > 0).select(
        "account_id", "isin", "valid_from", "valid_to", "total_quantity")


def _positions_with_cost(trades: DataFrame, as_of: dt.date, carry_cost: bool) -> DataFrame:
    cost = purchase_cost_sums(trades, carry_cost).select(
        "isin", F.col("date").alias("valid_from"), "cost_sum", "quantity_sum")
    return holding_intervals(trades, as_of).join(cost, ["isin", "valid_from"], "left")


def _exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Decimal ratio with 12 decimal places, so rounding to 4 places is exact."""
    return F.try_divide(numerator.cast("decimal(30,4)"), F.nullif(denominator, F.lit(0)).cast("decimal(18,0)"))


def _interval_quotes(intervals: DataFrame, bars: DataFrame) -> DataFrame:
    """Quotes falling inside each interval: one row per interval and quote day.

    Intervals are exploded into the first days of the months they overlap and
    joined to the quotes on (isin, month), then cut to the interval's days.
    """
    bucketed = intervals.withColumn("month", F.explode(F.sequence(
        F.trunc("valid_from", "MM"), F.trunc("valid_to", "MM"), F.expr("INTERVAL 1 MONTH"))))
    quotes = bars.select("isin", "date", "open_price", "close_price").withColumn(
        "month", F.trunc("date", "MM"))
    return (bucketed.join(quotes, ["isin", "month"])
            .filter(F.col("date").between(F.col("valid_from"), F.col("valid_to")))
            .drop("month"))


def valued_positions(trades: DataFrame, bars: DataFrame, as_of: dt.date, carry_cost: bool = False) -> DataFrame:
    """Every position on every quote day of its interval, before portfolio columns.

    Unrounded ``cost`` and ``gain_rate`` are kept for the portfolio return. After a
    sale, both are NULL until the next purchase, unless ``carry_cost`` keeps the
    average cost known on the day of the sale.
    """
    qty = F.col("total_quantity")
    # A position's cost is the same on all days of its interval, so it is worked out before the quotes join in.
    costed = _positions_with_cost(trades, as_of, carry_cost).select(
        "account_id", "isin", "valid_from", "valid_to", "total_quantity",
        _exact_ratio(F.col("cost_sum"), F.col("quantity_sum")).alias("unit_cost_exact"),
        _exact_ratio(qty * F.col("cost_sum"), F.col("quantity_sum")).cast("decimal(36,12)").alias("cost_exact"),
        F.try_divide(F.col("cost_sum").cast("double"), F.col("quantity_sum").cast("double")).alias("unit_cost"))
    value = qty * F.col("close_price")
    gain_rate = F.try_subtract(F.try_divide(F.col("close_price").cast("double"), F.col("unit_cost")), F.lit(1.0))
    return _interval_quotes(costed, bars).select(
        "date", "account_id", "isin", "total_quantity", "open_price", "close_price", "unit_cost_exact", "cost_exact",
        (value.cast("decimal(28,4)") - F.col("cost_exact")).alias("gain_exact"),
        F.col("cost_exact").cast("double").alias("cost"), value.alias("value"), gain_rate.alias("gain_rate"))


def _round_money(c: Column) -> Column:
    return F.round(c, 4).cast("decimal(28,4)")


def portfolio_days(valued: DataFrame) -> DataFrame:
    """The portfolio's value, cost-weighted gain rate and daily change of that rate, per quote day."""
    # A position without a close price adds no gain, but its cost counts.
    per_day = valued.groupBy("date").agg(
        F.sum(F.col("cost") * F.col("gain_rate")).alias("weighted"), F.sum("cost").alias("total_cost"),
        F.sum("value").alias("day_value"))
    rate = F.try_divide(F.col("weighted"), F.nullif(F.col("total_cost"), F.lit(0.0)))
    # One row per quote day: the window is bounded by the calendar.
    previous = F.lag("rate").over(Window.orderBy("date"))
    return per_day.select("date", "day_value", rate.alias("rate")).select(
        "date", "day_value",
        F.round("rate", 8).alias("global_gain_rate"),
        F.round(F.coalesce(F.col("rate") - previous, F.lit(0.0)), 8).alias("global_gain_rate_since_yesterday"))


def portfolio_return(trades: DataFrame, bars: DataFrame, as_of: dt.date) -> DataFrame:
    """Daily cost-weighted gain rate of the portfolio and its change since the previous quote day."""
    return portfolio_days(valued_positions(trades, bars, as_of)).drop("day_value")


def securities_wallet_evolution(trades: DataFrame, bars: DataFrame, instruments: DataFrame,
                                as_of: dt.date, carry_cost: bool = False) -> DataFrame:
    """Every position valued on every quote day, with weight and portfolio return.

    Money is rounded to 4 places and rates to 8, half away from zero; a
    division by zero gives NULL.  Positions of securities missing from the
    instruments table are left out.  ``carry_cost``: see ``valued_positions``.
    """
    valued = valued_positions(trades, bars, as_of, carry_cost)
    names = instruments.select("isin", "name", "type")
    # One row per quote day, so it is sent to the positions, which are many, instead of shuffling them by date.
    out = valued.join(F.broadcast(portfolio_days(valued)), ["date"]).join(names, ["isin"])
    gain = F.col("gain_exact")
    return out.select(
        "date", "account_id", "isin", "name", "type", "total_quantity",
        _round_money(F.col("cost_exact")).alias("cost_price"),
        _round_money(F.col("unit_cost_exact")).alias("unit_cost_price"),
        "open_price", "close_price",
        _round_money(F.col("value")).alias("capital_value"),
        F.round(F.try_divide(F.col("value").cast("double"), F.col("day_value").cast("double")), 8)
        .alias("capital_rate"),
        _round_money(gain).alias("capital_gain_value"),
        F.round("gain_rate", 8).alias("capital_gain_rate"),
        "global_gain_rate", "global_gain_rate_since_yesterday")


def last_trading_days(bars: DataFrame) -> DataFrame:
    """Latest quote date of each calendar month, across all securities."""
    return (bars.groupBy(month_end("date").alias("month_last_day"))
            .agg(F.max("date").alias("trading_day")))


def month_end_holdings(trades: DataFrame, bars: DataFrame, instruments: DataFrame,
                       as_of: dt.date) -> DataFrame:
    """Positions valued on the last trading day of each month.

    Quotes are cut to month-end trading days before the interval join, so
    only those days are valued.  A security not quoted that day is absent.
    """
    trading = last_trading_days(bars).select(F.col("trading_day").alias("date"), "month_last_day")
    month_end_bars = bars.join(trading, ["date"])
    listed = month_end_bars.join(instruments.select("isin"), ["isin"], "left_semi")
    positions = _interval_quotes(holding_intervals(trades, as_of), listed.drop("month_last_day"))
    return positions.select(
        "account_id", "isin", month_end("date").alias("month_last_day"), "total_quantity", "close_price",
        _round_money(F.col("total_quantity") * F.col("close_price")).alias("capital_value"))


def monthly_holdings_value(holdings: DataFrame) -> DataFrame:
    """Market value of each account at each month end: sum of rounded position values."""
    return (holdings.groupBy("account_id", "month_last_day")
            .agg(F.sum("capital_value").cast("decimal(28,4)").alias("value")))


def securities_to_enrich(instruments: DataFrame) -> DataFrame:
    """Securities with a known ticker whose type or market is still missing."""
    undefined = fold(F.lit(UNDEFINED))
    return instruments.filter(
        (fold(F.col("ticker")) != undefined)
        & ((fold(F.col("type")) == undefined) | F.col("market").isNull())
    ).select("isin", "ticker")


def price_fetch_windows(instruments: DataFrame, trades: DataFrame, bars: DataFrame,
                        as_of: dt.date) -> DataFrame:
    """Date range of quotes still to fetch for each held security with a ticker.

    The span runs from the first purchase to the last sale when everything
    bought was sold, else to ``as_of``.  It is kept when it ends after the
    newest stored quote, and starts at the later of its start and that quote.
    """
    spans = (trades.groupBy("isin").agg(
        F.min(F.when(F.col("operation_type") == PURCHASE, F.col("date"))).alias("first_purchase"),
        F.max(F.when(F.col("operation_type") == SALE, F.col("date"))).alias("last_sale"),
        F.sum(F.when(F.col("operation_type") == PURCHASE, F.col("quantity").cast("bigint"))
              .otherwise(0)).alias("bought"),
        F.sum(F.when(F.col("operation_type") == SALE, F.col("quantity").cast("bigint"))
              .otherwise(0)).alias("sold"))
        .filter(F.col("first_purchase").isNotNull()))
    latest = bars.groupBy("isin").agg(F.max("date").alias("last_quote"))
    listed = instruments.filter(fold(F.col("ticker")) != fold(F.lit(UNDEFINED))).select("isin", "ticker")
    end = F.when(F.col("bought") == F.col("sold"), F.col("last_sale")).otherwise(F.lit(as_of).cast("date"))
    last = F.coalesce(F.col("last_quote"), F.lit(dt.date(1900, 1, 1)))
    joined = listed.join(spans, ["isin"]).join(latest, ["isin"], "left")
    return (joined.select("isin", "ticker", F.col("first_purchase").alias("start"), end.alias("end"),
                          last.alias("last"))
            .filter(F.col("end") > F.col("last"))
            .select("isin", "ticker", F.greatest("start", "last").alias("start_import_date"),
                    F.date_add("end", 1).alias("end_import_date")))


# Reference SQL (DuckDB), written as plain range joins and correlated
# subqueries.  ":as_of" stands for the reporting date literal.
_DAYS_SQL = """
  SELECT account_id, isin, date,
         sum(sum(CASE WHEN operation_type = 'purchase' THEN quantity ELSE -quantity END))
           OVER (PARTITION BY account_id, isin ORDER BY date) AS total
  FROM security_trades WHERE operation_type IN ('purchase', 'sale')
  GROUP BY account_id, isin, date
"""

RUNNING_POSITION_SQL = f"""
WITH d AS ({_DAYS_SQL})
SELECT t.id, t.account_id, t.isin, t.date, CAST(d.total AS BIGINT) AS total_quantity
FROM security_trades t JOIN d USING (account_id, isin, date)
WHERE t.operation_type IN ('purchase', 'sale')
"""

AVERAGE_UNIT_COST_SQL = """
SELECT DISTINCT a.isin, a.date,
  (SELECT CAST(sum(b.quantity * b.net_unit_price) AS DOUBLE) / CAST(sum(b.quantity) AS DOUBLE)
   FROM security_trades b
   WHERE b.isin = a.isin AND b.operation_type = 'purchase' AND b.date <= a.date) AS unit_cost_price
FROM security_trades a WHERE a.operation_type = 'purchase'
"""

HOLDING_INTERVALS_SQL = f"""
WITH d AS (SELECT * FROM ({_DAYS_SQL}) WHERE date <= :as_of)
SELECT a.account_id, a.isin, a.date AS valid_from,
  least(
    coalesce((SELECT min(b.date) FROM d b WHERE b.account_id = a.account_id AND b.isin = a.isin
              AND b.date > a.date AND b.total > 0) - 1, :as_of),
    coalesce((SELECT min(b.date) FROM d b WHERE b.account_id = a.account_id AND b.isin = a.isin
              AND b.date > a.date AND b.total = 0), :as_of),
    :as_of) AS valid_to,
  CAST(a.total AS BIGINT) AS total_quantity
FROM d a WHERE a.total > 0
"""

_COST_SUMS_SQL = """
  SELECT isin, date,
         sum(sum(quantity * net_unit_price)) OVER (PARTITION BY isin ORDER BY date) AS cost_sum,
         sum(sum(quantity)) OVER (PARTITION BY isin ORDER BY date) AS quantity_sum
  FROM security_trades WHERE operation_type = 'purchase' GROUP BY isin, date
"""


def _round_ratio_sql(num: str, den: str) -> str:
    """Exact half-away-from-zero rounding of num/den to 4 places (num with 4 decimals)."""
    n = f"CAST(({num}) * 10000 AS HUGEINT)"
    return (f"CAST(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({n}) * ((2 * abs({n}) + ({den})) // (2 * ({den}))) "
            f"END AS DECIMAL(38,0)) / 10000")


_VALUED_SQL = f"""
hi AS ({HOLDING_INTERVALS_SQL}),
cs AS ({_COST_SUMS_SQL}),
pos AS (SELECT hi.*, cs.cost_sum, cs.quantity_sum FROM hi
        LEFT JOIN cs ON cs.isin = hi.isin AND cs.date = hi.valid_from),
v AS (
  SELECT b.date, p.account_id, p.isin, p.total_quantity, p.cost_sum, p.quantity_sum, b.open_price, b.close_price,
         p.total_quantity * (CAST(p.cost_sum AS DOUBLE) / CAST(p.quantity_sum AS DOUBLE)) AS cost,
         p.total_quantity * b.close_price AS value,
         CAST(b.close_price AS DOUBLE) / nullif(CAST(p.cost_sum AS DOUBLE) / CAST(p.quantity_sum AS DOUBLE), 0) - 1
           AS gain_rate
  FROM pos p JOIN daily_bars b ON b.isin = p.isin AND b.date BETWEEN p.valid_from AND p.valid_to
),
r AS (
  SELECT date,
    sum(cost * gain_rate) / nullif(sum(cost), 0) AS rate
  FROM v GROUP BY date
),
pr AS (
  SELECT date, round(rate, 8) AS global_gain_rate,
         round(coalesce(rate - lag(rate) OVER (ORDER BY date), 0), 8) AS global_gain_rate_since_yesterday
  FROM r
)
"""

PORTFOLIO_RETURN_SQL = f"WITH {_VALUED_SQL} SELECT * FROM pr"

SECURITIES_WALLET_EVOLUTION_SQL = f"""
WITH {_VALUED_SQL},
t AS (SELECT date, sum(value) AS day_value FROM v GROUP BY date)
SELECT v.date, v.account_id, v.isin, i.name, i.type, v.total_quantity,
       CAST({_round_ratio_sql("v.total_quantity * v.cost_sum", "v.quantity_sum")} AS DECIMAL(28,4)) AS cost_price,
       CAST({_round_ratio_sql("v.cost_sum", "v.quantity_sum")} AS DECIMAL(28,4)) AS unit_cost_price,
       v.open_price, v.close_price,
       CAST(v.value AS DECIMAL(28,4)) AS capital_value,
       round(CAST(v.value AS DOUBLE) / nullif(CAST(t.day_value AS DOUBLE), 0), 8) AS capital_rate,
       CAST({_round_ratio_sql("v.value * v.quantity_sum - v.total_quantity * v.cost_sum", "v.quantity_sum")}
            AS DECIMAL(28,4)) AS capital_gain_value,
       round(v.gain_rate, 8) AS capital_gain_rate,
       pr.global_gain_rate, pr.global_gain_rate_since_yesterday
FROM v JOIN t USING (date) JOIN pr USING (date) JOIN instruments i ON i.isin = v.isin
"""

LAST_TRADING_DAYS_SQL = """
SELECT last_day(date) AS month_last_day, max(date) AS trading_day FROM daily_bars GROUP BY last_day(date)
"""

MONTH_END_HOLDINGS_SQL = f"""
WITH hi AS ({HOLDING_INTERVALS_SQL}),
ltd AS ({LAST_TRADING_DAYS_SQL})
SELECT hi.account_id, hi.isin, ltd.month_last_day, hi.total_quantity, b.close_price,
       CAST(round(hi.total_quantity * b.close_price, 4) AS DECIMAL(28,4)) AS capital_value
FROM hi JOIN daily_bars b ON b.isin = hi.isin AND b.date BETWEEN hi.valid_from AND hi.valid_to
JOIN ltd ON ltd.trading_day = b.date
WHERE b.isin IN (SELECT isin FROM instruments)
"""

MONTHLY_HOLDINGS_VALUE_SQL = f"""
SELECT account_id, month_last_day, CAST(sum(capital_value) AS DECIMAL(28,4)) AS value
FROM ({MONTH_END_HOLDINGS_SQL}) GROUP BY account_id, month_last_day
"""

SECURITIES_TO_ENRICH_SQL = """
SELECT isin, ticker FROM instruments
WHERE strip_accents(lower(ticker)) <> 'undefined'
  AND (strip_accents(lower(type)) = 'undefined' OR market IS NULL)
"""

PRICE_FETCH_WINDOWS_SQL = """
WITH s AS (
  SELECT isin,
    min(date) FILTER (WHERE operation_type = 'purchase') AS first_purchase,
    max(date) FILTER (WHERE operation_type = 'sale') AS last_sale,
    coalesce(sum(quantity) FILTER (WHERE operation_type = 'purchase'), 0) AS bought,
    coalesce(sum(quantity) FILTER (WHERE operation_type = 'sale'), 0) AS sold
  FROM security_trades GROUP BY isin
),
w AS (
  SELECT i.isin, i.ticker, s.first_purchase AS start,
         CASE WHEN s.bought = s.sold THEN s.last_sale ELSE :as_of END AS stop,
         coalesce((SELECT max(b.date) FROM daily_bars b WHERE b.isin = i.isin), DATE '1900-01-01') AS last
  FROM instruments i JOIN s ON s.isin = i.isin
  WHERE strip_accents(lower(i.ticker)) <> 'undefined' AND s.first_purchase IS NOT NULL
)
SELECT isin, ticker, greatest(start, last) AS start_import_date, CAST(stop + 1 AS DATE) AS end_import_date
FROM w WHERE stop > last
"""

REALISED_GAINS_SQL = """
WITH s AS (
  SELECT t.id, t.account_id, t.isin, t.date, t.quantity, t.net_amount,
         (SELECT CAST(sum(p.quantity * p.net_unit_price) AS DOUBLE) / sum(p.quantity) FROM security_trades p
          WHERE p.isin = t.isin AND p.operation_type = 'purchase' AND p.date <= t.date) AS unit_cost
  FROM security_trades t WHERE t.operation_type = 'sale'
)
SELECT id, account_id, isin, date, quantity, unit_cost, net_amount, quantity * unit_cost,
       CAST(net_amount AS DOUBLE) - quantity * unit_cost,
       sum(CAST(net_amount AS DOUBLE) - quantity * unit_cost) OVER (PARTITION BY account_id, year(date) ORDER BY date)
FROM s
"""
