"""Expected spending per category, learned from the level and the seasons of past months.

Plan shape: the monthly report is summed per category and month first. All further steps
work on at most one row per category and month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foyer.functions.dates import month_start

MONTHS_AHEAD = 12
YEARS = 5  # whole years that level and seasons are learned from, at most
SURE = 3.0  # standard errors from which on a change from year to year counts as growth
MONEY = "decimal(28,2)"


def monthly_spending(monthly: DataFrame) -> DataFrame:
    """``category_id, month, amount`` from the rows of ``transactions_monthly_details``."""
    return monthly.filter("is_expense").groupBy("category_id", F.col("month_first_day").alias("month")).agg(
        F.sum("amount").alias("amount"))


def _filled(spending: DataFrame, as_of: dt.date) -> DataFrame:
    """Months before that of ``as_of`` from a category's first one on, with 0 for those without spending.

    ``age`` counts the months back from the last one, which is 0.
    """
    last = F.add_months(month_start(F.lit(as_of)), -1)
    past = spending.filter(F.col("month") <= last)
    months = past.groupBy("category_id").agg(F.explode(F.sequence(F.min("month"), last, F.expr("INTERVAL 1 MONTH")))
                                             .alias("month"))
    same = months["category_id"].eqNullSafe(past["category_id"]) & (months["month"] == past["month"])
    return months.join(past, same, "left").select(
        months["category_id"], months["month"], F.coalesce("amount", F.lit(0)).cast("double").alias("amount"),
        F.months_between(last, months["month"]).cast("int").alias("age"))


def forecast_spending(spending: DataFrame, as_of: dt.date, months: int = MONTHS_AHEAD) -> DataFrame:
    """Expected spending of each category in the months after that of ``as_of``.

    The level is the mean of up to five whole years. A calendar month departs from it as
    far as it did on average in those years, less the share of such departures that
    chance explains: where years repeat, the season counts in full; where amounts only
    scatter, hardly at all. The level is carried on along its growth over the years, again as
    far as chance doesn't explain it. A category younger than a year is expected to keep its
    mean.
    """
    history = _filled(spending, as_of)
    category = Window.partitionBy("category_id")
    years = F.least(F.floor((F.max("age").over(category) + 1) / 12), F.lit(YEARS))
    learned = history.withColumn("years", years).withColumn("year", F.floor(F.col("age") / 12)).filter((F.col("years") == 0) | (F.col("age") < 12 * F.col("years")))
    seasons = learned.groupBy("category_id", "years", (F.col("age") % 12).alias("season")).agg(
        F.avg("amount").alias("mean"), F.var_samp("amount").alias("spread"), F.sum("amount").alias("total"),
        F.count(F.lit(1)).alias("n"), F.sum("year").alias("x"), F.sum(F.col("year") ** 2).alias("xx"),
        F.sum(F.col("year") * F.col("amount")).alias("xy"))
    n, x = F.sum("n"), F.sum("x")
    between = F.sum("xx") - x * x / n
    per_year = F.try_divide(F.sum("xy") - x * F.sum("total") / n, F.nullif(between, F.lit(0.0)))  # into the past
    chance = F.try_divide(F.avg("spread") * SURE ** 2, F.nullif(per_year ** 2 * between, F.lit(0.0)))
    growth = F.coalesce(-per_year * F.greatest(F.lit(0.0), 1 - chance), F.lit(0.0))
    levels = seasons.groupBy("category_id", "years").agg(
        (F.sum("total") / n).alias("level"), (growth * (1 + x / n)).alias("growth"),
        # Chance alone makes the twelve means vary by the spread within a calendar month over the years.
        F.greatest(F.lit(0.0), 1 - F.try_divide(F.avg("spread") / F.max("years"), F.nullif(
            F.var_samp("mean"), F.lit(0.0)))).alias("weight"),
        F.map_from_entries(F.collect_list(F.struct("season", "mean"))).alias("means"))
    ahead = levels.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(months))))
    # The month after that of ``as_of`` has the season of age 10: age 11 is a year before ``as_of`` itself.
    season = F.pmod(F.lit(11) - F.col("ahead"), F.lit(12))
    weight = F.when(F.col("years") > 0, F.coalesce("weight", F.lit(0.5))).otherwise(0.0)
    mean = F.coalesce(F.try_element_at("means", season), F.col("level"))
    grown = F.greatest(F.lit(0.0), 1 + F.coalesce(F.try_divide(F.col("growth"), F.nullif("level", F.lit(0.0))), F.lit(0.0)))
    return ahead.select(
        "category_id", F.last_day(F.add_months(month_start(F.lit(as_of)), F.col("ahead"))).alias("month_last_day"),
        (grown * (F.col("level") + weight * (mean - F.col("level")))).cast(MONEY).alias("forecast_amount"))


def held_out_errors(spending: DataFrame, as_of: dt.date) -> DataFrame:
    """Mean absolute error on the last twelve months when they are kept from learning: ``measure, value, measured_on``.

    The second row gives the error of repeating the year before, for comparison.
    """
    # The month before the twelve held-out ones plays the part of the month of ``as_of``.
    first = dt.date(as_of.year - 1, as_of.month, 1) - dt.timedelta(1)
    known = _filled(spending, as_of).select("category_id", "amount", F.last_day("month").alias("month_last_day"))
    before = known.select("category_id", F.col("amount").alias("year_before"),
                          F.last_day(F.add_months("month_last_day", 12)).alias("month_last_day"))
    both = forecast_spending(spending, first).join(known, ["category_id", "month_last_day"]).join(
        before, ["category_id", "month_last_day"])
    errors = both.select(F.abs(F.col("forecast_amount") - F.col("amount")).alias("mean absolute error"),
                         F.abs(F.col("year_before") - F.col("amount")).alias("mean absolute error of the year before"))
    return errors.unpivot([], errors.columns, "measure", "error").groupBy("measure").agg(
        F.avg("error").alias("value"), F.count(F.lit(1)).alias("measured_on"))
