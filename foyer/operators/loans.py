"""Loan amortization: deferral with yearly capitalised interest, then annuities.

Per loan, with principal P, annual rate r, subscription date s, first
instalment f and N months in all (deferral included):

- Deferral year 0 starts at P and earns (11 + (day(f) - day(s)) / days in s's
  month) x P x r / 12.  Each later year exists while the previous year's first
  month-end plus one year is before f; it starts at the previous start plus
  its interest and earns start x r.
- Month k = 1 is s's month.  Deferral months are each year's first month and
  every month k + 1 where month-end k plus one month (not snapped to a month
  end) is before f.  A deferral month shows its year's start, a twelfth of the
  year's interest, the prepayment of the year's first month as amount due and
  the later prepayments of the year as amount repaid; its end balance is the
  start, plus the year's interest in the month before a new deferral year,
  minus the month's prepayment.
- Repayment months run from the month after the last deferral month to N.
  From the previous end balance B, with i = r / 12 and n = N - k + 1 months
  left, the instalment is B x i / (1 - (1 + i)^-n) (B / n at a zero rate), the
  amount repaid is instalment - B x i + prepayment and the end balance is
  B + interest - instalment - prepayment.  Interest is B x i, except in the
  first repayment month, which charges a full year, B x r.
- Prepayments of one month are summed first.

Each loan is independent and its schedule is bounded by its own term, so the
whole schedule is computed inside the loan's row (closed forms, ``sequence``
and an ``aggregate`` fold for the recomputed annuity) and then exploded with
``inline``.  Nothing is shuffled and no loan's schedule depends on another's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW_TYPE = T.StructType([
    T.StructField("month_duration", T.IntegerType()),
    T.StructField("month_last_day", T.DateType()),
    T.StructField("start_month_total_due_amount", T.DoubleType()),
    T.StructField("interest", T.DoubleType()),
    T.StructField("month_due_amount", T.DoubleType()),
    T.StructField("amount_repaid", T.DoubleType()),
    T.StructField("end_month_total_due_amount", T.DoubleType()),
])


def _terms(loans: DataFrame) -> DataFrame:
    return loans.select(
        F.col("id"), F.col("amount").alias("amount_loaned"), F.col("flat_rate_value"),
        F.col("subscription_date"), F.col("first_installment_date"), F.col("total_month_duration"),
        F.col("amount").cast("double").alias("P"), F.col("flat_rate_value").alias("r"),
        F.trunc("subscription_date", "MM").alias("s_month"),
        F.coalesce(F.col("early_payments"), F.array()).alias("eps"))


def _month_end(k: Column) -> Column:
    """Month-end of schedule month k (k = 1 is the subscription month)."""
    return F.last_day(F.add_months(F.col("s_month"), k - 1))


def _year_first(y: Column) -> Column:
    return F.last_day(F.add_months(F.col("s_month"), y * 12))


def _year_exists(y: Column) -> Column:
    return (y == 0) | (F.add_months(_year_first(y - 1), 12) < F.col("first_installment_date"))


def _first_year_interest() -> Column:
    f, s = F.col("first_installment_date"), F.col("subscription_date")
    fraction = (F.dayofmonth(f) - F.dayofmonth(s)).cast("double") / F.dayofmonth(F.last_day(s))
    return (F.lit(11.0) + fraction) * F.col("P") * F.col("r") / 12


def _year_start(y: Column) -> Column:
    return F.when(y == 0, F.col("P")).otherwise(
        (F.col("P") + _first_year_interest()) * F.pow(F.lit(1.0) + F.col("r"), y - 1))


def _year_interest(y: Column) -> Column:
    return F.when(y == 0, _first_year_interest()).otherwise(_year_start(y) * F.col("r"))


def _year_count() -> Column:
    """Number of deferral years: the first year that does not exist, searched up to f's year."""
    bound = F.year("first_installment_date") - F.year("subscription_date") + 2
    candidates = F.sequence(F.lit(1), F.greatest(bound, F.lit(1)))
    return F.aggregate(candidates, F.lit(1), lambda acc, y: acc + F.when(_year_exists(y), 1).otherwise(0))


def _prepaid(lo: Column, hi: Column) -> Column:
    """Sum of prepayments dated in months whose month-end lies in (lo, hi]."""
    in_range = F.filter(F.col("eps"), lambda x: (F.last_day(x["date"]) > lo) & (F.last_day(x["date"]) <= hi))
    return F.aggregate(in_range, F.lit(0.0), lambda acc, x: acc + x["amount"].cast("double"))


def _prepaid_in(k: Column) -> Column:
    return _prepaid(_month_end(k - 1), _month_end(k))


def deferral_years(loans: DataFrame) -> DataFrame:
    """Yearly capitalisation of interest before each loan's first instalment."""
    t = _terms(loans).withColumn("years", _year_count())
    y = F.col("year")
    return (t.select("*", F.explode(F.sequence(F.lit(0), F.col("years") - 1)).alias("year"))
            .select(F.col("id").alias("loan_id"), y.cast("int").alias("year"),
                    _year_first(y).alias("first_month_last_day"),
                    _year_start(y).alias("start_amount"), _year_interest(y).alias("interest")))


def _deferral_last_month() -> Column:
    """Index of the last deferral month: the last year's first month or the last continued month."""
    last_anchor = 1 + 12 * (F.col("years") - 1)
    bound = F.greatest(
        (F.year("first_installment_date") - F.year("subscription_date")) * 12
        + F.month("first_installment_date") - F.month("subscription_date") + 2, F.lit(1))
    continued = F.aggregate(
        F.sequence(F.lit(1), bound), F.lit(1),
        lambda acc, k: F.when((acc == k) & (F.add_months(_month_end(k), 1) < F.col("first_installment_date")),
                              k + 1).otherwise(acc))
    return F.greatest(last_anchor, continued)


def _deferral_row(k: Column) -> Column:
    y = F.floor((k - 1) / 12).cast("int")
    anchor = 1 + 12 * y
    start = _year_start(y)
    interest = _year_interest(y)
    next_is_anchor = ((k % 12) == 0) & (F.floor(k / 12) < F.col("years"))
    prepaid = _prepaid_in(k)
    end = F.when(k == anchor, start).when(next_is_anchor, start + interest).otherwise(start) - prepaid
    return F.struct(
        k.cast("int").alias("month_duration"),
        _month_end(k).alias("month_last_day"),
        start.alias("start_month_total_due_amount"),
        (interest / 12).alias("interest"),
        _prepaid_in(anchor).alias("month_due_amount"),
        F.when(k == anchor, F.lit(0.0)).otherwise(_prepaid(_month_end(anchor), _month_end(k))).alias("amount_repaid"),
        end.alias("end_month_total_due_amount"))


def _repayment_rows(first: Column, last_k: Column, opening: Column) -> Column:
    """Fold over repayment months ``first..last_k`` from the ``opening`` balance."""
    r = F.col("r")
    i = r / 12
    n_total = F.col("total_month_duration")
    init = F.struct(opening.alias("b"), F.array().cast(T.ArrayType(ROW_TYPE)).alias("rows"))

    def step(acc: Column, k: Column) -> Column:
        b = acc["b"]
        e = _prepaid_in(k)
        n = n_total - k + 1
        interest = F.when(k == first, b * r).otherwise(b * i)
        payment = F.when(r == 0, F.try_divide(b, n.cast("double"))).otherwise(
            F.try_divide(b * i, F.lit(1.0) - F.pow(F.lit(1.0) + i, -n)))
        repaid = payment - b * i + e
        end = b + interest - e - payment
        row = F.struct(k.cast("int").alias("month_duration"), _month_end(k).alias("month_last_day"),
                       b.alias("start_month_total_due_amount"), interest.alias("interest"),
                       payment.alias("month_due_amount"), repaid.alias("amount_repaid"),
                       end.alias("end_month_total_due_amount"))
        return F.struct(end.alias("b"), F.array_append(acc["rows"], row).alias("rows"))

    return F.aggregate(F.sequence(first, F.greatest(last_k, first)), init, step)["rows"]


def amortization_table(loans: DataFrame) -> DataFrame:
    """Monthly schedule of every loan: deferral months, then recomputed annuities.

    Amounts are rounded to 4 places; a NULL rate gives NULL amounts.
    """
    t = _terms(loans).withColumn("years", _year_count())
    t = t.withColumn("d_last", _deferral_last_month())
    deferral = F.transform(F.sequence(F.lit(1), F.col("d_last")), _deferral_row)
    opening = F.element_at(deferral, -1)["end_month_total_due_amount"]
    repayment = _repayment_rows(F.col("d_last") + 1, F.col("total_month_duration"), opening)
    rows = t.select("id", "amount_loaned", "flat_rate_value", "subscription_date", "first_installment_date",
                    "total_month_duration", F.inline(F.concat(deferral, repayment)))
    money = ["start_month_total_due_amount", "interest", "month_due_amount", "amount_repaid",
             "end_month_total_due_amount"]
    return rows.select(
        "id", "amount_loaned", "flat_rate_value", "subscription_date", "first_installment_date",
        "month_last_day", "total_month_duration", "month_duration",
        *[F.round(c, 4).alias(c) for c in money])


# Reference SQL (DuckDB) for the deferral years, as a recursive walk.
DEFERRAL_YEARS_SQL = """
WITH RECURSIVE y(loan_id, year, first_month_last_day, start_amount, interest, f, r) AS (
  SELECT id, 0, last_day(subscription_date), CAST(amount AS DOUBLE),
         (11 + (day(first_installment_date) - day(subscription_date)) / day(last_day(subscription_date)))
           * CAST(amount AS DOUBLE) * flat_rate_value / 12,
         first_installment_date, flat_rate_value
  FROM loan_terms
  UNION ALL
  SELECT loan_id, year + 1, last_day(first_month_last_day + INTERVAL 1 YEAR), start_amount + interest,
         (start_amount + interest) * r, f, r
  FROM y WHERE first_month_last_day + INTERVAL 1 YEAR < f
)
SELECT loan_id, year, CAST(first_month_last_day AS DATE) AS first_month_last_day, start_amount, interest FROM y
"""
