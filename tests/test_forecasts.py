"""Spending forecasts on series built here, and their errors on the stored tables."""

import datetime as dt

import numpy as np

from compare import data_dir
from foyer import jobs
from foyer.operators import forecasts

AS_OF = dt.date(2024, 6, 15)


def series(first_year, amounts, category, start=6):
    """Monthly amounts from June of ``first_year`` on."""
    return [(category, dt.date(first_year + (start - 1 + i) // 12, (start - 1 + i) % 12 + 1, 1), float(a))
            for i, a in enumerate(amounts)]


def test_seasons_repeat_and_scatter_evens_out(spark):
    rng = np.random.default_rng(3)
    year = [10, 0, 0, 500, 20, 30, 40, 0, 0, 90, 100, 7]
    rows = series(2021, year * 3, 1) + series(2016, year * 8, 2) + [(3, dt.date(2024, 5, 1), 12.0)]
    for category in range(10, 40):
        rows += series(2021, 100 * rng.uniform(0.7, 1.3, 36), category)
    rows += [(1, dt.date(2024, 6, 1), 9999.0), (4, dt.date(2024, 7, 1), 9999.0)]
    rows += series(2019, [(100 + 10 * (i // 12)) * rng.uniform(0.98, 1.02) for i in range(60)], 5)
    rows += series(2020, [5] * 46, None)  # two months without spending before this one
    got = {}
    for r in forecasts.forecast_spending(spark.createDataFrame(rows, "category_id long, month date, amount double"),
                                         AS_OF).collect():
        got.setdefault(r.category_id, {})[r.month_last_day] = float(r.forecast_amount)
    assert set(got) == {1, 2, 3, 5, None, *range(10, 40)} and all(len(v) == 12 for v in got.values())
    assert [got[1][k] for k in sorted(got[1])] == [*year[1:], year[0]] == [got[2][k] for k in sorted(got[2])]
    assert sorted(got[1])[0] == dt.date(2024, 7, 31) and set(got[3].values()) == {12.0}
    assert all(abs(np.mean(list(got[c].values())) - 100) < 10 for c in range(10, 40))
    assert 140 < np.mean(list(got[5].values())) < 155  # the sixth year of steady growth, after 140 in the fifth
    assert all(0 <= v <= 5 for v in got[None].values())


def test_the_forecast_beats_repeating_the_year_before(spark):
    root = data_dir("sf0.01")
    monthly = forecasts.monthly_spending(jobs.transactions_monthly_details(spark, root))
    errors = {r.measure: r.value for r in forecasts.held_out_errors(monthly, jobs.AS_OF).collect()}
    assert errors["mean absolute error"] < errors["mean absolute error of the year before"], errors
    rows = jobs.forecast_spending(spark, root).collect()
    assert len(rows) == 12 * len({r.category_id for r in rows}) and all(r.forecast_amount >= 0 for r in rows)
