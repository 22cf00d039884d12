"""Demand forecast: exact on made-up straight lines, and against a brute-force fit."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np

from starload.plans import forecast
from starload.plans.warehouse import warehouse_fact_of
from starload.schemas import SALES_ORDER
from starload.sources import Sources
from tests.conftest import data_dir


def _fact(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{f.name} {f.dtype}" for f in SALES_ORDER.fields))


def _add_months(d: dt.date, k: int) -> dt.date:
    m = d.month - 1 + k
    return dt.date(d.year + m // 12, m % 12 + 1, 1)


def test_straight_lines_are_extended_exactly(spark):
    price = Decimal("1.0000")
    start = dt.date(2023, 1, 1)
    # product -> quantity per month from 2023-01; None is a month without sales.
    series = {
        1: [10, 12, 14, 16],
        2: [5, None, 5, 5],
        3: [None, None, None, 7],
        4: [9, 6, 3, 0],
    }
    rows, order = [], 0
    for product, qtys in series.items():
        for i, q in enumerate(qtys):
            if q is None:
                continue
            day = _add_months(start, i)
            # Two lines per month, so the monthly sum is what is fitted.
            for part in (q // 2, q - q // 2):
                order += 1
                rows.append((order, dt.datetime(day.year, day.month, 15), 1, product, price, part, None, price))
    rows.append((order + 1, None, 1, 1, price, 1000, None, price))
    got = {
        (r["product_id"], r["forecast_month"]): r["forecast_quantity"]
        for r in forecast.forecast_demand(forecast.monthly_sales(_fact(spark, rows))).collect()
    }
    months = [_add_months(start, 4 + h) for h in range(forecast.HORIZON)]
    assert [got[(1, m)] for m in months] == [18.0, 20.0, 22.0]
    # A missing month is zero demand: 5, 0, 5, 5 fits 3 + 0.5 x.
    assert [round(got[(2, m)], 9) for m in months] == [5.0, 5.5, 6.0]
    assert [got[(3, m)] for m in months] == [7.0, 7.0, 7.0]
    assert [got[(4, m)] for m in months] == [0.0, 0.0, 0.0]


def test_matches_brute_force_fit(spark):
    fact = warehouse_fact_of(Sources(spark, data_dir("sf0.01")))
    sold = forecast.monthly_sales(fact)
    got = {(r[0], r[1]): r[2] for r in forecast.forecast_demand(sold).select(
        "product_id", "forecast_month", "forecast_quantity").collect()}
    history = {}
    for r in sold.collect():
        history.setdefault(r["product_id"], {})[r["month"]] = r["quantity"]
    last = max(m for h in history.values() for m in h)
    window = [min(m for h in history.values() for m in h)]
    while window[-1] < last:
        window.append(_add_months(window[-1], 1))
    want = {}
    for product, by_month in history.items():
        first = min(by_month)
        xs = [i for i, m in enumerate(window) if m >= first]
        ys = [by_month.get(window[i], 0) for i in xs]
        if len(xs) > 1:
            slope, intercept = np.polyfit(xs, ys, 1)
        else:
            slope, intercept = 0.0, float(ys[0])
        for h in range(1, forecast.HORIZON + 1):
            want[(product, _add_months(last, h))] = max(0.0, intercept + slope * (len(window) - 1 + h))
    assert set(got) == set(want)
    for key, value in want.items():
        assert math.isclose(got[key], value, rel_tol=1e-9, abs_tol=1e-6), key


def _monthly_rows(series, start):
    price = Decimal("1.0000")
    rows, order = [], 0
    for product, qtys in series.items():
        for i, q in enumerate(qtys):
            if q is not None:
                order += 1
                day = _add_months(start, i)
                rows.append((order, dt.datetime(day.year, day.month, 3), 1, product, price, q, None, price))
    return rows


def test_backtest_scores_held_out_months(spark):
    start = dt.date(2023, 1, 1)
    # product 1 rises by 2 a month; product 2 sells 4 a month but nothing in the last.
    series = {1: [10, 12, 14, 16, 18, 20, 22], 2: [4, 4, 4, 4, 4, 4, None]}
    sold = forecast.monthly_sales(_fact(spark, _monthly_rows(series, start)))
    got = {(r["forecast_month"], r["damping"]): r for r in forecast.backtest(sold).collect()}
    months = [_add_months(start, 4 + h) for h in range(forecast.HORIZON)]
    assert sorted({m for m, _ in got}) == months
    assert sorted({d for _, d in got}) == list(forecast.DAMPINGS)
    # The undamped trend is exact for product 1 and for product 2 until its empty month.
    assert [got[(m, 1.0)]["trend_mae"] for m in months] == [0.0, 0.0, 2.0]
    # Means over the four fitted months: 13 and 4; damping 0 is the mean.
    assert [got[(m, 1.0)]["mean_mae"] for m in months] == [2.5, 3.5, 6.5]
    assert [got[(m, 0.0)]["trend_mae"] for m in months] == [2.5, 3.5, 6.5]
    assert [got[(m, 1.0)]["actual_quantity"] for m in months] == [22.0, 24.0, 22.0]
    assert all(r["products"] == 2 for r in got.values())
    assert forecast.best_fit(sold, decays=(1.0,)) == (1.0, 1.0)


def test_flat_noisy_demand_is_forecast_at_its_mean(spark):
    start = dt.date(2023, 1, 1)
    # Made-up demand around 10: the fitted months slope up by 0.25, the held-out months stay at 10.
    series = {1: [8, 9, 10, 11, 12, 10, 9, 10, 10, 10]}
    sold = forecast.monthly_sales(_fact(spark, _monthly_rows(series, start)))
    assert forecast.best_fit(sold, decays=(1.0,)) == (1.0, 0.0)
    got = forecast.forecast_demand(sold, damping=0.0).collect()
    assert {round(r["forecast_quantity"], 9) for r in got} == {9.9}


def test_old_months_count_by_their_age(spark):
    # Made-up demand: 40 in the first of 36 months, then 4 a month.
    sold = forecast.monthly_sales(_fact(spark, _monthly_rows({1: [40] + [4] * 35}, dt.date(2021, 1, 1))))
    mean = lambda decay: forecast.forecast_demand(sold, decay=decay, damping=0.0).first()["forecast_quantity"]
    assert round(mean(1.0), 9) == 5.0
    assert 4.0 < mean(0.9) < 4.2
