"""Recommendations and reorder chances, on made-up purchases with a known pattern and on the test tables."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from starload.plans.reorders import customer_reorder_scores, reorder_scores
from tests.conftest import data_dir

SCHEMA = "customer_id long, product_id long, order_date timestamp_ntz"
START = dt.datetime(2023, 1, 1)


def grouped_purchases(rng: random.Random) -> list[tuple]:
    """Customers of four groups buy from their group's 20 products, more and more of them over a year."""
    rows = []
    for customer in range(120):
        group = customer % 4
        for i, product in enumerate(rng.sample(range(20), 12)):
            rows.append((customer << 33, group * 100 + product, START + dt.timedelta(days=30 * i + 1)))
    return rows


def test_reorder_chances_follow_habits(spark):
    """Half of the customers order every month, the others stopped after their second order."""
    rows = [(c, 1, START + dt.timedelta(days=30 * i + c % 20)) for c in range(200) for i in range(24) if c % 2 or i < 2 + c % 9]
    got = reorder_scores(spark.createDataFrame([*rows, (7, 1, None)], SCHEMA)).collect()
    now, then = max(r.as_of for r in got), min(r.as_of for r in got)
    assert now - then == dt.timedelta(days=90) and now == max(r[2] for r in rows)
    assert {r.ordered for r in got if r.as_of == now} == {None} and len(got) == 400
    assert all((r.probability > 0.5) == bool(r.customer_id % 2) for r in got)
    assert all(r.ordered == bool(r.customer_id % 2) for r in got if r.as_of == then)


def test_chances_are_better_than_the_average(spark):
    past = customer_reorder_scores(spark, data_dir("sf0.01")).where("ordered IS NOT NULL").withColumn("y", F.col("ordered").cast("int"))
    error, spread = past.agg(F.avg(F.pow(F.col("probability") - F.col("y"), 2)), F.var_pop("y")).first()
    assert error < spread
