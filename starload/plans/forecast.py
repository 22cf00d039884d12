"""Monthly demand per product, forecast for the months after the last extract.

The history is the warehouse fact's order quantity per product and calendar month.
A month without sales is a month of zero demand, so each product's series is made
dense from its first month with sales up to the last month of the fact; the last
month is a scalar subquery, not a join.

The model is a least-squares line through each product's whole series, in which a
month weighs `decay` times as much as the month after it.  It is fitted with weighted
sums per product (n, sum x, sum y, sum xy, sum x squared): one partial
aggregate, no Python on the executors.  Forecasts extend a damped form of the line,
mean + damping * slope * (x - mean x), HORIZON months past the last month, floored
at zero.  Decay and damping are learned: the last HORIZON months are held out, every
pair of DECAYS and DAMPINGS forecasts them from the months before, and the pair with
the least absolute error is used (demand without a real trend is best forecast by its
mean, damping 0).  A product with a single month of history has no trend and is
forecast at its mean.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans.warehouse import warehouse_fact_of
from starload.session import checkpoint_root
from starload.sources import Sources

HORIZON = 3
# Weights of a month next to the one after it; 1 weighs all months alike.
DECAYS = (1.0, 0.97, 0.9, 0.8)
# Trend dampings tried on held-out months: 0 is the mean, 1 the fitted line.
DAMPINGS = (0.0, 0.25, 0.5, 0.75, 1.0)


def month_of(col: str = "order_date") -> Column:
    return F.trunc(F.to_date(col), "month")


def monthly_sales(fact: DataFrame) -> DataFrame:
    """product_id, month, quantity for every product and month with dated sales."""
    return (
        fact.where(F.col("order_date").isNotNull())
        .groupBy("product_id", month_of().alias("month"))
        .agg(F.sum("order_qty").cast("bigint").alias("quantity"))
    )


def last_month(sold: DataFrame) -> Column:
    return sold.agg(F.max("month")).scalar()


def monthly_demand(sold: DataFrame) -> DataFrame:
    """product_id, month, month_index, quantity: dense per product; the last month of all has index 0."""
    last = last_month(sold)
    spans = sold.groupBy("product_id").agg(F.min("month").alias("first_month"))
    grid = spans.select(
        "product_id", F.explode(F.sequence("first_month", last, F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    dense = grid.join(sold, ["product_id", "month"], "left")
    return dense.select(
        "product_id",
        "month",
        F.months_between("month", last).cast("int").alias("month_index"),
        F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
    )


def trend_lines(demand: DataFrame, decay: float = 1.0) -> DataFrame:
    """product_id, history_months, slope, and the means of month_index and quantity.

    The least-squares line passes through (mean_index, mean_quantity).
    """
    x = F.col("month_index").cast("double")
    y = F.col("quantity").cast("double")
    w = F.pow(F.lit(float(decay)), -x)
    sums = demand.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum(w).alias("n"),
        F.sum(w * x).alias("sx"),
        F.sum(w * y).alias("sy"),
        F.sum(w * x * y).alias("sxy"),
        F.sum(w * x * x).alias("sxx"),
    )
    n, sx, sy = F.col("n"), F.col("sx"), F.col("sy")
    spread = n * F.col("sxx") - sx * sx
    slope = F.when(F.col("months") > 1, (n * F.col("sxy") - sx * sy) / spread).otherwise(F.lit(0.0))
    return sums.select(
        "product_id",
        F.col("months").cast("int").alias("history_months"),
        slope.alias("slope"),
        (sx / n).alias("mean_index"),
        (sy / n).alias("mean_quantity"),
    )


def forecast_demand(
    sold: DataFrame, horizon: int = HORIZON, decay: float = 1.0, damping: float = 1.0
) -> DataFrame:
    """product_id, forecast_month, forecast_quantity, trend_per_month, history_months.

    forecast = mean + damping * slope * (x - mean x): damping 1 extends the fitted
    line, damping 0 forecasts the weighted mean.
    """
    lines = trend_lines(monthly_demand(sold), decay)
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead")
    at = F.col("ahead")
    # Adding 0.0 turns the -0.0 of a zero damping times a falling slope into 0.0.
    trend = F.lit(float(damping)) * F.col("slope") + F.lit(0.0)
    return lines.select("*", ahead).select(
        "product_id",
        F.add_months(last_month(sold), F.col("ahead")).alias("forecast_month"),
        F.greatest(F.col("mean_quantity") + trend * (at - F.col("mean_index")), F.lit(0.0)).alias("forecast_quantity"),
        trend.alias("trend_per_month"),
        "history_months",
    )


def backtest(
    sold: DataFrame, horizon: int = HORIZON, decay: float = 1.0, dampings: tuple[float, ...] = DAMPINGS
) -> DataFrame:
    """Held-out mean absolute error per forecast month and damping.

    One row per (forecast_month, damping): products forecast, actual quantity, the
    damped trend's error and the error of the weighted mean (damping 0).
    """
    train = sold.where(F.col("month") <= F.add_months(last_month(sold), -horizon))
    lines = trend_lines(monthly_demand(train), decay)
    last_train = last_month(train)
    actual = sold.select("product_id", F.col("month").alias("forecast_month"), "quantity")
    months = lines.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead")
    ).select("*", F.add_months(last_train, F.col("ahead")).alias("forecast_month"))
    scored = months.join(actual, ["product_id", "forecast_month"], "left").select(
        "forecast_month",
        "mean_quantity",
        (F.col("slope") * (F.col("ahead") - F.col("mean_index"))).alias("step"),
        F.coalesce("quantity", F.lit(0)).cast("double").alias("actual"),
        F.explode(F.array(*[F.lit(float(d)) for d in dampings])).alias("damping"),
    )
    forecast = F.greatest(F.col("mean_quantity") + F.col("damping") * F.col("step"), F.lit(0.0))
    return scored.groupBy("forecast_month", "damping").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("actual").alias("actual_quantity"),
        F.avg(F.abs(forecast - F.col("actual"))).alias("trend_mae"),
        F.avg(F.abs(F.greatest(F.col("mean_quantity"), F.lit(0.0)) - F.col("actual"))).alias("mean_mae"),
    )


def best_fit(sold: DataFrame, horizon: int = HORIZON, decays: tuple[float, ...] = DECAYS) -> tuple[float, float]:
    """The decay and damping with the least held-out error; ties go to the earlier decay, then the smaller damping.

    One row per pair reaches the driver.
    """
    tried = []
    for place, decay in enumerate(decays):
        errors = backtest(sold, horizon, decay).groupBy("damping")
        errors = errors.agg(F.sum(F.col("trend_mae") * F.col("products")).alias("error")).collect()
        tried += [(r["error"], place, r["damping"]) for r in errors]
    if not tried:
        return 1.0, 1.0
    _, place, damping = min(tried)
    return decays[place], damping


def demand_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order quantity per product forecast for the three months after the last one sold.

    The months' decay and the trend's damping are those that forecast the last three months best when
    they were held out.  The monthly sales (one row per product and month) are checkpointed to the
    session's checkpoint folder, so the last-month scalar, the dense grid and the
    fit all read them instead of rebuilding the fact.
    """
    checkpoint_root(spark)
    sold = monthly_sales(warehouse_fact_of(Sources(spark, sf_dir))).checkpoint()
    decay, damping = best_fit(sold)
    return forecast_demand(sold, decay=decay, damping=damping)


def demand_forecast_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Held-out error of the trend for each decay and damping, next to the weighted mean."""
    checkpoint_root(spark)
    sold = monthly_sales(warehouse_fact_of(Sources(spark, sf_dir))).checkpoint()
    tried = [backtest(sold, decay=decay).withColumn("decay", F.lit(decay)) for decay in DECAYS]
    return reduce(DataFrame.unionByName, tried)
