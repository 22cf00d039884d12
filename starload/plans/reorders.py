"""Each customer's chance of ordering again within 90 days.

A logistic regression learns from earlier moments, 90 days apart, at which the outcome is
known by the time of scoring.  It sees how long ago and how often a customer ordered up to
that moment.  The scores of 90 days ago are returned next to what has happened since.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans.recommendations import stored_warehouse_fact
from starload.plans.revenue import dated
from starload.session import checkpoint_root

DAYS = 90
# Earlier moments that each score is learned from.
LEARNED_MOMENTS = 3
FEATURES = ["since_last", "since_first", "last_90", "last_360", "all_orders", "pace"]


def order_habits(fact: DataFrame) -> DataFrame:
    """One row per moment and customer with an order by then: its habits up to the moment, and what came next.

    Moments are the last order date of all and those 90, 180, ... days before; `step` counts
    them back from 0.  `ordered` tells whether the customer ordered in the 90 days after.
    """
    orders = dated(fact).select("customer_id", "order_date").distinct()
    end = orders.agg(F.max("order_date")).scalar()
    steps = F.explode(F.sequence(F.lit(0), F.lit(LEARNED_MOMENTS + 1))).alias("step")
    at = orders.select("*", steps).withColumn("as_of", end - F.make_dt_interval(F.col("step") * DAYS))
    age = F.timestamp_diff("SECOND", "order_date", "as_of") / 86400
    known = F.col("order_date") <= F.col("as_of")
    soon = ~known & (F.col("order_date") <= F.col("as_of") + F.make_dt_interval(F.lit(DAYS)))
    count = lambda condition: F.log1p(F.count_if(condition).cast("double"))
    habits = (
        at.withColumns({"age": age, "known": known, "soon": soon})
        .groupBy("step", "as_of", "customer_id")
        .agg(
            F.min(F.when(F.col("known"), F.col("age"))).alias("since_last"),
            F.max(F.when(F.col("known"), F.col("age"))).alias("since_first"),
            count(F.col("known") & (F.col("age") < 90)).alias("last_90"),
            count(F.col("known") & (F.col("age") < 360)).alias("last_360"),
            count(F.col("known")).alias("all_orders"),
            F.count_if("known").alias("n"),
            F.bool_or("soon").alias("ordered"),
        )
        .where("n > 0")
    )
    # Orders expected in 90 days at the customer's own pace.
    pace = F.log1p(F.col("n") * DAYS / (F.col("since_first") + DAYS))
    return habits.withColumns({"pace": pace, "since_last": F.log1p("since_last"), "since_first": F.log1p("since_first")})


def reorder_scores(fact: DataFrame) -> DataFrame:
    """as_of, customer_id, probability and ordered for the last order date of all and for 90 days before.

    With nothing to learn from, every probability is a half.
    """
    checkpoint_root(fact.sparkSession)
    habits = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(order_habits(fact))
    habits = habits.select("step", "as_of", "customer_id", "ordered", "features").checkpoint()
    scored = []
    for step in (1, 0):
        asked = habits.where(F.col("step") == step)
        past = habits.where(F.col("step").between(step + 1, step + LEARNED_MOMENTS)).withColumn("label", F.col("ordered").cast("double"))
        if past.isEmpty():
            chance = asked.withColumn("chance", F.lit(0.5))
        else:
            model = LogisticRegression(regParam=0.001, probabilityCol="both").fit(past)
            chance = model.transform(asked).withColumn("chance", vector_to_array("both")[1])
        ordered = F.col("ordered") if step else F.lit(None).cast("boolean")
        scored.append(chance.select("as_of", "customer_id", F.col("chance").alias("probability"), ordered.alias("ordered")))
    return scored[0].unionByName(scored[1])


def customer_reorder_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reorder chances learned from the warehouse fact, now and 90 days ago."""
    return reorder_scores(stored_warehouse_fact(spark, sf_dir))
