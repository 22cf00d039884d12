"""Flattening the category tree by pointer jumping.

Each category climbs its parent links.  Rather than one join per level, every round
joins the table with itself so that each category jumps to the top of the chain its
current top has already climbed: after k rounds a chain of length 2^k is resolved,
so a tree of any depth needs about log2(depth) joins.  A category whose chain runs
into a cycle never reaches a top and is left out after the last useful round.

Each round is checkpointed: a round reads the previous round twice, so without
cutting the lineage the plan would double in size every round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions import null_if_missing
from starload.session import checkpoint_root
from starload.sources import bind_columns


def category_tree_paths(product_category: DataFrame, separator: str = " > ") -> DataFrame:
    """product_category_id, root_category_id, depth and the name path from the root."""
    spark = product_category.sparkSession
    checkpoint_root(spark)
    cats = bind_columns(
        product_category,
        {"product_category_id": "bigint", "parent_product_category_id": "bigint", "name": "string"},
        "product_category",
    ).select(
        F.col("product_category_id").alias("id"),
        F.col("parent_product_category_id").alias("parent"),
        F.coalesce(null_if_missing("name"), F.lit("")).alias("name"),
    )
    known = cats.select(F.col("id").alias("parent"), F.lit(True).alias("parent_known"))
    # State: top = highest category reached, up = parent of top (null once top is a
    # root), chain = names from top down to the category, depth = links climbed.
    state = (
        cats.join(known, "parent", "left")
        .select(
            "id",
            F.col("id").alias("top"),
            F.when(F.col("parent_known"), F.col("parent")).alias("up"),
            F.array("name").alias("chain"),
            F.lit(0).alias("depth"),
        )
        .checkpoint()
    )
    total = state.count()
    rounds = max(1, math.ceil(math.log2(total + 1)) + 1)
    for _ in range(rounds):
        if state.where(F.col("up").isNotNull()).isEmpty():
            break
        above = state.select(
            F.col("id").alias("up"),
            F.col("top").alias("a_top"),
            F.col("up").alias("a_up"),
            F.col("chain").alias("a_chain"),
            F.col("depth").alias("a_depth"),
        )
        state = (
            state.join(above, "up", "left")
            .select(
                "id",
                F.when(F.col("up").isNull(), F.col("top")).otherwise(F.col("a_top")).alias("top"),
                F.when(F.col("up").isNull(), F.lit(None).cast("bigint")).otherwise(F.col("a_up")).alias("up"),
                F.when(F.col("up").isNull(), F.col("chain"))
                .otherwise(F.concat(F.col("a_chain"), F.col("chain")))
                .alias("chain"),
                F.when(F.col("up").isNull(), F.col("depth"))
                .otherwise(F.col("a_depth") + 1 + F.col("depth"))
                .alias("depth"),
            )
            .checkpoint()
        )
    return state.where(F.col("up").isNull()).select(
        F.col("id").alias("product_category_id"),
        F.col("top").alias("root_category_id"),
        F.col("depth").cast("int").alias("depth"),
        F.array_join("chain", separator).alias("path"),
    )
